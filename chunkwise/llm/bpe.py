"""Byte-pair encoding of whole corpora with a lexicon of frequent words.

Words between white space are encoded alike wherever they stand. The corpus's
frequent words are encoded once and compiled into a transducer that every
executor memory-maps; the tokenizer's merge list is applied only to words that
the transducer does not hold, once per task.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chunkwise.functions import names
from chunkwise.jobs.common import read_table
from chunkwise.llm.common import stage, text_of
from chunkwise.llm.lexicon import Lexicon, compile_lexicon
from chunkwise.workspace import fresh_dir

FREQUENT_SHARE = 2_000_000  # a frequent word is at least one in so many, so there are no more of them
KNOWN_BYTES = 16 * 1024 * 1024  # of words whose ids a task remembers
KNOWN_WORDS = 500_000
LONG_WORD = 64  # longer ones, such as whole texts without spaces, are not remembered
_TEXTS = 256


def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer without truncation and padding, on one thread, as Spark runs the tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def merge_words(tokenizer: Tokenizer, words: list[bytes]) -> Iterator[bytes]:
    """Each word's ids by the tokenizer's merge list, as little-endian unsigned 32-bit numbers."""
    for at in range(0, len(words), 4096):
        part = [w.decode() for w in words[at : at + 4096]]
        for encoded in tokenizer.encode_batch_fast(part, add_special_tokens=False):
            yield array("I", encoded.ids).tobytes()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for text in batch.column(0):
            counts.update(text.as_buffer().to_pybytes().split())
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])


def build_lexicon(texts: DataFrame, definition: str) -> str:
    """Compile the frequent words of the one text column, and give the file to all executors.

    Returns the name under which tasks find it. Words are counted over all texts;
    those above ``LONG_WORD`` bytes are left to the tokenizer.
    """
    spark = texts.sparkSession
    counts = texts.mapInArrow(_count_words, "word binary, n long").where(F.length("word") <= LONG_WORD)
    counts = stage(counts.groupBy("word").agg(F.sum("n").alias("n")), "words")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = counts.where(F.col("n") * FREQUENT_SHARE >= total).select("word").collect()
    words = [bytes(w) for w, in frequent]
    ids = [np.frombuffer(i, "<u4") for i in merge_words(load_tokenizer(definition), words)]
    content = compile_lexicon(dict(zip(words, ids)))
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(fresh_dir(spark, "lexicon"), name)
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(content))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


class WordMemory:
    """Ids of the words met last, within a fixed number of bytes."""

    def __init__(self, tokenizer: Tokenizer, frequent: Lexicon):
        self.tokenizer, self.frequent = tokenizer, frequent
        self.known: dict[bytes, bytes] = {}
        self.size = 0

    def encode(self, texts: list[list[bytes]]) -> list[bytes]:
        """The ids of texts given as their words."""
        known = self.known
        if self.size > KNOWN_BYTES or len(known) > KNOWN_WORDS:
            known.clear()
            self.size = 0
        new = list({w for words in texts for w in words} - known.keys())
        ranks = self.frequent.ranks(new).tolist()
        known.update((w, self.frequent.output(r).tobytes()) for w, r in zip(new, ranks) if r >= 0)
        unseen = [w for w, r in zip(new, ranks) if r < 0]
        known.update(zip(unseen, merge_words(self.tokenizer, unseen)))
        encoded = [b"".join(map(known.__getitem__, words)) for words in texts]
        self.size += sum(map(len, new))
        for word in [w for w in unseen if len(w) > LONG_WORD]:
            del known[word]
            self.size -= len(word)
        return encoded


def _encode(definition: str, lexicon: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordMemory(load_tokenizer(definition), Lexicon(SparkFiles.get(lexicon)))
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(at, _TEXTS)
                encoded = memory.encode([t.as_buffer().to_pybytes().split() for t in part.column(0)])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[1:], pa.array(encoded, pa.binary())], names=[*batch.schema.names[1:], "ids"])

    return run


def _prepared(docs: DataFrame, tokenizer: str, id_col: str, text_col: str) -> tuple[str, DataFrame, str]:
    """The tokenizer's definition, the texts with their ids, and their lexicon's name."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    texts = docs.select(text_of(text_col).alias("_text"), names.col(id_col).alias(id_col))
    return definition, texts, build_lexicon(texts.select("_text"), definition)


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id and its text's token ``ids`` (little-endian unsigned 32-bit numbers).

    ``tokenizer`` is the path of the JSON file, on the machine that starts the
    job, of a BPE tokenizer that drops white space. Null and empty texts have
    no ids; null and repeated rows are encoded like any other. An empty table
    gives no rows.
    """
    definition, texts, lexicon = _prepared(docs, tokenizer, id_col, text_col)
    return texts.mapInArrow(_encode(definition, lexicon), texts.drop("_text").schema.add("ids", "binary"))


def _decode(definition: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition)
        tokens = {i: t for t, i in tokenizer.get_vocab(with_added_tokens=True).items()}
        join = tokenizer.decoder.decode if tokenizer.decoder else " ".join
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(at, _TEXTS)
                ids = part.column(part.num_columns - 1)
                texts = [join([tokens[i] for i in np.frombuffer(x.as_buffer(), "<u4").tolist()]) for x in ids]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 names=[*batch.schema.names, "decoded"])

    return run


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add the ``decoded`` text of ``ids``, the table's last column; special tokens are kept."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    return encoded.mapInArrow(_decode(definition), encoded.select("*").schema.add("decoded", "string"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        *others, ids, texts = batch.columns
        columns = [pa.array([x.as_buffer().size // 4 for x in ids], pa.int64())]
        columns += [pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in c], pa.string()) for c in (ids, texts)]
        yield pa.RecordBatch.from_arrays(
            [*others, *columns], names=[*batch.schema.names[:-2], "n_tokens", "ids_sha256", "decoded_sha256"])


def token_digests(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text in one pass; returns its token count and digests of ids and decoded text."""
    definition, texts, lexicon = _prepared(docs, tokenizer, id_col, text_col)
    encode, decode = _encode(definition, lexicon), _decode(definition)
    schema = texts.drop("_text").schema.add("n_tokens", "long")
    return texts.mapInArrow(lambda batches: _digests(decode(encode(batches))),
                            schema.add("ids_sha256", "string").add("decoded_sha256", "string"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them.

    The tokenizer's folder defaults to the one that ``TOKENIZER_DIR`` names.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(read_table(spark, data_dir, "documents"), path)
