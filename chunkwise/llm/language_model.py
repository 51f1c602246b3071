"""A hidden Markov language model, trained and applied where the texts are.

Latent states emit word classes, and a class emits its words in proportion to
their counts. Frequent words are a class of their own; the others share classes
by hash. The states' part has a fixed size whatever the vocabulary, so
Baum-Welch counts are summed by partition and only those sums meet. Word counts
grow with the corpus and stay distributed: texts are kept in blocks, each with
its own word list, and every block gets the counts of its own words only.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from chunkwise.functions import names
from chunkwise.jobs.common import read_table
from chunkwise.llm.common import SUMS_SCHEMA, add_up, free_name, stage, sum_rows, text_of, word_blocks

STATES = 16
OWN_CLASSES = 1 << 13  # words with at least this share of the training tokens have a class of their own
SHARED_CLASSES = 1 << 13
ROUNDS = 6
BLOCK_WORDS = 1 << 22
PIECE_WORDS = 128  # training reads texts in pieces of this length
PIECES_AT_ONCE = 4096
PRIOR_WORDS = 100.0  # weight of the overall class frequencies in each state
SEED = 11
END = b""  # ends every text; no word is empty


@dataclass
class HiddenMarkov:
    """Start, transition and class emission probabilities (classes by states)."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def _blocks(id_type: pa.DataType):
    """Batches of (id, training flag, text) to rows of one block each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32

        def fresh():
            return defaultdict(count().__next__), [], [], [], []

        def packed(known, codes, lengths, ids, trained) -> pa.RecordBatch:
            codes, lengths = np.concatenate(codes), np.array(lengths, np.int64)
            used = codes[np.repeat(trained, lengths)]
            counts = np.bincount(used, minlength=len(known))
            # A word of 16 bytes or more is known by its digest, which has 16.
            words = [w if len(w) < 16 else xxhash.xxh3_128_digest(w) for w in known]
            columns = [pa.array([block], pa.int64()), pa.array([ids], pa.list_(id_type)), pa.array([trained]),
                       pa.array([lengths]), pa.array([zstandard.compress(codes.tobytes(), 1)]),
                       pa.array([words], pa.list_(pa.binary())), pa.array([counts])]
            return pa.RecordBatch.from_arrays(
                columns, names=["block", "ids", "trained", "lengths", "codes", "words", "counts"])

        known, codes, lengths, ids, trained = fresh()
        size = 0
        for batch in batches:
            for ident, train, text in zip(*(c for c in batch.columns)):
                before = size
                for words in word_blocks(text.as_buffer().to_pybytes()):
                    codes.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
                    size += len(words)
                codes.append(np.array([known[END]], np.int32))
                size += 1
                lengths.append(size - before)
                ids.append(ident.as_py())
                trained.append(train.as_py())
                if size >= BLOCK_WORDS:
                    yield packed(known, codes, lengths, ids, trained)
                    known, codes, lengths, ids, trained = fresh()
                    size, block = 0, block + 1
        if ids:
            yield packed(known, codes, lengths, ids, trained)

    return run


def _unpack(codes: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(codes), np.int32)


def expected_counts(model: HiddenMarkov, classes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Baum-Welch counts of sequences in ``classes``: a row per state of emissions, moves and starts.

    All sequences advance together, the longest first, so that those still
    running are always the first ones.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    running = [int(np.searchsorted(-lengths, -t, side="left")) for t in range(lengths[0] if len(lengths) else 0)]
    states = len(model.start)
    moves, begun = np.zeros((states, states)), np.zeros(states)
    emitted = np.zeros((states, len(model.emit)))
    seen, forward, scales = [], [], []
    for t, n in enumerate(running):
        seen.append(classes[starts[:n] + t])
        reach = forward[-1][:n] @ model.move if t else model.start
        reach = reach * model.emit[seen[-1]]
        scales.append(reach.sum(axis=1, keepdims=True))
        forward.append(reach / scales[-1])
    backward = np.ones((0, states))
    for t in range(len(running) - 1, -1, -1):
        n = running[t]
        if len(backward):
            weighted = backward * model.emit[seen[t + 1]] / scales[t + 1]
            moves += forward[t][: len(weighted)].T @ weighted
            backward = weighted @ model.move.T
        backward = np.vstack([backward, np.ones((n - len(backward), states))])
        forward[t] *= backward
    if running:
        begun = forward[0].sum(axis=0)
        everything, weights = np.concatenate(seen), np.vstack(forward)
        for state in range(states):
            emitted[state] = np.bincount(everything, weights[:, state], minlength=len(model.emit))
    return np.hstack([emitted, moves * model.move, begun[:, None]])


def _train(model: HiddenMarkov, middle: np.ndarray):
    """Baum-Welch counts of a partition. Texts start as the model says; their later pieces start in ``middle``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = len(model.start)
        total = np.zeros((states, len(model.emit) + states + 2))
        for batch in batches:
            for trained, lengths, codes, classes in zip(*batch.columns):
                sequence = classes.values.to_numpy()[_unpack(codes.as_py())]
                lengths = lengths.values.to_numpy()
                keep = trained.values.to_numpy(zero_copy_only=False)
                begins = (np.cumsum(lengths) - lengths)[keep]
                lengths = lengths[keep]
                pieces = -(-lengths // PIECE_WORDS)
                inner = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                starts = np.repeat(begins, pieces) + inner * PIECE_WORDS
                sizes = np.minimum(np.repeat(lengths, pieces) - inner * PIECE_WORDS, PIECE_WORDS)
                for column, start, chosen in ((-2, model.start, inner == 0), (-1, middle, inner > 0)):
                    places = np.flatnonzero(chosen)
                    for at in range(0, len(places), PIECES_AT_ONCE):
                        part = places[at : at + PIECES_AT_ONCE]
                        counts = expected_counts(replace(model, start=start), sequence, starts[part], sizes[part])
                        total[:, :-2] += counts[:, :-1]
                        total[:, column] += counts[:, -1]
        yield sum_rows(total)

    return run


def log_likelihoods(model: HiddenMarkov, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The exact log10 likelihood of each whole sequence, by the scaled forward recursion."""
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    result, reach = np.zeros(len(lengths)), None
    n = len(sizes)
    for t in range(sizes[0] if n else 0):
        while sizes[n - 1] <= t:
            n -= 1
        reach = (reach[:n] @ model.move if t else model.start) * model.emit[classes[starts[:n] + t]]
        scale = reach.sum(axis=1)
        reach /= scale[:, None]
        result[:n] += np.log10(scale)
    scored = np.empty(len(lengths))
    scored[order] = result
    return scored


def _with_classes(blocks: pa.Table, words: pa.Table) -> pa.Table:
    """A block with the class and the training count of each word on its list."""
    order = np.argsort(words["place"].to_numpy())
    for name in ("classes", "totals"):
        blocks = blocks.append_column(name, pa.array([words[name].to_numpy()[order]]))
    return blocks


def _score(model: HiddenMarkov, class_words: np.ndarray, train_tokens: int, train_words: int, id_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, trained, lengths, codes, classes, counts in zip(*batch.columns):
                codes, lengths = _unpack(codes.as_py()), lengths.values.to_numpy()
                classes, counts = classes.values.to_numpy(), counts.values.to_numpy()
                starts = np.cumsum(lengths) - lengths
                within = np.log10((counts + 1) / class_words[classes])
                base = np.log10((counts + 1) / (train_tokens + train_words + 1))
                each = lambda values: np.add.reduceat(values[codes], starts)
                yield pa.RecordBatch.from_pydict({
                    id_col: ids.values, "trained": trained.values, "n_tokens": lengths,
                    "n_known": each((counts > 0).astype(np.int64)), "train_tokens": np.full(len(lengths), train_tokens),
                    "base_score": each(base), "score": log_likelihoods(model, classes[codes], lengths) + each(within)})

    return run


def _fit(sequences: DataFrame, frequency: np.ndarray, states: int, rounds: int) -> HiddenMarkov:
    draw = np.random.default_rng(SEED)
    emit = frequency[:, None] * draw.uniform(0.5, 1.5, (len(frequency), states))
    move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    model = HiddenMarkov(np.full(states, 1 / states), move, emit / emit.sum(axis=0))
    middle = model.start
    for _ in range(rounds):
        total = add_up(sequences.mapInArrow(_train(model, middle), SUMS_SCHEMA))
        emitted, moves, begun = np.split(total, [len(frequency), len(frequency) + states], axis=1)
        emitted = emitted + PRIOR_WORDS * frequency
        moves, begun = moves + 0.1, begun + 0.1
        start, middle = (begun / begun.sum(axis=0)).T
        model = HiddenMarkov(start, moves / moves.sum(axis=1, keepdims=True),
                             (emitted / emitted.sum(axis=1, keepdims=True)).T.copy())
    return model


def score_texts(
    docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
    states: int = STATES, rounds: int = ROUNDS,
) -> DataFrame:
    """Train on the rows where ``training`` holds and score every whole text.

    Columns: ``id_col``, ``trained``, ``n_tokens`` (words and the end),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score``
    (log10 probability under add-one word frequencies) and ``score`` (log10
    probability under the model, where unseen words of a class are one word).
    Null texts count as empty and have the end only. A null ``training`` means
    no. Ids may be null or repeat; each row is scored. An empty table gives no
    rows; without training rows every word is unseen.
    """
    ident, train, text = (free_name(docs, n) for n in ("_id", "_train", "_text"))
    rows = docs.select(names.col(id_col).alias(ident), F.coalesce(training, F.lit(False)).alias(train),
                       text_of(text_col).alias(text))
    kind = rows.schema[ident].dataType
    blocks = stage(rows.mapInArrow(_blocks(to_arrow_type(kind)), (
        f"block long, ids array<{kind.simpleString()}>, trained array<boolean>, lengths array<long>, codes binary, "
        "words array<binary>, counts array<long>")), "blocks")
    listed = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "w"))
    listed = listed.select("block", "place", F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    totals = stage(listed.groupBy("word").agg(F.sum("n").alias("totals")), "words")
    n_tokens, n_types = totals.agg(F.coalesce(F.sum("totals"), F.lit(0)), F.count_if(F.col("totals") > 0)).first()

    # By their share there are at most OWN_CLASSES frequent words, so one task can number them.
    frequent = totals.where((F.col("totals") > 0) & (F.col("totals") * OWN_CLASSES >= n_tokens))
    number = F.row_number().over(Window.orderBy(F.desc("totals"), "word")) - 1
    frequent = F.broadcast(stage(frequent.withColumn("classes", number), "frequent-words"))
    shared = F.pmod(F.xxhash64("word"), F.lit(SHARED_CLASSES)).cast("int") + OWN_CLASSES
    others = totals.join(frequent, "word", "left_anti").withColumn("classes", shared)
    class_words = np.repeat([0, 1], [OWN_CLASSES, SHARED_CLASSES])  # unseen words of a shared class are one word
    known = frequent.unionByName(others).where("totals > 0").groupBy("classes").agg(F.sum(F.col("totals") + 1))
    for at, n in known.collect():  # one row per class
        class_words[at] += n

    # Frequent words are in nearly every block; they get their class without a shuffle by word.
    listed = listed.drop("n")
    located = listed.join(frequent, "word").unionByName(listed.join(frequent, "word", "left_anti").join(others, "word"))
    sequences = blocks.drop("words", "counts")
    schema = T.StructType([*sequences.schema]).add("classes", T.ArrayType(T.IntegerType())).add("totals", T.ArrayType(T.LongType()))
    located = located.select(F.col("block").alias("of_block"), "place", "classes", "totals")
    sequences = stage(sequences.groupBy("block").cogroup(located.groupBy("of_block"))
                      .applyInArrow(_with_classes, schema), "sequences")
    model = _fit(sequences.select("trained", "lengths", "codes", "classes"), class_words / class_words.sum(), states, rounds)
    schema = docs.select(names.col(id_col)).schema.add("trained", "boolean")
    for column in ("n_tokens", "n_known", "train_tokens"):
        schema = schema.add(column, "long")
    schema = schema.add("base_score", "double").add("score", "double")
    return sequences.drop("block").mapInArrow(_score(model, class_words, n_tokens, n_types, id_col), schema)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document, with a seventh of them held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
