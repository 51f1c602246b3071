"""Pack tokenized documents into training windows by the sum-of-squares rule.

A document's full windows are cut off first. What remains is placed online:
among the fill levels it can go on top of, an empty window included, it takes
the one that leaves the smallest sum of squared counts of partly filled
windows. A level array holds those counts, so a placement looks only at
``window`` numbers. That rule keeps the fill levels varied, and later pieces
find a level that they complete. Windows still open when a partition ends are
joined by cutting, so a partition pads one window at most.

Each input partition is packed on its own, without a shuffle; a rerun of a lost
task gives the same windows.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chunkwise.functions import names
from chunkwise.jobs.common import read_table
from chunkwise.llm.common import text_of

WINDOW = 1024
END_ID = 0
# Split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ROWS_OUT = 2048


def byte_level_encoding(definition: str) -> tiktoken.Encoding:
    """An encoder for a byte-level BPE tokenizer given as the text of its JSON file."""
    parts = json.loads(definition)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    to_byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(to_byte[c] for c in token): i for token, i in parts["model"]["vocab"].items()}
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def text_encoder(definition: str) -> Callable[[str], np.ndarray]:
    """A function from any text to its token ids, for the same tokenizers as :func:`byte_level_encoding`."""
    encoding = byte_level_encoding(definition)
    tokenizer = cache(lambda: Tokenizer.from_str(definition))

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # about a million white-space characters in a row exceed the split pattern's stack
            return np.array(tokenizer().encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


class WindowPacker:
    """Places pieces (document, start, ids) into windows; gives back windows once full."""

    def __init__(self, window: int):
        self.window = window
        self.counts = np.zeros(window + 1, np.int64)  # open windows by fill level
        self.open: list[list[list]] = [[] for _ in range(window + 1)]

    def place(self, piece: tuple) -> list | None:
        """Put the piece on the best level; return its window if that is now full."""
        size = len(piece[2])
        if size == self.window:
            return [piece]
        target = self.counts[size:]  # count at the level that the piece would reach, by level below
        change = 2 * target - 2 * self.counts[: self.window + 1 - size] + 2
        change[-1] -= 2 * target[-1] + 1  # a full window no longer counts
        change[0] = 2 * self.counts[size] + 1
        possible = np.append(0, np.flatnonzero(self.counts[1 : self.window + 1 - size]) + 1)
        level = int(possible[::-1][np.argmin(change[possible[::-1]])])
        held = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        held.append(piece)
        if level + size == self.window:
            return held
        self.open[level + size].append(held)
        self.counts[level + size] += 1
        return None

    def close(self) -> Iterator[list]:
        """The windows still open, the fullest completed with cuts from the emptiest."""
        rest = [held for level in range(self.window) for held in self.open[level]]
        spare: list[tuple] = []
        while rest or spare:
            held = rest.pop() if rest else []
            free = self.window - sum(len(p[2]) for p in held)
            while free and (spare or rest):
                if not spare:
                    spare = rest.pop(0)
                doc, start, ids, total = spare.pop()
                held.append((doc, start, ids[:free], total))
                if len(ids) > free:
                    spare.append((doc, start + free, ids[free:], total))
                free -= min(free, len(ids))
            yield held


def _pack(definition: str, window: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(definition)
        packer = WindowPacker(window)
        sequence = TaskContext.get().partitionId() << 40
        ids_type = id_name = None
        rows: list[tuple] = []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            docs, starts, ids, totals, sequences, offsets = zip(*rows)
            longs = [pa.array(c, pa.int64()) for c in (starts, totals, sequences, offsets)]
            columns = [pa.array(docs, ids_type), longs[0], pa.array([i.tobytes() for i in ids], pa.binary()), *longs[1:]]
            return pa.RecordBatch.from_arrays(
                columns, names=[id_name, "start", "ids", "doc_tokens", "sequence_id", "offset"]
            )

        def windows(pieces: Iterator[tuple]) -> Iterator[list]:
            for piece in pieces:
                if full := packer.place(piece):
                    yield full
            yield from packer.close()

        def pieces() -> Iterator[tuple]:
            nonlocal ids_type, id_name
            for batch in batches:
                ids_type, id_name = batch.column(1).type, batch.schema.names[1]
                for text, doc in zip(batch.column(0), batch.column(1).to_pylist()):
                    ids = np.append(encode(text.as_py()), end_id).astype("<u4")
                    for start in range(0, len(ids), window):
                        yield doc, start, ids[start : start + window], len(ids)

        for held in windows(pieces()):
            offset = 0
            for doc, start, ids, total in held:
                rows.append((doc, start, ids, total, sequence, offset))
                offset += len(ids)
            sequence += 1
            if len(rows) >= _ROWS_OUT:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    return run


def pack_documents(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
    window: int = WINDOW, end_id: int = END_ID,
) -> DataFrame:
    """The pieces of all documents, each with its place in a sequence of at most ``window`` tokens.

    ``tokenizer`` is the path of a byte-level BPE tokenizer's JSON file on the
    machine that starts the job. Every text is followed by ``end_id``; null
    counts as empty, so it packs as that one id. Columns: ``id_col`` (null ids
    stay null), ``start`` (the document's tokens before the piece), ``ids``
    (little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id``
    and ``offset``. Repeated rows are packed as often as they occur; an empty
    table gives no rows.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    rows = docs.select(text_of(text_col).alias("_text"), names.col(id_col).alias(id_col))
    schema = (
        rows.select(names.col(id_col)).schema.add("start", "long").add("ids", "binary")
        .add("doc_tokens", "long").add("sequence_id", "long").add("offset", "long")
    )
    return rows.mapInArrow(_pack(definition, window, end_id), schema)


def packed_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The packed pieces with their lengths and checksums instead of the ids."""
    packed = pack_documents(docs, tokenizer)
    return packed.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
    )


def pack_corpus(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into windows of 1024 tokens.

    The tokenizer's folder defaults to the one that ``TOKENIZER_DIR`` names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return packed_documents(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
