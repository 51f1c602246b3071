"""Exact duplicate texts, found by comparing lists of chunk identifiers.

Each text is cut into chunks where its own bytes say so: a boundary follows
eight bytes whose hash starts with zeros. Equal passages therefore give equal
chunks wherever they stand. A chunk's identifier is the start of its SHA-256,
and identifiers are verified: every distinct chunk is moved once and compared,
and if two different chunks share an identifier, all identifiers are made
longer and verified again. A text is then known by the ordered list of its
identifiers (its recipe), so the long texts themselves are never grouped,
sorted or joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.functions import names
from chunkwise.jobs.common import read_table
from chunkwise.llm.common import content_key, free_name, keep_rows, refuse_clashes, stage, text_of

MIN_CHUNK = 1024
MAX_CHUNK = 65536
BOUNDARY_BITS = 12  # a boundary every 4 KB on average, beyond the smallest chunk
ID_BYTES = 16
_SLICE = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def boundary_marks(data: np.ndarray) -> np.ndarray:
    """Places in ``data`` (bytes) after which a chunk may end."""
    found = [np.zeros(0, np.int64)]
    for start in range(0, len(data) - 7, _SLICE):
        part = data[start : start + _SLICE + 7]
        windows = np.empty(len(part) - 7, np.uint64)
        for shift in range(min(8, len(windows))):
            whole = (len(part) - shift) // 8
            windows[shift::8] = part[shift : shift + 8 * whole].view("<u8")
        hashed = (windows * _MULTIPLIER) >> np.uint64(64 - BOUNDARY_BITS)
        found.append(np.flatnonzero(hashed == 0) + start + 8)
    return np.concatenate(found)


def chunk_ends(marks: np.ndarray, start: int, end: int) -> Iterator[int]:
    """Where the chunks of the text at ``start:end`` end; none for an empty text."""
    while end - start > MIN_CHUNK:
        at = np.searchsorted(marks, start + MIN_CHUNK)
        start = min(int(marks[at]) if at < len(marks) else end, start + MAX_CHUNK, end)
        yield start
    if start < end:
        yield end


def _text_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """The chunks of each text in an Arrow column without nulls."""
    for text in texts:
        data = text.as_buffer()
        if data.size <= MIN_CHUNK:
            yield [data.to_pybytes()] if data.size else []
            continue
        marks = boundary_marks(np.frombuffer(data, np.uint8))
        chunks, start = [], 0
        for end in chunk_ends(marks, 0, data.size):
            chunks.append(data.slice(start, end - start).to_pybytes())
            start = end
        yield chunks


def _recipes(id_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            recipes = [
                b"".join(hashlib.sha256(c).digest()[:id_bytes] for c in chunks)
                for chunks in _text_chunks(batch.column(0))
            ]
            columns = [*batch.columns[1:], pa.array(recipes, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[1:], "recipe"])

    return run


def _distinct_chunks(id_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = {c for chunks in _text_chunks(batch.column(0)) for c in chunks}
            contents = list(seen)
            ids = [hashlib.sha256(c).digest()[:id_bytes] for c in contents]
            for at in range(0, len(contents), 4096):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[at : at + 4096], pa.binary()), pa.array(contents[at : at + 4096], pa.binary())],
                    names=["chunk_id", "content"],
                )

    return run


def ids_are_unique(texts: DataFrame, id_bytes: int) -> bool:
    """Whether no two different chunks of the one text column share an identifier."""
    chunks = texts.mapInArrow(_distinct_chunks(id_bytes), "chunk_id binary, content binary")
    shared = chunks.distinct().groupBy("chunk_id").count().where("count > 1")
    return shared.isEmpty()


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: Sequence[str] = (),
    id_bytes: int = ID_BYTES,
) -> DataFrame:
    """One row per document: the id, the group of equal texts, and whether it stays.

    Columns: ``id_col``, ``carry``, ``keep_id`` (largest id of the group),
    ``group_size``, ``kept`` and ``recipe`` (the chunk identifiers, joined).
    Null and empty texts are equal. A null id stays only where the whole group
    has none. Rows that repeat an id and a text are all marked alike;
    :func:`drop_exact_duplicates` keeps one of them. An empty table gives no rows.
    Raises ValueError if ``id_col`` or ``carry`` is named like one of the new columns.
    """
    refuse_clashes([id_col, *carry], ("keep_id", "group_size", "kept", "recipe"))
    text = free_name(docs, "_text")
    rows = docs.select(text_of(text_col).alias(text), *map(names.col, [id_col, *carry]))
    while not ids_are_unique(rows.select(text), id_bytes):
        if id_bytes >= 32:
            raise ValueError("two different chunks share a whole SHA-256 digest")
        id_bytes = min(32, 2 * id_bytes)
    schema = rows.drop(text).schema.add("recipe", "binary")
    recipes = stage(rows.mapInArrow(_recipes(id_bytes), schema), "recipes")
    groups = recipes.groupBy("recipe").agg(
        F.max(names.col(id_col)).alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    groups = stage(groups, "groups")  # so that the join stands alone and Spark can split a text with very many copies
    return recipes.join(groups, "recipe").select(
        *map(names.col, [id_col, *carry]),
        "keep_id",
        "group_size",
        names.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"),
        "recipe",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, the one with the largest id."""
    key = free_name(docs, "_key")
    keyed = docs.withColumn(key, content_key(id_col, text_col))
    kept = exact_duplicates(keyed, id_col, text_col, carry=[key]).where("kept").select(key)
    return keep_rows(docs, id_col, text_col, kept)


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays for its text, and the text's SHA-256."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", "text", F.sha2(text_of("text"), 256).alias("text_sha256"))
    found = exact_duplicates(docs, carry=["text_sha256"])
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


# DuckDB: the same columns by grouping the whole texts.
DUPLICATE_DOCUMENTS_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
