"""Helpers shared by the text operators: staging, free column names, word blocks."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chunkwise.functions import names
from chunkwise.workspace import fresh_dir

WORD_BLOCK_BYTES = 1 << 22
_SPACE = re.compile(rb"[\x09-\x0D\x20]")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into the cluster's shared folder and read it back.

    Later passes then read the result instead of recomputing it, also after an
    executor is lost.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def refuse_clashes(given: Sequence[str], added: Sequence[str]) -> None:
    """Raise ValueError if columns that a caller passes through are named like those an operator adds."""
    clash = sorted({c.lower() for c in given} & set(added))
    if clash:
        raise ValueError(f"columns {clash} are named like columns of the result; rename them first")


def text_of(column: str) -> Column:
    """The column as text; null counts as empty."""
    return F.coalesce(names.col(column).cast("string"), F.lit(""))


def content_key(id_col: str, text_col: str) -> Column:
    """A digest of a row's id and whole text: equal for repeated rows only."""
    ident = F.coalesce(F.concat(F.lit("="), names.col(id_col).cast("string")), F.lit("null"))
    return F.sha2(F.concat_ws("\n", ident, F.sha2(text_of(text_col), 256)), 256)


def keep_rows(docs: DataFrame, id_col: str, text_col: str, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose :func:`content_key` is in the one column of ``keys``.

    Of rows that repeat both id and text, one stays. Every column is kept.
    """
    key = free_name(docs, "_key")
    number = free_name(docs, "_number")
    keyed = docs.withColumn(key, content_key(id_col, text_col))
    kept = keyed.join(keys.toDF(key), key, "left_semi")
    first = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return kept.withColumn(number, first).where(F.col(number) == 1).select(*map(names.col, docs.columns))


def word_blocks(data: bytes) -> Iterator[list[bytes]]:
    """The words of ``data`` (runs of bytes other than ASCII white space), A-Z in lower case.

    They come in lists from about 4 MB of text each, so that a very long text
    never becomes one list. A text without words gives no list.
    """
    start = 0
    while start < len(data):
        end = start + WORD_BLOCK_BYTES
        gap = _SPACE.search(data, end) if end < len(data) else None
        end = gap.start() if gap else len(data)
        words = data[start:end].lower().split()
        if words:
            yield words
        start = end


def sum_rows(matrix: np.ndarray) -> pa.RecordBatch:
    """A partition's matrix of sums as rows that :func:`add_up` can add."""
    rows = [np.ascontiguousarray(r, np.float64).tobytes() for r in matrix]
    return pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int32()), pa.array(rows, pa.binary())],
                                      names=["row", "sums"])


SUMS_SCHEMA = "row int, sums binary"


def _added(rows: pd.DataFrame) -> pd.DataFrame:
    total = np.sum([np.frombuffer(s) for s in rows["sums"]], axis=0)
    return pd.DataFrame({"row": rows["row"][:1], "sums": [total.tobytes()]})


def add_up(partial: DataFrame) -> np.ndarray:
    """The sum of all partitions' matrices of :func:`sum_rows`; its size is that of one."""
    group = F.pmod(F.spark_partition_id(), F.lit(64))
    for keys in (["row", "_group"], ["row"]):
        tagged = partial.withColumn("_group", group) if len(keys) > 1 else partial
        partial = tagged.groupBy(*keys).applyInPandas(_added, SUMS_SCHEMA)
    return np.stack([np.frombuffer(r["sums"]) for r in sorted(partial.collect(), key=lambda r: r["row"])])
