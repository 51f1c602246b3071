"""Cut a table into consecutive, disjoint chunks of planned sizes.

The split follows a fixed row order: each row gets its exact position
(:mod:`chunkwise.operators.position`), the plan turns positions into chunk
numbers, and all chunks are written in one partitioned write. The number of
Spark jobs does not depend on the number of chunks.

Duplicate rows:

- ``"first"`` keeps one copy of rows equal in every column (nulls equal), in
  the chunk of its first position. Where the order puts equal rows next to each
  other, positioning has marked the repeats and they are filtered out.
  Otherwise a grouped ``min`` finds the first copies; partial aggregation folds
  copies together before the shuffle, so even a row repeated for a third of the
  table costs one row per map task. The kept rows are then laid out by position
  again, so that a task writes to few chunks and not to all.
- ``"keep"`` keeps every row, so each chunk holds exactly its planned size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkwise.functions import names
from chunkwise.functions.labels import chunk_label
from chunkwise.operators.position import REPEAT, can_mark_repeats, text_order, with_positions
from chunkwise.plans.split_plan import check_weights, chunk_bounds, chunk_of
from chunkwise.sources.parquet import read_chunks, write_chunks

DUPLICATE_MODES = ("first", "keep")
MANIFEST_SCHEMA = "chunk_id int, label string, planned_rows bigint, n_rows bigint, skipped boolean"


@dataclass
class SplitResult:
    """What a split wrote: the plan, rows loaded, and rows written per chunk."""

    path: str
    schema: T.StructType
    n_rows: int
    plan: list[tuple[int, int, int, int, int]]
    written: dict[int, int] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """The written chunks read back, with ``chunk_id``."""
        return read_chunks(spark, self.path, self.schema)

    def manifest(self, spark: SparkSession, prefix: str) -> DataFrame:
        """One row per planned chunk: label, planned rows, rows written, skipped."""
        rows = [
            (cid, f"{prefix}_{cid}", size, self.written.get(cid, 0), self.written.get(cid, 0) == 0)
            for cid, _w, size, _lo, _hi in self.plan
        ]
        return spark.createDataFrame(rows, MANIFEST_SCHEMA)

    def plan_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            self.plan, "chunk_id int, weight int, size bigint, lo bigint, hi bigint"
        )


def split_positioned(
    rows: DataFrame,
    n_rows: int,
    weights: Sequence[int],
    columns: Sequence[str],
    out_dir: str,
    *,
    pos_col: str = "pos",
    duplicates: str = "first",
) -> SplitResult:
    """Split rows that already carry exact positions in ``pos_col``.

    ``n_rows`` is the number of positioned rows, repeats included; ``columns``
    are the data columns to write. Rows positioned with ``repeats_of`` need no
    further grouping to lose their repeats.
    """
    if duplicates not in DUPLICATE_MODES:
        raise ValueError(f"duplicates must be one of {DUPLICATE_MODES}, got {duplicates!r}")
    if "chunk_id" in columns:
        raise ValueError("input already has a chunk_id column")
    plan = chunk_bounds(n_rows, weights)
    lows = [lo for _c, _w, _s, lo, _h in plan]
    cols = list(columns)
    if duplicates == "first" and REPEAT in rows.columns:
        kept = rows.where(~F.col(REPEAT))
    elif duplicates == "first":
        firsts = rows.groupBy(*names.cols(cols)).agg(F.min(pos_col).alias(pos_col))
        kept = firsts.repartitionByRange(pos_col)
    else:
        kept = rows
    chunked = kept.select(*names.cols(cols), chunk_of(F.col(pos_col), lows).alias("chunk_id"))
    written = write_chunks(chunked, out_dir, len(plan))
    schema = T.StructType([rows.schema[c] for c in cols])
    return SplitResult(out_dir, schema, n_rows, plan, written)


def first_copies_of(keep: SplitResult, spark: SparkSession, out_dir: str) -> SplitResult:
    """The ``"first"`` split derived from a written ``"keep"`` split of the same rows.

    Chunks are consecutive position ranges, so the chunk holding a row's first
    copy is the smallest chunk any of its copies landed in: one grouped ``min``
    over the written chunks, with no second pass over positions.
    """
    cols = [f.name for f in keep.schema.fields]
    firsts = keep.read(spark).groupBy(*names.cols(cols)).agg(F.min("chunk_id").alias("chunk_id"))
    written = write_chunks(firsts, out_dir, len(keep.plan))
    return SplitResult(out_dir, keep.schema, keep.n_rows, keep.plan, written)


def split_table(
    df: DataFrame,
    weights: Sequence[int],
    order_by: Sequence[Column],
    out_dir: str,
    work_dir: str,
    *,
    columns: Sequence[str] | None = None,
    duplicates: str = "first",
    num_partitions: int | None = None,
) -> SplitResult:
    """Split ``df`` along ``order_by`` into ``len(weights)`` chunks at ``out_dir``.

    ``columns`` (default: all of ``df``) are written; ``order_by`` may also use
    tie-break columns of ``df`` that are not written. Without such columns, rows
    that tie follow each other by all their columns' text. ``work_dir`` receives
    the staged, sorted copy used for positions.
    """
    check_weights(weights)
    if duplicates not in DUPLICATE_MODES:
        raise ValueError(f"duplicates must be one of {DUPLICATE_MODES}, got {duplicates!r}")
    cols = list(columns) if columns is not None else list(df.columns)
    repeats_of, ties_by = None, []
    if set(cols) == set(df.columns) and can_mark_repeats(df, cols):
        ties_by = text_order(cols)
        repeats_of = cols if duplicates == "first" else None
    positioned = with_positions(
        df, order_by, work_dir, num_partitions=num_partitions, repeats_of=repeats_of, ties_by=ties_by)
    return split_positioned(
        positioned.frame, positioned.n_rows, weights, cols, out_dir, duplicates=duplicates
    )


def chunk_summary(chunks: DataFrame, key: str) -> DataFrame:
    """Per chunk: rows and least and greatest ``key``, in one aggregation."""
    return chunks.groupBy("chunk_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(key).alias("first_key"),
        F.max(key).alias("last_key"),
    )


def chunk_labels(chunks: DataFrame, prefix: str) -> DataFrame:
    """One row per non-empty chunk with its label."""
    return (
        chunks.select("chunk_id").distinct().select("chunk_id", chunk_label(prefix, F.col("chunk_id")).alias("label"))
    )
