"""Exact 0-based row positions in a total order, at any scale.

A window with no ``partitionBy`` would rank the whole table in one task, and
``monotonically_increasing_id`` leaves gaps. Instead the rows are range
partitioned on the order and sorted within each partition, and that sorted
layout is written once as a staged Parquet table, tagged with its partition
number and the row's place in it. Range bounds come from a sample, so writing
the layout down is what makes the later steps agree with each other: the
per-partition row counts are read back from the staged table (a scan of one
column), their running sum gives each partition's first position, and a
broadcast join of those few offsets adds the position to every row.

Cost: one range shuffle plus one write and two reads of the staged table. No
stage holds more than one range partition, so a key that repeats for a third
of the table still spreads over many tasks as long as the order includes a
tie-breaker (such as the source file and row index) that tells the copies
apart.

Where the order puts equal rows next to each other, the staging pass can also
mark repeats: each row is compared with the one before it, and across
partitions by a digest of the rows at their ends. Removing repeats then takes a
filter, not another grouping of whole rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkwise.functions import names
from chunkwise.workspace import ship_with_tasks

PART = "_part"
SEQ = "_seq"
BASE = "_base"
REPEAT = "_repeat"  # whether a row equals the one before it
END = "_end"


def text_order(columns: Sequence[str]) -> list[Column]:
    """Ascending order on each column's text, nulls first, in byte order."""
    return [names.col(c).cast("string").asc_nulls_first() for c in columns]


def source_row_ids(df: DataFrame) -> DataFrame:
    """Add ``_src_file`` and ``_src_row``, which identify each row of a Parquet scan.

    They make every row distinct, so they serve as the final tie-breaker of an
    order: identical copies then get consecutive positions but can still be
    spread over several partitions. The file is kept as a 64-bit hash of its
    path, which keeps the sort key and the staged table narrow; two files
    whose hashes collided would only leave some copies tied, in which case
    they still get consecutive positions.
    """
    return df.select(
        "*",
        F.xxhash64(F.col("_metadata.file_path")).alias("_src_file"),
        F.col("_metadata.row_index").alias("_src_row"),
    )


SOURCE_ROW_COLUMNS = ["_src_file", "_src_row"]


def source_row_order() -> list[Column]:
    """The tie-breaker added by :func:`source_row_ids`, as an ascending order."""
    return [F.col(c).asc() for c in SOURCE_ROW_COLUMNS]


@dataclass
class Positioned:
    """Rows with exact positions, and the number of rows positioned.

    For running offsets, ``n_rows`` is the total weight and ``n_items`` the
    number of rows of the (small) weighted table.
    """

    frame: DataFrame
    n_rows: int
    n_items: int = 0


# Largest per-file or per-block offset table that is broadcast to every task;
# beyond it the offsets join the rows through an ordinary shuffle join.
BROADCAST_OFFSET_ROWS = 200_000


def join_offsets(rows: DataFrame, offsets: DataFrame, keys: Sequence[str], n_offsets: int) -> DataFrame:
    """Join rows to a per-file (or per-block) offset table, broadcast when it is small.

    ``n_offsets`` is the offset table's counted size: at most
    :data:`BROADCAST_OFFSET_ROWS` rows are broadcast, a larger table is joined
    with a shuffle instead.
    """
    side = F.broadcast(offsets) if n_offsets <= BROADCAST_OFFSET_ROWS else offsets
    return rows.join(side, list(keys))


def _check_names(df: DataFrame, *names: str) -> None:
    clash = [n for n in names if n in df.columns]
    if clash:
        raise ValueError(f"input already has reserved column(s) {clash}")


# Input bytes (as the plan estimates them, compressed on disk) per range partition
# when the data is too big for the session's shuffle partition count. Sorting
# holds the rows uncompressed, which can take ten times as much memory.
BYTES_PER_RANGE_PARTITION = 32 * 1024 * 1024


def range_partition_count(df: DataFrame) -> int | None:
    """A range partition count for ``df`` when the session's default is too small.

    Returns ``None`` (keep the session default, which adaptive execution may
    coalesce) unless the plan's size estimate needs more partitions than
    ``spark.sql.shuffle.partitions``: range partitions cannot be split later,
    so they are sized up front.
    """
    spark = df.sparkSession
    try:
        raw = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        size = int(raw) if isinstance(raw, int) else int(raw.toString())
    except Exception:
        return None
    unknown = int(spark.conf.get("spark.sql.defaultSizeInBytes", str(2**63 - 1)))
    if size >= unknown:
        return None  # no estimate (e.g. a frame built from local rows)
    default = int(spark.conf.get("spark.sql.shuffle.partitions"))
    needed = -(-size // BYTES_PER_RANGE_PARTITION)
    return needed if needed > default else None


def range_sorted(
    df: DataFrame, order_by: Sequence[Column], ties_by: Sequence[Column] = (), num_partitions: int | None = None
) -> DataFrame:
    """``df`` in total order, like ``orderBy``, but in more partitions the larger it is.

    ``orderBy`` makes no more than the session's shuffle partition count, so a
    task's memory would grow with the table. Rows that tie on ``order_by`` stay
    in one partition, where they follow ``ties_by``.
    """
    num_partitions = num_partitions or range_partition_count(df)
    if num_partitions:
        ranged = df.repartitionByRange(num_partitions, *order_by)
    else:
        ranged = df.repartitionByRange(*order_by)
    return ranged.sortWithinPartitions(*order_by, *ties_by)


def _equal(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Where two columns agree; null equals null and NaN equals NaN."""
    same = pc.or_(pc.fill_null(pc.equal(left, right), False), pc.and_(pc.is_null(left), pc.is_null(right)))
    if pa.types.is_floating(left.type):
        same = pc.or_(same, pc.fill_null(pc.and_(pc.is_nan(left), pc.is_nan(right)), False))
    return same.to_numpy(zero_copy_only=False)


def _row_digest(row: pa.RecordBatch) -> str:
    """A digest of one row, the same for equal rows in any task."""
    values = [column[0].as_py() for column in row.columns]
    values = [v + 0.0 if isinstance(v, float) else v for v in values]  # -0.0 equals 0.0
    return hashlib.md5(repr(values).encode()).hexdigest()


def _mark_repeats(columns: Sequence[int], output: Sequence[str]):
    """Compare each row with the one before it in the columns at these places.

    A partition's first and last row also get their digest, by which its
    neighbours can be compared with it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def marked(is_first: bool, is_last: bool) -> pa.RecordBatch:
            ends = [None] * held.num_rows
            for at in [0] * is_first + [-1] * is_last:
                ends[at] = _row_digest(compared.slice(at % held.num_rows, 1))
            return pa.RecordBatch.from_arrays([*held.columns, pa.array(repeat), pa.array(ends, pa.string())], names=output)

        held = compared = repeat = None
        n_held = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            before = compared
            if held is not None:
                yield marked(n_held == 1, False)
            held, compared, repeat = batch, batch.select(columns), np.ones(batch.num_rows, bool)
            n_held += 1
            for column in compared.columns:
                repeat[1:] &= _equal(column.slice(1), column.slice(0, batch.num_rows - 1))
            repeat[0] = before is not None and all(
                _equal(a.slice(0, 1), b.slice(len(b) - 1))[0] for a, b in zip(compared.columns, before.columns))
        if held is not None:
            yield marked(n_held == 1, True)

    return run


def can_mark_repeats(df: DataFrame, columns: Sequence[str]) -> bool:
    """Whether all ``columns`` are of plain types, which neighbours can be compared in."""
    nested = (T.ArrayType, T.StructType, T.MapType, T.VariantType)
    return not any(isinstance(df.schema[c].dataType, nested) for c in columns)


def _staged_sort(
    df: DataFrame, order_by: Sequence[Column], work_dir: str, num_partitions: int | None,
    repeats_of: Sequence[str] | None = None, ties_by: Sequence[Column] = (),
) -> DataFrame:
    """Write ``df`` range partitioned on ``order_by`` and sorted on it and ``ties_by``; read it back.

    The result carries ``_part`` (the range partition) and ``_seq`` (the
    partition number shifted left 33 bits plus the row's place in it), and with
    ``repeats_of`` also ``_repeat``, which is false for a partition's first row.
    """
    _check_names(df, PART, SEQ, BASE, REPEAT, END)
    ranged = range_sorted(df, order_by, ties_by, num_partitions)
    if repeats_of is not None:
        places = [ranged.columns.index(c) for c in repeats_of]
        marked = T.StructType([*ranged.schema, T.StructField(REPEAT, T.BooleanType()), T.StructField(END, T.StringType())])
        # mapInArrow cannot take names with dots, so columns go in under plain ones.
        ranged = ranged.toDF(*(f"c{i}" for i in range(len(ranged.columns)))).mapInArrow(_mark_repeats(places, marked.names), marked)
    staged = ranged.select(
        "*",
        F.spark_partition_id().alias(PART),
        F.monotonically_increasing_id().alias(SEQ),
    )
    staged.write.mode("overwrite").parquet(work_dir)
    return df.sparkSession.read.parquet(work_dir)


def with_positions(
    df: DataFrame,
    order_by: Sequence[Column],
    work_dir: str,
    *,
    pos_col: str = "pos",
    num_partitions: int | None = None,
    repeats_of: Sequence[str] | None = None,
    ties_by: Sequence[Column] = (),
) -> Positioned:
    """Add ``pos_col``: each row's 0-based place in ``order_by``, with no gaps.

    Rows that tie on ``order_by`` get consecutive positions in an arbitrary
    order, or follow ``ties_by`` if given. Columns there are no part of the
    range keys, so rows that tie on ``order_by`` stay in one partition. With ``repeats_of``,
    ``_repeat`` tells whether a row equals the one before it in these columns,
    for an order that puts such rows next to each other.
    """
    _check_names(df, pos_col)
    spark = df.sparkSession
    staged = _staged_sort(df, order_by, work_dir, num_partitions, repeats_of, ties_by)
    ends = [] if repeats_of is None else [F.min_by(END, SEQ), F.max_by(END, SEQ)]
    parts = staged.groupBy(PART).agg(F.count(F.lit(1)), *ends).collect()  # one row per range partition
    bases, running, last = [], 0, None
    for part, size, *digests in sorted(parts):
        bases.append((part, running - (part << 33), bool(digests) and digests[0] == last))
        running += size
        last = digests[-1] if digests else None
    offsets = spark.createDataFrame(bases, f"{PART} int, {BASE} long, _continued boolean")
    frame = staged.join(F.broadcast(offsets), PART).withColumn(pos_col, F.col(BASE) + F.col(SEQ))
    if repeats_of is not None:
        is_first = F.col(SEQ) == F.shiftleft(F.col(PART).cast("long"), 33)
        frame = frame.withColumn(REPEAT, F.col(REPEAT) | (F.col("_continued") & is_first))
    return Positioned(frame.drop(PART, SEQ, BASE, END, "_continued"), running)


def with_running_offsets(
    df: DataFrame,
    order_by: Sequence[Column],
    weight_col: str,
    work_dir: str,
    *,
    offset_col: str = "offset",
    num_partitions: int | None = None,
) -> Positioned:
    """Add ``offset_col``: the sum of ``weight_col`` over all rows before this one.

    Used for small, derived tables such as per-file record counts, where the
    offset is where a file's first record lands. ``n_rows`` is the total weight.
    """
    _check_names(df, offset_col)
    spark = df.sparkSession
    staged = _staged_sort(df, order_by, work_dir, num_partitions)
    totals = sorted(
        (r[0], int(r[1] or 0), int(r[2]))
        for r in staged.groupBy(PART).agg(F.sum(weight_col), F.count(F.lit(1))).collect()
    )
    bases, running, items = [], 0, 0
    for part, total, count in totals:
        bases.append((part, running))
        running += total
        items += count
    offsets = spark.createDataFrame(bases, f"{PART} int, {BASE} long")
    before = Window.partitionBy(PART).orderBy(SEQ).rowsBetween(Window.unboundedPreceding, -1)
    frame = (
        staged.join(F.broadcast(offsets), PART)
        .withColumn(
            offset_col,
            F.col(BASE) + F.coalesce(F.sum(weight_col).over(before), F.lit(0)).cast("long"),
        )
        .drop(PART, SEQ, BASE)
    )
    return Positioned(frame, running, items)


# Leading values that a cut-off is estimated from, and how much of each is looked at.
CUT_SAMPLE = 20_000
CUT_CHARS = 64


def first_rows(df: DataFrame, columns: Sequence[str], n: int, work_dir: str) -> DataFrame:
    """The first ``n`` rows along the text of ``columns``, nulls first, for any ``n``.

    Only rows up to a cut-off in the first column are sorted. The cut-off is
    estimated from a sample, the rows up to it are counted, and it is raised
    until they are enough; so the sample affects the work, not the result.
    """
    if n < 0:
        raise ValueError("n must be >= 0")
    total = df.count()
    lead = F.substring(names.col(columns[0]).cast("string"), 1, CUT_CHARS)
    sampled = df.select(lead.alias("lead")).sample(min(1.0, CUT_SAMPLE / max(total, 1)), seed=0).collect()
    values = sorted((r.lead for r in sampled), key=lambda v: (v is not None, v))
    place = ceil(len(values) * min(n / max(total, 1), 1))
    place += ceil(3 * place**0.5)
    while place < len(values):
        cut = values[place]
        below = df.where(lead.isNull() if cut is None else lead.isNull() | (lead <= cut))
        if below.count() >= n:
            df = below
            break
        place = 2 * place + 1
    positioned = with_positions(df, text_order(columns), work_dir, pos_col="_pos").frame
    return positioned.where(F.col("_pos") < n).drop("_pos")


ship_with_tasks(__name__)
