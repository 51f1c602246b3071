"""Whole-row duplicates: first occurrences, repeated rows, bag comparisons.

Rows are equal when every column is equal, nulls equal to nulls and text
compared exactly; that is what ``groupBy`` on all columns does. Partial
aggregation merges copies on the map side before the shuffle, so a heavily
repeated row never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwise.functions import names


def first_occurrences(positioned: DataFrame, columns: Sequence[str], pos_col: str = "pos") -> DataFrame:
    """One row per distinct row: its columns, ``first_pos`` and ``n_copies``."""
    return positioned.groupBy(*names.cols(columns)).agg(
        F.min(pos_col).alias("first_pos"), F.count(F.lit(1)).alias("n_copies")
    )


def repeated_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows with at least two copies, and their ``n_copies``."""
    cols = list(columns) if columns is not None else df.columns
    return (
        df.groupBy(*names.cols(cols))
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )


# Groups of rows, by hash, that two bags are first compared in. A task's sums and the
# list of groups that differ stay within this many entries, whatever the tables' size.
ROW_GROUPS = 1 << 20


def bag_difference(
    source: DataFrame, output: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Distinct rows whose copy counts differ between two bags of rows.

    Returns the columns plus ``n_source`` and ``n_output``. A first pass adds up
    row hashes by group on both sides. Only groups whose sums differ go through
    the second, which shuffles and counts whole rows. Sums of two 64-bit hashes
    make it practically impossible that a difference goes unseen. Both sides are
    read twice.
    """
    cols = names.cols(list(columns) if columns is not None else source.columns)
    side = lambda df, sign: df.select(*cols, F.lit(sign).alias("_side"))
    rows = side(source, 1).unionByName(side(output, -1))
    # Hashing passes over nulls, so their places are hashed too.
    content = [*cols, *(c.isNull() for c in cols)]
    group = lambda row_hash: F.pmod(row_hash, F.lit(ROW_GROUPS)).cast("int").alias("_group")
    hashed = rows.select("_side", F.xxhash64(*content).alias("_h0"), F.xxhash64(F.lit(1), *content).alias("_h1"))
    # Halves of 32 bits add up in a long without overflow, which is much faster than decimals.
    halves = [half for h in ("_h0", "_h1") for half in (F.col(h).bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(h, 32))]
    sums = hashed.select(group(F.col("_h0")), "_side", *(F.col("_side") * half for half in halves))
    sums = sums.toDF("_group", "n", "a", "b", "c", "d").groupBy("_group").agg(*(F.sum(s).alias(s) for s in "nabcd"))
    changed = sums.where("n <> 0 OR a <> 0 OR b <> 0 OR c <> 0 OR d <> 0").select("_group")
    rows = rows.select("*", group(F.xxhash64(*content)))
    return (
        rows.join(F.broadcast(changed), "_group", "left_semi")
        .groupBy(*cols)
        .agg(F.count_if(F.col("_side") == 1).alias("n_source"), F.count_if(F.col("_side") == -1).alias("n_output"))
        .where(F.col("n_source") != F.col("n_output"))
    )


def key_versions(df: DataFrame, key: str, status_col: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Keys carried by more than one distinct whole row.

    Per key: ``n_rows`` (repeats included), ``n_versions`` (distinct whole
    rows) and ``statuses`` (distinct non-null ``status_col`` values, sorted by
    byte order). Copies fold together first, so the second aggregation sees at
    most one row per version.
    """
    cols = list(columns) if columns is not None else df.columns
    versions = df.groupBy(*names.cols(cols)).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy(names.col(key))
        .agg(
            F.sum("_copies").cast("long").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.array_sort(F.collect_set(status_col)).alias("statuses"),
        )
        .where(F.col("n_versions") > 1)
    )


def first_by_value(df: DataFrame, value_col: str, id_col: str) -> DataFrame:
    """Per distinct ``value_col`` (null is one group): least ``id_col`` and copies."""
    return df.groupBy(value_col).agg(
        F.min(id_col).alias(f"first_{id_col}"), F.count(F.lit(1)).alias("n_copies")
    )
