"""Set differences, null-safe anti joins, column profiles and code matching."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chunkwise.functions import names


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """SQL ``EXCEPT DISTINCT``: distinct rows of ``left`` absent from ``right``.

    Columns match by position; nulls equal nulls. Catalyst plans it as a
    distinct over a null-safe anti join, and adaptive execution broadcasts the
    right side when it turns out small.
    """
    return left.subtract(right)


def anti_join_null_safe(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows of ``left`` with no row of ``right`` equal on every ``(left, right)`` pair.

    Nulls compare equal (``<=>``); repeats of ``left`` are kept.
    """
    cond: Column | None = None
    for lc, rc in pairs:
        term = left[lc].eqNullSafe(right[rc])
        cond = term if cond is None else cond & term
    return left.join(right, cond, "left_anti")


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: rows, nulls, blank values (empty or only spaces) and distinct values.

    The table is unpivoted to ``(column_name, value)`` and counted per value
    first, so partial aggregation folds repeats before the shuffle and each
    column's distinct count is a plain count of its value groups. Columns are
    read one by one, so a task holds the values of one column only; a table that
    is costly to compute should be written first. Every column has a row, also
    when the table is empty.
    """
    cols = list(columns) if columns is not None else df.columns
    cells = reduce(
        DataFrame.union, (df.select(F.lit(c).alias("column_name"), names.col(c).cast("string").alias("value")) for c in cols))
    per_value = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    value = F.col("value")
    profile = per_value.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.sum(F.when(value.isNull(), F.col("n")).otherwise(0)).cast("long").alias("n_null"),
        F.sum(F.when(value.isNotNull() & (F.trim(value) == ""), F.col("n")).otherwise(0)).cast("long").alias("n_blank"),
        F.count(value).alias("n_distinct"),
    )
    every = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return every.join(profile, "column_name", "left").na.fill(0)


def unmatched_codes(values: DataFrame, value_col: str, codes: DataFrame, code_col: str) -> DataFrame:
    """Distinct values that equal no code exactly, with their rows and cleaned match.

    ``matched_code`` is the code equal to the value after trimming surrounding
    spaces and upper-casing, or null. Values are counted first, so the joins
    see one row per distinct value.
    """
    counted = values.groupBy(value_col).agg(F.count(F.lit(1)).alias("n_rows"))
    code_list = codes.select(F.col(code_col).alias("_code")).distinct()
    unknown = counted.join(code_list, counted[value_col] == code_list["_code"], "left_anti")
    cleaned = unknown.withColumn("_clean", F.upper(F.trim(F.col(value_col))))
    return cleaned.join(code_list, cleaned["_clean"] == code_list["_code"], "left").select(
        value_col, "n_rows", F.col("_code").alias("matched_code")
    )
