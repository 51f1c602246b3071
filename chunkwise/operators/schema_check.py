"""Check text columns against a declared schema, and convert them.

A declared column has a Spark type name (``bigint``, ``int``, ``double``,
``float``, ``timestamp`` or ``string``), a ``required`` flag and, for
timestamps, a pattern such as ``MM/dd/yyyy hh:mm:ss a``. Values that are null
or empty after trimming spaces count as missing. A present value converts
when:

- bigint / int: an optional sign and digits, surrounding spaces allowed, in range;
- double / float: a decimal number with an optional exponent;
- timestamp: exactly the declared pattern, naming a real date and time;
- string: always.

Every check is a native column expression, so a whole report is one
aggregation pass with no Python in the data path.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The very end of a value; "$" also matches before a last line break.
_END = r"(?![\s\S])"
INTEGER_TEXT = r"^[+-]?[0-9]+" + _END
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?" + _END
_PATTERN_PARTS = {"y": r"\d", "M": r"\d", "d": r"\d", "H": r"\d", "h": r"\d", "m": r"\d", "s": r"\d", "S": r"\d"}


@dataclass(frozen=True)
class DeclaredColumn:
    name: str
    spark_type: str
    required: bool = False
    pattern: str | None = None


def pattern_regex(pattern: str) -> str:
    """A regular expression for text that has exactly the shape of a datetime pattern.

    Digit fields become that many digits, ``a`` becomes AM or PM and anything
    else (quoted or not) must appear literally.
    """
    out, i = [], 0
    while i < len(pattern):
        ch = pattern[i]
        j = i
        while j < len(pattern) and pattern[j] == ch:
            j += 1
        run = j - i
        if ch == "'":
            end = pattern.index("'", i + 1)
            out.append(re.escape(pattern[i + 1 : end]))
            j = end + 1
        elif ch in _PATTERN_PARTS:
            out.append(_PATTERN_PARTS[ch] + "{%d}" % run)
        elif ch == "a":
            out.append("(AM|PM)")
        else:
            out.append(re.escape(ch * run))
        i = j
    return "^" + "".join(out) + _END


def is_missing(value: Column) -> Column:
    return value.isNull() | (F.trim(value) == "")


def converted(value: Column, col: DeclaredColumn) -> Column:
    """The value in its declared type; null when missing or when it does not convert.

    Timestamps with a pattern are wall-clock times in UTC, whatever the
    session's time zone.
    """
    t = col.spark_type.lower()
    trimmed = F.trim(value)
    if t in ("bigint", "long", "int", "integer", "smallint", "tinyint"):
        target = {"long": "bigint", "integer": "int"}.get(t, t)
        return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast(target))
    if t in ("double", "float"):
        return F.when(value.rlike(DECIMAL_TEXT), value.try_cast(t))
    if t == "timestamp":
        if not col.pattern:
            return value.try_cast("timestamp")
        as_utc = F.try_to_timestamp(F.concat(value, F.lit(" +00:00")), F.lit(f"{col.pattern} xxx"))
        return F.when(value.rlike(pattern_regex(col.pattern)), as_utc)
    if t == "string":
        return value
    raise ValueError(f"unsupported declared type {col.spark_type!r}")


def fails(value: Column, col: DeclaredColumn) -> Column:
    """True for a present value that does not convert to the declared type."""
    if col.spark_type.lower() == "string":
        return F.lit(False)
    return ~is_missing(value) & converted(value, col).isNull()


def validation_report(df: DataFrame, declared: Sequence[DeclaredColumn]) -> list[tuple]:
    """One tuple per declared or present column, from a single aggregation pass.

    ``(column_name, status, declared_type, n_null, n_bad, n_required_missing)``
    with status ``ok``, ``missing`` (declared, absent) or ``extra`` (present,
    undeclared); counts are None unless the status is ``ok``.
    """
    present = list(df.columns)
    by_name = {c.name: c for c in declared}
    checked = [c for c in declared if c.name in present]
    aggs = []
    for i, c in enumerate(checked):
        v = F.col(f"`{c.name}`")
        aggs.append(F.count_if(is_missing(v)).alias(f"n{i}"))
        aggs.append(F.count_if(fails(v, c)).alias(f"b{i}"))
    counts = df.agg(*aggs).first() if aggs else None
    rows = []
    for c in declared:
        if c.name not in present:
            rows.append((c.name, "missing", c.spark_type, None, None, None))
    for i, c in enumerate(checked):
        n_null, n_bad = int(counts[f"n{i}"]), int(counts[f"b{i}"])
        rows.append((c.name, "ok", c.spark_type, n_null, n_bad, n_null if c.required else 0))
    for name in present:
        if name not in by_name:
            rows.append((name, "extra", None, None, None, None))
    return rows


def failing_values(df: DataFrame, declared: Sequence[DeclaredColumn]) -> DataFrame:
    """Per column and distinct failing value: ``column_name``, ``value``, ``n_rows``.

    Only columns whose type can fail are unpivoted, and values are counted per
    group with partial aggregation before the shuffle.
    """
    checked = [c for c in declared if c.name in df.columns and c.spark_type.lower() != "string"]
    if not checked:
        return df.sparkSession.createDataFrame([], "column_name string, value string, n_rows bigint")
    cells = F.array(
        *[
            F.struct(
                F.lit(c.name).alias("column_name"),
                F.col(f"`{c.name}`").alias("value"),
                fails(F.col(f"`{c.name}`"), c).alias("bad"),
            )
            for c in checked
        ]
    )
    return (
        df.select(F.explode(F.filter(cells, lambda s: s["bad"])).alias("cell"))
        .groupBy(F.col("cell.column_name").alias("column_name"), F.col("cell.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def classify(df: DataFrame, declared: Sequence[DeclaredColumn]) -> DataFrame:
    """The input columns, each declared column converted once, and the failing names.

    Adds ``_typed_<i>`` (declared column ``i`` in its type, null when missing
    or unconvertible) and ``_failing`` (names that make the row fail). Every
    conversion is computed once per row and reused for both the flag and the
    typed value.
    """
    typed = []
    for i, c in enumerate(declared):
        t = c.spark_type.lower()
        target = {"long": "bigint", "integer": "int"}.get(t, t)
        if c.name not in df.columns:
            typed.append(F.lit(None).cast(target).alias(f"_typed_{i}"))
            continue
        v = F.col(f"`{c.name}`")
        typed.append(F.when(~is_missing(v), converted(v, c)).cast(target).alias(f"_typed_{i}"))
    with_typed = df.select("*", *typed)
    flags = []
    for i, c in enumerate(declared):
        if c.name not in df.columns:
            if c.required:
                flags.append(F.lit(c.name))
            continue
        v = F.col(f"`{c.name}`")
        missing = is_missing(v)
        bad = (~missing & F.col(f"_typed_{i}").isNull()) if c.spark_type.lower() != "string" else F.lit(False)
        if c.required:
            bad = bad | missing
        flags.append(F.when(bad, F.lit(c.name)))
    failing = F.filter(F.array(*flags), lambda x: x.isNotNull()) if flags else F.array().cast("array<string>")
    return with_typed.withColumn("_failing", failing)


def typed_columns(declared: Sequence[DeclaredColumn]) -> list[Column]:
    """Select the converted columns of :func:`classify` under their declared names."""
    return [F.col(f"_typed_{i}").alias(c.name) for i, c in enumerate(declared)]
