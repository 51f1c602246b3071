"""Audits of landed CSV extracts, run over the table of landed files.

``landed_files`` holds one row per landed file: ``file_id``, ``path`` (such
as ``raw/requests/yyyy/MM/dd/extract_N.csv``), ``landed_at`` and the whole
``content``. The audits read only what they need from each file (the first
line, a digest, the path) inside Spark; the quality summary also parses each
file once in a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.jobs.common import read_table

TABLE = "landed_files"
# The header the extracts are declared to have, in order.
EXPECTED_HEADER = [
    "unique_key", "created_date", "closed_date", "agency", "agency_name", "complaint_type",
    "incident_zip", "incident_address", "borough", "status", "resolution_description",
    "latitude", "longitude",
]
# Columns read from the extracts: the declared header plus the one extra column some files carry.
EXTRACT_COLUMNS = EXPECTED_HEADER + ["source_system"]

_EXPECTED_LIST = "[" + ", ".join(f"'{c}'" for c in EXPECTED_HEADER) + "]"
# Equivalent SQL (DuckDB) for files whose header differs from the declared one.
CSV_HEADER_DRIFT_SQL = f"""
WITH h AS (
  SELECT file_id, path,
         string_split(regexp_replace(regexp_replace(split_part(content, chr(10), 1), '^' || chr(65279), ''),
                                     chr(13) || '$', ''), ',') AS names,
         {_EXPECTED_LIST} AS exp
  FROM landed_files)
SELECT file_id, path,
       list_filter(exp, lambda x: NOT list_contains(names, x)) AS missing,
       list_filter(names, lambda x: NOT list_contains(exp, x)) AS extra,
       list_filter(names, lambda x: list_contains(exp, x)) <> list_filter(exp, lambda x: list_contains(names, x)) AS reordered
FROM h WHERE names <> exp"""
# Equivalent SQL (DuckDB) for files arriving two or more days after their extract day.
LATE_LANDED_FILES_SQL = """
WITH d AS (
  SELECT file_id, path, landed_at,
         try_strptime(regexp_extract(path, 'raw/requests/(\\d{4}/\\d{2}/\\d{2})/', 1), '%Y/%m/%d')::DATE AS extract_day
  FROM landed_files)
SELECT file_id, path, extract_day, landed_at,
       (date_diff('day', extract_day, (landed_at AT TIME ZONE 'UTC')::DATE))::INTEGER AS days_late
FROM d WHERE extract_day IS NOT NULL
  AND date_diff('day', extract_day, (landed_at AT TIME ZONE 'UTC')::DATE) >= 2"""
# Equivalent SQL (DuckDB) for files whose content repeats an earlier file.
DUPLICATE_LANDED_FILES_SQL = """
WITH r AS (
  SELECT file_id, path, landed_at, content,
         first_value(file_id) OVER (PARTITION BY content ORDER BY landed_at, file_id) AS original_file_id,
         first_value(path) OVER (PARTITION BY content ORDER BY landed_at, file_id) AS original_path
  FROM landed_files)
SELECT file_id, path, landed_at, original_file_id, original_path FROM r WHERE file_id <> original_file_id"""


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def header_names(content: Column) -> Column:
    """Names in the first line of ``content``: no byte order mark, no trailing CR, split on commas."""
    first = F.substring_index(content, "\n", 1)
    first = F.regexp_replace(F.regexp_replace(first, "^\ufeff", ""), "\r$", "")
    return F.split(first, ",", -1)


def header_drift(files: DataFrame, expected: Sequence[str], content_col: str = "content") -> DataFrame:
    """Files whose header is not exactly ``expected``: missing, extra, reordered names."""
    exp = F.array(*[F.lit(c) for c in expected])
    names = F.col("_names")
    with_names = files.withColumn("_names", header_names(F.col(content_col)))
    return with_names.where(names != exp).select(
        "file_id",
        "path",
        F.filter(exp, lambda x: ~F.array_contains(names, x)).alias("missing"),
        F.filter(names, lambda x: ~F.array_contains(exp, x)).alias("extra"),
        (
            F.filter(names, lambda x: F.array_contains(exp, x))
            != F.filter(exp, lambda x: F.array_contains(names, x))
        ).alias("reordered"),
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files whose header differs from the declared extract header."""
    return header_drift(landed_files(spark, data_dir), EXPECTED_HEADER)


def repeated_files(files: DataFrame) -> DataFrame:
    """Files whose content repeats an earlier file (earliest ``landed_at``, then smaller id).

    Files are grouped by a SHA-256 digest and length, so only digests travel
    through the grouping; the contents of candidate pairs are then compared
    byte for byte, which keeps the result exact.
    """
    keyed = files.select(
        "file_id", "path", "landed_at", F.sha2(F.col("content"), 256).alias("_d"), F.length("content").alias("_l")
    )
    originals = keyed.groupBy("_d", "_l").agg(
        F.min(F.struct("landed_at", "file_id", "path")).alias("_o"), F.count(F.lit(1)).alias("_n")
    ).where(F.col("_n") > 1)
    pairs = keyed.join(originals, ["_d", "_l"]).where(F.col("file_id") != F.col("_o.file_id")).select(
        "file_id",
        "path",
        "landed_at",
        F.col("_o.file_id").alias("original_file_id"),
        F.col("_o.path").alias("original_path"),
    )
    content = files.select("file_id", "content")
    return (
        pairs.join(content, "file_id")
        .join(content.select(F.col("file_id").alias("original_file_id"), F.col("content").alias("_oc")), "original_file_id")
        .where(F.col("content") == F.col("_oc"))
        .select("file_id", "path", "landed_at", "original_file_id", "original_path")
    )


def duplicate_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files whose content exactly repeats an earlier landed file."""
    return repeated_files(landed_files(spark, data_dir))


def late_files(files: DataFrame, min_days: int = 2) -> DataFrame:
    """Files landed ``min_days`` or more UTC calendar days after the extract day in their path."""
    parts = F.regexp_extract("path", r"raw/requests/(\d{4})/(\d{2})/(\d{2})/", 0)
    day = F.try_to_date(F.regexp_extract("path", r"raw/requests/(\d{4}/\d{2}/\d{2})/", 1), "yyyy/MM/dd")
    landed_day = F.floor(F.unix_timestamp("landed_at") / 86400)
    epoch_day = F.datediff(F.col("extract_day"), F.lit("1970-01-01").cast("date"))
    dated = files.where(parts != "").select("file_id", "path", day.alias("extract_day"), "landed_at")
    return (
        dated.where(F.col("extract_day").isNotNull())
        .withColumn("days_late", (landed_day - epoch_day).cast("int"))
        .where(F.col("days_late") >= min_days)
    )


def late_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files that arrived two or more days after their extract day."""
    return late_files(landed_files(spark, data_dir))


def landing_summary(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per extract day: files, records, malformed records, broken, empty, re-delivered and late files.

    Each file's content is parsed once in a task (the same reader as the
    conversion); per-file counts are then one row per file, so the day totals
    are a small second aggregation. Files whose path names no extract day are
    counted under a null day.
    """
    from chunkwise.sources.landed import GOOD_KINDS, parse_csv_files

    parsed = parse_csv_files(files.select("path", "content"), columns)
    kind = F.col("kind")
    per_file = parsed.groupBy("path").agg(
        F.count_if(kind.isin(GOOD_KINDS)).alias("_records"),
        F.count_if(kind == "short").alias("_short"),
        F.count_if(kind == "long").alias("_long"),
        F.max((kind == "quoting").cast("int")).alias("_broken"),
    )
    day = F.try_to_date(F.regexp_extract("path", r"raw/requests/(\d{4}/\d{2}/\d{2})/", 1), "yyyy/MM/dd")
    landed_day = F.floor(F.unix_timestamp("landed_at") / 86400)
    epoch_day = F.datediff(F.col("extract_day"), F.lit("1970-01-01").cast("date"))
    meta = files.select("path", "landed_at", day.alias("extract_day")).withColumn(
        "_late", F.coalesce((landed_day - epoch_day) >= 2, F.lit(False))
    )
    joined = meta.join(per_file, "path", "left")
    return joined.groupBy("extract_day").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.coalesce(F.sum("_records"), F.lit(0)).cast("long").alias("n_records"),
        F.coalesce(F.sum("_short"), F.lit(0)).cast("long").alias("n_short"),
        F.coalesce(F.sum("_long"), F.lit(0)).cast("long").alias("n_long"),
        F.count_if(F.col("_broken") == 1).alias("n_quoting_files"),
        F.count_if(F.col("_records").isNull()).alias("n_empty_files"),
        F.count_if(F.col("path").endswith("_resent.csv")).alias("n_resent"),
        F.count_if(F.col("_late")).alias("n_late"),
    )


def landing_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of landed extracts per extract day."""
    return landing_summary(landed_files(spark, data_dir), EXTRACT_COLUMNS)
