"""Jobs over ``user_records``: the rows written by runs of the user generator."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.functions.labels import composite_key
from chunkwise.functions.money import exact_cents
from chunkwise.jobs.common import DEFAULT_WEIGHTS, read_table, table_path
from chunkwise.operators.position import REPEAT, join_offsets, source_row_ids, source_row_order, with_positions
from chunkwise.plans.pipeline import copy_dataset
from chunkwise.plans.split_plan import check_weights, chunk_lows, chunk_of
from chunkwise.workspace import fresh_dir, qualify, remove_staged

TABLE = "user_records"

# Equivalent SQL (DuckDB) for the copy: the rows themselves.
URI_IO_SQL = "SELECT * FROM user_records"
# Equivalent SQL (DuckDB) for the computed columns.
ADD_COLUMNS_SQL = """
SELECT dataset, user_id, name, age, salary,
       round_even(salary::DOUBLE * 100, 0)::BIGINT AS salary_cents,
       dataset || '#' || user_id AS user_key
FROM user_records"""
# Equivalent SQL (DuckDB) for the per-dataset summary.
DATASET_ROW_COUNTS_SQL = """
WITH v AS (SELECT dataset, user_id, name, age, salary, count(*) AS c FROM user_records GROUP BY ALL)
SELECT dataset, sum(c)::BIGINT AS n_rows, count(*) AS n_distinct_rows, min(user_id) AS min_user_id,
       max(user_id) AS max_user_id, sum(CASE WHEN age IS NULL THEN c ELSE 0 END)::BIGINT AS n_null_age
FROM v GROUP BY dataset"""
# Equivalent SQL (DuckDB) for the per-dataset split without repeats.
SPLIT_EACH_DATASET_SQL = """
WITH w(chunk_id, weight) AS (VALUES (1, 10), (2, 35), (3, 5), (4, 30), (5, 20)),
n AS (SELECT dataset, count(*) AS n FROM user_records GROUP BY dataset),
sizes AS (
  SELECT dataset, chunk_id,
         CASE WHEN chunk_id < 5 THEN round_even(weight::DOUBLE / 100 * n, 0)::BIGINT ELSE 0 END AS size, n
  FROM n, w),
starts AS (
  SELECT dataset, chunk_id,
         least(n, coalesce(sum(size) OVER (PARTITION BY dataset ORDER BY chunk_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS lo
  FROM sizes),
p AS (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY user_id, name, age NULLS FIRST, salary) - 1 AS pos
      FROM user_records),
f AS (SELECT dataset, user_id, name, age, salary, min(pos) AS pos FROM p GROUP BY ALL),
c AS (SELECT f.*, (SELECT max(chunk_id) FROM starts s WHERE s.dataset = f.dataset AND s.lo <= f.pos) AS chunk_id FROM f)
SELECT dataset, chunk_id::INTEGER AS chunk_id, count(*) AS n_rows, min(user_id) AS first_user_id,
       max(user_id) AS last_user_id
FROM c GROUP BY dataset, chunk_id"""


def user_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def add_money_and_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows unchanged plus ``salary_cents`` (exact, half to even) and ``user_key``."""
    df = user_records(spark, data_dir)
    return df.select(
        "*",
        exact_cents(F.col("salary")).alias("salary_cents"),
        composite_key(F.col("dataset"), F.col("user_id")).alias("user_key"),
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset: rows, distinct whole rows, id range and missing ages.

    Copies fold together in a first grouping, so distinct rows are a plain
    count of groups rather than a multi-column ``COUNT(DISTINCT)``.
    """
    df = user_records(spark, data_dir)
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    return versions.groupBy("dataset").agg(
        F.sum("_c").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.min("user_id").alias("min_user_id"),
        F.max("user_id").alias("max_user_id"),
        F.sum(F.when(F.col("age").isNull(), F.col("_c")).otherwise(0)).cast("long").alias("n_null_age"),
    )


def split_each_dataset(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[int] = DEFAULT_WEIGHTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Split every dataset on its own into weighted chunks, all in one write.

    One global positioning orders rows by dataset and then by user_id, name,
    age (nulls first) and salary; a dataset's first position and row count
    (one row per dataset) turn global positions into positions within the
    dataset and give each dataset its own plan. Those few rows go to the tasks,
    so a dataset with most of the rows is not gathered in one. Repeated rows are
    kept once.
    """
    check_weights(weights)
    df = user_records(spark, data_dir)
    cols = df.columns
    order = [
        F.col("dataset").asc_nulls_first(),
        F.col("user_id").asc_nulls_first(),
        F.col("name").asc_nulls_first(),
        F.col("age").asc_nulls_first(),
        F.col("salary").asc_nulls_first(),
    ] + source_row_order()
    work = fresh_dir(spark, "users-order")
    positioned = with_positions(source_row_ids(df), order, work, repeats_of=cols)
    frame = positioned.frame
    starts = frame.groupBy("dataset").agg(F.min("pos").alias("_start"), F.count(F.lit(1)).alias("_n"))
    firsts = frame.where(~F.col(REPEAT))
    lows = chunk_lows(F.col("_n"), weights)
    chunked = join_offsets(firsts, starts, ["dataset"], starts.count()).select(
        *cols, chunk_of(F.col("pos") - F.col("_start"), lows).alias("chunk_id")
    )
    dest = out_dir or fresh_dir(spark, "users-chunks")
    (
        chunked.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("dataset", "chunk_id")
        .parquet(dest)
    )
    remove_staged(spark, work)
    back = spark.read.schema(chunked.schema).parquet(dest)
    return back.groupBy("dataset", "chunk_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("user_id").alias("first_user_id"),
        F.max("user_id").alias("last_user_id"),
    )


def copy_by_uri(spark: SparkSession, data_dir: str, dst_uri: str | None = None) -> DataFrame:
    """Copy user_records between URIs as Parquet and read the copy back.

    The source is addressed by its fully qualified URI (``file:`` here, any
    scheme the session's Hadoop configuration supports elsewhere).
    """
    src = qualify(spark, table_path(data_dir, TABLE))
    dst = dst_uri or qualify(spark, fresh_dir(spark, "users-copy"))
    copy_dataset(spark, src, dst, "parquet")
    return spark.read.parquet(dst)
