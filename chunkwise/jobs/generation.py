"""Generator jobs. Their size is the row count of ``service_requests``.

Every draw is seeded and depends only on the row's id, so the same seed gives
the same table on any cluster layout.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkwise.functions.money import cents_to_float, round_to_cents
from chunkwise.functions.random import random_cents, random_choice, random_int, udf_column
from chunkwise.jobs.common import DEFAULT_SEED, DEFAULT_WEIGHTS, read_table
from chunkwise.plans.generate import (
    AGE_MAX,
    AGE_MIN,
    SALARY_MAX_CENTS,
    SALARY_MIN_CENTS,
    USER_NAMES,
    generate_users,
    id_range,
    write_user_datasets,
)
from chunkwise.sources.parquet import overwrite_parquet, read_chunks
from chunkwise.workspace import fresh_dir

# Equivalent SQL (DuckDB) for the first rows of the generator with seed 42, over ``range(10000)``.
SYNTHETIC_USERS_10K_SQL = """
SELECT i AS user_id,
       ['Alice', 'Bob', 'Charlie', 'Diana', 'Eve', 'Frank']
         [('0x' || substr(md5('42:name:' || i), 1, 12))::BIGINT % 6 + 1] AS name,
       (18 + ('0x' || substr(md5('42:age:' || i), 1, 12))::BIGINT % 43)::INTEGER AS age,
       ((3000000 + ('0x' || substr(md5('42:salary:' || i), 1, 12))::BIGINT % 12000001)::DOUBLE
         / 100)::FLOAT AS salary
FROM range(10000) t(i)
"""
# Ids 0..n-1 for n = the row count of service_requests.
RANGE_SOURCE_SQL = "SELECT range AS id FROM range((SELECT count(*) FROM service_requests))"
_IDS = "FROM range((SELECT count(*) FROM service_requests)) t(i)"
_NAME = (
    "['Alice', 'Bob', 'Charlie', 'Diana', 'Eve', 'Frank']"
    "[('0x' || substr(md5('42:name:' || i), 1, 12))::BIGINT % 6 + 1]"
)
_AGE = "(18 + ('0x' || substr(md5('42:age:' || i), 1, 12))::BIGINT % 43)::INTEGER"
_SALARY = "((3000000 + ('0x' || substr(md5('42:salary:' || i), 1, 12))::BIGINT % 12000001)::DOUBLE / 100)::FLOAT"
# Equivalent SQL (DuckDB) for the seed-42 draws, one id per service request.
RANDOM_CHOICE_SQL = f"SELECT i AS id, {_NAME} AS name {_IDS}"
RANDOM_INT_SQL = f"SELECT i AS id, {_AGE} AS age {_IDS}"
RANDOM_UNIFORM_SQL = f"SELECT i AS id, {_SALARY} AS salary {_IDS}"
UDF_COLUMN_SQL = f"SELECT i AS id, 'x' AS value {_IDS}"
SYNTHETIC_USERS_SQL = f"SELECT i AS user_id, {_NAME} AS name, {_AGE} AS age, {_SALARY} AS salary {_IDS}"
SYNTHETIC_DATASETS_SQL = f"""
WITH w(chunk_id, weight) AS (VALUES (1, 10), (2, 35), (3, 5), (4, 30), (5, 20)),
n AS (SELECT count(*) AS n FROM service_requests),
sizes AS (SELECT chunk_id, CASE WHEN chunk_id < 5 THEN round_even(weight::DOUBLE / 100 * (SELECT n FROM n), 0)::BIGINT
                                ELSE 0 END AS size FROM w),
starts AS (SELECT chunk_id, least((SELECT n FROM n), coalesce(sum(size) OVER (ORDER BY chunk_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS lo FROM sizes),
u AS ({SYNTHETIC_USERS_SQL})
SELECT (SELECT max(chunk_id) FROM starts WHERE lo <= u.user_id)::INTEGER AS chunk_id, u.* FROM u"""


def request_count(spark: SparkSession, data_dir: str) -> int:
    """Row count of service_requests, repeats included."""
    return read_table(spark, data_dir, "service_requests").count()


def ids(spark: SparkSession, data_dir: str, num_partitions: int | None = None) -> DataFrame:
    """Ids ``0..n-1``; the partition count changes nothing but the layout."""
    return id_range(spark, request_count(spark, data_dir), num_partitions)


def draw_names(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per id a first name, uniform over the six names."""
    return ids(spark, data_dir).select("id", random_choice(USER_NAMES, seed, F.col("id")).alias("name"))


def draw_ages(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per id an age, uniform over 18..60 with both ends included."""
    return ids(spark, data_dir).select("id", random_int(AGE_MIN, AGE_MAX, seed, F.col("id")).alias("age"))


def draw_salaries(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per id a salary in whole cents, uniform over 30,000.00..150,000.00, as FLOAT."""
    cents = random_cents(SALARY_MIN_CENTS, SALARY_MAX_CENTS, seed, F.col("id"))
    return ids(spark, data_dir).select("id", cents_to_float(cents).alias("salary"))


def fill_with_function(
    spark: SparkSession,
    data_dir: str,
    fn: Callable[[], object] = lambda: "x",
    return_type: T.DataType = T.StringType(),
) -> DataFrame:
    """Per id the result of calling ``fn()`` for that row (a Python UDF, the slow path)."""
    return ids(spark, data_dir).select("id", udf_column(fn, return_type).alias("value"))


def event_values_in_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``events.value`` rounded to the nearest hundredth of its exact value, as FLOAT."""
    events = read_table(spark, data_dir, "events")
    return events.select("event_id", round_to_cents(F.col("value")).alias("value_cents"))


def synthetic_users(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, out_dir: str | None = None) -> DataFrame:
    """Generate one user per service request, write them as Parquet, read them back."""
    dest = out_dir or fresh_dir(spark, "users")
    overwrite_parquet(generate_users(spark, request_count(spark, data_dir), seed), dest)
    return spark.read.parquet(dest)


def synthetic_datasets(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[int] = DEFAULT_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate users and write them as weighted datasets, one partition each."""
    dest = fresh_dir(spark, "user-datasets")
    write_user_datasets(spark, request_count(spark, data_dir), weights, seed, dest)
    schema = generate_users(spark, 0, seed).schema
    return read_chunks(spark, dest, schema).select("chunk_id", "user_id", "name", "age", "salary")
