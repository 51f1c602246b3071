"""Seeded synthetic user tables.

One projection over ``spark.range``: no shuffle and no Python worker. The same
``n`` and seed give the same rows under any partitioning, because each value
is drawn from the row's id (see :mod:`chunkwise.functions.random`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.functions.money import cents_to_float
from chunkwise.functions.random import random_cents, random_choice, random_int
from chunkwise.plans.split_plan import chunk_bounds, chunk_of
from chunkwise.sources.parquet import write_chunks

# The generator's first names, drawn uniformly.
USER_NAMES = ["Alice", "Bob", "Charlie", "Diana", "Eve", "Frank"]
# Ages are drawn from this closed range.
AGE_MIN, AGE_MAX = 18, 60
# Salaries are whole cents in this closed range (30,000.00 to 150,000.00).
SALARY_MIN_CENTS, SALARY_MAX_CENTS = 3_000_000, 15_000_000

USER_SCHEMA = "user_id bigint, name string, age int, salary float"


def id_range(spark: SparkSession, n: int, num_partitions: int | None = None) -> DataFrame:
    """Ids ``0..n-1`` in a column ``id``; the partition count changes nothing else."""
    if n < 0:
        raise ValueError("n must be >= 0")
    if num_partitions:
        return spark.range(0, n, 1, num_partitions)
    return spark.range(0, n)


def generate_users(
    spark: SparkSession,
    n: int,
    seed: int,
    *,
    names: Sequence[str] = USER_NAMES,
    num_partitions: int | None = None,
    salary_type: str = "float",
) -> DataFrame:
    """``n`` users: user_id 0..n-1, name, age 18..60 and salary in whole cents.

    ``salary_type`` is ``float`` (32-bit, the stored format; above 131,072 it
    cannot tell every cent apart) or ``decimal`` (``DECIMAL(8,2)``, exact).
    """
    uid = F.col("id")
    cents = random_cents(SALARY_MIN_CENTS, SALARY_MAX_CENTS, seed, uid, "salary")
    if salary_type == "float":
        salary = cents_to_float(cents)
    elif salary_type == "decimal":
        salary = (cents.cast("decimal(10,0)") / F.lit(100)).cast("decimal(8,2)")
    else:
        raise ValueError("salary_type must be 'float' or 'decimal'")
    return id_range(spark, n, num_partitions).select(
        uid.alias("user_id"),
        random_choice(list(names), seed, uid, "name").alias("name"),
        random_int(AGE_MIN, AGE_MAX, seed, uid, "age").alias("age"),
        salary.alias("salary"),
    )


def write_user_datasets(
    spark: SparkSession,
    n: int,
    weights: Sequence[int],
    seed: int,
    out_dir: str,
    *,
    num_partitions: int | None = None,
) -> dict[int, int]:
    """Generate ``n`` users and write them as ``len(weights)`` weighted datasets.

    The id is already the position, so dataset numbers follow from the split
    plan without sorting; all datasets are written in one partitioned write and
    empty ones get no directory. Returns the rows per dataset.
    """
    plan = chunk_bounds(n, weights)
    users = generate_users(spark, n, seed, num_partitions=num_partitions)
    lows = [lo for _c, _w, _s, lo, _h in plan]
    chunked = users.select(chunk_of(F.col("user_id"), lows).alias("chunk_id"), "user_id", "name", "age", "salary")
    return write_chunks(chunked, out_dir, len(plan))
