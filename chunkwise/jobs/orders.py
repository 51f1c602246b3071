"""Split jobs over the ``orders`` and ``region`` tables, ordered by their keys.

Keys are unique, so the key alone is a total order and no tie-breaker is
needed; every row is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.jobs.common import DEFAULT_SEED, DEFAULT_WEIGHTS, read_table
from chunkwise.plans.versions import Publications
from chunkwise.plans.split import SplitResult, chunk_labels, chunk_summary, split_table
from chunkwise.plans.split_plan import seeded_weights
from chunkwise.sources.parquet import read_chunk, read_chunks
from chunkwise.workspace import fresh_dir, remove_staged

# Chunk sizes and key ranges of the five-way orders split, as plain SQL over a view ``orders``.
CHUNK_KEY_RANGES_SQL = """
WITH w(chunk_id, weight) AS (VALUES (1, 10), (2, 35), (3, 5), (4, 30), (5, 20)),
sizes AS (
  SELECT chunk_id,
         round_even(weight::DOUBLE / sum(weight) OVER () * (SELECT count(*) FROM orders), 0)::BIGINT AS size
  FROM w),
starts AS (SELECT chunk_id, sum(size) OVER (ORDER BY chunk_id) - size AS lo FROM sizes),
ranked AS (SELECT o_orderkey, row_number() OVER (ORDER BY o_orderkey) - 1 AS pos FROM orders),
placed AS (
  SELECT o_orderkey, max(chunk_id) AS chunk_id
  FROM ranked JOIN starts ON pos >= lo GROUP BY o_orderkey)
SELECT chunk_id, count(*) AS n_rows, min(o_orderkey) AS first_key, max(o_orderkey) AS last_key
FROM placed GROUP BY chunk_id ORDER BY chunk_id
"""



def _orders_chunks_sql(
    weights: list[int], table: str = "orders", key: str = "o_orderkey", weights_sql: str | None = None
) -> str:
    values = ", ".join(f"({i + 1}, {w})" for i, w in enumerate(weights))
    k = len(weights)
    w = weights_sql or f"SELECT * FROM (VALUES {values}) v(chunk_id, weight)"
    return f"""
WITH w(chunk_id, weight) AS ({w}),
n AS (SELECT count(*) AS n FROM {table}),
sizes AS (SELECT chunk_id, CASE WHEN chunk_id < {k}
                  THEN round_even(weight::DOUBLE / (SELECT sum(weight) FROM w) * (SELECT n FROM n), 0)::BIGINT
                  ELSE 0 END AS size FROM w),
starts AS (SELECT chunk_id, least((SELECT n FROM n), coalesce(sum(size) OVER (ORDER BY chunk_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS lo FROM sizes),
p AS (SELECT *, row_number() OVER (ORDER BY {key}) - 1 AS _pos FROM {table}),
c AS (SELECT * EXCLUDE (_pos), (SELECT max(chunk_id) FROM starts WHERE lo <= p._pos)::INTEGER AS chunk_id FROM p)"""


# Equivalent SQL (DuckDB): labels of the non-empty chunks of the five-way orders split.
CHUNK_LABEL_SQL = _orders_chunks_sql(DEFAULT_WEIGHTS) + """
SELECT DISTINCT chunk_id, 'orders_' || chunk_id AS label FROM c"""
# Equivalent SQL (DuckDB): the orders of chunk 3.
CHUNK_PARTITION_READ_SQL = _orders_chunks_sql(DEFAULT_WEIGHTS) + """
SELECT * EXCLUDE (chunk_id) FROM c WHERE chunk_id = 3"""
# Equivalent SQL (DuckDB): the published orders with their chunk ids.
PUBLISH_SQL = _orders_chunks_sql(DEFAULT_WEIGHTS) + """
SELECT * FROM c"""
# Equivalent SQL (DuckDB): what the destination holds after the three-way rerun.
SPLIT_RERUN_FEWER_CHUNKS_SQL = _orders_chunks_sql([1, 1, 1]) + """
SELECT chunk_id, count(*) AS n_rows, min(o_orderkey) AS first_key, max(o_orderkey) AS last_key FROM c GROUP BY chunk_id"""
# Equivalent SQL (DuckDB): fifty chunks with weights drawn from md5('42:weight:<i>').
SPLIT_ORDERS_MANY_CHUNKS_SQL = _orders_chunks_sql(
    [1] * 50,
    weights_sql="SELECT i, ('0x' || substr(md5('42:weight:' || i), 1, 12))::BIGINT % 100 + 1 FROM range(1, 51) t(i)",
) + """
SELECT c.chunk_id, w.weight::INTEGER AS weight, count(*) AS n_rows, min(o_orderkey) AS first_key,
       max(o_orderkey) AS last_key
FROM c JOIN w USING (chunk_id) GROUP BY c.chunk_id, w.weight"""
# Equivalent SQL (DuckDB): regions in eight equal chunks; empty chunks have no rows.
SKIP_EMPTY_CHUNKS_SQL = _orders_chunks_sql([1] * 8, "region", "r_regionkey") + """
SELECT r_regionkey, r_name, chunk_id FROM c"""

def split_orders(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[int] = DEFAULT_WEIGHTS,
    out_dir: str | None = None,
) -> SplitResult:
    """Split ``orders`` by ``o_orderkey`` into weighted chunks, written once."""
    orders = read_table(spark, data_dir, "orders")
    work = fresh_dir(spark, "orders-order")
    result = split_table(
        orders,
        weights,
        [F.col("o_orderkey").asc()],
        out_dir or fresh_dir(spark, "orders-chunks"),
        work,
        duplicates="keep",
    )
    remove_staged(spark, work)
    return result


def chunk_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and first and last order key of each chunk, read back from the write."""
    result = split_orders(spark, data_dir)
    return chunk_summary(result.read(spark), "o_orderkey")


def orders_chunk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label ``orders_<i>`` of each non-empty chunk of the orders split."""
    result = split_orders(spark, data_dir)
    return chunk_labels(result.read(spark), "orders")


def read_orders_chunk(spark: SparkSession, data_dir: str, chunk_id: int = 3) -> DataFrame:
    """The orders of one chunk, reading only that chunk's partition."""
    result = split_orders(spark, data_dir)
    return read_chunk(spark, result.path, result.schema, chunk_id).drop("chunk_id")


def publish_orders_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split orders in a work location, publish the chunks, read the publication."""
    work = fresh_dir(spark, "orders-work")
    publications = Publications(spark, fresh_dir(spark, "orders-published"))
    result = split_orders(spark, data_dir, out_dir=work)
    publications.publish(work)
    return publications.read(result.schema)


def rerun_with_fewer_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split into five chunks, then into three at the same place; summarise what is left."""
    dest = fresh_dir(spark, "orders-rerun")
    split_orders(spark, data_dir, DEFAULT_WEIGHTS, out_dir=dest)
    result = split_orders(spark, data_dir, [1, 1, 1], out_dir=dest)
    return chunk_summary(read_chunks(spark, dest, result.schema), "o_orderkey")


def split_orders_seeded(spark: SparkSession, data_dir: str, k: int = 50, seed: int = DEFAULT_SEED) -> DataFrame:
    """Split orders into ``k`` chunks of seeded weights; per chunk its weight and key range."""
    result = split_orders(spark, data_dir, seeded_weights(seed, k))
    summary = chunk_summary(result.read(spark), "o_orderkey")
    plan = result.plan_frame(spark).select("chunk_id", "weight")
    return summary.join(F.broadcast(plan), "chunk_id").select(
        "chunk_id", "weight", "n_rows", "first_key", "last_key"
    )


def split_regions(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Split ``region`` into ``k`` equal-weight chunks; empty chunks are not written."""
    region = read_table(spark, data_dir, "region")
    result = split_table(
        region,
        [1] * k,
        [F.col("r_regionkey").asc()],
        fresh_dir(spark, "region-chunks"),
        fresh_dir(spark, "region-order"),
        duplicates="keep",
    )
    return result.read(spark)
