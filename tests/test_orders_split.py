import glob

import duckdb
import pytest
from pyspark.sql import functions as F

from chunkwise.jobs import orders
from chunkwise.jobs.common import table_path
from chunkwise.plans.split import split_table
from chunkwise.sources import parquet
from chunkwise.workspace import list_names

from helpers import assert_same_rows, duck


def test_chunk_key_ranges_sf0001(spark, sf001):
    rows = sorted(tuple(r) for r in orders.chunk_key_ranges(spark, sf001).collect())
    assert rows == [(1, 150, 0, 149), (2, 525, 150, 674), (3, 75, 675, 749), (4, 450, 750, 1199), (5, 300, 1200, 1499)]


def test_chunk_key_ranges_matches_sql(spark, sf01):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW orders AS SELECT * FROM '{table_path(sf01, 'orders')}'")
    expected = [tuple(r) for r in con.execute(orders.CHUNK_KEY_RANGES_SQL).fetchall()]
    got = sorted(tuple(r) for r in orders.chunk_key_ranges(spark, sf01).collect())
    assert got == expected


def test_split_by_price_is_exact(spark, sf001, scratch):
    """Positions along a non-key order, where a broken position would show."""
    from pyspark.sql import functions as F

    from chunkwise.plans.split import split_table

    df = spark.read.parquet(table_path(sf001, "orders")).repartition(7)
    result = split_table(
        df, [10, 35, 5, 30, 20], [F.col("o_totalprice").asc(), F.col("o_orderkey").asc()],
        f"{scratch}/out", f"{scratch}/work", duplicates="keep",
    )
    got = {r.o_orderkey: r.chunk_id for r in result.read(spark).collect()}
    con = duckdb.connect()
    expected = dict(con.execute(
        f"""SELECT o_orderkey, 1 + (p >= 150)::INT + (p >= 675)::INT + (p >= 750)::INT + (p >= 1200)::INT
            FROM (SELECT o_orderkey, row_number() OVER (ORDER BY o_totalprice, o_orderkey) - 1 AS p
                  FROM '{table_path(sf001, 'orders')}')"""
    ).fetchall())
    assert got == expected
    assert result.written == {1: 150, 2: 525, 3: 75, 4: 450, 5: 300}


def test_regions_skip_empty_chunks(spark, sf001):
    rows = sorted(tuple(r) for r in orders.split_regions(spark, sf001).collect())
    assert [(k, c) for k, _n, c in rows] == [(0, 1), (1, 2), (2, 3), (3, 4), (4, 5)]


def test_rerun_leaves_only_new_chunks(spark, sf001):
    rows = sorted(tuple(r) for r in orders.rerun_with_fewer_chunks(spark, sf001).collect())
    assert rows == [(1, 500, 0, 499), (2, 500, 500, 999), (3, 500, 1000, 1499)]


def test_read_one_chunk(spark, sf001):
    df = orders.read_orders_chunk(spark, sf001, 3)
    keys = sorted(r.o_orderkey for r in df.collect())
    assert keys == list(range(675, 750))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "chunk_id" in plan


def test_empty_table_writes_readable_dataset(spark, scratch):
    from pyspark.sql import functions as F

    from chunkwise.plans.split import split_table

    empty = spark.createDataFrame([], "k long, v string")
    result = split_table(empty, [1, 2, 3], [F.col("k").asc()], f"{scratch}/out", f"{scratch}/work")
    back = result.read(spark)
    assert back.count() == 0
    assert back.columns == ["k", "v", "chunk_id"]
    assert result.written == {1: 0, 2: 0, 3: 0}
    assert list_names(spark, f"{scratch}/out") and not any(n.startswith("chunk_id=") for n in list_names(spark, f"{scratch}/out"))


@pytest.mark.parametrize("k, per_sketch", [(7, 3), (1200, 50_000)])
def test_every_chunk_is_counted_by_the_write(spark, sf001, scratch, monkeypatch, k, per_sketch):
    monkeypatch.setattr(parquet, "CHUNKS_PER_SKETCH", per_sketch)
    df = spark.read.parquet(table_path(sf001, "orders")).select("o_orderkey")
    result = split_table(df, [1] * k, [F.col("o_orderkey").asc()], f"{scratch}/out", f"{scratch}/work", duplicates="keep")
    sizes = {c: s for c, _w, s, _lo, _hi in result.plan}
    assert result.written == sizes and sum(sizes.values()) == 1500
    back = dict(result.read(spark).groupBy("chunk_id").count().collect())
    assert back == {c: n for c, n in sizes.items() if n}


def test_removing_repeats_keeps_the_number_of_files_low(spark, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(20_000).selectExpr("id DIV 2 AS n")
        result = split_table(df, [1] * 20, [F.col("n").asc()], f"{scratch}/out", f"{scratch}/work")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = glob.glob(f"{scratch}/out/chunk_id=*/*.parquet")
    assert sum(result.written.values()) == 10_000
    assert len(files) <= 8 + 20  # tasks + chunks, not tasks x chunks


@pytest.mark.parametrize(
    "job, sql",
    [
        (orders.orders_chunk_labels, orders.CHUNK_LABEL_SQL),
        (orders.read_orders_chunk, orders.CHUNK_PARTITION_READ_SQL),
        (orders.publish_orders_chunks, orders.PUBLISH_SQL),
        (orders.rerun_with_fewer_chunks, orders.SPLIT_RERUN_FEWER_CHUNKS_SQL),
        (orders.split_regions, orders.SKIP_EMPTY_CHUNKS_SQL),
        (orders.split_orders_seeded, orders.SPLIT_ORDERS_MANY_CHUNKS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_orders_jobs_match_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), duck(sf01, sql, ["orders", "region"]))
