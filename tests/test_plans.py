"""Structural checks of the physical plans."""

import os
import uuid

from pyspark.sql import functions as F

from chunkwise.jobs import orders
from chunkwise.operators import position


def jobs_run(spark, fn):
    group = f"plan-check-{uuid.uuid4().hex[:8]}"
    spark.sparkContext.setJobGroup(group, group)
    try:
        fn()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_job_count_does_not_grow_with_k(spark, sf001):
    five = jobs_run(spark, lambda: orders.split_orders(spark, sf001, [10, 35, 5, 30, 20]))
    fifty = jobs_run(spark, lambda: orders.split_orders(spark, sf001, list(range(1, 51))))
    assert five == fifty


def test_positions_use_range_partitions_not_one_task(spark, sf001, tmp_path):
    from chunkwise.operators.position import _staged_sort

    df = spark.read.parquet(os.path.join(sf001, "orders.parquet"))
    ranged = df.repartitionByRange(F.col("o_totalprice").asc()).sortWithinPartitions(F.col("o_totalprice").asc())
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" in plan and "SinglePartition" not in plan
    staged = _staged_sort(df, [F.col("o_totalprice").asc()], str(tmp_path / "s"), 4)
    assert staged.select("_part").distinct().count() > 1


def test_first_rows_sort_only_what_is_needed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(position, "CUT_SAMPLE", 200)
    values = [None, "", "a", "é", "zz"] + [f"k{i % 700}" for i in range(3000)]
    df = spark.createDataFrame([(v, str(i % 3)) for i, v in enumerate(values)], "`k.k` string, v string").repartition(5)
    ordered = sorted(map(tuple, df.collect()), key=lambda r: (r[0] is not None, r))
    for n in (0, 1, 40, 2000, 3005, 9999):
        found = position.first_rows(df, ["k.k", "v"], n, str(tmp_path / f"w{n}"))
        assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, ordered[:n]))
    assert spark.read.parquet(str(tmp_path / "w40")).count() < 300


def test_chunk_read_prunes_partitions(spark, sf001):
    df = orders.read_orders_chunk(spark, sf001, 3)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(chunk_id" in plan and "(chunk_id" in plan
    assert df.count() == 75


def test_range_partitions_sized_from_input(spark, sf01, monkeypatch):
    from chunkwise.operators import position

    df = spark.read.parquet(os.path.join(sf01, "service_requests.parquet"))
    assert position.range_partition_count(df) is None  # small input: session default
    monkeypatch.setattr(position, "BYTES_PER_RANGE_PARTITION", 64 * 1024)
    n = position.range_partition_count(df)
    assert n is not None and n > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_repeats_are_dropped_without_another_shuffle(spark, tmp_path):
    from chunkwise.operators.position import REPEAT, text_order, with_positions

    nan, rows = float("nan"), []
    for value in (None, 0.5, nan):
        rows += [("a", value), (None, value), ("b", value)] * 30
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    order = [*text_order(["k", "v"]), F.rand(3)]  # the last part spreads copies over range partitions
    marked = with_positions(df, order, str(tmp_path / "w"), num_partitions=7, repeats_of=["k", "v"]).frame
    kept = marked.where(~F.col(REPEAT))
    assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.pos for r in kept.collect()) == list(range(0, 270, 30))
    assert kept.select(F.coalesce("k", F.lit("")), F.coalesce(F.col("v").cast("string"), F.lit(""))).distinct().count() == 9
