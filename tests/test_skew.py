"""A row repeated for a third of the table must not land whole in one task."""

from pyspark.sql import functions as F

from chunkwise.operators.duplicates import first_occurrences
from chunkwise.operators.position import (
    _staged_sort,
    source_row_ids,
    source_row_order,
    text_order,
    with_positions,
)


def hot_table(spark, path):
    # Made-up rows for the test: 3,000 distinct rows plus 1,500 copies of one hot row.
    base = spark.range(3000).select(F.format_string("k%05d", "id").alias("k"), (F.col("id") % 7).cast("string").alias("v"))
    hot = spark.range(1500).select(F.lit("k01000").alias("k"), F.lit("3").alias("v"))
    base.unionByName(hot).repartition(6).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def test_hot_copies_spread_over_range_partitions(spark, tmp_path):
    df = hot_table(spark, str(tmp_path / "hot"))
    order = text_order(["k", "v"]) + source_row_order()
    staged = _staged_sort(source_row_ids(df), order, str(tmp_path / "staged"), 6)
    hot_parts = staged.where(F.col("k") == "k01000").select("_part").distinct().count()
    assert hot_parts > 1
    sizes = [r[1] for r in staged.groupBy("_part").count().collect()]
    assert max(sizes) < 0.5 * sum(sizes)


def test_hot_copies_get_consecutive_positions(spark, tmp_path):
    df = hot_table(spark, str(tmp_path / "hot"))
    order = text_order(["k", "v"]) + source_row_order()
    positioned = with_positions(source_row_ids(df), order, str(tmp_path / "pos"), num_partitions=6)
    assert positioned.n_rows == 4500
    hot = sorted(r.pos for r in positioned.frame.where(F.col("k") == "k01000").select("pos").collect())
    assert hot == list(range(1000, 2501))  # 1,000 keys before; 1,500 hot copies, then the key's own row
    firsts = {(r.k, r.v): (r.first_pos, r.n_copies) for r in first_occurrences(positioned.frame, ["k", "v"]).collect()}
    assert firsts[("k01000", "3")] == (1000, 1500)
    assert firsts[("k01000", "6")] == (2500, 1)
