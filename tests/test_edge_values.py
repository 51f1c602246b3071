"""Values and sizes at the edge of what the checks and plans accept."""

import datetime

import pytest
from pyspark.sql import functions as F

from chunkwise.operators.relational import null_profile
from chunkwise.operators.schema_check import DeclaredColumn, converted
from chunkwise.plans.split_plan import chunk_bounds, chunk_of


def test_numbers_end_with_their_last_digit(spark):
    values = spark.createDataFrame([(" 12 ",), ("12\n",), ("1.5\n",)], "v string")
    for kind, expected in (("int", [12, None, None]), ("double", [None, None, None])):
        assert [r[0] for r in values.select(converted(F.col("v"), DeclaredColumn("v", kind))).collect()] == expected


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamps_are_utc_in_every_session(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        column = DeclaredColumn("v", "timestamp", pattern="MM/dd/yyyy hh:mm:ss a")
        skipped_hour = spark.createDataFrame([("03/10/2024 02:30:00 AM",)], "v string")
        seconds = skipped_hour.select(F.unix_micros(converted(F.col("v"), column))).first()[0] / 1e6
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert seconds == datetime.datetime(2024, 3, 10, 2, 30, tzinfo=datetime.timezone.utc).timestamp()


def test_profile_of_an_empty_table_has_every_column(spark):
    rows = null_profile(spark.createDataFrame([], "a int, b string")).collect()
    assert sorted(map(tuple, rows)) == [("a", 0, 0, 0, 0), ("b", 0, 0, 0, 0)]


def test_thousands_of_chunks(spark):
    lows = [lo for _, _, _, lo, _ in chunk_bounds(20_000, [1] * 5000)]
    found = spark.range(20_000).select((chunk_of(F.col("id"), lows) == F.floor(F.col("id") / 4) + 1).alias("right"))
    assert found.where("right").count() == 20_000
