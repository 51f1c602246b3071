import os
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from chunkwise.functions.money import exact_cents, round_to_cents
from chunkwise.jobs import generation as G
from chunkwise.jobs import users as U
from chunkwise.plans.generate import USER_NAMES, generate_users

from helpers import assert_same_rows, canon, duck


def exact_round_cents(x):
    """Nearest multiple of 0.01 to the exact binary value of x, ties to even, as float32."""
    q = Fraction(x) * 100
    fl = q.numerator // q.denominator
    rest = q - fl
    if rest > Fraction(1, 2) or (rest == Fraction(1, 2) and fl % 2 == 1):
        fl += 1
    return float(np.float32(float(Fraction(fl, 100))))


def test_generator_matches_sql(spark, sf001):
    got = generate_users(spark, 10000, 42, num_partitions=7)
    expected = duck(sf001, G.SYNTHETIC_USERS_10K_SQL, [])
    assert canon([tuple(r) for r in got.collect()]) == canon(expected)
    first = got.orderBy("user_id").limit(3).collect()
    assert [(r.user_id, r.name, r.age) for r in first] == [(0, "Charlie", 29), (1, "Eve", 24), (2, "Diana", 33)]


def test_generator_ignores_partitioning(spark):
    a = generate_users(spark, 5000, 7, num_partitions=1)
    b = generate_users(spark, 5000, 7, num_partitions=9)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = generate_users(spark, 5000, 8)
    assert a.exceptAll(c).count() > 0


def test_generator_plan_has_no_python_or_shuffle(spark):
    plan = generate_users(spark, 100, 42)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "Exchange" not in plan


def test_draw_laws(spark, sf01):
    n = G.request_count(spark, sf01)
    names = dict(G.draw_names(spark, sf01).groupBy("name").count().collect())
    assert set(names) == set(USER_NAMES)
    sd = (n * (1 / 6) * (5 / 6)) ** 0.5
    assert all(abs(c - n / 6) <= 5 * sd for c in names.values())
    ages = dict(G.draw_ages(spark, sf01).groupBy("age").count().collect())
    assert set(ages) == set(range(18, 61))
    sal = G.draw_salaries(spark, sf01)
    stats = sal.agg(F.min("salary"), F.max("salary"), F.avg("salary"), F.count("salary")).first()
    assert stats[0] >= 30000 and stats[1] <= 150000 and stats[3] == n
    se = (120000**2 / 12 / n) ** 0.5
    assert abs(stats[2] - 90000) <= 5 * se
    assert G.ids(spark, sf01, 3).count() == n
    assert G.ids(spark, sf01).agg(F.countDistinct("id"), F.min("id"), F.max("id")).first() == (n, 0, n - 1)


def test_udf_column(spark, sf001):
    rows = G.fill_with_function(spark, sf001).collect()
    assert rows and all(r.value == "x" for r in rows)
    none = G.fill_with_function(spark, sf001, lambda: None).collect()
    assert all(r.value is None for r in none)


@pytest.mark.parametrize("x", [2.675, 1.005, 0.125, 0.375, -2.675, 1e-9, 123456.785, 0.0, -0.005, 2.5e15])
def test_round_to_cents_exact(spark, x):
    got = spark.range(1).select(round_to_cents(F.lit(x).cast("double")).alias("v")).first().v
    assert got == exact_round_cents(x)


def test_round_to_cents_events(spark, data_root):
    for scale in ["sf0.01", "odd"]:
        d = os.path.join(data_root, scale)
        got = [tuple(r) for r in G.event_values_in_cents(spark, d).collect()]
        src = spark.read.parquet(os.path.join(d, "events.parquet")).select("event_id", "value").collect()
        expected = [(r.event_id, None if r.value is None else exact_round_cents(r.value)) for r in src]
        assert canon(got) == canon(expected)


def test_synthetic_users_and_datasets(spark, sf001):
    n = G.request_count(spark, sf001)
    users = G.synthetic_users(spark, sf001)
    assert users.count() == n and users.select("user_id").distinct().count() == n
    ds = G.synthetic_datasets(spark, sf001)
    sizes = dict(ds.groupBy("chunk_id").count().collect())
    from chunkwise.plans.split_plan import chunk_bounds

    assert sizes == {c: s for c, _w, s, _lo, _hi in chunk_bounds(n, [10, 35, 5, 30, 20]) if s}
    assert ds.drop("chunk_id").exceptAll(users).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_user_jobs_match_sql(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    assert_same_rows(U.add_money_and_key(spark, d), duck(d, U.ADD_COLUMNS_SQL, ["user_records"]))
    assert_same_rows(U.dataset_summary(spark, d), duck(d, U.DATASET_ROW_COUNTS_SQL, ["user_records"]))
    assert_same_rows(U.split_each_dataset(spark, d), duck(d, U.SPLIT_EACH_DATASET_SQL, ["user_records"]))


def test_copy_by_uri(spark, sf001):
    back = U.copy_by_uri(spark, sf001)
    src = U.user_records(spark, sf001)
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_exact_cents_on_float(spark):
    df = spark.createDataFrame([(0.125,), (131072.01,), (None,)], "s float")
    got = [r.c for r in df.select(exact_cents(F.col("s")).alias("c")).collect()]
    assert got == [12, 13107202, None]  # 131072.01 is stored as 131072.015625


def test_decimal_salaries_are_exact_cents(spark):
    from decimal import Decimal

    exact = generate_users(spark, 2000, 42, salary_type="decimal")
    assert dict(exact.dtypes)["salary"] == "decimal(8,2)"
    floats = generate_users(spark, 2000, 42)
    pairs = exact.select("user_id", F.col("salary").alias("d")).join(
        floats.select("user_id", F.col("salary").alias("f")), "user_id"
    ).collect()
    assert all(Decimal(30000) <= r.d <= Decimal(150000) for r in pairs)
    assert all(abs(float(r.d) - r.f) <= 0.008 for r in pairs)  # the float is the nearest 32-bit value
    with pytest.raises(ValueError):
        generate_users(spark, 10, 42, salary_type="double")


@pytest.mark.parametrize(
    "job, sql",
    [
        (G.ids, G.RANGE_SOURCE_SQL),
        (G.draw_names, G.RANDOM_CHOICE_SQL),
        (G.draw_ages, G.RANDOM_INT_SQL),
        (G.draw_salaries, G.RANDOM_UNIFORM_SQL),
        (G.fill_with_function, G.UDF_COLUMN_SQL),
        (G.synthetic_users, G.SYNTHETIC_USERS_SQL),
        (G.synthetic_datasets, G.SYNTHETIC_DATASETS_SQL),
        (U.copy_by_uri, U.URI_IO_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_generators_match_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), duck(sf01, sql, ["service_requests", "user_records"]))
