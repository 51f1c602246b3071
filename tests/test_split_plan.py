import pytest

from chunkwise.plans.split_plan import chunk_bounds, plan_split, seeded_weights


def sizes(n, weights):
    return [s for _c, _w, s, _lo, _hi in chunk_bounds(n, weights)]


@pytest.mark.parametrize(
    "n, weights, expected",
    [
        (100, [10, 35, 5, 30, 20], [10, 35, 5, 30, 20]),
        (10, [1, 1, 1], [3, 3, 4]),
        (10, [1, 1, 2], [2, 2, 6]),  # half to even: 2.5 -> 2
        (3, [100, 100, 100, 100, 1], [1, 1, 1, 0, 0]),  # boundaries clamp at N
        (2, [1, 1, 1, 1, 1], [0, 0, 0, 0, 2]),
        (0, [1, 2, 3], [0, 0, 0]),
        (7, [5], [7]),
        (15000, [93, 54, 31, 59, 11], [5625, 3266, 1875, 3569, 665]),
    ],
)
def test_sizes(n, weights, expected):
    assert sizes(n, weights) == expected


def test_bounds_are_contiguous():
    plan = chunk_bounds(1001, [3, 1, 4, 1, 5, 9, 2, 6])
    assert plan[0][3] == 0 and plan[-1][4] == 1001
    for a, b in zip(plan, plan[1:]):
        assert a[4] == b[3]
    assert all(s >= 0 for _c, _w, s, _lo, _hi in plan)


@pytest.mark.parametrize("weights", [[], [1, 0], [2, -1], [1.5]])
def test_bad_weights_raise(weights):
    with pytest.raises(ValueError):
        chunk_bounds(10, weights)


def test_seeded_weights():
    assert seeded_weights(42, 5) == [93, 54, 31, 59, 11]
    assert seeded_weights(42, 5) != seeded_weights(43, 5)
    with pytest.raises(ValueError):
        seeded_weights(42, 0)


def test_plan_frame(spark):
    rows = plan_split(spark, 10, [1, 1, 2]).orderBy("chunk_id").collect()
    assert [(r.chunk_id, r.size, r.lo, r.hi) for r in rows] == [(1, 2, 0, 2), (2, 2, 2, 4), (3, 6, 4, 10)]


def test_split_with_dotted_and_spaced_names(spark, tmp_path):
    from pyspark.sql import functions as F

    from chunkwise.operators.duplicates import repeated_rows
    from chunkwise.operators.position import text_order
    from chunkwise.operators.relational import null_profile
    from chunkwise.plans.split import split_table

    # Made-up rows for the test, with awkward column names.
    df = spark.createDataFrame([("a", "1"), ("b", None), ("a", "1"), ("c", "2")], "`a.b` string, `Unique Key` string")
    result = split_table(df, [1, 1], text_order(df.columns), str(tmp_path / "out"), str(tmp_path / "work"))
    back = sorted(tuple(r) for r in result.read(spark).collect())
    assert back == [("a", "1", 1), ("b", None, 2), ("c", "2", 2)]  # positions: a a b c; chunk 2 starts at 2
    assert repeated_rows(df).count() == 1
    assert {r.column_name for r in null_profile(df).collect()} == {"a.b", "Unique Key"}
