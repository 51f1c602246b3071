from collections import Counter

import pytest

from chunkwise.operators import duplicates
from chunkwise.operators.duplicates import bag_difference

A, B, C = ("a", None, 1.5), (None, "a", 1.5), ("é.", "", None)


@pytest.mark.parametrize("groups", [1, 2, 1 << 20])
def test_copies_are_compared_by_whole_rows(spark, monkeypatch, groups):
    monkeypatch.setattr(duplicates, "ROW_GROUPS", groups)
    many = [(str(i), "same", float(i)) for i in range(500)]
    left = [A, A, C, C, C] + many
    for right in (left[::-1], [B, B, C, C, C] + many, [A, A, A, C, C] + many, many[1:], []):
        x, y = (spark.createDataFrame(rows, "`x.y` string, z string, v double").repartition(3) for rows in (left, right))
        found = {tuple(r)[:3]: (r.n_source, r.n_output) for r in bag_difference(x, y).collect()}
        n, m = Counter(left), Counter(right)
        assert found == {row: (n[row], m[row]) for row in n | m if n[row] != m[row]}


def test_only_rows_of_differing_groups_are_shuffled(spark):
    left = spark.range(20_000).selectExpr("id", "repeat('x', 100) AS text")
    found = bag_difference(left, left.where("id <> 7").repartition(3))
    assert [tuple(r)[:1] + tuple(r)[2:] for r in found.collect()] == [(7, 1, 0)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftSemi") > plan.index("Aggregate [id")  # the selection lies below the grouping of rows


def test_group_sums_are_plain_integers(spark):
    left = spark.range(1000).selectExpr("id", "cast(id AS string) AS text")
    found = bag_difference(left, left.union(left.where("id = 5")))
    assert "decimal" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [(5, "5", 1, 2)]
