"""Property tests: plan laws, CSV round trips, split laws under any partitioning."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chunkwise.operators.position import text_order
from chunkwise.plans.split import split_table
from chunkwise.plans.split_plan import chunk_bounds
from chunkwise.sources.csv_text import split_records


@given(st.integers(0, 10**7), st.lists(st.integers(1, 1000), min_size=1, max_size=60))
def test_plan_laws(n, weights):
    plan = chunk_bounds(n, weights)
    assert [c for c, *_ in plan] == list(range(1, len(weights) + 1))
    assert all(size >= 0 for _c, _w, size, _lo, _hi in plan)
    assert sum(size for _c, _w, size, _lo, _hi in plan) == n
    assert plan[0][3] == 0 and plan[-1][4] == n
    assert all(a[4] == b[3] for a, b in zip(plan, plan[1:]))


FIELD = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab ,"\n\r\tÄ—x')), min_size=1, max_size=8))


def to_csv(records):
    def field(v):
        if v is None:
            return ""
        if any(ch in v for ch in ',"\n\r'):
            return '"' + v.replace('"', '""') + '"'
        return v

    return "".join(",".join(field(v) for v in rec) + "\r\n" for rec in records)


@given(st.lists(st.lists(FIELD, min_size=2, max_size=2), min_size=1, max_size=20))
def test_csv_round_trip(records):
    # Made-up field values for the test. Two-field records never serialize as a
    # blank line (an all-null record is a lone comma), so every record comes back.
    text = "h1,h2\r\n" + to_csv(records)
    parsed, broken = split_records(text)
    assert not broken
    assert parsed == [["h1", "h2"]] + records


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 3)), min_size=0, max_size=40),
    weights=st.lists(st.integers(1, 9), min_size=1, max_size=6),
    parts=st.integers(1, 5),
)
def test_split_laws(spark, tmp_path_factory, rows, weights, parts):
    base = tmp_path_factory.mktemp("split")
    df = spark.createDataFrame(rows, "k string, v int").repartition(parts)
    order = text_order(["k", "v"])
    keep = split_table(df, weights, order, str(base / "keep"), str(base / "wk"), duplicates="keep")
    got = [tuple(r) for r in keep.read(spark).collect()]
    assert Counter((k, v) for k, v, _c in got) == Counter(rows)  # lossless
    ordered = sorted(rows, key=lambda r: ("" if r[0] is None else "\x01" + r[0], str(r[1])))
    plan = chunk_bounds(len(rows), weights)
    expected_keep = Counter(
        (k, v, max(c for c, _w, _s, lo, _h in plan if lo <= p)) for p, (k, v) in enumerate(ordered)
    )
    assert Counter(got) == expected_keep
    first = split_table(df, weights, order, str(base / "first"), str(base / "wf"))
    got_first = [tuple(r) for r in first.read(spark).collect()]
    seen, expected_first = set(), Counter()
    for p, (k, v) in enumerate(ordered):
        if (k, v) not in seen:
            seen.add((k, v))
            expected_first[(k, v, max(c for c, _w, _s, lo, _h in plan if lo <= p))] += 1
    assert Counter(got_first) == expected_first
    assert sum(first.written.values()) == len(set(rows))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 2)), min_size=1, max_size=30),
    weights=st.lists(st.integers(1, 9), min_size=1, max_size=5),
)
def test_first_copies_from_keep_equal_first_split(spark, tmp_path_factory, rows, weights):
    from chunkwise.plans.split import first_copies_of

    base = tmp_path_factory.mktemp("firsts")
    df = spark.createDataFrame(rows, "k string, v int").repartition(3)
    order = text_order(["k", "v"])
    keep = split_table(df, weights, order, str(base / "keep"), str(base / "wk"), duplicates="keep")
    derived = first_copies_of(keep, spark, str(base / "derived"))
    direct = split_table(df, weights, order, str(base / "first"), str(base / "wf"))
    assert Counter(tuple(r) for r in derived.read(spark).collect()) == Counter(tuple(r) for r in direct.read(spark).collect())
    assert derived.written == direct.written
