import datetime
import os
import re

import pytest
from pyspark.sql import functions as F

from chunkwise.jobs import quality as Q
from chunkwise.operators.schema_check import DeclaredColumn, pattern_regex

from helpers import canon

INT_RE = re.compile(r"^[+-]?[0-9]+$")
DEC_RE = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
TS_RE = re.compile(r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)$")
RANGES = {"bigint": (-(2**63), 2**63 - 1), "int": (-(2**31), 2**31 - 1)}


def missing(v):
    return v is None or v.strip(" ") == ""


def convert(v, t):
    """Brute-force conversion: (ok, value)."""
    if t == "string":
        return True, v
    if t in RANGES:
        s = v.strip(" ")
        if not INT_RE.match(s):
            return False, None
        n = int(s)
        lo, hi = RANGES[t]
        return (lo <= n <= hi), n
    if t == "double":
        return (True, float(v)) if DEC_RE.match(v) else (False, None)
    if t == "timestamp":
        if not TS_RE.match(v):
            return False, None
        try:
            return True, datetime.datetime.strptime(v, "%m/%d/%Y %I:%M:%S %p")
        except ValueError:
            return False, None
    raise AssertionError(t)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root, spark):
    d = os.path.join(data_root, request.param)
    rows = [r.asDict() for r in spark.read.parquet(os.path.join(d, "service_requests.parquet")).collect()]
    declared = Q.declared_schema(spark, d, "service_requests")
    return d, rows, declared


def test_validate_schema(spark, case):
    d, rows, declared = case
    present = list(rows[0].keys())
    expected = []
    for c in declared:
        if c.name not in present:
            expected.append((c.name, "missing", c.spark_type, None, None, None))
            continue
        n_null = sum(missing(r[c.name]) for r in rows)
        n_bad = sum(not missing(r[c.name]) and not convert(r[c.name], c.spark_type)[0] for r in rows)
        expected.append((c.name, "ok", c.spark_type, n_null, n_bad, n_null if c.required else 0))
    for name in present:
        if name not in {c.name for c in declared}:
            expected.append((name, "extra", None, None, None, None))
    got = [tuple(r) for r in Q.validate_schema(spark, d).collect()]
    assert canon(got) == canon(expected)
    assert any(r[1] == "missing" for r in got)


def test_uncastable_values(spark, case):
    d, rows, declared = case
    counts = {}
    for c in declared:
        if c.spark_type == "string" or c.name not in rows[0]:
            continue
        for r in rows:
            v = r[c.name]
            if not missing(v) and not convert(v, c.spark_type)[0]:
                counts[(c.name, v)] = counts.get((c.name, v), 0) + 1
    got = [tuple(r) for r in Q.uncastable_values(spark, d).collect()]
    assert canon(got) == canon([k + (n,) for k, n in counts.items()])


def test_apply_declared_schema(spark, case):
    d, rows, declared = case
    expected = []
    n_fail = 0
    for r in rows:
        out, ok = [], True
        for c in declared:
            v = r.get(c.name)
            if v is None or missing(v):
                ok = ok and not c.required
                out.append(None)
                continue
            good, value = convert(v, c.spark_type)
            ok = ok and good
            out.append(value)
        if ok:
            expected.append(tuple(out))
        else:
            n_fail += 1
    got = Q.apply_declared_schema(spark, d)
    assert got.columns == [c.name for c in declared]
    assert dict(got.dtypes)["created_date"] == "timestamp" and dict(got.dtypes)["unique_key"] == "bigint"
    assert canon([tuple(r) for r in got.collect()]) == canon(expected)
    assert len(expected) + n_fail == len(rows)


def test_quarantine_completes_the_input(spark, case, tmp_path):
    d, rows, _ = case
    out, quarantine = str(tmp_path / "out"), str(tmp_path / "q")
    Q.apply_declared_schema(spark, d, out, quarantine)
    q = spark.read.parquet(quarantine)
    assert q.where(F.size("failing_columns") == 0).count() == 0
    assert spark.read.parquet(out).count() + q.count() == len(rows)


def test_pattern_regex():
    assert re.match(pattern_regex("MM/dd/yyyy hh:mm:ss a"), "04/25/2024 07:17:33 AM")
    assert not re.match(pattern_regex("MM/dd/yyyy hh:mm:ss a"), "4/25/2024 07:17:33 AM")
    assert re.match(pattern_regex("yyyy-MM-dd'T'HH:mm:ss.SSS"), "2024-06-05T14:34:33.000")


def test_missing_required_column_fails_load(spark):
    # A made-up one-column load for the test.
    df = spark.createDataFrame([("1",)], "a string")
    with pytest.raises(Q.MissingRequiredColumns):
        Q.check_required_present(df, [DeclaredColumn("a", "bigint", True), DeclaredColumn("b", "string", True)])


def test_timestamps_are_utc_wall_clock_in_any_session_zone(spark):
    from chunkwise.operators.schema_check import converted

    col = DeclaredColumn("t", "timestamp", False, "MM/dd/yyyy hh:mm:ss a")
    df = spark.createDataFrame([("03/10/2024 02:30:00 PM",), ("13/01/2024 01:00:00 AM",)], "t string")
    utc = [r.x for r in df.select(F.unix_timestamp(converted(F.col("t"), col)).alias("x")).collect()]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = [r.x for r in df.select(F.unix_timestamp(converted(F.col("t"), col)).alias("x")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    expected = int(datetime.datetime(2024, 3, 10, 14, 30, tzinfo=datetime.timezone.utc).timestamp())
    assert utc == other == [expected, None]
