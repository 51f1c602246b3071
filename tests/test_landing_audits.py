import os

import pytest

from chunkwise.jobs import landing as L

from helpers import assert_same_rows, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_and_repeated_files_match_sql(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    assert_same_rows(L.late_landed_files(spark, d), duck(d, L.LATE_LANDED_FILES_SQL, ["landed_files"]))
    assert_same_rows(L.duplicate_landed_files(spark, d), duck(d, L.DUPLICATE_LANDED_FILES_SQL, ["landed_files"]))
    assert_same_rows(L.csv_header_drift(spark, d), duck(d, L.CSV_HEADER_DRIFT_SQL, ["landed_files"]))


def test_header_drift(spark, sf01):
    rows = {r.file_id: r for r in L.csv_header_drift(spark, sf01).collect()}
    files = {r.file_id: r.content for r in L.landed_files(spark, sf01).collect()}
    for fid, content in files.items():
        first = content.split("\n", 1)[0].lstrip("﻿").rstrip("\r")
        names = first.split(",")
        if names == L.EXPECTED_HEADER:
            assert fid not in rows
            continue
        r = rows[fid]
        assert r.missing == [c for c in L.EXPECTED_HEADER if c not in names]
        assert r.extra == [c for c in names if c not in L.EXPECTED_HEADER]
        shared = [c for c in names if c in L.EXPECTED_HEADER]
        assert r.reordered == (shared != [c for c in L.EXPECTED_HEADER if c in names])


def test_header_drift_flags_case_and_spaces(spark):
    # Made-up landed files for the test.
    df = spark.createDataFrame(
        [(1, "p1", "a,b,c\n1,2,3"), (2, "p2", "﻿A,b, c\r\n"), (3, "p3", "b,a,c,d"), (4, "p4", "")],
        "file_id long, path string, content string",
    )
    got = {r.file_id: (r.missing, r.extra, r.reordered) for r in L.header_drift(df, ["a", "b", "c"]).collect()}
    assert got == {2: (["a", "c"], ["A", " c"], False), 3: ([], ["d"], True), 4: (["a", "b", "c"], [""], False)}
