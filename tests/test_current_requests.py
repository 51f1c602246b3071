import datetime
import os

import pytest

from chunkwise.jobs import current_requests as C
from chunkwise.jobs.requests import REQUEST_COLUMNS

from helpers import assert_same_rows, duck

TABLES = ["service_requests", "agencies"]
CASES = [
    (C.latest_versions, C.LATEST_VERSIONS_SQL),
    (C.clean_requests, C.CLEAN_REQUESTS_SQL),
    (C.agency_monthly_report, C.AGENCY_MONTHS_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, scale, job, sql):
    data_dir = os.path.join(data_root, scale)
    assert_same_rows(job(spark, data_dir), duck(data_dir, sql, TABLES))


def write_tables(spark, folder, rows):
    """Made-up requests, given as dictionaries, and one agency."""
    full = [tuple(r.get(c) for c in REQUEST_COLUMNS) for r in rows]
    schema = ", ".join(f"{c} string" for c in REQUEST_COLUMNS)
    spark.createDataFrame(full, schema).write.parquet(f"{folder}/service_requests.parquet")
    agency = [("DOT", "Transportation", True)]
    spark.createDataFrame(agency, "agency_code string, agency_name string, active boolean").write.parquet(
        f"{folder}/agencies.parquet"
    )


def test_newest_version_rules(spark, scratch):
    write_tables(spark, scratch, [
        {"unique_key": "1", "status": " closed", "closed_date": "01/02/2024"},
        {"unique_key": "1", "status": "Closed", "closed_date": "02/30/2024"},  # no such day
        {"unique_key": "1", "status": "In Progress", "closed_date": "01/02/2025"},
        {"unique_key": "2", "status": "Open", "city": "A"},
        {"unique_key": "2", "status": "Open", "city": "B"},
        {"unique_key": "2", "status": "Reopened", "city": "C"},
    ])
    rows = {r.unique_key: r for r in C.latest_versions(spark, scratch).collect()}
    assert len(rows) == 2
    assert rows["1"].closed_date == "01/02/2024"
    assert rows["2"].city == "B"


def test_lost_values_are_listed(spark, scratch):
    write_tables(spark, scratch, [
        {"unique_key": "1", "agency": " dot ", "agency_name": "x", "incident_zip": "1234", "latitude": "0",
         "longitude": "0.0", "closed_date": "TBD", "bbl": "12\n"},
        {"unique_key": "2", "agency": "??", "agency_name": " y ", "incident_zip": "01234-5678", "latitude": "0",
         "longitude": "5", "created_date": "2024-05-06T07:08:09.250", "city": " "},
    ])
    out, lost = f"{scratch}/out", f"{scratch}/lost"
    one, two = C.clean_requests(spark, scratch, out, lost).orderBy("unique_key").collect()
    assert (one.agency, one.agency_name, one.incident_zip, one.latitude) == ("DOT", "Transportation", "01234", None)
    assert (two.agency, two.agency_name, two.incident_zip, two.latitude, two.city) == (None, "y", "01234", 0.0, None)
    assert two.created_date == datetime.datetime(2024, 5, 6, 7, 8, 9, 250000)
    assert {tuple(r) for r in spark.read.parquet(lost).collect()} == {
        ("1", "latitude", "0"), ("1", "longitude", "0.0"), ("1", "closed_date", "TBD"), ("1", "bbl", "12\n"),
        ("2", "agency", "??"),
    }


def test_report_of_no_requests_is_empty(spark, scratch):
    write_tables(spark, scratch, [])
    assert C.agency_monthly_report(spark, scratch).collect() == []


def test_left_out_requests_are_counted(spark, scratch):
    write_tables(spark, scratch, [
        {"unique_key": "1", "status": "Open"},
        {"unique_key": "2", "status": "Closed", "created_date": "01/02/2024"},
        {"unique_key": "3", "status": "Closed", "created_date": "01/02/2024", "closed_date": "01/01/2024"},
        {"unique_key": "4", "status": "Open", "created_date": "01/02/2024", "closed_date": "01/01/2024"},
        {"unique_key": "5", "status": "Closed", "created_date": "01/02/2024", "closed_date": "03/02/2024"},
    ])
    left_out = f"{scratch}/left_out"
    report = C.agency_monthly_report(spark, scratch, left_out).orderBy("month").collect()
    assert [(r.month.month, r.n_created, r.n_closed, r.n_open, r.median_hours) for r in report] == [
        (1, 2, 0, 2, None), (2, 0, 0, 2, None), (3, 0, 1, 1, 1440.0),
    ]
    assert {tuple(r) for r in spark.read.parquet(left_out).collect()} == {
        ("no creation date", 1), ("closed without a date", 1), ("closed before its creation", 1),
    }
