"""Comparison helpers shared by the tests."""

import datetime
import math

import duckdb


def canon(rows):
    """Rows as a sorted list of tuples; nulls sort first and floats compare as text."""

    def cell(v):
        if v is None:
            return (0, "")
        if isinstance(v, datetime.datetime) and v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        if isinstance(v, float):
            return (1, "nan" if math.isnan(v) else repr(v))
        if isinstance(v, (list, tuple)):
            return (1, repr([cell(x) for x in v]))
        return (1, repr(v))

    return sorted(tuple(cell(v) for v in r) for r in rows)


def duck(data_dir, sql, tables):
    """Run ``sql`` in DuckDB over the named Parquet tables of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.execute(sql).fetchall()


def assert_same_rows(df, expected):
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    assert canon(got) == canon(expected)
