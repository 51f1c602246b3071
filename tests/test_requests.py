import os

import pytest

from chunkwise.jobs import requests as R

from helpers import assert_same_rows, duck

TABLES = ["service_requests", "agencies"]

CASES = [
    (R.count_rows, R.ROW_COUNT_SQL),
    (R.rename_key, R.RENAME_COLUMN_SQL),
    (R.row_positions, R.ROW_POSITION_SQL),
    (R.first_requests, R.HEAD_ROWS_SQL),
    (R.distinct_first, R.DISTINCT_FIRST_SQL),
    (R.first_seen_between, R.SLICE_ROWS_SQL),
    (R.first_seen_from, R.REMAINING_ROWS_SQL),
    (R.split_distinct, R.SPLIT_TABLE_SQL),
    (R.split_keep_duplicates, R.SPLIT_TABLE_KEEP_DUPLICATES_SQL),
    (R.chunk_counts, R.CHUNK_COUNTS_SQL),
    (R.chunk_manifest, R.CHUNK_MANIFEST_SQL),
    (R.reconcile, R.RECONCILE_SQL),
    (R.split_by_property, R.SPLIT_BY_SKEWED_KEY_SQL),
    (R.plan_requests_split, R.SPLIT_PLAN_SQL),
    (R.plan_seeded_split, R.SPLIT_SEEDED_WEIGHTS_SQL),
    (R.duplicate_rows, R.DUPLICATE_ROWS_REPORT_SQL),
    (R.repeated_keys, R.REPEATED_KEY_REPORT_SQL),
    (R.profile_columns, R.NULL_PROFILE_SQL),
    (R.agency_pairs_not_listed, R.EXCEPT_DISTINCT_SQL),
    (R.rows_with_unlisted_agency, R.ANTI_JOIN_NULL_SAFE_SQL),
    (R.unknown_agency_codes, R.UNKNOWN_AGENCY_CODES_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, scale, job, sql):
    data_dir = os.path.join(data_root, scale)
    assert_same_rows(job(spark, data_dir), duck(data_dir, sql, TABLES))


def test_split_laws(spark, sf01):
    """Keep mode: chunk sizes equal the plan; first mode: one row per distinct row."""
    keep = R.split_requests(spark, sf01, duplicates="keep")
    assert keep.written == {c: s for c, _w, s, _lo, _hi in keep.plan}
    first = R.split_requests(spark, sf01)
    assert sum(first.written.values()) == R.requests(spark, sf01).distinct().count()
    assert all(first.written[c] <= s for c, _w, s, _lo, _hi in first.plan)


def test_positions_ignore_partitioning(spark, sf01):
    from chunkwise.operators.position import source_row_ids, text_order, with_positions, source_row_order

    df = R.requests(spark, sf01)
    base = R.row_positions(spark, sf01)
    shuffled = source_row_ids(df).repartition(13)
    again = with_positions(shuffled, text_order(df.columns) + source_row_order(), _tmp(spark))
    positions = sorted(r.pos for r in base.select("pos").collect())
    assert positions == list(range(df.count()))
    b = again.frame.select(*df.columns, "pos").exceptAll(base)
    assert b.count() == 0


def _tmp(spark):
    from chunkwise.workspace import fresh_dir

    return fresh_dir(spark, "test-positions")


def test_seeded_plan(spark, sf01):
    rows = R.plan_seeded_split(spark, sf01).orderBy("chunk_id").collect()
    assert [r.weight for r in rows] == [93, 54, 31, 59, 11]
    assert sum(r.size for r in rows) == 12000


def test_head_rows_edges(spark, sf001):
    assert R.first_requests(spark, sf001, 0).count() == 0
    assert R.first_requests(spark, sf001, 10**9).count() == R.requests(spark, sf001).count()


def test_profile_reads_columns_one_by_one(spark, sf001):
    plan = R.profile_columns(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<bbl:string>" in plan and "Generate" not in plan  # a task holds the values of one column
