"""Jobs over the ``service_requests`` table.

Row order: ``unique_key`` as text, then the other columns left to right as
text, nulls first, in byte order. Copies of a row tie on every column; the
Parquet file and row index of each row break the tie, so copies get
consecutive positions and a heavily repeated row still spreads over several
range partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.jobs.common import DEFAULT_SEED, DEFAULT_WEIGHTS, read_table
from chunkwise.operators.duplicates import bag_difference, first_occurrences, key_versions, repeated_rows
from chunkwise.operators.position import (
    REPEAT,
    Positioned,
    first_rows,
    source_row_ids,
    source_row_order,
    text_order,
    with_positions,
)
from chunkwise.operators.relational import anti_join_null_safe, except_distinct, null_profile, unmatched_codes
from chunkwise.plans.split import SplitResult, split_positioned
from chunkwise.plans.split_plan import chunk_bounds, chunk_of, plan_split, seeded_weights
from chunkwise.workspace import fresh_dir, remove_staged

TABLE = "service_requests"
# The table's columns, in order; used only by the equivalent SQL below.
REQUEST_COLUMNS = [
    "unique_key", "created_date", "closed_date", "agency", "agency_name", "complaint_type",
    "descriptor", "location_type", "incident_zip", "incident_address", "city", "borough",
    "status", "resolution_description", "latitude", "longitude", "bbl", "open_data_channel_type",
]
_COLS = ", ".join(REQUEST_COLUMNS)
_ORDER = ", ".join(f"{c} NULLS FIRST" for c in REQUEST_COLUMNS)
_BBL_ORDER = "bbl NULLS FIRST, " + ", ".join(f"{c} NULLS FIRST" for c in REQUEST_COLUMNS if c != "bbl")
_PLAN = """
w(chunk_id, weight) AS (VALUES (1, 10), (2, 35), (3, 5), (4, 30), (5, 20)),
n AS (SELECT count(*) AS n FROM service_requests),
sizes AS (
  SELECT chunk_id, weight,
         CASE WHEN chunk_id < (SELECT max(chunk_id) FROM w)
              THEN round_even(weight::DOUBLE / (SELECT sum(weight) FROM w) * (SELECT n FROM n), 0)::BIGINT
              ELSE 0 END AS size
  FROM w),
starts AS (
  SELECT chunk_id, weight,
         least((SELECT n FROM n),
               coalesce(sum(size) OVER (ORDER BY chunk_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS lo
  FROM sizes)"""

# Row count.
ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM service_requests"
# unique_key renamed to request_id.
RENAME_COLUMN_SQL = "SELECT unique_key AS request_id, " + ", ".join(REQUEST_COLUMNS[1:]) + " FROM service_requests"
# Every row with its 0-based position in the row order.
ROW_POSITION_SQL = f"SELECT {_COLS}, row_number() OVER (ORDER BY {_ORDER}) - 1 AS pos FROM service_requests"
# The first 1,000 rows in the row order.
HEAD_ROWS_SQL = f"SELECT {_COLS} FROM service_requests ORDER BY {_ORDER} LIMIT 1000"
# Distinct rows with their first position and copies.
DISTINCT_FIRST_SQL = f"""
SELECT {_COLS}, min(pos) AS first_pos, count(*) AS n_copies
FROM ({ROW_POSITION_SQL}) GROUP BY ALL"""
# Distinct rows first seen in positions N/3 .. N/3 + N/5 - 1.
SLICE_ROWS_SQL = f"""
WITH f AS ({DISTINCT_FIRST_SQL}), n AS (SELECT count(*) AS n FROM service_requests)
SELECT {_COLS}, first_pos FROM f
WHERE first_pos >= (SELECT n // 3 FROM n) AND first_pos < (SELECT n // 3 + n // 5 FROM n)"""
# Distinct rows first seen at or after position N/2.
REMAINING_ROWS_SQL = f"""
WITH f AS ({DISTINCT_FIRST_SQL}), n AS (SELECT count(*) AS n FROM service_requests)
SELECT {_COLS}, first_pos FROM f WHERE first_pos >= (SELECT n // 2 FROM n)"""
# The weighted split with one copy of each repeated row.
SPLIT_TABLE_SQL = f"""
WITH {_PLAN.strip()},
f AS ({DISTINCT_FIRST_SQL})
SELECT {_COLS}, (SELECT max(chunk_id) FROM starts WHERE lo <= f.first_pos)::INTEGER AS chunk_id FROM f"""
# The weighted split keeping every row.
SPLIT_TABLE_KEEP_DUPLICATES_SQL = f"""
WITH {_PLAN.strip()},
p AS ({ROW_POSITION_SQL})
SELECT {_COLS}, (SELECT max(chunk_id) FROM starts WHERE lo <= p.pos)::INTEGER AS chunk_id FROM p"""
# Rows per written chunk of the split without repeats.
CHUNK_COUNTS_SQL = f"SELECT chunk_id, count(*) AS n_rows FROM ({SPLIT_TABLE_SQL}) GROUP BY chunk_id"
# The split plan for the table's row count.
SPLIT_PLAN_SQL = f"""
WITH {_PLAN.strip()}
SELECT chunk_id::INTEGER AS chunk_id, weight::INTEGER AS weight,
       coalesce(lead(lo) OVER (ORDER BY chunk_id), (SELECT n FROM n)) - lo AS size, lo,
       coalesce(lead(lo) OVER (ORDER BY chunk_id), (SELECT n FROM n)) AS hi
FROM starts"""
# The split plan with five weights drawn from md5('42:weight:<i>').
SPLIT_SEEDED_WEIGHTS_SQL = SPLIT_PLAN_SQL.replace(
    "w(chunk_id, weight) AS (VALUES (1, 10), (2, 35), (3, 5), (4, 30), (5, 20))",
    "w(chunk_id, weight) AS (SELECT i, ('0x' || substr(md5('42:weight:' || i), 1, 12))::BIGINT % 100 + 1"
    " FROM range(1, 6) t(i))",
)
# Per planned chunk: label, planned rows, rows written, skipped.
CHUNK_MANIFEST_SQL = f"""
WITH plan AS ({SPLIT_PLAN_SQL}), written AS ({CHUNK_COUNTS_SQL})
SELECT plan.chunk_id, 'service_requests_' || plan.chunk_id AS label, plan.size AS planned_rows,
       coalesce(written.n_rows, 0) AS n_rows, coalesce(written.n_rows, 0) = 0 AS skipped
FROM plan LEFT JOIN written USING (chunk_id)"""
# Rows whose copies differ between the table and the split without repeats.
RECONCILE_SQL = f"""
SELECT {_COLS}, sum(s)::BIGINT AS n_source, sum(o)::BIGINT AS n_output
FROM (SELECT {_COLS}, 1 AS s, 0 AS o FROM service_requests
      UNION ALL SELECT {_COLS}, 0 AS s, 1 AS o FROM ({SPLIT_TABLE_SQL}))
GROUP BY ALL HAVING sum(s) <> sum(o)"""
# Per planned chunk of the split ordered by bbl first.
SPLIT_BY_SKEWED_KEY_SQL = f"""
WITH {_PLAN.strip()},
p AS (SELECT bbl, row_number() OVER (ORDER BY {_BBL_ORDER}) - 1 AS pos FROM service_requests),
c AS (SELECT bbl, (SELECT max(chunk_id) FROM starts WHERE lo <= p.pos) AS chunk_id FROM p)
SELECT w.chunk_id::INTEGER AS chunk_id, count(c.chunk_id) AS n_rows,
       count(c.chunk_id) FILTER (WHERE c.bbl IS NULL) AS n_null_bbl,
       count(c.chunk_id) FILTER (WHERE c.bbl = '4003170022') AS n_hot,
       min(c.bbl) AS first_bbl, max(c.bbl) AS last_bbl
FROM w LEFT JOIN c USING (chunk_id) GROUP BY w.chunk_id"""
# Rows occurring more than once.
DUPLICATE_ROWS_REPORT_SQL = f"SELECT {_COLS}, count(*) AS n_copies FROM service_requests GROUP BY ALL HAVING count(*) > 1"
# Keys with more than one distinct version of a row.
REPEATED_KEY_REPORT_SQL = f"""
WITH v AS (SELECT {_COLS}, count(*) AS c FROM service_requests GROUP BY ALL)
SELECT unique_key, sum(c)::BIGINT AS n_rows, count(*) AS n_versions,
       list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))) AS statuses
FROM v GROUP BY unique_key HAVING count(*) > 1"""
# Nulls, blanks and distinct values per column.
NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null, "
    f"count(*) FILTER (WHERE trim({c}, ' ') = '') AS n_blank, count(DISTINCT {c}) AS n_distinct FROM service_requests"
    for c in REQUEST_COLUMNS
)
# Distinct (agency, agency_name) pairs absent from agencies.
EXCEPT_DISTINCT_SQL = """
SELECT agency, agency_name FROM service_requests
EXCEPT SELECT agency_code, agency_name FROM agencies"""
# Requests whose agency code and name match no agencies row, nulls equal.
ANTI_JOIN_NULL_SAFE_SQL = """
SELECT unique_key, agency, agency_name FROM service_requests s
WHERE NOT EXISTS (SELECT 1 FROM agencies a WHERE a.agency_code IS NOT DISTINCT FROM s.agency
                  AND a.agency_name IS NOT DISTINCT FROM s.agency_name)"""
# Agency values that are not a known code, and their cleaned match.
UNKNOWN_AGENCY_CODES_SQL = """
SELECT s.agency, count(*) AS n_rows, any_value(a.agency_code) AS matched_code
FROM service_requests s LEFT JOIN agencies a ON a.agency_code = upper(trim(s.agency, ' '))
WHERE s.agency IS NULL OR s.agency NOT IN (SELECT agency_code FROM agencies)
GROUP BY s.agency"""

# Property number that holds a large share of rows, reported by the skewed split.
HOT_BBL = "4003170022"


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def positioned_requests(
    spark: SparkSession, data_dir: str, key_first: Sequence[str] = (), work_dir: str | None = None,
    mark_repeats: bool = False,
) -> tuple[Positioned, list[str]]:
    """service_requests with exact positions; ``key_first`` columns lead the order.

    ``mark_repeats`` adds ``_repeat``, true for every copy of a row but the first.
    """
    df = requests(spark, data_dir)
    cols = df.columns
    lead = list(key_first)
    order = text_order(lead + [c for c in cols if c not in lead]) + source_row_order()
    positioned = with_positions(
        source_row_ids(df), order, work_dir or fresh_dir(spark, "requests-order"), repeats_of=cols if mark_repeats else None)
    return positioned, cols


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row counted, repeats and mostly empty rows included."""
    return requests(spark, data_dir).agg(F.count(F.lit(1)).alias("n_rows"))


def rename_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """``unique_key`` renamed to ``request_id``; everything else unchanged."""
    df = requests(spark, data_dir)
    if "request_id" in df.columns:
        raise ValueError("service_requests already has a request_id column")
    return df.withColumnRenamed("unique_key", "request_id")


def row_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with its exact 0-based position ``pos`` in the table's row order."""
    positioned, cols = positioned_requests(spark, data_dir)
    return positioned.frame.select(*cols, "pos")


def first_requests(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` rows in the row order, repeats included."""
    df = requests(spark, data_dir)
    return first_rows(df, df.columns, n, fresh_dir(spark, "requests-first"))


def distinct_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct row once, with ``first_pos`` and ``n_copies``."""
    positioned, cols = positioned_requests(spark, data_dir)
    return first_occurrences(positioned.frame, cols)


def first_seen_between(spark: SparkSession, data_dir: str, lo: int | None = None, size: int | None = None) -> DataFrame:
    """Distinct rows first seen at positions ``lo .. lo+size-1`` (default N/3 and N/5)."""
    positioned, cols = positioned_requests(spark, data_dir, mark_repeats=True)
    n = positioned.n_rows
    lo = n // 3 if lo is None else lo
    size = n // 5 if size is None else size
    seen = positioned.frame.where(~F.col(REPEAT) & (F.col("pos") >= lo) & (F.col("pos") < lo + size))
    return seen.select(*cols, F.col("pos").alias("first_pos"))


def first_seen_from(spark: SparkSession, data_dir: str, lo: int | None = None) -> DataFrame:
    """Distinct rows first seen at or after position ``lo`` (default N/2): a split's last chunk."""
    positioned, cols = positioned_requests(spark, data_dir, mark_repeats=True)
    lo = positioned.n_rows // 2 if lo is None else lo
    return positioned.frame.where(~F.col(REPEAT) & (F.col("pos") >= lo)).select(*cols, F.col("pos").alias("first_pos"))


def split_requests(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[int] = DEFAULT_WEIGHTS,
    duplicates: str = "first",
) -> SplitResult:
    """Split service_requests into weighted chunks along the row order, written once."""
    work = fresh_dir(spark, "requests-order")
    positioned, cols = positioned_requests(spark, data_dir, work_dir=work, mark_repeats=duplicates == "first")
    result = split_positioned(
        positioned.frame, positioned.n_rows, weights, cols, fresh_dir(spark, "requests-chunks"),
        duplicates=duplicates,
    )
    remove_staged(spark, work)
    return result


def split_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split with one copy of each repeated row, read back with ``chunk_id``."""
    return split_requests(spark, data_dir).read(spark)


def split_keep_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lossless split, every row kept, read back with ``chunk_id``."""
    return split_requests(spark, data_dir, duplicates="keep").read(spark)


def chunk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every written chunk, counted in one pass over the partition column."""
    chunks = split_requests(spark, data_dir).read(spark)
    return chunks.groupBy("chunk_id").agg(F.count(F.lit(1)).alias("n_rows"))


def chunk_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per planned chunk: label, planned rows, rows written (from the write itself), skipped."""
    return split_requests(spark, data_dir).manifest(spark, TABLE)


def reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole rows whose copy counts differ between the table and its written chunks."""
    result = split_requests(spark, data_dir)
    source = requests(spark, data_dir)
    output = result.read(spark).drop("chunk_id")
    return bag_difference(source, output, source.columns)


def split_by_property(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[int] = DEFAULT_WEIGHTS,
    hot_bbl: str = HOT_BBL,
) -> DataFrame:
    """Per planned chunk of the split ordered by ``bbl`` first: rows, null and hot properties.

    The order continues with every other column and the source row, so one
    property's rows (or the many rows without one) still fall into many range
    partitions and may cross chunk boundaries.
    """
    positioned, _cols = positioned_requests(spark, data_dir, key_first=["bbl"])
    plan = chunk_bounds(positioned.n_rows, weights)
    lows = [lo for _c, _w, _s, lo, _h in plan]
    bbl = F.col("bbl")
    stats = (
        positioned.frame.select(chunk_of(F.col("pos"), lows).alias("chunk_id"), "bbl")
        .groupBy("chunk_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(bbl.isNull()).alias("n_null_bbl"),
            F.count_if(bbl == F.lit(hot_bbl)).alias("n_hot"),
            F.min(bbl).alias("first_bbl"),
            F.max(bbl).alias("last_bbl"),
        )
    )
    planned = plan_split(spark, positioned.n_rows, weights).select("chunk_id")
    return planned.join(F.broadcast(stats), "chunk_id", "left").select(
        "chunk_id",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_null_bbl", F.lit(0)).cast("long").alias("n_null_bbl"),
        F.coalesce("n_hot", F.lit(0)).cast("long").alias("n_hot"),
        "first_bbl",
        "last_bbl",
    )


def plan_requests_split(spark: SparkSession, data_dir: str, weights: Sequence[int] = DEFAULT_WEIGHTS) -> DataFrame:
    """The split plan for service_requests' row count."""
    n = requests(spark, data_dir).count()
    return plan_split(spark, n, weights)


def plan_seeded_split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, k: int = 5) -> DataFrame:
    """The split plan with ``k`` weights drawn from ``seed``."""
    return plan_requests_split(spark, data_dir, seeded_weights(seed, k))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows occurring more than once, with their number of copies."""
    return repeated_rows(requests(spark, data_dir))


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request keys carried by more than one distinct version of a row."""
    return key_versions(requests(spark, data_dir), "unique_key", "status")


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, blanks and distinct values of every column."""
    return null_profile(requests(spark, data_dir))


def agency_pairs_not_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (agency, agency_name) pairs that no agencies row carries exactly."""
    sr = requests(spark, data_dir).select("agency", "agency_name")
    ag = read_table(spark, data_dir, "agencies").select(
        F.col("agency_code").alias("agency"), "agency_name"
    )
    return except_distinct(sr, ag)


def rows_with_unlisted_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose agency code and name match no agencies row (nulls equal)."""
    sr = requests(spark, data_dir).select("unique_key", "agency", "agency_name")
    ag = read_table(spark, data_dir, "agencies").select("agency_code", F.col("agency_name").alias("a_name"))
    return anti_join_null_safe(sr, ag, [("agency", "agency_code"), ("agency_name", "a_name")])


def unknown_agency_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agency values that are not exactly a known code, and the code they match once cleaned."""
    sr = requests(spark, data_dir).select("agency")
    ag = read_table(spark, data_dir, "agencies")
    return unmatched_codes(sr, "agency", ag, "agency_code")
