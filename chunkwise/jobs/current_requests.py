"""From raw service requests to a monthly report: newest versions, clean values, counts.

A request key can occur several times, as its status moves on. The newest
version of each key makes up the current state; cleaning gives that state
types and one spelling; the report counts it by agency and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chunkwise.functions import names
from chunkwise.jobs.common import read_table
from chunkwise.jobs.requests import REQUEST_COLUMNS, TABLE
from chunkwise.operators.schema_check import DeclaredColumn, converted
from chunkwise.sources.parquet import overwrite_parquet
from chunkwise.workspace import fresh_dir, remove_staged

# Statuses from the oldest to the newest; any other value is older than all of them.
STATUS_ORDER = ["unspecified", "open", "pending", "assigned", "started", "in progress", "closed"]
# The forms in which dates arrive.
DATE_PATTERNS = ["MM/dd/yyyy hh:mm:ss a", "yyyy-MM-dd'T'HH:mm:ss.SSS", "MM/dd/yyyy"]
UPPER_COLUMNS = ["complaint_type", "incident_address"]
NUMBER_TYPES = {"latitude": "double", "longitude": "double", "bbl": "bigint"}
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 24 * MS_PER_HOUR


def _date_sql(text: str) -> str:
    return f"""CASE
      WHEN regexp_full_match({text}, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}} (AM|PM)')
        THEN try_strptime({text}, '%m/%d/%Y %I:%M:%S %p')
      WHEN regexp_full_match({text}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}')
        THEN try_strptime({text}, '%Y-%m-%dT%H:%M:%S.%g')
      WHEN regexp_full_match({text}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN try_strptime({text}, '%m/%d/%Y') END"""


# The newest version of each request key.
LATEST_VERSIONS_SQL = f"""
SELECT {", ".join(REQUEST_COLUMNS)} FROM service_requests
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY
  coalesce(list_position({STATUS_ORDER}, lower(trim(status, ' '))), 0) DESC,
  {_date_sql("closed_date")} DESC NULLS LAST,
  {", ".join(f"{c} DESC NULLS LAST" for c in REQUEST_COLUMNS)}) = 1"""


def _clean_sql(column: str) -> str:
    if column in ("unique_key", "agency_name"):
        return {"unique_key": "unique_key", "agency_name": "coalesce(a.agency_name, t.agency_name)"}[column]
    if column in ("created_date", "closed_date"):
        return _date_sql(f"t.{column}")
    if column in UPPER_COLUMNS:
        return f"upper(t.{column})"
    if column in ("latitude", "longitude"):
        return f"CASE WHEN try_cast(latitude AS DOUBLE) = 0 AND try_cast(longitude AS DOUBLE) = 0 THEN NULL ELSE try_cast({column} AS DOUBLE) END"
    return {
        "agency": "a.agency_code",
        "incident_zip": "CASE WHEN regexp_full_match(incident_zip, '\\d{5}(-\\d{4})?') THEN left(incident_zip, 5)"
                        " WHEN regexp_full_match(incident_zip, '\\d{4}') THEN '0' || incident_zip END",
        "bbl": "CASE WHEN regexp_full_match(bbl, '[+-]?[0-9]+') THEN try_cast(bbl AS BIGINT) END",
    }.get(column, f"t.{column}")


# The current state, typed and in one spelling.
CLEAN_REQUESTS_SQL = f"""
WITH latest AS ({LATEST_VERSIONS_SQL}),
t AS (SELECT unique_key, {", ".join(f"nullif(trim({c}, ' '), '') AS {c}" for c in REQUEST_COLUMNS[1:])} FROM latest)
SELECT {", ".join(f"{_clean_sql(c)} AS {c}" for c in REQUEST_COLUMNS)}
FROM t LEFT JOIN agencies a ON a.agency_code = upper(t.agency)"""

# Requests created, closed and open by agency and month, with the median hours to close.
AGENCY_MONTHS_SQL = f"""
WITH clean AS ({CLEAN_REQUESTS_SQL}),
r AS (SELECT agency, created_date AS created,
             CASE WHEN lower(status) = 'closed' THEN closed_date END AS closed
      FROM clean
      WHERE created_date IS NOT NULL AND (lower(status) IS DISTINCT FROM 'closed' OR closed_date >= created_date)),
months AS (SELECT unnest(generate_series(date_trunc('month', min(created)),
                                         date_trunc('month', greatest(max(created), max(closed))),
                                         INTERVAL 1 MONTH)) AS month FROM r),
grid AS (SELECT agency, month FROM (SELECT DISTINCT agency FROM r), months)
SELECT agency, month::DATE AS month,
       (SELECT count(*) FROM r WHERE r.agency IS NOT DISTINCT FROM g.agency
         AND date_trunc('month', created) = g.month) AS n_created,
       (SELECT count(*) FROM r WHERE r.agency IS NOT DISTINCT FROM g.agency
         AND date_trunc('month', closed) = g.month) AS n_closed,
       (SELECT count(*) FROM r WHERE r.agency IS NOT DISTINCT FROM g.agency
         AND created < g.month + INTERVAL 1 MONTH
         AND (closed IS NULL OR closed >= g.month + INTERVAL 1 MONTH)) AS n_open,
       (SELECT median(epoch_ms(closed) - epoch_ms(created)) / {MS_PER_HOUR}.0 FROM r
         WHERE r.agency IS NOT DISTINCT FROM g.agency AND date_trunc('month', closed) = g.month) AS median_hours
FROM grid g"""


def parsed_date(text: Column) -> Column:
    """Wall-clock time in UTC of text in exactly one of :data:`DATE_PATTERNS`; null for other text."""
    return F.coalesce(*[converted(text, DeclaredColumn("", "timestamp", pattern=p)) for p in DATE_PATTERNS])


def newest_versions(requests: DataFrame, key: str = "unique_key") -> DataFrame:
    """One row for each ``key``: the one furthest in status, then the one closed last.

    Rows that tie compare as text, column by column, so the result does not
    depend on the input's order. A grouped maximum finds them, and a key with
    very many rows costs one row from each map task.
    """
    status = F.array_position(F.array(*map(F.lit, STATUS_ORDER)), F.lower(F.trim("status")))
    row = F.struct(*names.cols(requests.columns))
    version = F.struct(F.coalesce(status, F.lit(0)).alias("status"), parsed_date(F.col("closed_date")).alias("closed"),
                       row.alias("row"))
    return requests.groupBy(names.col(key).alias("_key")).agg(F.max(version).alias("_newest")).select("_newest.row.*")


def latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of every service request, its columns unchanged."""
    return newest_versions(read_table(spark, data_dir, TABLE))


def _cleaned(requests: DataFrame, agencies: DataFrame) -> DataFrame:
    """The clean columns, and in ``_lost`` each present value that became null."""
    text = {c: F.nullif(F.trim(names.col(c)), F.lit("")) for c in requests.columns}
    known = agencies.select(F.col("agency_code").alias("_code"), F.col("agency_name").alias("_name"))
    joined = requests.join(known, F.upper(text["agency"]) == F.col("_code"), "left")

    zip_code = text["incident_zip"]
    clean = text | {
        "unique_key": F.col("unique_key"),
        "agency": F.col("_code"),
        "agency_name": F.coalesce("_name", text["agency_name"]),
        "incident_zip": F.when(zip_code.rlike(r"\A[0-9]{5}(-[0-9]{4})?\z"), F.left(zip_code, F.lit(5)))
        .when(zip_code.rlike(r"\A[0-9]{4}\z"), F.concat(F.lit("0"), zip_code)),
    }
    clean |= {c: F.upper(text[c]) for c in UPPER_COLUMNS}
    clean |= {c: parsed_date(text[c]) for c in ("created_date", "closed_date")}
    clean |= {c: converted(text[c], DeclaredColumn(c, t)) for c, t in NUMBER_TYPES.items()}
    nowhere = F.coalesce((clean["latitude"] == 0) & (clean["longitude"] == 0), F.lit(False))
    clean |= {c: F.when(~nowhere, clean[c]) for c in ("latitude", "longitude")}

    typed = joined.select(
        F.struct(*[clean[c].alias(c) for c in requests.columns]).alias("clean"), *names.cols(requests.columns)
    )
    can_fail = ["created_date", "closed_date", "agency", "incident_zip", *NUMBER_TYPES]
    lost = F.array(*[
        F.when(F.col(f"clean.{c}").isNull() & text[c].isNotNull(),
               F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c in can_fail
    ])
    return typed.select("clean.*", F.array_compact(lost).alias("_lost"))


def clean_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, lost_dir: str | None = None
) -> DataFrame:
    """The current state of all requests, typed and in one spelling, written as Parquet.

    Every request stays: a value that cannot be mended becomes null, and
    ``lost_dir`` lists it with its request key, column and original text. Both
    folders are replaced whole. Returns the clean table read back.
    """
    out = out_dir or fresh_dir(spark, "clean-requests")
    work = fresh_dir(spark, "clean-requests-work")
    _cleaned(latest_versions(spark, data_dir), read_table(spark, data_dir, "agencies")).write.parquet(work)
    staged = spark.read.parquet(work)
    overwrite_parquet(staged.drop("_lost"), out)
    overwrite_parquet(
        staged.select("unique_key", F.explode("_lost").alias("lost")).select("unique_key", "lost.*"),
        lost_dir or fresh_dir(spark, "clean-requests-lost"),
    )
    remove_staged(spark, work)
    return spark.read.parquet(out)


def _month(ms: Column) -> Column:
    """First day of the month, in UTC whatever the session's time zone."""
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(ms / MS_PER_DAY).cast("int")), "month")


def median_hours_to_close(closed: DataFrame) -> DataFrame:
    """Exact median of ``closed - created`` by ``agency`` and ``month``, in hours.

    Counts by whole hours show which hour holds the middle; only the durations
    within that hour are then put in order. So no task sorts all requests of a
    large agency.
    """
    group = ["agency", "month"]
    durations = closed.groupBy(*group, (F.col("closed") - F.col("created")).alias("ms")).agg(F.count("*").alias("n"))
    durations = durations.withColumn("hour", F.floor(F.col("ms") / MS_PER_HOUR))
    by_hour = durations.groupBy(*group, "hour").agg(F.sum("n").alias("n"))
    within = Window.partitionBy(*group)
    middle = (
        by_hour.withColumn("upto", F.sum("n").over(within.orderBy("hour")))
        .withColumn("total", F.sum("n").over(within))
        .select(F.col("agency").alias("_agency"), F.col("month").alias("_month"), F.col("hour").alias("_hour"),
                (F.col("upto") - F.col("n")).alias("before"), "upto",
                F.expr("(total + 1) div 2").alias("low"), F.expr("total div 2 + 1").alias("high"))
        .where("upto >= low AND before < high")
    )
    same = F.col("agency").eqNullSafe(F.col("_agency")) & (F.col("month") == F.col("_month"))
    ordered = Window.partitionBy(*group, "hour").orderBy("ms")
    return (
        durations.join(middle.drop("upto"), same & (F.col("hour") == F.col("_hour")))
        .withColumn("upto", F.col("before") + F.sum("n").over(ordered))
        .where("upto >= low AND upto - n < high")
        .groupBy(*group)
        .agg((F.avg("ms") / MS_PER_HOUR).alias("median_hours"))
    )


def agency_months(requests: DataFrame) -> DataFrame:
    """Requests created, closed and still open by agency and month, months without any included.

    ``requests`` has ``agency``, and ``created`` and ``closed`` as milliseconds
    (``closed`` null while open). Without requests there are no rows.
    """
    span = requests.agg(F.min("created"), F.greatest(F.max("created"), F.max("closed"))).first()
    first, last = (_month(F.lit(ms).cast("long")) for ms in span)
    none = F.lit(0).cast("long")
    no_median = F.lit(None).cast("double").alias("median_hours")
    months = F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month")
    calendar = requests.select("agency").distinct().select(
        "agency", months, none.alias("n_created"), none.alias("n_closed"), no_median
    )
    opened = requests.groupBy("agency", _month(F.col("created")).alias("month")).agg(F.count("*").alias("n_created"))
    done = requests.where("closed IS NOT NULL").withColumn("month", _month(F.col("closed")))
    finished = done.groupBy("agency", "month").agg(F.count("*").alias("n_closed"))
    parts = calendar
    for part in (opened, finished, median_hours_to_close(done)):
        parts = parts.unionByName(part, allowMissingColumns=True)
    counted = parts.groupBy("agency", "month").agg(
        F.sum("n_created").alias("n_created"), F.sum("n_closed").alias("n_closed"),
        F.max("median_hours").alias("median_hours"),
    )
    so_far = Window.partitionBy("agency").orderBy("month")
    n_open = F.sum(F.col("n_created") - F.col("n_closed")).over(so_far)
    return counted.select("agency", "month", "n_created", "n_closed", n_open.alias("n_open"), "median_hours")


def agency_monthly_report(spark: SparkSession, data_dir: str, left_out_dir: str | None = None) -> DataFrame:
    """Monthly figures of every agency, from the clean current state.

    Requests without a usable creation date, and closed ones without a usable
    closing date, cannot be placed in a month. ``left_out_dir`` receives their
    number by reason.
    """
    is_closed = F.coalesce(F.lower("status") == "closed", F.lit(False))
    reason = (
        F.when(F.col("created_date").isNull(), "no creation date")
        .when(is_closed & F.col("closed_date").isNull(), "closed without a date")
        .when(is_closed & (F.col("closed_date") < F.col("created_date")), "closed before its creation")
    )
    judged = clean_requests(spark, data_dir).withColumn("reason", reason)
    left_out = judged.where("reason IS NOT NULL").groupBy("reason").agg(F.count("*").alias("n_requests"))
    overwrite_parquet(left_out, left_out_dir or fresh_dir(spark, "monthly-report-left-out"))
    return agency_months(
        judged.where("reason IS NULL").select(
            "agency", F.unix_millis("created_date").alias("created"),
            F.when(is_closed, F.unix_millis("closed_date")).alias("closed"),
        )
    )
