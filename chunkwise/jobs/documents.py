"""Jobs over ``documents``, ``lineitem`` and the Parquet codec choice."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.jobs.common import DEFAULT_WEIGHTS, read_table
from chunkwise.operators.duplicates import first_by_value
from chunkwise.plans.split import first_copies_of, split_positioned
from chunkwise.sources.csv_io import (
    FILE_ORDER_COLUMNS,
    read_csv,
    read_csv_in_file_order,
    scan_order_positions,
    write_csv,
)
from chunkwise.sources.parquet import overwrite_parquet
from chunkwise.workspace import fresh_dir, remove_staged

# Equivalent SQL (DuckDB): the codec round trip returns the table unchanged.
PARQUET_CODEC_SQL = "SELECT * FROM service_requests"
# Equivalent SQL (DuckDB): each distinct text with its first document and copies.
FIRST_TEXT_OCCURRENCE_SQL = (
    "SELECT text, min(doc_id) AS first_doc_id, count(*) AS n_copies FROM documents GROUP BY text"
)
# Equivalent SQL (DuckDB): the documents as text, as a lossless CSV round trip returns them.
CSV_MULTILINE_ROUNDTRIP_SQL = """
SELECT doc_id::VARCHAR AS doc_id, nullif(text, '') AS text, nullif(lang, '') AS lang,
       nullif(source, '') AS source, n_chars::VARCHAR AS n_chars
FROM documents"""
# Equivalent SQL (DuckDB): lineitem in export order, split keeping and removing repeats.
LINEITEM_CSV_CHUNKS_SQL = """
WITH w(chunk_id, weight) AS (VALUES (1, 10), (2, 35), (3, 5), (4, 30), (5, 20)),
n AS (SELECT count(*) AS n FROM lineitem),
sizes AS (SELECT chunk_id, CASE WHEN chunk_id < 5 THEN round_even(weight::DOUBLE / 100 * (SELECT n FROM n), 0)::BIGINT
                                ELSE 0 END AS size FROM w),
starts AS (SELECT chunk_id, least((SELECT n FROM n), coalesce(sum(size) OVER (ORDER BY chunk_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS lo FROM sizes),
p AS (SELECT *, row_number() OVER (ORDER BY l_orderkey NULLS FIRST, l_linenumber NULLS FIRST, l_partkey NULLS FIRST,
        l_suppkey NULLS FIRST, l_quantity NULLS FIRST, l_extendedprice NULLS FIRST, l_discount NULLS FIRST,
        l_tax NULLS FIRST, l_returnflag NULLS FIRST, l_linestatus NULLS FIRST, l_shipdate NULLS FIRST) - 1 AS pos
      FROM lineitem),
k AS (SELECT l_orderkey, (SELECT max(chunk_id) FROM starts WHERE lo <= pos) AS chunk_id FROM p),
f AS (SELECT min(pos) AS pos FROM p GROUP BY l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity,
      l_extendedprice, l_discount, l_tax, l_returnflag, l_linestatus, l_shipdate),
fc AS (SELECT (SELECT max(chunk_id) FROM starts WHERE lo <= f.pos) AS chunk_id FROM f),
keep AS (SELECT chunk_id, count(*) AS n_rows_keep, min(l_orderkey) AS first_orderkey, max(l_orderkey) AS last_orderkey
         FROM k GROUP BY chunk_id),
firsts AS (SELECT chunk_id, count(*) AS n_rows_first FROM fc GROUP BY chunk_id)
SELECT keep.chunk_id::INTEGER AS chunk_id, n_rows_keep, coalesce(n_rows_first, 0) AS n_rows_first, first_orderkey, last_orderkey
FROM keep LEFT JOIN firsts USING (chunk_id)"""


def first_text_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct document text once (byte-exact), with its least doc_id and copies."""
    return first_by_value(read_table(spark, data_dir, "documents"), "text", "doc_id")


def csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write documents as quoted CSV and read them back losslessly, every column as string."""
    dest = out_dir or fresh_dir(spark, "documents-csv")
    write_csv(read_table(spark, data_dir, "documents"), dest)
    return read_csv(spark, dest)


def write_with_codec(spark: SparkSession, data_dir: str, codec: str = "snappy", out_dir: str | None = None) -> DataFrame:
    """Write service_requests as Parquet with ``codec`` (default snappy) and read it back."""
    dest = out_dir or fresh_dir(spark, f"requests-{codec}")
    overwrite_parquet(read_table(spark, data_dir, "service_requests"), dest, codec=codec)
    return spark.read.parquet(dest)


def csv_chunks_by_file_order(
    spark: SparkSession,
    csv_dir: str,
    weights: Sequence[int] = DEFAULT_WEIGHTS,
    key: str = "l_orderkey",
    key_label: str = "orderkey",
) -> DataFrame:
    """Split a CSV export along file order, keeping and removing repeats, each in one write.

    The export is read twice (block counts, then the keep split); the split
    without repeats is derived from the written keep chunks. Per non-empty
    chunk: rows under both modes and the least and greatest ``key`` (compared
    as a number) under ``keep``.
    """
    rows = read_csv_in_file_order(spark, csv_dir)
    cols = [c for c in rows.columns if c not in FILE_ORDER_COLUMNS]
    work = fresh_dir(spark, "csv-order")
    positioned = scan_order_positions(rows, work)
    keep = split_positioned(
        positioned.frame, positioned.n_rows, weights, cols, fresh_dir(spark, "csv-chunks-keep"), duplicates="keep"
    )
    first = first_copies_of(keep, spark, fresh_dir(spark, "csv-chunks-first"))
    remove_staged(spark, work)
    keys = keep.read(spark).groupBy("chunk_id").agg(
        F.min(F.col(key).cast("long")).alias(f"first_{key_label}"),
        F.max(F.col(key).cast("long")).alias(f"last_{key_label}"),
    )
    counts = [
        (cid, keep.written.get(cid, 0), first.written.get(cid, 0))
        for cid, *_ in keep.plan
        if keep.written.get(cid, 0) > 0
    ]
    written = spark.createDataFrame(counts, "chunk_id int, n_rows_keep bigint, n_rows_first bigint")
    return written.join(keys, "chunk_id").select(
        "chunk_id", "n_rows_keep", "n_rows_first", f"first_{key_label}", f"last_{key_label}"
    )
