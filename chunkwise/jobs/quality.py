"""Schema checks of ``service_requests`` against its declared schema in ``column_specs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.jobs.common import read_table
from chunkwise.operators.schema_check import (
    DeclaredColumn,
    classify,
    failing_values,
    typed_columns,
    validation_report,
)
from chunkwise.sources.parquet import overwrite_parquet
from chunkwise.workspace import fresh_dir, remove_staged

REPORT_SCHEMA = (
    "column_name string, status string, declared_type string, n_null bigint, n_bad bigint, n_required_missing bigint"
)


class MissingRequiredColumns(ValueError):
    """A load lacks columns its declared schema requires."""


def declared_schema(spark: SparkSession, data_dir: str, dataset: str) -> list[DeclaredColumn]:
    """The declared columns of ``dataset`` in ordinal order (a small, fixed spec table)."""
    specs = (
        read_table(spark, data_dir, "column_specs")
        .where(F.col("dataset") == dataset)
        .orderBy("ordinal")
        .collect()
    )
    return [DeclaredColumn(r.column_name, r.spark_type, bool(r.required), r.format) for r in specs]


def check_required_present(df: DataFrame, declared: list[DeclaredColumn]) -> None:
    """Fail the load when a required declared column is absent."""
    absent = [c.name for c in declared if c.required and c.name not in df.columns]
    if absent:
        raise MissingRequiredColumns(f"required columns absent: {absent}")


def validate_schema(spark: SparkSession, data_dir: str, fail_on_missing_required: bool = False) -> DataFrame:
    """Missing and extra columns, nulls and unconvertible values of service_requests.

    Missing required columns are flagged in the report; with
    ``fail_on_missing_required`` they also stop the load.
    """
    df = read_table(spark, data_dir, "service_requests")
    declared = declared_schema(spark, data_dir, "service_requests")
    if fail_on_missing_required:
        check_required_present(df, declared)
    return spark.createDataFrame(validation_report(df, declared), REPORT_SCHEMA)


def uncastable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct value failing its column's declared type, and how often it occurs."""
    df = read_table(spark, data_dir, "service_requests")
    return failing_values(df, declared_schema(spark, data_dir, "service_requests"))


def apply_declared_schema(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Convert service_requests to its declared types; quarantine the rows that fail.

    Each value is converted once into a staged table; passing rows are then
    written converted and failing rows unchanged with the names of their
    failing columns. Together they are the input. Returns the converted rows
    read back.
    """
    df = read_table(spark, data_dir, "service_requests")
    declared = declared_schema(spark, data_dir, "service_requests")
    out = out_dir or fresh_dir(spark, "typed-requests")
    quarantine = quarantine_dir or fresh_dir(spark, "typed-requests-quarantine")
    work = fresh_dir(spark, "typed-requests-work")
    classify(df, declared).write.mode("overwrite").parquet(work)  # convert once, read twice
    classified = spark.read.parquet(work)
    overwrite_parquet(classified.where(F.size("_failing") == 0).select(*typed_columns(declared)), out)
    overwrite_parquet(
        classified.where(F.size("_failing") > 0).select(
            *[F.col(f"`{c}`") for c in df.columns], F.col("_failing").alias("failing_columns")
        ),
        quarantine,
    )
    remove_staged(spark, work)
    return spark.read.parquet(out)
