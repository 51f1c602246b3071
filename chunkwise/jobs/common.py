"""Shared pieces of the ready-made jobs: table paths and default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Chunk weights the jobs use unless told otherwise.
DEFAULT_WEIGHTS = [10, 35, 5, 30, 20]
# Seed of the jobs' repeatable draws.
DEFAULT_SEED = 42


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, name))
