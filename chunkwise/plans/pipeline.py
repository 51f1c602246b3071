"""Copies between storage zones and the staged daily run.

The daily run stages raw extracts into working storage, splits them there and
then publishes the chunks. Each step is an ordinary Spark read and write in
one application; any failure raises, and publishing happens only after the
split has succeeded, so a failed run leaves the previous publication intact.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from chunkwise.plans.versions import DEFAULT_KEEP, Publications
from chunkwise.workspace import qualify


def check_disjoint(spark: SparkSession, src: str, dst: str) -> None:
    """Refuse to write a destination that contains or lies inside the source."""
    a, b = qualify(spark, src).rstrip("/") + "/", qualify(spark, dst).rstrip("/") + "/"
    if a.startswith(b) or b.startswith(a):
        raise ValueError(f"source {src!r} and destination {dst!r} overlap")


def copy_dataset(
    spark: SparkSession,
    src: str,
    dst: str,
    fmt: str = "parquet",
    *,
    read_options: dict[str, str] | None = None,
    write_options: dict[str, str] | None = None,
) -> None:
    """Copy a dataset between URIs row by row, replacing ``dst`` whole.

    Any scheme the cluster's Hadoop configuration supports works; connector
    settings and credentials belong in the session the caller built.
    """
    check_disjoint(spark, src, dst)
    df = spark.read.format(fmt).options(**(read_options or {})).load(src)
    df.write.format(fmt).options(**(write_options or {})).mode("overwrite").save(dst)


def run_daily(
    spark: SparkSession,
    raw_root: str,
    work_root: str,
    published_dir: str,
    columns: list[str],
    weights: list[int] | None = None,
    *,
    k: int = 5,
    seed: int = 42,
    duplicates: str = "first",
    keep: int = DEFAULT_KEEP,
):
    """Stage raw extracts, split them in working storage, then publish the chunks.

    Steps run in order and any error propagates, so nothing is published
    unless staging and splitting both succeeded. The chunks become the next
    version of the :class:`~chunkwise.plans.versions.Publications` at
    ``published_dir``, of which the newest ``keep`` stay on offer. Without ``weights``, ``k`` weights are drawn from
    ``seed``. Returns the split's result (plan and rows written).
    """
    from chunkwise.plans.convert import csv_to_parquet_chunks
    from chunkwise.plans.split_plan import check_weights, seeded_weights
    from chunkwise.sources.files import copy_files

    weights = seeded_weights(seed, k) if weights is None else check_weights(weights)
    publications = Publications(spark, published_dir, keep)
    check_disjoint(spark, work_root, published_dir)
    staged = f"{work_root.rstrip('/')}/raw"
    chunks = f"{work_root.rstrip('/')}/chunks"
    copy_files(spark, raw_root, staged)
    result = csv_to_parquet_chunks(
        spark, staged, chunks, f"{work_root.rstrip('/')}/scratch", columns, weights, duplicates=duplicates
    )
    publications.publish(chunks)
    return result
