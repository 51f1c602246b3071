"""Load landed files day by day: a run rebuilds only the days its new files belong to.

A file's extract day is the date ``yyyy/MM/dd`` in its path. Late files and
re-deliveries therefore change an earlier day. That day is built anew from all
its files, so the result does not depend on how the files were spread over
runs. The files already loaded are remembered in a small table, which is
updated last: a run that fails is simply repeated by the next one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chunkwise.functions import names
from chunkwise.sources.landed import GOOD_KINDS, list_csv_files, parse_folder
from chunkwise.workspace import exists, fresh_dir, remove_staged

DAY = "extract_day"


def extract_day(path: str = "path") -> Column:
    """The date in a file's path; null if it has none."""
    text = F.regexp_extract(path, r"(?:^|/)([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1)
    return F.replace(text, F.lit("/"), F.lit("-")).try_cast("date")


def reload_days(spark: SparkSession, raw_root: str, out_dir: str, state_dir: str, columns: Sequence[str]) -> list:
    """Bring ``out_dir`` up to date with the files under ``raw_root``; returns the days rebuilt.

    ``out_dir`` is partitioned by ``extract_day`` and holds each distinct record
    of a day once. Days without new files are not written, and a day keeps its
    earlier rows if the run fails. Files that break the quoting rules add no
    records. ``state_dir`` keeps the list of loaded files. A day that a changed file
    leaves without any record is emptied.
    """
    listed, loaded = fresh_dir(spark, "landed-list"), f"{state_dir.rstrip('/')}/loaded-files"
    # Written down first: files that land during the run are left to the next one.
    found = list_csv_files(spark, raw_root).select("path", "modificationTime", extract_day().alias(DAY))
    found.where(F.col(DAY).isNotNull()).write.parquet(listed)
    files = spark.read.schema(found.schema).parquet(listed)
    new = files
    if exists(spark, loaded):
        new = files.join(spark.read.schema(found.schema).parquet(loaded), ["path", "modificationTime"], "left_anti")
    changed = files.join(new.select(DAY).distinct(), DAY, "left_semi")
    folder = F.regexp_replace("path", "[^/]*$", "")
    found_days = changed.select(DAY, folder.alias("folder")).distinct().collect()  # a row for each folder of a day
    if found_days:
        parsed = parse_folder(spark, raw_root, columns, folders=[r.folder for r in found_days])
        records = parsed.where(F.col("kind").isin(GOOD_KINDS))
        distinct = records.select(*names.cols(columns), extract_day().alias(DAY)).distinct()
        written = Observation()
        # Few files for each day, while Spark still splits a very large day.
        (
            distinct.hint("rebalance", F.col(DAY)).observe(written, F.collect_set(DAY).alias("days"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(out_dir)
        )
        for day in {r[DAY] for r in found_days} - set(written.get["days"]):
            # A write that replaces partitions leaves those without rows as they were.
            partition = f"{out_dir.rstrip('/')}/{DAY}={day}"
            if exists(spark, partition):
                spark.createDataFrame([], distinct.drop(DAY).schema).write.mode("overwrite").parquet(partition)
        new.select(found.columns).write.mode("append").parquet(loaded)
    remove_staged(spark, listed)
    return sorted({r[DAY] for r in found_days})


def read_days(spark: SparkSession, out_dir: str, columns: Sequence[str]) -> DataFrame:
    """The loaded records as text, with their ``extract_day``."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.schema(f"{schema}, {DAY} date").parquet(out_dir)
