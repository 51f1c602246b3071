"""Split landed files that hold a header and no record.

Each such file still gets a dataset of its own: empty, readable, and with the
header's columns, so that later steps need not treat the day as a special case.
All files are handled in one pass, whatever their number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.plans.pipeline import check_disjoint
from chunkwise.plans.split_plan import check_weights
from chunkwise.sources.csv_text import first_record_text, split_records
from chunkwise.sources.files import connection, open_store
from chunkwise.sources.landed import WHOLE_FILE_BYTES, list_csv_files
from chunkwise.workspace import fresh_dir, qualify, ship_with_tasks


def only_header(text: str) -> list[str] | None:
    """The column names of a file without records; None for any other file."""
    first = first_record_text(text)
    if text[len(first) :].strip("\r\n"):
        return None
    records, broken = split_records(text)
    return None if broken or len(records) != 1 else [name for name in dict.fromkeys(records[0]) if name is not None]


def _write_empty(target: str, options: dict[str, str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow as pa
        from pyarrow import parquet

        store, base = open_store(target, options)
        for files in batches:
            written = []
            for path, content in zip(files["path"], files["content"]):
                columns = only_header(bytes(content).decode("utf-8", errors="replace"))
                if columns:
                    folder = f"{base.rstrip('/')}/{path}"
                    store.create_dir(folder, recursive=True)
                    empty = pa.schema([(name, pa.string()) for name in columns]).empty_table()
                    parquet.write_table(empty, f"{folder}/part-00000.parquet", filesystem=store)
                    written.append(path)
            yield pd.DataFrame({"path": pd.Series(written, dtype=object)})

    return write


def split_header_only_files(spark: SparkSession, raw_root: str, out_root: str, weights: Sequence[int]) -> DataFrame:
    """Replace ``out_root`` with an empty dataset ``<path>/`` for each header-only file under ``raw_root``.

    Returns the manifest: for every file and planned chunk ``path``, ``chunk_id``,
    ``planned_rows`` and ``n_rows`` (0), and ``skipped``. Files with records, badly
    quoted ones and those without a header are left out, as are files above
    ``WHOLE_FILE_BYTES``, which hold more than a header.
    """
    k = len(check_weights(weights))
    check_disjoint(spark, raw_root, out_root)
    target = qualify(spark, out_root)
    options = connection(target, spark.sparkContext._jsc.hadoopConfiguration().get)
    spark.createDataFrame([], "marker string").write.mode("overwrite").text(out_root)  # clears earlier output
    files = list_csv_files(spark, raw_root).where(F.col("length") <= WHOLE_FILE_BYTES).select("path", "content")
    staged = fresh_dir(spark, "header-only")
    files.mapInPandas(_write_empty(target, options), "path string").write.parquet(staged)
    none = F.lit(0).cast("long")
    return spark.read.schema("path string").parquet(staged).select(
        "path", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("chunk_id"), none.alias("planned_rows"),
        none.alias("n_rows"), F.lit(True).alias("skipped"))


ship_with_tasks(__name__)
