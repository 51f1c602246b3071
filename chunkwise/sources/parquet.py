"""Parquet reads and writes: whole-destination overwrites and chunked datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CODECS = ("none", "uncompressed", "snappy", "gzip", "zstd", "lz4", "lz4_raw")
# "lz4" means Parquet's standard LZ4 block codec; Spark's own "lz4" writes the
# deprecated Hadoop-framed variant that other Parquet readers cannot decode.
_SPARK_CODEC = {"lz4": "lz4_raw"}


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset (file, folder or URI)."""
    return spark.read.parquet(path)


def overwrite_parquet(df: DataFrame, path: str, *, codec: str | None = None) -> None:
    """Replace everything at ``path`` with ``df`` as unpartitioned Parquet.

    ``codec`` is one of none, snappy (the default), gzip, zstd or lz4.
    """
    writer = df.write.mode("overwrite")
    if codec is not None:
        if codec not in CODECS:
            raise ValueError(f"unknown Parquet codec {codec!r}; use one of {CODECS}")
        writer = writer.option("compression", _SPARK_CODEC.get(codec, codec))
    writer.parquet(path)


# Chunks counted by one sketch, and the values it has room for. A sketch that
# never runs out of room (it fills to three quarters) counts exactly.
CHUNKS_PER_SKETCH = 50_000
SKETCH_ROOM = 131_072


def write_chunks(df: DataFrame, path: str, k: int, chunk_col: str = "chunk_id") -> dict[int, int]:
    """Write ``df`` once, partitioned by ``chunk_col``, replacing ``path`` whole.

    Returns the rows written per chunk 1..k, counted by the same pass that
    writes. The counting costs a row the same for any ``k`` up to
    :data:`CHUNKS_PER_SKETCH`. Chunks without rows get no directory. If no row
    is written at all the result is an empty, unpartitioned dataset that keeps
    the data columns, so it reads back as zero rows instead of failing.
    """
    sketches = {}
    for low in range(1, k + 1, CHUNKS_PER_SKETCH):
        here = F.when(F.col(chunk_col).between(low, low + CHUNKS_PER_SKETCH - 1), F.col(chunk_col))
        sketches[f"from_{low}"] = F.call_function(
            "approx_top_k", here, F.lit(CHUNKS_PER_SKETCH + 1), F.lit(SKETCH_ROOM)
        )
    obs = Observation("chunk_rows")
    counted = df.observe(
        obs,
        F.count(F.lit(1)).alias("total"),
        *[sketch.alias(name) for name, sketch in sketches.items()],
    )
    (
        counted.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(chunk_col)
        .parquet(path)
    )
    stats = obs.get
    if int(stats["total"]) == 0:
        data_fields = [f for f in df.schema.fields if f.name != chunk_col]
        write_empty(df.sparkSession, T.StructType(data_fields), path)
        return {i: 0 for i in range(1, k + 1)}
    per_chunk = {item: n for name in sketches for item, n in stats[name]}
    return {i: int(per_chunk.get(i, 0)) for i in range(1, k + 1)}


def write_empty(spark: SparkSession, schema: T.StructType, path: str) -> None:
    """Replace ``path`` with a dataset of zero rows that keeps ``schema``."""
    spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite").parquet(path)


def read_chunks(
    spark: SparkSession, path: str, schema: T.StructType, chunk_col: str = "chunk_id"
) -> DataFrame:
    """Read a chunked dataset back, with ``chunk_col`` as INT.

    ``schema`` is the data schema without the chunk column.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(chunk_col, T.IntegerType())])
    return spark.read.schema(full).parquet(path)


def read_chunk(
    spark: SparkSession, path: str, schema: T.StructType, chunk_id: int, chunk_col: str = "chunk_id"
) -> DataFrame:
    """Rows of one chunk; partition pruning lists only that chunk's files."""
    return read_chunks(spark, path, schema, chunk_col).where(F.col(chunk_col) == chunk_id)
