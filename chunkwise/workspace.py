"""Where jobs keep staged tables and stream checkpoints.

Staged tables cut lineage: once written, a later stage reads them back instead
of recomputing (and re-sampling) everything before them, so a lost executor
costs one stage, not the whole job. They belong in the cluster's shared
checkpoint folder, named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; staged tables need a shared folder"
        )
    return value.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/chunkwise/{name}-{uuid.uuid4().hex[:12]}"


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of ``path`` on its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(jpath).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if absent)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath))


def ship_with_tasks(module_name: str) -> None:
    """Pickle a module's functions by value when Spark sends them to Python workers.

    Code that runs inside tasks (file parsing, file copies) then works even
    where the library is not installed on the executors.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def create_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file from the driver; an existing one is an error."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(jpath, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def remove_staged(spark: SparkSession, path: str) -> None:
    """Delete a staged folder that the calling job created itself in this run.

    Only for folders from :func:`fresh_dir` made by the same job, once nothing
    it returns still reads them; never for paths passed in by a caller.
    """
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(jpath, True)
