"""Intermediate tables and files in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir``, or one that is set here if it is unset.

    A session without that setting (a local one, as in tests) gets a folder
    under its table warehouse, which is then also its checkpoint folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_corpus"
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path under the shared folder that nothing uses yet, removed when the session's JVM ends."""
    path = f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    jvm = spark._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    return path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """`df`, written once as Parquet to the shared folder and read from there.

    This cuts the lineage: later steps neither recompute the work behind `df`
    nor lose it with an executor.  Unlike ``checkpoint()`` it computes `df`
    once, and later reads fetch only the columns they need.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(folder: str):
    """(pyarrow file system, path) of a folder in any store that pyarrow knows, for files written by tasks."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder)


def write_file(folder: str, name: str, data: bytes) -> str:
    """Write a new file from a task and return its name.

    Each call makes a name of its own, so a task that runs again (after a lost
    executor, or speculatively) never touches the file of another attempt; the
    caller's table of names says which ones count.
    """
    store, path = file_system(folder)
    store.create_dir(path, recursive=True)
    name = f"{name}-{uuid.uuid4().hex[:8]}"
    with store.open_output_stream(f"{path}/{name}") as out:
        out.write(data)
    return name
