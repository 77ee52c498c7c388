"""Session helpers: the shared folder for checkpoints and intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    Taken from the running context or from `spark.checkpoint.dir`. On a
    cluster the folder must be on storage every executor can reach, and an
    unset setting is an error; only a local session gets a new folder of
    its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an object-store or HDFS folder) before running jobs"
            )
        # A local session runs on one machine, so a folder of its own there is shared by all its tasks.
        configured = tempfile.mkdtemp(prefix="strataforge-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint storage."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tables/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame that is read more than once.

    A reliable checkpoint survives executor loss (unlike a cached or locally
    checkpointed copy) and keeps later plans short.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame as a Parquet table on the shared storage and return
    the table.

    Like `cut_lineage` it survives executor loss, and later readers fetch
    only the columns that they use.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like `store`, for a large table that is only read inside the `with`
    block: the folder written here is removed after it. What is derived from
    the table has to be materialised by then."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
