"""Tables that are replaced without deleting anything.

Each write goes to a new `version=<id>` folder under the table path and is
then committed by creating `_committed/<id>`. Readers see only committed
versions: the newest one for a whole table, or the newest one holding each
partition for a partitioned store. A run that fails before its commit
leaves a version nobody reads, so a reader always sees every partition
either fully old or fully new. Old versions stay until a retention job the
operator runs removes them.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataforge.operators.joins import join_null_safe

COMMITTED = "_committed"
COVERED = "_covered"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def new_version() -> str:
    """Sortable by time, unique across concurrent writers."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def committed_versions(spark: SparkSession, table_path: str) -> list[str]:
    fs, marker_dir = _fs(spark, f"{table_path.rstrip('/')}/{COMMITTED}")
    if not fs.exists(marker_dir):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(marker_dir))


def write_version(df: DataFrame, table_path: str, partition_by: Sequence[str] = (), covers: DataFrame | None = None) -> str:
    """Writes `df` as a new version and commits it; returns the version id.

    A partitioned version records the partitions that it replaces: those of
    `covers`, which may have no row in `df`, or else those of `df`."""
    spark = df.sparkSession
    version = new_version()
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table_path.rstrip('/')}/version={version}")
    if partition_by:
        covered = (df if covers is None else covers).select(*partition_by).distinct().withColumn("version", F.lit(version))
        covered.write.parquet(f"{table_path.rstrip('/')}/{COVERED}/{version}")
    fs, marker = _fs(spark, f"{table_path.rstrip('/')}/{COMMITTED}/{version}")
    fs.create(marker, False).close()
    return version


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest committed version of a whole-table write."""
    versions = committed_versions(spark, table_path)
    if not versions:
        raise FileNotFoundError(f"no committed version under {table_path}")
    return spark.read.parquet(f"{table_path.rstrip('/')}/version={versions[-1]}")


def read_partitions(spark: SparkSession, table_path: str, partition_cols: Sequence[str]) -> DataFrame:
    """For each partition, the rows of the newest committed version that
    covers it. The choice is made over the recorded partitions, a small table,
    so the data rows are only filtered."""
    versions = committed_versions(spark, table_path)
    if not versions:
        raise FileNotFoundError(f"no committed version under {table_path}")
    root = table_path.rstrip("/")
    rows = spark.read.option("basePath", table_path).parquet(*[f"{root}/version={v}" for v in versions])
    covered = spark.read.parquet(*[f"{root}/{COVERED}/{v}" for v in versions])
    newest = covered.groupBy(*partition_cols).agg(F.max("version").alias("version"))
    return join_null_safe(rows, newest, ["version", *partition_cols], "left_semi").drop("version")
