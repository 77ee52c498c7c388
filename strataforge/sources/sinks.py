"""Writing results as tables that each run replaces."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strataforge.sources.versioned import read_current, write_version


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes `df` as the new version of the table at `path` (earlier
    versions stop being read, nothing is deleted) and returns the stored
    rows read back, so later steps see the same rows."""
    write_version(df, path, partition_by or ())
    return read_back(df.sparkSession, path)


def read_back(spark, path: str) -> DataFrame:
    """The current version of a table written by `replace_table`."""
    return read_current(spark, path)
