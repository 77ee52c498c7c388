"""A stored identity table that follows the daily registry drops.

Of every drop only each number's smallest valid ID is kept, as a day summary.
A drop, first or repeated, touches the numbers that it holds and those that it
replaces; their identities are worked out again from their day summaries, and
all others stay.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataforge import presets
from strataforge.plans.identities import usable_registry_rows
from strataforge.session import cut_lineage
from strataforge.sources.versioned import committed_versions, read_current, read_partitions, write_version

_DAY = ["brand", "dt_id"]
_IDENTITIES = "msisdn string, nik string, brand string"


def take_in_drops(registries: Mapping[str, DataFrame], path: str, covers: DataFrame | None = None, since=presets.DEFAULT_SINCE) -> DataFrame:
    """Take in drops of one or more days and return the numbers whose identity
    changed or disappeared: `(msisdn, old_nik, new_nik)`. `stored_identities`
    reads the table.

    `registries` holds the dropped rows by registry. A drop replaces whatever
    came before for its registry and day. Days without a row left have to be
    named in `covers` (`source`, `dt_id`), the default being the days of the
    rows. Taking drops in twice, or days in another order, gives the same table."""
    spark = next(iter(registries.values())).sparkSession
    days_path, table_path = f"{path}/days", f"{path}/identities"
    if covers is None:
        parts = [rows.select(F.lit(name).alias("source"), "dt_id") for name, rows in registries.items()]
        covers = parts[0]
        for part in parts[1:]:
            covers = covers.unionByName(part)
    brand = F.col("source")
    for name, value in presets.REGISTRY_BRANDS.items():
        brand = F.when(F.col("source") == name, value).otherwise(brand)
    covers = cut_lineage(covers.where(F.col("dt_id") >= F.lit(since)).select(brand.alias("brand"), "dt_id").distinct())

    dropped = usable_registry_rows(registries, since).groupBy("msisdn", *_DAY).agg(F.min("nik").alias("nik"))
    touched = dropped.select("msisdn")
    if committed_versions(spark, days_path):
        replaced = read_partitions(spark, days_path, _DAY).join(covers, _DAY, "left_semi")
        touched = touched.unionByName(replaced.select("msisdn"))
    touched = cut_lineage(touched.distinct())
    # Each day lies in one file.
    write_version(dropped.repartition(*_DAY), days_path, _DAY, covers)

    best = F.min(F.struct("brand", "nik")).alias("best")
    renewed = read_partitions(spark, days_path, _DAY).join(touched, "msisdn", "left_semi").groupBy("msisdn").agg(best)
    renewed = cut_lineage(renewed.select("msisdn", "best.nik", "best.brand"))
    current = stored_identities(spark, path)
    write_version(current.join(touched, "msisdn", "left_anti").unionByName(renewed), table_path)
    before = current.join(touched, "msisdn", "left_semi").select("msisdn", F.col("nik").alias("old_nik"))
    return before.join(renewed.select("msisdn", F.col("nik").alias("new_nik")), "msisdn", "left").where("NOT old_nik <=> new_nik")


def stored_identities(spark: SparkSession, path: str) -> DataFrame:
    """The identity table as of the last drops: that of `build_identities`
    over the rows that stand."""
    table_path = f"{path}/identities"
    if not committed_versions(spark, table_path):
        return spark.createDataFrame([], _IDENTITIES)
    return read_current(spark, table_path).select("msisdn", "nik", "brand")
