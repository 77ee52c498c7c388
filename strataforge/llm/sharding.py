"""Dealing rows into shards that all hold the same mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked. A rank as a
share of its source's size says how far down the source a row stands; sorted
by that share, all sources run out together, so any stretch of the order
mirrors the whole. Cutting the order into equal stretches gives the shards.

No source is sorted in one task: ranks are counted within groups of hash
values, whose starts follow from the groups' sizes, and the places in the
common order start from sums over the sizes of the sources.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def deal_into_shards(rows: DataFrame, n_shards: int, strata: Sequence[str], seed: int = 0) -> DataFrame:
    """The rows with `shard` (0 to n_shards - 1) and `slot`, the place in the
    shard from 0 on without gaps.

    The sizes of two shards differ by one row at most, and each shard holds
    its part of every stratum to within a few rows. NULL strata count as
    values of their own; of repeated rows, each gets a slot. An empty table
    gives an empty one. Columns named shard or slot are replaced, and the
    result depends on the rows and the seed only, not on their order.

    Every column given travels through two shuffles; to deal long texts into
    files, deal their keys first.
    """
    groups = max(n_shards, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    kept = [F.col(f"`{name}`") for name in rows.columns if name not in ("shard", "slot")]
    mark = F.xxhash64(F.lit(seed), *kept)
    rows = rows.select(
        F.struct(*kept).alias("row"), F.struct(F.lit(0), *(F.col(f"`{name}`") for name in strata)).alias("stratum"),
        mark.alias("mark"), F.hash(F.lit(seed), *kept).alias("tie"), F.pmod(mark, F.lit(groups)).alias("part"))

    # The rank in the stratum: the rows of the parts before, then the place in the part.
    parts = rows.groupBy("stratum", "part").agg(F.count("*").alias("n"))
    stratum = Window.partitionBy("stratum")
    parts = parts.select(
        "stratum", "part", F.sum("n").over(stratum).alias("size"), (F.sum("n").over(stratum.orderBy("part")) - F.col("n")).alias("before"))
    in_part = Window.partitionBy("stratum", "part").orderBy("mark", "tie")
    ranked = rows.join(parts, ["stratum", "part"]).withColumn("rank", F.col("before") + F.row_number().over(in_part) - 1)

    # A row stands (2 * rank + 1) / (2 * size) down its stratum. Of n rows, (ceil(2 * n * g / groups)) div 2 stand before the share g / groups.
    middle = 2 * F.col("rank") + 1
    ranked = ranked.withColumns({"share": middle / (2 * F.col("size")), "stretch": _div(middle * groups, 2 * F.col("size"))})
    sizes = parts.select("stratum", "size").distinct()
    before = _div(_div(2 * F.col("size") * F.col("stretch") + groups - 1, F.lit(groups)), F.lit(2))
    stretches = sizes.select("size", F.explode(F.expr(f"sequence(0L, {groups - 1}L)")).alias("stretch")).groupBy("stretch").agg(
        F.sum(before).alias("start"), F.sum("size").alias("total"))
    in_stretch = Window.partitionBy("stretch").orderBy("share", "mark", "tie")
    place = F.col("start") + F.row_number().over(in_stretch) - 1
    # One row a stretch, so this side never outgrows the number of shuffle partitions.
    placed = ranked.join(F.broadcast(stretches), "stretch").withColumn("place", place)

    shard = _div(F.col("place") * n_shards, F.col("total"))
    first = _div(shard * F.col("total") + n_shards - 1, F.lit(n_shards))
    return placed.select("row.*", shard.cast("int").alias("shard"), (F.col("place") - first).alias("slot"))


def write_shards(rows: DataFrame, path: str, slots_a_file: int = 1 << 20) -> None:
    """Write dealt rows to a new folder, with a subfolder for each shard and
    its rows in slot order, split into files of so many slots."""
    stretch = F.floor(F.col("slot") / slots_a_file)
    rows.repartition("shard", stretch).sortWithinPartitions("shard", "slot").write.option("maxRecordsPerFile", slots_a_file).partitionBy("shard").parquet(path)
