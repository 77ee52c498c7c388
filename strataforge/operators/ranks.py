"""Exact percentiles of large columns without one task that holds a whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Approximate percentiles are off by at most one row in so many; they narrow the exact search.
ACCURACY = 10_000


def exact_percentiles(df: DataFrame, value_col: str, shares: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """The group columns, n (non-null values) and percentiles (array of double,
    interpolated between neighbouring values), one row per group.

    Groups without a value are left out; a NULL group is a group of its own.

    Approximate percentiles bound each wanted value from both sides. A second
    pass counts the values below the bounds and the distinct values between
    them, about 10 in `ACCURACY` of all, and only those are ranked.
    """
    rows = df.select(F.struct(*by, F.lit(0).alias("_")).alias("g"), F.col(value_col).alias("v")).where("v IS NOT NULL")
    margin = 5 / ACCURACY

    def near(shift: float, end: Column) -> Column:
        # A small group is ranked whole: there the error in rows would exceed the margin.
        bounds = F.percentile_approx("v", [min(1.0, max(0.0, s + shift)) for s in shares], ACCURACY)
        return F.when(F.count("*") < 20 * ACCURACY, F.array_repeat(end, len(shares))).otherwise(bounds)

    groups = rows.groupBy("g").agg(F.count("*").alias("n"), near(-margin, F.min("v")).alias("low"), near(margin, F.max("v")).alias("high"))
    if not by:
        groups = F.broadcast(groups)  # one row
    place = F.explode(F.filter(F.array(*(
        F.when(F.col("v") <= F.get("high", F.lit(i)), F.struct(F.lit(i).alias("i"), F.when(F.col("v") >= F.get("low", F.lit(i)), F.col("v")).alias("v")))
        for i in range(len(shares)))), lambda x: x.isNotNull()))
    counts = rows.join(groups, "g").select("g", "n", place.alias("p")).groupBy("g", "n", "p").count()
    ranked = counts.withColumn("upto", F.sum("count").over(Window.partitionBy("g", "p.i").orderBy("p.v")))
    position = F.get(F.array(*map(F.lit, map(float, shares))), F.col("p.i")) * (F.col("n") - 1)
    at = lambda index: F.min(F.when(F.col("upto") > index, F.col("p.v")))
    found = ranked.withColumn("position", position).groupBy("g", "n", "p.i", "position").agg(
        at(F.floor("position")).cast("double").alias("a"), at(F.ceil("position")).cast("double").alias("b"))
    part = F.col("position") - F.floor("position")
    value = F.when(F.col("a") == F.col("b"), F.col("a")).otherwise(
        (F.ceil("position") - F.col("position")) * F.col("a") + part * F.col("b"))
    out = found.groupBy("g", "n").agg(F.array_sort(F.collect_list(F.struct("i", value.alias("x")))).alias("x"))
    return out.select(*(F.col("g")[name].alias(name) for name in by), "n", F.transform("x", lambda x: x["x"]).alias("percentiles"))
