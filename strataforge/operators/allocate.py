"""Largest-remainder (Hamilton) allocation of a target over strata."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strataforge.functions.arith import int_div
from strataforge.presets import SEP


def stratum_key(cols: Sequence[str], sep: str = SEP) -> Column:
    """Values joined with `sep`; any NULL value gives a NULL key (not skipped)."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.col(c).cast("string"))
    return F.concat(*parts)


def target_column(target: int | Mapping[str, int], group: str | None) -> Column:
    """A per-row target: one integer, or a mapping from group value to target."""
    if isinstance(target, Mapping):
        if group is None:
            raise ValueError("a per-group target needs a group column")
        expr = None
        for value, t in target.items():
            cond = F.col(group) == F.lit(value)
            expr = F.when(cond, F.lit(int(t))) if expr is None else expr.when(cond, F.lit(int(t)))
        return expr.otherwise(F.lit(None)).cast("long")
    return F.lit(int(target)).cast("long")


def stratum_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows (not distinct keys) per stratum, as `stratum_n`."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("stratum_n"))


def allocate_largest_remainder(
    counts: DataFrame,
    strata: Sequence[str],
    target: int | Mapping[str, int],
    group: str | None = None,
    n_col: str = "stratum_n",
) -> DataFrame:
    """Quota per stratum so that each group's quotas sum to its target.

    With group total N and stratum size n: floor = (T*n) div N and
    rem = (T*n) mod N in exact integer arithmetic; the `T - sum(floor)`
    leftover slots go to the strata with the largest remainder, ties by the
    joined stratum key and then the columns, ascending.

    `counts` is the small per-stratum table (one row per stratum), so the
    windows here run over strata, never over the population.
    """
    group_cols = [group] if group else []
    key_cols = group_cols + list(strata)
    by_group = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
    t = target_column(target, group)
    scaled = (t.cast("decimal(38,0)") * F.col(n_col).cast("decimal(38,0)"))
    total = F.sum(n_col).over(by_group)
    base = (
        counts.withColumn("stratum_key", stratum_key(key_cols))
        .withColumn("__t", t)
        .withColumn("__N", total.cast("decimal(38,0)"))
        .withColumn("__floor", int_div(scaled, F.col("__N")))
        .withColumn("__rem", F.pmod(scaled, F.col("__N")))
    )
    slots = F.col("__t") - F.sum("__floor").over(by_group)
    order = Window.partitionBy(*group_cols).orderBy(
        F.col("__rem").desc(), F.col("stratum_key").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in key_cols]
    )
    ranked = base.withColumn("__slots", slots).withColumn("__rank", F.row_number().over(order))
    quota = F.col("__floor") + F.when(F.col("__rank") <= F.col("__slots"), F.lit(1)).otherwise(F.lit(0))
    return ranked.select(
        *key_cols,
        "stratum_key",
        F.col(n_col).cast("long").alias("stratum_n"),
        quota.cast("long").alias("quota"),
    )
