"""Exact "first k rows per stratum" in a seeded hash order, without sorting
the population.

Each row gets the rank hash `sha256(seed || SEP || key)` and the integer
`u` of its first 60 bits. For a stratum of n rows that must give up k, only
rows with `u` under a threshold a little above k/n of the hash space are
kept (Meng, "Scalable Simple Random Sampling and Stratified Sampling", 2013).
Rows under a threshold are a prefix of the hash order, so whenever a stratum
keeps at least k candidates its first k candidates are its first k rows.
Strata that keep fewer (vanishingly rare with the margin used) are detected
in the same plan and fall back to all their rows. Only the candidates, about
k per stratum, are shuffled and sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strataforge.functions.hashing import RANK_UNIT_SPACE, rank_hash, rank_unit
from strataforge.operators.joins import broadcast_if_small, join_null_safe
from strataforge.session import cut_lineage

# Candidates kept per stratum: k + MARGIN_SIGMAS * sqrt(k) + MARGIN_ROWS
# expected rows, i.e. far beyond the binomial spread of the count.
MARGIN_SIGMAS = 8.0
MARGIN_ROWS = 16.0


def _thresholds(quotas: DataFrame, quota_col: str, n_col: str) -> DataFrame:
    k = F.col(quota_col).cast("double")
    n = F.col(n_col).cast("double")
    frac = F.least(F.lit(1.0), (k + F.lit(MARGIN_SIGMAS) * F.sqrt(k) + F.lit(MARGIN_ROWS)) / n)
    limit = F.when(frac >= 1.0, F.lit(RANK_UNIT_SPACE)).otherwise((frac * F.lit(float(RANK_UNIT_SPACE))).cast("long"))
    need = F.least(F.col(quota_col), F.col(n_col)).cast("long")
    return quotas.withColumn("__u_limit", limit.cast("long")).withColumn("__need", need)


def _ranked(df: DataFrame, key: str, seed: str) -> DataFrame:
    return df.withColumn("__h", rank_hash(key, seed)).withColumn("__u", rank_unit(F.col("__h")))


def first_per_stratum(
    df: DataFrame,
    strata: Sequence[str],
    quotas: DataFrame,
    key: str,
    seed: str,
    quota_col: str = "quota",
    n_col: str = "stratum_n",
) -> DataFrame:
    """The first `min(quota, n)` rows of each stratum by (rank hash, key).

    `quotas` holds one row per stratum with the quota and the stratum's row
    count in `df`. Strata missing from `quotas` contribute nothing; NULL
    stratum values match NULL. The rank hash is not part of the output.

    Plan: the small quota table is materialised once and broadcast after a
    size check; the population is scanned once for candidates, which are
    shuffled by stratum and ranked in one window pass (the same exchange
    feeds the completeness check). The fallback scan for short strata reads
    nothing when no stratum is short, because adaptive execution drops a
    semi join against an empty side.
    """
    if not seed:
        raise ValueError("seed must be a non-empty text")
    strata = list(strata)
    if not strata:
        return _first_overall(df, quotas, key, seed, quota_col, n_col)
    cols = df.columns
    plan = _thresholds(quotas.where(F.col(quota_col) > 0), quota_col, n_col).select(
        *strata, F.col(quota_col).cast("long").alias("__quota"), "__u_limit", "__need"
    )
    plan = broadcast_if_small(cut_lineage(plan))
    ranked = _ranked(df, key, seed)
    joined = join_null_safe(ranked, plan, strata, "inner")
    candidates = joined.where(F.col("__u") < F.col("__u_limit"))

    by_stratum = Window.partitionBy(*strata)
    order = by_stratum.orderBy(F.col("__h").asc(), F.col(key).asc())
    scored = candidates.withColumn("__kept", F.count(F.lit(1)).over(by_stratum)).withColumn(
        "__rn", F.row_number().over(order)
    )
    enough = scored.where(F.col("__kept") >= F.col("__need"))
    chosen = enough.where(F.col("__rn") <= F.col("__quota")).select(*cols)

    complete = enough.select(*strata).distinct()
    short = join_null_safe(plan, complete, strata, "left_anti").select(*strata)
    fallback = join_null_safe(joined, short, strata, "left_semi")
    topped = fallback.withColumn("__rn", F.row_number().over(order)).where(F.col("__rn") <= F.col("__quota"))
    return chosen.unionByName(topped.select(*cols))


def _first_overall(df: DataFrame, quotas: DataFrame, key: str, seed: str, quota_col: str, n_col: str) -> DataFrame:
    """The single-stratum case: the first `min(quota, n)` rows overall. The
    one-row quota enters as scalar values, so no join is needed."""
    cols = df.columns
    plan = _thresholds(quotas, quota_col, n_col)
    limit = plan.select("__u_limit").scalar()
    need = plan.select("__need").scalar()
    quota = plan.select(F.col(quota_col).cast("long")).scalar()
    ranked = _ranked(df, key, seed)
    kept = ranked.where(F.col("__u") < limit).select(F.count(F.lit(1))).scalar()
    pool = ranked.where((F.col("__u") < limit) | (kept < need))
    order = Window.orderBy(F.col("__h").asc(), F.col(key).asc())
    return pool.withColumn("__rn", F.row_number().over(order)).where(F.col("__rn") <= quota).select(*cols)
