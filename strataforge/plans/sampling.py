"""Sampling designs over the universe.

All designs rank rows by the seeded hash of the subscriber number, so a seed
always gives the same rows whatever the partitioning, and all of them select
with `first_per_stratum`, which shuffles only about the sampled rows.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataforge import presets
from strataforge.functions import ceil_div
from strataforge.operators.allocate import allocate_largest_remainder, stratum_counts
from strataforge.operators.joins import join_null_safe
from strataforge.operators.select import first_per_stratum
from strataforge.plans.universe import build_universe, check_tier_lookup_unique, tier_lookup_is_unique
from strataforge.session import cut_lineage
from strataforge.sources.sinks import replace_table

log = logging.getLogger("strataforge.sampling")

SORT_COLUMNS = (presets.GROUP_COL,) + presets.STRATA_DIMS


def allocate_quotas(
    universe: DataFrame,
    target: int | Mapping[str, int] = presets.DEFAULT_TARGET_PER_BRAND,
    strata: Sequence[str] = presets.STRATA_DIMS,
    group: str | None = presets.GROUP_COL,
) -> DataFrame:
    """Largest-remainder quota per non-empty stratum (quota 0 included)."""
    cols = ([group] if group else []) + list(strata)
    return allocate_largest_remainder(stratum_counts(universe, cols), list(strata), target, group)


def stratified_sample(
    universe: DataFrame,
    seed: str,
    target: int | Mapping[str, int] = presets.DEFAULT_TARGET_PER_BRAND,
    strata: Sequence[str] = presets.STRATA_DIMS,
    group: str | None = presets.GROUP_COL,
    key: str = presets.KEY_COL,
    quotas: DataFrame | None = None,
) -> DataFrame:
    """Exact-size proportional sample without replacement: per group
    `min(target, size)` rows, `min(quota, n)` from each stratum."""
    cols = ([group] if group else []) + list(strata)
    if quotas is None:
        quotas = allocate_quotas(universe, target, strata, group)
    return first_per_stratum(universe, cols, quotas, key, seed)


def simple_random_sample(universe: DataFrame, n: int, seed: str, key: str = presets.KEY_COL) -> DataFrame:
    """Exactly `min(n, rows)` rows, uniformly, repeatable from the seed."""
    size = universe.groupBy().agg(F.count(F.lit(1)).alias("stratum_n"))
    quotas = size.select("stratum_n", F.lit(int(n)).cast("long").alias("quota"))
    return first_per_stratum(universe, [], quotas, key, seed)


def quota_sample(
    universe: DataFrame,
    quotas: DataFrame,
    seed: str,
    strata: Sequence[str] = ("brand", "province", "age_bin"),
    key: str = presets.KEY_COL,
) -> DataFrame:
    """Samples to an outside quota table: `min(quota, available)` per listed
    stratum (repeated quota rows add up); unlisted strata give nothing."""
    strata = list(strata)
    wanted = quotas.groupBy(*strata).agg(F.sum("quota").cast("long").alias("quota"))
    available = stratum_counts(universe, strata)
    plan = join_null_safe(wanted, available, strata, "inner")
    return first_per_stratum(universe, strata, plan, key, seed)


def oversampled_target(target: int, rate_bp: int) -> int:
    """Rows to draw so that `target` are expected back at `rate_bp` basis
    points: ceil(target * 10000 / rate_bp), in integers."""
    if rate_bp is None or rate_bp <= 0:
        raise ValueError("the expected match rate must be positive basis points")
    return -(-int(target) * 10000 // int(rate_bp))


def oversampled_stratified_sample(
    universe: DataFrame,
    seed: str,
    target: int = presets.DEFAULT_TARGET_PER_BRAND,
    rate_bp: int | Mapping[str, int] = 4000,
    group_values: Sequence[str] = tuple(presets.BRAND_PREFIXES),
) -> DataFrame:
    """The stratified sample with each brand's target enlarged by its
    expected match rate."""
    rates = rate_bp if isinstance(rate_bp, Mapping) else {g: rate_bp for g in group_values}
    targets = {g: oversampled_target(target, r) for g, r in rates.items()}
    return stratified_sample(universe, seed, targets)


def oversample_plan(universe: DataFrame, quotas: DataFrame) -> DataFrame:
    """Per quota row: rows to draw so expected matches reach the quota,
    rows available in the universe, and whether they suffice."""
    strata = ["brand", "province", "age_bin"]
    available = stratum_counts(universe, strata).withColumnRenamed("stratum_n", "available")
    draw = ceil_div(F.col("quota") * F.lit(10000), F.col("expected_match_bp"))
    plan = quotas.withColumn("rows_to_draw", draw)
    joined = join_null_safe(plan, available, strata, "left")
    avail = F.coalesce(F.col("available"), F.lit(0)).cast("long")
    return joined.select(
        "quota_id", "brand", "province", "age_bin", "quota", "expected_match_bp", "rows_to_draw",
        avail.alias("available"), F.when(F.col("rows_to_draw").isNotNull(), avail >= F.col("rows_to_draw")).alias("enough"),
    )


def top_up_sample(
    universe: DataFrame,
    first_sample: DataFrame,
    k: int | Mapping[str, int],
    seed: str,
    key: str = presets.KEY_COL,
) -> DataFrame:
    """A further proportional draw of `k` per brand from numbers not yet
    sampled, allocated over the remaining universe's strata."""
    remaining = universe.join(first_sample.select(key), key, "left_anti")
    return stratified_sample(remaining, seed, k)


def sort_sample(sample: DataFrame) -> DataFrame:
    return sample.orderBy(*[F.col(c).asc_nulls_first() for c in SORT_COLUMNS], F.col(presets.KEY_COL).asc())


def capped_sample(sample: DataFrame, cap: int = presets.DEFAULT_CAP) -> DataFrame:
    """The sorted sample cut to its first `cap` rows (the last strata go first)."""
    return sort_sample(sample).limit(int(cap))


def achieved_sizes(sample: DataFrame, target: int | Mapping[str, int]) -> list[tuple[str, int, int]]:
    """(group, achieved, target) of every group with a target, drawn from or not."""
    found = dict(sample.groupBy(presets.GROUP_COL).count().collect())
    targets = target if isinstance(target, Mapping) else dict.fromkeys({*presets.BRAND_PREFIXES, *found}, target)
    return [(group, found.get(group, 0), int(targets[group])) for group in sorted(targets)]


def draw_stratified_sample(
    registries: Mapping[str, DataFrame],
    profile: DataFrame,
    ses: DataFrame,
    lookup: DataFrame,
    out_path: str,
    seed: str,
    target: int | Mapping[str, int] = presets.DEFAULT_TARGET_PER_BRAND,
    since=presets.DEFAULT_SINCE,
) -> DataFrame:
    """The whole sampler: pre-check the lookup, build and materialise the
    universe, allocate, select, and store the sample (replacing an earlier
    one). Returns the stored sample, sorted by brand and stratum."""
    return draw_with_universe(registries, profile, ses, lookup, out_path, seed, target, since)[0]


def draw_with_universe(
    registries: Mapping[str, DataFrame],
    profile: DataFrame,
    ses: DataFrame,
    lookup: DataFrame,
    out_path: str,
    seed: str,
    target: int | Mapping[str, int] = presets.DEFAULT_TARGET_PER_BRAND,
    since=presets.DEFAULT_SINCE,
) -> tuple[DataFrame, DataFrame]:
    """As `draw_stratified_sample`, also returning the materialised universe
    so that checks against the population do not rebuild it."""
    if tier_lookup_is_unique(lookup):
        log.info("tier lookup pre-check passed: one row per cell, no NULL cell")
    else:
        n_bad = check_tier_lookup_unique(lookup).count()
        log.warning("tier lookup pre-check failed: %d cells repeat or a cell is NULL; conflicting cells give no tier", n_bad)
    universe = cut_lineage(build_universe(registries, profile, ses, lookup, since))
    sample = stratified_sample(universe, seed, target)
    stored = replace_table(sample, out_path)
    for group, got, want in achieved_sizes(stored, target):
        log.log(logging.WARNING if got < want else logging.INFO, "sample size %s: %d of target %d", group, got, want)
    return sort_sample(stored), universe


def _key_sql(cols) -> str:
    return " || '||' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)


def allocation_sql(universe_sql: str, target: int, strata=presets.STRATA_DIMS) -> str:
    """DuckDB: largest-remainder quotas per brand over `universe_sql`."""
    cols = ["brand", *strata]
    col_list = ", ".join(cols)
    return f"""
WITH u AS ({universe_sql}),
c AS (SELECT {col_list}, count(*) AS stratum_n FROM u GROUP BY {col_list}),
t AS (SELECT *, {_key_sql(cols)} AS stratum_key, CAST({int(target)} AS HUGEINT) * stratum_n AS tn,
             sum(stratum_n) OVER (PARTITION BY brand) AS big_n FROM c),
f AS (SELECT *, tn // big_n AS fl, tn % big_n AS rem FROM t),
s AS (SELECT *, {int(target)} - sum(fl) OVER (PARTITION BY brand) AS slots,
             row_number() OVER (PARTITION BY brand ORDER BY rem DESC, stratum_key, {col_list}) AS rk FROM f)
SELECT {col_list}, stratum_key, CAST(stratum_n AS BIGINT) AS stratum_n,
       CAST(fl + CASE WHEN rk <= slots THEN 1 ELSE 0 END AS BIGINT) AS quota FROM s"""


def _rank_sql(seed: str) -> str:
    return f"sha256('{seed}{presets.SEP}' || msisdn)"


_UNIVERSE_COLS = ", ".join(f"r.{c}" for c in presets.UNIVERSE_COLUMNS)


def stratified_sample_sql(universe_sql: str, target: int, seed: str, strata=presets.STRATA_DIMS) -> str:
    """DuckDB: the first min(quota, n) rows per stratum in hash order."""
    cols = ["brand", *strata]
    col_list = ", ".join(cols)
    on = " AND ".join(f"r.{c} = q.{c}" for c in cols)
    return f"""
WITH q AS ({allocation_sql(universe_sql, target, strata)}),
r AS (SELECT *, row_number() OVER (PARTITION BY {col_list} ORDER BY {_rank_sql(seed)}, msisdn) AS rn
      FROM ({universe_sql}) u)
SELECT {_UNIVERSE_COLS} FROM r JOIN q ON {on} WHERE r.rn <= q.quota"""


def simple_random_sample_sql(universe_sql: str, n: int, seed: str) -> str:
    return f"SELECT * FROM ({universe_sql}) u ORDER BY {_rank_sql(seed)}, msisdn LIMIT {int(n)}"


def quota_sample_sql(universe_sql: str, seed: str) -> str:
    return f"""
WITH q AS (SELECT brand, province, age_bin, sum(quota) AS quota FROM provider_quotas GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY brand, province, age_bin ORDER BY {_rank_sql(seed)}, msisdn) AS rn
      FROM ({universe_sql}) u)
SELECT {_UNIVERSE_COLS} FROM r JOIN q ON r.brand = q.brand AND r.province = q.province AND r.age_bin = q.age_bin
WHERE r.rn <= q.quota"""


def oversample_plan_sql(universe_sql: str) -> str:
    return f"""
WITH a AS (SELECT brand, province, age_bin, count(*) AS available FROM ({universe_sql}) u GROUP BY ALL)
SELECT q.quota_id, q.brand, q.province, q.age_bin, q.quota, q.expected_match_bp,
       CASE WHEN q.expected_match_bp > 0 THEN CAST((q.quota * 10000 + q.expected_match_bp - 1) // q.expected_match_bp AS BIGINT) END AS rows_to_draw,
       CAST(coalesce(a.available, 0) AS BIGINT) AS available,
       CASE WHEN q.expected_match_bp > 0 THEN coalesce(a.available, 0) >= (q.quota * 10000 + q.expected_match_bp - 1) // q.expected_match_bp END AS enough
FROM provider_quotas q LEFT JOIN a ON a.brand = q.brand AND a.province = q.province AND a.age_bin = q.age_bin"""


def _universe_sql() -> str:
    from strataforge.plans.universe import BUILD_UNIVERSE_SQL

    return BUILD_UNIVERSE_SQL


# DuckDB: quota table at the default target.
ALLOCATE_QUOTAS_SQL = allocation_sql(_universe_sql(), presets.DEFAULT_TARGET_PER_BRAND)

# DuckDB: the stratified sample at the default target and seed.
DRAW_STRATIFIED_SAMPLE_SQL = stratified_sample_sql(_universe_sql(), presets.DEFAULT_TARGET_PER_BRAND, presets.DEFAULT_SEED)

# DuckDB: the sample over province and age bin only.
STRATIFIED_SAMPLE_CUSTOM_SQL = stratified_sample_sql(
    _universe_sql(), presets.DEFAULT_TARGET_PER_BRAND, presets.DEFAULT_SEED, ("province", "age_bin")
)

# DuckDB: simple random sample of the default size.
SIMPLE_RANDOM_SAMPLE_SQL = simple_random_sample_sql(_universe_sql(), presets.DEFAULT_SIMPLE_SAMPLE_N, presets.DEFAULT_SEED)

# DuckDB: sample to the provider's quota table.
QUOTA_SAMPLE_SQL = quota_sample_sql(_universe_sql(), presets.DEFAULT_SEED)

# DuckDB: rows to submit per quota row.
OVERSAMPLE_PLAN_SQL = oversample_plan_sql(_universe_sql())

# DuckDB: the sample enlarged for a 40% expected match rate.
OVERSAMPLED_STRATIFIED_SAMPLE_SQL = stratified_sample_sql(
    _universe_sql(), oversampled_target(presets.DEFAULT_TARGET_PER_BRAND, 4000), presets.DEFAULT_SEED
)

# DuckDB: the sorted sample cut to the default cap.
CAPPED_STRATIFIED_SAMPLE_SQL = (
    f"SELECT * FROM ({DRAW_STRATIFIED_SAMPLE_SQL}) s ORDER BY "
    + ", ".join(f"{c} NULLS FIRST" for c in SORT_COLUMNS)
    + f", msisdn LIMIT {presets.DEFAULT_CAP}"
)


def design_weights(sample: DataFrame, universe: DataFrame, strata: Sequence[str] = presets.STRATA_DIMS) -> DataFrame:
    """Per sampled row, its stratum's inverse inclusion rate: stratum size in
    the universe over rows sampled from it. Weighted sums over the sample
    estimate population totals. `(msisdn, brand, stratum_key, stratum_n,
    sampled_n, design_weight)`."""
    from strataforge.operators.allocate import stratum_key

    cols = [presets.GROUP_COL, *strata]
    sizes = stratum_counts(universe, cols)
    taken = sample.groupBy(*cols).agg(F.count(F.lit(1)).alias("sampled_n"))
    weights = join_null_safe(taken, sizes, cols, "inner")
    rows = join_null_safe(sample.select(presets.KEY_COL, *cols), weights, cols, "inner")
    return rows.select(
        presets.KEY_COL, presets.GROUP_COL, stratum_key(cols).alias("stratum_key"),
        F.col("stratum_n").cast("long").alias("stratum_n"), F.col("sampled_n").cast("long").alias("sampled_n"),
        (F.col("stratum_n") / F.col("sampled_n")).alias("design_weight"),
    )


def design_weights_sql(sample_sql: str, universe_sql: str) -> str:
    cols = ["brand", *presets.STRATA_DIMS]
    col_list = ", ".join(cols)
    on = " AND ".join(f"s.{c} = n.{c}" for c in cols)
    on2 = " AND ".join(f"s.{c} = m.{c}" for c in cols)
    return f"""
WITH s AS ({sample_sql}),
n AS (SELECT {col_list}, count(*) AS stratum_n FROM ({universe_sql}) u GROUP BY ALL),
m AS (SELECT {col_list}, count(*) AS sampled_n FROM s GROUP BY ALL)
SELECT s.msisdn, s.brand, {_key_sql(['s.' + c for c in cols])} AS stratum_key, n.stratum_n, m.sampled_n,
       CAST(n.stratum_n AS DOUBLE) / m.sampled_n AS design_weight
FROM s JOIN n ON {on} JOIN m ON {on2}"""


# DuckDB: design weights of the default sample.
SAMPLE_DESIGN_WEIGHTS_SQL = design_weights_sql(DRAW_STRATIFIED_SAMPLE_SQL, _universe_sql())
