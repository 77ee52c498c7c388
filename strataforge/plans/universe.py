"""The sampling universe: identity-valid subscribers enriched with their
profile, socio-economic segment and neighbourhood tier, with the six stratum
dimensions derived.

Plan shape: the identity, profile and SES reductions are each a grouped
aggregation on `msisdn`, so the two joins between them reuse one hash
partitioning (no extra exchange). The tier lookup is reduced to one row per
cell and broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataforge import presets
from strataforge.functions import age_bin, first_element, first_element_except, fold_categories
from strataforge.operators.dedupe import latest_per_key, pick_per_key
from strataforge.operators.joins import broadcast_if_small
from strataforge.plans.identities import USABLE_REGISTRY_ROWS_SQL, _sql_date, build_identities
from strataforge.sources.tables import scan_since, scan_snapshot

PROFILE_PAYLOAD = ("partition_month", "kabupaten", "province", "user_persona", "age", "neighborhood_tier", "geohash")
DIMENSION_COLUMNS = ("province", "user_persona", "age_bin", "neighborhood_tier_grouped", "ses_category")


def _months(df: DataFrame, since=None, at=None) -> DataFrame:
    if at is not None:
        return scan_snapshot(df, "partition_month", at)
    return scan_since(df, "partition_month", since if since is not None else presets.DEFAULT_SINCE)


def latest_profile(profile: DataFrame, since=presets.DEFAULT_SINCE, at=None) -> DataFrame:
    """Newest profile row per number; ties go to the smallest row in column
    order with NULLs first."""
    return latest_per_key(_months(profile, since, at), ["msisdn"], ["partition_month"], PROFILE_PAYLOAD)


def latest_ses(ses: DataFrame, since=presets.DEFAULT_SINCE, at=None) -> DataFrame:
    """Newest SES row per number (smallest `cat`, NULL first, on ties)."""
    return latest_per_key(_months(ses, since, at), ["msisdn"], ["partition_month"], ["cat"])


def resolve_tier_lookup(lookup: DataFrame) -> DataFrame:
    """One row per non-NULL cell: its tier when all non-NULL rows agree,
    NULL when they conflict, and the number of distinct non-NULL tiers."""
    cells = lookup.where(F.col("geohash_6").isNotNull()).groupBy("geohash_6").agg(
        F.min("neighborhood_tier").alias("__lo"),
        F.max("neighborhood_tier").alias("__hi"),
        F.count_distinct("neighborhood_tier").alias("n_tiers"),
    )
    tier = F.when(F.col("__lo") == F.col("__hi"), F.col("__lo"))
    return cells.select("geohash_6", tier.alias("lookup_tier"), "n_tiers")


def _cell(geohash: str = "geohash") -> F.Column:
    g = F.col(geohash)
    return F.when(F.length(g) >= 6, F.substring(g, 1, 6))


def attach_lookup(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-joins the resolved lookup on the first six geohash characters."""
    cells = broadcast_if_small(resolve_tier_lookup(lookup))
    return df.join(cells, _cell() == cells["geohash_6"], "left").drop("geohash_6")


def derive_dimensions(
    df: DataFrame, lookup_tier: str = "lookup_tier", ses_cat: str = "cat", carry: list[str] | None = None
) -> DataFrame:
    """The universe columns of a joined profile/SES/lookup row, after any
    `carry` columns kept as they are."""
    tier = F.coalesce(F.col("neighborhood_tier"), F.col(lookup_tier))
    return df.select(
        *(carry or []),
        "msisdn",
        "nik",
        "brand",
        first_element("kabupaten").alias("kabupaten"),
        first_element("province").alias("province"),
        first_element_except("user_persona").alias("user_persona"),
        age_bin("age").alias("age_bin"),
        tier.alias("neighborhood_tier"),
        fold_categories(tier).alias("neighborhood_tier_grouped"),
        F.col(ses_cat).alias("ses_category"),
    )


def complete_cases(df: DataFrame, cols) -> DataFrame:
    """Rows where every listed column is non-NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def enriched_population(
    registries: Mapping[str, DataFrame],
    profile: DataFrame,
    ses: DataFrame,
    lookup: DataFrame,
    since=presets.DEFAULT_SINCE,
    month=None,
) -> DataFrame:
    """Universe columns for every identity-valid number with a profile row,
    before incomplete rows are dropped. `month` picks one snapshot by
    equality instead of the newest month on or after `since`."""
    ids = build_identities(registries, since)
    prof = latest_profile(profile, since, month)
    cats = latest_ses(ses, since, month)
    joined = ids.join(prof, "msisdn", "inner").join(cats, "msisdn", "left")
    return derive_dimensions(attach_lookup(joined, lookup))


def build_universe(
    registries: Mapping[str, DataFrame],
    profile: DataFrame,
    ses: DataFrame,
    lookup: DataFrame,
    since=presets.DEFAULT_SINCE,
    month=None,
) -> DataFrame:
    """The eligible population, one row per number, all dimensions known
    (`kabupaten` may be NULL)."""
    return complete_cases(enriched_population(registries, profile, ses, lookup, since, month), DIMENSION_COLUMNS)


def build_universe_all_months(
    registries: Mapping[str, DataFrame],
    profile: DataFrame,
    ses: DataFrame,
    lookup: DataFrame,
    since=presets.DEFAULT_SINCE,
) -> DataFrame:
    """The literal extract: every profile month on or after `since` times
    every SES month, and one row per matching lookup row. A bag."""
    ids = build_identities(registries, since)
    prof = scan_since(profile, "partition_month", since).drop("partition_month")
    cats = scan_since(ses, "partition_month", since).select("msisdn", "cat")
    cells = lookup.select("geohash_6", F.col("neighborhood_tier").alias("lookup_tier"))
    joined = ids.join(prof, "msisdn", "inner").join(cats, "msisdn", "left")
    joined = joined.join(broadcast_if_small(cells), F.substring("geohash", 1, 6) == cells["geohash_6"], "left")
    return complete_cases(derive_dimensions(joined), DIMENSION_COLUMNS)


def tier_fallback_coverage(
    registries: Mapping[str, DataFrame], profile: DataFrame, lookup: DataFrame, since=presets.DEFAULT_SINCE
) -> DataFrame:
    """Where each identity-valid subscriber's tier comes from, per brand."""
    ids = build_identities(registries, since)
    prof = latest_profile(profile, since)
    rows = attach_lookup(ids.join(prof, "msisdn", "inner"), lookup)
    own = F.col("neighborhood_tier")
    source = (
        F.when(own.isNotNull(), F.lit("own"))
        .when(F.col("n_tiers") == 1, F.lit("lookup"))
        .when(F.col("n_tiers") > 1, F.lit("ambiguous"))
        .otherwise(F.lit("none"))
    )
    grouped = fold_categories(F.coalesce(own, F.col("lookup_tier")))
    return rows.groupBy("brand", source.alias("source")).agg(
        F.count(F.lit(1)).alias("n"), F.count(grouped).alias("n_grouped")
    )


def check_tier_lookup_unique(lookup: DataFrame) -> DataFrame:
    """Cells (NULL included) that occur more than once, with their row count
    and distinct non-NULL tiers. An empty result and no NULL cell pass."""
    agg = lookup.groupBy("geohash_6").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("neighborhood_tier").alias("n_tiers")
    )
    return agg.where(F.col("n_rows") > 1)


def tier_lookup_is_unique(lookup: DataFrame) -> bool:
    """True when the lookup has one row per cell and no NULL cell."""
    row = lookup.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("geohash_6").alias("d")).first()
    return row["n"] == row["d"]


def universe_size_by_month(
    registries: Mapping[str, DataFrame],
    profile: DataFrame,
    ses: DataFrame,
    lookup: DataFrame,
    since=presets.DEFAULT_SINCE,
) -> DataFrame:
    """Per profile month and brand: identity-valid numbers with a profile row
    that month, and the universe built from that single snapshot.

    All months are built in one plan: the snapshot month is part of the
    grouping key instead of running one job per month.
    """
    ids = build_identities(registries, since)
    prof = pick_per_key(profile, ["msisdn", "partition_month"], [], PROFILE_PAYLOAD[1:])
    cats = pick_per_key(ses, ["msisdn", "partition_month"], [], ["cat"])
    joined = ids.join(prof, "msisdn", "inner").join(cats, ["msisdn", "partition_month"], "left")
    dims = derive_dimensions(attach_lookup(joined, lookup), carry=["partition_month"])
    complete = F.lit(True)
    for c in DIMENSION_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    counted = dims.groupBy("partition_month", "brand").agg(
        F.count_distinct("msisdn").alias("n_profile"),
        F.count(F.when(complete, F.lit(1))).alias("n_universe"),
    )
    brands = F.array(*[F.lit(b) for b in presets.BRAND_PREFIXES])
    grid = profile.select("partition_month").distinct().select("partition_month", F.explode(brands).alias("brand"))
    out = grid.join(counted, ["partition_month", "brand"], "left")
    return out.select(
        "partition_month",
        "brand",
        F.coalesce("n_profile", F.lit(0)).cast("long").alias("n_profile"),
        F.coalesce("n_universe", F.lit(0)).cast("long").alias("n_universe"),
    )


def shared_national_ids(universe: DataFrame) -> DataFrame:
    """IDs held by two or more distinct numbers of the population."""
    agg = universe.where(F.col("nik").isNotNull()).groupBy("nik").agg(
        F.count_distinct("msisdn").alias("n_msisdn"), F.count_distinct("brand").alias("n_brands")
    )
    return agg.where(F.col("n_msisdn") >= 2)


def _age_bin_sql(col: str) -> str:
    parts = [f"WHEN {col} IS NULL THEN NULL"]
    for label, low, high in presets.AGE_BINS:
        cond = " AND ".join(x for x in (f"{col} >= {low}" if low is not None else "", f"{col} < {high}" if high is not None else "") if x)
        parts.append(f"WHEN {cond} THEN '{label}'")
    return "CASE " + " ".join(parts) + " END"


def _fold_sql(col: str) -> str:
    groups: dict[str, list[str]] = {}
    for value, group in presets.TIER_GROUPS.items():
        groups.setdefault(group, []).append(value)
    parts = [f"WHEN {col} IN ({', '.join(repr(v) for v in vs)}) THEN '{g}'" for g, vs in groups.items()]
    return "CASE " + " ".join(parts) + " END"


_PROFILE_ORDER = "partition_month DESC, " + ", ".join(f"{c} ASC NULLS FIRST" for c in PROFILE_PAYLOAD[1:])


def _latest_sql(month_test: str) -> str:
    return f"""
prof AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY msisdn ORDER BY {_PROFILE_ORDER}) AS rn
                        FROM profile WHERE {month_test}) WHERE rn = 1),
sesl AS (SELECT msisdn, cat FROM (SELECT msisdn, cat, row_number() OVER (PARTITION BY msisdn
                        ORDER BY partition_month DESC, cat ASC NULLS FIRST) AS rn
                        FROM ses WHERE {month_test}) WHERE rn = 1)"""


# DuckDB: lookup cells with an agreed tier (NULL when rows conflict).
TIER_CELLS_SQL = """
SELECT geohash_6, CASE WHEN min(neighborhood_tier) = max(neighborhood_tier) THEN min(neighborhood_tier) END AS lookup_tier,
       count(DISTINCT neighborhood_tier) AS n_tiers
FROM tier_lookup WHERE geohash_6 IS NOT NULL GROUP BY geohash_6
"""

_DERIVED_SELECT = f"""
SELECT msisdn, nik, brand, kabupaten[1] AS kabupaten, province[1] AS province,
       list_filter(user_persona, lambda x: x IS NOT NULL AND x <> '{presets.PERSONA_OTHERS}')[1] AS user_persona,
       {_age_bin_sql('age')} AS age_bin,
       coalesce(own_tier, lookup_tier) AS neighborhood_tier,
       {_fold_sql('coalesce(own_tier, lookup_tier)')} AS neighborhood_tier_grouped,
       cat AS ses_category
FROM joined"""

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in DIMENSION_COLUMNS)


def _enriched_sql(month_test: str) -> str:
    from strataforge.plans.identities import BUILD_IDENTITIES_SQL

    return f"""
WITH ids AS ({BUILD_IDENTITIES_SQL}),{_latest_sql(month_test)},
cells AS ({TIER_CELLS_SQL}),
joined AS (SELECT i.msisdn, i.nik, i.brand, p.kabupaten, p.province, p.user_persona, p.age,
                  p.neighborhood_tier AS own_tier, p.geohash, s.cat, c.lookup_tier
           FROM ids i JOIN prof p ON p.msisdn = i.msisdn LEFT JOIN sesl s ON s.msisdn = i.msisdn
           LEFT JOIN cells c ON length(p.geohash) >= 6 AND left(p.geohash, 6) = c.geohash_6)
{_DERIVED_SELECT}"""


# DuckDB: the population before incomplete rows are dropped.
ENRICHED_POPULATION_SQL = _enriched_sql(f"partition_month >= {_sql_date(presets.DEFAULT_SINCE)}")

# DuckDB: the universe.
BUILD_UNIVERSE_SQL = f"SELECT * FROM ({ENRICHED_POPULATION_SQL}) e WHERE {_COMPLETE}"

# DuckDB: the universe from the April snapshot alone.
_APRIL = "partition_month = DATE '2026-04-01'"
BUILD_UNIVERSE_AT_MONTH_SQL = f"SELECT * FROM ({_enriched_sql(_APRIL)}) e WHERE {_COMPLETE}"

# DuckDB: the literal extract (a bag).
BUILD_UNIVERSE_ALL_MONTHS_SQL = f"""
WITH ids AS ({USABLE_REGISTRY_ROWS_SQL.replace('SELECT dt_id, msisdn', 'SELECT msisdn')}),
ids1 AS (SELECT msisdn, min(nik) AS nik, min(brand) AS brand FROM ids GROUP BY msisdn),
joined AS (SELECT i.msisdn, i.nik, i.brand, p.kabupaten, p.province, p.user_persona, p.age,
                  p.neighborhood_tier AS own_tier, p.geohash, s.cat, c.neighborhood_tier AS lookup_tier
           FROM ids1 i JOIN profile p ON p.msisdn = i.msisdn AND p.partition_month >= {_sql_date(presets.DEFAULT_SINCE)}
           LEFT JOIN ses s ON s.msisdn = i.msisdn AND s.partition_month >= {_sql_date(presets.DEFAULT_SINCE)}
           LEFT JOIN tier_lookup c ON left(p.geohash, 6) = c.geohash_6)
SELECT * FROM ({_DERIVED_SELECT}) d WHERE {_COMPLETE}
"""

# DuckDB: lookup cells seen more than once.
CHECK_TIER_LOOKUP_UNIQUE_SQL = """
SELECT geohash_6, count(*) AS n_rows, count(DISTINCT neighborhood_tier) AS n_tiers
FROM tier_lookup GROUP BY geohash_6 HAVING count(*) > 1
"""

def _ids_sql() -> str:
    from strataforge.plans.identities import BUILD_IDENTITIES_SQL

    return BUILD_IDENTITIES_SQL


# DuckDB: where each subscriber's tier comes from.
TIER_FALLBACK_COVERAGE_SQL = f"""
WITH ids AS ({_ids_sql()}),{_latest_sql(f"partition_month >= {_sql_date(presets.DEFAULT_SINCE)}")},
cells AS ({TIER_CELLS_SQL}),
j AS (SELECT i.brand, p.neighborhood_tier AS own, c.lookup_tier, c.n_tiers
      FROM ids i JOIN prof p ON p.msisdn = i.msisdn
      LEFT JOIN cells c ON length(p.geohash) >= 6 AND left(p.geohash, 6) = c.geohash_6)
SELECT brand,
       CASE WHEN own IS NOT NULL THEN 'own' WHEN n_tiers = 1 THEN 'lookup' WHEN n_tiers > 1 THEN 'ambiguous' ELSE 'none' END AS source,
       count(*) AS n, count({_fold_sql('coalesce(own, lookup_tier)')}) AS n_grouped
FROM j GROUP BY 1, 2
"""


# DuckDB: IDs held by several numbers of the universe.
SHARED_NATIONAL_IDS_SQL = f"""
SELECT nik, count(DISTINCT msisdn) AS n_msisdn, count(DISTINCT brand) AS n_brands
FROM ({BUILD_UNIVERSE_SQL}) u WHERE nik IS NOT NULL GROUP BY nik HAVING count(DISTINCT msisdn) >= 2
"""
