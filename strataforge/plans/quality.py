"""The engine's QC checks applied to the subscriber tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataforge import presets
from strataforge.functions.columns import GEOHASH6_PATTERN, GEOHASH_PATTERN, MSISDN_PATTERN, NIK_PATTERN
from strataforge.operators import qc
from strataforge.sources.tables import scan_since

KEY_FIELDS = ("nik", "province", "user_persona", "age_bin", "neighborhood_tier_grouped", "ses_category")
MISSING_FIELDS = ("nik", "kabupaten", "province", "user_persona", "age_bin", "neighborhood_tier",
                  "neighborhood_tier_grouped", "ses_category")


def _one_of(values) -> str:
    return "^(" + "|".join(values) + r")\z"


TIER_PATTERN = _one_of(presets.TIER_GROUPS)
SES_PATTERN = _one_of(presets.SES_VALUES)


def format_errors(registries: Mapping[str, DataFrame], profile: DataFrame, ses: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per raw table and field: non-NULL values and those breaking the format."""
    parts = [qc.format_errors(df, name, {"nik": NIK_PATTERN, "msisdn": MSISDN_PATTERN}) for name, df in registries.items()]
    parts.append(qc.format_errors(profile, "profile", {"geohash": GEOHASH_PATTERN, "neighborhood_tier": TIER_PATTERN}))
    parts.append(qc.format_errors(ses, "ses", {"cat": SES_PATTERN}))
    parts.append(qc.format_errors(lookup, "tier_lookup", {"neighborhood_tier": TIER_PATTERN, "geohash_6": GEOHASH6_PATTERN}))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicates_in_extract(extract: DataFrame) -> DataFrame:
    return qc.duplicate_values(extract, ["msisdn", "nik"])


def missing_rates(population: DataFrame) -> DataFrame:
    return qc.missing_rates(population, MISSING_FIELDS)


def gate(sample: DataFrame, expected_n: int) -> DataFrame:
    return qc.gate(sample, "msisdn", KEY_FIELDS, expected_n, presets.QC_MISSING_LIMIT_PCT)


def failed_checks(gate_report: DataFrame) -> list[str]:
    """Names of failed checks (the report has about eight rows)."""
    return [r["check"] for r in gate_report.where(~F.col("passed")).select("check").collect()]


def outlier_fields(profile: DataFrame, usage_events: DataFrame, since=presets.DEFAULT_SINCE):
    return [
        ("profile.age", scan_since(profile, "partition_month", since), "age"),
        ("usage_events.amount_idr", usage_events, "amount_idr"),
        ("usage_events.volume_mb", usage_events, "volume_mb"),
    ]


def outliers(profile: DataFrame, usage_events: DataFrame, k: float = 1.5, accuracy: int | None = None) -> DataFrame:
    """IQR fences and outlier counts for age, amount and volume."""
    parts = [qc.iqr_fences(df, name, col, k, accuracy) for name, df, col in outlier_fields(profile, usage_events)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def impute_flagged(population: DataFrame, fills: Mapping[str, str] | None = None) -> DataFrame:
    """Fills NULLs with stated defaults and adds `<field>_imputed` flags."""
    fills = fills or {"kabupaten": "Unknown", "ses_category": "Unknown", "neighborhood_tier_grouped": "Unknown"}
    cols = []
    for c in population.columns:
        cols.append(F.coalesce(F.col(c), F.lit(fills[c])).alias(c) if c in fills else F.col(c))
    flags = [F.col(c).isNull().alias(f"{c}_imputed") for c in fills]
    return population.select(*cols, *flags)


# DuckDB statements of the same reports, used to cross-check the jobs.


def profile_sql(source_sql: str, dims=presets.PROFILE_DIMS, null_labels=presets.PROFILE_NULL_LABELS, by=()) -> str:
    """DuckDB: the long distribution report over `source_sql`."""
    by = list(by)
    by_sel = "".join(f"{b}, " for b in by)
    parts = []
    for d in dims:
        val = f"CAST({d} AS VARCHAR)"
        if d in null_labels:
            val = f"coalesce({val}, '{null_labels[d]}')"
        parts.append(f"SELECT {by_sel}'{d}' AS dimension, {val} AS value, msisdn FROM src")
    by_group = ", ".join(by)
    totals = (
        f"SELECT {by_sel}count(DISTINCT msisdn) AS total FROM src GROUP BY {by_group}" if by
        else "SELECT count(DISTINCT msisdn) AS total FROM src"
    )
    join = " AND ".join(f"d.{b} = t.{b}" for b in by) if by else "TRUE"
    by_d = "".join(f"d.{b}, " for b in by)
    return f"""
WITH src AS ({source_sql}), d AS ({' UNION ALL '.join(parts)}), t AS ({totals})
SELECT {by_d}d.dimension, d.value, count(DISTINCT d.msisdn) AS n,
       CAST((20000 * count(DISTINCT d.msisdn) + t.total) // (2 * t.total) AS DOUBLE) / 100 AS pct
FROM d JOIN t ON {join} GROUP BY {by_d}d.dimension, d.value, t.total"""


def representativeness_sql(sample_sql: str, population_sql: str, dims=presets.REPRESENTATIVENESS_DIMS) -> str:
    s = profile_sql(sample_sql, dims, presets.PROFILE_NULL_LABELS, ["brand"])
    p = profile_sql(population_sql, dims, presets.PROFILE_NULL_LABELS, ["brand"])
    return f"""
WITH s AS ({s}), p AS ({p})
SELECT coalesce(s.brand, p.brand) AS brand, coalesce(s.dimension, p.dimension) AS dimension,
       CASE WHEN s.brand IS NOT NULL THEN s.value ELSE p.value END AS value,
       CAST(coalesce(s.n, 0) AS BIGINT) AS n_sample, CAST(coalesce(p.n, 0) AS BIGINT) AS n_population,
       coalesce(s.pct, 0.0) AS pct_sample, coalesce(p.pct, 0.0) AS pct_population,
       coalesce(s.pct, 0.0) - coalesce(p.pct, 0.0) AS gap,
       coalesce(s.n, 0) = 0 AND coalesce(p.n, 0) > 0 AS coverage_gap
FROM s FULL OUTER JOIN p ON s.brand = p.brand AND s.dimension = p.dimension AND s.value IS NOT DISTINCT FROM p.value"""


def missing_rates_sql(population_sql: str, fields=MISSING_FIELDS) -> str:
    parts = [
        f"SELECT '{f}' AS field, CAST(count(*) FILTER (WHERE {f} IS NULL) AS BIGINT) AS n_missing, "
        f"CAST(count(*) AS BIGINT) AS n_rows FROM p"
        for f in fields
    ]
    return f"""
WITH p AS ({population_sql}), m AS ({' UNION ALL '.join(parts)})
SELECT field, n_missing, n_rows,
       CASE WHEN n_rows > 0 THEN CAST((20000 * n_missing + n_rows) // (2 * n_rows) AS DOUBLE) / 100 END AS pct FROM m"""


def gate_sql(sample_sql: str, expected_n: int, fields=KEY_FIELDS) -> str:
    parts = [
        f"SELECT 'row_count' AS check, CAST(count(*) AS DOUBLE) AS observed, CAST({int(expected_n)} AS DOUBLE) AS \"limit\", "
        f"count(*) = {int(expected_n)} AND count(*) > 0 AS passed FROM s",
        "SELECT 'duplicate_msisdn', CAST(d AS DOUBLE), 0.0, d = 0 FROM (SELECT "
        "(SELECT count(*) FROM (SELECT msisdn FROM s WHERE msisdn IS NOT NULL GROUP BY msisdn HAVING count(*) > 1)) + "
        "(SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM s WHERE msisdn IS NULL) AS d)",
    ]
    for f in fields:
        obs = f"CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE {f} IS NULL) / count(*) ELSE 0.0 END"
        parts.append(f"SELECT 'missing_{f}', CAST({obs} AS DOUBLE), 5.0, {obs} < 5 FROM s")
    return f"WITH s AS ({sample_sql}) " + " UNION ALL ".join(parts)


def strata_fit_sql(sample_sql: str, plan_sql: str) -> str:
    cols = ["brand", *presets.STRATA_DIMS]
    on = " AND ".join(f"p.{c} IS NOT DISTINCT FROM a.{c}" for c in cols)
    sel = ", ".join(f"coalesce(p.{c}, a.{c}) AS {c}" for c in cols)
    return f"""
WITH p AS ({plan_sql}), a AS (SELECT {', '.join(cols)}, count(*) AS achieved FROM ({sample_sql}) s GROUP BY ALL)
SELECT {sel}, CAST(coalesce(p.quota, 0) AS BIGINT) AS expected, CAST(coalesce(a.achieved, 0) AS BIGINT) AS achieved,
       CAST(coalesce(a.achieved, 0) - coalesce(p.quota, 0) AS BIGINT) AS diff
FROM p FULL OUTER JOIN a ON {on}"""


def duplicates_sql(extract_sql: str) -> str:
    return f"""
WITH e AS ({extract_sql}),
v AS (SELECT 'msisdn' AS field, msisdn AS value FROM e UNION ALL SELECT 'nik', nik FROM e)
SELECT field, value, count(*) AS n_rows FROM v WHERE value IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""


def impute_sql(population_sql: str) -> str:
    return f"""
SELECT msisdn, nik, brand, coalesce(kabupaten, 'Unknown') AS kabupaten, province, user_persona, age_bin,
       neighborhood_tier, coalesce(neighborhood_tier_grouped, 'Unknown') AS neighborhood_tier_grouped,
       coalesce(ses_category, 'Unknown') AS ses_category,
       kabupaten IS NULL AS kabupaten_imputed, ses_category IS NULL AS ses_category_imputed,
       neighborhood_tier_grouped IS NULL AS neighborhood_tier_grouped_imputed
FROM ({population_sql}) p"""


_GEOHASH_CHARS = "[0-9b-hjkmnp-z]"
_FORMAT_FIELDS = (
    ("registry_a", "nik", None), ("registry_a", "msisdn", "62[0-9]{8,11}"),
    ("registry_b", "nik", None), ("registry_b", "msisdn", "62[0-9]{8,11}"),
    ("profile", "geohash", _GEOHASH_CHARS + "{6,}"),
    ("profile", "neighborhood_tier", "(" + "|".join(presets.TIER_GROUPS) + ")"),
    ("ses", "cat", "(" + "|".join(presets.SES_VALUES) + ")"),
    ("tier_lookup", "neighborhood_tier", "(" + "|".join(presets.TIER_GROUPS) + ")"),
    ("tier_lookup", "geohash_6", _GEOHASH_CHARS + "{6}"),
)


def format_errors_sql() -> str:
    from strataforge.plans.identities import NIK_FULL_MATCH

    parts = []
    for table, field, pattern in _FORMAT_FIELDS:
        pattern = pattern or NIK_FULL_MATCH
        parts.append(
            f"SELECT '{table}' AS table_name, '{field}' AS field, count({field}) AS n_checked, "
            f"count(*) FILTER (WHERE {field} IS NOT NULL AND NOT regexp_full_match({field}, '{pattern}')) AS n_errors "
            f"FROM {table}"
        )
    return " UNION ALL ".join(parts)


def outliers_sql(k: float = 1.5) -> str:
    from strataforge.plans.identities import _sql_date

    fields = (
        ("profile.age", "age", f"profile WHERE partition_month >= {_sql_date(presets.DEFAULT_SINCE)}"),
        ("usage_events.amount_idr", "amount_idr", "usage_events"),
        ("usage_events.volume_mb", "volume_mb", "usage_events"),
    )
    parts = []
    for name, col, src in fields:
        parts.append(f"""
SELECT '{name}' AS field, n_values, q1, q3, q1 - {k} * (q3 - q1) AS lower, q3 + {k} * (q3 - q1) AS upper,
       (SELECT count(*) FROM {src} {'AND' if 'WHERE' in src else 'WHERE'} {col} IS NOT NULL
          AND (CAST({col} AS DOUBLE) < q1 - {k} * (q3 - q1) OR CAST({col} AS DOUBLE) > q3 + {k} * (q3 - q1))) AS n_outliers
FROM (SELECT count({col}) AS n_values, quantile_cont(CAST({col} AS DOUBLE), 0.25) AS q1,
             quantile_cont(CAST({col} AS DOUBLE), 0.75) AS q3 FROM {src}) x""")
    return " UNION ALL ".join(parts)


def _u() -> str:
    from strataforge.plans.universe import BUILD_UNIVERSE_SQL

    return BUILD_UNIVERSE_SQL


def _pop() -> str:
    from strataforge.plans.universe import ENRICHED_POPULATION_SQL

    return ENRICHED_POPULATION_SQL


def _sample() -> str:
    from strataforge.plans.sampling import DRAW_STRATIFIED_SAMPLE_SQL

    return DRAW_STRATIFIED_SAMPLE_SQL


# DuckDB: profile of the default stored sample.
PROFILE_SAMPLE_DISTRIBUTION_SQL = profile_sql(_sample())
# DuckDB: profile of the whole universe.
DISTRIBUTION_PROFILE_UNIVERSE_SQL = profile_sql(_u())
# DuckDB: missing rates of the enriched population.
QC_MISSING_RATES_SQL = missing_rates_sql(_pop())
# DuckDB: format errors of the raw tables.
QC_FORMAT_ERRORS_SQL = format_errors_sql()
# DuckDB: gate report of the default sample.
QC_GATE_SQL = gate_sql(_sample(), 2 * presets.DEFAULT_TARGET_PER_BRAND)
def _plan() -> str:
    from strataforge.plans.sampling import ALLOCATE_QUOTAS_SQL

    return ALLOCATE_QUOTAS_SQL


# DuckDB: strata fit of the default sample.
QC_STRATA_FIT_SQL = strata_fit_sql(_sample(), _plan())
# DuckDB: sample against population shares.
QC_REPRESENTATIVENESS_SQL = representativeness_sql(_sample(), _u())
# DuckDB: fill-and-flag of the population.
IMPUTE_FLAGGED_SQL = impute_sql(_pop())
# DuckDB: exact IQR fences.
QC_OUTLIERS_SQL = outliers_sql()


def _duplicates_default() -> str:
    from strataforge.plans.universe import BUILD_UNIVERSE_ALL_MONTHS_SQL

    return duplicates_sql(BUILD_UNIVERSE_ALL_MONTHS_SQL)


# DuckDB: repeated numbers and IDs in the literal extract.
QC_DUPLICATES_SQL = _duplicates_default()
