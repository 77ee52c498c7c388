"""Subscriber identities from the brand registries.

A registry row is usable when it is recent enough (`dt_id >= since`), its
number carries one of the registry's own brand prefixes, and its national ID
has a valid shape. Each number keeps its smallest valid ID.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataforge import presets
from strataforge.functions import has_any_prefix, is_valid_nik
from strataforge.sources.tables import scan_since


def _check_key_type(df: DataFrame, name: str) -> None:
    """Numbers may be text or integers; a floating-point number would turn
    into scientific notation when read as text, so it is refused."""
    from pyspark.sql import types as T

    dtype = df.schema["msisdn"].dataType
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)) and not (
        isinstance(dtype, T.DecimalType) and dtype.scale == 0
    ):
        raise TypeError(f"{name}.msisdn is {dtype.simpleString()}; store numbers as text or integers")


def usable_registry_rows(
    registries: Mapping[str, DataFrame],
    since=presets.DEFAULT_SINCE,
    registry_brands: Mapping[str, str] = presets.REGISTRY_BRANDS,
    prefixes: Mapping[str, tuple[str, ...]] = presets.BRAND_PREFIXES,
) -> DataFrame:
    """Registry rows that pass the date, prefix and ID-shape rules, labelled
    with the registry's brand (a number of another brand is dropped)."""
    parts = []
    for name, df in registries.items():
        _check_key_type(df, name)
        brand = registry_brands[name]
        rows = scan_since(df, "dt_id", since).where(has_any_prefix("msisdn", prefixes[brand]) & is_valid_nik("nik"))
        parts.append(rows.select("dt_id", "msisdn", "nik", F.lit(brand).alias("brand")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def exclusions_by_rule(
    registries: Mapping[str, DataFrame],
    since=presets.DEFAULT_SINCE,
    registry_brands: Mapping[str, str] = presets.REGISTRY_BRANDS,
    prefixes: Mapping[str, tuple[str, ...]] = presets.BRAND_PREFIXES,
) -> DataFrame:
    """Per registry and identity rule, in the order in which they apply: rows
    that this rule drops first (`n_dropped`), rows that break it whatever the
    others say (`n_failing`) and rows left after it. Each registry is read once."""
    parts = []
    for name, df in registries.items():
        brand = registry_brands[name]
        has_id = F.col("nik").isNotNull()
        # Each rule with the rows that it can judge.
        rules = {
            "date": (F.col("dt_id") >= F.lit(since), F.lit(True)),
            "prefix": (has_any_prefix("msisdn", prefixes[brand]), F.lit(True)),
            "nik_present": (has_id, F.lit(True)),
            "nik_shape": (is_valid_nik("nik"), has_id),
        }
        passed, counts, rows = F.lit(True), [F.count("*").alias("left_0")], []
        for step, (rule, (holds, judged)) in enumerate(rules.items(), 1):
            holds = F.coalesce(holds, F.lit(False))
            passed = passed & holds
            counts += [F.count_if(passed).alias(f"left_{step}"), F.count_if(judged & ~holds).alias(f"failing_{step}")]
            rows.append(F.struct(
                F.lit(brand).alias("brand"), F.lit(step).alias("step"), F.lit(rule).alias("rule"),
                (F.col(f"left_{step - 1}") - F.col(f"left_{step}")).alias("n_dropped"),
                F.col(f"failing_{step}").alias("n_failing"), F.col(f"left_{step}").alias("n_remaining")))
        parts.append(df.agg(*counts).select(F.inline(F.array(*rows))))
    return reduce(DataFrame.unionByName, parts)


def build_identities(registries: Mapping[str, DataFrame], since=presets.DEFAULT_SINCE) -> DataFrame:
    """One row per number: `(msisdn, nik, brand)` with the smallest valid ID.

    A valid ID is exactly 16 ASCII digits, so as a long it sorts like its
    text; with the brand as a small integer code the reduction is a
    fixed-width hash aggregation rather than a sort-based one.
    """
    rows = usable_registry_rows(registries, since)
    brands = sorted(set(presets.REGISTRY_BRANDS.values()))
    code = None
    for i, b in enumerate(brands):
        code = F.when(F.col("brand") == b, F.lit(i)) if code is None else code.when(F.col("brand") == b, F.lit(i))
    # The brand code leads, so a number seen under two brands keeps the first
    # brand in name order and that brand's smallest ID.
    key = F.lit(10**16).cast("long") * code.cast("long") + F.col("nik").cast("long")
    best = rows.groupBy("msisdn").agg(F.min(key).alias("__k"))
    brand = None
    for i, b in enumerate(brands):
        cond = F.call_function("div", F.col("__k"), F.lit(10**16)) == i
        brand = F.when(cond, F.lit(b)) if brand is None else brand.when(cond, F.lit(b))
    nik = F.lpad(F.pmod(F.col("__k"), F.lit(10**16)).cast("string"), 16, "0")
    return best.select("msisdn", nik.alias("nik"), brand.alias("brand"))


def identity_conflicts(registries: Mapping[str, DataFrame], since=presets.DEFAULT_SINCE) -> DataFrame:
    """Numbers with two or more distinct valid IDs, and the ID that is kept."""
    rows = usable_registry_rows(registries, since)
    agg = rows.groupBy("brand", "msisdn").agg(
        F.count_distinct("nik").alias("n_niks"),
        F.min("nik").alias("kept_nik"),
        F.max("nik").alias("other_nik"),
        F.min("dt_id").alias("first_seen"),
        F.max("dt_id").alias("last_seen"),
    )
    return agg.where(F.col("n_niks") >= 2)


def registry_daily_counts(
    registries: Mapping[str, DataFrame],
    registry_brands: Mapping[str, str] = presets.REGISTRY_BRANDS,
    prefixes: Mapping[str, tuple[str, ...]] = presets.BRAND_PREFIXES,
) -> DataFrame:
    """Per registry and day: rows, distinct numbers and usable numbers."""
    parts = []
    for name, df in registries.items():
        brand = registry_brands[name]
        usable = has_any_prefix("msisdn", prefixes[brand]) & is_valid_nik("nik")
        parts.append(
            df.groupBy("dt_id").agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_distinct("msisdn").alias("n_msisdn"),
                F.count_distinct(F.when(usable, F.col("msisdn"))).alias("n_usable"),
            ).select(F.lit(name).alias("source"), "dt_id", "n_rows", "n_msisdn", "n_usable")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _sql_date(d: _dt.date) -> str:
    return f"DATE '{d.isoformat()}'"


def _sql_prefix_test(prefixes) -> str:
    return "(" + " OR ".join(f"starts_with(msisdn, '{p}')" for p in prefixes) + ")"


# The ID rule written for DuckDB's full-match regex.
NIK_FULL_MATCH = r"[0-9]{6}(0[1-9]|[12][0-9]|3[01]|4[1-9]|[56][0-9]|7[01])(0[1-9]|1[0-2])[0-9]{6}"

# DuckDB: usable registry rows of both brands.
USABLE_REGISTRY_ROWS_SQL = f"""
SELECT dt_id, msisdn, nik, 'brand_a' AS brand FROM registry_a
WHERE dt_id >= {_sql_date(presets.DEFAULT_SINCE)} AND {_sql_prefix_test(presets.BRAND_PREFIXES['brand_a'])}
  AND nik IS NOT NULL AND regexp_full_match(nik, '{NIK_FULL_MATCH}')
UNION ALL
SELECT dt_id, msisdn, nik, 'brand_b' AS brand FROM registry_b
WHERE dt_id >= {_sql_date(presets.DEFAULT_SINCE)} AND {_sql_prefix_test(presets.BRAND_PREFIXES['brand_b'])}
  AND nik IS NOT NULL AND regexp_full_match(nik, '{NIK_FULL_MATCH}')
"""

# DuckDB: one smallest valid ID per number.
BUILD_IDENTITIES_SQL = f"""
SELECT msisdn, min(nik) AS nik, min(brand) AS brand
FROM ({USABLE_REGISTRY_ROWS_SQL}) r GROUP BY msisdn
"""

# DuckDB: numbers with several valid IDs.
IDENTITY_CONFLICTS_SQL = f"""
SELECT brand, msisdn, count(DISTINCT nik) AS n_niks, min(nik) AS kept_nik, max(nik) AS other_nik,
       min(dt_id) AS first_seen, max(dt_id) AS last_seen
FROM ({USABLE_REGISTRY_ROWS_SQL}) r GROUP BY brand, msisdn HAVING count(DISTINCT nik) >= 2
"""

# DuckDB: daily registry load monitor.
REGISTRY_DAILY_COUNTS_SQL = f"""
SELECT 'registry_a' AS source, dt_id, count(*) AS n_rows, count(DISTINCT msisdn) AS n_msisdn,
       count(DISTINCT CASE WHEN {_sql_prefix_test(presets.BRAND_PREFIXES['brand_a'])} AND nik IS NOT NULL
                            AND regexp_full_match(nik, '{NIK_FULL_MATCH}') THEN msisdn END) AS n_usable
FROM registry_a GROUP BY dt_id
UNION ALL
SELECT 'registry_b' AS source, dt_id, count(*) AS n_rows, count(DISTINCT msisdn) AS n_msisdn,
       count(DISTINCT CASE WHEN {_sql_prefix_test(presets.BRAND_PREFIXES['brand_b'])} AND nik IS NOT NULL
                            AND regexp_full_match(nik, '{NIK_FULL_MATCH}') THEN msisdn END) AS n_usable
FROM registry_b GROUP BY dt_id
"""
