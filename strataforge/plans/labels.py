"""Income labels returned by the outside provider, and match rates.

Returned IDs are compared after trimming surrounding spaces. The current
label of an (ID, tax year) is its latest record (ties by larger record id),
so merging deliveries in any batches and any order gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataforge import presets
from strataforge.functions import pct_half_up
from strataforge.operators.dedupe import pick_per_key
from strataforge.operators.qc import representativeness
from strataforge.sources.versioned import committed_versions, read_current, write_version

LABEL_COLUMNS = ("nik", "tax_year", "annual_income_idr", "income_band", "record_id", "received_at")


def _keyed(labels: DataFrame) -> DataFrame:
    return labels.withColumn("nik", F.trim(F.col("nik")))


def _newest_first(df: DataFrame):
    return [-F.unix_micros(F.col("received_at").cast("timestamp")), -F.col("record_id")]


def merge_labels(batch: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """One current record per (trimmed nik, tax_year) from the stored
    labels plus a new batch. Idempotent and order-independent."""
    rows = _keyed(batch).select(*LABEL_COLUMNS)
    if current is not None:
        rows = rows.unionByName(current.select(*LABEL_COLUMNS))
    return pick_per_key(rows, ["nik", "tax_year"], _newest_first(rows),
                        ["annual_income_idr", "income_band", "record_id", "received_at"])


def merge_into_store(batch: DataFrame, store_path: str) -> DataFrame:
    """Merges a delivery into the label table at `store_path`: the merged
    table becomes the table's new version (see `sources.versioned`). Merging
    the same delivery again gives the same table. Returns the table."""
    spark = batch.sparkSession
    current = read_current(spark, store_path) if committed_versions(spark, store_path) else None
    write_version(merge_labels(batch, current), store_path)
    return read_current(spark, store_path)


def label_corrections(labels: DataFrame) -> DataFrame:
    """Keys sent more than once, with the first and current income."""
    rows = _keyed(labels)
    first = F.min(F.struct(F.col("received_at"), F.col("record_id"), F.col("annual_income_idr")))
    last = F.max(F.struct(F.col("received_at"), F.col("record_id"), F.col("annual_income_idr")))
    agg = rows.groupBy("nik", "tax_year").agg(
        F.count(F.lit(1)).alias("n_records"), first.alias("__f"), last.alias("__l")
    ).where(F.col("n_records") >= 2)
    fi = F.col("__f.annual_income_idr")
    ci = F.col("__l.annual_income_idr")
    return agg.select(
        "nik", "tax_year", "n_records", fi.alias("first_income"), ci.alias("current_income"),
        (~fi.eqNullSafe(ci)).alias("changed"),
    )


def covered_ids(labels: DataFrame) -> DataFrame:
    """Distinct trimmed IDs present in the provider's records."""
    return labels.select(F.trim(F.col("nik")).alias("__nik")).distinct()


def with_match_flag(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds `__matched`: the row's trimmed nik appears in the labels."""
    ids = covered_ids(labels).withColumn("__matched", F.lit(True))
    out = df.join(ids, F.trim(df["nik"]) == ids["__nik"], "left").drop("__nik")
    return out.withColumn("__matched", F.coalesce("__matched", F.lit(False)))


def match_rate(sample: DataFrame, labels: DataFrame, low_pct: float = presets.LOW_MATCH_PCT) -> DataFrame:
    """Per brand and overall ('all'): distinct submitted IDs, those returned,
    and the match percentage, flagged when under `low_pct`."""
    flagged = with_match_flag(sample.where(F.col("nik").isNotNull()), labels).select(
        "brand", F.trim("nik").alias("nik"), "__matched"
    )
    agg = flagged.rollup("brand").agg(
        F.count_distinct("nik").alias("n_submitted"),
        F.count_distinct(F.when(F.col("__matched"), F.col("nik"))).alias("n_matched"),
        F.grouping("brand").alias("__total"),
    )
    pct = pct_half_up(F.col("n_matched"), F.col("n_submitted"))
    out = agg.select(
        F.when(F.col("__total") == 0, F.col("brand")).otherwise(F.lit("all")).alias("brand"),
        "n_submitted", "n_matched", pct.alias("match_pct"),
    )
    return out.withColumn("low", F.col("match_pct") < F.lit(low_pct))


def expected_match_rate_coverage(universe: DataFrame, labels: DataFrame, low_pct: float = presets.LOW_MATCH_PCT) -> DataFrame:
    """Per brand and province: share of the population's IDs on the
    provider's coverage list."""
    flagged = with_match_flag(universe.where(F.col("nik").isNotNull()), labels)
    agg = flagged.groupBy("brand", "province").agg(
        F.count_distinct("nik").alias("n_ids"),
        F.count_distinct(F.when(F.col("__matched"), F.col("nik"))).alias("n_covered"),
    )
    pct = pct_half_up(F.col("n_covered"), F.col("n_ids"))
    return agg.select("brand", "province", "n_ids", "n_covered", pct.alias("cover_pct")).withColumn(
        "low", F.col("cover_pct") < F.lit(low_pct)
    )


def matched_representativeness(
    sample: DataFrame, labels: DataFrame, population: DataFrame, dims: Sequence[str] = presets.REPRESENTATIVENESS_DIMS
) -> DataFrame:
    """The matched part of the sample against the population, per brand."""
    matched = with_match_flag(sample, labels).where(F.col("__matched")).drop("__matched")
    return representativeness(matched, population, "msisdn", dims, ["brand"], presets.PROFILE_NULL_LABELS)


# DuckDB statements of the same jobs, used to cross-check them.

MERGE_INCOME_LABELS_SQL = """
SELECT nik, tax_year, annual_income_idr, income_band, record_id, received_at FROM (
  SELECT trim(nik) AS nik, tax_year, annual_income_idr, income_band, record_id, received_at,
         row_number() OVER (PARTITION BY trim(nik), tax_year ORDER BY received_at DESC, record_id DESC) AS rn
  FROM income_labels) WHERE rn = 1
"""

LABEL_CORRECTIONS_SQL = """
SELECT nik, tax_year, n_records, first_income, current_income, first_income IS DISTINCT FROM current_income AS changed FROM (
  SELECT trim(nik) AS nik, tax_year, count(*) AS n_records,
         arg_min(annual_income_idr, (received_at, record_id)) AS first_income,
         arg_max(annual_income_idr, (received_at, record_id)) AS current_income
  FROM income_labels GROUP BY trim(nik), tax_year HAVING count(*) >= 2)
"""

_COVERED = "SELECT DISTINCT trim(nik) AS nik FROM income_labels"


def match_rate_sql(sample_sql: str) -> str:
    return f"""
WITH s AS (SELECT brand, trim(nik) AS nik FROM ({sample_sql}) x WHERE nik IS NOT NULL),
m AS (SELECT s.*, c.nik IS NOT NULL AS matched FROM s LEFT JOIN ({_COVERED}) c ON c.nik = s.nik),
g AS (SELECT coalesce(brand, 'all') AS brand, count(DISTINCT nik) AS n_submitted,
             count(DISTINCT CASE WHEN matched THEN nik END) AS n_matched FROM m GROUP BY ROLLUP (brand))
SELECT brand, n_submitted, n_matched,
       CASE WHEN n_submitted > 0 THEN CAST((20000 * n_matched + n_submitted) // (2 * n_submitted) AS DOUBLE) / 100 END AS match_pct,
       CASE WHEN n_submitted > 0 THEN CAST((20000 * n_matched + n_submitted) // (2 * n_submitted) AS DOUBLE) / 100 < 40 END AS low
FROM g"""


def coverage_sql(universe_sql: str) -> str:
    return f"""
WITH u AS (SELECT brand, province, nik FROM ({universe_sql}) x WHERE nik IS NOT NULL),
m AS (SELECT u.*, c.nik IS NOT NULL AS covered FROM u LEFT JOIN ({_COVERED}) c ON c.nik = trim(u.nik)),
g AS (SELECT brand, province, count(DISTINCT nik) AS n_ids, count(DISTINCT CASE WHEN covered THEN nik END) AS n_covered FROM m GROUP BY ALL)
SELECT brand, province, n_ids, n_covered, CAST((20000 * n_covered + n_ids) // (2 * n_ids) AS DOUBLE) / 100 AS cover_pct,
       CAST((20000 * n_covered + n_ids) // (2 * n_ids) AS DOUBLE) / 100 < 40 AS low FROM g"""


def _sample_sql() -> str:
    from strataforge.plans.sampling import DRAW_STRATIFIED_SAMPLE_SQL

    return DRAW_STRATIFIED_SAMPLE_SQL


def _universe_sql() -> str:
    from strataforge.plans.universe import BUILD_UNIVERSE_SQL

    return BUILD_UNIVERSE_SQL


def matched_representativeness_sql(sample_sql: str, universe_sql: str) -> str:
    from strataforge.plans.quality import representativeness_sql

    matched = f"SELECT s.* FROM ({sample_sql}) s WHERE trim(s.nik) IN ({_COVERED})"
    return representativeness_sql(matched, universe_sql)


# DuckDB: match rate of the default sample.
MATCH_RATE_SQL = match_rate_sql(_sample_sql())
# DuckDB: expected match rate from the coverage list.
EXPECTED_MATCH_RATE_COVERAGE_SQL = coverage_sql(_universe_sql())
# DuckDB: matched part of the default sample against the universe.
MATCHED_REPRESENTATIVENESS_SQL = matched_representativeness_sql(_sample_sql(), _universe_sql())
