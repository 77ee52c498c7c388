"""Behaviour features from usage events, and the labelled training set.

Events are first reduced to one row per `event_id` (its earliest arrival).
Feature sums are conditional aggregates in one grouped pass per subscriber;
partial aggregation combines rows map-side, so the gateway number that holds
a tenth of all events does not arrive whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strataforge import presets
from strataforge.operators.dedupe import latest_per_key, pick_per_key
from strataforge.plans.labels import merge_labels

EVENT_PAYLOAD = ("ingested_at", "msisdn", "event_ts", "event_type", "amount_idr", "volume_mb", "channel")
EVENT_COLUMNS = ("event_id", "msisdn", "event_ts", "ingested_at", "event_type", "amount_idr", "volume_mb", "channel")
SPEND_TYPES = ("bundle", "voice", "sms", "roaming")
FEATURE_COLUMNS = ("n_events", "topup_count", "topup_amount", "spend", "data_mb", "roaming_events", "active_days")


def first_arrivals(events: DataFrame, columns=EVENT_COLUMNS) -> DataFrame:
    """One row per event id: the version with the earliest `ingested_at`
    (exact repeats and later redeliveries dropped). `columns` limits what is
    carried through the shuffle to what the caller needs."""
    payload = [c for c in EVENT_PAYLOAD if c in columns or c == "ingested_at"]
    best = pick_per_key(events, ["event_id"], [], payload)
    return best.select(*[c for c in EVENT_COLUMNS if c in columns or c == "event_id"])


def event_sums() -> list[Column]:
    et = F.col("event_type")
    amount = F.col("amount_idr")
    return [
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(et == "topup").alias("topup_count"),
        F.coalesce(F.sum(F.when(et == "topup", amount)), F.lit(0)).cast("long").alias("topup_amount"),
        F.coalesce(F.sum(F.when(et.isin(*SPEND_TYPES), amount)), F.lit(0)).cast("long").alias("spend"),
        F.coalesce(F.sum("volume_mb"), F.lit(0.0)).cast("double").alias("data_mb"),
        F.count_if(et == "roaming").alias("roaming_events"),
    ]


def feature_aggregates() -> list[Column]:
    return [*event_sums(), F.count_distinct(F.to_date("event_ts")).alias("active_days")]


def in_window(events: DataFrame, start=presets.DEFAULT_FEATURE_START, end=presets.DEFAULT_FEATURE_END) -> DataFrame:
    """Events of the window. All versions of an event have its `event_ts`, so
    this comes before their reduction and reaches the scan."""
    ts = F.col("event_ts")
    return events.where((ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz")))


def newest_status(status: DataFrame) -> DataFrame:
    return latest_per_key(status, ["msisdn"], ["partition_month"], ["activation_date"])


def behaviour_features(
    events: DataFrame,
    status: DataFrame,
    start=presets.DEFAULT_FEATURE_START,
    end=presets.DEFAULT_FEATURE_END,
) -> DataFrame:
    """Per number with an event in [start, end): counts, spend, usage,
    active days, and tenure at `end` from the newest status row."""
    needed = ("event_id", "msisdn", "event_ts", "event_type", "amount_idr", "volume_mb")
    clean = first_arrivals(in_window(events, start, end), needed).where(F.col("msisdn").isNotNull())
    feats = clean.groupBy("msisdn").agg(*feature_aggregates())
    tenure = newest_status(status).select(
        "msisdn", F.datediff(F.lit(end), F.col("activation_date")).cast("int").alias("tenure_days")
    )
    return feats.join(tenure, "msisdn", "left")


def monthly_feature_panel(events: DataFrame, start=presets.DEFAULT_FEATURE_START, end=presets.DEFAULT_FEATURE_END) -> DataFrame:
    """One row per number and month, from its first month with an event in
    [start, end) to the last month there, silent months included:
    the sums of `behaviour_features`, the largest bundle price and the change
    in spend since the month before."""
    needed = ("event_id", "msisdn", "event_ts", "event_type", "amount_idr", "volume_mb")
    clean = first_arrivals(in_window(events, start, end), needed).where(F.col("msisdn").isNotNull())
    bundle = F.when((F.col("event_type") == "bundle") & (F.col("amount_idr") >= 0), F.col("amount_idr"))
    months = clean.groupBy("msisdn", F.trunc(F.to_date("event_ts"), "month").alias("_busy")).agg(*event_sums(), F.max(bundle).alias("top_bundle"))

    # A busy month also stands for the silent ones up to the next busy month.
    number = Window.partitionBy("msisdn")
    last = F.trunc(F.date_sub(F.lit(end), 1), "month")
    until = F.coalesce(F.add_months(F.lead("_busy").over(number.orderBy("_busy")), -1), last)
    rows = months.withColumn("_until", until).withColumn("month", F.explode(F.sequence("_busy", "_until", F.expr("INTERVAL 1 MONTH"))))
    busy = F.col("month") == F.col("_busy")
    sums = [c for c in FEATURE_COLUMNS if c != "active_days"]
    rows = rows.select("msisdn", "month", *(F.when(busy, F.col(c)).otherwise(0).alias(c) for c in sums), F.when(busy, F.col("top_bundle")).alias("top_bundle"))
    return rows.withColumn("spend_change", F.col("spend") - F.lag("spend").over(number.orderBy("month")))


def late_arrival_report(events: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per event date: events, those arriving more than `late_after_hours`
    after the event, and the largest delay in hours."""
    clean = first_arrivals(events, ("event_id", "event_ts", "ingested_at"))
    delay_s = F.timestamp_diff("MICROSECOND", F.col("event_ts"), F.col("ingested_at"))
    hours = delay_s / F.lit(3_600_000_000.0)
    return clean.groupBy(F.to_date("event_ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(delay_s > F.lit(late_after_hours * 3_600_000_000)).alias("n_late"),
        F.max(hours).alias("max_delay_hours"),
    )


def point_in_time_training_set(identities: DataFrame, ses: DataFrame, events: DataFrame, labels: DataFrame, days: int = 90) -> DataFrame:
    """Every income label with what was known of its subscribers when it
    arrived: sums over the `days` before, of events that had arrived by then,
    and the newest segment. One row per number and tax year.

    Labels meet the events of their own number only, so a row is compared
    with as many labels as the number has tax years."""
    current = merge_labels(labels).where("annual_income_idr IS NOT NULL").select("nik", "tax_year", "received_at", "annual_income_idr")
    targets = identities.select("msisdn", "nik").join(current, "nik")
    window = F.expr(f"INTERVAL '{int(days)}' DAY")
    # Events outside all windows are left out in the scan.
    first, last = labels.agg(F.min("received_at") - window, F.max("received_at")).first()
    events = events.where(F.col("event_ts").between(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz"))) if first else events.limit(0)

    at = F.col("received_at")
    known = first_arrivals(events).join(targets.select("msisdn", "tax_year", "received_at"), "msisdn").where(
        (F.col("event_ts") >= at - window) & (F.col("event_ts") < at) & (F.col("ingested_at") < at))
    sums = ("n_events", "topup_count", "topup_amount", "spend", "data_mb")
    features = known.groupBy("msisdn", "tax_year").agg(*event_sums(), F.max("event_ts").alias("last_event_ts"))
    newest = F.min(F.struct(-F.unix_date("partition_month"), "cat"))
    segments = ses.join(targets.select("msisdn", "tax_year", "received_at"), "msisdn").where(F.col("partition_month") <= F.to_date(at)).groupBy(
        "msisdn", "tax_year").agg(newest["cat"].alias("ses_category"))
    rows = targets.join(features, ["msisdn", "tax_year"], "left").join(segments, ["msisdn", "tax_year"], "left")
    return rows.select(
        "msisdn", "tax_year", "nik", "received_at", *(F.coalesce(c, F.lit(0)).alias(c) for c in sums), "last_event_ts", "ses_category", "annual_income_idr")


TRAINING_COLUMNS = (
    "msisdn", "nik", "brand", "province", "age_bin", "ses_category",
    *FEATURE_COLUMNS, "tenure_days", "annual_income_idr",
)


def with_features(universe: DataFrame, features: DataFrame) -> DataFrame:
    """Universe rows with their features; no events gives 0 counts and sums
    and a NULL tenure."""
    joined = universe.join(features, "msisdn", "left")
    has = F.col("n_events").isNotNull()
    filled = [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in FEATURE_COLUMNS]
    return joined.select(*universe.columns, *filled, F.when(has, F.col("tenure_days")).alias("tenure_days"))


def build_training_set(universe: DataFrame, features: DataFrame, labels: DataFrame, tax_year: int = presets.DEFAULT_TAX_YEAR) -> DataFrame:
    """Universe numbers with a non-NULL income label for `tax_year`, matched
    through the number's national ID."""
    return attach_labels(with_features(universe, features), labels, tax_year)


def attach_labels(rows: DataFrame, labels: DataFrame, tax_year: int = presets.DEFAULT_TAX_YEAR) -> DataFrame:
    """Rows with features joined to the current non-NULL label of their ID."""
    current = merge_labels(labels).where(F.col("tax_year") == F.lit(int(tax_year)))
    label = current.where(F.col("annual_income_idr").isNotNull()).select(
        F.col("nik").alias("__nik"), "annual_income_idr"
    )
    out = rows.join(label, rows["nik"] == label["__nik"], "inner")
    return out.select(*TRAINING_COLUMNS)


# DuckDB statements of the same jobs, used to cross-check them.

FIRST_ARRIVALS_SQL = """
SELECT event_id, msisdn, event_ts, ingested_at, event_type, amount_idr, volume_mb, channel FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, msisdn, event_ts, event_type,
                                amount_idr, volume_mb, channel) AS rn FROM usage_events) WHERE rn = 1
"""

BEHAVIOUR_FEATURES_SQL = f"""
WITH e AS (SELECT * FROM ({FIRST_ARRIVALS_SQL}) f
           WHERE msisdn IS NOT NULL AND event_ts >= TIMESTAMP '{presets.DEFAULT_FEATURE_START.isoformat()}'
             AND event_ts < TIMESTAMP '{presets.DEFAULT_FEATURE_END.isoformat()}'),
st AS (SELECT msisdn, activation_date FROM (SELECT *, row_number() OVER (PARTITION BY msisdn ORDER BY partition_month DESC,
        activation_date NULLS FIRST) AS rn FROM subscriber_status) WHERE rn = 1),
g AS (SELECT msisdn, count(*) AS n_events, count(*) FILTER (WHERE event_type = 'topup') AS topup_count,
             CAST(coalesce(sum(amount_idr) FILTER (WHERE event_type = 'topup'), 0) AS BIGINT) AS topup_amount,
             CAST(coalesce(sum(amount_idr) FILTER (WHERE event_type IN ('bundle', 'voice', 'sms', 'roaming')), 0) AS BIGINT) AS spend,
             coalesce(sum(volume_mb), 0.0) AS data_mb, count(*) FILTER (WHERE event_type = 'roaming') AS roaming_events,
             count(DISTINCT CAST(event_ts AS DATE)) AS active_days FROM e GROUP BY msisdn)
SELECT g.*, CAST(DATE '{presets.DEFAULT_FEATURE_END.isoformat()}' - st.activation_date AS INTEGER) AS tenure_days
FROM g LEFT JOIN st ON st.msisdn = g.msisdn
"""

MONTHLY_FEATURE_PANEL_SQL = f"""
WITH e AS (SELECT *, CAST(date_trunc('month', event_ts) AS DATE) AS m FROM ({FIRST_ARRIVALS_SQL}) f
           WHERE msisdn IS NOT NULL AND event_ts >= TIMESTAMP '{presets.DEFAULT_FEATURE_START.isoformat()}'
             AND event_ts < TIMESTAMP '{presets.DEFAULT_FEATURE_END.isoformat()}'),
months AS (SELECT CAST(unnest(generate_series(TIMESTAMP '{presets.DEFAULT_FEATURE_START.isoformat()}',
             TIMESTAMP '{presets.DEFAULT_FEATURE_END.isoformat()}' - INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS DATE) AS month),
spine AS (SELECT msisdn, month FROM (SELECT msisdn, min(m) AS first FROM e GROUP BY msisdn) JOIN months ON month >= first),
g AS (SELECT s.msisdn, s.month, count(event_id) AS n_events, count(*) FILTER (WHERE event_type = 'topup') AS topup_count,
             CAST(coalesce(sum(amount_idr) FILTER (WHERE event_type = 'topup'), 0) AS BIGINT) AS topup_amount,
             CAST(coalesce(sum(amount_idr) FILTER (WHERE event_type IN ('bundle', 'voice', 'sms', 'roaming')), 0) AS BIGINT) AS spend,
             coalesce(sum(volume_mb), 0.0) AS data_mb, count(*) FILTER (WHERE event_type = 'roaming') AS roaming_events,
             max(amount_idr) FILTER (WHERE event_type = 'bundle' AND amount_idr >= 0) AS top_bundle
      FROM spine s LEFT JOIN e ON e.msisdn = s.msisdn AND e.m = s.month GROUP BY ALL)
SELECT *, spend - lag(spend) OVER (PARTITION BY msisdn ORDER BY month) AS spend_change FROM g
"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT CAST(event_ts AS DATE) AS event_date, count(*) AS n_events,
       count(*) FILTER (WHERE ingested_at - event_ts > INTERVAL 24 HOUR) AS n_late,
       max(epoch_us(ingested_at) - epoch_us(event_ts)) / 3600000000.0 AS max_delay_hours
FROM ({FIRST_ARRIVALS_SQL}) f GROUP BY 1
"""

DAILY_USAGE_ROLLUP_SQL = f"""
SELECT msisdn, CAST(event_ts AS DATE) AS event_date, count(*) AS n_events,
       CAST(coalesce(sum(amount_idr) FILTER (WHERE event_type = 'topup'), 0) AS BIGINT) AS topup_amount,
       coalesce(sum(volume_mb), 0.0) AS data_mb
FROM ({FIRST_ARRIVALS_SQL}) f WHERE msisdn IS NOT NULL GROUP BY 1, 2
"""

TOPUP_SPELLS_SQL = f"""
WITH t AS (SELECT msisdn, event_ts, amount_idr, lag(event_ts) OVER (PARTITION BY msisdn ORDER BY event_ts) AS before
           FROM ({FIRST_ARRIVALS_SQL}) f WHERE event_type = 'topup' AND msisdn IS NOT NULL),
s AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR event_ts - before >= INTERVAL 168 HOUR)
                  OVER (PARTITION BY msisdn ORDER BY event_ts) AS spell FROM t),
g AS (SELECT msisdn, min(event_ts) AS spell_start, max(event_ts) AS spell_end, count(*) AS n_topups,
             CAST(coalesce(sum(amount_idr), 0) AS BIGINT) AS amount_idr FROM s GROUP BY msisdn, spell)
SELECT *, (epoch_us(spell_start) - epoch_us(lag(spell_end) OVER (PARTITION BY msisdn ORDER BY spell_start))) / 3600000000.0 AS silent_hours
FROM g
"""


def training_set_sql(universe_sql: str, tax_year: int = presets.DEFAULT_TAX_YEAR) -> str:
    from strataforge.plans.labels import MERGE_INCOME_LABELS_SQL

    feats = ", ".join(
        f"coalesce(f.{c}, 0) AS {c}" for c in FEATURE_COLUMNS
    )
    return f"""
WITH u AS ({universe_sql}), f AS ({BEHAVIOUR_FEATURES_SQL}), l AS ({MERGE_INCOME_LABELS_SQL})
SELECT u.msisdn, u.nik, u.brand, u.province, u.age_bin, u.ses_category, {feats},
       CASE WHEN f.n_events IS NOT NULL THEN f.tenure_days END AS tenure_days, l.annual_income_idr
FROM u LEFT JOIN f ON f.msisdn = u.msisdn JOIN l ON l.nik = u.nik AND l.tax_year = {int(tax_year)}
WHERE l.annual_income_idr IS NOT NULL
"""


def _universe_sql() -> str:
    from strataforge.plans.universe import BUILD_UNIVERSE_SQL

    return BUILD_UNIVERSE_SQL


# DuckDB: training rows for the default tax year.
BUILD_TRAINING_SET_SQL = training_set_sql(_universe_sql())

# DuckDB: the streamed features (no tenure).
BEHAVIOUR_FEATURES_STREAM_SQL = (
    f"SELECT msisdn, {', '.join(FEATURE_COLUMNS)} FROM ({BEHAVIOUR_FEATURES_SQL}) f"
)


def _point_in_time_sql() -> str:
    from strataforge.plans.identities import BUILD_IDENTITIES_SQL
    from strataforge.plans.labels import MERGE_INCOME_LABELS_SQL

    return f"""
WITH t AS (SELECT i.msisdn, l.tax_year, l.nik, l.received_at, l.annual_income_idr
           FROM ({BUILD_IDENTITIES_SQL}) i JOIN ({MERGE_INCOME_LABELS_SQL}) l ON l.nik = i.nik WHERE l.annual_income_idr IS NOT NULL),
e AS ({FIRST_ARRIVALS_SQL}),
g AS (SELECT t.msisdn, t.tax_year, count(*) AS n_events, count(*) FILTER (WHERE event_type = 'topup') AS topup_count,
             sum(amount_idr) FILTER (WHERE event_type = 'topup') AS topup_amount,
             sum(amount_idr) FILTER (WHERE event_type IN ('bundle', 'voice', 'sms', 'roaming')) AS spend,
             sum(volume_mb) AS data_mb, max(event_ts) AS last_event_ts
      FROM t JOIN e ON e.msisdn = t.msisdn AND e.event_ts >= t.received_at - INTERVAL 2160 HOUR AND e.event_ts < t.received_at
                   AND e.ingested_at < t.received_at GROUP BY ALL),
s AS (SELECT t.msisdn, t.tax_year, ses.cat, row_number() OVER (PARTITION BY t.msisdn, t.tax_year ORDER BY partition_month DESC, ses.cat NULLS FIRST) AS rn
      FROM t JOIN ses ON ses.msisdn = t.msisdn AND ses.partition_month <= CAST(t.received_at AS DATE))
SELECT t.msisdn, t.tax_year, t.nik, t.received_at, coalesce(n_events, 0) AS n_events, coalesce(topup_count, 0) AS topup_count,
       CAST(coalesce(topup_amount, 0) AS BIGINT) AS topup_amount, CAST(coalesce(spend, 0) AS BIGINT) AS spend, coalesce(data_mb, 0.0) AS data_mb,
       last_event_ts, s.cat AS ses_category, t.annual_income_idr
FROM t LEFT JOIN g ON g.msisdn = t.msisdn AND g.tax_year = t.tax_year
LEFT JOIN s ON s.msisdn = t.msisdn AND s.tax_year = t.tax_year AND s.rn = 1"""


# DuckDB: income labels with the features of their time.
POINT_IN_TIME_SQL = _point_in_time_sql()

FEATURE_DRIFT_SQL = f"""
WITH p AS (SELECT * REPLACE (round(data_mb, 6) AS data_mb) FROM ({MONTHLY_FEATURE_PANEL_SQL}) p),
v AS (UNPIVOT (SELECT month, CAST(n_events AS DOUBLE) AS n_events, CAST(topup_count AS DOUBLE) AS topup_count, CAST(topup_amount AS DOUBLE) AS topup_amount,
                      CAST(spend AS DOUBLE) AS spend, data_mb, CAST(roaming_events AS DOUBLE) AS roaming_events, CAST(top_bundle AS DOUBLE) AS top_bundle FROM p)
      ON n_events, topup_count, topup_amount, spend, data_mb, roaming_events, top_bundle INTO NAME feature VALUE x),
m AS (SELECT DISTINCT feature, month FROM v WHERE month > DATE '{presets.DEFAULT_FEATURE_START.isoformat()}'),
b AS (SELECT m.feature, m.month, v.x, v.month < m.month AND v.month = DATE '{presets.DEFAULT_FEATURE_START.isoformat()}' AS base
      FROM m JOIN v ON v.feature = m.feature AND v.month IN (m.month, DATE '{presets.DEFAULT_FEATURE_START.isoformat()}')),
c AS (SELECT feature, month, count(*) FILTER (WHERE base) OVER w AS cb, count(*) FILTER (WHERE NOT base) OVER w AS cm,
             count(*) FILTER (WHERE base) OVER a AS n_base, count(*) FILTER (WHERE NOT base) OVER a AS n_month
      FROM b WINDOW w AS (PARTITION BY feature, month ORDER BY x), a AS (PARTITION BY feature, month))
SELECT feature, month, n_base, n_month, greatest(0, max(cb / n_base - cm / n_month)) AS rise, greatest(0, max(cm / n_month - cb / n_base)) AS fall
FROM c GROUP BY ALL
"""


def summary_stats_sql(source_sql: str, cols, by: str | None = "brand") -> str:
    """DuckDB: count, mean, sample stddev, min, quartiles and max per column."""
    parts = []
    by_sel = f"{by}, " if by else ""
    group = f"GROUP BY {by}" if by else ""
    for c in cols:
        v = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT {by_sel}'{c}' AS feature, count({v}) AS n, avg({v}) AS mean, "
            f"CASE WHEN count({v}) >= 2 THEN stddev_samp({v}) END AS stddev, min({v}) AS min, "
            f"quantile_cont({v}, 0.25) AS q1, quantile_cont({v}, 0.5) AS median, quantile_cont({v}, 0.75) AS q3, "
            f"max({v}) AS max FROM src WHERE {c} IS NOT NULL {group}"
        )
    return f"WITH src AS ({source_sql}) " + " UNION ALL ".join(parts)


# DuckDB: exploratory summary of the training set per brand.
SUMMARY_STATS_SQL = summary_stats_sql(BUILD_TRAINING_SET_SQL, [*FEATURE_COLUMNS, "tenure_days", "annual_income_idr"])
