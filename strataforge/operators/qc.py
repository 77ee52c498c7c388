"""Quality checks on samples and populations. Each check is one or two
aggregations whose result has one row per field, stratum or check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataforge.functions import pct_half_up
from strataforge.operators.joins import join_null_safe
from strataforge.operators.profile import distribution_profile
from strataforge.operators.ranks import exact_percentiles


def _stack(one_row: DataFrame, names: Sequence[str], value_col: str, name_col: str = "field") -> DataFrame:
    """Turns a one-row aggregate with one column per name into rows."""
    return one_row.unpivot(ids=[c for c in one_row.columns if c not in names], values=list(names),
                           variableColumnName=name_col, valueColumnName=value_col)


def duplicate_values(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """`(field, value, n_rows)` for non-NULL values carried by more than one row."""
    long = df.select(*[F.col(f).cast("string").alias(f) for f in fields]).unpivot(
        ids=[], values=list(fields), variableColumnName="field", valueColumnName="value"
    )
    counts = long.where(F.col("value").isNotNull()).groupBy("field", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where(F.col("n_rows") > 1)


def missing_rates(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """`(field, n_missing, n_rows, pct)`; missing means NULL."""
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [F.count_if(F.col(f).isNull()).alias(f) for f in fields]
    long = _stack(df.agg(*aggs), list(fields), "n_missing")
    return long.select(
        "field", F.col("n_missing").cast("long").alias("n_missing"), "n_rows",
        pct_half_up(F.col("n_missing"), F.col("n_rows")).alias("pct"),
    )


def format_errors(df: DataFrame, table_name: str, patterns: dict[str, str]) -> DataFrame:
    """`(table_name, field, n_checked, n_errors)`: non-NULL values and those
    not matching the field's pattern, in one scan of the table."""
    aggs = []
    for f, pattern in patterns.items():
        aggs.append(F.count(F.col(f)).alias(f"{f}__checked"))
        aggs.append(F.count_if(F.col(f).isNotNull() & ~F.col(f).rlike(pattern)).alias(f"{f}__errors"))
    row = df.agg(*aggs)
    fields = F.array(*(F.struct(
        F.lit(table_name).alias("table_name"), F.lit(f).alias("field"), F.col(f"{f}__checked").cast("long").alias("n_checked"),
        F.col(f"{f}__errors").cast("long").alias("n_errors")) for f in patterns))
    return row.select(F.inline(fields))


def strata_fit(sample: DataFrame, plan: DataFrame, strata: Sequence[str], quota_col: str = "quota") -> DataFrame:
    """Achieved against planned rows for every stratum in either table."""
    strata = list(strata)
    achieved = sample.groupBy(*strata).agg(F.count(F.lit(1)).alias("achieved"))
    planned = plan.select(*strata, F.col(quota_col).alias("expected"))
    both = join_null_safe(planned, achieved, strata, "full")
    expected = F.coalesce(F.col("expected"), F.lit(0)).cast("long")
    got = F.coalesce(F.col("achieved"), F.lit(0)).cast("long")
    return both.select(*strata, expected.alias("expected"), got.alias("achieved"), (got - expected).alias("diff"))


def representativeness(
    sample: DataFrame, population: DataFrame, key: str, dims: Sequence[str], by: Sequence[str] = (), null_labels=None
) -> DataFrame:
    """Sample and population shares per value; a value the sample misses but
    the population has is a coverage gap."""
    by = list(by)
    return compare_profiles(
        distribution_profile(sample, key, dims, null_labels, by), distribution_profile(population, key, dims, null_labels, by), by)


def compare_profiles(sample: DataFrame, population: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Two distribution profiles side by side, with the gap between their shares."""
    s = sample.withColumnsRenamed({"n": "n_sample", "pct": "pct_sample"})
    p = population.withColumnsRenamed({"n": "n_population", "pct": "pct_population"})
    both = join_null_safe(s, p, [*by, "dimension", "value"], "full")
    ns = F.coalesce(F.col("n_sample"), F.lit(0)).cast("long")
    np_ = F.coalesce(F.col("n_population"), F.lit(0)).cast("long")
    ps = F.coalesce(F.col("pct_sample"), F.lit(0.0))
    pp = F.coalesce(F.col("pct_population"), F.lit(0.0))
    return both.select(
        *by, "dimension", "value", ns.alias("n_sample"), np_.alias("n_population"),
        ps.alias("pct_sample"), pp.alias("pct_population"), (ps - pp).alias("gap"),
        ((ns == 0) & (np_ > 0)).alias("coverage_gap"),
    )


def iqr_fences(
    values: DataFrame, field: str, col: str = "value", k: float = 1.5, accuracy: int | None = None
) -> DataFrame:
    """`(field, n_values, q1, q3, lower, upper, n_outliers)` for one column.

    Exact quartiles interpolate linearly at (n-1)p. With `accuracy` they come
    from `percentile_approx` instead, which needs one pass less and returns a
    value present in the data with rank error at most n/accuracy. The one-row
    quartile result is read once and the outliers are counted in a further
    pass against those fences.
    """
    v = values.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    if accuracy is None:
        found = exact_percentiles(v, "v", [0.25, 0.75])
    else:
        found = v.agg(F.count("*").alias("n"), F.percentile_approx("v", [0.25, 0.75], accuracy).alias("percentiles")).where("n > 0")
    row = found.first()
    n = row["n"] if row else 0
    q1, q3 = row["percentiles"] if row else (None, None)
    lower = q1 - k * (q3 - q1) if n else None
    upper = q3 + k * (q3 - q1) if n else None
    if n:
        outside = F.count_if((F.col("v") < F.lit(lower)) | (F.col("v") > F.lit(upper)))
    else:
        outside = F.lit(0)
    return v.agg(outside.cast("long").alias("n_outliers")).select(
        F.lit(field).alias("field"),
        F.lit(n).cast("long").alias("n_values"),
        F.lit(q1).cast("double").alias("q1"),
        F.lit(q3).cast("double").alias("q3"),
        F.lit(lower).cast("double").alias("lower"),
        F.lit(upper).cast("double").alias("upper"),
        "n_outliers",
    )


def gate(
    sample: DataFrame, key: str, fields: Sequence[str], expected_n: int, missing_limit_pct: float = 5.0
) -> DataFrame:
    """`(check, observed, limit, passed)`: exact row count, no duplicate key
    (a NULL key counts as a duplicate), and under the missing limit per
    field (the limit itself fails)."""
    per_key = sample.groupBy(key).agg(F.count(F.lit(1)).alias("__c"))
    dup = per_key.agg(
        (F.count_if(F.col(key).isNotNull() & (F.col("__c") > 1))
         + F.max(F.when(F.col(key).isNull(), 1).otherwise(0))).alias("dup")
    )
    aggs = [F.count(F.lit(1)).alias("rows")] + [F.count_if(F.col(f).isNull()).alias(f"m_{f}") for f in fields]
    counts = sample.agg(*aggs)
    rows = counts.select("rows").scalar()
    checks = [
        (F.lit("row_count"), rows.cast("double"), F.lit(float(expected_n)), (rows == F.lit(expected_n)) & (rows > 0)),
    ]
    dups = F.coalesce(dup.select("dup").scalar(), F.lit(0))
    checks.append((F.lit("duplicate_msisdn" if key == "msisdn" else f"duplicate_{key}"), dups.cast("double"),
                   F.lit(0.0), dups == 0))
    for f in fields:
        m = counts.select(F.col(f"m_{f}")).scalar()
        obs = F.when(rows > 0, m * F.lit(100.0) / rows).otherwise(F.lit(0.0))
        checks.append((F.lit(f"missing_{f}"), obs, F.lit(float(missing_limit_pct)), obs < F.lit(float(missing_limit_pct))))
    structs = [F.struct(c.alias("check"), o.alias("observed"), lim.alias("limit"), p.alias("passed"))
               for c, o, lim, p in checks]
    one = sample.sparkSession.range(1).select(F.explode(F.array(*structs)).alias("c"))
    return one.select("c.check", "c.observed", "c.limit", "c.passed")


def unique_key_check(df: DataFrame, key: str) -> DataFrame:
    """`(n_rows, n_distinct, passed)`: a key is unique when the row count
    equals its distinct non-NULL values, so a NULL key also fails."""
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(key).alias("n_distinct"))
    return agg.withColumn("passed", F.col("n_rows") == F.col("n_distinct"))
