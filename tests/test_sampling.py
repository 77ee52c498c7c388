from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from strataforge import presets
from strataforge.operators.allocate import allocate_largest_remainder
from strataforge.operators.select import first_per_stratum
from strataforge.plans import sampling, universe
from strataforge.plans.tables import Tables
from tests.compare import assert_same_rows

COLS = list(presets.UNIVERSE_COLUMNS)


@pytest.fixture(scope="module")
def uni(spark, sf_dir):
    t = Tables(spark, sf_dir)
    return universe.build_universe(t.registries(), t["profile"], t["ses"], t["tier_lookup"]).cache()


def exact_allocation(sizes, target):
    """Largest remainder in exact fractions, ties to the lower index."""
    total = sum(sizes)
    shares = [Fraction(target * n, total) for n in sizes]
    quotas = [int(s) for s in shares]
    order = sorted(range(len(sizes)), key=lambda i: (-(shares[i] - quotas[i]), i))
    for i in order[: target - sum(quotas)]:
        quotas[i] += 1
    return quotas


@pytest.mark.parametrize(
    "sizes,target,expected",
    [
        ([5, 3, 2], 7, [4, 2, 1]),
        ([6, 2, 2], 5, [3, 1, 1]),
        ([1, 1, 1], 2, [1, 1, 0]),
        ([4, 1, 1], 2, [2, 0, 0]),
        ([90, 9, 1], 10, [9, 1, 0]),
        ([2, 1], 5, [3, 2]),
    ],
)
def test_allocation_cases(spark, sizes, target, expected):
    counts = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "s string, stratum_n long")
    out = allocate_largest_remainder(counts, ["s"], target).orderBy("s").collect()
    assert [r["quota"] for r in out] == expected
    assert expected == exact_allocation(sizes, target)


def test_allocation_tie_uses_joined_key(spark):
    # 'ab c' sorts before 'ab||...' because a space sorts before '|'.
    rows = [("ab", "z", 1), ("ab c", "a", 1), ("x", "y", 1)]
    counts = spark.createDataFrame(rows, "a string, b string, stratum_n long")
    out = {(r["a"], r["b"]): r["quota"] for r in allocate_largest_remainder(counts, ["a", "b"], 1).collect()}
    assert out[("ab c", "a")] == 1 and out[("ab", "z")] == 0


def test_allocate_quotas_matches_sql(uni, duck):
    assert_same_rows(sampling.allocate_quotas(uni, 150), duck,
                     sampling.allocation_sql(universe.BUILD_UNIVERSE_SQL, 150))


def test_allocate_quotas_default_matches_sql(uni, duck):
    df = sampling.allocate_quotas(uni)
    assert_same_rows(df, duck, sampling.ALLOCATE_QUOTAS_SQL)
    sums = {r["brand"]: r["s"] for r in df.groupBy("brand").agg(F.sum("quota").alias("s")).collect()}
    assert sums == {"brand_a": 25_000, "brand_b": 25_000}


@pytest.mark.parametrize("target", [40, 150, 300])
def test_stratified_sample_matches_sql(uni, duck, target):
    df = sampling.stratified_sample(uni, "seed-a", target)
    assert_same_rows(df, duck, sampling.stratified_sample_sql(universe.BUILD_UNIVERSE_SQL, target, "seed-a"), COLS)
    sizes = {r["brand"]: r["count"] for r in df.groupBy("brand").count().collect()}
    assert sizes == {"brand_a": target, "brand_b": target}
    assert df.select("msisdn").distinct().count() == 2 * target


def test_default_sample_matches_sql(uni, duck):
    df = sampling.stratified_sample(uni, presets.DEFAULT_SEED)
    assert_same_rows(df, duck, sampling.DRAW_STRATIFIED_SAMPLE_SQL, COLS)


def test_custom_dims_matches_sql(uni, duck):
    df = sampling.stratified_sample(uni, "seed-b", 100, strata=["province", "age_bin"])
    sql = sampling.stratified_sample_sql(universe.BUILD_UNIVERSE_SQL, 100, "seed-b", ("province", "age_bin"))
    assert_same_rows(df, duck, sql, COLS)


def test_sample_independent_of_partitioning(uni):
    a = sampling.stratified_sample(uni.repartition(2), "seed-c", 120).select("msisdn")
    b = sampling.stratified_sample(uni.repartition(5, "province"), "seed-c", 120).select("msisdn")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = sampling.stratified_sample(uni, "seed-d", 120).select("msisdn")
    assert a.exceptAll(c).count() > 0


def test_simple_random_sample_matches_sql(uni, duck):
    df = sampling.simple_random_sample(uni, 77, "seed-e")
    assert df.count() == 77
    assert_same_rows(df, duck, sampling.simple_random_sample_sql(universe.BUILD_UNIVERSE_SQL, 77, "seed-e"), COLS)


def test_quota_sample_matches_sql(spark, uni, duck, sf_dir):
    quotas = Tables(spark, sf_dir)["provider_quotas"]
    df = sampling.quota_sample(uni, quotas, "seed-f")
    assert_same_rows(df, duck, sampling.quota_sample_sql(universe.BUILD_UNIVERSE_SQL, "seed-f"), COLS)


def test_oversample_plan_matches_sql(spark, uni, duck, sf_dir):
    quotas = Tables(spark, sf_dir)["provider_quotas"]
    assert_same_rows(sampling.oversample_plan(uni, quotas), duck, sampling.OVERSAMPLE_PLAN_SQL)


def test_oversampled_target():
    assert sampling.oversampled_target(50_000, 4000) == 125_000
    assert sampling.oversampled_target(50_000, 7000) == 71_429


def test_top_up_excludes_first_sample(uni):
    first = sampling.stratified_sample(uni, "seed-g", 200)
    extra = sampling.top_up_sample(uni, first, 50, "seed-h")
    assert extra.join(first, "msisdn").count() == 0
    assert {r["brand"]: r["count"] for r in extra.groupBy("brand").count().collect()} == {"brand_a": 50, "brand_b": 50}


@pytest.mark.parametrize("sigmas,rows_margin", [(8.0, 16.0), (-6.0, -40.0)])
def test_exact_with_and_without_fallback(spark, monkeypatch, sigmas, rows_margin):
    # With a negative margin the thresholds keep too few candidates, so every
    # stratum takes the fallback path; the rows must be the same.
    import hashlib

    from strataforge.operators import select

    monkeypatch.setattr(select, "MARGIN_SIGMAS", sigmas)
    monkeypatch.setattr(select, "MARGIN_ROWS", rows_margin)
    rows = [(f"k{i:03d}", "s1" if i % 3 else "s2") for i in range(300)]
    df = spark.createDataFrame(rows, "msisdn string, s string")
    quotas = df.groupBy("s").agg(F.count("*").alias("stratum_n")).withColumn("quota", F.lit(90))
    got = first_per_stratum(df, ["s"], quotas, "msisdn", "x").select("msisdn").collect()
    want = []
    for s in ("s1", "s2"):
        keys = sorted((hashlib.sha256(f"x||{k}".encode()).hexdigest(), k) for k, st in rows if st == s)
        want += [k for _, k in keys[:90]]
    assert sorted(r["msisdn"] for r in got) == sorted(want)
    one = first_per_stratum(df, [], df.agg(F.count("*").alias("stratum_n")).withColumn("quota", F.lit(50)), "msisdn", "x")
    keys = sorted((hashlib.sha256(f"x||{k}".encode()).hexdigest(), k) for k, _ in rows)
    assert sorted(r["msisdn"] for r in one.collect()) == sorted(k for _, k in keys[:50])


def test_capped_sample_cuts_last_strata(uni):
    s = sampling.stratified_sample(uni, "seed-i", 100)
    capped = sampling.capped_sample(s, 150).collect()
    assert len(capped) == 150
    assert all(r["brand"] == "brand_a" for r in capped[:100])


def test_design_weights(uni, duck):
    s = sampling.stratified_sample(uni, "seed-w", 150)
    w = sampling.design_weights(s, uni)
    assert_same_rows(w, duck, sampling.design_weights_sql(
        sampling.stratified_sample_sql(universe.BUILD_UNIVERSE_SQL, 150, "seed-w"), universe.BUILD_UNIVERSE_SQL))
    # Weighted counts recover the sizes of the sampled strata.
    total = w.groupBy("brand").agg(F.sum("design_weight").alias("t")).collect()
    sizes = sampling.allocate_quotas(uni, 150).where("quota > 0").groupBy("brand").agg(F.sum("stratum_n").alias("n")).collect()
    assert {r["brand"]: round(r["t"]) for r in total} == {r["brand"]: r["n"] for r in sizes}
