"""Reports, QC, eligibility, labels and features against DuckDB SQL."""

import pytest

from strataforge import presets
from strataforge.operators import qc
from strataforge.plans import features, labels, quality, sampling, universe
from strataforge.plans.tables import Tables
from tests.compare import assert_same_rows

T_SMALL = 150
SEED = "report-seed"


@pytest.fixture(scope="module")
def t(spark, sf_dir):
    return Tables(spark, sf_dir)


@pytest.fixture(scope="module")
def uni(t):
    return universe.build_universe(t.registries(), t["profile"], t["ses"], t["tier_lookup"]).cache()


@pytest.fixture(scope="module")
def pop(t):
    return universe.enriched_population(t.registries(), t["profile"], t["ses"], t["tier_lookup"]).cache()


@pytest.fixture(scope="module")
def sample(uni):
    return sampling.stratified_sample(uni, SEED, T_SMALL).cache()


SAMPLE_SQL = sampling.stratified_sample_sql(universe.BUILD_UNIVERSE_SQL, T_SMALL, SEED)


def test_missing_rates(pop, duck):
    assert_same_rows(quality.missing_rates(pop), duck, quality.QC_MISSING_RATES_SQL)


def test_format_errors(t, duck):
    df = quality.format_errors(t.registries(), t["profile"], t["ses"], t["tier_lookup"])
    assert_same_rows(df, duck, quality.QC_FORMAT_ERRORS_SQL)


def test_duplicates(t, duck):
    extract = universe.build_universe_all_months(t.registries(), t["profile"], t["ses"], t["tier_lookup"])
    assert_same_rows(quality.duplicates_in_extract(extract), duck, quality.QC_DUPLICATES_SQL)


def test_gate(sample, duck):
    assert_same_rows(quality.gate(sample, 2 * T_SMALL), duck, quality.gate_sql(SAMPLE_SQL, 2 * T_SMALL))
    report = {r["check"]: r["passed"] for r in quality.gate(sample, 2 * T_SMALL).collect()}
    assert all(report.values())


def test_gate_limits(spark):
    # Exactly 5% missing fails; a duplicate and a wrong count fail.
    rows = [(f"k{i}", None if i < 1 else "x") for i in range(20)] + [("k5", "x")]
    df = spark.createDataFrame(rows, "msisdn string, nik string")
    got = {r["check"]: (r["observed"], r["passed"]) for r in qc.gate(df, "msisdn", ["nik"], 20).collect()}
    assert got["row_count"] == (21.0, False)
    assert got["duplicate_msisdn"] == (1.0, False)
    assert got["missing_nik"][1] is True
    five = spark.createDataFrame([(f"k{i}", None if i == 0 else "x") for i in range(20)], "msisdn string, nik string")
    got = {r["check"]: (r["observed"], r["passed"]) for r in qc.gate(five, "msisdn", ["nik"], 20).collect()}
    assert got["missing_nik"] == (5.0, False) and got["row_count"] == (20.0, True)
    empty = spark.createDataFrame([], "msisdn string, nik string")
    got = {r["check"]: (r["observed"], r["passed"]) for r in qc.gate(empty, "msisdn", ["nik"], 20).collect()}
    assert got["row_count"][1] is False and got["missing_nik"] == (0.0, True)


def test_strata_fit(uni, sample, duck):
    plan = sampling.allocate_quotas(uni, T_SMALL)
    df = qc.strata_fit(sample, plan, sampling.SORT_COLUMNS)
    sql = quality.strata_fit_sql(SAMPLE_SQL, sampling.allocation_sql(universe.BUILD_UNIVERSE_SQL, T_SMALL))
    assert_same_rows(df, duck, sql)
    assert df.where("diff <> 0").count() == 0


def test_representativeness(sample, uni, duck):
    df = qc.representativeness(sample, uni, "msisdn", presets.REPRESENTATIVENESS_DIMS, ["brand"], presets.PROFILE_NULL_LABELS)
    assert_same_rows(df, duck, quality.representativeness_sql(SAMPLE_SQL, universe.BUILD_UNIVERSE_SQL))


def test_outliers_exact(t, duck):
    assert_same_rows(quality.outliers(t["profile"], t["usage_events"]), duck, quality.QC_OUTLIERS_SQL)


def test_outliers_approx_consistent(t):
    rows = quality.outliers(t["profile"], t["usage_events"], accuracy=10_000).collect()
    exact = {r["field"]: r for r in quality.outliers(t["profile"], t["usage_events"]).collect()}
    for r in rows:
        assert r["lower"] == r["q1"] - 1.5 * (r["q3"] - r["q1"])
        assert r["n_values"] == exact[r["field"]]["n_values"]


def test_impute(pop, duck):
    assert_same_rows(quality.impute_flagged(pop), duck, quality.IMPUTE_FLAGGED_SQL)


def test_merge_labels(t, duck):
    assert_same_rows(labels.merge_labels(t["income_labels"]), duck, labels.MERGE_INCOME_LABELS_SQL)


def test_merge_labels_order_independent(t):
    rows = t["income_labels"]
    early = rows.where("received_at < timestamp'2026-03-01'")
    late = rows.where("received_at >= timestamp'2026-03-01'")
    once = labels.merge_labels(rows)
    staged = labels.merge_labels(early, labels.merge_labels(late))
    twice = labels.merge_labels(late, staged)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_label_corrections(t, duck):
    assert_same_rows(labels.label_corrections(t["income_labels"]), duck, labels.LABEL_CORRECTIONS_SQL)


def test_match_rate(t, sample, duck):
    assert_same_rows(labels.match_rate(sample, t["income_labels"]), duck, labels.match_rate_sql(SAMPLE_SQL))


def test_coverage(t, uni, duck):
    df = labels.expected_match_rate_coverage(uni, t["income_labels"])
    assert_same_rows(df, duck, labels.EXPECTED_MATCH_RATE_COVERAGE_SQL)


def test_matched_representativeness(t, sample, uni, duck):
    df = labels.matched_representativeness(sample, t["income_labels"], uni)
    assert_same_rows(df, duck, labels.matched_representativeness_sql(SAMPLE_SQL, universe.BUILD_UNIVERSE_SQL))


def test_first_arrivals(t, duck):
    assert_same_rows(features.first_arrivals(t["usage_events"]), duck, features.FIRST_ARRIVALS_SQL)


def test_behaviour_features(t, duck):
    df = features.behaviour_features(t["usage_events"], t["subscriber_status"])
    assert_same_rows(df, duck, features.BEHAVIOUR_FEATURES_SQL)


def test_late_arrivals(t, duck):
    assert_same_rows(features.late_arrival_report(t["usage_events"]), duck, features.LATE_ARRIVAL_REPORT_SQL)


def test_training_set(t, uni, duck):
    feats = features.behaviour_features(t["usage_events"], t["subscriber_status"])
    df = features.build_training_set(uni, feats, t["income_labels"])
    assert_same_rows(df, duck, features.BUILD_TRAINING_SET_SQL)
