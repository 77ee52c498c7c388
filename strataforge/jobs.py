"""Ready-to-run jobs over a folder of deployment tables.

Each function takes a session and the folder holding the Parquet tables
(`registry_a.parquet`, `profile.parquet`, ...), runs one job with its
default parameters and returns the result as a DataFrame. Jobs that store
tables, delivery files, models or stream state write them under a new
folder of the session's shared checkpoint storage (`spark.checkpoint.dir`).
"""

from __future__ import annotations

import logging
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataforge import presets
from strataforge.operators import qc as qc_ops
from strataforge.operators.profile import distribution_profile, sort_profile
from strataforge.operators.stats import summary_stats as describe_numeric
from strataforge.plans import (
    eligibility,
    features,
    handoff,
    identities,
    labels,
    model,
    monitoring,
    persons,
    quality,
    review,
    sampling,
    submission,
    universe,
    weighting,
)
from strataforge.plans.tables import Tables
from strataforge.session import cut_lineage, scratch_path, store
from strataforge.sources import loaders
from strataforge.sources.sinks import read_back, replace_table
from strataforge.sources.tables import table_path
from strataforge.streaming import usage

log = logging.getLogger("strataforge.jobs")

DEFAULT_SEED = presets.DEFAULT_SEED
SIMPLE_SAMPLE_N = presets.DEFAULT_SIMPLE_SAMPLE_N
TOP_UP_PER_BRAND = 5_000
OVERSAMPLE_RATE_BP = 4_000
SUBMISSION_TARGET = presets.DEFAULT_TARGET_PER_BRAND
REDRAW_ATTEMPTS = 3
CUSTOM_DIMS = ("province", "age_bin")
SALT_CONF = "spark.strataforge.handoff.secret"
QUARTILE_ACCURACY = 10_000


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _universe(t: Tables) -> DataFrame:
    return universe.build_universe(t.registries(), t["profile"], t["ses"], t["tier_lookup"])


def _population(t: Tables) -> DataFrame:
    return universe.enriched_population(t.registries(), t["profile"], t["ses"], t["tier_lookup"])


def _salt(spark: SparkSession) -> str:
    """The project salt from the session, or a fresh random one for this run
    (then the handoff can only be relinked within the same run)."""
    salt = spark.conf.get(SALT_CONF, None)
    if salt:
        return salt
    log.warning("%s is not set; using a random salt for this run", SALT_CONF)
    return secrets.token_hex(16)


def _draw(
    spark: SparkSession, root: str, target=presets.DEFAULT_TARGET_PER_BRAND, seed=DEFAULT_SEED,
    since=presets.DEFAULT_SINCE, out_path: str | None = None, sample_path: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """A stored sample and the materialised universe: the sample at
    `sample_path`, or else a new one drawn from the universe."""
    t = _t(spark, root)
    if sample_path:
        return read_back(spark, sample_path), store(_universe(t), "universe")
    return sampling.draw_with_universe(
        t.registries(), t["profile"], t["ses"], t["tier_lookup"], out_path or scratch_path(spark, "sample"),
        seed, target, since,
    )


def _stored_sample(
    spark: SparkSession, root: str, target=presets.DEFAULT_TARGET_PER_BRAND, seed=DEFAULT_SEED,
    since=presets.DEFAULT_SINCE, out_path: str | None = None, sample_path: str | None = None,
) -> DataFrame:
    """The sample at `sample_path`, or else a new one."""
    if sample_path:
        return read_back(spark, sample_path)
    return _draw(spark, root, target, seed, since, out_path)[0]


# Identities and universe


def build_identities(spark: SparkSession, root: str) -> DataFrame:
    return identities.build_identities(_t(spark, root).registries())


def identity_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return identities.identity_conflicts(_t(spark, root).registries())


def registry_exclusion_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """Rows that each identity rule drops, per registry."""
    return identities.exclusions_by_rule(_t(spark, root).registries())


def registry_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return identities.registry_daily_counts(_t(spark, root).registries())


def build_universe(spark: SparkSession, root: str) -> DataFrame:
    return _universe(_t(spark, root))


def build_universe_all_months(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return universe.build_universe_all_months(t.registries(), t["profile"], t["ses"], t["tier_lookup"])


def build_universe_at_month(spark: SparkSession, root: str, month: str = "2026-04-01") -> DataFrame:
    t = _t(spark, root)
    return universe.build_universe(t.registries(), t["profile"], t["ses"], t["tier_lookup"], month=month)


def check_tier_lookup_unique(spark: SparkSession, root: str) -> DataFrame:
    return universe.check_tier_lookup_unique(_t(spark, root)["tier_lookup"])


def tier_fallback_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return universe.tier_fallback_coverage(t.registries(), t["profile"], t["tier_lookup"])


def universe_size_by_month(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return universe.universe_size_by_month(t.registries(), t["profile"], t["ses"], t["tier_lookup"])


def shared_national_ids(spark: SparkSession, root: str) -> DataFrame:
    return universe.shared_national_ids(_universe(_t(spark, root)))


def link_persons(spark: SparkSession, root: str) -> DataFrame:
    """The person behind every number, by shared national IDs."""
    return persons.link_persons(_t(spark, root).registries())


# Allocation and sampling


def allocate_quotas(spark: SparkSession, root: str, target=presets.DEFAULT_TARGET_PER_BRAND) -> DataFrame:
    return sampling.allocate_quotas(_universe(_t(spark, root)), target)


def draw_stratified_sample(
    spark: SparkSession, root: str, since=presets.DEFAULT_SINCE, target=presets.DEFAULT_TARGET_PER_BRAND,
    seed: str = DEFAULT_SEED, out_path: str | None = None,
) -> DataFrame:
    """The sampler: writes the sample table (replacing an earlier one at
    `out_path`) and returns it sorted by brand and stratum."""
    return _stored_sample(spark, root, target, seed, since, out_path)


def capped_stratified_sample(
    spark: SparkSession, root: str, cap: int = presets.DEFAULT_CAP, target=presets.DEFAULT_TARGET_PER_BRAND,
    seed: str = DEFAULT_SEED,
) -> DataFrame:
    return sampling.capped_sample(_stored_sample(spark, root, target, seed), cap)


def stratified_sample_custom(
    spark: SparkSession, root: str, dims=CUSTOM_DIMS, target=presets.DEFAULT_TARGET_PER_BRAND, seed: str = DEFAULT_SEED
) -> DataFrame:
    u = cut_lineage(_universe(_t(spark, root)))
    return sampling.stratified_sample(u, seed, target, strata=list(dims))


def simple_random_sample(spark: SparkSession, root: str, n: int = SIMPLE_SAMPLE_N, seed: str = DEFAULT_SEED) -> DataFrame:
    return sampling.simple_random_sample(cut_lineage(_universe(_t(spark, root))), n, seed)


def quota_sample(spark: SparkSession, root: str, seed: str = DEFAULT_SEED) -> DataFrame:
    t = _t(spark, root)
    return sampling.quota_sample(cut_lineage(_universe(t)), t["provider_quotas"], seed)


def oversampled_stratified_sample(
    spark: SparkSession, root: str, rate_bp: int = OVERSAMPLE_RATE_BP, target: int = presets.DEFAULT_TARGET_PER_BRAND,
    seed: str = DEFAULT_SEED,
) -> DataFrame:
    u = cut_lineage(_universe(_t(spark, root)))
    return sampling.oversampled_stratified_sample(u, seed, target, rate_bp)


def top_up_sample(
    spark: SparkSession, root: str, k: int = TOP_UP_PER_BRAND, target=presets.DEFAULT_TARGET_PER_BRAND,
    seed: str = DEFAULT_SEED, seed2: str = DEFAULT_SEED + "/top-up",
) -> DataFrame:
    first, u = _draw(spark, root, target, seed)
    return sampling.top_up_sample(u, first, k, seed2)


def sample_design_weights(spark: SparkSession, root: str, sample_path: str | None = None) -> DataFrame:
    """Inverse inclusion rate of every sampled row's stratum."""
    sample, u = _draw(spark, root, sample_path=sample_path)
    return sampling.design_weights(sample, u)


def oversample_plan(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sampling.oversample_plan(_universe(t), t["provider_quotas"])


# Profiles and QC


def profile_sample_distribution(spark: SparkSession, root: str, sample_path: str | None = None) -> DataFrame:
    sample = _stored_sample(spark, root, sample_path=sample_path)
    report = distribution_profile(sample, "msisdn", presets.PROFILE_DIMS, presets.PROFILE_NULL_LABELS)
    return sort_profile(report)


def distribution_profile_universe(spark: SparkSession, root: str) -> DataFrame:
    u = _universe(_t(spark, root))
    return sort_profile(distribution_profile(u, "msisdn", presets.PROFILE_DIMS, presets.PROFILE_NULL_LABELS))


def approx_distribution_profile(spark: SparkSession, root: str) -> DataFrame:
    u = _universe(_t(spark, root))
    report = distribution_profile(u, "msisdn", presets.PROFILE_DIMS, presets.PROFILE_NULL_LABELS, approximate=True)
    return sort_profile(report)


def qc_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicates_in_extract(build_universe_all_months(spark, root))


def qc_missing_rates(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_rates(_population(_t(spark, root)))


def qc_format_errors(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.format_errors(t.registries(), t["profile"], t["ses"], t["tier_lookup"])


def qc_strata_fit(spark: SparkSession, root: str, sample_path: str | None = None) -> DataFrame:
    sample, u = _draw(spark, root, sample_path=sample_path)
    plan = sampling.allocate_quotas(u)
    return qc_ops.strata_fit(sample, plan, sampling.SORT_COLUMNS)


def qc_representativeness(spark: SparkSession, root: str, sample_path: str | None = None) -> DataFrame:
    sample, pop = _draw(spark, root, sample_path=sample_path)
    return qc_ops.representativeness(
        sample, pop, "msisdn", presets.REPRESENTATIVENESS_DIMS, ["brand"], presets.PROFILE_NULL_LABELS
    )


def qc_outliers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.outliers(t["profile"], t["usage_events"])


def qc_outliers_approx(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.outliers(t["profile"], t["usage_events"], accuracy=QUARTILE_ACCURACY)


def qc_gate(
    spark: SparkSession, root: str, target: int = presets.DEFAULT_TARGET_PER_BRAND, sample_path: str | None = None
) -> DataFrame:
    return quality.gate(_stored_sample(spark, root, target, sample_path=sample_path), 2 * int(target))


def impute_flagged(spark: SparkSession, root: str) -> DataFrame:
    return quality.impute_flagged(_population(_t(spark, root)))


def redraw_until_gate_passes(
    spark: SparkSession, root: str, target: int = SUBMISSION_TARGET, attempts: int = REDRAW_ATTEMPTS
) -> DataFrame:
    """Draws, gates and redraws with a derived seed until the gate passes or
    the attempts run out; returns every attempt's gate report."""
    t = _t(spark, root)
    u = cut_lineage(_universe(t))
    reports = []
    for attempt in range(1, int(attempts) + 1):
        seed = DEFAULT_SEED if attempt == 1 else f"{DEFAULT_SEED}/redraw-{attempt}"
        sample = sampling.stratified_sample(u, seed, target)
        stored = cut_lineage(sample)
        report = cut_lineage(quality.gate(stored, 2 * int(target)).withColumn("attempt", F.lit(attempt)))
        reports.append(report)
        failed = quality.failed_checks(report)
        log.info("attempt %d: failed checks %s", attempt, failed or "none")
        if not failed:
            break
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out.select("attempt", "check", "observed", "limit", "passed")


# Reviews. Their samples aim at the total that the provider's quota table gives each brand.

REVIEW_SEED, REDRAW_SEED = "seed-1", "seed-2"


def _quota_totals(t: Tables) -> dict[str, int]:
    return {r["brand"]: r["n"] for r in t["provider_quotas"].groupBy("brand").agg(F.sum("quota").alias("n")).collect()}


def sample_diff_between_seeds(spark: SparkSession, root: str, old_seed: str = REVIEW_SEED, new_seed: str = REDRAW_SEED) -> DataFrame:
    """Numbers that enter and leave the sample when it is redrawn."""
    t = _t(spark, root)
    target = _quota_totals(t)
    old, u = _draw(spark, root, target, old_seed)
    new = replace_table(sampling.stratified_sample(u, new_seed, target), scratch_path(spark, "redrawn-sample"))
    return review.sample_difference(old, new)


def stratum_inclusion_rates(spark: SparkSession, root: str, seed: str = REVIEW_SEED) -> DataFrame:
    """Sampled against planned share of every stratum."""
    target = _quota_totals(_t(spark, root))
    sample, u = _draw(spark, root, target, seed)
    return review.stratum_inclusion_rates(sample, sampling.allocate_quotas(u, target))


def compare_sampling_designs(spark: SparkSession, root: str, seed: str = REVIEW_SEED) -> DataFrame:
    """The random, stratified and quota designs side by side, at one size."""
    t = _t(spark, root)
    target = _quota_totals(t)
    n = sum(target.values())
    stratified, u = _draw(spark, root, target, seed)
    samples = {
        "random": cut_lineage(sampling.simple_random_sample(u, n, seed)),
        "stratified": stratified,
        "quota": cut_lineage(sampling.quota_sample(u, t["provider_quotas"], seed)),
    }
    return review.compare_designs(samples, u, t["income_labels"], n)


def submission_gate(
    spark: SparkSession, root: str, seed: str = REVIEW_SEED, max_gap: float = 1.0, sample_path: str | None = None
) -> DataFrame:
    """Every check that a stored sample must pass before it is submitted."""
    t = _t(spark, root)
    target = _quota_totals(t)
    sample, u = _draw(spark, root, target, seed, sample_path=sample_path)
    return review.submission_gate(sample, u, sampling.allocate_quotas(u, target), t["restricted_list"], sum(target.values()), max_gap)


# Eligibility


def current_restricted_set(spark: SparkSession, root: str) -> DataFrame:
    return eligibility.current_restricted_set(_t(spark, root)["restricted_list"])


def eligible_universe(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return eligibility.eligible_universe(_universe(t), t["subscriber_status"], t["restricted_list"])


def exclusion_funnel(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return eligibility.exclusion_funnel(
        t.registries(), t["profile"], t["ses"], t["tier_lookup"], t["subscriber_status"], t["restricted_list"]
    )


def qc_restricted_in_sample(spark: SparkSession, root: str, sample_path: str | None = None) -> DataFrame:
    sample = _stored_sample(spark, root, sample_path=sample_path)
    return eligibility.restricted_in_sample(sample, _t(spark, root)["restricted_list"])


# Handoff


def write_pseudonymized_handoff(
    spark: SparkSession, root: str, salt: str | None = None, out_path: str | None = None,
    target=presets.DEFAULT_TARGET_PER_BRAND, seed: str = DEFAULT_SEED, sample_path: str | None = None,
) -> DataFrame:
    """Writes the handoff table (replacing an earlier one) from the stored
    sample. Without `salt`, the session's salt setting is used."""
    sample = _stored_sample(spark, root, target, seed, sample_path=sample_path)
    return handoff.write_pseudonymized_handoff(
        sample, salt if salt is not None else _salt(spark), out_path or scratch_path(spark, "handoff")
    )


def pseudonymize_unsalted(spark: SparkSession, root: str, sample_path: str | None = None) -> DataFrame:
    sample = _stored_sample(spark, root, sample_path=sample_path)
    return handoff.pseudonymize_unsalted(sample, handoff.HANDOFF_KEEP, opt_in=True)


def export_handoff_files(
    spark: SparkSession, root: str, out_dir: str | None = None, allowed=presets.HANDOFF_COLUMNS, salt: str | None = None
) -> DataFrame:
    hand = write_pseudonymized_handoff(spark, root, salt)
    return handoff.export_handoff_files(hand, out_dir or scratch_path(spark, "delivery"), allowed)


def prepare_provider_submission(
    spark: SparkSession, root: str, target: int = SUBMISSION_TARGET, seed: str = DEFAULT_SEED,
    salt: str | None = None, out_dir: str | None = None,
) -> DataFrame:
    """Sample, gate, pseudonymise and export; raises before export when a
    gate check fails."""
    sample = _stored_sample(spark, root, target, seed)
    report = cut_lineage(quality.gate(sample, 2 * int(target)))
    replace_table(report, scratch_path(spark, "qc-gate"))
    prof = distribution_profile(sample, "msisdn", presets.PROFILE_DIMS, presets.PROFILE_NULL_LABELS)
    replace_table(prof, scratch_path(spark, "sample-profile"))
    failed = quality.failed_checks(report)
    if failed:
        raise RuntimeError("QC gate failed, nothing exported: " + ", ".join(failed))
    hand = handoff.write_pseudonymized_handoff(
        sample, salt if salt is not None else _salt(spark), scratch_path(spark, "handoff")
    )
    return handoff.export_handoff_files(hand, out_dir or scratch_path(spark, "delivery"))


def submit_stored_sample(
    spark: SparkSession, root: str, sample_path: str, salt: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Delivers the sample stored at `sample_path` without drawing again."""
    return submission.submit_stored_sample(
        read_back(spark, sample_path), _t(spark, root)["restricted_list"], salt if salt is not None else _salt(spark),
        scratch_path(spark, "submission"), out_dir or scratch_path(spark, "delivery"))


def submit_for_validation(
    spark: SparkSession, root: str, salt: str, internal_path: str, delivery_path: str,
    target: int = presets.DEFAULT_TARGET_PER_BRAND, rate_bp: int = OVERSAMPLE_RATE_BP, seed: str = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Draws from eligible people so many that `target` matches a brand can be
    expected, checks and delivers them. Returns the stored sample and the
    delivered rows; `plans.submission.link_return` takes the answer in."""
    t = _t(spark, root)
    eligible = store(eligibility.eligible_universe(_universe(t), t["subscriber_status"], t["restricted_list"]), "eligible")
    sample = replace_table(sampling.oversampled_stratified_sample(eligible, seed, target, rate_bp), f"{internal_path}/sample")
    return sample, submission.submit_checked_sample(sample, t["restricted_list"], salt, internal_path, delivery_path)


# Labels and match rates


def merge_income_labels(spark: SparkSession, root: str) -> DataFrame:
    return labels.merge_into_store(_t(spark, root)["income_labels"], scratch_path(spark, "income-labels"))


def label_corrections(spark: SparkSession, root: str) -> DataFrame:
    return labels.label_corrections(_t(spark, root)["income_labels"])


def match_rate(spark: SparkSession, root: str, sample_path: str | None = None) -> DataFrame:
    return labels.match_rate(_stored_sample(spark, root, sample_path=sample_path), _t(spark, root)["income_labels"])


def expected_match_rate_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return labels.expected_match_rate_coverage(_universe(t), t["income_labels"])


def matched_representativeness(spark: SparkSession, root: str, sample_path: str | None = None) -> DataFrame:
    sample, u = _draw(spark, root, sample_path=sample_path)
    return labels.matched_representativeness(sample, _t(spark, root)["income_labels"], u)


def rake_matched_records(spark: SparkSession, root: str) -> DataFrame:
    """The matched records, weighted to mirror the population. The values
    that no matched record covers are stored as a report."""
    t = _t(spark, root)
    weighted, uncovered = weighting.rake_matched_records(cut_lineage(_universe(t)), t["income_labels"])
    replace_table(uncovered, scratch_path(spark, "uncovered-values"))
    return weighted


def population_income_profile(spark: SparkSession, root: str) -> DataFrame:
    """Stores what the population earns, and the values that no labelled
    record covers, and returns the first."""
    t = _t(spark, root)
    profile, uncovered = weighting.population_income_profile(cut_lineage(_universe(t)), t["income_labels"])
    replace_table(uncovered, scratch_path(spark, "uncovered-values"))
    return replace_table(profile, scratch_path(spark, "income-profile"))


# Loads


def load_registry_days(spark: SparkSession, root: str) -> DataFrame:
    deliveries = {name: table_path(root, name) for name in presets.REGISTRY_BRANDS}
    return loaders.load_registry_days(
        spark, deliveries, scratch_path(spark, "registry-store"), scratch_path(spark, "registry-quarantine")
    )


def load_profile_months(spark: SparkSession, root: str) -> DataFrame:
    return loaders.load_profile_months(
        spark, table_path(root, "profile"), scratch_path(spark, "profile-store"), scratch_path(spark, "profile-quarantine")
    )


# Usage events and features


def _event_stream(spark: SparkSession, root: str) -> DataFrame:
    return usage.read_event_stream(spark, os.path.join(root, "usage_events.parq*"), base_path=root)


def _ingest(spark: SparkSession, root: str) -> tuple[DataFrame, str]:
    """Replays the usage table through the ingest stream and closes the
    input, so every event is final."""
    clean_path = scratch_path(spark, "usage-clean")
    clean = usage.ingest_usage_stream(
        _event_stream(spark, root), clean_path, scratch_path(spark, "usage-clean-ckpt"), close_input=True
    )
    return clean, clean_path


def ingest_usage_stream(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root)[0]


def _daily(spark: SparkSession, root: str) -> tuple[DataFrame, str]:
    """Replays the usage table through the daily rollup and closes the input."""
    path = scratch_path(spark, "daily-usage")
    daily = usage.daily_usage_rollup_stream(
        _event_stream(spark, root), path, scratch_path(spark, "daily-usage-ckpt"), close_input=True
    )
    return daily, path


def behaviour_features_stream(spark: SparkSession, root: str) -> DataFrame:
    _, daily_path = _daily(spark, root)
    return usage.behaviour_features_stream(
        usage.read_daily_stream(spark, daily_path), scratch_path(spark, "features-updates"),
        scratch_path(spark, "features-ckpt"),
    )


def daily_usage_rollup_stream(spark: SparkSession, root: str) -> DataFrame:
    return _daily(spark, root)[0]


def topup_spells_stream(spark: SparkSession, root: str) -> DataFrame:
    """Replays the usage table through the spells stream and closes the input."""
    return usage.topup_spells_stream(
        _event_stream(spark, root), scratch_path(spark, "topup-spells"), scratch_path(spark, "topup-spells-ckpt"), close_input=True)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return features.late_arrival_report(_t(spark, root)["usage_events"])


def behaviour_features(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return features.behaviour_features(t["usage_events"], t["subscriber_status"])


def monthly_feature_panel(spark: SparkSession, root: str) -> DataFrame:
    return features.monthly_feature_panel(_t(spark, root)["usage_events"])


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each month's features have moved from the first month's."""
    return monitoring.feature_drift(store(monthly_feature_panel(spark, root), "feature-panel"))


def point_in_time_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Every income label with what was known when it arrived."""
    t = _t(spark, root)
    return features.point_in_time_training_set(
        identities.build_identities(t.registries()), t["ses"], t["usage_events"], t["income_labels"])


def build_training_set(spark: SparkSession, root: str, tax_year: int = presets.DEFAULT_TAX_YEAR) -> DataFrame:
    t = _t(spark, root)
    feats = features.behaviour_features(t["usage_events"], t["subscriber_status"])
    return features.build_training_set(_universe(t), feats, t["income_labels"], tax_year)


def summary_stats(spark: SparkSession, root: str) -> DataFrame:
    ts = build_training_set(spark, root)
    cols = [*features.FEATURE_COLUMNS, "tenure_days", "annual_income_idr"]
    return describe_numeric(ts, cols, ["brand"])


def summary_stats_approx(spark: SparkSession, root: str) -> DataFrame:
    feats = behaviour_features(spark, root)
    return describe_numeric(feats, [*features.FEATURE_COLUMNS, "tenure_days"], accuracy=QUARTILE_ACCURACY)



# Monitoring


def subscriber_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Stores a summary of each month and compares any two of them."""
    presence = monitoring.store_monthly_presence(_t(spark, root).registries(), scratch_path(spark, "monthly-presence"))
    return monitoring.subscriber_turnover(presence)


def daily_outlier_watch(spark: SparkSession, root: str) -> DataFrame:
    """Stores a summary of each day and counts the values outside the range
    of the four weeks before."""
    events = _t(spark, root)["usage_events"]
    days = monitoring.store_daily_ranges(events, scratch_path(spark, "daily-ranges"))
    return monitoring.daily_outlier_watch(events, store(monitoring.usual_ranges(days), "usual-ranges"))


# Income model


def _training(spark: SparkSession, root: str) -> DataFrame:
    return cut_lineage(build_training_set(spark, root))


def train_income_model(spark: SparkSession, root: str) -> DataFrame:
    _, preds = model.train_income_model(_training(spark, root), DEFAULT_SEED, scratch_path(spark, "income-model"))
    return preds


def tune_income_model(spark: SparkSession, root: str) -> DataFrame:
    """Saves the model with the best settings and returns what each setting reached."""
    return model.tune_income_model(_training(spark, root), DEFAULT_SEED, scratch_path(spark, "income-model"))


def calibrate_scores(spark: SparkSession, root: str, score_col: str = "topup_amount") -> DataFrame:
    return model.calibrate_scores(_training(spark, root), DEFAULT_SEED, score_col)


def _population_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Every universe number with its features (materialised), and the
    labelled training rows derived from it."""
    t = _t(spark, root)
    feats = features.behaviour_features(t["usage_events"], t["subscriber_status"])
    rows = cut_lineage(features.with_features(_universe(t), feats))
    return rows, cut_lineage(features.attach_labels(rows, t["income_labels"]))


def score_population(spark: SparkSession, root: str) -> DataFrame:
    """Trains and saves the model, then loads it and scores the whole
    universe into a scores table (replacing an earlier run)."""
    rows, training = _population_rows(spark, root)
    path = scratch_path(spark, "income-model")
    model.train_income_model(training, DEFAULT_SEED, path)
    scores = model.score_population(path, rows)
    return replace_table(scores, scratch_path(spark, "scores"))


def refresh_income_scores(
    spark: SparkSession, root: str, scores_path: str | None = None, model_path: str | None = None, seed: str = REVIEW_SEED
) -> DataFrame:
    """Fits a tuned income model and scores everyone, replacing the scores
    stored at `scores_path` if it predicts held-out people well enough."""
    t = _t(spark, root)
    feats = features.behaviour_features(t["usage_events"], t["subscriber_status"])
    rows = store(features.with_features(_universe(t), feats), "population-features")
    return model.refresh_income_scores(
        rows, t["income_labels"], seed, model_path or scratch_path(spark, "income-model"), scores_path or scratch_path(spark, "scores"))


def evaluate_scores(spark: SparkSession, root: str) -> DataFrame:
    return model.evaluate_scores(_training(spark, root), DEFAULT_SEED)


def validation_error_ranges(spark: SparkSession, root: str, seed: str = REVIEW_SEED) -> DataFrame:
    """95 % ranges of the match rate and of the errors of `evaluate_scores`."""
    sample = _stored_sample(spark, root, seed=seed)
    preds = model.segment_mean_predictions(_training(spark, root), seed)
    return model.validation_error_ranges(sample, _t(spark, root)["income_labels"], preds, seed)


def semi_supervised_income_model(spark: SparkSession, root: str) -> DataFrame:
    rows, training = _population_rows(spark, root)
    return model.semi_supervised_income_model(training, rows, DEFAULT_SEED)
