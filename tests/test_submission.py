"""Delivering stored samples and taking returns in. All people, salts and answers are made up."""

import datetime as dt
import os

import pytest

from strataforge import jobs, presets
from strataforge.sources.sinks import replace_table

SALT = "made-up-salt"
RESTRICTED = "entry_id long, msisdn string, action string, reason string, changed_at timestamp"


def _sample(spark, n=8):
    rows = [(f"62814{i:08d}", f"{10**15 + i}", "brand_a", None, "P", "Reader", "25-34", "Low", "Low", "SES A") for i in range(n)]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in presets.UNIVERSE_COLUMNS))


def _barred(spark, *numbers):
    return spark.createDataFrame([(i, m, "add", "opt_out", dt.datetime(2026, 4, 1)) for i, m in enumerate(numbers)], RESTRICTED)


def _files(folder):
    return [os.path.join(root, name) for root, _, names in os.walk(folder) for name in names]


def test_jobs_take_a_stored_sample(spark, sf_dir, workdir):
    """A stored sample of a few rows is profiled, checked and handed off as it is, not drawn again."""
    path = f"{workdir}/sample"
    replace_table(_sample(spark), path)
    profile = jobs.profile_sample_distribution(spark, sf_dir, sample_path=path).where("dimension = 'brand'").collect()
    assert [(r["value"], r["n"]) for r in profile] == [("brand_a", 8)]
    assert jobs.qc_gate(spark, sf_dir, target=4, sample_path=path).where("NOT passed").count() == 0
    assert jobs.write_pseudonymized_handoff(spark, sf_dir, SALT, sample_path=path).count() == 8
    assert jobs.match_rate(spark, sf_dir, sample_path=path).where("brand = 'all'").first()["n_submitted"] == 8
