"""Plan shape: no cross joins or row-at-a-time Python in the hot jobs, the
lookup is broadcast, and selection ranks only candidate rows."""

import contextlib
import io

import pytest
from strataforge.plans import features, sampling, universe
from strataforge.plans.tables import Tables

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def t(spark, sf_dir):
    return Tables(spark, sf_dir)


@pytest.fixture(scope="module")
def uni(t):
    return universe.build_universe(t.registries(), t["profile"], t["ses"], t["tier_lookup"])


def test_universe_plan(uni):
    text = plan_text(uni)
    assert not any(f in text for f in FORBIDDEN)
    assert "BroadcastExchange" in text
    assert "GreaterThanOrEqual(dt_id,2026-03-01)" in text
    assert "StringStartsWith(msisdn,62814)" in text


def test_sample_plan_ranks_candidates_only(uni):
    text = plan_text(sampling.stratified_sample(uni, "plan-seed", 100))
    assert not any(f in text for f in FORBIDDEN)
    window = text.index("Window")
    assert "__u_limit" in text[window:]


def test_simple_sample_has_no_join(uni):
    text = plan_text(sampling.simple_random_sample(uni, 10, "plan-seed"))
    assert not any(f in text for f in FORBIDDEN)


def test_features_plan(t):
    text = plan_text(features.behaviour_features(t["usage_events"], t["subscriber_status"]))
    assert not any(f in text for f in FORBIDDEN)
    assert "channel" not in text.split("ReadSchema")[1].split("\n")[0]
