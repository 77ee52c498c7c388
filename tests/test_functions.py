"""Hand-made cases for the column rules and the per-key choices."""

import datetime as dt

import pytest

from strataforge import presets
from strataforge.functions import age_bin, first_element, first_element_except, fold_categories, is_valid_nik
from strataforge.plans import identities, universe

D = dt.date

# Made-up national IDs and numbers for the tests.
VALID_IDS = ["9900000101900001", "9900007112900001", "9900003102900001"]
INVALID_IDS = [
    "9900000001900001", "9900003201900001", "9900004001900001", "9900007201900001",
    "9900000100900001", "9900000113900001", "990000010190001", "99000001019000011",
    "99000001019O0001", "9900000101900001\n", " 9900000101900001", "990000010190000１", None,
]


def test_national_id_rule(spark):
    rows = [(v,) for v in VALID_IDS + INVALID_IDS]
    got = spark.createDataFrame(rows, "nik string").select("nik", is_valid_nik("nik").alias("ok")).collect()
    assert [r["ok"] for r in got] == [True] * len(VALID_IDS) + [False] * len(INVALID_IDS)


def test_array_and_bin_rules(spark):
    df = spark.createDataFrame(
        [([], -1, "Upper High"), (None, 17, "Lower Med"), ([None, "x"], 18, "Low"), (["x", "y"], 24, "low"),
         (["Others"], 25, "Unmapped"), ([None, "Others", "x"], 54, None), (["others"], 55, "Upper Med"), (None, None, "Lower High")],
        "a array<string>, age bigint, tier string",
    )
    got = df.select(
        first_element("a").alias("first"), first_element_except("a").alias("persona"),
        age_bin("age").alias("bin"), fold_categories("tier").alias("grouped"),
    ).collect()
    assert [r["first"] for r in got] == [None, None, None, "x", "Others", None, "others", None]
    assert [r["persona"] for r in got] == [None, None, "x", "x", None, "x", "others", None]
    assert [r["bin"] for r in got] == ["<18", "<18", "18-24", "18-24", "25-34", "45-54", "55+", None]
    assert [r["grouped"] for r in got] == ["High", "Med", "Low", None, None, None, "Med", "High"]


def _registries(spark, rows_a, rows_b=()):
    schema = "dt_id date, msisdn string, nik string"
    return {"registry_a": spark.createDataFrame(list(rows_a), schema), "registry_b": spark.createDataFrame(list(rows_b), schema)}


def test_identity_rules(spark):
    regs = _registries(
        spark,
        [
            (D(2026, 3, 2), "6281400000001", "9900000201900002"),
            (D(2026, 4, 2), "6281400000001", "9900000101900001"),  # newer but smaller ID wins
            (D(2026, 2, 1), "6281400000002", "9900000101900001"),  # before the cutoff
            (D(2026, 3, 5), "6289500000003", "9900000101900001"),  # second brand in the first registry
            (D(2026, 3, 5), "081400000004", "9900000101900001"),   # local format
            (D(2026, 3, 5), "6281400000005", "9900003201900001"),  # day 32
        ],
        [(D(2026, 3, 9), "6289500000003", "9900000101900003")],
    )
    got = {r["msisdn"]: (r["nik"], r["brand"]) for r in identities.build_identities(regs).collect()}
    assert got == {"6281400000001": ("9900000101900001", "brand_a"), "6289500000003": ("9900000101900003", "brand_b")}


def test_double_numbers_refused(spark):
    regs = {"registry_a": spark.createDataFrame([(D(2026, 3, 2), 6.2814e12, "9900000101900001")],
                                                "dt_id date, msisdn double, nik string")}
    with pytest.raises(TypeError):
        identities.build_identities(regs)


def test_integer_numbers_accepted(spark):
    regs = {"registry_a": spark.createDataFrame([(D(2026, 3, 2), 6281400000001, "9900000101900001")],
                                                "dt_id date, msisdn bigint, nik string")}
    assert identities.build_identities(regs).count() == 1


PROFILE = ("msisdn string, partition_month date, kabupaten array<string>, province array<string>, "
           "user_persona array<string>, age bigint, neighborhood_tier string, geohash string")


def _profile_row(msisdn, month, tier, geohash, province="P"):
    return (msisdn, month, ["K"], [province], ["Student"], 30, tier, geohash)


def test_tier_fallback_and_months(spark):
    regs = _registries(spark, [(D(2026, 3, 2), f"628140000000{i}", "9900000101900001") for i in range(1, 5)])
    profile = spark.createDataFrame([
        _profile_row("6281400000001", D(2026, 3, 1), "Low", "qqaaaa1"),        # own tier wins
        _profile_row("6281400000002", D(2026, 3, 1), None, "qqaaaa1"),         # lookup tier
        _profile_row("6281400000003", D(2026, 3, 1), None, "zzzzzz1"),         # neither
        _profile_row("6281400000004", D(2026, 3, 1), None, "qqbbbb1"),         # conflicting cell
        _profile_row("6281400000001", D(2026, 4, 1), "Low", "qqaaaa1", "Q"),   # newer month
    ], PROFILE)
    ses = spark.createDataFrame([("6281400000001", D(2026, 3, 1), "SES A"), ("6281400000001", D(2026, 4, 1), "SES B"),
                                 ("6281400000002", D(2026, 3, 1), "SES C"), ("6281400000003", D(2026, 3, 1), "SES C"),
                                 ("6281400000004", D(2026, 3, 1), "SES C")], "msisdn string, partition_month date, cat string")
    lookup = spark.createDataFrame([("qqaaaa", "Upper Med"), ("qqbbbb", "Low"), ("qqbbbb", "Upper High")],
                                   "geohash_6 string, neighborhood_tier string")
    pop = {r["msisdn"]: r for r in universe.enriched_population(regs, profile, ses, lookup).collect()}
    assert pop["6281400000001"]["neighborhood_tier"] == "Low" and pop["6281400000001"]["province"] == "Q"
    assert pop["6281400000001"]["ses_category"] == "SES B"
    assert pop["6281400000002"]["neighborhood_tier"] == "Upper Med"
    assert pop["6281400000003"]["neighborhood_tier"] is None
    assert pop["6281400000004"]["neighborhood_tier"] is None
    latest = universe.build_universe(regs, profile, ses, lookup)
    assert latest.where("msisdn = '6281400000001'").count() == 1
    every = universe.build_universe_all_months(regs, profile, ses, lookup)
    assert every.where("msisdn = '6281400000001'").count() == 4
    assert sorted(r["neighborhood_tier_grouped"] for r in latest.collect()) == ["Low", "Med"]
    assert set(presets.UNIVERSE_COLUMNS) == set(latest.columns)


def test_unique_key_check(spark):
    from strataforge.operators.qc import unique_key_check

    ok = spark.createDataFrame([("a",), ("b",)], "k string")
    dup = spark.createDataFrame([("a",), ("a",)], "k string")
    null = spark.createDataFrame([("a",), (None,)], "k string")
    assert [unique_key_check(d, "k").first()["passed"] for d in (ok, dup, null)] == [True, False, False]
