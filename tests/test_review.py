"""Reviews of drawn samples on small hand-made tables."""

import datetime as dt

from strataforge.plans import identities

# Made-up subscribers: number, national ID, brand, province, persona, age bin, tier group, segment.
COLUMNS = "msisdn string, nik string, brand string, province string, user_persona string, age_bin string, neighborhood_tier_grouped string, ses_category string"


def _people(spark, n, province=lambda i: "P"):
    rows = [(f"62814{i:04d}", f"{10**15 + i}", "brand_a", province(i), "Reader", "25-34", "Med", "SES B") for i in range(n)]
    return spark.createDataFrame(rows, COLUMNS)


def _half(i):
    return "P" if i % 2 else "Q"


def test_exclusions_by_rule(spark):
    new, old, valid = dt.date(2026, 3, 2), dt.date(2026, 2, 1), "1234561502040001"
    rows = [(new, "628140001", valid), (new, "628140001", valid), (old, "628140002", None), (new, "628950003", valid), (new, "628140004", None), (new, "628140005", "12")]
    got = identities.exclusions_by_rule({"registry_a": spark.createDataFrame(rows, "dt_id date, msisdn string, nik string")}).orderBy("step").collect()
    assert [tuple(r)[1:] for r in got] == [
        (1, "date", 1, 1, 5), (2, "prefix", 1, 1, 4), (3, "nik_present", 1, 2, 3), (4, "nik_shape", 1, 1, 2)]
