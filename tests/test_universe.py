import pytest

from strataforge import presets
from strataforge.plans import identities, universe
from strataforge.plans.tables import Tables
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def tables(spark, sf_dir):
    return Tables(spark, sf_dir)


def test_build_identities(tables, duck):
    df = identities.build_identities(tables.registries())
    assert_same_rows(df, duck, identities.BUILD_IDENTITIES_SQL, ["msisdn", "nik", "brand"])


def test_identity_conflicts(tables, duck):
    df = identities.identity_conflicts(tables.registries())
    assert_same_rows(df, duck, identities.IDENTITY_CONFLICTS_SQL)


def test_registry_daily_counts(tables, duck):
    df = identities.registry_daily_counts(tables.registries())
    assert_same_rows(df, duck, identities.REGISTRY_DAILY_COUNTS_SQL)


def test_build_universe(tables, duck):
    df = universe.build_universe(tables.registries(), tables["profile"], tables["ses"], tables["tier_lookup"])
    assert_same_rows(df, duck, universe.BUILD_UNIVERSE_SQL, list(presets.UNIVERSE_COLUMNS))
    assert df.count() == df.select("msisdn").distinct().count()


def test_build_universe_at_month(tables, duck):
    df = universe.build_universe(
        tables.registries(), tables["profile"], tables["ses"], tables["tier_lookup"], month="2026-04-01"
    )
    assert_same_rows(df, duck, universe.BUILD_UNIVERSE_AT_MONTH_SQL, list(presets.UNIVERSE_COLUMNS))


def test_build_universe_all_months(tables, duck):
    df = universe.build_universe_all_months(tables.registries(), tables["profile"], tables["ses"], tables["tier_lookup"])
    assert_same_rows(df, duck, universe.BUILD_UNIVERSE_ALL_MONTHS_SQL, list(presets.UNIVERSE_COLUMNS))


def test_enriched_population(tables, duck):
    df = universe.enriched_population(tables.registries(), tables["profile"], tables["ses"], tables["tier_lookup"])
    assert_same_rows(df, duck, universe.ENRICHED_POPULATION_SQL, list(presets.UNIVERSE_COLUMNS))


def test_check_tier_lookup_unique(tables, duck):
    df = universe.check_tier_lookup_unique(tables["tier_lookup"])
    assert_same_rows(df, duck, universe.CHECK_TIER_LOOKUP_UNIQUE_SQL)


def test_tier_fallback_coverage(tables, duck):
    df = universe.tier_fallback_coverage(tables.registries(), tables["profile"], tables["tier_lookup"])
    assert_same_rows(df, duck, universe.TIER_FALLBACK_COVERAGE_SQL)
