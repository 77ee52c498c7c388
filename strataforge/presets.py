"""Constants of the subscriber-sampling deployment.

Operators are generic over column names; this module holds the values that
the telecom use case fixes: brand number prefixes, tier labels, age bins and
the default parameters of the sampler.
"""

from __future__ import annotations

import datetime as _dt

# Separator used when several values are joined into one key or hash input.
SEP = "||"

# Number prefixes owned by each brand (country code 62 included).
BRAND_PREFIXES: dict[str, tuple[str, ...]] = {
    "brand_a": ("62814", "62815", "62816", "62855", "62856", "62857", "62858"),
    "brand_b": ("62895", "62896", "62897", "62898", "62899"),
}

# Which registry table carries which brand.
REGISTRY_BRANDS: dict[str, str] = {"registry_a": "brand_a", "registry_b": "brand_b"}

# The five raw neighbourhood tiers and the three groups they fold into.
TIER_GROUPS: dict[str, str] = {
    "Upper High": "High",
    "Lower High": "High",
    "Upper Med": "Med",
    "Lower Med": "Med",
    "Low": "Low",
}

# Age bins as half-open intervals [low, high); None means unbounded.
AGE_BINS: tuple[tuple[str, int | None, int | None], ...] = (
    ("<18", None, 18),
    ("18-24", 18, 25),
    ("25-34", 25, 35),
    ("35-44", 35, 45),
    ("45-54", 45, 55),
    ("55+", 55, None),
)

# Socio-economic segments, highest first.
SES_VALUES: tuple[str, ...] = ("SES A", "SES B", "SES C", "SES D", "SES E")

# Persona value that does not count as a persona of its own.
PERSONA_OTHERS = "Others"

# Stratum dimensions of the sampler, in key order (brand first).
STRATA_DIMS: tuple[str, ...] = (
    "province",
    "user_persona",
    "age_bin",
    "neighborhood_tier_grouped",
    "ses_category",
)
GROUP_COL = "brand"
KEY_COL = "msisdn"

# Columns of a universe / sample row.
UNIVERSE_COLUMNS: tuple[str, ...] = (
    "msisdn",
    "nik",
    "brand",
    "kabupaten",
    "province",
    "user_persona",
    "age_bin",
    "neighborhood_tier",
    "neighborhood_tier_grouped",
    "ses_category",
)

# Columns of the pseudonymised handoff, in delivery order.
HANDOFF_COLUMNS: tuple[str, ...] = (
    "hash_msisdn",
    "nik",
    "kabupaten",
    "province",
    "user_persona",
    "age_bin",
    "neighborhood_tier",
    "neighborhood_tier_grouped",
    "ses_category",
)

# Dimensions of the distribution profile, in report order.
PROFILE_DIMS: tuple[str, ...] = (
    "province",
    "user_persona",
    "age_bin",
    "neighborhood_tier",
    "neighborhood_tier_grouped",
    "ses_category",
    "brand",
)
# How a NULL is shown per profile dimension (others stay NULL).
PROFILE_NULL_LABELS: dict[str, str] = {"ses_category": "(null)"}

# Dimensions compared between a sample and its population.
REPRESENTATIVENESS_DIMS: tuple[str, ...] = STRATA_DIMS

# The provider's income bands with their upper limits in rupiah.
INCOME_BANDS: tuple[tuple[str, int | None], ...] = (
    ("<60M", 60_000_000),
    ("60-250M", 250_000_000),
    ("250-500M", 500_000_000),
    ("500M-5B", 5_000_000_000),
    (">5B", None),
)

# Default parameters.
DEFAULT_SINCE = _dt.date(2026, 3, 1)
DEFAULT_TARGET_PER_BRAND = 25_000
DEFAULT_CAP = 50_000
DEFAULT_AS_OF = _dt.date(2026, 4, 30)
DEFAULT_MIN_TENURE_DAYS = 90
DEFAULT_FEATURE_START = _dt.date(2026, 1, 1)
DEFAULT_FEATURE_END = _dt.date(2026, 5, 1)
DEFAULT_TAX_YEAR = 2025
DEFAULT_LATENESS = "30 days"
DEFAULT_SEED = "strataforge-2026"
DEFAULT_SIMPLE_SAMPLE_N = 50_000
LOW_MATCH_PCT = 40.0
QC_MISSING_LIMIT_PCT = 5.0

# Salt values that are template placeholders, never real secrets.
SALT_PLACEHOLDERS: tuple[str, ...] = ("SALT_PLACEHOLDER", "CHANGE_ME", "YOUR_SALT", "SALT", "<SALT>")
