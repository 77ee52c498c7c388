"""Predicates and derivations on single columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from strataforge import presets

# National ID: 6 area digits, day 01-31 (41-71 for women), month 01-12,
# 2 year digits and 4 serial digits; ASCII digits only, nothing around it.
# `\z` is the absolute end, so a trailing newline fails.
NIK_PATTERN = r"^[0-9]{6}(0[1-9]|[12][0-9]|3[01]|4[1-9]|[56][0-9]|7[01])(0[1-9]|1[0-2])[0-9]{6}\z"

# Subscriber number in international form: 62, then 8 to 11 ASCII digits.
MSISDN_PATTERN = r"^62[0-9]{8,11}\z"

# Geohash alphabet: digits and lowercase letters without a, i, l, o.
GEOHASH_CHARS = "[0-9b-hjkmnp-z]"
GEOHASH_PATTERN = rf"^{GEOHASH_CHARS}{{6,}}\z"
GEOHASH6_PATTERN = rf"^{GEOHASH_CHARS}{{6}}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_nik(c: str | Column, pattern: str = NIK_PATTERN) -> Column:
    """True for a non-NULL ID of valid shape; NULL input gives False."""
    c = _col(c)
    return c.isNotNull() & c.rlike(pattern)


def is_valid_msisdn(c: str | Column, pattern: str = MSISDN_PATTERN) -> Column:
    c = _col(c)
    return c.isNotNull() & c.rlike(pattern)


def matches_all(c: str | Column, pattern: str) -> Column:
    return _col(c).rlike(pattern)


def has_any_prefix(c: str | Column, prefixes: Sequence[str]) -> Column:
    """True when the text form of the key starts with one of the prefixes.

    Written as ORed `startswith` so Parquet receives StringStartsWith filters.
    """
    text = _col(c).cast("string")
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | text.startswith(p)
    return cond


def brand_from_prefix(c: str | Column, prefixes_by_label: Mapping[str, Sequence[str]] | None = None) -> Column:
    """Label of the first prefix set the key starts with, else NULL."""
    prefixes_by_label = prefixes_by_label or presets.BRAND_PREFIXES
    expr = None
    for label, prefixes in prefixes_by_label.items():
        cond = has_any_prefix(c, prefixes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def first_element(c: str | Column) -> Column:
    """First array element by index; empty or NULL array gives NULL."""
    return F.try_element_at(_col(c), F.lit(1))


def first_element_except(c: str | Column, excluded: str = presets.PERSONA_OTHERS) -> Column:
    """First element that is neither NULL nor exactly `excluded`, else NULL."""
    kept = F.filter(_col(c), lambda x: x.isNotNull() & (x != F.lit(excluded)))
    return F.try_element_at(kept, F.lit(1))


def age_bin(c: str | Column, bins=presets.AGE_BINS) -> Column:
    """Label of the half-open bin holding the value; NULL stays NULL."""
    c = _col(c)
    expr = None
    for label, low, high in bins:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (c >= F.lit(low))
        if high is not None:
            cond = cond & (c < F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(expr)


def fold_categories(c: str | Column, mapping: Mapping[str, str] = presets.TIER_GROUPS) -> Column:
    """Maps listed values (case-exact) to their group; anything else is NULL."""
    c = _col(c)
    groups: dict[str, list[str]] = {}
    for value, group in mapping.items():
        groups.setdefault(group, []).append(value)
    expr = None
    for group, values in groups.items():
        cond = c.isin(values)
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return expr.otherwise(F.lit(None).cast("string"))
