"""Column expressions used by the operators: all built-in Spark functions,
so they stay inside whole-stage code generation."""

from strataforge.functions.columns import (
    age_bin,
    brand_from_prefix,
    first_element,
    first_element_except,
    fold_categories,
    has_any_prefix,
    is_valid_msisdn,
    is_valid_nik,
    matches_all,
)
from strataforge.functions.hashing import rank_hash, rank_unit, salted_sha256, sha256_hex
from strataforge.functions.arith import ceil_div, int_div, pct_half_up

__all__ = [
    "age_bin",
    "brand_from_prefix",
    "ceil_div",
    "first_element",
    "first_element_except",
    "fold_categories",
    "has_any_prefix",
    "int_div",
    "is_valid_msisdn",
    "is_valid_nik",
    "matches_all",
    "pct_half_up",
    "rank_hash",
    "rank_unit",
    "salted_sha256",
    "sha256_hex",
]
