"""Hash expressions for repeatable ranking and pseudonymisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strataforge.presets import SEP

# Hex digits of the rank hash turned into an integer for threshold tests.
# 15 hex digits = 60 bits, which fits a signed 64-bit long.
RANK_UNIT_HEX_DIGITS = 15
RANK_UNIT_SPACE = 1 << (4 * RANK_UNIT_HEX_DIGITS)


def sha256_hex(c: Column) -> Column:
    """Lowercase hex SHA-256 of the UTF-8 text; NULL gives NULL."""
    return F.sha2(c.cast("string"), 256)


def salted_sha256(key: str | Column, salt: Column, sep: str = SEP) -> Column:
    """Lowercase hex SHA-256 of `key || sep || salt`; NULL key gives NULL.

    The salt is a column, since a literal would show up in plans and logs.
    """
    key = F.col(key) if isinstance(key, str) else key
    return F.sha2(F.concat(key.cast("string"), F.lit(sep), salt), 256)


def rank_hash(key: str | Column, seed: str, sep: str = SEP) -> Column:
    """Seeded random order: hex SHA-256 of `seed || sep || key`.

    Unlike `rand(seed)` it does not depend on partitioning. It reveals the key
    to anyone who knows the seed, so it is never written out.
    """
    key = F.col(key) if isinstance(key, str) else key
    return F.sha2(F.concat(F.lit(seed + sep), key.cast("string")), 256)


def rank_unit(hash_hex: Column) -> Column:
    """The first 60 bits of a hex hash as a non-negative long.

    `rank_unit(h) < t` selects a prefix of the order by `h`, because hex text
    and its numeric value sort alike.
    """
    return F.conv(F.substring(hash_hex, 1, RANK_UNIT_HEX_DIGITS), 16, 10).cast("long")
