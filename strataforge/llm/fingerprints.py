"""Threshold-scaled document fingerprints, made of column expressions only.

A fingerprint keeps every shingle hash below a fixed fraction of the hash
range, so its size follows the text's. Fingerprints can be merged, and they
estimate how much two very unequal documents share. Texts with few hashes
below the limit also keep their smallest ones, which makes short texts exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: One of so many hashes is kept.
SCALE = 8
LIMIT = (1 << 63) // SCALE
#: The fewest hashes kept of a text that has as many.
FEWEST = 16


def _hashed(words: Column) -> Column:
    def run(first: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(*(F.get(words, first + i) for i in range(SHINGLE_WORDS))), 1)

    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0)))
    return F.when(F.size(words) > 0, F.transform(starts, run)).otherwise(F.array().cast("array<long>"))


def with_fingerprint(docs: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add the fingerprint of a text as a sorted array of hashes. A column of
    that name is replaced.

    Shingles are runs of five words between white space; a text of fewer words
    is one run, and a null or blank one has none.
    """
    words, hashes, low = f"_{name}_words", f"_{name}_hashes", f"_{name}_low"
    text = F.trim(F.regexp_replace(F.coalesce(text_col, F.lit("")), r"[ \t-\r]+", " "))
    return (
        docs.withColumn(words, F.filter(F.split(text, " "), lambda word: word != ""))
        .withColumn(hashes, _hashed(F.col(words)))
        .withColumn(low, F.array_distinct(F.filter(hashes, lambda h: h < LIMIT)))
        .withColumn(name, _kept(F.col(low), F.col(hashes)))
        .drop(words, hashes, low)
    )


def _kept(low: Column, hashes: Column) -> Column:
    few = F.slice(F.sort_array(F.array_distinct(hashes)), 1, FEWEST)
    return F.when(F.size(low) >= FEWEST, F.sort_array(low)).otherwise(few)


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of two documents together."""
    both = F.array_union(a, b)
    return _kept(F.filter(both, lambda h: h < LIMIT), both)


def _comparable(a: Column, b: Column) -> tuple[Column, Column]:
    """Both fingerprints up to the hash below which neither left one out."""

    def complete(x: Column) -> Column:
        return F.when(F.size(x) < FEWEST, F.lit((1 << 63) - 1)).otherwise(F.greatest(F.get(x, F.size(x) - 1), F.lit(LIMIT)))

    limit = F.least(complete(a), complete(b))
    return F.filter(a, lambda h: h <= limit), F.filter(b, lambda h: h <= limit)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the shingle sets, 0 to 1. Two texts
    without words are equal."""
    a, b = _comparable(a, b)
    common = F.size(F.array_intersect(a, b))
    total = F.size(a) + F.size(b) - common
    return F.when(total == 0, 1.0).otherwise(common / total)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 for
    a text without words."""
    a, b = _comparable(a, b)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as text: 16 hexadecimal digits a hash."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_next(rows: DataFrame, order_col: str, tie_col: str, groups: int) -> tuple[DataFrame, Window]:
    """Prepare rows for reading the next row's columns without a global sort.

    Rows are cut into about `groups` ranges of `order_col`. The first row of a
    range also stands, marked `_guest`, at the end of the one before, and the
    very first row at the end of the last range. `F.lead` over the returned
    window then gives every real row its successor. Rows without an order come
    first; ties follow the hash of `tie_col`.
    """
    rows = rows.withColumns({"_order": F.coalesce(order_col, F.lit(-(1 << 63))), "_tie": F.xxhash64(tie_col)})
    shares = [i / groups for i in range(1, groups)] or [0.5]
    low, cuts = rows.agg(F.min("_order"), F.percentile_approx("_order", shares, 20 * groups)).first()
    bounds = sorted({low, *cuts}) if low is not None else [0]
    array = F.array(*(F.lit(b).cast("long") for b in bounds))
    group = F.size(F.filter(array, lambda b: b <= F.col("_order"))) - 1
    guest = F.pmod(group + len(bounds) - 1, F.lit(len(bounds)))
    places = F.when(F.get(array, group) == F.col("_order"), F.array(
        F.struct(group.alias("g"), F.lit(0).alias("guest")), F.struct(guest.alias("g"), F.lit(1).alias("guest"))
    )).otherwise(F.array(F.struct(group.alias("g"), F.lit(0).alias("guest"))))
    rows = rows.withColumn("_place", F.explode(places)).withColumns({"_group": F.col("_place.g"), "_guest": F.col("_place.guest")})
    return rows.drop("_place"), Window.partitionBy("_group").orderBy("_guest", "_order", "_tie")
