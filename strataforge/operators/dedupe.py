"""One row per key, chosen by an explicit total order.

Implemented as a grouped min/max over a struct whose leading fields are the
sort keys. That is a partial aggregation: rows combine map-side before the
shuffle, so a key holding a third of all rows does not land whole in one task
(a `row_number` window would sort every row of the key in one task).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def descending(df: DataFrame, col: str) -> Column:
    """A value whose ascending order is `col` descending (NULLs last)."""
    dtype = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dtype, T.DateType):
        v = -F.unix_date(c)
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        v = -F.unix_micros(c.cast("timestamp")) if isinstance(dtype, T.TimestampNTZType) else -F.unix_micros(c)
    elif isinstance(dtype, T.NumericType):
        v = -c
    else:
        raise TypeError(f"cannot order {col} ({dtype.simpleString()}) descending")
    return v


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    payload: Sequence[str],
) -> DataFrame:
    """For each key, the row that is smallest in `order` (ascending, NULLs
    first), then smallest in the payload columns in their order.

    Returns the key columns followed by the payload columns.
    """
    fields = [o.alias(f"__o{i}") for i, o in enumerate(order)]
    fields += [F.col(c).alias(c) for c in payload]
    best = F.min(F.struct(*fields)).alias("__best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in payload])


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    newest_by: Sequence[str],
    payload: Sequence[str],
) -> DataFrame:
    """Row with the newest `newest_by` values per key; remaining ties go to
    the smallest payload in column order, NULLs first."""
    order = [descending(df, c) for c in newest_by]
    return pick_per_key(df, keys, order, payload)
