"""Exact integer arithmetic on columns (no floating-point rounding noise)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(a: Column, b: Column) -> Column:
    """Integer division (SQL `div`) of two integral columns."""
    return F.call_function("div", a.cast("long"), b.cast("long"))


def pct_half_up(n: Column, total: Column) -> Column:
    """100 * n / total rounded half up to 2 places, computed exactly as
    ((20000 * n + total) div (2 * total)) / 100. NULL when total is 0."""
    n = n.cast("long")
    total = total.cast("long")
    return F.when(total > 0, int_div(F.lit(20000) * n + total, F.lit(2) * total) / F.lit(100.0))


def ceil_div(a: Column, b: Column) -> Column:
    """ceil(a / b) in integer arithmetic for a >= 0; NULL unless b > 0."""
    a = a.cast("long")
    b = b.cast("long")
    return F.when(b > 0, int_div(a + b - F.lit(1), b))
