"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast on purpose.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Marks `df` for broadcast only after checking its row count.

    Use it for small derived tables (quotas, lookups, one-row totals). Beyond
    the limit the frame is returned unmarked and Spark shuffles both sides;
    adaptive execution may still broadcast it if its runtime size is small.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on `cols` where NULL keys match, keeping one copy of each key."""
    if not cols:
        raise ValueError("join_null_safe needs at least one key column")
    renamed = right
    for c in cols:
        renamed = renamed.withColumnRenamed(c, f"__r_{c}")
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"__r_{c}"))
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    if how in ("full", "outer", "full_outer", "fullouter"):
        for c in cols:
            joined = joined.withColumn(c, F.coalesce(F.col(c), F.col(f"__r_{c}")))
    elif how in ("right", "right_outer", "rightouter"):
        for c in cols:
            joined = joined.withColumn(c, F.col(f"__r_{c}"))
    return joined.drop(*[f"__r_{c}" for c in cols])
