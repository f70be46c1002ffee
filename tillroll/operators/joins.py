"""Join helpers that broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A calendar, a product list or any dimension up to this many rows is shipped
# to every task; larger ones are left to the planner (sort-merge, or a runtime
# broadcast decided by adaptive execution from the measured size).
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``limit`` rows, counted first.

    The count reads at most ``limit + 1`` rows, so checking a large table is cheap.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def key_presence(parent: DataFrame, key: str, flag: str) -> DataFrame:
    """Distinct non-null ``key`` values of ``parent`` with a true ``flag`` column.

    Left-joining a child on it keeps the child's row count and marks the rows
    whose key has a parent (the flag is null otherwise).
    """
    return parent.where(F.col(key).isNotNull()).select(key).distinct().withColumn(flag, F.lit(True))
