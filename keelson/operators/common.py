"""Small shared helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a side table may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only after checking it holds at most ``max_rows``.

    Beyond the bound the frame is returned unhinted and the planner falls
    back to a shuffled join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def scalar(df: DataFrame, expr) -> object:
    """Evaluate one aggregate expression over ``df`` and return the value."""
    return df.agg(expr.alias("v")).first()["v"]
