"""Approximate aggregates that keep one pass over the data and bounded memory per task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Estimates are off by at most rows / HEAVY_HITTER_COUNTERS, i.e. 0.05% of the rows.
HEAVY_HITTER_COUNTERS = 2000


def heavy_hitters(df: DataFrame, term: str, k: int = 20, capacity: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Approximate ``k`` most frequent values of the string column ``term`` with estimated counts.

    Every estimate is within ``rows / capacity`` of the true count, and any value more frequent
    than twice that above the k-th count is reported.
    """
    # The sketch is off by at most 3.5 / (items tracked / 0.75) of the rows.
    top = F.expr(f"approx_top_k(`{term}`, {int(k)}, {3 * int(capacity)})")
    return df.agg(top.alias("top")).select(F.inline("top").alias(term, "count"))
