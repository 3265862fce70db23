"""Approximate percentiles for metrics such as latency, using mergeable sketches to avoid sorting groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PERCENTILES = (50, 95, 99)
_ACCURACY = 10_000


def percentile_aggregates(value_col: str, unit: str) -> list[Column]:
    """Return the aggregates ``p50_<unit>``, ``p95_<unit>``, ``p99_<unit>`` and ``max_<unit>``.

    Each percentile is an observed value with a rank error of at most 1/10,000 of the group size.
    """
    estimates = F.percentile_approx(
        value_col, [percentile / 100 for percentile in _PERCENTILES], _ACCURACY
    )
    percentiles = [
        estimates[index].alias(f"p{percentile}_{unit}")
        for index, percentile in enumerate(_PERCENTILES)
    ]
    return [*percentiles, F.max(value_col).alias(f"max_{unit}")]
