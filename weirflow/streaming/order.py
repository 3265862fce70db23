"""Input order validation, so that order-sensitive jobs fail fast on out-of-order rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class OutOfOrderError(ValueError):
    """Raised when a micro-batch contains a row that precedes one already processed."""


def validate_order(
    batch_df: DataFrame, last_positions_df: DataFrame, key: str, position: str
) -> None:
    """Raise ``OutOfOrderError`` unless each ``position`` exceeds its key's high-water mark, ``last_<position>``."""
    min_positions_df = batch_df.groupBy(key).agg(F.min(position).alias(position))
    violation = (
        min_positions_df.join(last_positions_df, key)
        .filter(F.col(position) <= F.col(f"last_{position}"))
        .first()
    )
    if violation is not None:
        raise OutOfOrderError(
            f"The {key} {violation[key]!r} has {position} {violation[position]} after {violation[f'last_{position}']}."
        )
