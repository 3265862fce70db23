"""Data quality rules, with failure metrics collected in the same pass that writes the data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

ROWS_CHECKED = "rows_checked"


@dataclass(frozen=True)
class Expectation:
    """A SQL ``predicate`` that rows should satisfy. False or null results keep (warn) or remove (drop) the row."""

    name: str
    predicate: str
    action: str = "warn"

    def __post_init__(self) -> None:
        if self.action not in ("warn", "drop"):
            raise ValueError(
                f"The action of {self.name!r} must be 'warn' or 'drop', not {self.action!r}."
            )

    @property
    def holds(self) -> Column:
        """A non-null boolean column that is true for rows that pass the rule. A null result counts as a failure."""
        return F.coalesce(F.expr(self.predicate), F.lit(False))


def passes_drop_rules(rules: Sequence[Expectation]) -> Column:
    """Return a boolean column that is true for rows that pass every drop rule."""
    condition = F.lit(True)
    for rule in rules:
        if rule.action == "drop":
            condition &= rule.holds
    return condition


def apply_expectations(
    df: DataFrame,
    rules: Sequence[Expectation],
    observation: Observation | str | None = None,
) -> DataFrame:
    """Record each rule's failure count in ``observation``, then filter out rows that fail a drop rule.

    For a stream, pass a name: the metrics then appear under that name in the query's progress reports.
    """
    if observation is not None:
        failure_counts = [F.count_if(~rule.holds).alias(rule.name) for rule in rules]
        df = df.observe(observation, F.count("*").alias(ROWS_CHECKED), *failure_counts)
    return df.filter(passes_drop_rules(rules))
