"""Predict first-attempt publish failures with logistic regression."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.functions.times import get_period_index, utc_hour
from weirflow.operators.logistic import fit_probability
from weirflow.operators.lookup import lookup
from weirflow.plans.cdc.delivery import has_failed
from weirflow.plans.cdc.frames import EVENT_KEY, payload_bytes
from weirflow.workspace import materialize

OFFICE_HOURS = (9, 16)
REG_PARAM = 0.0005


def score_first_attempts(
    events: DataFrame, attempts: DataFrame, train_cutoff: datetime
) -> DataFrame:
    """Train on attempted events that arrived before ``train_cutoff`` and predict failure probability for the rest.

    The features are payload size, the slot's event count in the same second, and whether the event
    arrived during office hours. The probability is null if the training attempts all failed or all succeeded.
    """
    event_sizes = events.select(
        *EVENT_KEY, "arrival_ts", payload_bytes().alias("payload_bytes")
    )
    arrivals = materialize(event_sizes, "arrivals").withColumn(
        "second", get_period_index("arrival_ts", 1)
    )
    burst_counts = arrivals.groupBy("slot", "second").agg(F.count("*").alias("burst"))
    labels = (
        attempts.filter(F.col("attempt") == 1)
        .groupBy(*EVENT_KEY)
        .agg(F.max(has_failed()).alias("first_try_failed"))
    )
    features = {
        "log_size": F.log1p("payload_bytes"),
        "log_burst": F.log("burst"),
        "in_office_hours": utc_hour("arrival_ts").between(*OFFICE_HOURS).cast("double"),
    }
    examples = (
        lookup(arrivals, burst_counts, ["slot", "second"])
        .join(labels, EVENT_KEY)
        .withColumns(features)
    )
    is_train = F.col("arrival_ts") < train_cutoff
    prediction = fit_probability(
        examples.filter(is_train), list(features), "first_try_failed", REG_PARAM
    )
    probability = F.lit(None).cast("double") if prediction is None else prediction
    return examples.filter(~is_train).select(
        *EVENT_KEY, "first_try_failed", probability.alias("failure_probability")
    )
