"""Derive each event's delivery status (delivered, dropped or pending) from the publish attempt log."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirflow.operators.lookup import broadcast_if_small
from weirflow.operators.quantiles import percentile_aggregates
from weirflow.operators.running import min_after, running_count, with_running_aggregates
from weirflow.plans.cdc import envelopes
from weirflow.plans.cdc.acks import first_ack_times
from weirflow.plans.cdc.frames import EVENT_KEY, LOG_ORDER, payload_digest
from weirflow.plans.cdc.retries import RetryPolicy, is_retriable_expr
from weirflow.plans.cdc.routing import KeyPolicy, with_routing
from weirflow.sources.tables import Table
from weirflow.workspace import materialize, working_scope

logger = logging.getLogger(__name__)

DEAD_LETTER_COLUMNS = [
    *EVENT_KEY,
    "lsn",
    "partition_key",
    "payload",
    "drop_reason",
    "final_attempt",
    "error_code",
    "error_message",
]


def has_failed() -> Column:
    """Return a predicate matching attempts whose request failed or whose record has an error code."""
    return F.col("call_failed") | (F.coalesce("error_code", F.lit("")) != "")


def _is_retriable() -> Column:
    return is_retriable_expr(F.col("error_code"), F.col("error_message"))


def classify_errors(attempts: DataFrame) -> DataFrame:
    """Return the distinct failed attempts with a ``retriable`` flag."""
    failures = attempts.filter(has_failed())
    classified = failures.select(
        *EVENT_KEY,
        "attempt",
        "call_failed",
        "error_code",
        _is_retriable().alias("retriable"),
    )
    return classified.distinct()


def audit_backoff(attempts: DataFrame, retry: RetryPolicy = RetryPolicy()) -> DataFrame:
    """Compare the expected and actual backoff for each failure that required a retry."""
    join_keys = [*EVENT_KEY, "attempt"]
    attempt = F.col("attempt")
    should_retry = (
        attempt.between(1, retry.max_attempts - 1) & has_failed() & _is_retriable()
    )
    failures = (
        attempts.filter(should_retry)
        .groupBy(*join_keys)
        .agg(F.min("attempted_at").alias("failed_at"))
    )
    retries = (
        attempts.filter(attempt.between(2, retry.max_attempts))
        .groupBy(*EVENT_KEY, (attempt - 1).alias("attempt"))
        .agg(F.min("attempted_at").alias("retried_at"))
    )
    min_delay, max_delay = retry.wait_bounds_us(attempt)
    delay = F.unix_micros("retried_at") - F.unix_micros("failed_at")
    timing = (
        F.when(delay.isNull(), "missing")
        .when(delay < min_delay, "early")
        .when(delay > max_delay, "slow")
    )
    return failures.join(retries, join_keys, "left").select(
        *join_keys,
        min_delay.alias("min_delay_us"),
        max_delay.alias("max_delay_us"),
        delay.alias("waited_us"),
        timing.otherwise("on_time").alias("timing"),
    )


def _filter_final_attempts(attempts: DataFrame, retry: RetryPolicy) -> DataFrame:
    flagged = attempts.withColumns(
        {"failed": has_failed(), "retriable": _is_retriable()}
    )
    terminal_attempts = flagged.filter(
        ~F.col("failed")
        | (F.col("attempt") >= retry.max_attempts)
        | ~F.col("retriable")
    )
    return terminal_attempts.withColumnsRenamed(
        {"attempt": "final_attempt", "attempted_at": "settled_at"}
    )


def _with_outcome(terminal_attempts: DataFrame) -> DataFrame:
    failed = F.col("failed")
    cause = F.when(F.col("retriable"), "retry_exhausted").otherwise("non_retriable")
    scope = F.when(F.col("call_failed"), "_exception").otherwise("_record_error")
    outcome = F.when(failed, "dropped").otherwise("delivered")
    return terminal_attempts.withColumns(
        {"outcome": outcome, "drop_reason": F.when(failed, F.concat(cause, scope))}
    )


def final_attempts(
    attempts: DataFrame, retry: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Return the terminal attempts (those that require no retry) with their ``outcome`` and ``drop_reason``."""
    return _with_outcome(_filter_final_attempts(attempts, retry))


def get_event_outcomes(
    attempts: DataFrame, retry: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Return the first of the ``final_attempts`` for each delivered or dropped event, ignoring later attempts.

    Columns are aggregated separately so that queries that skip the error strings can use hash aggregation.
    """
    detail_cols = (
        "settled_at",
        "failed",
        "retriable",
        "call_failed",
        "error_code",
        "error_message",
    )
    first_terminal_attempts = (
        _filter_final_attempts(attempts, retry)
        .groupBy(*EVENT_KEY)
        .agg(
            *(
                F.min_by(name, "final_attempt").alias(name)
                for name in ("final_attempt", *detail_cols)
            )
        )
    )
    return _with_outcome(first_terminal_attempts)


def get_delivery_times(
    attempts: DataFrame, retry: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Return the ``settled_at`` timestamp of each delivered event."""
    return (
        get_event_outcomes(attempts, retry)
        .filter(~F.col("failed"))
        .select(*EVENT_KEY, "settled_at")
    )


def with_outcomes(
    events: DataFrame, attempts: DataFrame, retry: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Left join events to ``get_event_outcomes``, marking those without a terminal attempt as pending."""
    return events.join(get_event_outcomes(attempts, retry), EVENT_KEY, "left").fillna(
        {"outcome": "pending"}
    )


def _with_record_details(
    subset: DataFrame, events: DataFrame, key_policy: KeyPolicy
) -> DataFrame:
    """Add ``lsn``, ``payload`` and routing columns. A small ``subset`` is broadcast to avoid shuffling payloads."""
    materialized_subset = broadcast_if_small(materialize(subset, "wanted-events"))
    return with_routing(
        events.select(*EVENT_KEY, "lsn", "payload").join(
            materialized_subset, EVENT_KEY
        ),
        key_policy,
    )


def dead_letters(
    events: DataFrame, attempts: DataFrame, key_policy: KeyPolicy = KeyPolicy()
) -> DataFrame:
    """Return each dropped event with its payload and terminal failure."""
    dropped = get_event_outcomes(attempts).filter(F.col("outcome") == "dropped")
    return _with_record_details(dropped, events, key_policy).select(
        *DEAD_LETTER_COLUMNS
    )


@working_scope()
def store_dead_letters(dead_letters: DataFrame, target: Table) -> None:
    """Append the dead letters not already in ``target`` and log their count per drop reason."""
    existing = target.with_schema(dead_letters.schema).read_or_empty()
    new_records = materialize(
        dead_letters.join(existing, EVENT_KEY, "left_anti"), "dead-letters"
    )
    target.append(new_records)
    for reason, count in new_records.groupBy("drop_reason").count().collect():
        logger.warning("Dropped %d records: %s", count, reason)


def build_redrive_queue(
    events: DataFrame, attempts: DataFrame, key_policy: KeyPolicy = KeyPolicy()
) -> DataFrame:
    """Return records that exhausted their retries and have no delivered duplicate, numbered in log order."""
    outcomes = with_outcomes(
        events.select(*EVENT_KEY, "lsn", payload_digest()), attempts
    )
    records = outcomes.groupBy("slot", "lsn", "payload_sha256").agg(
        F.min(
            F.when(F.col("drop_reason").startswith("retry_exhausted"), F.col("seq"))
        ).alias("seq"),
        F.bool_or(F.col("outcome") == "delivered").alias("was_delivered"),
    )
    undelivered = records.filter(F.col("seq").isNotNull() & ~F.col("was_delivered"))
    queue = with_running_aggregates(
        undelivered, ["slot"], LOG_ORDER, {"resend_no": running_count()}
    ).drop("lsn")
    enriched = _with_record_details(queue, events, key_policy)
    return enriched.select(
        *EVENT_KEY, "lsn", "partition_key", "payload_sha256", "resend_no", "payload"
    )


def find_ack_violations(
    events: DataFrame, attempts: DataFrame, acks: DataFrame
) -> DataFrame:
    """Find events that were acknowledged but not delivered, or have a terminal outcome but no acknowledgement."""
    audited = with_outcomes(events.select(*EVENT_KEY, "lsn"), attempts).join(
        first_ack_times(acks), EVENT_KEY, "left"
    )
    is_acked = F.col("first_acked_at").isNotNull()
    outcome = F.col("outcome")
    finding = (
        F.when(is_acked & (outcome == "dropped"), "acked_dropped")
        .when(is_acked & (outcome == "pending"), "acked_pending")
        .when(~is_acked & (outcome != "pending"), "unacked_settled")
    )
    findings = audited.select(
        *EVENT_KEY, "lsn", outcome, finding.alias("finding"), "first_acked_at"
    )
    return findings.filter(F.col("finding").isNotNull())


def find_order_inversions(records: DataFrame, attempts: DataFrame) -> DataFrame:
    """Find records delivered out of order, after a later record with the same slot and partition key."""
    delivered = records.select(*EVENT_KEY, "partition_key").join(
        get_delivery_times(attempts), EVENT_KEY
    )
    aggregates = {"overtaken_at": min_after(F.col("settled_at"))}
    compared = with_running_aggregates(
        delivered, ["slot", "partition_key"], ["seq"], aggregates
    )
    return compared.filter(F.col("overtaken_at") < F.col("settled_at"))


def latency_quantiles(events: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compute per-slot percentiles of the latency from database commit to delivery."""
    delivered = envelopes.extract_commit_times(events).join(
        get_delivery_times(attempts), EVENT_KEY
    )
    latencies = delivered.withColumn(
        "latency_us", F.unix_micros("settled_at") - F.unix_micros("committed_at")
    )
    return latencies.groupBy("slot").agg(
        F.count("*").alias("change_count"), *percentile_aggregates("latency_us", "us")
    )
