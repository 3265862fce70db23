"""Track acknowledgements and compute the LSN that each slot can safely confirm.

Events are acknowledged out of order. The *frontier* of a slot is the highest ``lsn`` in its contiguous
prefix of acknowledged events; confirming a higher LSN would let the database discard undelivered
changes. An *id ack* identifies its event by ``seq``; an *LSN ack* identifies only a log position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirflow.functions.times import utc_date
from weirflow.operators.lookup import lookup
from weirflow.operators.running import (
    max_before,
    running_count,
    running_max,
    running_sum,
    with_running_aggregates,
)
from weirflow.plans.cdc.frames import EVENT_KEY
from weirflow.plans.cdc.routing import MAX_INFLIGHT_BYTES
from weirflow.workspace import materialize

MAX_INFLIGHT_MESSAGES = 10_000

_NEVER_US = 2**63 - 1


def filter_id_acks(acks: DataFrame) -> DataFrame:
    """Return the acks that identify an event by ``seq``."""
    return acks.filter(F.col("seq").isNotNull())


def first_ack_times(acks: DataFrame) -> DataFrame:
    """Return the earliest ack time of each acknowledged event as ``first_acked_at``."""
    return (
        filter_id_acks(acks)
        .groupBy(*EVENT_KEY)
        .agg(F.min("acked_at").alias("first_acked_at"))
    )


def assign_ack_ids(events: DataFrame) -> DataFrame:
    """Number each slot's events from 1, so that events sharing an ``lsn`` can be acknowledged individually."""
    return with_running_aggregates(
        events.select(*EVENT_KEY, "lsn"), ["slot"], ["seq"], {"ack_id": running_count()}
    )


def find_lsn_regressions(events: DataFrame, initial_lsn: int = 0) -> DataFrame:
    """Return the events whose ``lsn`` is below the ``highest_lsn`` previously seen in their slot."""
    with_max_lsn = with_running_aggregates(
        events.select(*EVENT_KEY, "lsn"),
        ["slot"],
        ["seq"],
        {"highest_lsn": max_before(F.col("lsn"))},
    )
    clamped = with_max_lsn.withColumn(
        "highest_lsn", F.greatest("highest_lsn", F.lit(initial_lsn))
    )
    return clamped.filter(F.col("lsn") < F.col("highest_lsn"))


def union_events_and_acks(events: DataFrame, acks: DataFrame) -> DataFrame:
    """Union events and id acks into one schema, where the ``events`` count is 1 for an event and 0 for an ack."""
    event_rows = events.select(
        *EVENT_KEY, "lsn", F.lit(1).alias("events"), F.lit(False).alias("is_acked")
    )
    ack_rows = filter_id_acks(acks).select(
        *EVENT_KEY, F.lit(0).alias("events"), F.lit(True).alias("is_acked")
    )
    return event_rows.unionByName(ack_rows, allowMissingColumns=True)


def merge_event_acks(events_and_acks: DataFrame) -> DataFrame:
    """Merge each event and its acks into one row. A row where ``events`` is 0 is an ack with no matching event."""
    return events_and_acks.groupBy(*EVENT_KEY).agg(
        *(F.max(name).alias(name) for name in ("lsn", "events", "is_acked"))
    )


def frontiers(events: DataFrame, acks: DataFrame, initial_lsn: int = 0) -> DataFrame:
    """Compute each slot's frontier. Acknowledged events after the first gap count as pending.

    This uses two aggregations, one to find the gap and one to summarise the events around it, and needs no sort.
    """
    ack_states = materialize(
        merge_event_acks(union_events_and_acks(events, acks)).filter(
            F.col("events") > 0
        ),
        "marks",
    )
    gaps = (
        ack_states.filter(~F.col("is_acked"))
        .groupBy("slot")
        .agg(F.min("seq").alias("first_unacked_seq"))
    )
    is_pending = F.col("seq") >= F.col("first_unacked_seq")
    confirmable_lsn = F.when(is_pending, None).otherwise(F.col("lsn"))
    return (
        lookup(ack_states, materialize(gaps, "gaps"), ["slot"])
        .groupBy("slot")
        .agg(
            F.count("*").alias("event_count"),
            F.greatest(F.max(confirmable_lsn), F.lit(initial_lsn)).alias(
                "frontier_lsn"
            ),
            F.count_if(is_pending).alias("pending_count"),
            F.min("first_unacked_seq").alias("first_unacked_seq"),
        )
    )


def frontier_history(
    events: DataFrame, acks: DataFrame, initial_lsn: int = 0
) -> DataFrame:
    """Return one row per ack that advanced its slot's frontier.

    An event becomes confirmable with the latest of the first acks for it and for all earlier events.
    This is computed as a running maximum, in which an unacknowledged event sorts after every ack.
    """
    first_acks = (
        filter_id_acks(acks)
        .groupBy(*EVENT_KEY)
        .agg(
            F.min("ack_seq").alias("ack_seq"),
            F.min_by("acked_at", "ack_seq").alias("acked_at"),
        )
    )
    events_with_acks = events.select(*EVENT_KEY, "lsn").join(
        first_acks, EVENT_KEY, "left"
    )
    ack_sort_key = F.struct(
        F.col("ack_seq").isNull().alias("never"), "ack_seq", "acked_at"
    )
    confirmations = with_running_aggregates(
        events_with_acks,
        ["slot"],
        ["seq"],
        {"release": running_max(ack_sort_key), "lsn_before": max_before(F.col("lsn"))},
    )
    frontier_updates = (
        confirmations.filter(~F.col("release.never"))
        .groupBy("slot", "release.ack_seq", "release.acked_at")
        .agg(
            F.min(F.greatest("lsn_before", F.lit(initial_lsn))).alias("previous_lsn"),
            F.max("lsn").alias("frontier_lsn"),
        )
    )
    return frontier_updates.filter(F.col("frontier_lsn") > F.col("previous_lsn"))


def reconcile_by_id(events: DataFrame, acks: DataFrame) -> DataFrame:
    """Classify each id ack as applied (the first for its event), duplicate, or unknown (no matching event)."""
    id_acks = filter_id_acks(acks).select("ack_seq", *EVENT_KEY)
    first_acks = id_acks.groupBy(*EVENT_KEY).agg(
        F.min("ack_seq").alias("first_ack_seq")
    )
    matched = first_acks.join(
        events.select(*EVENT_KEY, F.col("lsn").alias("event_lsn")), EVENT_KEY
    )
    status = (
        F.when(F.col("event_lsn").isNull(), "unknown")
        .when(F.col("ack_seq") == F.col("first_ack_seq"), "applied")
        .otherwise("duplicate")
    )
    return lookup(id_acks, matched, EVENT_KEY).select(
        "ack_seq", *EVENT_KEY, status.alias("ack_status"), "event_lsn"
    )


def reconcile_by_lsn(events: DataFrame, acks: DataFrame) -> DataFrame:
    """Match the k-th LSN ack at each log position to its k-th event. Unmatched acks are duplicate or unknown."""
    lsn_key = ["slot", "lsn"]
    lsn_acks = acks.filter(F.col("seq").isNull() & F.col("lsn").isNotNull())
    events_and_acks = events.select(
        *lsn_key, F.lit(0).alias("side"), F.col("seq").alias("id")
    ).unionByName(
        lsn_acks.select(*lsn_key, F.lit(1).alias("side"), F.col("ack_seq").alias("id"))
    )
    is_ack = F.col("side") == 1
    # Events sort before acks within an LSN, so every ack row has the total event count for that LSN.
    numbered = with_running_aggregates(
        events_and_acks,
        lsn_key,
        ["side", "id"],
        {"events": running_count(~is_ack), "acks": running_count(is_ack)},
    )
    numbered_events = numbered.filter(~is_ack).select(
        *lsn_key, F.col("events").alias("acks"), F.col("id").alias("event_seq")
    )
    joined = numbered.filter(is_ack).join(numbered_events, [*lsn_key, "acks"], "left")
    unmatched_status = F.when(F.col("events") > 0, "duplicate").otherwise("unknown")
    status = F.when(F.col("event_seq").isNotNull(), "applied").otherwise(
        unmatched_status
    )
    return joined.select(
        F.col("id").alias("ack_seq"), *lsn_key, status.alias("ack_status"), "event_seq"
    )


def compute_inflight_peaks(
    records: DataFrame,
    acks: DataFrame,
    max_messages: int = MAX_INFLIGHT_MESSAGES,
    max_bytes: int = MAX_INFLIGHT_BYTES,
) -> DataFrame:
    """Compute the peak unacknowledged records and bytes per slot and day, measured at each record's arrival."""
    records_with_acks = records.select(*EVENT_KEY, "arrival_ts", "record_size").join(
        first_ack_times(acks), EVENT_KEY, "left"
    )
    inflight_flag = F.when(F.col("first_acked_at") <= F.col("arrival_ts"), 0).otherwise(
        1
    )

    def build_delta(time_col: str, sign: int) -> Column:
        return F.struct(
            F.unix_micros(time_col).alias("at_us"),
            (inflight_flag * sign).alias("messages"),
            F.lit(sign > 0).alias("is_arrival"),
        )

    deltas = F.array(build_delta("arrival_ts", 1), build_delta("first_acked_at", -1))
    net_deltas = (
        records_with_acks.select("slot", "record_size", F.inline(deltas))
        .filter(F.col("at_us").isNotNull())
        .groupBy("slot", "at_us")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum(F.col("messages") * F.col("record_size")).alias("bytes"),
            F.max("is_arrival").alias("is_arrival"),
        )
    )
    running_totals = {
        f"{name}_in_flight": running_sum(F.col(name)) for name in ("messages", "bytes")
    }
    peaks = (
        with_running_aggregates(net_deltas, ["slot"], ["at_us"], running_totals)
        .filter("is_arrival")
        .groupBy("slot", utc_date(F.timestamp_micros("at_us")).alias("arrival_date"))
        .agg(
            F.max("messages_in_flight").alias("peak_messages"),
            F.max("bytes_in_flight").alias("peak_bytes"),
        )
    )
    return peaks.withColumn(
        "over_limit",
        (F.col("peak_messages") > max_messages) | (F.col("peak_bytes") > max_bytes),
    )


def compute_keepalive_feedback(
    requests: DataFrame, events: DataFrame, acks: DataFrame
) -> DataFrame:
    """For each request from ``extract_reply_requests``, compute the frontier to report at that time and its lag.

    An event becomes confirmable once it and all earlier events have arrived and been acked.
    """
    events_with_acks = events.select(*EVENT_KEY, "lsn", "arrival_ts").join(
        first_ack_times(acks), EVENT_KEY, "left"
    )
    settled_us = F.when(
        F.col("first_acked_at").isNotNull(),
        F.unix_micros(F.greatest("first_acked_at", "arrival_ts")),
    )
    settled = events_with_acks.select(
        *EVENT_KEY, "lsn", F.coalesce(settled_us, F.lit(_NEVER_US)).alias("settled_us")
    )
    confirmations = with_running_aggregates(
        settled, ["slot"], ["seq"], {"at_us": running_max(F.col("settled_us"))}
    )
    frontier_updates = (
        confirmations.filter(F.col("at_us") < _NEVER_US)
        .groupBy("slot", "at_us")
        .agg(F.max("lsn").alias("lsn"))
    )
    request_rows = requests.withColumns(
        {"at_us": F.unix_micros("arrival_ts"), "is_request": F.lit(1)}
    )
    timeline = with_running_aggregates(
        request_rows.unionByName(frontier_updates, allowMissingColumns=True).fillna(
            0, ["is_request", "seq"]
        ),
        ["slot"],
        ["at_us", "is_request", "seq"],
        {"released_lsn": running_max(F.col("lsn"))},
    )
    flushed_lsn = F.greatest("released_lsn", F.lit(0))
    return timeline.filter(F.col("is_request") == 1).select(
        *EVENT_KEY,
        "arrival_ts",
        "head_lsn",
        flushed_lsn.alias("flushed_lsn"),
        F.try_subtract("head_lsn", flushed_lsn).alias("unflushed_bytes"),
    )
