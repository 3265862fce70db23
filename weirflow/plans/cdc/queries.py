"""Change data capture (CDC) queries over ``replication_frames`` and the publisher's logs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirflow.operators import packing
from weirflow.plans import CUTOFF
from weirflow.plans.cdc import (
    acks,
    delivery,
    envelopes,
    frames,
    history,
    replicas,
    routing,
    rows,
    trackers,
)
from weirflow.plans.cdc.failure_model import score_first_attempts
from weirflow.plans.cdc.folder_sink import FolderSink, assign_key_positions
from weirflow.plans.cdc.frames import EVENT_KEY
from weirflow.plans.cdc.publisher import publish
from weirflow.plans.cdc.typed_replicas import TypedReplicas
from weirflow.sources.inputs import get_input_table, load
from weirflow.sources.replay import Replay, release_slices
from weirflow.sources.tables import Table, repartition_small_scan
from weirflow.streaming.runner import StreamOptions, await_query
from weirflow.workspace import resolve_output_table, create_working_folder

CAPTURED_TABLES = ("public.orders", "billing.accounts")
STATIC_KEY = "all-changes"


def _load_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "replication_frames")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.events(_load_frames(spark, data_dir))


def _load_events_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.events(repartition_small_scan(_load_frames(spark, data_dir), "seq"))


def _read_event_stream(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions,
    input_name: str = "replication_frames",
) -> DataFrame:
    table = get_input_table(spark, data_dir, input_name)
    return frames.events(
        repartition_small_scan(
            table.stream(options.max_batch_bytes), "seq", table.read()
        )
    )


def _load_routed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return routing.with_routing(_load_events_for_parsing(spark, data_dir))


def _load_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "publish_attempts")


def _load_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "publish_acks")


def _slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "replication_slots")


def decode_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the captured frames into data rows, keepalives and errors."""
    return frames.decode(_load_frames(spark, data_dir))


def resume_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events each slot replays when it resumes from its last confirmed LSN."""
    resumed = frames.filter_from_resume_position(
        _events(spark, data_dir), _slots(spark, data_dir)
    )
    return resumed.select(
        *EVENT_KEY, "lsn", "resume_lsn", frames.payload_bytes().alias("payload_bytes")
    )


def slot_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount of retained and unconfirmed WAL for each slot."""
    return frames.slot_lag(_load_frames(spark, data_dir), _slots(spark, data_dir))


def dedup_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the change log by dropping events redelivered after a reconnect."""
    return frames.deduplicate_replays(_events(spark, data_dir))


def normalize_lsn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's LSNs as integers and as canonical text."""
    return envelopes.extract_log_positions(_load_events_for_parsing(spark, data_dir))


def parse_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each payload into envelope columns, which are null for malformed JSON."""
    return envelopes.parse(_load_events_for_parsing(spark, data_dir))


def validate_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all envelope format violations for each payload."""
    return envelopes.find_violations(_load_events_for_parsing(spark, data_dir))


def table_changes(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = CAPTURED_TABLES
) -> DataFrame:
    """Return the inserts, updates and deletes for the given source ``tables``."""
    changes = envelopes.extract_changes(
        _load_events_for_parsing(spark, data_dir), tables
    )
    return changes.select(*EVENT_KEY, "lsn", "table_name", "change_kind")


def row_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each envelope's row image into column names and values."""
    return rows.unfold(_load_events_for_parsing(spark, data_dir))


def source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns and types in each source table's changes to help detect schema drift."""
    return rows.profile_columns(_load_events_for_parsing(spark, data_dir))


def partition_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's partition key and record size."""
    return _load_routed_records(spark, data_dir).select(
        *EVENT_KEY, "partition_key", "key_source", "is_hashed", "record_size"
    )


def fallback_keys(
    spark: SparkSession, data_dir: str, static_value: str = STATIC_KEY
) -> DataFrame:
    """Return each event's partition key under the LSN, table and static fallbacks."""
    return routing.fallback_keys(
        _load_events_for_parsing(spark, data_dir), static_value
    )


def oversize_split(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the records partitioned by size route, storing keys and payloads only for those over a size limit."""
    routed = routing.with_size_route(_load_routed_records(spark, data_dir))
    oversize_columns = [
        F.when(F.col("route") != "regular", F.col(name)).alias(name)
        for name in ("partition_key", "payload")
    ]
    columns = [*EVENT_KEY, "lsn", "record_size", "route"]
    output = routed.select(*columns, *oversize_columns)
    return (
        resolve_output_table(spark, target)
        .replace(output, partition_by="route")
        .select(*columns)
    )


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the partition keys with enough traffic to overload a shard."""
    return routing.find_hot_keys(_load_routed_records(spark, data_dir))


def pack_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each slot's events, in order, into batches limited by count, bytes and delay."""
    return packing.pack_batches(
        _load_routed_records(spark, data_dir),
        "slot",
        "seq",
        "record_size",
        "arrival_ts",
    )


def publish_shards(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish every event to a 16-shard folder sink, write the attempt log, and return the published records."""
    folder = target or create_working_folder(spark, "published")
    sink = FolderSink(spark, f"{folder}/shards")
    attempts = publish(
        _events(spark, data_dir), sink, limits=packing.BatchLimits(max_delay_ms=None)
    )
    Table.within(spark, folder, "attempts").append(attempts)
    return assign_key_positions(sink.read(spark))


def assign_ack_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential ack IDs to each slot's events in capture order."""
    return acks.assign_ack_ids(_events(spark, data_dir))


def lsn_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events whose LSN is lower than that of an earlier event in the same slot."""
    return acks.find_lsn_regressions(_events(spark, data_dir))


def ack_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each slot's ack frontier, the LSN it can safely confirm."""
    return acks.frontiers(_events(spark, data_dir), _load_acks(spark, data_dir))


def stream_ack_frontier(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay events and acks, each in sequence order, through the frontier tracker and return the final frontiers."""
    event_replay = Replay(_events(spark, data_dir).select(*EVENT_KEY, "lsn"), "seq")
    ack_replay = Replay(_load_acks(spark, data_dir), "ack_seq")
    table = resolve_output_table(spark, target)
    options = StreamOptions.replay(spark)
    for _ in release_slices(event_replay, ack_replay):
        await_query(
            trackers.start_frontier_tracker(
                event_replay.inbox.stream(), ack_replay.inbox.stream(), table, options
            )
        )
    return trackers.read_current_frontiers(table)


def frontier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every advance of each slot's ack frontier."""
    return acks.frontier_history(_events(spark, data_dir), _load_acks(spark, data_dir))


def keepalive_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the LSN to confirm for each keepalive that requests a reply, showing slot lag over time."""
    raw_frames = _load_frames(spark, data_dir)
    return acks.compute_keepalive_feedback(
        frames.extract_reply_requests(raw_frames),
        frames.events(raw_frames),
        _load_acks(spark, data_dir),
    )


def reconcile_id_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ID-based ack as applied, duplicate or unknown."""
    return acks.reconcile_by_id(_events(spark, data_dir), _load_acks(spark, data_dir))


def reconcile_lsn_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each LSN-based ack to the oldest unmatched event with that LSN."""
    return acks.reconcile_by_lsn(_events(spark, data_dir), _load_acks(spark, data_dir))


def inflight_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each slot's daily peak of unacknowledged records and bytes."""
    return acks.compute_inflight_peaks(
        _load_routed_records(spark, data_dir), _load_acks(spark, data_dir)
    )


def classify_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each failed publish attempt as retriable or permanent."""
    return delivery.classify_errors(_load_attempts(spark, data_dir))


def retry_backoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the expected backoff with the actual delay after each retriable failure."""
    return delivery.audit_backoff(_load_attempts(spark, data_dir))


def delivery_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each event as delivered, dropped or pending."""
    outcomes = delivery.with_outcomes(
        _events(spark, data_dir), _load_attempts(spark, data_dir)
    )
    return outcomes.select(
        *EVENT_KEY, "outcome", "drop_reason", "final_attempt", "settled_at"
    )


def dead_letters(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write undeliverable records, with payload and drop reason, to the dead-letter table and return its contents."""
    undeliverable = delivery.dead_letters(
        _events(spark, data_dir), _load_attempts(spark, data_dir)
    )
    table = resolve_output_table(spark, target, undeliverable.schema)
    delivery.store_dead_letters(undeliverable, table)
    return table.read()


def dead_letter_redrive(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write records that exhausted their retries to a redrive table and return them without payloads."""
    queue = delivery.build_redrive_queue(
        _events(spark, data_dir), _load_attempts(spark, data_dir)
    )
    return resolve_output_table(spark, target).replace(queue).drop("payload")


def ack_safety_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events whose ack status is inconsistent with their delivery outcome."""
    return delivery.find_ack_violations(
        _events(spark, data_dir),
        _load_attempts(spark, data_dir),
        _load_acks(spark, data_dir),
    )


def key_order_inversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records delivered out of order, after a later record with the same key."""
    return delivery.find_order_inversions(
        _load_routed_records(spark, data_dir), _load_attempts(spark, data_dir)
    )


def delivery_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute commit-to-delivery latency quantiles for each slot."""
    return delivery.latency_quantiles(
        _load_events_for_parsing(spark, data_dir), _load_attempts(spark, data_dir)
    )


def publish_failure_model(
    spark: SparkSession, data_dir: str, training_cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the first-attempt failure probability for events at or after ``training_cutoff``."""
    return score_first_attempts(
        _events(spark, data_dir), _load_attempts(spark, data_dir), training_cutoff
    )


def apply_job(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the change log into an empty replica and return its rows."""
    options = StreamOptions.catch_up(_load_frames(spark, data_dir))
    replica = replicas.Replica(resolve_output_table(spark, target))
    await_query(replica.follow(_read_event_stream(spark, data_dir, options), options))
    return replica.read()


def replica_catch_up(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the replica as of each slot's confirmed LSN, apply the remaining events, and return the net changes."""
    events = _load_events_for_parsing(spark, data_dir)
    slots = _slots(spark, data_dir)
    replica = replicas.Replica(resolve_output_table(spark, target))
    replica.apply(
        frames.with_resume_position(events, slots).filter(
            F.col("lsn") <= F.col("resume_lsn")
        )
    )
    return replica.catch_up(frames.filter_from_resume_position(events, slots))


def replica_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find replica rows that differ from the source because of dropped or pending changes."""
    return replicas.find_replica_drift(
        _load_events_for_parsing(spark, data_dir),
        delivery.get_delivery_times(_load_attempts(spark, data_dir)),
    )


def consolidate_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the current orders from all databases to one typed table."""
    return resolve_output_table(spark, target).replace(
        replicas.consolidated_orders(_load_events_for_parsing(spark, data_dir))
    )


def typed_replicas(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the change log into one typed replica per source table and return all their rows."""
    return _build_typed_replica_listing(spark, data_dir, "replication_frames", target)


def migrated_replicas(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build typed replicas across column additions, drops and type changes; incompatible values go to ``_rescued``."""
    return _build_typed_replica_listing(spark, data_dir, "migration_frames", target)


def _build_typed_replica_listing(
    spark: SparkSession, data_dir: str, input_name: str, target: str | None
) -> DataFrame:
    options = StreamOptions.catch_up(load(spark, data_dir, input_name))
    replica_tables = TypedReplicas(
        spark, target or create_working_folder(spark, "typed-replicas")
    )
    await_query(
        replica_tables.follow(
            _read_event_stream(spark, data_dir, options, input_name), options
        )
    )
    return replica_tables.listing()


def patch_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the current rows column by column from partial updates that omit unchanged values."""
    return history.apply_partial_updates(_load_events_for_parsing(spark, data_dir))


def row_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of the source rows, with each version's LSN validity range."""
    return resolve_output_table(spark, target).replace(
        history.build_row_versions(_load_events_for_parsing(spark, data_dir))
    )


def sequence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each source row received an insert, an update and a delete in that order."""
    return history.check_change_sequence(_load_events_for_parsing(spark, data_dir))


def key_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each primary key change back to the row's original key."""
    return history.build_key_lineage(_load_events_for_parsing(spark, data_dir))


def stream_change_volume(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Aggregate the change stream into daily counts and bytes per slot and source table."""
    options = StreamOptions.catch_up(_load_frames(spark, data_dir))
    table = resolve_output_table(spark, target)
    await_query(
        trackers.start_volume_tracker(
            _read_event_stream(spark, data_dir, options), table, options
        )
    )
    return trackers.volume_table(table).read()
