"""Decode binary logical replication frames and compute each slot's WAL position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirflow.functions.log_positions import read_int64, read_lsn
from weirflow.operators.lookup import lookup

# Frame layouts. All integers are signed, big-endian and 64-bit.
#   data:      "w", wal_start, wal_end, clock, payload
#   keepalive: "k", wal_end, clock, one-byte reply-requested flag
_DATA_TAG = b"w"
_DATA_HEADER_BYTES = 25
_KEEPALIVE_TAG = b"k"
_KEEPALIVE_BYTES = 18

# The frame clock is in microseconds since 2000-01-01. Valid timestamps span the years 1 to 9999.
_CLOCK_EPOCH_US = 946_684_800_000_000
_TIMESTAMP_RANGE_US = (-62_135_596_800_000_000, 253_402_300_799_999_999)

EVENT_KEY = ["slot", "seq"]
LOG_ORDER = ["lsn", "seq"]


def _has_tag(tag: bytes) -> Column:
    return F.substring("frame", 1, 1) == F.lit(tag)


def _is_data() -> Column:
    return _has_tag(_DATA_TAG) & (F.octet_length("frame") >= _DATA_HEADER_BYTES)


def _is_keepalive() -> Column:
    return _has_tag(_KEEPALIVE_TAG) & (F.octet_length("frame") == _KEEPALIVE_BYTES)


def _is_reply_requested() -> Column:
    return F.substring("frame", _KEEPALIVE_BYTES, 1) != F.lit(b"\x00")


def _read_header_int64(index: int) -> Column:
    return read_int64(F.col("frame"), 1 + 8 * index)


def _payload() -> Column:
    return F.substr("frame", F.lit(_DATA_HEADER_BYTES + 1))


def payload_bytes() -> Column:
    """Return the payload size in bytes."""
    return F.octet_length("payload").cast("bigint")


def payload_digest() -> Column:
    """Return the payload's SHA-256 digest, used to avoid shuffling the full payload."""
    return F.sha2("payload", 256).alias("payload_sha256")


def decode(frames: DataFrame) -> DataFrame:
    """Decode each non-empty frame as data, a keepalive or an error with an ``error_reason``."""
    is_data = _is_data()
    is_keepalive = _is_keepalive()
    error_reason = (
        F.when(is_data | is_keepalive, None)
        .when(_has_tag(_DATA_TAG), "too_short")
        .when(_has_tag(_KEEPALIVE_TAG), "bad_size")
        .otherwise("unknown_tag")
    )
    clock_us = F.when(is_data, _read_header_int64(2)).when(
        is_keepalive, _read_header_int64(1)
    )
    is_valid_timestamp = clock_us.between(
        *(bound - _CLOCK_EPOCH_US for bound in _TIMESTAMP_RANGE_US)
    )
    return frames.filter(F.octet_length("frame") > 0).select(
        *EVENT_KEY,
        F.when(is_data, "data")
        .when(is_keepalive, "keepalive")
        .otherwise("error")
        .alias("frame_kind"),
        error_reason.alias("error_reason"),
        F.when(is_data, _read_header_int64(0)).alias("wal_start"),
        F.when(is_data, _read_header_int64(1))
        .when(is_keepalive, _read_header_int64(0))
        .alias("wal_end"),
        F.when(
            is_valid_timestamp, F.timestamp_micros(clock_us + _CLOCK_EPOCH_US)
        ).alias("server_time"),
        F.when(is_keepalive, _is_reply_requested()).alias("reply_requested"),
        F.when(is_data, _payload()).alias("payload"),
    )


def find_malformed(frames: DataFrame) -> DataFrame:
    """Find non-empty frames that are not valid data or keepalive frames, with their ``error_reason``."""
    return (
        decode(frames)
        .filter(F.col("frame_kind") == "error")
        .select(*EVENT_KEY, "error_reason")
    )


def events(frames: DataFrame) -> DataFrame:
    """Extract events from WAL data frames, replacing ``frame`` with ``lsn`` (the ``wal_end``) and ``payload``."""
    return (
        frames.filter(_is_data())
        .withColumns({"lsn": _read_header_int64(1), "payload": _payload()})
        .drop("frame")
    )


def extract_reply_requests(frames: DataFrame) -> DataFrame:
    """Return keepalives that request the confirmed LSN, with the end of the WAL as ``head_lsn``."""
    reply_requests = frames.filter(_is_keepalive() & _is_reply_requested())
    return reply_requests.select(
        *EVENT_KEY, "arrival_ts", _read_header_int64(0).alias("head_lsn")
    )


def deduplicate_replays(event_log: DataFrame) -> DataFrame:
    """Deduplicate events by slot, LSN and payload, keeping the first occurrence and adding ``copy_count``."""
    records = event_log.groupBy("slot", "lsn", payload_digest()).agg(
        F.min("seq").alias("seq"),
        F.min_by("arrival_ts", "seq").alias("arrival_ts"),
        F.count("*").alias("copy_count"),
    )
    return records.select(
        *EVENT_KEY, "lsn", "arrival_ts", "payload_sha256", "copy_count"
    )


def with_resume_position(event_log: DataFrame, slots: DataFrame) -> DataFrame:
    """Add ``resume_lsn``: the confirmed flush LSN of the event's slot, or 0 if unknown."""
    confirmed_lsns = slots.select(
        "slot", read_lsn(F.col("confirmed_flush_lsn")).alias("resume_lsn")
    )
    return lookup(event_log, confirmed_lsns, ["slot"]).withColumn(
        "resume_lsn", F.coalesce("resume_lsn", F.lit(0))
    )


def filter_from_resume_position(event_log: DataFrame, slots: DataFrame) -> DataFrame:
    """Return the events to replay after a restart. Supports batch and streaming DataFrames.

    The confirmed LSN itself is included because an unconfirmed event may share it.
    """
    return with_resume_position(event_log, slots).filter(
        F.col("lsn") >= F.col("resume_lsn")
    )


def slot_lag(frames: DataFrame, slots: DataFrame) -> DataFrame:
    """Compute the retained and unconfirmed WAL bytes for each slot in ``slots``."""
    head_lsns = decode(frames).groupBy("slot").agg(F.max("wal_end").alias("head_lsn"))
    return slots.join(head_lsns, "slot", "left").select(
        "slot",
        "is_active",
        "head_lsn",
        F.try_subtract("head_lsn", read_lsn(F.col("restart_lsn"))).alias(
            "retained_bytes"
        ),
        F.try_subtract("head_lsn", read_lsn(F.col("confirmed_flush_lsn"))).alias(
            "unflushed_bytes"
        ),
    )
