"""Input tables for the built-in queries, each a ``<name>.parquet`` file or directory under the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weirflow.sources.tables import Table

INPUT_SCHEMAS = {
    "erp_landing": "line_id bigint, file_name string, landed_at timestamp, body string",
    "raw_payments": (
        "record_id bigint, payment_id string, amount string, currency string, status string, "
        "created_at string, received_at timestamp"
    ),
    "fact_events": (
        "event_id bigint, event_ts timestamp, user_id bigint, customer_id bigint, product_id bigint, "
        "metric_value double, arrived_at timestamp"
    ),
    "session_events": (
        "user_id bigint, session_id bigint, session_ts timestamp, session_channel string, arrived_at timestamp"
    ),
    "attribution_events": "event_id bigint, campaign_id bigint, attribution_ts timestamp, arrived_at timestamp",
    "dim_customer": "customer_id bigint, customer_segment string, customer_status string, updated_at timestamp",
    "dim_product": "product_id bigint, product_category string, product_family string, updated_at timestamp",
    "listener_events": "log_id bigint, logged_at timestamp, event_kind string, payload string",
    "replication_frames": "seq bigint, slot string, arrival_ts timestamp, frame binary",
    "migration_frames": "seq bigint, slot string, arrival_ts timestamp, frame binary",
    "publish_attempts": (
        "seq bigint, slot string, attempt int, attempted_at timestamp, call_failed boolean, "
        "error_code string, error_message string"
    ),
    "publish_acks": "ack_seq bigint, slot string, seq bigint, lsn bigint, acked_at timestamp",
    "replication_slots": "slot string, is_active boolean, restart_lsn string, confirmed_flush_lsn string",
}


def get_input_table(spark: SparkSession, data_dir: str, name: str) -> Table:
    """Return the input table ``name`` under ``data_dir``."""
    return Table(
        spark, f"{data_dir}/{name}.parquet", StructType.fromDDL(INPUT_SCHEMAS[name])
    )


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` as a DataFrame."""
    return get_input_table(spark, data_dir, name).read()
