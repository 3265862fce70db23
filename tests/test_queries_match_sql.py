"""Check that every query expressible in SQL matches its reference SQL exactly and has a scalable plan."""

import pytest

from tests.support import assert_matches_sql, assert_plans_scale, executed_plans
from weirflow.plans.cdc import queries as cdc
from weirflow.plans.cdc import sql as cdc_sql
from weirflow.plans.enrichment import queries as enrichment
from weirflow.plans.enrichment import sql as enrichment_sql
from weirflow.plans.health import queries as health
from weirflow.plans.health import sql as health_sql
from weirflow.plans.ledger import queries as ledger
from weirflow.plans.ledger import sql as ledger_sql
from weirflow.plans.payments import queries as payments
from weirflow.plans.payments import sql as payments_sql
from weirflow.workspace import materialize

CASES = [
    (ledger.base_transactions, ledger_sql.BASE_TRANSACTIONS),
    (ledger.staging_features, ledger_sql.STAGING_FEATURES),
    (ledger.summary_full_refresh, ledger_sql.CUSTOMER_DAY_SUMMARY),
    (ledger.summary_restatement, ledger_sql.SUMMARY_RESTATEMENT),
    (ledger.dedup_transactions, ledger_sql.LATEST_TRANSACTIONS),
    (ledger.stream_dedup, ledger_sql.DISTINCT_TRANSACTIONS),
    (ledger.schema_infer, ledger_sql.INFERRED_SCHEMA),
    (ledger.schema_drift, ledger_sql.SCHEMA_DRIFT),
    (ledger.expectation_report, ledger_sql.EXPECTATION_REPORT),
    (ledger.rejected_lines, ledger_sql.REJECTED_LINES),
    (ledger.cast_failures, ledger_sql.CAST_FAILURES),
    (ledger.file_reconciliation, ledger_sql.FILE_RECONCILIATION),
    (payments.summary_job, payments_sql.CURRENCY_TOTALS),
    (payments.staging, payments_sql.STAGED_PAYMENTS),
    (payments.duplicate_conflicts, payments_sql.DUPLICATE_CONFLICTS),
    (payments.upsert, payments_sql.MERGED_PAYMENTS),
    (payments.stream_summary, payments_sql.STATUS_TOTALS),
    (enrichment.upsert_job, enrichment_sql.ENRICHED_EVENTS),
    (enrichment.compacted_facts, enrichment_sql.DATED_FACTS),
    (enrichment.record_hook, enrichment_sql.UNCHANGED_FACTS),
    (enrichment.session_join, enrichment_sql.SESSION_MATCHES),
    (enrichment.attribution_join, enrichment_sql.ATTRIBUTION_MATCHES),
    (enrichment.dimension_lookup, enrichment_sql.FACTS_WITH_DIMENSIONS),
    (enrichment.orphan_keys, enrichment_sql.ORPHAN_KEYS),
    (enrichment.backfill, enrichment_sql.ENRICHED_MATCHES),
    (enrichment.dimension_repair, enrichment_sql.STALE_FACTS),
    (enrichment.fanout_audit, enrichment_sql.FANOUT),
    (enrichment.match_rates, enrichment_sql.MATCH_RATES),
    (enrichment.bound_tuning, enrichment_sql.MATCHES_BY_BOUND),
    (enrichment.campaign_daily_report, enrichment_sql.CAMPAIGN_DAYS),
    (enrichment.late_rows, enrichment_sql.LATE_ROWS),
    (enrichment.late_repair, enrichment_sql.REPAIRED_EVENTS),
    (health.monitor_job, health_sql.REPORT_HEALTH),
    (health.progress_metrics, health_sql.REPORT_METRICS),
    (health.progress_alerts, health_sql.ALERTS),
    (health.backlog_incidents, health_sql.BACKLOG_INCIDENTS),
    (health.run_report, health_sql.RUNS),
    (health.restart_audit, health_sql.RESTARTS),
    (health.state_growth_trend, health_sql.STATE_TRENDS),
    (health.trigger_capacity_model, health_sql.TRIGGER_COSTS),
    (cdc.decode_frames, cdc_sql.DECODED_FRAMES),
    (cdc.resume_scan, cdc_sql.RESUMED_EVENTS),
    (cdc.slot_lag, cdc_sql.SLOT_LAG),
    (cdc.dedup_replay, cdc_sql.DISTINCT_RECORDS),
    (cdc.normalize_lsn, cdc_sql.LOG_POSITIONS),
    (cdc.parse_envelope, cdc_sql.ENVELOPE_COLUMNS),
    (cdc.validate_envelope, cdc_sql.ENVELOPE_VIOLATIONS),
    (cdc.table_changes, cdc_sql.TABLE_CHANGES),
    (cdc.row_image, cdc_sql.ROW_IMAGE_VALUES),
    (cdc.source_columns, cdc_sql.SOURCE_COLUMNS),
    (cdc.partition_key, cdc_sql.PARTITION_KEYS),
    (cdc.fallback_keys, cdc_sql.FALLBACK_KEYS),
    (cdc.oversize_split, cdc_sql.SIZE_ROUTES),
    (cdc.hot_keys, cdc_sql.HOT_KEYS),
    (cdc.pack_batches, cdc_sql.PACKED_BATCHES),
    (cdc.assign_ack_ids, cdc_sql.ACK_IDS),
    (cdc.lsn_order_check, cdc_sql.LSN_REGRESSIONS),
    (cdc.ack_frontier, cdc_sql.FRONTIERS),
    (cdc.stream_ack_frontier, cdc_sql.FRONTIERS),
    (cdc.frontier_history, cdc_sql.FRONTIER_ADVANCES),
    (cdc.keepalive_feedback, cdc_sql.KEEPALIVE_FEEDBACK),
    (cdc.reconcile_id_acks, cdc_sql.ID_ACK_STATUSES),
    (cdc.reconcile_lsn_acks, cdc_sql.LSN_ACK_STATUSES),
    (cdc.inflight_peaks, cdc_sql.INFLIGHT_PEAKS),
    (cdc.classify_errors, cdc_sql.CLASSIFIED_ERRORS),
    (cdc.retry_backoff, cdc_sql.RETRY_WAITS),
    (cdc.delivery_outcome, cdc_sql.DELIVERY_OUTCOMES),
    (cdc.dead_letters, cdc_sql.DEAD_LETTERS),
    (cdc.dead_letter_redrive, cdc_sql.REDRIVE_QUEUE),
    (cdc.ack_safety_audit, cdc_sql.ACK_VIOLATIONS),
    (cdc.key_order_inversions, cdc_sql.ORDER_INVERSIONS),
    (cdc.apply_job, cdc_sql.REPLICA_ROWS),
    (cdc.replica_catch_up, cdc_sql.NET_CHANGES),
    (cdc.replica_loss, cdc_sql.REPLICA_DRIFT),
    (cdc.consolidate_orders, cdc_sql.CONSOLIDATED_ORDERS),
    (cdc.patch_apply, cdc_sql.PATCHED_COLUMNS),
    (cdc.row_history, cdc_sql.ROW_VERSIONS),
    (cdc.sequence_check, cdc_sql.CHANGE_SEQUENCES),
    (cdc.key_lineage, cdc_sql.KEY_LINEAGE),
    (cdc.stream_change_volume, cdc_sql.CHANGE_VOLUME),
]


@pytest.mark.parametrize(
    ("query", "statement"),
    CASES,
    ids=[f"{query.__module__.split('.')[-2]}.{query.__name__}" for query, _ in CASES],
)
def test_query_matches_sql(spark, data_dir, duck, query, statement):
    with executed_plans(spark) as plans:
        assert_matches_sql(query(spark, data_dir), duck, statement)

    assert_plans_scale(plans)


def test_plan_check_detects_cross_join_before_materialization(spark):
    with executed_plans(spark) as plans:
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other"))).collect()

    with pytest.raises(AssertionError):
        assert_plans_scale(plans)
