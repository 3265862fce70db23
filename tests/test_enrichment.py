"""Tests for the streaming enrichment jobs and the approximate enrichment queries."""

import json
import logging
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    StreamingSource,
    assert_matches_sql,
    assert_tail_summary,
    timestamp_at,
    create_df,
    collect_sorted_rows,
    fetch_sql_rows,
)
from weirflow.operators.records import transform_records
from weirflow.plans.enrichment import jobs, queries, sql
from weirflow.sources.tables import Table
from weirflow.streaming.runner import await_query
from weirflow.streaming.sinks import start_append_sink


def make_fact_row(event_id, offset_seconds, user_id=1, arrived=0, metric=1.0):
    return (
        event_id,
        timestamp_at(offset_seconds),
        user_id,
        10,
        20,
        metric,
        timestamp_at(arrived),
    )


def make_session_row(session_id, offset_seconds, user_id=1):
    return (
        user_id,
        session_id,
        timestamp_at(offset_seconds),
        "web",
        timestamp_at(offset_seconds),
    )


def make_attribution_row(event_id, campaign_id, offset_seconds):
    return (
        event_id,
        campaign_id,
        timestamp_at(offset_seconds),
        timestamp_at(offset_seconds),
    )


class EnrichmentTables:
    """The five input tables and the target table of an enrichment job."""

    def __init__(self, spark, base_dir):
        self.facts, self.sessions, self.claims = (
            StreamingSource(spark, base_dir / name, name)
            for name in ("fact_events", "session_events", "attribution_events")
        )
        self.dimensions = jobs.Dimensions(
            Table(spark, f"{base_dir}/customers"), Table(spark, f"{base_dir}/products")
        )
        self.dimensions.products.replace(create_df(spark, "dim_product", []))
        self.set_segment("retail")
        self.target = Table(spark, f"{base_dir}/target")

    def set_segment(self, segment):
        customers = self.dimensions.customers
        customers.replace(
            create_df(customers.spark, "dim_customer", [(10, segment, None, None)])
        )

    def advance_to(self, offset_seconds):
        """Advance all three watermarks by adding rows with null join keys, which never match."""
        self.facts.add(make_fact_row(None, offset_seconds, user_id=None))
        self.sessions.add(make_session_row(None, offset_seconds, user_id=None))
        self.claims.add(make_attribution_row(None, None, offset_seconds))

    def job(self, options):
        return jobs.EnrichmentJob(
            self.facts.table,
            self.sessions.table,
            self.claims.table,
            self.dimensions,
            options,
        )


@pytest.fixture
def inputs(spark, tmp_path):
    return EnrichmentTables(spark, tmp_path)


def test_append_job_joins_across_restart_and_logs_health_metrics(
    spark, inputs, once, caplog
):
    caplog.set_level(logging.INFO, "weirflow.plans.health")
    inputs.facts.add(make_fact_row(1, 0), make_fact_row(2, 5, user_id=2))
    inputs.sessions.add(make_session_row(100, -30))
    inputs.claims.add(make_attribution_row(1, 7, 0))
    inputs.job(once).run_append(inputs.target)

    inputs.set_segment("wholesale")
    inputs.sessions.add(make_session_row(101, 30), make_session_row(102, 31))
    inputs.advance_to(1000)
    inputs.job(once).run_append(inputs.target)

    actual_df = inputs.target.read().select(
        "event_id", "session_id", "campaign_id", "customer_segment"
    )
    assert collect_sorted_rows(actual_df) == [
        (1, 100, 7, "retail"),
        (1, 101, 7, "wholesale"),
        (2, None, None, "wholesale"),
    ]
    log_entries = [
        json.loads(record.getMessage())
        for record in caplog.records
        if record.name.endswith("monitor")
    ]
    lifecycle_events = [
        entry["event"]
        for entry in log_entries
        if entry["event"] in ("started", "terminated")
    ]
    assert lifecycle_events == ["started", "terminated"] * 2
    assert log_entries[-2]["state_rows_total"] == 1


@pytest.mark.usefixtures("without_broadcasts")
def test_upsert_job_keeps_latest_correction_regardless_of_processing_order(
    inputs, once
):
    inputs.facts.add(
        make_fact_row(1, 0, arrived=9, metric=1.5),
        make_fact_row(2, 0, user_id=2, arrived=1),
    )
    inputs.sessions.add(make_session_row(100, 1), make_session_row(101, 2))
    inputs.advance_to(500)
    await_query(inputs.job(once).start_upsert(inputs.target))

    inputs.facts.add(
        make_fact_row(1, 600, arrived=1), make_fact_row(2, 600, arrived=9, metric=2.5)
    )
    inputs.advance_to(1000)
    await_query(inputs.job(once).start_upsert(inputs.target))

    events_df = jobs.enriched_events(inputs.target).read()
    actual_df = events_df.select(
        "event_id", "metric_value", "session_id", "customer_segment"
    )
    assert collect_sorted_rows(actual_df) == [
        (1, 1.5, 101, "retail"),
        (2, 2.5, None, "retail"),
    ]


def test_upsert_job_updates_buffered_facts_drops_late_rows_and_evicts_state(
    spark, inputs, once, caplog
):
    def run_upsert():
        await_query(inputs.job(once).start_upsert(inputs.target))
        return collect_sorted_rows(
            jobs.enriched_events(inputs.target)
            .read()
            .select("event_id", "session_id", "campaign_id")
        )

    inputs.facts.add(make_fact_row(1, 0), make_fact_row(2, -500))
    inputs.sessions.add(make_session_row(100, -30))
    inputs.advance_to(89)
    assert run_upsert() == [(1, 100, None), (2, None, None)]

    inputs.facts.add(make_fact_row(3, 44))
    inputs.claims.add(make_attribution_row(1, 7, 45))
    assert run_upsert() == [(1, 100, 7), (2, None, None)]
    assert "Dropped 1 late rows in micro-batch 1." in caplog.messages
    assert (
        spark.read.parquet(f"{once.checkpoint}/enrich_upsert_window/odd")
        .filter("event_id = 2")
        .isEmpty()
    )


def test_upsert_job_avoids_join_explosion_on_skewed_user_key(spark, inputs, once):
    """A pairwise join would produce 2.5 billion rows and could not finish within the timeout."""
    events_df = spark.range(50_000).withColumn(
        "time", F.timestamp_micros(F.unix_micros(F.lit(timestamp_at(0))) + F.col("id"))
    )
    for source, columns in (
        (inputs.facts, ("event_id", "event_ts")),
        (inputs.sessions, ("session_id", "session_ts")),
    ):
        source.table.append(
            events_df.toDF(*columns)
            .withColumn("user_id", F.lit(1))
            .to(source.table.schema)
        )

    query = inputs.job(once).start_upsert(inputs.target)
    has_terminated = query.awaitTermination(120)
    query.stop()

    assert has_terminated
    assert collect_sorted_rows(inputs.target.read().groupBy("session_id").count()) == [
        (49_999, 50_000)
    ]


def test_rows_behind_watermark_are_dropped_and_counted(inputs, once):
    def run_query():
        joined_df = jobs.build_session_stream(
            inputs.facts.table.stream(), inputs.sessions.table.stream()
        )
        return await_query(
            start_append_sink(joined_df, inputs.target, "sessions", once)
        )

    inputs.advance_to(100)
    run_query()
    inputs.facts.add(make_fact_row(1, 10), make_fact_row(2, 90))
    inputs.sessions.add(make_session_row(100, 80))

    assert run_query().late_rows == 1
    assert collect_sorted_rows(
        inputs.target.read().select("event_id", "session_id")
    ) == [(2, 100)]


@pytest.mark.parametrize(
    ("idle_batches", "first", "second"), [(True, [1], [1, 3]), (False, [], [1])]
)
def test_unmatched_facts_wait_for_input_unless_idle_batches_are_enabled(
    inputs, once, idle_batches, first, second
):
    def run_query():
        unattributed_df = jobs.build_unattributed_stream(
            inputs.facts.table.stream(), inputs.claims.table.stream()
        )
        await_query(
            start_append_sink(
                unattributed_df,
                inputs.target,
                "unclaimed",
                replace(once, idle_batches=idle_batches),
            )
        )
        emitted_df = (
            inputs.target.with_schema(unattributed_df.schema).read_or_empty().dropna()
        )
        return [event_id for event_id, _, _ in collect_sorted_rows(emitted_df)]

    inputs.facts.add(make_fact_row(1, 0), make_fact_row(2, 0), make_fact_row(3, 150))
    inputs.claims.add(make_attribution_row(2, None, 45))
    inputs.advance_to(200)
    assert run_query() == first

    inputs.advance_to(400)
    assert run_query() == second


def test_flush_emits_unmatched_facts_behind_final_watermark(spark, data_dir, duck):
    expected_sql = f"""
        SELECT event_id, event_ts, user_id FROM fact_events f ANTI JOIN attribution_events a ON {sql.ATTRIBUTION_MATCH}
        WHERE event_ts + INTERVAL 45 SECOND < least(
            (SELECT max(event_ts) FROM fact_events) - INTERVAL 30 SECOND,
            (SELECT max(attribution_ts) FROM attribution_events) - INTERVAL 45 SECOND)"""

    assert_matches_sql(queries.unmatched_flush(spark, data_dir), duck, expected_sql)


def test_transform_records_can_change_schema(spark):
    def extract_id_and_hour(record):
        return {
            "id": record["event_id"],
            "hour": record["event_ts"] and record["event_ts"].timestamp() // 3600,
        }

    facts_df = create_df(
        spark,
        "event_id bigint, event_ts timestamp",
        [(2**63 - 1, None), (None, timestamp_at(0))],
    )

    transformed_df = transform_records(
        facts_df, extract_id_and_hour, "id bigint, hour double"
    )

    assert collect_sorted_rows(transformed_df) == [
        (None, timestamp_at(0).timestamp() // 3600),
        (2**63 - 1, None),
    ]


def test_campaign_reach_approximates_exact_distinct_counts(spark, data_dir, duck):
    exact_sql = f"""
        SELECT campaign_id, count(DISTINCT user_id), count(DISTINCT customer_id), min(event_ts), max(event_ts)
        FROM fact_events f JOIN attribution_events a ON {sql.ATTRIBUTION_MATCH}
        WHERE campaign_id IS NOT NULL GROUP BY campaign_id"""

    assert collect_sorted_rows(queries.campaign_reach(spark, data_dir)) == [
        (
            campaign_id,
            pytest.approx(user_count, rel=0.02),
            pytest.approx(customer_count, rel=0.02),
            first_ts,
            last_ts,
        )
        for campaign_id, user_count, customer_count, first_ts, last_ts in fetch_sql_rows(
            duck, exact_sql
        )
    ]


def test_arrival_delay_quantiles_have_expected_ranks(spark, data_dir, duck):
    exact_sql = f"""{sql.ARRIVALS}
        SELECT stream_name, arrived_at::DATE, count(*), count(*) FILTER (arrived_at > event_time + to_seconds(delay)),
            list(epoch_us(arrived_at) - epoch_us(event_time))
        FROM arrivals GROUP BY ALL"""

    actual_rows = collect_sorted_rows(queries.arrival_delay_quantiles(spark, data_dir))

    for row, (*counts, delays) in zip(
        actual_rows, fetch_sql_rows(duck, exact_sql), strict=True
    ):
        assert list(row[:4]) == counts
        assert_tail_summary(row[4:], delays)
