"""Test the payments jobs across reruns and restarts."""

from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import StreamingSource, timestamp_at, create_df, collect_sorted_rows
from weirflow.plans.payments import jobs
from weirflow.sources.tables import Table
from weirflow.streaming.runner import await_query
from weirflow.streaming.state import BatchStateStore


def make_payment_row(
    record_id, payment_id, amount, status="succeeded", offset_seconds=5
):
    return (
        record_id,
        payment_id,
        amount,
        "EUR",
        status,
        None,
        timestamp_at(offset_seconds),
    )


def test_rebuild_layers_is_idempotent(spark, tmp_path):
    records = [
        make_payment_row(1, "a", "1"),
        make_payment_row(2, "a", "2"),
        make_payment_row(3, None, "4"),
    ]

    for _ in range(2):
        summary_df = jobs.rebuild_layers(
            create_df(spark, "raw_payments", records), str(tmp_path)
        )

    assert collect_sorted_rows(summary_df) == [("EUR", Decimal(6), 1)]
    assert [
        Table.within(spark, str(tmp_path), name).read().count()
        for name in ("raw", "base", "staging")
    ] == [3, 2, 2]


def test_status_totals_retract_superseded_records_and_ignore_stale_updates(
    spark, tmp_path, once, monkeypatch
):
    source = StreamingSource(spark, tmp_path / "in", "raw_payments")

    def ingest_and_get_totals(*records):
        source.add(*records)
        await_query(
            jobs.start_status_totals(source.table.stream(), f"{tmp_path}/out", once)
        )
        return collect_sorted_rows(
            Table.within(spark, f"{tmp_path}/out", "status_totals")
            .read()
            .drop("currency")
        )

    initial_totals = ingest_and_get_totals(
        make_payment_row(1, "a", "1", "pending"),
        make_payment_row(2, "b", "2", "paid"),
        make_payment_row(3, "c", "?", None),
    )
    # Fail the first attempt at this micro-batch after the merge but before the totals are saved.
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(BatchStateStore, "save")
        ingest_and_get_totals(
            make_payment_row(4, "a", "3", "paid", 6),
            make_payment_row(5, "b", "9", "pending", 4),
        )
    recovered_totals = ingest_and_get_totals(make_payment_row(6, None, "9"))

    assert initial_totals == [
        (None, 1, None),
        ("paid", 1, Decimal(2)),
        ("pending", 1, Decimal(1)),
    ]
    assert recovered_totals == [(None, 1, None), ("paid", 2, Decimal(5))]
