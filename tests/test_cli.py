"""Tests for the command-line interface."""

import pytest

from tests.support import (
    StreamingSource,
    assert_matches_sql,
    timestamp_at,
    make_change_payload,
    make_data_frame,
    collect_sorted_rows,
)
from weirflow import cli
from weirflow.plans.cdc.folder_sink import FolderSink
from weirflow.plans.cdc.sql import SLOT_LAG
from weirflow.plans.enrichment.joins import Timing
from weirflow.streaming.runner import StreamOptions

CDC_FORWARD_ARGS = [
    "cdc-forward",
    "--frames",
    "f",
    "--sink",
    "s",
    "--namespace",
    "n",
    "--checkpoint",
    "c",
]


def test_parses_options_into_settings_with_defaults():
    table_args = [
        f"--{name}=t"
        for name in (
            "facts",
            "sessions",
            "attributions",
            "customers",
            "products",
            "target",
        )
    ]

    args = cli.parse_arguments(
        [
            "enrich-upsert",
            *table_args,
            "--checkpoint=c",
            "--session-bound=5",
            "--no-idle-batches",
        ]
    )

    assert args.options == StreamOptions("c", trigger="5 seconds", idle_batches=False)
    assert args.timing == Timing(session_bound=5)


@pytest.mark.parametrize(
    "option",
    ["--mode=random", "--fallback=static", "--max-records=501", "--max-attempts=0"],
)
def test_invalid_options_exit_during_argument_parsing(option):
    with pytest.raises(SystemExit):
        cli.parse_arguments([*CDC_FORWARD_ARGS, option])


def test_cdc_forward_runs_once_and_writes_to_sink(spark, tmp_path):
    payload = make_change_payload("I", {"id": 1})
    StreamingSource(spark, tmp_path / "frames", "replication_frames").add(
        (1, "a", timestamp_at(0), make_data_frame(5, payload))
    )
    path_args = [
        f"--{name}={tmp_path}/{name}"
        for name in ("frames", "sink", "namespace", "checkpoint")
    ]

    cli.main(["cdc-forward", *path_args, "--once"])

    sink_df = FolderSink(spark, f"{tmp_path}/sink").read(spark)
    assert collect_sorted_rows(sink_df.select("partition_key", "payload")) == [
        ("public.orders:id=1", payload)
    ]


def test_second_forwarder_resumes_selected_tables_and_preserves_existing_output(
    spark, tmp_path
):
    payloads = [
        make_change_payload("I", {"id": 1}),
        make_change_payload("I", {"id": 2}),
        make_change_payload("I", {"id": 3}, table="other"),
    ]
    payloads.append(make_change_payload("I", {"id": 4, "note": "x" * 1000}))
    frame_rows = [
        (seq, "a", timestamp_at(0), make_data_frame(10 * seq, payload))
        for seq, payload in enumerate(payloads, 1)
    ]
    StreamingSource(spark, tmp_path / "frames", "replication_frames").add(*frame_rows)
    StreamingSource(spark, tmp_path / "slots", "replication_slots").add(
        ("a", True, None, "0/14"), ("idle", True, None, "0/7")
    )
    forward_args = [
        "cdc-forward",
        "--once",
        *(f"--{name}={tmp_path}/{name}" for name in ("frames", "sink", "namespace")),
    ]
    resume_args = [
        f"--slots={tmp_path}/slots",
        "--tables",
        "public.orders",
        "--max-inflight-bytes=1000",
    ]

    cli.main([*forward_args, f"--checkpoint={tmp_path}/first"])
    cli.main([*forward_args, f"--checkpoint={tmp_path}/second", *resume_args])

    def read_rows(table, *columns):
        return [
            row[1:]
            for row in collect_sorted_rows(
                spark.read.parquet(f"{tmp_path}/{table}").select("checkpoint", *columns)
            )
        ]

    assert read_rows("sink", "seq") == [(1,), (2,), (3,), (4,), (2,)]
    assert read_rows("namespace/ledger", "seq", "ack_id", "tries")[3:] == [
        (4, 4, 1),
        (2, 1, 1),
        (4, 2, 0),
    ]
    assert read_rows("namespace/dead_letters", "drop_reason", "payload") == [
        ("over_budget", payloads[3])
    ]
    assert read_rows("namespace/frontiers", "slot", "confirmed_lsn") == [
        ("a", 40),
        ("a", 40),
        ("idle", 7),
    ]


def test_compacted_replica_of_selected_tables_is_readable_as_plain_parquet(
    spark, tmp_path
):
    source = StreamingSource(spark, tmp_path / "frames", "replication_frames")
    path_args = [
        f"--{name}={tmp_path}/{name}" for name in ("frames", "target", "checkpoint")
    ]
    for lsn in (1, 2):
        payloads = [
            make_change_payload("I", {"id": 1}, table=table)
            for table in ("orders", "other")
        ]
        source.add(
            *(
                (2 * lsn + seq, "a", timestamp_at(0), make_data_frame(lsn, payload))
                for seq, payload in enumerate(payloads)
            )
        )
        cli.main(["cdc-apply", *path_args, "--once", "--tables=public.orders"])

    cli.main(["compact-keyed", f"--table={tmp_path}/target", "--kept-by=cdc-apply"])

    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/target").select("table_name", "lsn")
    ) == [("public.orders", 2)]


def test_builtin_query_writes_result(spark, data_dir, duck, tmp_path):
    cli.main(
        ["query", "cdc.slot_lag", f"--data-dir={data_dir}", f"--output={tmp_path}/lag"]
    )

    assert_matches_sql(spark.read.parquet(f"{tmp_path}/lag"), duck, SLOT_LAG)
