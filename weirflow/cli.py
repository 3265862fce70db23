"""Command-line entry points of the long-running and scheduled jobs.

A TABLE is a Parquet path (anything with a slash) or a catalog name. A NAMESPACE is a folder or a catalog schema.
"""

from __future__ import annotations

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import MISSING, fields

from pyspark.sql import DataFrame, SparkSession

from weirflow.operators.compaction import DEFAULT_FILE_BYTES, DailyTable
from weirflow.operators.packing import BatchLimits
from weirflow.operators.records import transform_records, unchanged
from weirflow.plans.cdc import envelopes, frames, trackers
from weirflow.plans.cdc.folder_sink import FolderSink
from weirflow.plans.cdc.forwarder import Forwarder
from weirflow.plans.cdc.replicas import Replica
from weirflow.plans.cdc.retries import RetryPolicy
from weirflow.plans.cdc.routing import MAX_INFLIGHT_BYTES, KeyPolicy
from weirflow.plans.cdc.typed_replicas import TypedReplicas
from weirflow.plans.enrichment.jobs import Dimensions, EnrichmentJob, enriched_events
from weirflow.plans.enrichment.joins import Timing
from weirflow.plans.health.metrics import AlertLimits
from weirflow.plans.health.monitor import start_monitor
from weirflow.plans.ledger.jobs import (
    EvolvingRawTable,
    LedgerJob,
    start_dedup,
    summary_table,
)
from weirflow.plans.payments import jobs as payments
from weirflow.session import build_session
from weirflow.sources.tables import Table
from weirflow.streaming.runner import StreamOptions, await_query
from weirflow.streaming.sinks import start_append_sink, start_foreach_batch_sink

Command = Callable[[SparkSession, argparse.Namespace], None]

# How to open what each merging job keeps.
_KEYED_TARGETS = {
    "ledger-layers": summary_table,
    "payment-totals": payments.current_payments,
    "enrich-upsert": enriched_events,
    "cdc-volume": trackers.volume_table,
    "cdc-apply": Replica,
    "cdc-typed-replicas": lambda table: TypedReplicas(table.spark, table.location),
}


def _read_stream(
    spark: SparkSession, location: str, args: argparse.Namespace
) -> DataFrame:
    return Table(spark, location).stream(args.options.max_batch_bytes)


def _read_filtered_events(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return envelopes.filter_by_tables(
        frames.events(_read_stream(spark, args.frames, args)), args.tables
    )


def ledger_layers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn landed JSON transaction files into raw, base, staging and summary tables."""
    locations = (args.input_folder, args.schema_location, args.namespace)
    LedgerJob(
        spark,
        *locations,
        args.options,
        strict=args.strict,
        add_new_columns=args.add_new_columns,
    ).run()


def evolving_raw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a table of landed JSON lines to a raw table that gains typed columns as new members appear."""
    raw = EvolvingRawTable(spark, args.folder, args.schema_location)
    await_query(raw.follow(_read_stream(spark, args.lines, args), args.options))


def ledger_dedup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the base table's transactions without the resent ones."""
    await_query(
        start_dedup(
            _read_stream(spark, args.base, args),
            Table(spark, args.target),
            args.options,
        )
    )


def payment_layers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the payment layers and the totals per currency."""
    payments.rebuild_layers(Table(spark, args.payments).read(), args.namespace)


def payment_totals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep payment totals per currency and status current."""
    records = _read_stream(spark, args.payments, args)
    await_query(payments.start_status_totals(records, args.namespace, args.options))


def _build_enrichment_job(
    spark: SparkSession, args: argparse.Namespace
) -> EnrichmentJob:
    streams = (
        Table(spark, location)
        for location in (args.facts, args.sessions, args.attributions)
    )
    dimensions = Dimensions(Table(spark, args.customers), Table(spark, args.products))
    return EnrichmentJob(*streams, dimensions, args.options, args.timing)


def enrich_upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Enrich the fact stream and keep one row per event."""
    await_query(
        _build_enrichment_job(spark, args).start_upsert(Table(spark, args.target))
    )


def enrich_append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Enrich the fact stream, append every match, and log the query's health."""
    _build_enrichment_job(spark, args).run_append(Table(spark, args.target))


def record_hook(spark: SparkSession, args: argparse.Namespace) -> None:
    """Pass every record of a table through a function into a staging table."""
    records = transform_records(
        _read_stream(spark, args.source, args), args.function, args.schema
    )
    await_query(
        start_append_sink(
            records, Table(spark, args.target), "record_hook", args.options
        )
    )


def monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn a log of streaming query events into health metrics and alerts."""
    health = Table(spark, args.health)
    alerts = Table(spark, args.alerts)
    await_query(
        start_monitor(
            _read_stream(spark, args.events, args),
            health,
            alerts,
            args.options,
            args.limits,
        )
    )


def cdc_forward(spark: SparkSession, args: argparse.Namespace) -> None:
    """Forward captured replication frames to a sink, and keep each slot's safe log position."""
    sink = args.sink_factory(spark, args.sink)
    scope = (
        args.tables,
        args.slots and Table(spark, args.slots),
        args.max_inflight_bytes,
    )
    forwarder = Forwarder(
        spark, sink, args.namespace, args.keys, args.limits, args.retry, *scope
    )
    await_query(forwarder.start(_read_stream(spark, args.frames, args), args.options))


def cdc_frontier(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep each slot's safe log position current from streams of frames and acknowledgements."""
    events = frames.events(_read_stream(spark, args.frames, args))
    acks = _read_stream(spark, args.acks, args)
    await_query(
        trackers.start_frontier_tracker(
            events, acks, Table(spark, args.target), args.options
        )
    )


def cdc_volume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep daily counts and bytes of changes per slot and source table."""
    events = frames.events(_read_stream(spark, args.frames, args))
    await_query(
        trackers.start_volume_tracker(events, Table(spark, args.target), args.options)
    )


def cdc_apply(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep one replica of all source tables current."""
    await_query(
        Replica(Table(spark, args.target)).follow(
            _read_filtered_events(spark, args), args.options
        )
    )


def cdc_typed_replicas(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a typed replica of each source table current."""
    await_query(
        TypedReplicas(spark, args.folder).follow(
            _read_filtered_events(spark, args), args.options
        )
    )


def daily_append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a stream to a table that compact-daily keeps in few files per date."""
    target = DailyTable(Table(spark, args.target), args.time_column)
    await_query(
        start_foreach_batch_sink(
            _read_stream(spark, args.source, args),
            target.append,
            "daily_append",
            args.options,
        )
    )


def compact_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the small files of an appended table into few per date, and log files and rows before and after."""
    DailyTable(Table(spark, args.table), args.time_column).compact(args.file_bytes)


def compact_keyed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Resolve the batches that a job has merged into its keyed table. The job may keep running."""
    _KEYED_TARGETS[args.kept_by](Table(spark, args.table)).compact(args.file_bytes)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the ready-made queries on a data folder and store its result."""
    Table(spark, args.output).replace(args.name(spark, args.data_dir))


def _ready_made_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    package, _, function = name.partition(".")
    try:
        return pkgutil.resolve_name(f"weirflow.plans.{package}.queries:{function}")
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"there is no query {name!r}") from error


def _add_settings(parser: argparse.ArgumentParser, settings_type: type) -> None:
    """One option per field of a settings class. The class checks the values when it is built."""
    group = parser.add_argument_group(
        settings_type.__name__, settings_type.__doc__.splitlines()[0]
    )
    for field in fields(settings_type):
        flag = "--" + field.name.replace("_", "-")
        if field.type == "bool":
            group.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=field.default
            )
        elif field.default is MISSING:
            group.add_argument(flag, required=True)
        else:
            read = int if field.type.startswith("int") else str
            group.add_argument(
                flag, type=read, default=field.default, help="default: %(default)s"
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="weirflow", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def command(
        run: Command, *locations: str, **settings: type
    ) -> argparse.ArgumentParser:
        job = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        job.set_defaults(run=run, settings=settings)
        for location in locations:
            name, _, kind = location.partition(" ")
            job.add_argument(f"--{name}", required=True, metavar=kind or "TABLE")
        if "options" in settings:
            job.add_argument(
                "--once",
                action="store_true",
                help="process what has arrived, then stop",
            )
        for settings_type in settings.values():
            _add_settings(job, settings_type)
        return job

    namespace = "namespace NAMESPACE"
    landing = ("input-folder FOLDER", "schema-location", namespace)
    ledger = command(ledger_layers, *landing, options=StreamOptions)
    ledger.add_argument(
        "--strict", action="store_true", help="fail on an unreadable amount or time"
    )
    ledger.add_argument(
        "--add-new-columns",
        action="store_true",
        help="give columns to members that have none yet",
    )
    command(
        evolving_raw, "lines", "folder FOLDER", "schema-location", options=StreamOptions
    )
    command(ledger_dedup, "base", "target", options=StreamOptions)
    command(payment_layers, "payments", namespace)
    command(payment_totals, "payments", namespace, options=StreamOptions)

    enrichment = (
        "facts",
        "sessions",
        "attributions",
        "customers",
        "products",
        "target",
    )
    command(enrich_upsert, *enrichment, options=StreamOptions, timing=Timing)
    command(enrich_append, *enrichment, options=StreamOptions, timing=Timing)
    hook = command(record_hook, "source", "target", options=StreamOptions)
    hook.add_argument(
        "--function",
        type=pkgutil.resolve_name,
        default=unchanged,
        metavar="MODULE:NAME",
    )
    hook.add_argument(
        "--schema",
        metavar="DDL",
        help="the returned records' columns, if they differ from the input's",
    )
    command(
        monitor, "events", "health", "alerts", options=StreamOptions, limits=AlertLimits
    )

    sending = {"keys": KeyPolicy, "limits": BatchLimits, "retry": RetryPolicy}
    forward = command(
        cdc_forward,
        "frames",
        "sink LOCATION",
        namespace,
        options=StreamOptions,
        **sending,
    )
    forward.add_argument(
        "--sink-factory",
        type=pkgutil.resolve_name,
        default=FolderSink,
        metavar="MODULE:NAME",
        help="called with the session and --sink to make the sink; the default writes to a folder of shards",
    )
    forward.add_argument(
        "--slots",
        metavar="TABLE",
        help="start each slot at its confirmed position in this table",
    )
    forward.add_argument(
        "--max-inflight-bytes",
        type=int,
        default=MAX_INFLIGHT_BYTES,
        help="no larger record is sent",
    )
    command(cdc_frontier, "frames", "acks", "target", options=StreamOptions)
    command(cdc_volume, "frames", "target", options=StreamOptions)
    replica = command(cdc_apply, "frames", "target", options=StreamOptions)
    typed = command(
        cdc_typed_replicas, "frames", "folder FOLDER", options=StreamOptions
    )
    for job in (forward, replica, typed):
        job.add_argument(
            "--tables",
            nargs="+",
            metavar="SCHEMA.TABLE",
            help="only these source tables",
        )

    command(
        daily_append, "source", "target", "time-column COLUMN", options=StreamOptions
    )
    daily = command(compact_daily, "table", "time-column COLUMN")
    keyed = command(compact_keyed, "table")
    keyed.add_argument(
        "--kept-by",
        required=True,
        choices=_KEYED_TARGETS,
        help="the job that writes the table",
    )
    for job in (daily, keyed):
        job.add_argument(
            "--file-bytes",
            type=int,
            default=DEFAULT_FILE_BYTES,
            help="default: %(default)s",
        )

    report = command(query, "data-dir FOLDER", "output")
    report.add_argument(
        "name", type=_ready_made_query, help="PACKAGE.FUNCTION, such as cdc.slot_lag"
    )
    return parser


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """The chosen job with its settings, all checked before Spark starts."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "once", False):
        args.trigger = None
    try:
        for name, settings_type in args.settings.items():
            setattr(
                args,
                name,
                settings_type(
                    *(getattr(args, field.name) for field in fields(settings_type))
                ),
            )
    except ValueError as error:
        parser.error(str(error))
    return args


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job that the command line names."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s %(message)s")
    logging.getLogger("weirflow").setLevel(logging.INFO)
    args.run(
        SparkSession.getActiveSession()
        or build_session(f"weirflow {args.run.__name__}"),
        args,
    )
