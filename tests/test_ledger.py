"""Tests for the ledger jobs across files, micro-batches and restarts. The malformed lines are synthetic."""

import json
import logging
from collections import defaultdict
from contextlib import ExitStack, suppress
from dataclasses import replace
from datetime import UTC, date, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    StreamingSource,
    timestamp_at,
    create_df,
    collect_sorted_rows,
    fetch_sql_rows,
)
from weirflow.operators.expectations import Expectation
from weirflow.plans.ledger import audits, layers, queries, sql
from weirflow.plans.ledger.jobs import (
    EvolvingRawTable,
    LedgerJob,
    merge_into_summary,
    start_dedup,
    summary_table,
)
from weirflow.session import overriding
from weirflow.sources import json_lines
from weirflow.sources.inputs import load
from weirflow.sources.landed_schema import EvolvingSchema
from weirflow.sources.tables import Table
from weirflow.streaming.runner import await_query


def make_transaction_json(
    transaction_id, customer_id, amount, event_time=None, **extra_fields
):
    fields = {
        "transaction_id": transaction_id,
        "customer_id": customer_id,
        "amount": amount,
        "event_time": event_time,
    }
    return json.dumps(fields | extra_fields)


def create_landing_df(spark, *bodies):
    return create_df(
        spark,
        "erp_landing",
        [
            (line_id, "a.json", timestamp_at(0), body)
            for line_id, body in enumerate(bodies)
        ],
    )


def test_job_resumes_with_stored_schema_and_processes_each_file_once(
    spark, tmp_path, once
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_job():
        job = LedgerJob(
            spark,
            str(landing_dir),
            f"{tmp_path}/schema",
            f"{tmp_path}/tables",
            once,
            timestamp_at(0),
        )
        return job, [report.counts for report in job.run()]

    first_batch = [
        make_transaction_json(1, 7, 999.5, "2024-01-02T10:00:00Z", site=3),
        make_transaction_json(None, 7, -1),
        make_transaction_json("t", None, 1),
        '{"cut',
        "",
    ]
    (landing_dir / "1.json").write_text("\n".join(first_batch))
    _, counts = run_job()
    assert counts[1] == {
        "rows_checked": 3,
        "non_null_transaction_id": 1,
        "non_negative_amount": 1,
    }
    assert counts[2] == {"rows_checked": 2, "non_null_customer_id": 1}
    assert counts[3] == {"rows_checked": 1, "event_date_present": 0}

    second_batch = [
        make_transaction_json(
            "2", "7", "1000", "2024-01-03T01:00:00+02", site="north", extra=[1]
        ),
        make_transaction_json(3, 8, "n/a", "soon"),
    ]
    (landing_dir / "2.json").write_text("\r\n".join(second_batch))
    run_job()
    job, counts = run_job()

    assert not any(counts)
    assert collect_sorted_rows(job.summary.read()) == [
        ("7", date(2024, 1, 2), 2, 1999.5, timestamp_at(-7 * 86_400 - 3600), True),
        ("8", date(2024, 1, 10), 1, None, timestamp_at(0), None),
    ]
    staging_df = (
        job.staging.read()
        .filter("customer_id = '7'")
        .select("site", F.to_json("_rescued"))
    )
    assert collect_sorted_rows(staging_df) == [
        (None, '{"/site":"\\"north\\"","/extra":"[1]"}'),
        (3, "{}"),
    ]


def test_job_defers_schema_inference_on_empty_directory_and_adds_columns_when_enabled(
    spark, tmp_path, once
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_raw_layer(**job_kwargs):
        job = LedgerJob(
            spark,
            str(landing_dir),
            f"{tmp_path}/schema",
            f"{tmp_path}/tables",
            once,
            **job_kwargs,
        )
        await_query(job.start_raw())
        return job.raw.read_or_empty()

    assert run_raw_layer().isEmpty()
    (landing_dir / "1.json").write_text(
        make_transaction_json(1, 1, 1, site={"floor": 3})
    )
    assert ("site", "struct<floor:bigint>") in run_raw_layer().dtypes
    (landing_dir / "2.json").write_text(
        make_transaction_json(2, 1, 1, site={"rooms": [1.5]}, rush=True)
    )

    actual_df = run_raw_layer(add_new_columns=True).select(
        "transaction_id", "site.floor", "site.rooms", "rush"
    )
    assert collect_sorted_rows(actual_df) == [
        ("1", 3, None, None),
        ("2", None, [1.5], True),
    ]


def test_all_four_layers_run_concurrently_with_processing_time_trigger(
    spark, tmp_path, once
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    options = replace(once, trigger="200 milliseconds")
    job = LedgerJob(
        spark,
        str(landing_dir),
        f"{tmp_path}/schema",
        f"{tmp_path}/tables",
        options,
        timestamp_at(0),
    )
    (landing_dir / "1.json").write_text(make_transaction_json(1, "a", 1))

    with ExitStack() as stack:
        layer_queries = list(job.start_layers())
        for query in layer_queries:
            stack.callback(query.stop)
        (tmp_path / "2.json").write_text(make_transaction_json(2, "a", 2))
        (tmp_path / "2.json").rename(landing_dir / "2.json")
        for query in layer_queries:
            query.processAllAvailable()

    assert collect_sorted_rows(
        job.summary.read().select("transaction_count", "total_amount")
    ) == [(2, 3.0)]


def test_first_non_empty_schema_is_persisted(spark, tmp_path):
    schema_table = Table(spark, f"{tmp_path}/schema")

    for body in ("{}", '{"first":1}', '{"later":1}'):
        schema_df = json_lines.load_or_infer_schema(
            create_landing_df(spark, body), schema_table
        )

    assert collect_sorted_rows(schema_df) == [("first", "bigint", 1, 0)]


def test_every_json_field_gets_a_column_regardless_of_count_or_name(spark, tmp_path):
    edge_case_fields = {
        "a.b": 1,
        "x`y": True,
        "Size": 2,
        "size": 3,
        "ingested_at": 4,
        "": 5,
    }
    lines_df = create_landing_df(
        spark, json.dumps(edge_case_fields | {f"m{i}": "text" for i in range(504)})
    ).select("body")
    schema = EvolvingSchema(
        Table(spark, f"{tmp_path}/schema"), reserved=("ingested_at",)
    )

    record = schema.extend(lines_df, date.min).parse(lines_df).first().asDict()

    assert record.pop("_rescued") == {}
    assert len(record) == 510
    expected = {
        "a.b": 1,
        "x`y": True,
        "Size_2": 2,
        "size": 3,
        "ingested_at_2": 4,
        "_": 5,
    }
    assert {
        name: value for name, value in record.items() if value != "text"
    } == expected


@pytest.mark.parametrize("depth", [1001, 50_000])
def test_deeply_nested_line_is_accepted_and_preserved(spark, tmp_path, depth):
    lines_df = create_landing_df(
        spark,
        make_transaction_json(1, 1, 1, deep="@").replace(
            '"@"', '{"in":' * depth + "7" + "}" * depth
        ),
    )

    fields = EvolvingSchema(Table(spark, f"{tmp_path}/schema"), max_depth=3).extend(
        lines_df, date.min
    )

    assert audits.find_rejected_lines(lines_df).isEmpty()
    json_beyond_depth_limit = json.dumps(
        '{"in":' * (depth - 998) + "7" + "}" * (depth - 998)
    )
    assert collect_sorted_rows(fields.parse(lines_df).select("deep.in.in")) == [
        ('{"in":' * 996 + json_beyond_depth_limit + "}" * 996,)
    ]


def compute_expected_schema_evolution(records_by_week):
    """Yield the expected ``schema_evolution`` entry for each non-null value in ``{week_start: {line_id: record}}``."""
    type_checks = {
        "bigint": lambda value: type(value) is int and -(2**63) <= value < 2**63,
        "double": lambda value: type(value) in (int, float),
        "boolean": lambda value: type(value) is bool,
        "struct": lambda value: type(value) is dict,
        "array": lambda value: type(value) is list,
        "string": lambda value: True,
    }
    fields = {}
    for week_start, records in sorted(records_by_week.items()):
        parents = [(line_id, (), "", value) for line_id, value in records.items()]
        while parents:
            occurrences_by_path = defaultdict(list)
            for line_id, path, pointer, parent in parents:
                for key, value in (
                    parent.items() if type(parent) is dict else enumerate(parent)
                ):
                    escaped_key = str(key).replace("~", "~0").replace("/", "~1")
                    if value is not None:
                        name = key if type(parent) is dict else None
                        occurrences_by_path[*path, name].append(
                            (line_id, f"{pointer}/{escaped_key}", value)
                        )
            parents = []
            for path, occurrences in occurrences_by_path.items():
                narrowest_type = next(
                    name
                    for name, matches_type in type_checks.items()
                    if all(matches_type(value) for *_, value in occurrences)
                )
                data_type, added_week = fields.setdefault(
                    path, (narrowest_type, week_start)
                )
                for line_id, pointer, value in occurrences:
                    yield (line_id, pointer), (
                        data_type,
                        added_week,
                        not type_checks[data_type](value),
                    ), value
                    if data_type in ("struct", "array") and type_checks[data_type](
                        value
                    ):
                        parents.append((line_id, path, pointer, value))


def test_schema_evolution_keeps_all_values_with_type_inferred_in_first_seen_week(
    spark, data_dir, tmp_path
):
    bodies = [
        '{"hollow":{},"lists":[[],null],"a/b":{"c~":1,"C~":"x"},"mixed":1,"line_id":1,"late":null}',
        '{"hollow":{"inner":{}},"lists":[[{}],3],"a/b":{"c~":1.5,"new":[true,0]},"mixed":{"deep":1},"late":2.5}',
        '{"hollow":{"inner":{"leaf":1}},"lists":[[{"0":"x"},{}],[]],"a/b":[],"late":2,"line_id":{}}',
    ]
    extra_rows = [
        (10**9 + week, "x.json", timestamp_at(week * 7 * 86_400), body)
        for week, body in enumerate(bodies)
    ]
    lines_df = load(spark, data_dir, "erp_landing").union(
        create_df(spark, "erp_landing", extra_rows)
    )
    lines_df.write.parquet(f"{tmp_path}/erp_landing.parquet")
    records_by_week = defaultdict(dict)
    for line_id, _, landed_at, body in collect_sorted_rows(lines_df):
        with suppress(ValueError):
            if type(value := json.loads(body, parse_constant=int)) is dict:
                landed_date = landed_at.astimezone(UTC).date()
                records_by_week[landed_date - timedelta(landed_date.weekday())][
                    line_id
                ] = value

    actual_rows = collect_sorted_rows(queries.schema_evolution(spark, str(tmp_path)))

    for row, (key, field, value) in zip(
        actual_rows,
        sorted(compute_expected_schema_evolution(records_by_week)),
        strict=True,
    ):
        assert row[:5] == key + field
        data_type, _, is_rescued = field
        expected = dict.fromkeys(("bigint", "double", "boolean", "string"))
        if data_type == "string":
            expected[data_type] = (
                str(value) if type(value) in (str, int) else row[8] or "some spelling"
            )
        elif data_type in expected and not is_rescued:
            expected[data_type] = float(value) if data_type == "double" else value
        assert row[5:] == tuple(expected.values())


def test_single_large_file_is_partitioned_evenly_across_cores(spark, tmp_path, once):
    source = StreamingSource(spark, tmp_path / "in", "erp_landing")
    row_count = 6000
    source.add(
        *(
            (i, "a.json", timestamp_at(0), json.dumps({"number": i}))
            for i in range(row_count)
        )
    )
    raw_table = EvolvingRawTable(spark, f"{tmp_path}/raw", f"{tmp_path}/schema")

    await_query(raw_table.follow(source.table.stream(), once))

    assert collect_sorted_rows(raw_table.read().select("line_id", "number")) == [
        (i, i) for i in range(row_count)
    ]
    parallelism = spark.sparkContext.defaultParallelism
    rows_per_file = [
        count
        for _, count in collect_sorted_rows(
            raw_table.read().groupBy(F.input_file_name()).count()
        )
    ]
    assert rows_per_file == pytest.approx(
        [row_count / parallelism] * parallelism, rel=0.1
    )


def test_strict_mode_raises_on_cast_failures_but_allows_nulls(spark):
    null_amount_df = create_landing_df(spark, make_transaction_json(1, 1, None))
    invalid_amount_df = create_landing_df(spark, make_transaction_json(1, 1, "12,75"))

    assert audits.find_cast_failures(null_amount_df, strict=True).isEmpty()
    assert (
        len(
            collect_sorted_rows(
                layers.build_base_layer(
                    layers.build_raw_layer(null_amount_df), strict=True
                )
            )
        )
        == 1
    )
    with pytest.raises(audits.CastFailureError):
        audits.find_cast_failures(invalid_amount_df, strict=True)
    with pytest.raises(PySparkException, match="Unreadable amount: 12,75"):
        layers.build_base_layer(
            layers.build_raw_layer(invalid_amount_df), strict=True
        ).collect()


def test_expectation_report_accepts_custom_rules(spark):
    lines_df = create_landing_df(
        spark,
        make_transaction_json(1, 1, 5),
        make_transaction_json(2, 1, 50),
        make_transaction_json(3, 1, 500),
    )
    amount_rule = Expectation("small", "amount < 100", "drop")
    count_rule = Expectation("quiet", "transaction_count < 2")

    report_df = audits.build_expectation_report(
        lines_df, [amount_rule], [Expectation("tiny", "amount < 10")], [count_rule]
    )

    counts_df = report_df.select("rule_name", "checked_count", "failed_count")
    assert collect_sorted_rows(counts_df) == [
        ("quiet", 1, 1),
        ("small", 3, 1),
        ("tiny", 2, 1),
    ]


def test_dedup_drops_duplicates_across_restart_and_keeps_corrections(
    spark, tmp_path, once
):
    schema = (
        "transaction_id string, amount double, customer_id string, event_time timestamp"
    )
    source = StreamingSource(spark, tmp_path / "in", schema)
    target = Table(spark, f"{tmp_path}/out")

    for rows in (
        [("a", 0.0), ("a", 0.0), ("b", None)],
        [("a", -0.0), ("b", None), ("a", 2.0)],
    ):
        source.add(*((*row, None, timestamp_at(0)) for row in rows))
        await_query(start_dedup(source.table.stream(), target, once))

    actual_df = target.read().select("micro_batch", "transaction_id", "amount")
    assert collect_sorted_rows(actual_df) == [
        (0, "a", 0.0),
        (0, "b", None),
        (1, "a", 2.0),
    ]


def test_merge_into_summary_preserves_unmatched_rows(spark, tmp_path):
    def create_staging_df(*bodies):
        return layers.build_staging_layer(
            layers.build_base_layer(
                layers.build_raw_layer(
                    create_landing_df(spark, *bodies), timestamp_at(0)
                )
            )
        )

    summary = summary_table(Table(spark, f"{tmp_path}/summary"))

    merge_into_summary(
        create_staging_df(
            make_transaction_json(1, "a", 1), make_transaction_json(2, "b", 2)
        ),
        summary,
    )
    changes_df = merge_into_summary(
        create_staging_df(make_transaction_json(3, "b", None)), summary
    )

    assert collect_sorted_rows(
        changes_df.select("customer_id", "merge_action", "previous_count")
    ) == [("b", "updated", 1)]
    actual_df = summary.read().select(
        "customer_id", "transaction_count", "total_amount"
    )
    assert collect_sorted_rows(actual_df) == [("a", 1, 1.0), ("b", 2, 2.0)]


def test_watermarked_summary_drops_only_late_rows(spark, data_dir, duck):
    bounds_sql = f"""{sql.LAYERS_CTE},
        timed AS (SELECT *, coalesce(own_time, landed_at) AS moment FROM staging),
        judged AS (SELECT *, moment > max(moment) OVER (ORDER BY landed_at) - INTERVAL 48 HOUR AS in_time FROM timed)
        SELECT customer_id, moment::DATE, count(*) FILTER (in_time), count(*), sum(amount), max(moment),
            bool_or(is_high_value)
        FROM judged GROUP BY ALL"""

    summary_by_key = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.summary_watermarked(spark, data_dir))
    }

    for (
        customer_id,
        event_date,
        on_time_count,
        total_count,
        total_amount,
        *other_aggregates,
    ) in fetch_sql_rows(duck, bounds_sql):
        actual = summary_by_key.pop((customer_id, event_date), (0,))
        assert on_time_count <= actual[0] <= total_count
        if actual[0] == total_count:
            assert actual == (
                total_count,
                pytest.approx(total_amount),
                *other_aggregates,
            )
    assert not summary_by_key


@pytest.mark.parametrize("tasks", ["1", "3"])
def test_watermarked_summary_closes_expired_windows_and_logs_dropped_rows(
    spark, tmp_path, caplog, tasks
):
    event_dates = ["2024-01-01", "2024-01-09", "2024-01-01", "2024-01-01", "2024-01-08"]
    rows = [
        (i, "a.json", timestamp_at(i), make_transaction_json(i, 1, 1, event_date))
        for i, event_date in enumerate(event_dates)
    ]
    create_df(spark, "erp_landing", rows).write.parquet(
        f"{tmp_path}/erp_landing.parquet"
    )

    with (
        caplog.at_level(logging.INFO, "weirflow"),
        overriding(spark, {"spark.sql.shuffle.partitions": tasks}),
    ):
        summary_df = queries.summary_watermarked(
            spark, str(tmp_path), step=timedelta(seconds=2)
        )

    assert collect_sorted_rows(
        summary_df.select(F.dayofmonth("event_date"), "transaction_count")
    ) == [(1, 1), (8, 1), (9, 1)]
    assert "2 of 5 transactions were dropped as late." in caplog.messages
