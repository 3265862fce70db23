"""Edge-case rows for the input tables. All rows, including the malformed ones, are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import (
    timestamp_at,
    make_change_payload,
    make_data_frame,
    make_keepalive_frame,
)
from weirflow.sources.inputs import INPUT_SCHEMAS

LARGE_INT = 2**53 + 1
LATE_OFFSET_SECONDS = 20 * 86_400

_BODIES = [
    "{}",
    "   ",
    "\t",
    ' {"transaction_id":7,"customer_id":"","amount":"1e3","event_time":"2024-01-10 23:59:59.999999-00:30"} ',
    '{"transaction_id":"7","customer_id":"","amount":1000,"event_time":"2024-01-11T00:29:59.999999Z"}',
    '{"transaction_id":"007","customer_id":"odd","amount":"1e999","event_time":"2024-02-30"}',
    '{"transaction_id":"a","customer_id":"odd","amount":"NaN","event_time":"2024-01-10T24:00:00Z"}',
    '{"transaction_id":"b","customer_id":"odd","amount":[1],"event_time":20240110}',
    '{"transaction_id":1.5,"customer_id":true,"amount":-0.5}',
    '{"transaction_id":9223372036854775808,"customer_id":1}',
    '{"transaction_id":-9223372036854775808,"customer_id":{"id":1},"Amount":5,"a.b":1}',
    '{"transaction_id":"c","customer_id":"odd"} trailing',
    '{"transaction_id":"d","customer_id":"odd"},{"transaction_id":"e"}',
]

_PAYLOADS = [
    make_change_payload(
        "I",
        {"id": LARGE_INT, "total": 0.125, "paid": "true", "status": 3, "note": "a|b=c"},
    ),
    make_change_payload("U", {"id": 2, "note": None}, {"id": LARGE_INT}),
    make_change_payload("U", {"id": LARGE_INT}, {"id": 2}),
    make_change_payload("U", {"status": "kept"}, {"id": LARGE_INT}),
    make_change_payload("D", old={"id": 404}),
    make_change_payload("I", {"id": "é" * 239}),
    make_change_payload("I", {"id": "é" * 240}),
    make_change_payload("I", {"a": False}, pk=("a", "b"), table="pairs"),
    make_change_payload("I", {"id": 1}) + b"]",
    b'{"action":"I","table":"t","columns":[{"name":"id","value":1}],"pk":[{"name":"id","value":"own"}]}',
    b'{"action":"I","schema":"unknown","columns":[{"name":"id","value":1}],"pk":[{"name":"id"}]}',
    b'{"action":"U","schema":"s","table":"t","lsn":"ffffffff/0a","columns":{"name":"id"},"pk":[7,{"name":"id"}],'
    b'"identity":[{"name":"id","value":1},{"name":"id","value":2},{"name":"id"},{"name":1,"value":1},[]]}',
    b"{}",
]


def _make_progress_report(
    batch_id: object, input_rate: object, **overrides: object
) -> str:
    rates = {
        "processedRowsPerSecond": 1.0,
        "sources": [{"inputRowsPerSecond": input_rate}, 5, None],
    }
    return json.dumps(
        {"id": "odd", "runId": "odd", "batchId": batch_id, **rates, **overrides}
    )


_REPORTS = [
    *(_make_progress_report(batch_id, 1.0001) for batch_id in range(7)),
    _make_progress_report("-7.9", "NaN", durationMs={"triggerExecution": 45_000}),
    _make_progress_report(
        1e30, " 2e0 ", durationMs={"triggerExecution": "45001.5"}, name=3
    ),
    _make_progress_report(
        True, 1.0, durationMs=[1], stateOperators={"numRowsTotal": 4}
    ),
    _make_progress_report(0, 2.0, runId=12),
]

EDGE_CASE_ROWS = {
    "erp_landing": [
        *(
            (-1 - index, "odd.json", timestamp_at(0), body)
            for index, body in enumerate(_BODIES)
        ),
        (
            -100,
            "ODD.json",
            timestamp_at(LATE_OFFSET_SECONDS),
            "not even one object on this day",
        ),
    ],
    "raw_payments": [
        (
            -1,
            "odd",
            "0.005",
            "EUR",
            "succeeded",
            "2024-01-10 00:00:00+14",
            timestamp_at(0),
        ),
        (-2, "odd", "-0.005", None, None, "2024-01-10T00:00:60Z", timestamp_at(0)),
        (
            -3,
            "",
            "9999999999999999.995",
            "",
            "succeeded ",
            "2024-1-1",
            timestamp_at(LATE_OFFSET_SECONDS),
        ),
        (
            -4,
            " ",
            "+1.5E1",
            "EUR",
            "succeeded",
            None,
            datetime(2024, 1, 22, tzinfo=UTC),
        ),
    ],
    "fact_events": [
        (
            LARGE_INT,
            timestamp_at(0),
            LARGE_INT,
            None,
            None,
            float("nan"),
            timestamp_at(1),
        ),
        *[(-1, timestamp_at(120), -1, -1, -1, -0.0, timestamp_at(500))] * 3,
        (None, timestamp_at(120), -1, None, None, None, timestamp_at(121)),
        (-1, None, None, -1, None, None, timestamp_at(122)),
    ],
    "session_events": [
        *(
            (LARGE_INT, index, timestamp_at(offset), None, timestamp_at(40))
            for index, offset in enumerate((-30.000001, -30, 30, 30.000001))
        ),
        *[(-1, None, timestamp_at(119.999999), "", timestamp_at(120))] * 2,
        (None, 9, timestamp_at(0), "web", timestamp_at(0)),
    ],
    "attribution_events": [
        *(
            (LARGE_INT, -index, timestamp_at(offset), timestamp_at(50))
            for index, offset in enumerate((-0.000001, 0, 45, 45.000001), 1)
        ),
        (-1, None, timestamp_at(130), timestamp_at(131)),
        (None, 1, timestamp_at(120), timestamp_at(131)),
    ],
    "listener_events": [
        (-100 + index, timestamp_at(index), "progress", report)
        for index, report in enumerate(_REPORTS)
    ],
    "replication_frames": [
        *(
            (
                -100 + i,
                "odd",
                timestamp_at(-(i % 3) / 100),
                make_data_frame(i // 2 - 1, payload),
            )
            for i, payload in enumerate(_PAYLOADS)
        ),
        (
            -50,
            "odd",
            timestamp_at(1),
            make_data_frame(-1, _PAYLOADS[1], wal_start=-(2**63), clock=2**63 - 1),
        ),
        (
            -49,
            "odd",
            timestamp_at(1),
            make_keepalive_frame(2**40, clock=-(2**62), reply=2),
        ),
        (-48, "Odd", timestamp_at(1), b"x"),
    ],
    "publish_attempts": [
        (-100, "odd", 2, timestamp_at(3), False, "", None),
        (-99, "odd", 1, timestamp_at(1), False, "\nAccessDenied", None),
        (-99, "odd", 2, timestamp_at(0), False, None, None),
        (-98, "odd", 4, timestamp_at(1), True, None, None),
        (-97, "odd", 1, timestamp_at(2), False, None, "too large, but accepted"),
    ],
    "publish_acks": [
        (-3, "odd", -100, 0, timestamp_at(-5)),
        (-4, "odd", -99, None, timestamp_at(9)),
        (-5, "odd", None, None, timestamp_at(0)),
        *((-10 - index, "odd", None, -1, timestamp_at(0)) for index in range(4)),
    ],
    "replication_slots": [
        ("odd", False, "0/0 ", "00000000/1"),
        ("Odd", True, "x", "123456789/0"),
    ],
}


def write_with_edge_case_rows(source_dir: Path, target_dir: Path) -> None:
    """Copy the input tables to ``target_dir``, appending the edge-case rows."""
    for name in INPUT_SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_case_rows = [
            dict(zip(table.column_names, row, strict=True))
            for row in EDGE_CASE_ROWS.get(name, ())
        ]
        pq.write_table(
            pa.concat_tables(
                [table, pa.Table.from_pylist(edge_case_rows, table.schema)]
            ),
            target_dir / f"{name}.parquet",
        )
