"""Tests for the value parsing functions. The malformed inputs are synthetic."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import create_df, collect_sorted_rows
from weirflow.functions import json_values, log_positions, numbers, times
from weirflow.session import overriding


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    """Assert that a column function maps each key of ``cases`` to its value, with and without ANSI mode."""

    def assert_cases(column_func, cases, input_type="string"):
        input_df = create_df(spark, f"place int, value {input_type}", enumerate(cases))
        actual_rows = collect_sorted_rows(
            input_df.select("place", column_func(F.col("value")))
        )
        assert {case: value for case, (_, value) in zip(cases, actual_rows)} == cases

    with overriding(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_cases


def test_read_double_accepts_only_decimal_notation(check):
    invalid_inputs = [
        "",
        "1,204.50",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "--4",
        "1e999",
        "\t1",
        "1\n",
        "٣",
        None,
    ]
    check(
        numbers.read_double,
        {" +1.5 ": 1.5, "-2E2": -200.0, "1e-999": 0.0} | dict.fromkeys(invalid_inputs),
    )


def test_read_decimal_rounds_half_away_from_zero(check):
    cases = {
        "0.005": Decimal("0.01"),
        "-30.275": Decimal("-30.28"),
        " 1e2 ": Decimal(100),
        "1e-999999999": Decimal(0),
    }
    check(
        numbers.read_decimal,
        cases | dict.fromkeys(["9999999999999999.995", "1e999999999", "n/a"]),
    )


def test_read_whole_number_truncates_toward_zero_without_precision_loss(check):
    cases = {
        "7.9": 7,
        "-7.9": -7,
        "1.5e3": 1500,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
    }
    check(numbers.read_whole_number, cases)


def test_plain_decimal_expands_exponents_and_strips_redundant_zeros(check):
    digits = "1234567890" * 5
    cases = {
        "1e3": "1000",
        "1.50E+1": "15",
        "-1.5e-3": "-0.0015",
        "0.01e2": "1",
        "-0.0e5": "0",
        "0e99999999999": "0",
    }
    cases |= {
        "1e1001": "1" + "0" * 1001,
        "25e-200001": "0." + "0" * 199_999 + "25",
        "100.10": "100.1",
    }
    check(
        numbers.plain_decimal, cases | {digits: digits, f"{digits}.500": f"{digits}.5"}
    )


def test_plain_decimal_raises_when_result_exceeds_max_string_length(spark):
    literals_df = create_df(spark, "literal string", [("1e99999999999",)])

    with pytest.raises(PySparkException, match="Too many digits"):
        literals_df.select(numbers.plain_decimal(F.col("literal"))).collect()


def test_read_time_defaults_to_utc(check):
    cases = {
        "2024-01-05": datetime(2024, 1, 5, tzinfo=UTC),
        "2024-01-05 01:02:03.000004": datetime(2024, 1, 5, 1, 2, 3, 4, tzinfo=UTC),
        "2024-01-05T01:00:00+05:30": datetime(2024, 1, 4, 19, 30, tzinfo=UTC),
        "2024-01-05T01:00:00-08": datetime(2024, 1, 5, 9, tzinfo=UTC),
    }
    invalid_inputs = [
        "2023-02-29",
        "2024-01-05T24:00:00",
        "2024-01-05T01:02",
        "2024",
        "0000-01-01",
        "now",
        "2024-01-05\n",
    ]
    check(times.read_time, cases | dict.fromkeys(invalid_inputs))


def test_utc_date_handles_timestamps_before_and_after_epoch(check):
    timestamps = [
        datetime(2024, 1, 5, 23, 59, 59, 999999, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    check(
        times.utc_date,
        dict(zip(timestamps, [date(2024, 1, 5), date(1969, 12, 31)])),
        "timestamp",
    )


def test_lsn_round_trips_through_text(check):
    text_by_lsn = {
        0: "0/0",
        2**32 + 171: "1/AB",
        2**63 - 1: "7FFFFFFF/FFFFFFFF",
        -1: "FFFFFFFF/FFFFFFFF",
    }
    check(log_positions.lsn_text, text_by_lsn, "bigint")
    edge_cases = {"001/00ab": 2**32 + 171} | dict.fromkeys(
        ["1/", " 1/1", "1/1/1", "123456789/0", "G/0"]
    )
    check(
        log_positions.read_lsn,
        {text: lsn for lsn, text in text_by_lsn.items()} | edge_cases,
    )


def test_with_json_object_accepts_only_a_single_valid_object(spark):
    valid_inputs = [b'{"a":1}', b' \t{"a":1}\r\n', '{"a":1,"b":"�"}'.encode()]
    invalid_inputs = [
        b"",
        b"[1]",
        b"null",
        b'{"a":1} x',
        b'{"a":1}]',
        b'{"a":1},0]',
        b'{"a":1}{"a":1}',
        b'{"a":1,}',
    ]
    invalid_inputs += [
        b"{'a':1}",
        b'{"a":NaN}',
        b'{"a":1',
        b'{"a":1,"b":"\xff"}',
        b'{"a":1,"b":"\xed\xa0\x80"}',
    ]
    over_limit_values = [b"[" * 1001 + b"]" * 1001, b"1" * 1001]
    valid_inputs += [b'{"a":1,"b":%s}' % value for value in over_limit_values]
    invalid_inputs += [
        text.replace(b"{", b'{"c":%s,' % over_limit_values[0], 1)
        for text in invalid_inputs
    ]
    input_df = create_df(
        spark, "text binary", [(text,) for text in valid_inputs + invalid_inputs]
    )

    parsed_df = json_values.with_json_object(
        input_df, "object", F.col("text").cast("string"), "struct<a:int>"
    )

    assert collect_sorted_rows(parsed_df.dropna().select("text", "object.a")) == sorted(
        (text, 1) for text in valid_inputs
    )


def test_json_value_types_are_preserved(check):
    def compose_with_parse_json(column_func):
        return lambda text: column_func(F.parse_json(text))

    json_types = {
        "7": "integer",
        "7.0": "number",
        "7e0": "number",
        '"7"': "string",
        "true": "boolean",
        "null": "null",
    }
    check(
        compose_with_parse_json(json_values.json_type),
        json_types | {"[]": "array", "{}": "object", str(2**63): "number"},
    )
    check(
        compose_with_parse_json(json_values.as_identifier),
        dict.fromkeys(json_types) | {"7": "7", '"7"': "7"},
    )
