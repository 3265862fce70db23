"""UTC timestamp and date functions that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from weirflow.functions.numbers import floor_divide

MICROS_PER_SECOND = 1_000_000

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::\d\d)?)"


def read_time(text: Column) -> Column:
    """Parse an ISO date with optional time and offset (default UTC) as a timestamp; null if invalid."""
    text_with_offset = (
        F.when(
            text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"), text
        )
        .when(
            text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}\z"), F.concat(text, F.lit("Z"))
        )
        .when(text.rlike(rf"{_DATE_PATTERN}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return text_with_offset.try_cast("timestamp")


def get_period_index(time: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``time``, counted from the Unix epoch."""
    return floor_divide(F.unix_micros(time), period_seconds * MICROS_PER_SECOND)


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(get_period_index(time, 86_400).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(get_period_index(time, 3_600), F.lit(24))


def audit_time(fixed_time: datetime | None = None) -> Column:
    """Return the audit timestamp: the current time, or ``fixed_time`` for a reproducible run."""
    return F.current_timestamp() if fixed_time is None else F.lit(fixed_time)
