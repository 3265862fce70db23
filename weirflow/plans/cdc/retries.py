"""Error classification and retry backoff for publish failures.

The publisher applies these rules in Python at send time. The audits apply them to the attempt log as
column expressions.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Non-retriable sink errors are identified by exact error code, by code prefix, or by a substring
# of the lowercased error message.
PERMANENT_CODES = ("ValidationException", "InvalidArgumentException")
PERMANENT_CODE_PREFIXES = ("AccessDenied", "ResourceNotFound")
PERMANENT_PHRASES = (
    "validation",
    "access denied",
    "resource not found",
    "too large",
    "exceeds the maximum",
    "must be less than",
    "1 mb",
    "1mib",
)

JITTER = (0.8, 1.2)


def is_retriable(code: str | None, message: str | None) -> bool:
    """Return whether a failure is retriable. Unknown errors are treated as retriable."""
    code, message = (code or "").strip(), (message or "").lower()
    is_permanent_code = code in PERMANENT_CODES or code.startswith(
        PERMANENT_CODE_PREFIXES
    )
    return not (
        is_permanent_code or any(phrase in message for phrase in PERMANENT_PHRASES)
    )


def is_retriable_expr(code: Column, message: Column) -> Column:
    """Build the column expression equivalent of ``is_retriable``."""
    permanent_code_pattern = rf"(?U)\A\s*(?:{'|'.join(PERMANENT_CODE_PREFIXES)}|(?:{'|'.join(PERMANENT_CODES)})\s*\z)"
    return ~F.coalesce(
        code.rlike(permanent_code_pattern)
        | F.lower(message).rlike("|".join(PERMANENT_PHRASES)),
        F.lit(False),
    )


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff from ``backoff_ms`` to ``max_backoff_ms``. ``max_attempts`` includes the first attempt."""

    max_attempts: int = 3
    backoff_ms: int = 100
    max_backoff_ms: int = 5_000

    def __post_init__(self) -> None:
        if self.max_attempts < 1:
            raise ValueError("max_attempts must be at least 1.")
        if self.backoff_ms < 0 or self.max_backoff_ms < 0:
            raise ValueError("Retry delays cannot be negative.")

    def wait_seconds(self, failed_attempt: int) -> float:
        """Return the backoff after a failed attempt, with jitter so that tasks do not retry simultaneously."""
        return (
            min(self.max_backoff_ms, self.backoff_ms << (failed_attempt - 1))
            * random.uniform(*JITTER)
            / 1000
        )

    def wait_bounds_us(self, failed_attempt: Column) -> list[Column]:
        """Return the lower and upper bounds of ``wait_seconds``, in microseconds."""
        delay_us = 1000 * F.least(
            F.lit(self.max_backoff_ms), self.backoff_ms * F.pow(2, failed_attempt - 1.0)
        )
        return [F.round(delay_us * factor).cast("bigint") for factor in JITTER]
