"""Log sequence numbers (LSNs): 64-bit positions in a database's write-ahead log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LSN_PATTERN = r"\A[0-9A-Fa-f]{1,8}/[0-9A-Fa-f]{1,8}\z"


def read_int64(data: Column, offset: int) -> Column:
    """Decode a signed big-endian 64-bit integer from ``data`` at the zero-based byte ``offset``."""
    return F.conv(F.hex(F.substring(data, offset + 1, 8)), 16, -10).try_cast("bigint")


def lsn_text(lsn: Column) -> Column:
    """Format an LSN as the database does: two 32-bit halves in uppercase hex, separated by a slash."""
    return F.concat(
        F.hex(F.shiftrightunsigned(lsn, 32)),
        F.lit("/"),
        F.hex(lsn.bitwiseAND(0xFFFFFFFF)),
    )


def read_lsn(text: Column) -> Column:
    """Parse an LSN string into an integer, ignoring case and zero padding; null if invalid."""
    high, low = (
        F.conv(F.substring_index(text, "/", side), 16, 10).cast("bigint")
        for side in (1, -1)
    )
    return F.when(text.rlike(_LSN_PATTERN), F.shiftleft(high, 32).bitwiseOR(low))
