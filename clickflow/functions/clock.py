"""Clock arithmetic on epoch milliseconds.

Windows, hours and batches are computed from epoch milliseconds, so results
never depend on the session time zone.  Calendar dates in a named zone go
through ``convert_timezone`` from the session zone, which is equally
zone-independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 86_400_000
CHINA_ZONE = "Asia/Shanghai"
#: First and last millisecond of the years 1 to 9999, which timestamps can show.
_FIRST_MS, _LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def epoch_ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def from_ms(ms: Column) -> Column:
    """The timestamp, or null where none can hold it."""
    return F.when(ms.between(_FIRST_MS, _LAST_MS), F.timestamp_millis(ms))


def floor_ms(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned bucket ``[k*size, (k+1)*size)`` holding ``ms``."""
    return bucket_index(ms, size_ms) * F.lit(size_ms)


def bucket_index(ms: Column, size_ms: int) -> Column:
    """Exact for all 64-bit numbers: the remainder is taken off before the division."""
    whole = F.try_subtract(ms, F.pmod(ms, F.lit(size_ms)))
    return F.call_function("div", whole, F.lit(size_ms))


def window_start(ts: Column, size_ms: int) -> Column:
    return from_ms(floor_ms(epoch_ms(ts), size_ms))


def utc_hour(ts: Column) -> Column:
    return window_start(ts, HOUR_MS)


def local_date(ts: Column, zone: str = CHINA_ZONE) -> Column:
    """The calendar date of instant ``ts`` in ``zone``."""
    return F.convert_timezone(F.current_timezone(), F.lit(zone), ts.cast("timestamp_ntz")).cast("date")


def utc_date(ts: Column) -> Column:
    return local_date(ts, "UTC")
