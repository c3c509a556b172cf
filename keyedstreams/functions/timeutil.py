"""Time bucketing that does not depend on the session time zone.

Timestamps are UTC instants; days, hours and windows are aligned to the epoch
in UTC by working on microseconds since the epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / MICROS_PER_DAY).cast("int"))


def floor_time(ts, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` that holds ``ts``."""
    width = int(seconds * MICROS_PER_SECOND)
    micros = F.unix_micros(_c(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def whole_seconds_between(later, earlier) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    diff = F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))
    return F.floor(diff / MICROS_PER_SECOND).cast("bigint")


def millis_between(later, earlier) -> Column:
    """Milliseconds from ``earlier`` to ``later`` as a double."""
    return ((F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / 1000.0).cast("double")


def parse_interval_seconds(text: str) -> float:
    """Seconds in a duration such as '10 seconds', '5 minutes' or '1 hour'."""
    n, unit = text.split()
    unit = unit.lower().rstrip("s")
    scale = {"microsecond": 1e-6, "millisecond": 1e-3, "second": 1, "minute": 60,
             "hour": 3600, "day": 86400}[unit]
    return float(n) * scale


def just_under(text: str) -> str:
    """A duration one microsecond shorter, for session windows that also join rows exactly a gap apart."""
    return f"{round(parse_interval_seconds(text) * MICROS_PER_SECOND) - 1} microseconds"
