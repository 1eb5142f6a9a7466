"""Event-time expressions.

Readings carry event time as Unix seconds in a double, sometimes with
milliseconds.  ``timestamp_seconds`` truncates (1709511718.995 would become
.994999), so the seconds are scaled and rounded to the nearest microsecond
first.  Day and hour boundaries are computed from the instant itself, so they are
UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds_to_timestamp(seconds) -> Column:
    """Unix seconds (double) -> timestamp, rounded to the microsecond.

    Null stays null; so do NaN and values beyond the timestamp range, which
    would otherwise fail the whole job under ANSI casts.
    """
    return F.timestamp_micros(F.round(_col(seconds) * F.lit(MICROS)).try_cast("bigint"))


def event_time(seconds="timestamp") -> Column:
    return epoch_seconds_to_timestamp(seconds)


def micros(ts) -> Column:
    """Timestamp -> microseconds since the epoch (bigint)."""
    return F.unix_micros(_col(ts))


def utc_day(ts) -> Column:
    """UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(86_400 * MICROS)).cast("int"))


def utc_hour_of_day(ts) -> Column:
    """Hour of the UTC day (0-23) of an instant, whatever the session time zone."""
    return F.pmod(F.floor(micros(ts) / F.lit(3600 * MICROS)), F.lit(24)).cast("int")


def floor_to(ts, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` that holds ``ts``."""
    step = seconds * MICROS
    return F.timestamp_micros(F.floor(micros(ts) / F.lit(step)).cast("bigint") * F.lit(step))


def hour_start(ts) -> Column:
    return floor_to(ts, 3600)


def plus_seconds(ts, seconds: float) -> Column:
    return F.timestamp_micros(micros(ts) + F.lit(int(round(seconds * MICROS))))


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds, as a double."""
    return (micros(later) - micros(earlier)) / F.lit(float(MICROS))
