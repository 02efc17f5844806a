"""Event-time parsing and local-time helpers.

Readings carry their event time as ISO-8601 text.  Agents normally send
``2026-02-10T03:04:05.678Z``; some send a ``+08:00`` offset, no fraction, or a
space and no zone (taken as UTC).  Anything else (empty, ``N/A``, impossible
dates, other layouts) parses to null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T' or space, time, optional fraction, optional 'Z' or +hh:mm offset.
ISO_8601_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"

DEFAULT_ZONE = "Asia/Taipei"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(text: Column | str) -> Column:
    """ISO-8601 text to a UTC timestamp; null when the text is not ISO-8601.

    The session zone must be UTC so that text without a zone reads as UTC.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_8601_PATTERN), t.try_cast("timestamp"))


def local_wall_clock(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """The wall-clock time in ``zone`` of a UTC instant (under a UTC session)."""
    return F.from_utc_timestamp(_col(ts), zone)


def local_date(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Calendar date of ``ts`` in ``zone``."""
    return F.to_date(local_wall_clock(ts, zone))


def local_time_of_day_us(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Microseconds since local midnight in ``zone``."""
    return F.pmod(F.unix_micros(local_wall_clock(ts, zone)), F.lit(MICROS_PER_DAY))


def local_text(text: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Event-time text as local ``yyyy-MM-dd HH:mm:ss``.

    Empty text gives null; text that is not ISO-8601 passes through unchanged.
    """
    t = _col(text)
    parsed = event_time(t)
    return (F.when(t == "", F.lit(None).cast("string"))
            .when(parsed.isNotNull(), F.date_format(local_wall_clock(parsed, zone), "yyyy-MM-dd HH:mm:ss"))
            .otherwise(t))


def iso_millis_text(ts: Column | str) -> Column:
    """A UTC timestamp printed as ``yyyy-MM-ddTHH:mm:ss.SSSZ``."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, with fractions."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def floor_to_minutes(ts: Column | str, step_min: int) -> Column:
    """Floor to a multiple of ``step_min`` minutes within the hour.

    ``step_min`` must divide 60, so whole-hour alignment equals epoch alignment.
    """
    if step_min <= 0 or 60 % step_min:
        raise ValueError("step_min must be a positive divisor of 60")
    step_us = step_min * 60_000_000
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step_us)))
