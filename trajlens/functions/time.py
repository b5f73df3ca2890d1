"""Time expressions on ``timestamp_ntz`` columns that never depend on the session zone.

Points carry wall-clock times (``timestamp_ntz``).  Flooring and epoch
conversion go through integer microseconds since 1970-01-01 00:00, which keeps
every expression inside whole-stage code generation and independent of
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def epoch() -> Column:
    """1970-01-01 00:00:00 as a ``timestamp_ntz`` literal."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def to_micros(ts: Column) -> Column:
    """Microseconds from the epoch to a wall-clock time."""
    return F.timestamp_diff("MICROSECOND", epoch(), ts)


def from_micros(micros: Column) -> Column:
    """Wall-clock time a number of microseconds after the epoch."""
    return F.timestamp_add("MICROSECOND", micros, epoch())


def from_epoch_seconds(seconds: Column) -> Column:
    """Epoch seconds as a UTC wall-clock time; no zone offset is applied."""
    return F.timestamp_add("SECOND", seconds, epoch())


def parse_wallclock(text: Column, pattern: str) -> Column:
    """Parse text as a wall-clock time; text that does not match gives null.

    The text is parsed as if in UTC and shifted onto the ``timestamp_ntz``
    axis, so a time that falls in a daylight-saving gap of the session zone
    still parses to exactly the written digits.
    """
    instant = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))
    return from_micros(F.unix_micros(instant))


def parse_utc_text(text: Column, pattern: str) -> Column:
    """Parse text that carries its own offset (pattern with ``Z``) to a UTC wall-clock time."""
    return from_micros(F.unix_micros(F.try_to_timestamp(text, F.lit(pattern))))


_UNITS = {
    "us": 1, "microsecond": 1, "microseconds": 1,
    "ms": 1000, "millisecond": 1000, "milliseconds": 1000,
    "s": MICROS_PER_SECOND, "sec": MICROS_PER_SECOND, "second": MICROS_PER_SECOND,
    "seconds": MICROS_PER_SECOND,
    "t": 60 * MICROS_PER_SECOND, "min": 60 * MICROS_PER_SECOND, "mins": 60 * MICROS_PER_SECOND,
    "minute": 60 * MICROS_PER_SECOND, "minutes": 60 * MICROS_PER_SECOND,
    "h": MICROS_PER_HOUR, "hour": MICROS_PER_HOUR, "hours": MICROS_PER_HOUR,
    "d": 24 * MICROS_PER_HOUR, "day": 24 * MICROS_PER_HOUR, "days": 24 * MICROS_PER_HOUR,
}


def resolution_micros(resolution: str | int | None) -> int:
    """Length of a resolution such as ``"10min"``, ``"45 minutes"`` or ``"2h"`` in microseconds.

    ``None`` means the default of 10 minutes.  An integer is taken as seconds.
    """
    if resolution is None:
        resolution = "10min"
    if isinstance(resolution, int):
        micros = resolution * MICROS_PER_SECOND
    else:
        match = re.fullmatch(r"\s*(\d+)\s*([A-Za-z]+)\s*", resolution)
        if not match or match.group(2).lower() not in _UNITS:
            raise ValueError(f"unsupported resolution: {resolution!r}")
        micros = int(match.group(1)) * _UNITS[match.group(2).lower()]
    if micros <= 0:
        raise ValueError(f"resolution must be positive: {resolution!r}")
    return micros


def floor_time(ts: Column, resolution: str | int | None) -> Column:
    """Greatest instant at or before ``ts`` that is a whole number of resolutions after the epoch."""
    step = resolution_micros(resolution)
    micros = to_micros(ts)
    return from_micros(micros - F.pmod(micros, F.lit(step)))


def hour_start(ts: Column) -> Column:
    """Start of the calendar hour of ``ts``."""
    return floor_time(ts, 3600)


def resample_time(ts: Column, resolution: str | int | None) -> Column:
    """Time of the resampled row a point falls into.

    Buckets are cut at every resolution step from the epoch and also at every
    hour, so the row's time is the later of its bucket start and its hour
    start.  The value identifies the (hour, bucket) pair uniquely.
    """
    return F.greatest(floor_time(ts, resolution), hour_start(ts))


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Calendar fields of a time: weekday counts Monday as 0, week is the ISO week."""
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "weekday": F.weekday(ts),
        "hour": F.hour(ts),
        "minute": F.minute(ts),
        "week": F.weekofyear(ts),
    }


def iso_year(ts: Column) -> Column:
    """ISO week-numbering year: the year of the Thursday of the time's ISO week."""
    return F.year(F.date_add(F.to_date(ts), 3 - F.weekday(ts)))


def date_text(ts: Column) -> Column:
    """``yyyy-MM-dd`` of a zone-free time, whatever the session's time zone."""
    return F.left(ts.cast("string"), F.lit(10))


def time_text(ts: Column) -> Column:
    """``HH:mm:ss`` of a zone-free time, whatever the session's time zone."""
    return F.substring(ts.cast("string"), 12, 8)
