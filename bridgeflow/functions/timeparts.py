"""UTC calendar parts of timestamps, independent of the session time zone.

Timestamps are instants.  Day, hour, week, month and quarter buckets are
always taken in UTC by working from the microseconds since the epoch, so a
session set to another zone gives the same buckets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts) -> Column:
    """Hour of day 0..23 in UTC."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def iso_weekday(day) -> Column:
    """1 = Monday .. 7 = Sunday for a date column."""
    return (F.weekday(_col(day)) + 1).cast("int")


def week_start(day) -> Column:
    """Monday on or before a date."""
    return F.date_sub(_col(day), F.weekday(_col(day)))


def month_start(day) -> Column:
    return F.trunc(_col(day), "month")


def quarter_start(day) -> Column:
    return F.trunc(_col(day), "quarter")


def bucket_start(day, grain: str) -> Column:
    """First date of the day / week / month / quarter bucket holding ``day``."""
    if grain == "day":
        return _col(day)
    if grain == "week":
        return week_start(day)
    if grain == "month":
        return month_start(day)
    if grain == "quarter":
        return quarter_start(day)
    raise ValueError(f"unknown grain {grain!r}; use day, week, month or quarter")


def whole_seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end`` (truncated toward zero)."""
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.when(diff >= 0, F.floor(diff / F.lit(MICROS_PER_SECOND))).otherwise(
        -F.floor(-diff / F.lit(MICROS_PER_SECOND))).cast("long")


def hours_between(start, end) -> Column:
    """Hours from ``start`` to ``end`` as a double."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(MICROS_PER_HOUR))


def to_utc_datetime(value) -> dt.datetime:
    """Parse an instant given as text or datetime; naive values are UTC."""
    if isinstance(value, dt.datetime):
        out = value
    elif isinstance(value, dt.date):
        out = dt.datetime(value.year, value.month, value.day)
    else:
        out = dt.datetime.fromisoformat(str(value).strip().replace("Z", "+00:00"))
    if out.tzinfo is None:
        out = out.replace(tzinfo=dt.timezone.utc)
    return out.astimezone(dt.timezone.utc)


def to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return to_utc_datetime(value).date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip()[:10])


def utc_instant(value) -> Column:
    """A timestamp literal for an instant, exact to the microsecond."""
    moment = to_utc_datetime(value)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (moment - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def date_lit(value) -> Column:
    return F.lit(to_date(value)).cast("date")


def in_time_range(start, end, ts: str = "block_time", day: str = "block_day") -> Column:
    """start <= ts < end, plus the matching bound on the UTC day column.

    The day bound is implied by the time bound; it lets a table partitioned
    by the day column skip every partition outside the range.
    """
    lo, hi = to_utc_datetime(start), to_utc_datetime(end)
    last_day = (hi - dt.timedelta(microseconds=1)).date()
    return ((F.col(ts) >= utc_instant(lo)) & (F.col(ts) < utc_instant(hi))
            & (F.col(day) >= date_lit(lo.date())) & (F.col(day) <= date_lit(last_day)))
