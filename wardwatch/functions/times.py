"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _as_utc(value: str | dt.datetime | dt.date) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
    text = value.strip().replace("T", " ")
    if text.endswith("UTC"):
        text = text[:-3].strip()
    parsed = dt.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


def to_micros(value: str | dt.datetime | dt.date) -> int:
    """Microseconds since the epoch of a UTC time given as text or datetime."""
    delta = _as_utc(value) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def ts_lit(value: str | dt.datetime | dt.date) -> Column:
    """A timestamp literal for a UTC time."""
    return F.timestamp_micros(F.lit(to_micros(value)))


def to_date_value(value: str | dt.date | dt.datetime) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value.strip()[:10])


def date_lit(value: str | dt.date | dt.datetime) -> Column:
    return F.lit(to_date_value(value))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(_MICROS_PER_DAY)).cast("int"))


def clock_label(ts: Column | str) -> Column:
    """UTC time of day on a 12-hour clock with a two-digit hour, as ``07:05 PM``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    secs = F.pmod(F.unix_seconds(col), F.lit(86_400))
    hour = F.floor(secs / 3600).cast("int")
    minute = F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("int")
    hour12 = F.pmod(hour + 11, F.lit(12)) + 1
    return F.format_string("%02d:%02d %s", hour12, minute, F.when(hour < 12, "AM").otherwise("PM"))
