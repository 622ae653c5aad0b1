"""Time functions that give UTC results whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds_to_ts(c) -> Column:
    """Epoch seconds as a timestamp instant."""
    return F.timestamp_seconds(_col(c))


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_day_of_seconds(c) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(_col(c) / 86_400).cast("int"))


def utc_hour(ts) -> Column:
    """Timestamp truncated to its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / _MICROS_PER_HOUR) * _MICROS_PER_HOUR)


def seconds_between(later, earlier) -> Column:
    """Difference of two instants as double seconds, microsecond exact."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / 1_000_000.0
