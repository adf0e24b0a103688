"""Zone-safe literals for zone-less UTC times and UTC instants."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_FMT = "%Y-%m-%d %H:%M:%S.%f"


def to_datetime(value: str | datetime) -> datetime:
    """Accept ``2024-01-31 01:00:00`` (or ISO with a T) or a naive datetime holding UTC."""
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            raise ValueError("pass UTC times without a zone")
        return value
    return datetime.fromisoformat(value.strip().replace(" ", "T"))


def ntz(value: str | datetime) -> Column:
    """A ``timestamp_ntz`` literal; never shifted by the session time zone."""
    return F.lit(to_datetime(value).strftime(_FMT)).cast("timestamp_ntz")


def utc_instant(value: str | datetime) -> Column:
    """A ``timestamp`` (instant) literal for a UTC time, independent of the session zone."""
    return F.lit(to_datetime(value).strftime(_FMT) + "+00:00").cast("timestamp")


def window_start(as_of: str | datetime, length: timedelta) -> datetime:
    return to_datetime(as_of) - length
