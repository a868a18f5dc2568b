"""Time helpers. Stored times are zone-less UTC; sessions run in UTC."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonelens.functions.hosts import _c


def ts(value) -> Column:
    """A zone-less timestamp literal from text, a datetime or epoch seconds."""
    if isinstance(value, (int, float)):
        value = _dt.datetime.fromtimestamp(value, _dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def micros(col) -> Column:
    """Microseconds since the epoch of a zone-less UTC timestamp, whatever the session time zone.

    Session-zone timestamps are first read as wall-clock (zone-less) time.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, _c(col).cast("timestamp_ntz"))


def epoch_seconds(col) -> Column:
    """Whole seconds since the epoch (floored) of a zone-less UTC timestamp."""
    return F.floor(micros(col) / 1_000_000)


def epoch_of(value) -> float:
    """Epoch seconds of zone-less UTC text, a datetime, or a number (returned as it is)."""
    if isinstance(value, (int, float)):
        return float(value)
    if not isinstance(value, _dt.datetime):
        value = _dt.datetime.fromisoformat(str(value))
    return value.replace(tzinfo=_dt.timezone.utc).timestamp()


def whole_second(col) -> Column:
    """A zone-less UTC timestamp cut to its whole second."""
    return F.timestamp_add("SECOND", epoch_seconds(col), ts(0))
