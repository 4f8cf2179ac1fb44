"""Calendar keys of an epoch-seconds column in an explicit time zone.

The local wall-clock time is built as a TIMESTAMP_NTZ, so the keys do not
depend on the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from drivescore.schema import DEFAULT_TZ


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_time(epoch_seconds: str | Column, tz: str = DEFAULT_TZ) -> Column:
    """Wall-clock time in ``tz`` of Unix seconds, as TIMESTAMP_NTZ."""
    utc = F.timestamp_add("SECOND", _col(epoch_seconds),
                          F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def time_key(epoch_seconds: str | Column, tz: str = DEFAULT_TZ) -> Column:
    """Local minute as the integer yyyyMMddHHmm."""
    t = local_time(epoch_seconds, tz)
    return date_key(epoch_seconds, tz).cast("bigint") * 10_000 + F.hour(t) * 100 + F.minute(t)


def date_key(epoch_seconds: str | Column, tz: str = DEFAULT_TZ) -> Column:
    """Local date as the integer yyyyMMdd."""
    t = local_time(epoch_seconds, tz)
    return F.year(t) * 10_000 + F.month(t) * 100 + F.day(t)


def hour_of_day(epoch_seconds: str | Column, tz: str = DEFAULT_TZ) -> Column:
    return F.hour(local_time(epoch_seconds, tz)).cast("int")


def minute_of_hour(epoch_seconds: str | Column, tz: str = DEFAULT_TZ) -> Column:
    return F.minute(local_time(epoch_seconds, tz)).cast("int")
