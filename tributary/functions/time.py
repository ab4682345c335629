"""Time expressions that do not depend on the session time zone.

Days and instants in the feed are UTC.  ``to_date`` and naive Python
datetimes follow the session time zone, so these helpers work from epoch
numbers instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MICROS_PER_DAY = 86_400_000_000


def utc_day_of_millis(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def utc_month_of_millis(ms: Column) -> Column:
    """UTC calendar month of epoch milliseconds, as a number such as 202604."""
    day = utc_day_of_millis(ms)
    return F.year(day) * 100 + F.month(day)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_instant(value: dt.datetime) -> Column:
    """A timestamp literal; a naive datetime is read as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(value.timestamp() * 1_000_000)))


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)
