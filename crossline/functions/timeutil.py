"""Time helpers that do not depend on the session time zone.

Spark timestamps are instants; turning one into a calendar date normally uses
the session time zone.  The screener's rules are stated in UTC, so these
helpers work on epoch microseconds and give the same answer in any session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_midnight(day: dt.date) -> dt.datetime:
    """00:00 UTC at the start of ``day`` as an aware datetime literal."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def end_of_day_utc(day: dt.date) -> Column:
    """Literal instant ``day + 1`` at 00:00 UTC: the first instant after ``day``."""
    return F.lit(utc_midnight(day + dt.timedelta(days=1)))


def end_of_day_utc_col(day: Column) -> Column:
    """Per-row instant ``day + 1`` at 00:00 UTC, for a date column."""
    return F.timestamp_micros(
        (F.unix_date(day).cast("long") + F.lit(1)) * F.lit(_MICROS_PER_DAY)
    )
