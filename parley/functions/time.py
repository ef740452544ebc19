"""Calendar fields of timestamps in UTC, whatever the session time zone.

``year()``, ``trunc()`` and friends read a timestamp in the session time
zone. These helpers go through the UTC day number instead, so results do
not change with ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_year(ts: Column) -> Column:
    return F.year(utc_date(ts))


def utc_month_start(ts: Column) -> Column:
    """First instant (00:00 UTC on day 1) of the timestamp's UTC month."""
    first_day = F.trunc(utc_date(ts), "month")
    return F.timestamp_micros(F.unix_date(first_day).cast("long") * F.lit(MICROS_PER_DAY))


def lag_micros(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)
