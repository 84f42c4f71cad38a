"""UTC calendar parts of timestamps, independent of the session time zone.

Every report counts days, hours and weeks in UTC. Spark's ``to_date``, ``hour`` and
``date_trunc`` follow ``spark.sql.session.timeZone``, which belongs to whoever runs the
session, so these helpers derive the parts from the instant itself (microseconds since the
epoch) instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _c(ts: Column | str) -> Column:
    return F.col(ts) if isinstance(ts, str) else ts


def utc_days(ts: Column | str) -> Column:
    """Whole days since 1970-01-01 (UTC) of the instant."""
    return F.floor(F.unix_micros(_c(ts)) / _MICROS_PER_DAY).cast("int")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of the instant."""
    return F.date_from_unix_date(utc_days(ts))


def utc_hour(ts: Column | str) -> Column:
    """The UTC hour of day (0-23) of the instant."""
    return F.pmod(F.floor(F.unix_micros(_c(ts)) / _MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_hour_start(ts: Column | str) -> Column:
    """The instant truncated to the start of its UTC hour."""
    micros = F.floor(F.unix_micros(_c(ts)) / _MICROS_PER_HOUR) * _MICROS_PER_HOUR
    return F.timestamp_micros(micros.cast("bigint"))


def utc_weekday(ts: Column | str) -> Column:
    """ISO weekday of the UTC date: 1 = Monday .. 7 = Sunday (1970-01-01 was a Thursday)."""
    return (F.pmod(utc_days(ts) + 3, F.lit(7)) + 1).cast("int")


def utc_week_start(ts: Column | str) -> Column:
    """The Monday starting the UTC week of the instant."""
    days = utc_days(ts)
    return F.date_from_unix_date(days - F.pmod(days + 3, F.lit(7)))


def utc_month(ts: Column | str) -> Column:
    """The UTC calendar month as ``YYYY_MM``."""
    return F.date_format(utc_date(ts), "yyyy_MM")
