"""Calendar parts of a timestamp, read in UTC.

Spark's ``year``, ``hour`` and ``to_date`` follow the session time zone.  The
feeds are UTC, so these functions derive parts from epoch seconds instead,
which gives the same answer under any session setting.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from salescope.functions._util import as_col

_DAY_SECONDS = 86400


def utc_date(ts: Column | str) -> Column:
    """Calendar date of the instant in UTC."""
    days = F.floor(F.unix_seconds(as_col(ts)) / _DAY_SECONDS).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column | str) -> Column:
    """Hour of day, 0 to 23, in UTC."""
    return F.floor(F.pmod(F.unix_seconds(as_col(ts)), F.lit(_DAY_SECONDS)) / 3600).cast("int")


def utc_weekday(ts: Column | str) -> Column:
    """Day of week in UTC, 1 (Sunday) to 7 (Saturday)."""
    return F.dayofweek(utc_date(ts))
