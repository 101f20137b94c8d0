"""Dates that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86400 * 10**6


def utc_date(timestamp: str) -> Column:
    """The UTC calendar date of a timestamp column."""
    days = F.floor(F.unix_micros(timestamp) / _MICROS_PER_DAY).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)
