"""Conversion of calendar dates to event-time timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def to_utc_midnight(date_col: Column) -> Column:
    """Convert a date to midnight UTC. Watermarks need timestamps, and these are 24 hours apart in any time zone."""
    return F.timestamp_seconds(F.unix_date(date_col).cast("bigint") * _SECONDS_PER_DAY)
