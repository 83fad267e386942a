"""UTC date expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, date_from_unix_date, unix_seconds, when

from tastegrid.functions.arithmetic import floor_divide

SECONDS_PER_DAY = 86_400
MAX_EPOCH_SECONDS = 253_402_300_799


def utc_date(col_name: str) -> Column:
    """Convert a timestamp column to a UTC date."""
    return date_from_unix_date(
        floor_divide(unix_seconds(col_name), SECONDS_PER_DAY).cast("int")
    )


def epoch_date(col_name: str) -> Column:
    """Convert Unix epoch seconds to a UTC date, or null for dates before 1970 or after the year 9999."""
    seconds = col(col_name)
    epoch_days = floor_divide(seconds, SECONDS_PER_DAY).cast("int")
    return when(seconds.between(0, MAX_EPOCH_SECONDS), date_from_unix_date(epoch_days))
