"""Wall-clock arithmetic on `timestamp_ntz` values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweir.functions.columns import column
from tallyweir.functions.numbers import integer_divide


def wall_time(moment: datetime) -> Column:
    """Return a `timestamp_ntz` literal. A plain `F.lit` would interpret the datetime in the system time zone."""
    return F.lit(moment.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end - start` in fractional seconds."""
    return integer_divide(column(end) - column(start), timedelta(microseconds=1)) / 1e6


def truncate_to_hour(moment: Column | str) -> Column:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which converts through the session time zone."""
    midnight = column(moment).cast("date").cast("timestamp_ntz")
    return F.timestamp_add("HOUR", F.hour(column(moment)), midnight)
