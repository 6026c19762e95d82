"""Sessionize each feed into activity periods and measure the gaps between them."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions.numbers import integer_divide
from tallyweir.functions.times import seconds_between, wall_time


def active_slots(df: DataFrame, max_gap: timedelta) -> DataFrame:
    """Aggregate each feed's rows into one activity interval per time slot of length `max_gap`.

    Rows in the same slot always belong to the same period, so only one row per feed and slot is
    shuffled. A session window would send all rows of the busiest feed to a single task.
    """
    slot = integer_divide(F.col("ingested_at") - wall_time(datetime.min), max_gap)
    return (
        df.where(F.col("feed_id").isNotNull())
        .groupBy("feed_id", slot.alias("slot"))
        .agg(
            F.min("ingested_at").alias("started_at"),
            F.max("ingested_at").alias("ended_at"),
            F.count("*").alias("record_count"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
        )
        .drop("slot")
    )


def merge_activity_periods(intervals: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge `active_slots` output and existing periods, starting a new period after any gap longer than `max_gap`."""
    feed_window = Window.partitionBy("feed_id").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        feed_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_max_gap = F.col("pause") > max_gap.total_seconds()
    return (
        intervals.withColumn("pause", seconds_between(previous_end, "started_at"))
        .withColumn("period", F.count_if(exceeds_max_gap).over(feed_window))
        .groupBy("feed_id", "period")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("record_count").alias("record_count"),
            F.sum("null_values").alias("null_values"),
            F.max(F.when(exceeds_max_gap, F.col("pause"))).alias("silence_seconds"),
        )
        .drop("period")
    )
