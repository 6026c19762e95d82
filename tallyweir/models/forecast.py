"""Forecast each feed's daily volume from weekly seasonality and a linear trend."""

from __future__ import annotations

from datetime import date
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.numbers import total
from tallyweir.operators.completeness import count_lines

_DAYS_PER_WEEK = 7


def forecast_volume(
    df: DataFrame,
    training_range: tuple[date, date],
    horizon: tuple[date, date],
    shortfall_ratio: float = 0.5,
) -> DataFrame:
    """Return expected and actual line counts, with a shortfall flag, per feed and date in `horizon`.

    Fits least squares to the daily volumes in `training_range`, with one level per weekday and a
    common trend. Both ranges are inclusive. Since all feeds share the same dates, the solution reduces
    to a few weighted sums, to which days without data contribute zero, so one aggregation fits every feed.
    """
    num_days = (training_range[1] - training_range[0]).days + 1
    if num_days <= _DAYS_PER_WEEK:
        raise ValueError("a trend needs more than a week of training dates")
    days_by_weekday = [
        range(offset, num_days, _DAYS_PER_WEEK) for offset in range(_DAYS_PER_WEEK)
    ]
    weekday_midpoints = [fmean(days) for days in days_by_weekday]
    sum_squares = sum(
        (day - weekday_midpoints[day % _DAYS_PER_WEEK]) ** 2 for day in range(num_days)
    )

    day = F.datediff("ingest_date", F.lit(training_range[0]))
    weekday = F.pmod(day, F.lit(_DAYS_PER_WEEK))
    centered_day = day - F.lit(weekday_midpoints)[weekday]
    training_volume = F.when(
        F.col("ingest_date").between(*training_range), F.col("distinct_lines")
    )
    actual_entry = F.when(
        F.col("ingest_date").between(*horizon),
        F.struct("ingest_date", "distinct_lines"),
    )

    dated_df = df.where(F.col("feed_id").isNotNull()).withColumn(
        "ingest_date", F.col("ingested_at").cast("date")
    )
    fitted_df = (
        count_lines(dated_df, ["feed_id", "ingest_date"])
        .groupBy("feed_id")
        .agg(
            F.array(
                *(
                    _mean_weekday_volume(training_volume, weekday, days)
                    for days in days_by_weekday
                )
            ).alias("levels"),
            (total(training_volume * centered_day) / sum_squares).alias("trend"),
            F.map_from_entries(F.collect_list(actual_entry)).alias("actuals"),
        )
    )
    expected_volume = F.col("levels")[weekday] + F.col("trend") * centered_day
    return (
        fitted_df.withColumn("ingest_date", F.explode(F.sequence(*map(F.lit, horizon))))
        .select(
            "feed_id",
            "ingest_date",
            F.round(F.greatest(expected_volume, F.lit(0.0)), 4).alias("expected_rows"),
            F.coalesce(F.try_element_at("actuals", "ingest_date"), F.lit(0)).alias(
                "actual_rows"
            ),
        )
        .withColumn(
            "shortfall", F.col("actual_rows") < F.col("expected_rows") * shortfall_ratio
        )
    )


def _mean_weekday_volume(volume: Column, weekday: Column, days: range) -> Column:
    return total(F.when(weekday == days.start, volume)) / len(days)
