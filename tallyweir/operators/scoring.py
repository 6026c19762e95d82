"""Data quality scores per table, per group and over time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyweir.functions.columns import column, count_row_nulls
from tallyweir.functions.numbers import total
from tallyweir.functions.score import ALERT_THRESHOLD, score_columns
from tallyweir.functions.times import wall_time
from tallyweir.operators.duplicates import (
    COPIES,
    distinct_rows_with_counts,
    with_text_keys,
)
from tallyweir.operators.outliers import OutlierRule
from tallyweir.operators.profiles import columns_of_type
from tallyweir.sources.frames import create_report_df, union

COUNT_COLUMNS = ("total_records", "null_cells", "duplicate_count")
MONITOR_TIME_OF_DAY = timedelta(hours=8)


def _build_count_aggregates(nulls_per_row: Column) -> list[Column]:
    return [
        total(COPIES).alias("total_records"),
        total(F.col(COPIES) * nulls_per_row).alias("null_cells"),
        total(F.col(COPIES) - 1).alias("duplicate_count"),
    ]


def quality_scores(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Compute counts, score and alert flag over `columns` (all by default), per group or for the whole table."""
    columns = list(columns or df.columns)
    counts_df = (
        distinct_rows_with_counts(df, columns, by)
        .groupBy(*by)
        .agg(*_build_count_aggregates(count_row_nulls(columns)))
    )
    return counts_df.withColumns(score_columns(len(columns), threshold))


def scorecard(
    tables: Mapping[str, DataFrame],
    category_col: str = "category",
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Return each table's column count, score and category count (if applicable). Schemas may differ."""
    combined_df = union(
        _build_scorecard_rows(name, df, category_col) for name, df in tables.items()
    )
    per_category_df = combined_df.groupBy("table_name", "_category").agg(
        *_build_count_aggregates(F.col("_nulls"))
    )
    counts_df = per_category_df.groupBy("table_name").agg(
        *(total(name).alias(name) for name in COUNT_COLUMNS),
        F.count("*").alias("_categories"),
    )
    metadata_df = create_report_df(
        combined_df.sparkSession,
        [
            (name, len(df.columns), category_col in df.columns)
            for name, df in tables.items()
        ],
        "table_name string, column_count int, _has_category boolean",
    )
    return (
        metadata_df.join(counts_df, "table_name", "left")
        .fillna(0)
        .withColumns(score_columns(F.col("column_count"), threshold))
        .withColumn(
            "category_count", F.when(F.col("_has_category"), F.col("_categories"))
        )
        .drop("_has_category", "_categories")
    )


def _build_scorecard_rows(
    table_name: str, df: DataFrame, category_col: str
) -> DataFrame:
    """Project a table's distinct rows onto the common scorecard schema."""
    return distinct_rows_with_counts(df, df.columns).select(
        F.lit(table_name).alias("table_name"),
        (column(category_col) if category_col in df.columns else F.lit(None))
        .cast("string")
        .alias("_category"),
        count_row_nulls(df.columns).alias("_nulls"),
        COPIES,
    )


def quality_report(
    df: DataFrame,
    report_time: datetime,
    value: str = "value",
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Build the monitor's one-row report: duplicates, nulls per column, value statistics, outliers and score.

    The number of scans is independent of the column count, and no rows are shuffled for a clean table.
    The first scan computes all metrics except duplicates and outliers, so later scans look only for those.
    Statistics and outliers are null for a table without a numeric value column.
    """
    total_records, null_cells, duplicate_count = _build_count_aggregates(
        count_row_nulls(df.columns)
    )
    null_counts = {
        f"nulls_{name}": F.count_if(column(name).isNull()) for name in df.columns
    }
    count_aggs = (
        total_records,
        null_cells,
        *(count.alias(name) for name, count in null_counts.items()),
    )
    weighted_df = df.withColumn(COPIES, F.lit(1))
    is_defect = F.col(COPIES) > 1
    if value in columns_of_type(df, NumericType):
        rule = OutlierRule.fit(weighted_df, value, *count_aggs)
        metrics, outlier_count = rule.statistics.asDict(), total(
            F.when(rule.is_outlier(), F.col(COPIES))
        )
        if rule.threshold is not None and metrics["max_value"] > rule.threshold:
            is_defect |= rule.is_outlier()
    else:
        metrics, outlier_count = weighted_df.agg(*count_aggs).first().asDict(), F.lit(
            None
        ).cast("long")

    def get_metric(name: str, data_type: str = "long") -> Column:
        return F.lit(metrics.get(name)).cast(data_type).alias(name)

    defects_df = distinct_rows_with_counts(
        df, df.columns, row_count=metrics["total_records"]
    ).where(is_defect)
    report_df = defects_df.agg(
        duplicate_count, outlier_count.alias("outlier_count")
    ).select(
        wall_time(report_time).alias("report_time"),
        get_metric("total_records"),
        (metrics["total_records"] - F.col("duplicate_count")).alias("distinct_records"),
        "duplicate_count",
        *map(get_metric, null_counts),
        *(
            get_metric(name, "double")
            for name in ("min_value", "max_value", "avg_value", "stddev_value")
        ),
        "outlier_count",
        get_metric("null_cells"),
    )
    return report_df.withColumns(score_columns(len(df.columns), threshold)).drop(
        "null_cells"
    )


def monitor_history(
    df: DataFrame,
    columns: Sequence[str],
    arrival_col: str = "ingested_at",
    time_of_day: timedelta = MONITOR_TIME_OF_DAY,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Reconstruct an append-only table's score as of `time_of_day` on each report date with new records.

    Each distinct row is counted once, on the first report date that includes it. Running sums over the
    dates then produce all reports from one shuffle, whereas replaying the monitor would need one per day.
    """
    dated_df = df.withColumn(
        "report_date",
        F.date_add((F.col(arrival_col) - F.lit(time_of_day)).cast("date"), 1),
    )
    arrivals_df = dated_df.groupBy("report_date").agg(
        F.count("*").alias("new_records"),
        total(count_row_nulls(columns)).alias("_new_nulls"),
    )
    first_seen_df = (
        with_text_keys(dated_df, columns)
        .groupBy(*map(column, columns))
        .agg(F.min("report_date").alias("report_date"))
        .groupBy("report_date")
        .agg(F.count("*").alias("_first_seen"))
    )
    running_window = Window.orderBy("report_date")
    new_duplicates = F.col("new_records") - F.coalesce("_first_seen", F.lit(0))
    reports_df = arrivals_df.join(first_seen_df, "report_date", "left").select(
        "report_date",
        "new_records",
        F.sum("new_records").over(running_window).alias("total_records"),
        F.sum("_new_nulls").over(running_window).alias("null_cells"),
        F.sum(new_duplicates).over(running_window).alias("duplicate_count"),
    )
    return reports_df.withColumns(score_columns(len(columns), threshold))


def alert_episodes(
    daily_scores_df: DataFrame, by: Sequence[str], date_col: str
) -> DataFrame:
    """Group daily `quality_scores` into episodes of consecutive alert dates, each with its recovery date.

    The input has one row per group and date, so window partitions are bounded by the number of dates.
    """
    window = Window.partitionBy(*by)
    recovery_date = F.min(F.when(~F.col("alert"), F.col(date_col))).over(
        window.orderBy(F.desc(date_col))
    )
    alerts_df = daily_scores_df.withColumn("recovered_on", recovery_date).where("alert")
    # Gaps and islands: date minus row number is constant across consecutive dates.
    episodes_df = alerts_df.withColumn(
        "_episode",
        F.unix_date(date_col) - F.row_number().over(window.orderBy(date_col)),
    )
    return (
        episodes_df.groupBy(*by, "_episode")
        .agg(
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
            F.count("*").cast("int").alias("day_count"),
            F.sum("total_records").alias("record_count"),
            F.min("quality_score").alias("worst_score"),
            F.min("recovered_on").alias("recovered_on"),
        )
        .drop("_episode")
    )
