"""Queries for outlier detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyweir.operators import outliers
from tallyweir.operators.clipping import clip_outliers
from tallyweir.queries.monitoring import VALUE_STATS_SQL
from tallyweir.queries.sql_parts import RECORD_COLUMNS_SQL
from tallyweir.queries.support import read_table
from tallyweir.records import LINE_KEY_COLUMNS, RECORD_COLUMNS


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the quality monitor counts as outliers."""
    return outliers.outlier_rows(
        read_table(spark, data_dir, "processed_records").select(*RECORD_COLUMNS)
    )


OUTLIER_ROWS_SQL = f"""
SELECT {RECORD_COLUMNS_SQL}, avg_value + 3 * stddev_value AS threshold, (value - avg_value) / stddev_value AS z_score
FROM processed_records JOIN ({VALUE_STATS_SQL}) ON value > avg_value + 3 * stddev_value AND min_value < max_value
"""


def top_values_per_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five rows by value for each feed."""
    raw_df = read_table(spark, data_dir, "raw_records").select(
        "feed_id", *LINE_KEY_COLUMNS, *RECORD_COLUMNS
    )
    return outliers.top_values(raw_df, ["feed_id"]).select(
        "feed_id", "place", *LINE_KEY_COLUMNS, *RECORD_COLUMNS
    )


TOP_VALUES_PER_FEED_SQL = f"""
SELECT feed_id, (row_number() OVER (PARTITION BY feed_id ORDER BY value DESC, batch_id, line_no))::INT AS place,
       batch_id, line_no, {RECORD_COLUMNS_SQL}
FROM (SELECT DISTINCT * FROM raw_records WHERE isfinite(value)) QUALIFY place <= 5
"""


def trailing_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that are high outliers relative to their feed's previous seven days."""
    return outliers.trailing_outliers(
        read_table(spark, data_dir, "raw_records"), ["feed_id"]
    )


TRAILING_OUTLIERS_SQL = """
WITH lines AS (
    SELECT DISTINCT batch_id, line_no, feed_id, timestamp, value, timestamp::DATE AS day
    FROM raw_records WHERE isfinite(value)
), baselines AS (
    SELECT days.feed_id, days.day, count(*) AS baseline_rows,
           CASE WHEN min(value) = max(value) THEN min(value) ELSE avg(value) + 3 * stddev_samp(value) END AS threshold
    FROM (SELECT DISTINCT feed_id, day FROM lines) days
    JOIN lines ON lines.feed_id = days.feed_id AND lines.day BETWEEN days.day - 7 AND days.day - 1
    GROUP BY ALL
)
SELECT * EXCLUDE (day) FROM lines JOIN baselines USING (feed_id, day) WHERE baseline_rows >= 10 AND value > threshold
"""


def quartile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's exact quartiles and count low and high outliers using the 1.5 * IQR rule."""
    return outliers.quartile_outliers(
        read_table(spark, data_dir, "raw_records"), ["feed_id"]
    )


QUARTILE_OUTLIERS_SQL = """
SELECT * EXCLUDE (sorted), len([x FOR x IN sorted IF x < q1 - 1.5 * (q3 - q1)]) AS low_outliers,
       len([x FOR x IN sorted IF x > q3 + 1.5 * (q3 - q1)]) AS high_outliers
FROM (SELECT feed_id, count(*) AS value_count, list(value ORDER BY value) AS sorted,
             sorted[(value_count + 3) // 4] AS q1, sorted[(value_count + 1) // 2] AS median_value,
             sorted[(3 * value_count + 3) // 4] AS q3
      FROM raw_records WHERE isfinite(value) GROUP BY feed_id)
"""


def iterative_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's statistics after iterative sigma clipping, which also removes masked outliers."""
    return clip_outliers(read_table(spark, data_dir, "raw_records"), ["feed_id"])


ITERATIVE_OUTLIER_CLIPPING_SQL = """
WITH RECURSIVE clipped AS (
    SELECT feed_id, -1 AS rounds, count(*) AS all_values, NULL::DOUBLE[] AS kept, list(value) AS next
    FROM raw_records WHERE isfinite(value) GROUP BY feed_id
    UNION ALL
    SELECT feed_id, rounds + 1, all_values, next, [x FOR x IN next IF is_constant OR x <= threshold]
    FROM (SELECT *, list_avg(next) + 3 * list_stddev_samp(next) AS threshold,
                 list_min(next) = list_max(next) AS is_constant
          FROM clipped WHERE rounds < 10 AND len(next) IS DISTINCT FROM len(kept))
)
SELECT feed_id, rounds, len(kept) AS kept_count, all_values - len(kept) AS removed_count, list_avg(kept) AS avg_value,
       list_stddev_samp(kept) AS stddev_value, list_max(kept) AS max_value, len(next) = len(kept) AS converged
FROM clipped QUALIFY rounds = max(rounds) OVER (PARTITION BY feed_id)
"""
