"""Queries for data quality monitoring and quality scores by table, feed and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyweir.operators import scoring
from tallyweir.operators.outliers import value_statistics
from tallyweir.plans.environment import MAIN_TABLE, Environment
from tallyweir.plans.ingest import with_ingest_date
from tallyweir.plans.monitor import REBUILT_HISTORY_TABLE, rebuild_history, run_monitor
from tallyweir.queries.sql_parts import (
    FINITE_VALUE_SQL,
    RECORD_NULL_COUNT_SQL,
    RECORD_COLUMNS_SQL,
    record_scores_sql,
    score,
    table_score_sql,
)
from tallyweir.queries.support import (
    MONITOR_TIME,
    read_table,
    scratch_environments,
    create_scratch_table_folder,
    table_path,
)
from tallyweir.records import RECORD_COLUMNS
from tallyweir.sources.frames import union

CATEGORIZED_TABLES = (
    "source_records",
    "raw_records",
    "untyped_records",
    "processed_records",
    "wide_records",
)
SCORED_TABLES = (
    *CATEGORIZED_TABLES,
    "table_writes",
    "events",
    "lineitem",
    "documents",
    "embeddings",
)


def quality_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality monitor with `processed_records` registered as the main table."""
    with scratch_environments(spark) as make_environment:
        return run_monitor(
            _with_main_table(make_environment(), data_dir), MONITOR_TIME
        ).details


def _with_main_table(environment: Environment, data_dir: str) -> Environment:
    environment.create_schema()
    environment.schema.table(MAIN_TABLE).register(
        table_path(data_dir, "processed_records"), "parquet"
    )
    return environment


def value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute only the monitor's value statistics, scanning one column without shuffling input rows."""
    return value_statistics(read_table(spark, data_dir, "processed_records")).drop(
        "value_count"
    )


VALUE_STATS_SQL = f"""
SELECT min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value,
       CASE WHEN count(value) < 2 THEN NULL WHEN bool_and(isfinite(value)) THEN stddev_samp({FINITE_VALUE_SQL})
            ELSE 'NaN'::DOUBLE END AS stddev_value
FROM processed_records
"""

QUALITY_MONITOR_JOB_SQL = f"""
WITH scored AS ({table_score_sql("processed_records")}), statistics AS ({VALUE_STATS_SQL}),
nulls AS (SELECT count(*) - count(COLUMNS('(.*)')) AS "nulls_\\1" FROM processed_records)
SELECT TIMESTAMP '{MONITOR_TIME}' AS report_time, total_records, total_records - duplicate_count AS distinct_records,
       duplicate_count, nulls.*, statistics.*,
       (SELECT count(*) FROM processed_records
        WHERE value > avg_value + 3 * stddev_value AND min_value < max_value) AS outlier_count,
       quality_score, alert
FROM scored POSITIONAL JOIN nulls POSITIONAL JOIN statistics
"""


def quality_monitor_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor on dev (loaded), test (schema only) and prod (uninitialized) to exercise its fallback."""
    with scratch_environments(spark) as make_environment:
        dev_env, test_env, prod_env = map(make_environment, ("dev", "test", "prod"))
        _with_main_table(dev_env, data_dir)
        test_env.create_schema()
        return union(
            run_monitor(environment, MONITOR_TIME).verdict
            for environment in (dev_env, test_env, prod_env)
        ).drop("report_time")


QUALITY_MONITOR_FALLBACK_SQL = f"""
SELECT 'dev' AS environment, false AS used_fallback, * FROM ({table_score_sql("processed_records")})
UNION ALL SELECT unnest(['test', 'prod']), true, 4, 100, 0, 0, 100, false
"""


def catalog_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score ten tables with different schemas in a single Spark query so their scans run in parallel."""
    return scoring.scorecard(
        {name: read_table(spark, data_dir, name) for name in SCORED_TABLES}
    )


CATALOG_QUALITY_SCORECARD_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, *, "
    + (
        f"(SELECT count(DISTINCT [category]) FROM {name})"
        if name in CATEGORIZED_TABLES
        else "NULL"
    )
    + f" AS category_count FROM ({table_score_sql(name)})"
    for name in SCORED_TABLES
)


def daily_monitor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the daily monitor reports, each covering all records ingested as of that morning."""
    reports_folder = create_scratch_table_folder(spark)
    rebuild_history(
        read_table(spark, data_dir, "raw_records"), RECORD_COLUMNS, reports_folder
    )
    return (reports_folder / REBUILT_HISTORY_TABLE).read()


DAILY_MONITOR_HISTORY_SQL = f"""
WITH mornings AS (
    SELECT (ingested_at + INTERVAL 16 HOUR)::DATE AS report_date, count(*) AS new_records FROM raw_records GROUP BY ALL
)
SELECT *, {score(4)} FROM (
    SELECT report_date, new_records, count(*) AS total_records, sum({RECORD_NULL_COUNT_SQL})::BIGINT AS null_cells,
           count(*) - count(DISTINCT ({RECORD_COLUMNS_SQL})) AS duplicate_count
    FROM mornings JOIN raw_records ON ingested_at < report_date + INTERVAL 8 HOUR GROUP BY ALL)
"""


def feed_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality scores by feed and ingest date."""
    raw_df = with_ingest_date(read_table(spark, data_dir, "raw_records"))
    return scoring.quality_scores(raw_df, RECORD_COLUMNS, by=["feed_id", "ingest_date"])


FEED_DAILY_QUALITY_SQL = record_scores_sql("feed_id, ingested_at::DATE AS ingest_date")


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each feed's consecutive alert dates into episodes and report their recovery dates."""
    return scoring.alert_episodes(
        feed_daily_quality(spark, data_dir), ["feed_id"], "ingest_date"
    )


ALERT_EPISODES_SQL = f"""
WITH days AS ({FEED_DAILY_QUALITY_SQL}),
starts AS (
    SELECT *, lag(ingest_date) OVER (PARTITION BY feed_id ORDER BY ingest_date)
              IS DISTINCT FROM ingest_date - 1 AS opens
    FROM days WHERE alert
), episodes AS (
    SELECT feed_id, min(ingest_date) AS first_date, max(ingest_date) AS last_date, count(*)::INT AS day_count,
           sum(total_records)::BIGINT AS record_count, min(quality_score) AS worst_score
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY feed_id ORDER BY ingest_date) AS episode FROM starts)
    GROUP BY feed_id, episode
)
SELECT *, (SELECT min(ingest_date) FROM days
           WHERE days.feed_id IS NOT DISTINCT FROM episodes.feed_id AND ingest_date > last_date AND NOT alert
          ) AS recovered_on
FROM episodes
"""
