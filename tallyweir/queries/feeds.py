"""Feed health queries: completeness, freshness and drift."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyweir.operators import completeness, drift
from tallyweir.queries.support import MONITOR_TIME, read_table

BASELINE_END = datetime(2025, 2, 1)


def id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing IDs in the raw records."""
    return completeness.id_gaps(read_table(spark, data_dir, "raw_records"))


ID_GAPS_SQL = """
SELECT id + 1 AS gap_start, next_id - 1 AS gap_end, next_id - id - 1 AS missing_ids
FROM (SELECT id, lead(id) OVER (ORDER BY id) AS next_id FROM raw_records WHERE id >= 0) WHERE next_id - id > 1
"""


def batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's received row count against its manifest."""
    raw_df = read_table(spark, data_dir, "raw_records")
    manifests_df = read_table(spark, data_dir, "feed_batches")
    return completeness.reconcile_batches(raw_df, manifests_df)


BATCH_RECONCILIATION_SQL = """
SELECT batch_id, declared_rows, count(line_no) AS received_rows, count(DISTINCT line_no) AS distinct_lines,
       distinct_lines - declared_rows AS difference,
       CASE WHEN sent_at IS NULL THEN 'no_manifest'
            WHEN received_rows = 0 AND (declared_rows IS NULL OR declared_rows > 0) THEN 'lost'
            WHEN declared_rows IS NULL THEN 'undeclared' WHEN difference < 0 THEN 'short'
            WHEN difference > 0 THEN 'excess' ELSE 'complete' END AS status
FROM feed_batches FULL JOIN raw_records USING (batch_id) GROUP BY batch_id, declared_rows, sent_at
"""


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staleness as of `MONITOR_TIME` and ingestion latency for each registered feed."""
    raw_df = read_table(spark, data_dir, "raw_records")
    feeds_df = read_table(spark, data_dir, "feeds")
    return completeness.feed_freshness(raw_df, feeds_df, MONITOR_TIME)


FEED_FRESHNESS_SQL = f"""
SELECT feed_id, count(batch_id) AS record_count, max(ingested_at) AS last_ingested_at,
       coalesce(epoch_us(TIMESTAMP '{MONITOR_TIME}') - epoch_us(last_ingested_at)
                > coalesce(max_silence_hours, 24) * 3600000000, true) AS stale,
       count(*) FILTER (delay > 86400) AS late_rows, count(*) FILTER (delay < 0) AS future_rows,
       list(delay ORDER BY delay NULLS LAST)[(95 * count(delay) + 99) // 100] AS p95_delay_seconds
FROM feeds LEFT JOIN (SELECT DISTINCT *, (epoch_us(ingested_at) - epoch_us(timestamp)) / 1e6 AS delay FROM raw_records)
USING (feed_id) GROUP BY feed_id, max_silence_hours
"""


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each feed's category distribution against the baseline period ending in January."""
    return drift.category_drift(
        read_table(spark, data_dir, "raw_records"), ["feed_id"], BASELINE_END
    )


_PERIOD_COUNTS = f"""
count(*) FILTER (timestamp < '{BASELINE_END}') AS earlier, count(*) FILTER (timestamp >= '{BASELINE_END}') AS later"""

CATEGORY_DRIFT_SQL = f"""
WITH counts AS (SELECT feed_id, category, {_PERIOD_COUNTS} FROM raw_records WHERE timestamp IS NOT NULL GROUP BY ALL)
SELECT feed_id, sum(earlier)::BIGINT AS baseline_rows, sum(later)::BIGINT AS current_rows,
       count(*) FILTER (earlier = 0) AS new_categories, count(*) FILTER (later = 0) AS vanished_categories,
       sum(gap) / 2 AS distance
FROM (SELECT *, abs(earlier / nullif(sum(earlier) OVER feed, 0) - later / nullif(sum(later) OVER feed, 0)) AS gap
      FROM counts WINDOW feed AS (PARTITION BY feed_id))
GROUP BY feed_id
"""


def value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each feed's value distribution against the baseline period ending in January."""
    return drift.value_drift(
        read_table(spark, data_dir, "raw_records"), ["feed_id"], BASELINE_END
    )


VALUE_DRIFT_SQL = f"""
WITH counts AS (SELECT feed_id, value, {_PERIOD_COUNTS} FROM raw_records WHERE isfinite(value) GROUP BY ALL)
SELECT feed_id, sum(earlier)::BIGINT AS baseline_rows, sum(later)::BIGINT AS current_rows,
       sum(earlier * value) / baseline_rows AS baseline_avg, sum(later * value) / current_rows AS current_avg,
       max(gap) AS ks_distance
FROM (SELECT *, abs(sum(earlier) OVER so_far / sum(earlier) OVER feed
                    - sum(later) OVER so_far / sum(later) OVER feed) AS gap
      FROM counts WINDOW feed AS (PARTITION BY feed_id), so_far AS (PARTITION BY feed_id ORDER BY value))
GROUP BY feed_id HAVING baseline_rows > 0 AND current_rows > 0
"""
