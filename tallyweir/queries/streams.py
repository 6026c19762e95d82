"""Queries that run the streaming jobs by replaying stored tables.

Rows arrive in three deliveries, with the middle one arriving last. Each job starts for a delivery, stops
once it has processed all available data, and restarts from its checkpoint for the next delivery.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyweir.plans.incremental import latest_table
from tallyweir.queries.sql_parts import (
    VALUE_BAND_SQL,
    FINITE_VALUE_SQL,
    RECORD_COLUMNS_SQL,
    SUMMARY_AGGREGATES_SQL,
    derived_columns_sql,
    record_scores_sql,
)
from tallyweir.queries.support import (
    RUN_DATE,
    split_into_deliveries,
    read_table,
    create_scratch_table_folder,
)
from tallyweir.records import (
    ARRIVAL_ORDER,
    LINE_KEY_COLUMNS,
    MANIFEST_SCHEMA,
    RAW_RECORD_SCHEMA,
    RECORD_COLUMNS,
)
from tallyweir.sources.folders import Folder
from tallyweir.sources.scratch import create_scratch_folder
from tallyweir.streaming import loads, reports
from tallyweir.streaming.landing import LandingFolder
from tallyweir.streaming.sinks import run_available_now

ROW_DELIVERY_ORDER = (1, 3, 2)
MANIFEST_DELIVERY_ORDER = (2, 3, 1)


def _replay_deliveries(
    df: DataFrame, build_writers: Callable[[DataFrame, str], Sequence[DataStreamWriter]]
) -> None:
    """Replay `df` one delivery at a time, calling `build_writers` with the stream and a checkpoint path."""
    spark = df.sparkSession
    deliveries = split_into_deliveries(df)
    with create_scratch_folder(spark, "replay") as folder:
        landing = LandingFolder(spark, f"{folder.path}/landing", RAW_RECORD_SCHEMA)
        for delivery_no in ROW_DELIVERY_ORDER:
            landing.deliver(deliveries[delivery_no])
            run_available_now(
                *build_writers(landing.stream(), f"{folder.path}/checkpoint")
            )


def _replay_to_tables(
    df: DataFrame, job: Callable[[DataFrame, Folder, str], DataStreamWriter]
) -> Folder:
    output_folder = create_scratch_table_folder(df.sparkSession)
    _replay_deliveries(
        df, lambda stream, checkpoint: [job(stream, output_folder, checkpoint)]
    )
    return output_folder


def stream_transform_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform and load raw records as they arrive, and return the main table."""
    output_path = create_scratch_folder(spark, "tables").path
    main_path = f"{output_path}/main"
    rejects_path = f"{output_path}/rejects"
    _replay_deliveries(
        read_table(spark, data_dir, "raw_records"),
        lambda stream, checkpoint: loads.transform_and_load(
            stream, main_path, rejects_path, checkpoint, RUN_DATE
        ),
    )
    return spark.read.parquet(main_path)


STREAM_TRANSFORM_LOAD_SQL = f"""
SELECT batch_id, line_no, {RECORD_COLUMNS_SQL}, {derived_columns_sql(f"DATE '{RUN_DATE}'")} FROM raw_records WHERE value IS NOT NULL
"""


def stream_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate by category and value band, and return the final summary."""
    raw_df = read_table(spark, data_dir, "raw_records").select(
        "value", "category", "ingested_at"
    )
    return reports.summary_table(_replay_to_tables(raw_df, reports.keep_summary)).read()


STREAM_SUMMARY_TABLE_SQL = f"""
SELECT category, value_category, {SUMMARY_AGGREGATES_SQL}
FROM (SELECT category, {VALUE_BAND_SQL} AS value_category, {FINITE_VALUE_SQL} AS value FROM raw_records) GROUP BY ALL
"""


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream into an append-only table, and return that table."""
    raw_df = read_table(spark, data_dir, "raw_records").select(
        *RECORD_COLUMNS, "ingested_at"
    )
    return loads.unique_table(_replay_to_tables(raw_df, loads.deduplicate)).read()


STREAM_DEDUPLICATE_SQL = f"SELECT DISTINCT {RECORD_COLUMNS_SQL} FROM raw_records"


def stream_hourly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally score data quality per hourly event-time window, and return the final reports."""
    raw_df = read_table(spark, data_dir, "raw_records").select(
        *RECORD_COLUMNS, "ingested_at"
    )
    return reports.hourly_table(_replay_to_tables(raw_df, reports.score_hours)).read()


STREAM_HOURLY_QUALITY_SQL = record_scores_sql(
    "date_trunc('hour', timestamp) AS window_start"
)


def stream_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record for each id from the stream, and return the final table."""
    raw_df = read_table(spark, data_dir, "raw_records").select(
        *RECORD_COLUMNS, *ARRIVAL_ORDER
    )
    latest_df = latest_table(_replay_to_tables(raw_df, loads.keep_latest)).read()
    return latest_df.select(
        *RECORD_COLUMNS, *LINE_KEY_COLUMNS, "ingested_at", "times_seen"
    )


STREAM_UPSERT_LATEST_SQL = f"""
SELECT {RECORD_COLUMNS_SQL}, batch_id, line_no, ingested_at, count(*) OVER (PARTITION BY id) AS times_seen
FROM raw_records WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC, batch_id DESC, line_no DESC) = 1
"""


def stream_batch_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rows to manifests arriving before, with or after them, and return each batch's final state."""
    row_deliveries = split_into_deliveries(
        read_table(spark, data_dir, "raw_records").select(*ARRIVAL_ORDER)
    )
    manifest_deliveries = split_into_deliveries(
        read_table(spark, data_dir, "feed_batches"), "sent_at"
    )
    output_folder = create_scratch_table_folder(spark)
    with create_scratch_folder(spark, "replay") as folder:
        row_landing = LandingFolder(spark, f"{folder.path}/rows", RAW_RECORD_SCHEMA)
        manifest_landing = LandingFolder(
            spark, f"{folder.path}/manifests", MANIFEST_SCHEMA
        )
        for row_delivery_no, manifest_delivery_no in zip(
            ROW_DELIVERY_ORDER, MANIFEST_DELIVERY_ORDER
        ):
            row_landing.deliver(row_deliveries[row_delivery_no])
            manifest_landing.deliver(manifest_deliveries[manifest_delivery_no])
            checkpoint = f"{folder.path}/checkpoint"
            run_available_now(
                reports.track_batches(
                    row_landing.stream(),
                    manifest_landing.stream(),
                    output_folder,
                    checkpoint,
                )
            )
    return reports.batch_table(output_folder).read()


STREAM_BATCH_COMPLETION_SQL = """
SELECT batch_id, declared_rows, count(line_no) AS received_lines,
       min(ingested_at) FILTER (place = declared_rows) AS completed_at,
       coalesce(completed_at <= sent_at + INTERVAL 1 HOUR, false) AS on_time
FROM feed_batches LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY ingested_at) AS place
    FROM (SELECT DISTINCT batch_id, line_no, ingested_at FROM raw_records)
) USING (batch_id) GROUP BY batch_id, declared_rows, sent_at
"""


def stream_feed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stream by feed, and return the final activity sessions."""
    raw_df = read_table(spark, data_dir, "raw_records").select(
        "feed_id", "value", "ingested_at"
    )
    return reports.activity_table(
        _replay_to_tables(raw_df, reports.track_activity)
    ).read()


STREAM_FEED_ACTIVITY_SQL = """
WITH pauses AS (
    SELECT feed_id, ingested_at, value,
           epoch(ingested_at - lag(ingested_at) OVER (PARTITION BY feed_id ORDER BY ingested_at)) AS pause
    FROM raw_records WHERE feed_id IS NOT NULL
)
SELECT feed_id, min(ingested_at) AS started_at, max(ingested_at) AS ended_at, count(*) AS record_count,
       count(*) - count(value) AS null_values, max(pause) FILTER (pause > 3600) AS silence_seconds
FROM (SELECT *, count(*) FILTER (pause > 3600) OVER (PARTITION BY feed_id ORDER BY ingested_at) AS period FROM pauses)
GROUP BY feed_id, period
"""
