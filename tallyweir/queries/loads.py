"""Queries for quality-gated and incremental loads."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.operators import changes
from tallyweir.operators.derive import with_band
from tallyweir.plans import gated_loads, incremental
from tallyweir.plans.environment import MAIN_TABLE
from tallyweir.queries.sql_parts import (
    VALUE_BAND_SQL,
    FINITE_VALUE_SQL,
    RECORD_COLUMNS_SQL,
    derived_columns_sql,
    table_score_sql,
)
from tallyweir.queries.support import (
    NEXT_RUN_DATE,
    RUN_DATE,
    split_into_deliveries,
    read_table,
    create_scratch_table_folder,
)
from tallyweir.records import LINE_KEY_COLUMNS, RECORD_COLUMNS
from tallyweir.sources.folders import Folder
from tallyweir.sources.frames import create_report_df
from tallyweir.sources.scratch import create_scratch_folder

BACKFILL_DATES = (date(2025, 2, 1), date(2025, 2, 7))


def quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw records into the main and quarantine tables and return their union."""
    tables = create_scratch_table_folder(spark)
    gated_loads.load_with_quarantine(read_table(spark, data_dir, "raw_records"), tables)
    main_df = (tables / MAIN_TABLE).read().withColumn("destination", F.lit("main"))
    quarantine_df = (
        (tables / gated_loads.QUARANTINE_TABLE)
        .read()
        .withColumn("destination", F.lit("quarantine"))
    )
    return main_df.unionByName(quarantine_df, allowMissingColumns=True).select(
        *LINE_KEY_COLUMNS,
        *RECORD_COLUMNS,
        "copies",
        "destination",
        "reason",
        "value_category",
    )


QUARANTINE_LOAD_SQL = f"""
SELECT * EXCLUDE (reason), CASE WHEN reason IS NULL THEN 'main' ELSE 'quarantine' END AS destination, reason,
       CASE WHEN reason IS NULL THEN {VALUE_BAND_SQL} END AS value_category
FROM (SELECT batch_id, line_no, {RECORD_COLUMNS_SQL}, count(*) AS copies,
             CASE WHEN id IS NULL THEN 'null_id' WHEN value IS NULL THEN 'null_value'
                  WHEN value < 0 OR value > 100 THEN 'out_of_range' END AS reason
      FROM raw_records GROUP BY ALL)
"""


def quality_gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to publish three datasets to the same main table and report which pass the quality gate."""
    report_rows = []
    with create_scratch_folder(spark, "tables") as folder:
        tables = Folder(spark, folder.path)
        for attempt_no, name in enumerate(
            ["source_records", "raw_records", "processed_records"], start=1
        ):
            *metrics, alert = gated_loads.publish_if_sound(
                read_table(spark, data_dir, name), tables
            )
            report_rows.append(
                (attempt_no, *metrics, not alert, (tables / MAIN_TABLE).read().count())
            )
    return create_report_df(
        spark,
        report_rows,
        "attempt_no int, total_records bigint, null_cells bigint, duplicate_count bigint, quality_score double, "
        "published boolean, live_rows bigint",
    )


QUALITY_GATED_PUBLISH_SQL = f"""
SELECT attempt_no, total_records, null_cells, duplicate_count, quality_score, NOT alert AS published,
       last_value(CASE WHEN NOT alert THEN total_records END IGNORE NULLS) OVER (ORDER BY attempt_no) AS live_rows
FROM (SELECT 1 AS attempt_no, * FROM ({table_score_sql("source_records")})
      UNION ALL SELECT 2, * FROM ({table_score_sql("raw_records")})
      UNION ALL SELECT 3, * FROM ({table_score_sql("processed_records")}))
"""


def batch_null_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only batches with no nulls in `value` and return each batch's validation result."""
    return gated_loads.load_clean_batches(
        read_table(spark, data_dir, "raw_records"), create_scratch_table_folder(spark)
    )


BATCH_NULL_GATE_SQL = """
SELECT batch_id, count(*) AS row_count, count(*) - count(value) AS null_values, null_values = 0 AS passed,
       min(line_no) FILTER (value IS NULL) AS first_bad_line,
       CASE WHEN passed THEN row_count ELSE 0 END AS published_rows
FROM raw_records GROUP BY batch_id
"""


def incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three deliveries, one late-arriving and one replayed, and return the resulting table."""
    tables = create_scratch_table_folder(spark)
    deliveries = split_into_deliveries(read_table(spark, data_dir, "raw_records"))
    for delivery_no in (1, 3, 2, 3):
        incremental.upsert_latest(
            deliveries[delivery_no], tables, f"delivery {delivery_no}"
        )
    latest_df = incremental.latest_table(tables).read()
    return latest_df.select(
        *RECORD_COLUMNS, *LINE_KEY_COLUMNS, "ingested_at", "first_ingested_at"
    )


INCREMENTAL_UPSERT_SQL = f"""
SELECT {RECORD_COLUMNS_SQL}, batch_id, line_no, ingested_at, min(ingested_at) OVER (PARTITION BY id) AS first_ingested_at
FROM raw_records WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC, batch_id DESC, line_no DESC) = 1
"""


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records added, removed or changed between the source and revised snapshots."""
    old_df = read_table(spark, data_dir, "source_records")
    new_df = read_table(spark, data_dir, "revised_records")
    comparison_columns = (
        F.col(side)[name].alias(f"{side}_{name}")
        for name in ("value", "category")
        for side in ("old", "new")
    )
    return changes.snapshot_diff(old_df, new_df).select(
        "id", "change", "changed_columns", *comparison_columns
    )


SNAPSHOT_DIFF_SQL = """
SELECT id, CASE WHEN old.id IS NULL THEN 'added' WHEN new.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN change = 'changed' THEN concat_ws(',',
           CASE WHEN old.timestamp <> new.timestamp THEN 'timestamp' END,
           CASE WHEN old.value <> new.value THEN 'value' END,
           CASE WHEN old.category <> new.category THEN 'category' END) END AS changed_columns,
       old.value AS old_value, new.value AS new_value, old.category AS old_category, new.category AS new_category
FROM source_records old FULL JOIN revised_records new USING (id) WHERE changed_columns IS DISTINCT FROM ''
"""


def snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source snapshot, merge the revised snapshot on two consecutive days, and return the table."""
    tables = create_scratch_table_folder(spark)
    for day_offset, name in enumerate(
        ["source_records", "revised_records", "revised_records"]
    ):
        incremental.merge_snapshot(
            read_table(spark, data_dir, name), tables, RUN_DATE + timedelta(day_offset)
        )
    return (tables / MAIN_TABLE).read()


SNAPSHOT_MERGE_SQL = f"""
SELECT *, {derived_columns_sql(f"DATE '{RUN_DATE}'")}
FROM (SELECT {RECORD_COLUMNS_SQL} FROM source_records INTERSECT SELECT {RECORD_COLUMNS_SQL} FROM revised_records)
UNION ALL
SELECT *, {derived_columns_sql(f"DATE '{NEXT_RUN_DATE}'")}
FROM (SELECT {RECORD_COLUMNS_SQL} FROM revised_records EXCEPT SELECT {RECORD_COLUMNS_SQL} FROM source_records)
"""


def incremental_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate three deliveries (one replayed) by feed and value band, and return the summary."""
    tables = create_scratch_table_folder(spark)
    deliveries = split_into_deliveries(
        with_band(read_table(spark, data_dir, "raw_records"))
    )
    group_columns = ["feed_id", "value_category"]
    for delivery_no in (1, 2, 2, 3):
        incremental.refresh_summary(
            deliveries[delivery_no], group_columns, tables, f"delivery {delivery_no}"
        )
    summary_df = (
        incremental.running_summary(tables, group_columns)
        .read()
        .withColumnRenamed("value_count", "finite_count")
    )
    return summary_df.select(
        *group_columns,
        "record_count",
        "finite_count",
        "avg_value",
        "stddev_value",
        "min_value",
        "max_value",
    )


INCREMENTAL_SUMMARY_REFRESH_SQL = f"""
SELECT feed_id, value_category, count(*) AS record_count, count(usable) AS finite_count, avg(usable) AS avg_value,
       stddev_samp(usable) AS stddev_value, min(usable) AS min_value, max(usable) AS max_value
FROM (SELECT feed_id, {VALUE_BAND_SQL} AS value_category, {FINITE_VALUE_SQL} AS usable FROM raw_records) GROUP BY ALL
"""


def date_range_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source by date, backfill one week from the revised extract, and return the resulting table."""
    tables = create_scratch_table_folder(spark)
    incremental.load_by_date(
        read_table(spark, data_dir, "source_records"), tables, RUN_DATE
    )
    incremental.backfill_dates(
        read_table(spark, data_dir, "revised_records"),
        tables,
        *BACKFILL_DATES,
        NEXT_RUN_DATE,
    )
    return (
        (tables / incremental.DATED_TABLE)
        .read()
        .select(
            "id",
            "record_date",
            "timestamp",
            "value",
            "category",
            "value_category",
            "processing_date",
        )
    )


DATE_RANGE_BACKFILL_SQL = f"""
SELECT id, timestamp::DATE AS record_date, timestamp, value, category, {VALUE_BAND_SQL} AS value_category,
       CASE WHEN corrected THEN DATE '{NEXT_RUN_DATE}' ELSE DATE '{RUN_DATE}' END AS processing_date
FROM (SELECT {RECORD_COLUMNS_SQL}, false AS corrected FROM source_records UNION ALL SELECT {RECORD_COLUMNS_SQL}, true FROM revised_records)
WHERE corrected = (record_date BETWEEN '{BACKFILL_DATES[0]}' AND '{BACKFILL_DATES[1]}')
"""


def record_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 history table with the versions and validity intervals of each id."""
    history_table = create_scratch_table_folder(spark)
    history_table.replace(
        changes.build_version_history(read_table(spark, data_dir, "raw_records"))
    )
    return history_table.read().withColumn("version", F.col("version").cast("int"))


RECORD_VERSION_HISTORY_SQL = """
WITH openings AS (
    SELECT * FROM raw_records WHERE id IS NOT NULL
    QUALIFY lag((timestamp, value, category)) OVER (PARTITION BY id ORDER BY ingested_at, batch_id, line_no)
            IS DISTINCT FROM (timestamp, value, category)
)
SELECT id, (row_number() OVER arrival)::INT AS version, timestamp, value, category, ingested_at AS valid_from,
       lead(ingested_at) OVER arrival AS valid_to, valid_to IS NULL AS is_current
FROM openings WINDOW arrival AS (PARTITION BY id ORDER BY ingested_at, batch_id, line_no)
"""
