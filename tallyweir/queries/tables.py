"""Queries for staging and table lifecycle: schemas, locations, versioning and concurrent access."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.errors import SchemaMismatchError
from tallyweir.operators.summaries import control_totals
from tallyweir.plans import stages
from tallyweir.plans.environment import MAIN_TABLE, SUMMARY_TABLE
from tallyweir.plans.ingest import (
    TYPED_TABLE,
    UNREADABLE_TABLE,
    ingest_text,
    stage_feed_records,
)
from tallyweir.plans.release_checks import scratch_area
from tallyweir.queries.sql_parts import VALUE_BAND_SQL, ID_SUM_SQL, RECORD_COLUMNS_SQL
from tallyweir.queries.support import (
    RUN_DATE,
    union_with_label,
    read_table,
    scratch_environments,
    create_scratch_table_folder,
    table_path,
)
from tallyweir.records import RECORD_COLUMNS
from tallyweir.sources.catalog import list_schemas
from tallyweir.sources.drops import read_file_drops, write_file_drop
from tallyweir.sources.files import Location
from tallyweir.sources.folders import Folder
from tallyweir.sources.frames import create_report_df
from tallyweir.sources.scratch import pin, create_scratch_folder

log = logging.getLogger(__name__)


def extract_feeds_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw records by ingest date, and return control totals for the staged data."""
    staging = Folder(spark, create_scratch_folder(spark, "staging").path)
    return stage_feed_records(
        read_table(spark, data_dir, "raw_records"), staging
    ).select(
        "ingest_date",
        "row_count",
        "batch_count",
        "id_sum",
        "null_values",
        "null_categories",
        "note_chars",
    )


EXTRACT_FEEDS_TO_STAGING_SQL = f"""
SELECT ingested_at::DATE AS ingest_date, count(*) AS row_count, count(DISTINCT batch_id) AS batch_count,
       {ID_SUM_SQL} AS id_sum, count(*) - count(value) AS null_values, count(*) - count(category) AS null_categories,
       coalesce(sum(length(note)), 0)::BIGINT AS note_chars
FROM raw_records GROUP BY ALL
"""


def mixed_schema_staging_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write two extracts as file drops, the second with an added column, and read them with a merged schema."""
    staging_path = create_scratch_folder(spark, "drops").path
    for drop_no, table_name in enumerate(
        ["source_records", "revised_records"], start=1
    ):
        write_file_drop(read_table(spark, data_dir, table_name), staging_path, drop_no)
    return read_file_drops(spark, staging_path)


MIXED_SCHEMA_STAGING_READ_SQL = f"""
SELECT 1 AS drop_no, {RECORD_COLUMNS_SQL}, NULL::VARCHAR AS unit FROM source_records
UNION ALL SELECT 2, {RECORD_COLUMNS_SQL}, unit FROM revised_records
"""


def typed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse string records into typed columns, and return both the staged and the quarantined rows."""
    output_folder = create_scratch_table_folder(spark)
    ingest_text(read_table(spark, data_dir, "untyped_records"), output_folder)
    staged_df = (
        (output_folder / TYPED_TABLE)
        .read()
        .withColumns({"bad_columns": F.lit(""), "accepted": F.lit(True)})
    )
    return staged_df.unionByName(
        (output_folder / UNREADABLE_TABLE)
        .read()
        .drop("delivered")
        .withColumn("accepted", F.lit(False))
    )


TYPED_INGEST_SQL = r"""
WITH texts AS (
    SELECT line_id, nullif(trim(id, ' '), '') AS id_text, nullif(trim(timestamp, ' '), '') AS time_text,
           nullif(trim(value, ' '), '') AS value_text, nullif(trim(category, ' '), '') AS category
    FROM untyped_records
), typed AS (
    SELECT *,
        CASE WHEN id_text SIMILAR TO '[+-]?\d+' THEN TRY_CAST(id_text AS BIGINT) END AS id,
        CASE WHEN time_text SIMILAR TO '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d' AND time_text >= '0001'
             THEN try_strptime(replace(time_text, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS timestamp,
        CASE WHEN value_text SIMILAR TO '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?' AND isfinite(TRY_CAST(value_text AS DOUBLE))
             THEN TRY_CAST(value_text AS DOUBLE) END AS value
    FROM texts
)
SELECT line_id, id, timestamp, value, category,
       concat_ws(',', CASE WHEN id IS NULL AND id_text IS NOT NULL THEN 'id' END,
                      CASE WHEN timestamp IS NULL AND time_text IS NOT NULL THEN 'timestamp' END,
                      CASE WHEN value IS NULL AND value_text IS NOT NULL THEN 'value' END) AS bad_columns,
       bad_columns = '' AS accepted
FROM typed
"""


def overwrite_schema_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt six managed table overwrites, with or without schema enforcement, and report the state after each."""
    source_df = read_table(spark, data_dir, "source_records")
    revised_df = read_table(spark, data_dir, "revised_records")
    writes = [
        (source_df, False),
        (revised_df, False),
        (revised_df.drop("unit"), False),
        (read_table(spark, data_dir, "processed_records"), True),
        (read_table(spark, data_dir, "untyped_records").drop("line_id"), True),
        (source_df, False),
    ]
    report_rows = []
    with scratch_area(spark, "overwrites") as area:
        area.create_schema()
        table = area.schema.table("records")
        for write_no, (df, replace_schema) in enumerate(writes, start=1):
            try:
                table.overwrite(df, replace_schema)
                accepted = True
            except SchemaMismatchError as error:
                log.info("write %d was refused: %s", write_no, error)
                accepted = False
            live_df = table.read()
            report_rows.append(
                (
                    write_no,
                    accepted,
                    live_df.count(),
                    ",".join(live_df.columns),
                    dict(live_df.dtypes)["value"],
                )
            )
    schema = "write_no int, accepted boolean, live_rows bigint, live_columns string, value_type string"
    return create_report_df(spark, report_rows, schema)


OVERWRITE_SCHEMA_RULES_SQL = """
SELECT unnest([1, 2]) AS write_no, unnest([true, false]) AS accepted, count(*) AS live_rows,
       'id,timestamp,value,category' AS live_columns, 'double' AS value_type FROM source_records
UNION ALL SELECT 3, true, count(*), 'id,timestamp,value,category', 'double' FROM revised_records
UNION ALL SELECT 4, true, count(*),
       'id,timestamp,value,category,value_rounded,value_category,processing_date,is_weekend', 'double'
       FROM processed_records
UNION ALL SELECT unnest([5, 6]), unnest([true, false]), count(*), 'id,timestamp,value,category', 'string'
       FROM untyped_records
"""


def external_table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, drop, re-register and clean up an external table, reporting the state after each step."""
    processed_df = read_table(spark, data_dir, "processed_records")
    report_rows = []

    def record_state(succeeded: bool = True) -> None:
        table_row_count = table.read().count() if table.exists() else None
        folder_row_count = (
            spark.read.schema(processed_df.schema).parquet(path).count()
            if Location(spark, path).exists()
            else 0
        )
        report_rows.append(
            (
                len(report_rows) + 1,
                succeeded,
                area.schema.name in list_schemas(spark),
                table_row_count,
                folder_row_count,
            )
        )

    with scratch_area(spark, "external") as area:
        table = area.schema.table("records")
        path = f"{area.path}/records"
        area.create_schema()
        table.create_external(processed_df, path)
        record_state()
        for step in (
            area.schema.drop,
            table.drop,
            table.drop,
            lambda: table.register(path),
        ):
            try:
                step()
                record_state()
            except AnalysisException as error:
                if error.getCondition() != "SCHEMA_NOT_EMPTY":
                    raise
                record_state(succeeded=False)
    record_state()
    return create_report_df(
        spark,
        report_rows,
        "step_no int, succeeded boolean, schema_exists boolean, table_rows bigint, folder_rows bigint",
    )


EXTERNAL_TABLE_LIFECYCLE_SQL = """
SELECT step_no, step_no <> 2 AS succeeded, step_no < 6 AS schema_exists,
       CASE WHEN step_no IN (1, 2, 5) THEN records END AS table_rows,
       CASE WHEN step_no < 6 THEN records ELSE 0 END AS folder_rows
FROM (SELECT unnest([1, 2, 3, 4, 5, 6]) AS step_no, count(*) AS records FROM processed_records)
"""


def table_history_and_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table three times, roll back the bad last load, and return the history with per-version totals."""
    input_tables = ("source_records", "revised_records", "raw_records")
    with scratch_environments(spark) as create_environment:
        versioned_schema = create_environment().live
        for table_name in input_tables:
            versioned_schema.publish(
                {
                    MAIN_TABLE: read_table(spark, data_dir, table_name).select(
                        *RECORD_COLUMNS
                    )
                }
            )
        versioned_schema.restore(1)

        totals_by_version = {
            version: control_totals(versioned_schema.read(MAIN_TABLE, version))
            for version in range(len(input_tables) + 1)
        }
        history_df = versioned_schema.history().select(
            "version", "operation", "restored_from", "is_current"
        )
        return pin(
            history_df.join(union_with_label("version", totals_by_version), "version")
        ).rows


TABLE_HISTORY_AND_RESTORE_SQL = " UNION ALL ".join(
    f"""
    SELECT {version} AS version, '{"restore" if version == 3 else "overwrite"}' AS operation,
           CASE WHEN {version} = 3 THEN 1 END AS restored_from, {version} = 3 AS is_current,
           count(*) AS row_count, {ID_SUM_SQL} AS id_sum, count(*) - count(value) AS null_values
    FROM {table_name}"""
    for version, table_name in enumerate(
        ["source_records", "revised_records", "raw_records", "revised_records"]
    )
)


def publish_under_concurrent_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two extracts into the live schema, and check that concurrent readers see consistent snapshots.

    After each load, a query over the main and summary tables is resolved against the catalog but not executed
    until all loads finish. The result has one row per load, indicating whether the two tables' totals matched.
    """
    queries_by_load = {}
    with scratch_environments(spark) as create_environment:
        environment = create_environment("prod")
        main_table, summary_table = (
            environment.live.schema.table(table_name).name
            for table_name in (MAIN_TABLE, SUMMARY_TABLE)
        )
        for load_no, table_name in enumerate(
            ["source_records", "revised_records"], start=1
        ):
            stages.transform(
                Folder(spark, table_path(data_dir, table_name)),
                environment.processed,
                RUN_DATE,
            )
            stages.load_live(environment.processed, environment, RUN_DATE)
            queries_by_load[load_no] = spark.sql(
                f"""SELECT '{table_name}' AS input_table, *, summarized_rows = total_records AS passed FROM (
                    SELECT count(*) AS group_count, coalesce(sum(record_count), 0) AS summarized_rows,
                           (SELECT count(*) FROM {main_table}) AS total_records
                    FROM {summary_table})"""
            )
        return pin(union_with_label("load_no", queries_by_load)).rows


PUBLISH_UNDER_CONCURRENT_USE_SQL = " UNION ALL ".join(
    f"""
    SELECT {load_no} AS load_no, '{table_name}' AS input_table, count(DISTINCT (category, {VALUE_BAND_SQL})) AS group_count,
           count(*) AS summarized_rows, count(*) AS total_records, true AS passed
    FROM {table_name}"""
    for load_no, table_name in enumerate(["source_records", "revised_records"], start=1)
)
