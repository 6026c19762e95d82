"""Batch job interoperability scenarios: external access by path, SQL access via the catalog, and release promotion."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.errors import NullConstraintError
from tallyweir.functions.numbers import exact_sum, total
from tallyweir.plans import stages
from tallyweir.plans.environment import MAIN_TABLE, SUMMARY_TABLE
from tallyweir.plans.promotion import promote_release
from tallyweir.queries.sql_parts import (
    ID_SUM_SQL,
    RECORD_NULL_COUNT_SQL,
    RECORD_COLUMNS_SQL,
)
from tallyweir.queries.support import (
    MONITOR_TIME,
    RUN_DATE,
    read_table,
    scratch_environments,
    table_path,
)
from tallyweir.records import RECORD_COLUMNS
from tallyweir.sources.catalog import Table
from tallyweir.sources.files import Location
from tallyweir.sources.frames import create_report_df

log = logging.getLogger(__name__)


def folder_handoff_with_outsiders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interleave external and pipeline writes to both folders, and report what an external reader sees at each step."""
    report_rows = []
    with scratch_environments(spark) as make_environment:
        environment = make_environment()
        folders = {"staging": environment.staging, "processed": environment.processed}
        for step_no, name in enumerate(
            ["processed_records", "source_records", "revised_records", "raw_records"], 1
        ):
            input_df = read_table(spark, data_dir, name)
            if name == "source_records":
                stages.extract(input_df, environment.staging)
            else:
                input_df.write.parquet(environment.staging.path, "overwrite")
            try:
                if name == "processed_records":
                    input_df.write.parquet(environment.processed.path)
                else:
                    stages.transform(
                        environment.staging, environment.processed, RUN_DATE
                    )
            except NullConstraintError as error:
                log.info("step %d was refused: %s", step_no, error)
            report_rows += [
                (step_no, label, *_read_path_stats(spark, folder.path))
                for label, folder in folders.items()
            ]
    metrics_ddl = "row_count bigint, id_sum decimal(38,0), stored_rows bigint"
    schema = f"step_no int, folder string, column_names string, {metrics_ddl}"
    return create_report_df(spark, report_rows, schema)


def _read_path_stats(spark: SparkSession, path: str) -> tuple:
    """Return the columns, row count and ID sum of a plain Parquet read, plus the row count including hidden folders."""
    df = spark.read.parquet(path)
    count, id_sum = df.agg(F.count("*"), exact_sum("id")).first()
    hidden_paths = [
        f"{path}/{name}"
        for name in Location(spark, path).subfolders()
        if name[0] in "._"
    ]
    reader = spark.read.schema(df.schema).option("recursiveFileLookup", True)
    return (
        ",".join(df.columns),
        count,
        id_sum,
        count + (reader.parquet(*hidden_paths).count() if hidden_paths else 0),
    )


FOLDER_HANDOFF_WITH_OUTSIDERS_SQL = f"""
WITH inputs AS (
    SELECT 1 AS step_no, '' AS extra, count(*) AS row_count, {ID_SUM_SQL} AS id_sum, true AS passes FROM processed_records
    UNION ALL SELECT 2, '', count(*), {ID_SUM_SQL}, true FROM source_records
    UNION ALL SELECT 3, ',unit', count(*), {ID_SUM_SQL}, true FROM revised_records
    UNION ALL SELECT 4, ',feed_id,batch_id,line_no,ingested_at,note', count(*), {ID_SUM_SQL}, count(*) = count(value)
    FROM raw_records
)
SELECT step.step_no, folder,
       'id,timestamp,value,category' || held.extra || CASE WHEN folder = 'staging' AND step.step_no > 1 THEN ''
           ELSE ',value_rounded,value_category,processing_date,is_weekend' END AS column_names,
       held.row_count, held.id_sum, held.row_count AS stored_rows
FROM (SELECT *, unnest(['staging', 'processed']) AS folder FROM inputs) step
JOIN inputs held ON held.step_no = step.step_no - (folder = 'processed' AND NOT step.passes)::INT
"""


def catalog_handoff_to_sql_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interleave a user's CREATE, INSERT and DROP statements with two loads, and report the catalog state per step."""
    source_df, processed_df = (
        read_table(spark, data_dir, name)
        for name in ("source_records", "processed_records")
    )
    report_rows = []
    with scratch_environments(spark) as make_environment:
        environment = make_environment(
            "dev", processed_path=table_path(data_dir, "processed_records")
        )
        tables = {
            name: environment.schema.table(name) for name in (MAIN_TABLE, SUMMARY_TABLE)
        }
        main_table_name = tables[MAIN_TABLE].name
        steps = [
            lambda: spark.sql(
                f"CREATE TABLE {main_table_name} USING parquet AS SELECT * FROM {{rows}}",
                rows=source_df,
            ),
            lambda: stages.load(environment.processed, environment, RUN_DATE),
            lambda: spark.sql(
                f"INSERT INTO {main_table_name} SELECT * FROM {{rows}}",
                rows=processed_df,
            ),
            lambda: stages.load(environment.processed, environment, RUN_DATE, "orc"),
            lambda: [
                spark.sql(f"DROP TABLE {table.name}") for table in tables.values()
            ],
        ]
        environment.create_schema()
        for step_no, step in enumerate(steps, start=1):
            step()
            report_rows += [
                (step_no, name, *_read_catalog_stats(table))
                for name, table in tables.items()
            ]
    return create_report_df(
        spark,
        report_rows,
        "step_no int, table_name string, table_type string, storage_format string, column_count int, "
        "row_count bigint, record_total bigint",
    )


def _read_catalog_stats(table: Table) -> tuple:
    if not table.exists():
        return (None,) * 5
    df, details = table.read(), table.details()
    record_total = (
        total("record_count") if "record_count" in df.columns else F.count("*")
    )
    return (
        details["type"],
        details["provider"].lower(),
        len(df.columns),
        *df.agg(F.count("*"), record_total).first(),
    )


CATALOG_HANDOFF_TO_SQL_USERS_SQL = """
WITH sizes AS (
    SELECT count(*) AS records, count(DISTINCT (category, value_category)) AS groups FROM processed_records
), present AS (
    SELECT 1 AS step_no, 'processed_data' AS table_name, 4 AS column_count, count(*) AS row_count,
           count(*) AS record_total FROM source_records
    UNION ALL SELECT unnest([2, 4]), 'processed_data', 8, records, records FROM sizes
    UNION ALL SELECT 3, 'processed_data', 8, 2 * records, 2 * records FROM sizes
    UNION ALL SELECT unnest([2, 3, 4]), 'data_summary', 6, groups, records FROM sizes
)
SELECT step_no, table_name, 'MANAGED' AS table_type, IF(step_no = 4, 'orc', 'parquet') AS storage_format,
       column_count, row_count, record_total FROM present
UNION ALL
SELECT unnest([1, 5, 5]), unnest(['data_summary', 'data_summary', 'processed_data']), NULL, NULL, NULL, NULL, NULL
"""


def release_promotion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote a release of clean records, then one of raw records, and report every environment's state after each."""
    raw_df = (
        read_table(spark, data_dir, "raw_records")
        .select(*RECORD_COLUMNS)
        .where(F.col("value").isNotNull())
    )
    report_rows = []
    with scratch_environments(spark) as make_environment:
        environments = [make_environment(name) for name in ("dev", "test", "prod")]
        for release_no, source_df in enumerate(
            [read_table(spark, data_dir, "source_records"), raw_df], start=1
        ):
            for name, (status, report) in promote_release(
                source_df, *environments, RUN_DATE, MONITOR_TIME
            ).items():
                row = report.verdict.first()
                report_rows.append(
                    (
                        release_no,
                        name,
                        status,
                        row.total_records,
                        row.quality_score,
                        row.used_fallback,
                    )
                )
    return create_report_df(
        spark,
        report_rows,
        "release_no int, environment string, status string, total_records bigint, quality_score double, "
        "used_fallback boolean",
    )


RELEASE_PROMOTION_JOB_SQL = f"""
WITH inputs AS (
    SELECT 1 AS release_no, {RECORD_COLUMNS_SQL} FROM source_records
    UNION ALL SELECT 2, {RECORD_COLUMNS_SQL} FROM raw_records WHERE value IS NOT NULL
), releases AS (
    SELECT release_no, count(value) AS records, records > 0 AND bool_and(value BETWEEN 0 AND 100) AS is_sound,
           CASE WHEN records = 0 THEN 100 ELSE greatest(0, 100 - 100 * sum({RECORD_NULL_COUNT_SQL}) / (8 * records)
               - 100 * (records - count(DISTINCT ({RECORD_COLUMNS_SQL}))) / records) END AS score
    FROM (SELECT unnest([1, 2]) AS release_no) LEFT JOIN inputs USING (release_no) GROUP BY release_no
), steps AS (
    SELECT *, CASE WHEN is_sound OR environment = 'dev' THEN 'loaded'
                   WHEN environment = 'test' THEN 'failed' ELSE 'skipped' END AS status,
           max(release_no) FILTER (status = 'loaded') OVER (PARTITION BY environment ORDER BY release_no) AS live_no
    FROM (SELECT release_no, is_sound, unnest(['dev', 'test', 'prod']) AS environment FROM releases)
)
SELECT steps.release_no, environment, status, coalesce(records, 100) AS total_records,
       coalesce(score, 100) AS quality_score, live_no IS NULL AS used_fallback
FROM steps LEFT JOIN releases ON releases.release_no = live_no
"""
