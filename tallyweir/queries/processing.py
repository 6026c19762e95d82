"""Queries for the batch ETL job and its stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.errors import NullConstraintError
from tallyweir.functions.rules import modulo_label
from tallyweir.operators.derive import audit_derived, with_derived_columns
from tallyweir.operators.summaries import control_totals, preview_rows, group_summary
from tallyweir.plans import stages
from tallyweir.plans.environment import MAIN_TABLE, SUMMARY_TABLE, Environment
from tallyweir.plans.processing import Run, StageFailedError, run_processing
from tallyweir.queries.sql_parts import (
    VALUE_BAND_SQL,
    ID_SUM_SQL,
    RECORD_COLUMNS_SQL,
    ROUNDED_VALUE_SQL,
    SUMMARY_AGGREGATES_SQL,
    IS_WEEKEND_SQL,
    derived_columns_sql,
)
from tallyweir.queries.support import (
    EXTRACT_TIME,
    NEXT_RUN_DATE,
    RUN_DATE,
    union_with_label,
    read_table,
    scratch_environments,
    table_path,
)
from tallyweir.records import RECORD_COLUMNS
from tallyweir.sources.catalog import list_schemas
from tallyweir.sources.folders import Folder
from tallyweir.sources.frames import create_report_df, union
from tallyweir.sources.scratch import pin, create_scratch_folder


def extract_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage as many synthetic records as the source has rows and return the staged data."""
    staging_folder = Folder(spark, create_scratch_folder(spark, "staging").path)
    stages.extract_synthetic_records(
        spark,
        read_table(spark, data_dir, "source_records").count(),
        EXTRACT_TIME,
        staging_folder,
    )
    return staging_folder.read()


def transform_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform stage with the source as its staging folder and return the processed data."""
    processed_folder = Folder(spark, create_scratch_folder(spark, "processed").path)
    stages.transform(
        Folder(spark, table_path(data_dir, "source_records")),
        processed_folder,
        RUN_DATE,
    )
    return processed_folder.read()


TRANSFORM_STAGE_SQL = f"""SELECT {RECORD_COLUMNS_SQL}, {derived_columns_sql(f"DATE '{RUN_DATE}'")} FROM source_records"""


def load_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load `processed_records` into the default environment and return the summary table."""
    with scratch_environments(spark) as make_environment:
        environment = make_environment(
            processed_path=table_path(data_dir, "processed_records")
        )
        stages.load(environment.processed, environment, RUN_DATE)
        return pin(environment.schema.table(SUMMARY_TABLE).read()).rows


LOAD_STAGE_SQL = f"SELECT category, value_category, {SUMMARY_AGGREGATES_SQL} FROM processed_records GROUP BY ALL"


def data_processing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run extract, transform and load on the source and return the summary table."""
    with scratch_environments(spark) as make_environment:
        environment = make_environment("dev")
        run_processing(
            read_table(spark, data_dir, "source_records"),
            environment,
            Run(1, RUN_DATE, "source_records"),
        )
        return pin(environment.schema.table(SUMMARY_TABLE).read()).rows


DATA_PROCESSING_JOB_SQL = f"SELECT category, {VALUE_BAND_SQL} AS value_category, {SUMMARY_AGGREGATES_SQL} FROM source_records GROUP BY ALL"


def data_processing_failed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job on clean and then raw records, reporting each stage's status and output totals per run."""
    report_rows = []
    with scratch_environments(spark) as make_environment:
        environment = make_environment("dev")
        for run_no, name in enumerate(["source_records", "raw_records"], start=1):
            source_df = read_table(spark, data_dir, name).select(*RECORD_COLUMNS)
            try:
                statuses, null_count = (
                    run_processing(source_df, environment, Run(run_no, RUN_DATE, name)),
                    0,
                )
            except StageFailedError as exc:
                if not isinstance(exc.__cause__, NullConstraintError):
                    raise
                statuses, null_count = exc.statuses, exc.__cause__.null_rows
            for stage, row_count, id_sum in _get_live_output_totals(
                environment
            ).collect():
                stage_null_count = null_count if stage == "transform" else None
                report_rows.append(
                    (
                        run_no,
                        stage,
                        statuses[stage],
                        stage_null_count,
                        row_count,
                        id_sum,
                    )
                )
    return create_report_df(
        spark,
        report_rows,
        "run_no int, stage string, status string, null_values bigint, live_rows bigint, live_id_sum decimal(38,0)",
    )


def _get_live_output_totals(environment: Environment) -> DataFrame:
    outputs = {
        "extract": environment.staging.read(),
        "transform": environment.processed.read(),
        "load": environment.schema.table(MAIN_TABLE).read(),
    }
    return union_with_label(
        "stage",
        {
            stage: control_totals(df).drop("null_values")
            for stage, df in outputs.items()
        },
    )


DATA_PROCESSING_FAILED_RUN_SQL = f"""
WITH totals AS (
    SELECT 1 AS run_no, count(*) AS live_rows, {ID_SUM_SQL} AS live_id_sum, 0 AS nulls FROM source_records
    UNION ALL SELECT 2, count(*), {ID_SUM_SQL}, count(*) - count(value) FROM raw_records
), stages AS (
    SELECT *, CASE WHEN nulls = 0 OR stage = 'extract' THEN 'succeeded'
                   WHEN stage = 'transform' THEN 'failed' ELSE 'skipped' END AS status
    FROM (SELECT run_no, nulls, unnest(['extract', 'transform', 'load']) AS stage FROM totals)
)
SELECT s.run_no, stage, status, CASE WHEN stage = 'transform' THEN s.nulls END AS null_values, live_rows, live_id_sum
FROM stages s JOIN totals t ON t.run_no = CASE WHEN status = 'succeeded' THEN s.run_no ELSE 1 END
"""


def data_processing_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the second run after transform, restart it, resubmit it, and return the main table."""
    revised_df = read_table(spark, data_dir, "revised_records").select(*RECORD_COLUMNS)
    second_run = Run(2, NEXT_RUN_DATE, "revised_records")
    with scratch_environments(spark) as make_environment:
        environment = make_environment("dev")
        run_processing(
            read_table(spark, data_dir, "source_records"),
            environment,
            Run(1, RUN_DATE, "source_records"),
        )
        run_processing(revised_df, environment, second_run, stop_after="transform")
        run_processing(revised_df, environment, second_run)
        run_processing(revised_df, environment, second_run)
        return pin(environment.schema.table(MAIN_TABLE).read()).rows


DATA_PROCESSING_RESTART_SQL = f"""SELECT {RECORD_COLUMNS_SQL}, {derived_columns_sql(f"DATE '{NEXT_RUN_DATE}'")} FROM revised_records"""


def run_lineage_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute two runs, resubmit the second, and return the lineage log of their inputs and outputs."""
    first_run = Run(1, RUN_DATE, "source_records")
    second_run = Run(2, NEXT_RUN_DATE, "revised_records")
    with scratch_environments(spark) as make_environment:
        environment = make_environment("dev")
        for run in (first_run, second_run, second_run):
            run_processing(
                read_table(spark, data_dir, run.source_name), environment, run
            )
        return pin(environment.run_log.read().drop("finished_at")).rows


RUN_LINEAGE_LOG_SQL = f"""
WITH runs AS (
    SELECT 1 AS run_no, 'source_records' AS source, DATE '{RUN_DATE}' AS processing_date,
           count(*) AS records, count(DISTINCT (category, {VALUE_BAND_SQL})) AS groups FROM source_records
    UNION ALL
    SELECT 2, 'revised_records', DATE '{NEXT_RUN_DATE}', count(*), count(DISTINCT (category, {VALUE_BAND_SQL}))
    FROM revised_records
)
SELECT run_no,
       unnest(['raw_data', 'clean_data', 'processed_data', 'data_summary']) AS target,
       unnest(['extract', 'transform', 'load', 'load']) AS stage,
       unnest([source, 'raw_data', 'clean_data', 'clean_data']) AS read_from,
       'dev' AS environment, unnest([records, records, records, groups]) AS row_count, processing_date
FROM runs
"""


def environment_catalog_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load dev, test and prod from separate inputs and list their catalog tables with column and row counts."""
    with scratch_environments(spark) as make_environment:
        default_env = make_environment(
            staging_path=table_path(data_dir, "source_records")
        )
        test_env = make_environment(
            "test", staging_path=table_path(data_dir, "revised_records")
        )
        prod_env = make_environment(
            "prod", processed_path=table_path(data_dir, "processed_records")
        )
        for environment in (default_env, test_env):
            stages.transform(environment.staging, environment.processed, RUN_DATE)
        for environment in (default_env, test_env, prod_env):
            stages.load(environment.processed, environment, RUN_DATE)

        schemas = list_schemas(spark)
        table_sizes_df = union(
            _get_table_size(environment, table_name)
            for environment in (default_env, test_env, prod_env)
            if environment.schema.name in schemas
            for table_name in environment.schema.table_names()
        )
        return pin(table_sizes_df).rows


def _get_table_size(environment: Environment, table_name: str) -> DataFrame:
    df = environment.schema.table(table_name).read()
    return df.agg(
        F.lit(environment.name).alias("environment"),
        F.lit(table_name).alias("table_name"),
        F.lit(len(df.columns)).alias("column_count"),
        F.count("*").alias("row_count"),
    )


ENVIRONMENT_CATALOG_INVENTORY_SQL = f"""
SELECT environment, unnest(['processed_data', 'data_summary']) AS table_name,
       unnest([width, 6]) AS column_count, unnest([records, groups]) AS row_count
FROM (
    SELECT 'dev' AS environment, 8 AS width, count(*) AS records, count(DISTINCT (category, {VALUE_BAND_SQL})) AS groups
    FROM source_records
    UNION ALL SELECT 'test', 9, count(*), count(DISTINCT (category, {VALUE_BAND_SQL})) FROM revised_records
    UNION ALL SELECT 'prod', 8, count(*), count(DISTINCT (category, value_category)) FROM processed_records
)
"""


def derive_columns_ungated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all derived columns for the raw records without enforcing the null constraint."""
    return with_derived_columns(
        read_table(spark, data_dir, "raw_records"), RUN_DATE
    ).select(
        "batch_id",
        "line_no",
        "id",
        "value",
        modulo_label("id").alias("id_label"),
        "value_rounded",
        "value_category",
        "is_weekend",
        "processing_date",
    )


DERIVE_COLUMNS_UNGATED_SQL = f"""
SELECT batch_id, line_no, id, value, CASE id % 3 WHEN 0 THEN 'A' WHEN 1 THEN 'B' ELSE 'C' END AS id_label,
       {ROUNDED_VALUE_SQL} AS value_rounded, {VALUE_BAND_SQL} AS value_category, {IS_WEEKEND_SQL} AS is_weekend,
       DATE '{RUN_DATE}' AS processing_date
FROM raw_records
"""


def derived_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return processed records whose derived columns do not match the current rules."""
    return audit_derived(read_table(spark, data_dir, "processed_records")).select(
        "id",
        "value",
        "processing_date",
        "expected_rounded",
        "expected_category",
        "expected_weekend",
        "wrong_columns",
    )


DERIVED_COLUMN_AUDIT_SQL = f"""
SELECT id, value, processing_date,
       {ROUNDED_VALUE_SQL} AS expected_rounded, {VALUE_BAND_SQL} AS expected_category, {IS_WEEKEND_SQL} AS expected_weekend,
       concat_ws(',', CASE WHEN value_rounded IS DISTINCT FROM expected_rounded THEN 'value_rounded' END,
                      CASE WHEN value_category IS DISTINCT FROM expected_category THEN 'value_category' END,
                      CASE WHEN is_weekend IS DISTINCT FROM expected_weekend THEN 'is_weekend' END) AS wrong_columns
FROM processed_records WHERE wrong_columns <> ''
"""


def summary_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary that loading the revised extract would publish, without writing anything."""
    return group_summary(
        with_derived_columns(
            read_table(spark, data_dir, "revised_records"), NEXT_RUN_DATE
        )
    )


SUMMARY_DRY_RUN_SQL = f"SELECT category, {VALUE_BAND_SQL} AS value_category, {SUMMARY_AGGREGATES_SQL} FROM revised_records GROUP BY ALL"


def transform_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the transform output for the five records with the lowest ids."""
    return with_derived_columns(
        preview_rows(
            read_table(spark, data_dir, "source_records"), ["id"], stages.PREVIEW_ROWS
        ),
        RUN_DATE,
    )


TRANSFORM_PREVIEW_SQL = f"{TRANSFORM_STAGE_SQL} ORDER BY id LIMIT 5"
