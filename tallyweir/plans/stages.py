"""Batch extract, transform and load stages. Stages exchange data only through storage.

Every write is verified by row count, and any error propagates to fail the stage.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, Row, SparkSession

from tallyweir.errors import verify_equal
from tallyweir.functions.numbers import total
from tallyweir.operators.derive import with_derived_columns
from tallyweir.operators.gates import enforce_no_nulls, group_total_check
from tallyweir.operators.summaries import group_summary
from tallyweir.plans.environment import MAIN_TABLE, SUMMARY_TABLE, Environment
from tallyweir.sources.folders import Folder
from tallyweir.sources.frames import generate_synthetic_records

PREVIEW_ROWS = 5

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TransformReport:
    """Row count and preview of the transform stage's output."""

    rows: int
    preview: list[Row]


@dataclass(frozen=True)
class LoadReport:
    """Target tables and row counts of the load stage."""

    schema: str
    main_table: str
    summary_table: str
    processing_date: date
    main_rows: int
    summary_rows: int


def extract(source_df: DataFrame, staging: Folder) -> int:
    """Overwrite the staging folder with the source data and return the row count."""
    row_count = staging.replace(source_df)
    log.info("staged %d rows in %s", row_count, staging.path)
    return row_count


def extract_synthetic_records(
    spark: SparkSession, num_records: int, run_time: datetime, staging: Folder
) -> int:
    """Stage `num_records` synthetic records so downstream stages can run before a source is connected."""
    return extract(generate_synthetic_records(spark, num_records, run_time), staging)


def transform(staging: Folder, processed: Folder, run_date: date) -> TransformReport:
    """Add derived columns to the staged data and overwrite the processed folder with the result.

    Raises `NullConstraintError` before modifying the processed folder if the `value` column contains nulls.
    """
    staged_df = staging.read()
    enforce_no_nulls(staged_df, ["value"])
    derived_df = with_derived_columns(staged_df, run_date)
    row_count = processed.replace(derived_df)
    preview = processed.read(derived_df.schema).take(PREVIEW_ROWS)
    log.info(
        "transformed %d rows into %s, such as:\n%s",
        row_count,
        processed.path,
        "\n".join(map(str, preview)),
    )
    return TransformReport(row_count, preview)


def load(
    processed: Folder,
    environment: Environment,
    run_date: date,
    file_format: str = "parquet",
) -> LoadReport:
    """Replace the managed main table with the processed rows, and the summary table with their summary.

    Both are first written and verified under temporary names, so a failed write leaves the existing tables intact.
    The tables are then swapped in one at a time; use `load_live` if readers need an atomic swap.
    """
    processed_df = processed.read()
    observation = Observation()
    environment.create_schema()
    temp_tables = {
        name: environment.schema.table(f"{name}_{uuid4().hex}")
        for name in (MAIN_TABLE, SUMMARY_TABLE)
    }
    try:
        main_count = temp_tables[MAIN_TABLE].create_verified(processed_df, file_format)
        summary_df = group_summary(processed_df).observe(
            observation, total("record_count").alias("rows")
        )
        summary_count = temp_tables[SUMMARY_TABLE].create_verified(
            summary_df, file_format
        )
        verify_equal(
            f"rows counted in {SUMMARY_TABLE}", main_count, observation.get["rows"]
        )
        for name in list(temp_tables):
            environment.replace_table(name, temp_tables.pop(name), file_format)
    finally:
        for table in temp_tables.values():
            table.drop()
    return _build_load_report(
        environment.schema.name, run_date, main_count, summary_count
    )


def load_live(
    processed: Folder, environment: Environment, run_date: date
) -> LoadReport:
    """Publish the processed rows and their summary to the environment's live schema in one atomic catalog change.

    A query over both tables always sees a complete, consistent snapshot, even during concurrent reads and loads.
    """

    def audit(main_df: DataFrame, summary_df: DataFrame) -> None:
        totals = group_total_check(summary_df, main_df).first()
        verify_equal(
            f"rows counted in {SUMMARY_TABLE}",
            totals.total_records,
            totals.summarized_rows,
        )

    processed_df = processed.read()
    row_counts = environment.live.publish(
        {MAIN_TABLE: processed_df, SUMMARY_TABLE: group_summary(processed_df)}, audit
    )
    return _build_load_report(environment.live.schema.name, run_date, *row_counts)


def _build_load_report(
    schema: str, run_date: date, main_count: int, summary_count: int
) -> LoadReport:
    report = LoadReport(
        schema, MAIN_TABLE, SUMMARY_TABLE, run_date, main_count, summary_count
    )
    log.info("loaded: %s", report)
    return report
