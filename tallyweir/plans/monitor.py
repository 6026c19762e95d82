"""Daily data quality monitoring for an environment's main table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyweir.errors import MissingTableError
from tallyweir.functions.score import ALERT_THRESHOLD
from tallyweir.operators.gates import group_total_check
from tallyweir.operators.schemas import describe_columns
from tallyweir.operators.scoring import monitor_history, quality_report
from tallyweir.operators.summaries import value_counts
from tallyweir.plans.environment import MAIN_TABLE, SUMMARY_TABLE, Environment
from tallyweir.sources.folders import Folder
from tallyweir.sources.frames import create_report_df, generate_fallback_records

REPORTS_TABLE = "quality_reports"
CATEGORIES_TABLE = "category_reports"
REBUILT_HISTORY_TABLE = "quality_history"

_VERDICT_SCHEMA = (
    "environment string, report_time timestamp_ntz, used_fallback boolean, column_count int, "
    "total_records bigint, null_cells bigint, duplicate_count bigint, quality_score double, alert boolean"
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MonitorReport:
    """The results of a monitor run.

    `details` is the single-row `quality_report`, whose schema depends on the monitored table. `verdict`
    is a single-row summary with a fixed schema. `categories` holds the row count of every category in
    descending order, or None if the table has no `category` column.
    """

    alert: bool
    verdict: DataFrame
    details: DataFrame
    columns: DataFrame
    categories: DataFrame | None


def run_monitor(
    environment: Environment, report_time: datetime, threshold: float = ALERT_THRESHOLD
) -> MonitorReport:
    """Check the main table and save the report. A low score is logged as an alert and does not fail the job.

    If nothing has been loaded yet, fallback records are checked instead and nothing is written. Raises
    an error if the table was loaded but is now missing or unreadable.
    """
    spark = environment.spark
    table = environment.find_table(MAIN_TABLE)
    table_name = f"{environment.schema.name}.{MAIN_TABLE}"
    if table is None:
        if (
            not environment.run_log.read()
            .where(F.col("target") == MAIN_TABLE)
            .isEmpty()
        ):
            raise MissingTableError(f"{table_name} was loaded but is gone")
        log.warning("%s does not exist; checking stand-in rows", table_name)
    df = table.read() if table else generate_fallback_records(spark)

    details_df = quality_report(df, report_time, threshold=threshold)
    metrics = details_df.first()
    null_counts = {column: metrics[f"nulls_{column}"] for column in df.columns}
    _log_findings(table_name, df, metrics, null_counts)

    summary_row = (environment.name, report_time, table is None, len(null_counts)) + (
        metrics.total_records,
        sum(null_counts.values()),
        metrics.duplicate_count,
        metrics.quality_score,
        metrics.alert,
    )
    report = MonitorReport(
        alert=metrics.alert,
        verdict=create_report_df(spark, [summary_row], _VERDICT_SCHEMA),
        details=create_report_df(spark, [metrics], details_df.schema),
        columns=describe_columns(df),
        categories=value_counts(df) if "category" in df.columns else None,
    )
    if table:
        _store(report, df, environment.reports, f"report={report_time:%Y%m%dT%H%M%S}")
    return report


def _store(
    report: MonitorReport, df: DataFrame, reports: Folder, partition: str
) -> None:
    """Write the summary row (with the table schema) and the category counts to this report's partitions."""
    schema_str = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
    (reports / REPORTS_TABLE / partition).write(
        report.verdict.withColumn("columns", F.lit(schema_str))
    )
    if report.categories is not None:
        folder = reports / CATEGORIES_TABLE / partition
        folder.write(report.categories)
        log.info("the rows per category, most frequent first, are in %s", folder.path)


def _log_findings(
    table_name: str, df: DataFrame, metrics: Row, null_counts: dict[str, int]
) -> None:
    log.info("%s has the columns %s", table_name, df.schema.simpleString())
    defects = {f"nulls in {name}": count for name, count in null_counts.items()}
    defects |= {
        "outliers": metrics.outlier_count,
        "duplicates": metrics.duplicate_count,
    }
    log.info(
        "defects in %d rows: %s",
        metrics.total_records,
        {name: count for name, count in defects.items() if count},
    )
    if metrics.alert:
        log.warning(
            "quality alert: %s scores only %.2f", table_name, metrics.quality_score
        )
    else:
        log.info("%s scores %.2f", table_name, metrics.quality_score)


def check_published_pair(environment: Environment) -> DataFrame:
    """Reconcile the current summary and main tables with `group_total_check`, including any changes made by users."""
    tables = [environment.find_table(name) for name in (SUMMARY_TABLE, MAIN_TABLE)]
    if None in tables:
        raise MissingTableError(
            f"{environment.schema.name} lacks its main or its summary table"
        )
    return group_total_check(*(table.read() for table in tables))


def rebuild_history(df: DataFrame, columns: Sequence[str], reports: Folder) -> None:
    """Backfill the history of daily quality reports from the rows' ingest timestamps."""
    (reports / REBUILT_HISTORY_TABLE).replace(monitor_history(df, columns))
