"""The restartable, idempotent batch job that runs the extract, transform and load stages in order."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from tallyweir.errors import StaleRunError, TallyweirError
from tallyweir.plans import stages
from tallyweir.plans.environment import PROCESSED_FOLDER, STAGING_FOLDER, Environment
from tallyweir.plans.run_log import LogEntry

STAGES = ("extract", "transform", "load")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """One run of the job. Submissions with the same `number` are treated as the same run."""

    number: int
    run_date: date
    source_name: str = "source"
    table_format: str = "parquet"


class StageFailedError(TallyweirError):
    """A stage failed and its downstream stages were skipped. The original error is chained as the cause."""

    def __init__(self, stage: str, statuses: dict[str, str], cause: Exception):
        super().__init__(f"{stage} failed: {cause}")
        self.statuses = statuses


def run_processing(
    source_df: DataFrame,
    environment: Environment,
    run: Run,
    stop_after: str = STAGES[-1],
) -> dict[str, str]:
    """Execute the run's unfinished stages and return the status of each stage.

    A stage counts as finished if it is in the run log and its output folder is unchanged, so partial or
    overwritten output is recomputed. A restart uses the run date from the log. Resubmitting a run that has
    already loaded is a no-op, and an unfinished run superseded by a later one raises `StaleRunError`.
    """
    requested_stages = STAGES[: STAGES.index(stop_after) + 1]
    log_entries = {
        stage: writes[0]
        for stage in STAGES
        if (writes := environment.run_log.writes_of(run.number, stage))
    }
    finished_count = _count_finished_stages(log_entries, environment)
    if (
        finished_count < len(requested_stages)
        and (latest_run_no := environment.run_log.last_run_no()) > run.number
    ):
        raise StaleRunError(
            f"run {run.number} has been overtaken by run {latest_run_no}; start a new run instead"
        )
    if log_entries:
        run = replace(run, run_date=next(iter(log_entries.values())).processing_date)

    statuses = dict.fromkeys(STAGES, "skipped")
    for index, stage in enumerate(requested_stages):
        if index < finished_count:
            log.info("run %d has already finished %s", run.number, stage)
        else:
            try:
                environment.run_log.record(
                    _run_stage(stage, source_df, environment, run)
                )
            except Exception as error:
                raise StageFailedError(
                    stage, statuses | {stage: "failed"}, error
                ) from error
        statuses[stage] = "succeeded"
    return statuses


def _count_finished_stages(
    log_entries: dict[str, LogEntry], environment: Environment
) -> int:
    """Return the number of leading stages that do not need to be rerun."""
    if "load" in log_entries:
        return len(STAGES)
    for stage, folder in (
        ("transform", environment.processed),
        ("extract", environment.staging),
    ):
        finished_at = folder.finished_at() if stage in log_entries else None
        if finished_at is not None and finished_at == log_entries[stage].finished_at:
            return STAGES.index(stage) + 1
    return 0


def _run_stage(
    stage: str, source_df: DataFrame, environment: Environment, run: Run
) -> list[LogEntry]:
    def build_entry(
        target: str, source_name: str, row_count: int, finished_at: int | None = None
    ) -> LogEntry:
        return LogEntry(
            run.number,
            target,
            stage,
            source_name,
            environment.name,
            row_count,
            run.run_date,
            finished_at,
        )

    staging = environment.staging
    processed = environment.processed
    if stage == "extract":
        return [
            build_entry(
                STAGING_FOLDER,
                run.source_name,
                stages.extract(source_df, staging),
                staging.finished_at(),
            )
        ]
    if stage == "transform":
        transform_result = stages.transform(staging, processed, run.run_date)
        return [
            build_entry(
                PROCESSED_FOLDER,
                STAGING_FOLDER,
                transform_result.rows,
                processed.finished_at(),
            )
        ]
    load_result = stages.load(processed, environment, run.run_date, run.table_format)
    return [
        build_entry(load_result.main_table, PROCESSED_FOLDER, load_result.main_rows),
        build_entry(
            load_result.summary_table, PROCESSED_FOLDER, load_result.summary_rows
        ),
    ]
