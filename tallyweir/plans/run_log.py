"""Persistent audit log of each run's reads and writes, also used to resume a restarted run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyweir.sources.folders import Folder
from tallyweir.sources.frames import create_report_df

_SCHEMA = (
    "run_no int, target string, stage string, read_from string, environment string, "
    "row_count bigint, processing_date date, finished_at bigint"
)
_RUN_PARTITION_PREFIX = "run_no="


class LogEntry(NamedTuple):
    """A verified write. For folder targets, `finished_at` is used to detect whether the output was later replaced."""

    run_no: int
    target: str
    stage: str
    read_from: str
    environment: str
    row_count: int
    processing_date: date
    finished_at: int | None


class RunLog:
    """A Parquet table of completed stages, partitioned by run number and stage."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def record(self, entries: Sequence[LogEntry]) -> None:
        """Mark a stage as complete by logging all its writes at once."""
        entries_df = create_report_df(self._folder.spark, entries, _SCHEMA).drop(
            "run_no", "stage"
        )
        self._partition(entries[0].run_no, entries[0].stage).write(
            entries_df.coalesce(1)
        )

    def writes_of(self, run_no: int, stage: str) -> list[LogEntry]:
        """Return a stage's log entries, or an empty list if it has not completed."""
        partition = self._partition(run_no, stage)
        rows = partition.read().collect() if partition.finished_at() is not None else []
        return [LogEntry(run_no=run_no, stage=stage, **row.asDict()) for row in rows]

    def last_run_no(self) -> int:
        """Return the highest run number, or 0 if the log is empty."""
        run_numbers = (
            name.removeprefix(_RUN_PARTITION_PREFIX)
            for name in self._folder.children()
            if name.startswith(_RUN_PARTITION_PREFIX)
        )
        return max(map(int, run_numbers), default=0)

    def read(self) -> DataFrame:
        """Read the full log, with one row per run and target."""
        log_df = (
            self._folder.read(_SCHEMA)
            if self._folder.exists()
            else create_report_df(self._folder.spark, [], _SCHEMA)
        )
        return log_df.select(*LogEntry._fields)

    def _partition(self, run_no: int, stage: str) -> Folder:
        return self._folder / f"{_RUN_PARTITION_PREFIX}{run_no}/stage={stage}"
