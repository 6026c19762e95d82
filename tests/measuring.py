"""Test helpers for counting Spark jobs, input scans and rows written."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of Spark jobs it triggers."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setJobGroup(job_group, "measured step")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def count_scans(df: DataFrame, action: Callable[[DataFrame], object]) -> float:
    """Run `action` on `df` and return the number of times it evaluates that input."""
    rows_scanned = df.sparkSession.sparkContext.accumulator(0)

    def count_row() -> bool:
        rows_scanned.add(1)
        return True

    action(df.where(F.udf(count_row, "boolean").asNondeterministic()()))
    return rows_scanned.value / df.count()


def count_rows_by_file(directory: str | Path) -> dict[Path, int]:
    """Return the row count of each Parquet file under `directory`."""
    return {
        file: pq.read_metadata(file).num_rows
        for file in Path(directory).rglob("*.parquet")
    }


def rows_written(directory: str | Path, action: Callable[[], object]) -> int:
    """Run `action` and return the total row count of the Parquet files it adds under `directory`."""
    existing_files = count_rows_by_file(directory)
    action()
    return sum(
        row_count
        for file, row_count in count_rows_by_file(directory).items()
        if file not in existing_files
    )
