"""Shared helpers for the built-in queries: input tables, run dates and scratch outputs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.functions.times import wall_time
from tallyweir.plans.environment import Environment
from tallyweir.sources.folders import Folder
from tallyweir.sources.frames import union
from tallyweir.sources.scratch import create_scratch_folder

RUN_DATE = date(2025, 3, 1)
NEXT_RUN_DATE = date(2025, 3, 2)
EXTRACT_TIME = datetime(2025, 3, 1, 6)
MONITOR_TIME = datetime(2025, 3, 1, 8)

# Rows ingested before the first cutoff go in delivery 1; rows at or after the second go in delivery 3.
DELIVERY_CUTOFFS = (datetime(2025, 1, 21), datetime(2025, 2, 10))


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from a Parquet file or directory, using its stored schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def split_into_deliveries(
    df: DataFrame, arrival_column: str = "ingested_at"
) -> dict[int, DataFrame]:
    """Split `df` by arrival time into three DataFrames, keyed by delivery number."""
    arrival_time, (first_cutoff, second_cutoff) = F.col(arrival_column), map(
        wall_time, DELIVERY_CUTOFFS
    )
    return {
        1: df.where(arrival_time < first_cutoff),
        2: df.where((arrival_time >= first_cutoff) & (arrival_time < second_cutoff)),
        3: df.where(arrival_time >= second_cutoff),
    }


def union_with_label(
    label_column: str, dfs_by_label: Mapping[object, DataFrame]
) -> DataFrame:
    """Union the DataFrames, adding each one's mapping key as the first column."""
    return union(
        df.select(F.lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )


def create_scratch_table_folder(spark: SparkSession) -> Folder:
    """Return an empty scratch folder that is deleted when the program exits."""
    return Folder(spark, create_scratch_folder(spark, "tables").path)


@contextmanager
def scratch_environments(spark: SparkSession) -> Iterator[Callable[..., Environment]]:
    """Yield a factory for empty environments that share a root and prefix, and clean them up on exit.

    Cleanup deletes their tables and folders, so materialize results with `pin` if they must outlive the context.
    """
    root = create_scratch_folder(spark, "environments")
    environments = []

    def create_environment(name: str | None = None, **locations: str) -> Environment:
        environments.append(
            Environment(
                spark, root.path, name, root.name.replace("-", "_") + "_", **locations
            )
        )
        return environments[-1]

    try:
        yield create_environment
    finally:
        for environment in environments:
            for schema in (environment.schema, environment.live.schema):
                schema.drop(with_tables=True)
        root.remove()
