"""DataFrame builders for synthetic records, small reports and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyweir.functions.numbers import deterministic_uniform
from tallyweir.functions.rules import modulo_label
from tallyweir.functions.times import wall_time

FALLBACK_ROW_COUNT = 100


def generate_synthetic_records(
    spark: SparkSession, row_count: int, run_time: datetime, seed: int = 0
) -> DataFrame:
    """Generate records timestamped `run_time`, with ids from 0, values in [0, 100) and round-robin categories A-C."""
    return spark.range(row_count).select(
        "id",
        wall_time(run_time).alias("timestamp"),
        (deterministic_uniform(seed, "id") * 100).alias("value"),
        modulo_label("id").alias("category"),
    )


def generate_fallback_records(spark: SparkSession) -> DataFrame:
    """Generate valid placeholder records for monitoring an environment that has not been loaded yet."""
    return spark.range(FALLBACK_ROW_COUNT, numPartitions=1).select(
        "id",
        (deterministic_uniform(0, "id") * 100).alias("value"),
        F.lit("test").alias("category"),
        F.lit("medium").alias("value_category"),
    )


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small report DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
