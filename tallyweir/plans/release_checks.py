"""Validation, integration and smoke checks run during promotion through dev, test and prod.

Each job uses isolated schemas and folders and cleans them up even on failure, so releases can be
checked concurrently. Pass `row_count`, if known, to avoid recounting the input records.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyweir.functions.columns import any_null
from tallyweir.functions.numbers import exact_sum, total
from tallyweir.operators.derive import with_band
from tallyweir.plans.check_suite import CheckSuite
from tallyweir.records import VALUE_RANGE
from tallyweir.sources.catalog import Schema, list_schemas
from tallyweir.sources.scratch import create_scratch_folder

PROBE_TABLE = "probe"

log = logging.getLogger(__name__)


class ScratchArea(NamedTuple):
    """A uniquely named temporary schema and its storage path."""

    schema: Schema
    path: str

    def create_schema(self) -> None:
        """Create the schema if it does not exist, storing its managed tables under the scratch path."""
        self.schema.create(f"{self.path}/managed")


@contextmanager
def scratch_area(spark: SparkSession, label: str) -> Iterator[ScratchArea]:
    """Yield a scratch area and remove its tables, schema and files, in that order, on exit.

    Cleanup errors are logged rather than raised so that they do not mask the check results.
    """
    folder = create_scratch_folder(spark, label)
    schema = Schema(spark, folder.name.replace("-", "_"))
    try:
        yield ScratchArea(schema, folder.path)
    finally:
        try:
            for name in schema.table_names() if schema.exists() else []:
                schema.table(name).drop()
            schema.drop()
            folder.remove()
        except Exception as error:
            log.warning("could not clean up %s: %s", schema.name, error)


def run_validation(records: DataFrame, row_count: int | None = None) -> CheckSuite:
    """Run the dev checks: a row count and a managed table round trip. Raises on the first failure."""
    suite = CheckSuite("validation", fail_fast=True)
    expected_count = records.count() if row_count is None else row_count
    probe_df = _build_probe_df(records, "validation")
    suite.expect("basic_count", expected_count, probe_df.count)

    with scratch_area(records.sparkSession, "validation") as area:
        table = area.schema.table(PROBE_TABLE)

        def write_and_count() -> int:
            area.create_schema()
            table.overwrite(probe_df)
            return table.read().count()

        suite.expect("table_round_trip", expected_count, write_and_count)
    suite.report()
    return suite


def check_integration(
    records: DataFrame, run_date: date, row_count: int | None = None
) -> CheckSuite:
    """Load the records into real staging and processed tables, and validate row counts, nulls and value range."""
    spark = records.sparkSession
    suite = CheckSuite("integration")
    expected_count = records.count() if row_count is None else row_count
    with scratch_area(spark, "staging") as staging, scratch_area(
        spark, "processed"
    ) as processing:
        staging_table = staging.schema.table("raw_data")
        processed_table = processing.schema.table("clean_data")

        def ingest() -> int:
            staging.create_schema()
            staging_table.create_external(
                records.select("id", "timestamp", "value"), f"{staging.path}/raw_data"
            )
            return staging_table.read().count()

        def transform() -> int:
            processing.create_schema()
            banded_df = with_band(staging_table.read()).withColumn(
                "processing_date", F.lit(run_date)
            )
            processed_table.create_external(banded_df, f"{processing.path}/clean_data")
            return get_quality_metrics().rows

        @cache
        def get_quality_metrics() -> Row:
            return _compute_band_totals(processed_table.read())

        suite.expect("ingestion", expected_count, ingest)
        suite.expect("transformation", expected_count, transform)
        suite.expect("nulls", 0, lambda: get_quality_metrics().nulls)
        suite.expect_within("min_value", VALUE_RANGE, lambda: get_quality_metrics().low)
        suite.expect_within(
            "max_value", VALUE_RANGE, lambda: get_quality_metrics().high
        )
    suite.report()
    return suite


def run_integration(
    records: DataFrame, run_date: date, row_count: int | None = None
) -> CheckSuite:
    """Run `check_integration` for the test environment. Failures raise only after all checks and cleanup finish."""
    suite = check_integration(records, run_date, row_count)
    suite.enforce()
    return suite


def run_smoke(records: DataFrame) -> CheckSuite:
    """Run the prod smoke checks on counts, sums, the catalog and an external table. Failures only log warnings."""
    spark = records.sparkSession
    suite = CheckSuite("smoke")
    expected_totals = _count_and_sum(records)
    with scratch_area(spark, "smoke") as area:
        table = area.schema.table(PROBE_TABLE)

        @cache
        def write_and_aggregate() -> Row:
            area.create_schema()
            table.create_external(
                _build_probe_df(records, "smoke_test"), f"{area.path}/{PROBE_TABLE}"
            )
            log.info(
                "the table format keeps %s history",
                "no" if table.history() is None else "a",
            )
            return _count_and_sum(table.read())

        def count_probe_tables() -> int:
            return area.schema.table_names().count(PROBE_TABLE)

        def drop_and_count_probe_tables() -> int:
            table.drop()
            return count_probe_tables()

        suite.expect(
            "row_count", expected_totals.rows, lambda: write_and_aggregate().rows
        )
        suite.expect(
            "id_sum", expected_totals.id_sum, lambda: write_and_aggregate().id_sum
        )
        suite.expect("default_schema", 1, lambda: list_schemas(spark).count("default"))
        suite.expect("table_listed", 1, count_probe_tables)
        suite.expect("table_dropped", 0, drop_and_count_probe_tables)
    suite.report()
    return suite


def _build_probe_df(records: DataFrame, label: str) -> DataFrame:
    return records.select("id", F.lit(label).alias("test_col"))


def _compute_band_totals(processed_df: DataFrame) -> Row:
    """Roll up per-band aggregates into a total row count, null count and value range in a single scan."""
    band_stats_df = processed_df.groupBy("value_category").agg(
        F.count("*").alias("rows"),
        F.count_if(any_null(["value", "value_category"])).alias("nulls"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    count_exprs = total("rows").alias("rows"), total("nulls").alias("nulls")
    return band_stats_df.agg(
        *count_exprs, F.min("low").alias("low"), F.max("high").alias("high")
    ).first()


def _count_and_sum(df: DataFrame) -> Row:
    return df.agg(F.count("*").alias("rows"), exact_sum("id").alias("id_sum")).first()
