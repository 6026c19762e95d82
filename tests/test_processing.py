"""Tests for the batch job's stage order, quality gate and restart behavior."""

from __future__ import annotations

from datetime import date, datetime
from math import nan

import pytest
from pyspark.sql import functions as F

from tallyweir.errors import NullConstraintError, StaleRunError
from tallyweir.plans import stages
from tallyweir.plans.environment import MAIN_TABLE, SUMMARY_TABLE
from tallyweir.plans.processing import Run, StageFailedError, run_processing
from tallyweir.sources.catalog import Table
from tests.comparing import assert_rows_equal

MARCH_1 = date(2025, 3, 1)
MARCH_2 = date(2025, 3, 2)
MARCH_9 = date(2025, 3, 9)


@pytest.fixture
def records(frame):
    def make_records(*values):
        rows = [
            (key, datetime(2025, 3, 1), value, None) for key, value in enumerate(values)
        ]
        return frame(
            "id long, timestamp timestamp_ntz, value double, category string", rows
        )

    return make_records


def read_main_table(environment):
    return (
        environment.schema.table(MAIN_TABLE).read().select("value", "processing_date")
    )


def test_stages_report_row_counts_and_metadata(spark, environment):
    stages.extract_synthetic_records(
        spark, 3, datetime(2025, 3, 1), environment.staging
    )
    assert (
        stages.extract_synthetic_records(
            spark, 20, datetime(2025, 3, 1), environment.staging
        )
        == 20
    )
    transform_result = stages.transform(
        environment.staging, environment.processed, MARCH_1
    )
    assert (
        transform_result.rows == 20
        and [row.is_weekend for row in transform_result.preview] == [True] * 5
    )
    load_result = stages.load(environment.processed, environment, MARCH_1)
    assert (load_result.schema, load_result.processing_date, load_result.main_rows) == (
        environment.schema.name,
        MARCH_1,
        20,
    )
    assert environment.schema.table_names() == [SUMMARY_TABLE, MAIN_TABLE]


def test_null_values_fail_first_run_before_publishing(records, environment):
    with pytest.raises(
        StageFailedError, match="2 rows have a null in value"
    ) as exc_info:
        run_processing(records(None, nan, None), environment, Run(1, MARCH_1))
    assert isinstance(exc_info.value.__cause__, NullConstraintError)
    assert exc_info.value.statuses == {
        "extract": "succeeded",
        "transform": "failed",
        "load": "skipped",
    }
    assert not environment.schema.exists()
    assert_rows_equal(
        environment.run_log.read().select("target", "row_count"), [("raw_data", 3)]
    )


def test_failed_validation_leaves_processed_folder_and_tables_unchanged(
    spark, records, environment
):
    run_processing(records(1.0), environment, Run(1, MARCH_1))
    with pytest.raises(StageFailedError):
        run_processing(records(None, 2.0), environment, Run(2, MARCH_2))
    assert_rows_equal(
        spark.read.parquet(environment.processed.path).select("value"), [(1.0,)]
    )
    assert_rows_equal(read_main_table(environment), [(1.0, MARCH_1)])
    assert {
        environment.schema.table(name).details()["type"]
        for name in (MAIN_TABLE, SUMMARY_TABLE)
    } == {"MANAGED"}


def test_restart_reuses_original_data_and_date_and_skips_completed_stages(
    records, environment, tmp_path
):
    run_processing(records(1.0), environment, Run(1, MARCH_1))
    run_processing(records(2.0), environment, Run(2, MARCH_2), stop_after="extract")
    assert_rows_equal(read_main_table(environment), [(1.0, MARCH_1)])

    run_processing(records(None), environment, Run(2, MARCH_9))
    assert_rows_equal(read_main_table(environment), [(2.0, MARCH_2)])

    files_before = set(tmp_path.rglob("*"))
    for run in (Run(2, MARCH_2), Run(1, MARCH_1)):
        assert set(run_processing(records(None), environment, run).values()) == {
            "succeeded"
        }
    assert set(tmp_path.rglob("*")) == files_before


def test_superseded_run_raises_stale_run_error(records, environment):
    run_processing(records(2.0), environment, Run(2, MARCH_2), stop_after="transform")
    run_processing(records(3.0), environment, Run(3, MARCH_9))
    with pytest.raises(StaleRunError, match="by run 3"):
        run_processing(records(2.0), environment, Run(2, MARCH_2))
    assert_rows_equal(read_main_table(environment), [(3.0, MARCH_9)])


def test_restart_rebuilds_partial_or_overwritten_stage_output(records, environment):
    run_processing(records(1.0), environment, Run(1, MARCH_1), stop_after="transform")
    environment.processed.write(records(7.0))
    with pytest.raises(StageFailedError, match="extract failed"):
        failing_df = (
            records(2.0)
            .repartition(1)
            .withColumn("value", F.raise_error("the source broke").cast("double"))
        )
        run_processing(failing_df, environment, Run(2, MARCH_2))
    assert environment.staging.finished_at() is None

    run_processing(records(1.0), environment, Run(1, MARCH_1))
    assert_rows_equal(read_main_table(environment), [(1.0, MARCH_1)])


def test_failed_load_preserves_existing_tables_and_can_be_retried(
    records, environment, monkeypatch
):
    original_create = Table.create_verified

    def fail_on_summary_table(table, *args):
        if SUMMARY_TABLE in table.name:
            raise OSError("the process died")
        return original_create(table, *args)

    run_processing(records(1.0), environment, Run(1, MARCH_1))
    with monkeypatch.context() as patch, pytest.raises(
        StageFailedError, match="load failed"
    ):
        patch.setattr(Table, "create_verified", fail_on_summary_table)
        run_processing(records(2.0), environment, Run(2, MARCH_2))
    assert_rows_equal(read_main_table(environment), [(1.0, MARCH_1)])
    assert environment.schema.table_names() == [SUMMARY_TABLE, MAIN_TABLE]

    run_processing(records(2.0), environment, Run(2, MARCH_2))
    assert_rows_equal(read_main_table(environment), [(2.0, MARCH_2)])
    assert environment.run_log.read().count() == 8


def test_load_replaces_orphaned_table_files(records, environment):
    (environment.tables / MAIN_TABLE).write(records(7.0))
    run_processing(records(1.0), environment, Run(1, MARCH_1))
    assert_rows_equal(read_main_table(environment), [(1.0, MARCH_1)])
    assert environment.schema.table_names() == [SUMMARY_TABLE, MAIN_TABLE]
