"""Tests for the failure behavior and cleanup of the validation, integration and smoke check jobs."""

from __future__ import annotations

from datetime import date, datetime
from math import nan
from pathlib import Path

import pytest

from tallyweir.errors import CheckFailedError
from tallyweir.plans.check_suite import CheckSuite
from tallyweir.plans.promotion import promote_release
from tallyweir.plans.release_checks import (
    check_integration,
    run_integration,
    run_smoke,
    run_validation,
)
from tallyweir.queries.support import scratch_environments
from tallyweir.sources.catalog import Table, list_schemas
from tallyweir.sources.frames import generate_synthetic_records
from tests.comparing import assert_rows_equal
from tests.measuring import count_scans


@pytest.fixture
def records(spark):
    """Yield ten valid records, then assert that no temporary schemas or checkpoint directories remain."""
    schemas_before = list_schemas(spark)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*/*"))
    yield generate_synthetic_records(spark, 10, datetime(2025, 3, 1))
    assert (
        list_schemas(spark) == schemas_before
        and set(checkpoint_dir.glob("*/*")) == paths_before
    )


@pytest.fixture
def unreadable_tables(monkeypatch):
    def failing_read(table):
        raise OSError("storage is down")

    monkeypatch.setattr(Table, "read", failing_read)


def test_fail_fast_suite_stops_at_first_failure():
    suite = CheckSuite("example", fail_fast=True)
    suite.expect("first", 1, lambda: 1)
    with pytest.raises(CheckFailedError, match="1 of 2 checks passed; failed: second"):
        suite.expect_within("second", (0, 1), lambda: None)


def test_validation_failure_chains_original_exception(records, unreadable_tables):
    with pytest.raises(CheckFailedError, match="table_round_trip") as exc_info:
        run_validation(records)
    assert isinstance(exc_info.value.__cause__, OSError)


def test_integration_runs_all_checks_before_raising(records):
    with pytest.raises(
        CheckFailedError, match="4 of 5 checks passed; failed: min_value"
    ):
        run_integration(records.withColumn("value", records.id - 1.0), date(2025, 3, 1))


def test_integration_reads_processed_table_once(records, monkeypatch):
    tables_read, original_read = [], Table.read
    monkeypatch.setattr(
        Table,
        "read",
        lambda table: tables_read.append(table.name) or original_read(table),
    )
    run_integration(records, date(2025, 3, 1))
    assert sum("clean_data" in name for name in tables_read) == 1


@pytest.mark.parametrize(
    "values, figures, failed",
    [
        ([], (0, 0, 0, None, None), ["min_value", "max_value"]),
        ([None, None], (2, 2, 2, None, None), ["nulls", "min_value", "max_value"]),
        ([50.0, 50.0, 1.0, None, nan], (5, 5, 1, 1.0, nan), ["nulls", "max_value"]),
    ],
)
def test_integration_metrics_handle_empty_input_nulls_and_nan(
    frame, values, figures, failed
):
    df = frame(
        "id long, timestamp timestamp_ntz, value double",
        [(None, None, value) for value in values],
    )
    suite = check_integration(df, date(2025, 3, 1))
    assert_rows_equal([[outcome.actual for outcome in suite.outcomes]], [figures])
    assert suite.failed_checks == failed


def test_promotion_counts_source_once_for_dev_and_test(spark, records):
    def promote(source_df):
        with scratch_environments(spark) as make_environment:
            environments = map(make_environment, ("dev", "test", "prod"))
            outcomes = promote_release(
                source_df, *environments, date(2025, 3, 1), datetime(2025, 3, 1, 8)
            )
        assert [outcome.status for outcome in outcomes.values()] == [
            "loaded",
            "failed",
            "skipped",
        ]

    # One scan for the shared count, plus the probe count, probe table, dev extract and integration staging table.
    assert count_scans(records.withColumn("value", records.id - 1.0), promote) == 1 + 4


def test_smoke_checks_only_warn(spark, records, unreadable_tables, caplog):
    outcomes = run_smoke(records).to_frame(spark, "bigint").collect()
    assert outcomes[:2] == [("row_count", 10, None, False), ("id_sum", 45, None, False)]
    assert all(outcome.passed for outcome in outcomes[2:])
    assert "3 of 5 checks passed; failed: row_count, id_sum" in caplog.text
