"""Tests that catalog reads of the live schema stay consistent during loads and after crashes."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyweir.errors import MissingTableError, VerificationError
from tallyweir.plans.environment import MAIN_TABLE, SUMMARY_TABLE
from tallyweir.plans.stages import load_live
from tallyweir.sources.catalog import Table
from tallyweir.sources.folders import Folder
from tests.comparing import assert_rows_equal


@pytest.fixture
def load(spark, environment, tables):
    """Return a function that loads `size` rows, with an `of_<size>` column identifying the load."""

    def run_load(size):
        folder = tables / str(size)
        exprs = (
            "string(id % 3) AS category",
            "'low' AS value_category",
            "double(id) AS value",
            f"id AS of_{size}",
        )
        spark.range(size, numPartitions=1).selectExpr(*exprs).write.parquet(
            folder.path, "overwrite"
        )
        load_live(folder, environment, date(2025, 3, 1))

    return run_load


@pytest.fixture
def totals(spark, environment):
    """Return a function that reads the main table's row count and the summary's total count in a single query."""
    main, summary = (
        environment.live.schema.table(name).name for name in (MAIN_TABLE, SUMMARY_TABLE)
    )
    sql = spark.sql
    return lambda: tuple(
        sql(
            f"SELECT (SELECT count(*) FROM {main}), sum(record_count) FROM {summary}"
        ).first()
    )


def test_tables_are_consistent_after_each_catalog_statement(
    spark, environment, load, totals, monkeypatch
):
    load(10)
    observed, original_sql = [], spark.sql

    def run_sql_and_record_totals(statement):
        result = original_sql(statement)
        observed.append(totals())
        return result

    with monkeypatch.context() as patched:
        patched.setattr(spark, "sql", run_sql_and_record_totals)
        load(20)
    assert observed == sorted(observed) and set(observed) == {(10, 10), (20, 20)}
    assert environment.live.read(MAIN_TABLE).columns[-1] == "of_20"


@pytest.mark.parametrize(
    "owner, step, size", [(Table, "point_at", 10), (Folder, "write", 20)]
)
def test_tables_are_consistent_on_crash_before_or_after_cutover(
    load, totals, monkeypatch, owner, step, size
):
    def simulate_crash(*args):
        raise OSError("the process died")

    load(10)
    monkeypatch.setattr(owner, step, simulate_crash)
    with pytest.raises(OSError):
        load(20)
    assert totals() == (size, size)


def test_tables_are_consistent_during_concurrent_loads(environment, load, totals):
    load(10)
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(load, size) for size in (20, 30)]
        observed = set()
        while not all(future.done() for future in futures):
            observed.add(totals())
    assert [future.exception() for future in futures] == [None, None]
    assert observed <= {(10, 10), (20, 20), (30, 30)}
    history = environment.live.history().collect()
    assert len(history) == 3 and [
        (row.row_counts[0],) * 2 for row in history if row.is_current
    ] == [totals()]


def test_partial_write_failure_leaves_tables_unchanged(spark, environment):
    live = environment.live
    live.publish({"a": spark.range(3), "b": spark.range(3)})
    table_names = live.schema.table_names()
    with pytest.raises(PySparkException):
        live.publish(
            {
                "a": spark.range(8),
                "b": spark.range(8).where(F.assert_true(F.col("id") < 7).isNull()),
            }
        )
    assert live.read("a").count() == 3 and live.schema.table_names() == table_names


def test_restore_recovers_data_and_schema(spark, frame, environment):
    live = environment.live
    live.publish({"a": spark.range(1)})
    live.publish({"a": frame("text string", [("x",), (None,)])})
    live.restore(0)
    assert_rows_equal(live.read("a"), [(0,)])
    assert_rows_equal(live.read("a", version=1), [("x",), (None,)])
    history = live.history().select(
        "version", "operation", "restored_from", "is_current"
    )
    assert_rows_equal(
        history,
        [
            (0, "overwrite", None, False),
            (1, "overwrite", None, False),
            (2, "restore", 0, True),
        ],
    )
    with pytest.raises(MissingTableError):
        live.restore(7)


def test_restore_rejects_version_with_missing_files(spark, environment, tmp_path):
    environment.live.publish({"a": spark.range(3)})
    for file in tmp_path.glob("environments/dev/live/tables/*/*.parquet"):
        file.unlink()
    environment.live.publish({"a": spark.range(2)})
    with pytest.raises(VerificationError, match="expected 3, found 0"):
        environment.live.restore(0)
    assert environment.live.read("a").count() == 2


def test_views_optimize_to_single_scan_with_pushdown_and_column_pruning(
    environment, load, capsys
):
    load(10)
    environment.live.read(MAIN_TABLE).where("value > 5").select("value").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert (
        "GreaterThan(value,5.0)" in plan
        and "ReadSchema: struct<value:double>" in plan
        and "Union" not in plan
    )
