"""Tests for the data quality monitor on edge-case tables."""

from __future__ import annotations

from datetime import date, datetime
from math import inf, isnan, nan

import pytest
from pyspark.errors import AnalysisException

from tallyweir.errors import MissingTableError
from tallyweir.operators.clipping import clip_outliers
from tallyweir.operators.duplicates import duplicate_summary
from tallyweir.operators.outliers import outlier_rows
from tallyweir.operators.scoring import quality_report
from tallyweir.plans.environment import MAIN_TABLE
from tallyweir.plans.monitor import (
    CATEGORIES_TABLE,
    REPORTS_TABLE,
    check_published_pair,
    run_monitor,
)
from tallyweir.plans.processing import Run, run_processing
from tallyweir.sources.frames import generate_synthetic_records, create_report_df
from tallyweir.sources.scratch import create_scratch_folder
from tests.comparing import assert_rows_equal
from tests.measuring import count_scans

MORNING = datetime(2025, 3, 1, 8)


def test_alert_is_logged_and_persisted_without_raising(frame, environment, caplog):
    (environment.tables / MAIN_TABLE).write(
        frame("category string, `a.b` int", [("x", 1), (None, 1), (None, 1)])
    )
    report = run_monitor(environment, MORNING)
    assert report.alert and "quality alert" in caplog.text
    assert report.categories.collect() == [(None, 2), ("x", 1)]
    assert report.columns.collect() == [
        (1, "category", "string", True),
        (2, "a.b", "int", True),
    ]
    assert report.details.select(
        "avg_value", "outlier_count", "nulls_category"
    ).first() == (None, None, 2)

    run_monitor(environment, MORNING)
    stored_df = (environment.reports / REPORTS_TABLE).read().drop("report")
    assert_rows_equal(
        stored_df,
        [
            (
                "dev",
                MORNING,
                False,
                2,
                3,
                2,
                1,
                100 / 3,
                True,
                "category string, a.b int",
            )
        ],
    )


def test_stored_report_includes_all_categories(frame, environment):
    counts = [(f"c{size}", size) for size in range(1, 27)]
    (environment.tables / MAIN_TABLE).write(
        frame("category string", [(name,) for name, n in counts for _ in range(n)])
    )
    run_monitor(environment, MORNING)
    assert_rows_equal(
        (environment.reports / CATEGORIES_TABLE).read().drop("report"), counts
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_monitor_reads_table_files_when_catalog_is_empty(
    spark, environment, file_format
):
    spark.range(5).union(spark.range(5)).write.save(
        (environment.tables / MAIN_TABLE).path, file_format
    )
    result = run_monitor(environment, MORNING).verdict.first()
    assert (result.used_fallback, result.total_records, result.alert) == (
        False,
        10,
        True,
    )


def test_detects_external_insert_or_drop_on_main_table(spark, environment):
    run_processing(
        generate_synthetic_records(spark, 1, MORNING),
        environment,
        Run(1, date(2025, 3, 1)),
    )
    main_table = environment.schema.table(MAIN_TABLE)
    assert check_published_pair(environment).first() == (1, 1, 1, True)
    environment.processed.read().write.insertInto(main_table.name)
    assert check_published_pair(environment).first() == (1, 1, 2, False)
    main_table.drop()
    with pytest.raises(MissingTableError, match="was loaded but is gone"):
        run_monitor(environment, MORNING)


def test_monitor_does_not_create_missing_schema(environment):
    assert run_monitor(environment, MORNING).verdict.first().used_fallback
    assert not environment.schema.exists()


def test_unreadable_table_raises_instead_of_using_fallback(spark, environment):
    with create_scratch_folder(spark, "doomed") as folder:
        spark.range(1).write.parquet(folder.path)
        environment.create_schema()
        environment.schema.table(MAIN_TABLE).point_at(
            f"SELECT * FROM parquet.`{folder.path}`"
        )
    with pytest.raises(AnalysisException):
        run_monitor(environment, MORNING)


@pytest.mark.parametrize(
    "values, stddev", [([None], None), ([7.0], None), ([0.1] * 50, 0.0)]
)
def test_no_outliers_when_stddev_is_zero_or_null(frame, values, stddev):
    report = quality_report(
        frame("value double", [(value,) for value in values]), MORNING
    ).first()
    assert (report.avg_value, report.stddev_value, report.outlier_count) == (
        values[0],
        stddev,
        0,
    )


@pytest.mark.parametrize("copies, passes", [(0, 2), (1, 3)])
def test_large_table_is_scanned_for_duplicates_only_if_ids_repeat(
    busy_spark, copies, passes
):
    def assert_duplicate_count(df):
        assert quality_report(df, MORNING).first().duplicate_count == copies

    df = generate_synthetic_records(busy_spark, 40, MORNING)
    assert (
        count_scans(df.union(df.where(df.id < copies)), assert_duplicate_count)
        == passes
    )


@pytest.mark.parametrize("session", ["spark", "busy_spark", "crowded_spark"])
@pytest.mark.parametrize("spike, outliers", [(1e6, 3), (nan, 0)])
def test_null_duplicate_and_outlier_counts_match_across_size_thresholds(
    request, session, spike, outliers
):
    unique_rows = [
        *((key, 1.0, "A") for key in range(90)),
        (90, spike, None),
        (91, None, "x" * 100),
    ]
    duplicate_rows = [(92, spike, "x" * 100), (None, None, None)] * 2 + [
        (93, 0.0, ""),
        (93, -0.0, ""),
    ]
    rows = [*unique_rows, *duplicate_rows, (94, 1.0, "A"), (94, 1.0, "a")]
    df = create_report_df(
        request.getfixturevalue(session), rows, "id long, value double, category string"
    )
    columns = "total_records distinct_records duplicate_count nulls_id nulls_value nulls_category outlier_count".split()
    for input_df, counts, score in (
        (df, (100, 97, 3, 2, 3, 3, outliers), 97 - 8 / 3),
        (df.limit(0), (0,) * 7, 100.0),
    ):
        report_df = quality_report(input_df, MORNING)
        assert report_df.dtypes[1:7] == [(column, "bigint") for column in columns[:6]]
        assert_rows_equal(
            report_df.select(*columns, "quality_score"), [(*counts, score)]
        )


def test_infinite_value_yields_nan_stddev_and_no_outliers(frame):
    report = quality_report(
        frame("value double", [(1.0,)] * 20 + [(inf,)]), MORNING
    ).first()
    assert (
        report.avg_value == inf
        and isnan(report.stddev_value)
        and report.outlier_count == 0
    )


@pytest.mark.parametrize("spike", [1e200, 1.7e308])
def test_extreme_finite_value_is_flagged_as_outlier(frame, spike):
    df = frame(
        "feed int, value double",
        [(1, float(i % 10)) for i in range(999)] + [(1, spike)],
    )
    assert_rows_equal(
        outlier_rows(df).select("value", "z_score"), [(spike, 999 / 1000**0.5)]
    )
    assert_rows_equal(
        clip_outliers(df, ["feed"]).select("removed_count", "max_value", "converged"),
        [(1, 9.0, True)],
    )


def test_string_values_are_scored_without_numeric_statistics(frame):
    report = quality_report(
        frame("value string", [("1,5",), ("1,5",)]), MORNING
    ).first()
    assert (report.avg_value, report.outlier_count, report.quality_score) == (
        None,
        None,
        50.0,
    )


def test_low_outliers_are_included_only_with_both_tails(frame):
    df = frame("value double", [(0.0,)] * 50 + [(-100.0,), (100.0,)])
    assert_rows_equal(outlier_rows(df).select("value"), [(100.0,)])
    assert_rows_equal(
        outlier_rows(df, both_tails=True).select("value"), [(-100.0,), (100.0,)]
    )


def test_duplicate_detection_ignores_map_entry_order(frame):
    df = frame(
        "labels map<string, int>",
        [([("a", 1), ("b", 2)],), ([("b", 2), ("a", 1)],), (None,)],
    )
    assert duplicate_summary(df).first() == (3, 2, 1)
