"""Tests for the physical plan properties that performance at scale depends on."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyweir.operators.changes import build_version_history
from tallyweir.operators.derive import with_derived_columns
from tallyweir.operators.gates import rows_with_nulls
from tallyweir.operators.lookup import lookup_join
from tallyweir.operators.scoring import quality_report
from tallyweir.queries import learned, logs, outliers, profiles
from tallyweir.queries.support import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def processed(spark, sample_dir):
    return read_table(spark, str(sample_dir), "processed_records")


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_null_check_uses_predicate_pushdown_and_column_pruning(plan_of, processed):
    plan = plan_of(rows_with_nulls(processed, ["value"]).groupBy().count())
    assert (
        "PushedFilters: [IsNull(value)]" in plan
        and "ReadSchema: struct<value:double>" in plan
    )


def test_derived_columns_use_single_projection(plan_of, processed):
    plan = plan_of(with_derived_columns(processed, date(2025, 3, 1)))
    assert (
        count_plan_nodes(plan, "Project") == 1
        and not count_plan_nodes(plan, "Exchange")
        and "Python" not in plan
    )


def test_quality_report_uses_single_scan(plan_of, processed):
    assert (
        count_plan_nodes(
            plan_of(quality_report(processed, datetime(2025, 3, 1))), "Scan"
        )
        == 1
    )


def test_null_profile_uses_single_scan(plan_of, spark, sample_dir):
    assert (
        count_plan_nodes(plan_of(profiles.null_profile(spark, str(sample_dir))), "Scan")
        == 1
    )


def test_outlier_threshold_filter_is_pushed_down(plan_of, spark, odd_dir):
    assert "GreaterThan(value," in plan_of(outliers.outlier_rows(spark, str(odd_dir)))


def test_top_values_apply_window_group_limit_before_shuffle(plan_of, spark, sample_dir):
    assert (
        count_plan_nodes(
            plan_of(outliers.top_values_per_feed(spark, str(sample_dir))),
            "WindowGroupLimit",
        )
        == 2
    )


def test_deduplication_and_row_numbering_share_one_shuffle(plan_of, spark, sample_dir):
    assert (
        count_plan_nodes(
            plan_of(logs.table_write_history(spark, str(sample_dir))), "Exchange"
        )
        == 1
    )


def test_change_detection_and_version_numbering_share_one_shuffle(
    plan_of, spark, sample_dir
):
    assert (
        count_plan_nodes(
            plan_of(
                build_version_history(read_table(spark, str(sample_dir), "raw_records"))
            ),
            "Exchange",
        )
        == 1
    )


def test_imputation_codegen_stays_below_jit_method_size_limit(
    plan_of, spark, sample_dir
):
    plan = plan_of(learned.value_imputation_model(spark, str(sample_dir)), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan))) < 8000


def test_lookup_join_broadcasts_only_small_tables(plan_of, spark, crowded_spark):
    broadcast_plan = plan_of(lookup_join(spark.range(100), spark.range(10), ["id"]))
    assert count_plan_nodes(
        broadcast_plan, "BroadcastHashJoin"
    ) == 1 and not count_plan_nodes(broadcast_plan, "Exchange")
    assert "Broadcast" not in plan_of(
        lookup_join(crowded_spark.range(100), crowded_spark.range(10), ["id"])
    )


def test_date_filter_uses_partition_pruning(plan_of, frame, tables):
    tables.replace(
        frame("id int, day date", [(1, date(2025, 1, 1)), (2, date(2025, 1, 2))]), "day"
    )
    filtered_df = tables.read().where(F.col("day") == "2025-01-02")
    assert re.search(r"PartitionFilters: .*2025-01-02", plan_of(filtered_df))
