"""Query tests on small inputs with hand-computed results, covering ties, nulls, NaN and boundary values."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from math import inf, nan, sqrt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyweir.operators import completeness, rule_checks
from tallyweir.queries.listing import discover_queries
from tests.comparing import assert_rows_equal
from tests.measuring import count_spark_jobs

QUERIES = discover_queries()


def jan(day, hour=0):
    return datetime(2025, 1, day, hour)


def rows(column_names, *data):
    """Build row dicts from space-separated column names; omitted columns are written as null."""
    return [dict(zip(column_names.split(), values, strict=True)) for values in data]


def make_raw_rows(column_names, *data):
    """Build raw records that default to one batch with sequential line numbers; named columns override the defaults."""
    return [
        {"batch_id": 1, "line_no": n, "ingested_at": jan(1)} | row
        for n, row in enumerate(rows(column_names, *data), 1)
    ]


@pytest.fixture
def run(spark, empty_dir, tmp_path):
    """Return a function that runs a query on the given tables, leaving all other tables empty."""

    def run_query(query_name, **tables):
        for empty_file in empty_dir.glob("*.parquet"):
            table = pa.Table.from_pylist(
                tables.get(empty_file.stem, []), pq.read_schema(empty_file)
            )
            pq.write_table(table, tmp_path / empty_file.name)
        return QUERIES[query_name].run(spark, str(tmp_path))

    return run_query


@pytest.fixture
def pinned_counts(monkeypatch):
    """Provide a function that spies on a module's `pin` and returns a list collecting each materialized row count."""

    def install_spy(module):
        counts, original_pin = [], module.pin

        def spy_pin(df, **metrics):
            pinned = original_pin(df, **metrics)
            counts.append(pinned.count)
            return pinned

        monkeypatch.setattr(module, "pin", spy_pin)
        return counts

    return install_spy


def test_alert_episodes_end_at_gap_and_recover_at_score_of_exactly_90(run):
    below_threshold = [
        (1, jan(1), None, "A", jan(1)),
        (1, None, None, "A", jan(2)),
        (1, jan(1), None, "A", jan(4)),
    ]
    at_threshold = [(min(key, 8), jan(1), nan, "A", jan(6)) for key in range(10)]
    actual = run(
        "alert_episodes",
        raw_records=make_raw_rows(
            "id timestamp value category ingested_at", *below_threshold, *at_threshold
        ),
    )
    jan_1, jan_2, jan_4, jan_6 = (date(2025, 1, day) for day in (1, 2, 4, 6))
    assert_rows_equal(
        actual,
        [
            (None, jan_1, jan_2, 2, 2, 50.0, jan_6),
            (None, jan_4, jan_4, 1, 1, 75.0, jan_6),
        ],
    )


def test_duplicate_ingested_at_8am_cutoff_counts_toward_next_day(run):
    duplicates = [(1, jan(1), 0.0, "A", jan(2, 7)), (1, jan(1), -0.0, "A", jan(2, 8))]
    actual = run(
        "daily_monitor_history",
        raw_records=make_raw_rows(
            "id timestamp value category ingested_at", *duplicates
        ),
    )
    assert_rows_equal(
        actual,
        [
            (date(2025, 1, 2), 1, 1, 0, 0, 100.0, False),
            (date(2025, 1, 3), 1, 2, 0, 1, 50.0, True),
        ],
    )


def test_scorecard_compares_arrays_in_order_and_scores_empty_tables_100(run):
    vectors = rows(
        "vec_id embedding label",
        (1, [1.0, nan], 0),
        (1, [1.0, nan], 0),
        (1, [nan, 1.0], 0),
        (1, None, 0),
    )
    actual = run("catalog_quality_scorecard", embeddings=vectors).where(
        "table_name IN ('embeddings', 'source_records')"
    )
    expected = [
        ("embeddings", 3, 4, 1, 1, 75 - 100 / 12, True, None),
        ("source_records", 4, 0, 0, 0, 100.0, False, 0),
    ]
    assert_rows_equal(actual, expected)


def test_tied_categories_share_rank_and_null_differs_from_null_string(run):
    actual = run(
        "category_distribution",
        raw_records=make_raw_rows("category", *zip(["A", "A", None, None, "null"])),
    )
    assert_rows_equal(
        actual, [("A", 2, 0.4, 1), (None, 2, 0.4, 1), ("null", 1, 0.2, 3)]
    )


def test_category_drift_splits_at_midnight_and_requires_both_periods(run):
    february = datetime(2025, 2, 1)
    data = [
        (1, jan(31, 23), "A"),
        (1, jan(1), None),
        *[(1, february, "a")] * 3,
        (1, february, "A"),
        (1, None, "Z"),
    ]
    actual = run(
        "category_drift",
        raw_records=make_raw_rows(
            "feed_id timestamp category", *data, (None, jan(1), "A")
        ),
    )
    assert_rows_equal(actual, [(1, 2, 4, 1, 1, 0.75), (None, 1, 0, 0, 1, None)])


def test_spelling_variants_group_by_normalized_form_and_break_ties_lexicographically(
    run,
):
    spellings = ["é", " É\t", "a", "a", "A", "А", None]
    actual = run(
        "category_spelling_variants",
        raw_records=make_raw_rows("category", *zip(spellings)),
    )
    accented = [(spelling, "é", 1, spellings[1]) for spelling in spellings[:2]]
    assert_rows_equal(actual, [*accented, ("a", "a", 2, "a"), ("A", "a", 1, "a")])


def test_content_duplicates_distinguish_null_from_empty(run):
    struct_of_nulls = {"site": None, "rack": None}
    data = [
        (3, nan, 0.0, [], None),
        (2, nan, -0.0, [], None),
        (4, nan, 0.0, None, None),
        (5, nan, 0.0, [], struct_of_nulls),
    ]
    actual = run(
        "content_duplicates", wide_records=rows("id value m01 tags origin", *data)
    )
    assert_rows_equal(actual, [(2, 2, 2), (3, 2, 2)])


def test_key_conflicts_ignore_duplicates_but_flag_null_versus_non_null(run):
    data = [
        (1, nan, 1),
        (1, nan, 2),
        (2, 0.0, 1),
        (2, -0.0, 1),
        (-1, None, None),
        (-1, 5.0, 3),
        (-1, 5.0, 3),
    ]
    actual = run(
        "key_conflicts",
        raw_records=make_raw_rows(
            "id value feed_id", *data, (None, 1.0, 1), (None, 2.0, 1)
        ),
    )
    assert_rows_equal(actual, [(-1, 3, 2, 1, "value")])


def test_trailing_baseline_requires_ten_rows_in_previous_seven_days(run):
    baselines = [(1, jan(1), 5.0)] * 10 + [(2, jan(1), 5.0)] * 9 + [(2, jan(1), nan)]
    candidates = [
        (1, jan(8), 5.5),
        (1, jan(8), 5.0),
        (1, jan(8), -99.0),
        (1, jan(9), 99.0),
        (2, jan(8), 99.0),
    ]
    actual = run(
        "trailing_outliers",
        raw_records=make_raw_rows("feed_id timestamp value", *baselines, *candidates),
    )
    assert_rows_equal(actual, [(1, 21, 1, jan(8), 5.5, 10, 5.0)])


def test_iterative_clipping_detects_outlier_masked_by_larger_outlier(run):
    values = [(1, 1.0)] * 20 + [(1, 100.0), (1, 1e6), (1, inf), (None, 7.0), (2, nan)]
    actual = run(
        "iterative_outlier_clipping",
        raw_records=make_raw_rows("feed_id value", *values),
    )
    assert_rows_equal(
        actual,
        [(1, 2, 20, 2, 1.0, 0.0, 1.0, True), (None, 0, 1, 0, 7.0, None, 7.0, True)],
    )


def test_rollup_distinguishes_null_group_from_subtotal(run):
    records = rows(
        "id category value",
        (1, "A", 1.0),
        (1, "A", 3.0),
        (1, None, None),
        (2, None, nan),
    )
    actual = run("summary_rollup", processed_records=records).where(
        "grouped_by IN ('', 'category')"
    )
    groups = [
        ("category", "A", 2, 1, 2.0, 1.0, 3.0),
        ("category", None, 2, 2, nan, nan, nan),
    ]
    assert_rows_equal(
        actual.drop("value_category", "is_weekend"),
        [("", None, 4, 2, nan, 1.0, nan), *groups],
    )


def test_histogram_buckets_boundary_and_special_values(run):
    actual = run(
        "value_histogram",
        raw_records=make_raw_rows(
            "value", *zip([-0.0, 4.999, 5.0, 100.0, 100.001, -inf, nan, None])
        ),
    )
    assert_rows_equal(
        actual,
        [
            (None, 0, 2, 0.25),
            *((None, bucket, 1, 0.125) for bucket in (1, 19, 20, -1, 21, 22)),
        ],
    )


def test_null_patterns_treat_nan_and_empty_values_as_non_null(run):
    base_row = {
        "timestamp": jan(1),
        "value": nan,
        "category": "",
        "origin": {"site": None, "rack": None},
        "tags": [],
    }
    base_row |= {f"m{number:02}": 0.0 for number in range(1, 25)}
    overrides = [
        {"id": 4},
        {"id": 3, "m02": None, "value": None},
        {"id": 2, "m02": None, "value": None},
        {"id": 1},
    ]
    actual = run(
        "null_patterns", wide_records=[base_row | override for override in overrides]
    )
    assert_rows_equal(actual, [("", 0, 2, 0.5, 1), ("value,m02", 2, 2, 0.5, 2)])


def test_text_profile_distinguishes_empty_blank_and_padded_strings(run):
    actual = run(
        "text_column_profile",
        raw_records=make_raw_rows(
            "note", *zip([None, "", " \t", "a\n", "\U0001f9a9", "b", "b"])
        ),
    )
    assert_rows_equal(
        actual.where("column_name = 'note'"),
        [("raw_records", "note", 1, 1, 1, 1, 1, 5, 2, 7 / 6)],
    )


def test_numeric_profile_computes_statistics_over_finite_values_only(run):
    readings = [0.0] * 15 + [16.0, nan, -inf, None]
    actual = run("numeric_profile", wide_records=rows("id m01", *enumerate(readings)))
    expected = [
        ("m01", 1, 1, 1, 16, 0.0, 16.0, 1.0, sqrt(240 / 15), 1),
        ("m02", 19, 0, 0, 0, *[None] * 4, 0),
    ]
    assert_rows_equal(actual.where("column_name IN ('m01', 'm02')"), expected)


def test_batch_reconciliation_reports_each_status(run):
    records = make_raw_rows(
        "batch_id line_no",
        (1, 1),
        (1, 1),
        (2, 1),
        (2, 1),
        (3, 1),
        (3, 70),
        (4, 1),
        (7, 1),
    )
    manifests = rows(
        "batch_id declared_rows", (1, 1), (2, 2), (3, 1), (4, None), (5, None), (6, 0)
    )
    expected = [
        (1, 1, 2, 1, 0, "complete"),
        (2, 2, 2, 1, -1, "short"),
        (3, 1, 2, 2, 1, "excess"),
        (4, None, 1, 1, None, "undeclared"),
        (5, None, 0, 0, None, "lost"),
        (6, 0, 0, 0, 0, "complete"),
        (7, None, 1, 1, None, "no_manifest"),
    ]
    assert_rows_equal(
        run("batch_reconciliation", raw_records=records, feed_batches=manifests),
        expected,
    )


def test_freshness_handles_boundaries_and_materializes_only_aggregates_and_slow_rows(
    run, pinned_counts
):
    ingested_at = datetime(2025, 2, 28, 8)
    day_seconds = 86_400
    row_counts = pinned_counts(completeness)
    delays = (
        [-0.5]
        + [10] * 97
        + [
            day_seconds - 1,
            day_seconds,
            day_seconds + 0.5,
            2 * day_seconds,
            2 * day_seconds,
            2 * day_seconds,
            2 * day_seconds,
        ]
    )
    data = [
        (1, ingested_at - timedelta(seconds=delay), ingested_at) for delay in delays
    ]
    data += [(2, None, ingested_at), (9, None, ingested_at)]
    feeds = rows("feed_id max_silence_hours", (1, None), (2, 23), (3, 99))
    actual = run(
        "feed_freshness",
        raw_records=make_raw_rows("feed_id timestamp ingested_at", *data) * 2,
        feeds=feeds,
    )
    expected = [
        (1, 105, ingested_at, False, 5, 1, 86_400.0),
        (2, 1, ingested_at, True, 0, 0, None),
    ]
    expected.append((3, 0, None, True, 0, 0, None))
    assert_rows_equal(actual, expected)
    assert row_counts == [5, 3]


def test_range_check_uses_per_feed_bounds_and_treats_nan_as_above_range(run):
    records = make_raw_rows(
        "feed_id value", (1, 5.0), (1, 100.0), (1, None), (None, nan), (None, -1.0)
    )
    actual = run(
        "feed_range_check",
        raw_records=records,
        feeds=rows("feed_id lower_bound", (1, 5.0), (2, None)),
    )
    expected = [
        (1, True, 5.0, 100.0, 2, 0, 0, 5.0, 100.0, True),
        (2, True, 0.0, 100.0, 0, 0, 0, None, None, False),
        (None, False, 0.0, 100.0, 2, 1, 1, -1.0, nan, False),
    ]
    assert_rows_equal(actual, expected)


def test_snapshot_diff_compares_floats_exactly_but_ignores_sign_of_zero(run):
    old = rows(
        "id value category", (1, nan, "A"), (2, 0.0, "A"), (3, 0.3, "A"), (4, 4.0, "B")
    )
    new = rows(
        "id value category",
        (1, nan, "A"),
        (2, -0.0, "A"),
        (3, 0.1 + 0.2, "a"),
        (5, 5.0, "C"),
    )
    expected = [
        (3, "changed", "value,category", 0.3, 0.1 + 0.2, "A", "a"),
        (4, "removed", None, 4.0, None, "B", None),
        (5, "added", None, None, 5.0, None, "C"),
    ]
    assert_rows_equal(
        run("snapshot_diff", source_records=old, revised_records=new), expected
    )


def test_schema_validation_reports_unexpected_mistyped_and_missing_columns(run):
    actual = run("schema_validation").where(
        "table_name IN ('untyped_records', 'events') AND column_name LIKE '%id'"
    )
    expected = [
        ("untyped_records", "line_id", 1, None, "integer", "unexpected"),
        ("untyped_records", "id", 2, "integer", "text", "wrong_type"),
        ("events", "event_id", 1, None, "integer", "unexpected"),
        ("events", "user_id", 3, None, "integer", "unexpected"),
        ("events", "id", None, "integer", None, "missing"),
    ]
    assert_rows_equal(actual, expected)


CHECK_ATTEMPTS = rows(
    "run_id release_id suite check_name passed checked_at",
    (1, 1, "integration", "rows", False, jan(1)),
    (1, 1, "integration", "rows", True, jan(2)),
    (2, 1, "smoke", "rows", None, jan(3)),
    (2, 1, "smoke", "Sum", False, jan(4)),
    (3, 2, "integration", "rows", True, jan(1)),
    (3, 2, "integration", "rows", False, jan(1)),
    (4, 2, "integration", "rows", True, jan(5)),
    (5, 2, "smoke", "rows", True, jan(5)),
    (6, 3, "integration", "rows", True, jan(6)),
)


def test_check_passes_on_successful_retry_but_fails_on_tie_or_null(run):
    expected = [
        (1, 1, "integration", 1, 1, "", "passed", jan(2)),
        (2, 1, "smoke", 2, 0, "Sum,rows", "warned", jan(4)),
        (3, 2, "integration", 1, 0, "rows", "failed", jan(1)),
    ]
    assert_rows_equal(
        run("check_suite_verdicts", check_outcomes=CHECK_ATTEMPTS[:6] * 2), expected
    )


def test_release_must_be_tested_strictly_before_promotion_to_production(run):
    expected = [(1, 1, jan(2), jan(3), "in_order"), (2, 2, jan(5), jan(5), "untested")]
    expected.append((3, 1, jan(6), None, "not_promoted"))
    assert_rows_equal(
        run("release_promotion_audit", check_outcomes=CHECK_ATTEMPTS), expected
    )


def test_check_is_flaky_only_if_it_passed_after_failing(run):
    expected = [
        ("integration", "rows", 4, 1, 1, 0.25),
        ("smoke", "rows", 2, 1, 0, 0.0),
        ("smoke", "Sum", 1, 1, 0, 0.0),
    ]
    assert_rows_equal(run("flaky_checks", check_outcomes=CHECK_ATTEMPTS), expected)


def test_outage_ends_at_next_success_with_ties_broken_by_write_id(run):
    outcomes = [(1, False, jan(1))] * 2 + [
        (2, False, jan(1, 1)),
        (3, True, jan(1, 1)),
        (4, False, jan(1, 1)),
    ]
    writes = [
        row | {"target_table": "t"}
        for row in rows("write_id succeeded written_at", *outcomes)
    ]
    expected = [("t", jan(1), 2, jan(1, 1), 3600.0), ("t", jan(1, 1), 1, None, None)]
    assert_rows_equal(run("write_outages", table_writes=writes), expected)


@pytest.mark.parametrize("rule_bytes, most_jobs", [(1 << 20, 16), (400, 40)])
def test_rules_are_evaluated_on_small_aggregate_in_one_or_more_passes(
    spark, run, pinned_counts, monkeypatch, rule_bytes, most_jobs
):
    monkeypatch.setattr(rule_checks, "_RULE_BYTES_PER_PASS", rule_bytes)
    row_counts = pinned_counts(rule_checks)
    data = [(1, 1 + i / 100, f"c{i}") for i in range(96)]
    data += [(1, -0.0, "A"), (1, 5.0, "a"), (2, nan, None), (None, None, "A")]
    rules = rows(
        "rule_id rule_type column_name feed_id lower_bound upper_bound allowed_values severity",
        (1, "range", "value", None, 0.0, 5.0, None, "fail"),
        (2, "range", "value", 1, 0.0, 5.0, None, "fail"),
        (3, "range", "value", None, 5.0, nan, None, "warn"),
        (4, "allowed", "category", None, None, None, ["A", None], None),
        (5, "not_null", "value", 7, None, None, None, "fail"),
        (6, "range", "category", None, 0.0, 1.0, None, "fail"),
    )
    expected = [
        (1, 100, 1, "failed"),
        (2, 98, 0, "passed"),
        (3, 100, 97, "warned"),
        (4, 100, 97, "failed"),
    ]
    expected += [(5, 0, 0, "passed"), (6, None, None, "invalid")]
    tables = {
        "raw_records": make_raw_rows("feed_id value category", *data),
        "quality_rules": rules,
    }
    assert (
        count_spark_jobs(
            spark,
            lambda: assert_rows_equal(run("rule_table_checks", **tables), expected),
        )
        <= most_jobs
    )
    assert max(row_counts) <= 5
