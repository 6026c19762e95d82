"""Tests that validate models against held-out data or a reference computation."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyweir.models.bands import fit_bands
from tallyweir.models.forecast import forecast_volume
from tallyweir.models.imputation import ImputationModel
from tallyweir.models.mahalanobis import MahalanobisModel
from tallyweir.models.rejection import RejectionModel
from tallyweir.models.rule_suggestions import accepted_rows
from tallyweir.operators import sketches
from tallyweir.operators.covariance import correlations
from tallyweir.operators.rule_checks import check_rules
from tallyweir.queries import learned
from tallyweir.queries.support import read_table, table_path
from tallyweir.sources.frames import create_report_df
from tests.comparing import assert_rows_equal, connect_duckdb


def least_squared_error(values):
    """Return the minimum sum of squared errors for three bands by trying every pair of split points."""
    unique_values, counts = np.unique(values, return_counts=True)
    cum_n = np.cumsum(counts)
    cum_sum = np.cumsum(counts * unique_values)
    a, b = np.triu_indices(len(unique_values) - 1, k=1)
    explained = cum_sum[a] ** 2 / cum_n[a] + (cum_sum[b] - cum_sum[a]) ** 2 / (
        cum_n[b] - cum_n[a]
    )
    return (
        np.square(values).sum()
        - (explained + (cum_sum[-1] - cum_sum[b]) ** 2 / (cum_n[-1] - cum_n[b])).max()
    )


def test_rejected_batches_rank_above_accepted_batches(spark, sample_dir):
    sql = """
    SELECT batch_id, count(line_no), rejected FROM feed_batches LEFT JOIN raw_records USING (batch_id)
    WHERE sent_at >= '2025-02-10' GROUP BY ALL ORDER BY batch_id
    """
    holdout = connect_duckdb(sample_dir).sql(sql).fetchall()
    scored = sorted(learned.batch_rejection_model(spark, str(sample_dir)).collect())
    assert [row[:2] for row in scored] == [row[:2] for row in holdout]
    risks = np.array([row.risk for row in scored])
    labels = np.array([row[2] for row in holdout], dtype=float)
    assert ((risks >= 0) & (risks <= 1)).all()
    assert (
        np.sign(risks[labels == 1][:, None] - risks[labels == 0]).mean() + 1
    ) / 2 >= 0.85


def test_single_class_labels_yield_default_model_and_auc_counts_ties_as_half(frame):
    batches_df = frame(
        "lost double, rejected boolean",
        [(1.0, True), (0.0, True), (0.0, False), (1.0, None)],
    )
    assert RejectionModel.fit(batches_df.where("rejected")) == RejectionModel()
    model = RejectionModel(0.0, {"lost": 1.0})
    assert model.ranking_quality(batches_df) == 0.75
    assert model.ranking_quality(batches_df.where("rejected")) is None


def test_imputation_halves_baseline_error_on_holdout(spark, sample_dir):
    wide_pdf = pd.read_parquet(
        sample_dir / "wide_records.parquet", columns=["id", "value"]
    )
    result_pdf = (
        learned.value_imputation_model(spark, str(sample_dir))
        .toPandas()
        .merge(wide_pdf, on="id")
    )
    train, test, missing = (
        result_pdf[result_pdf.role == role] for role in ("train", "test", "missing")
    )
    assert (
        len(result_pdf) == len(wide_pdf)
        and np.isfinite(result_pdf.predicted_value).all()
    )
    assert (test.predicted_value - test.value).abs().median() <= (
        train.value.median() - test.value
    ).abs().median() / 2
    assert missing.filled_value.equals(
        missing.predicted_value
    ) and test.filled_value.equals(test.value)


def test_holdout_targets_do_not_leak_into_predictions(spark, odd_dir, tmp_path):
    overrides = {
        "wide_records": ("value", "IF(timestamp < '2025-02-10', value, value + 50)"),
        "feed_batches": (
            "rejected",
            "IF(sent_at < '2025-02-10', rejected, NOT rejected)",
        ),
        "raw_records": ("id", "id"),
        "feeds": ("feed_id", "feed_id"),
    }
    for table, (column, expression) in overrides.items():
        df = read_table(spark, str(odd_dir), table).withColumn(
            column, F.expr(expression)
        )
        df.write.parquet(table_path(str(tmp_path), table))
    for query in (learned.value_imputation_model, learned.batch_rejection_model):
        assert_rows_equal(
            *(
                query(spark, str(data_dir)).drop("filled_value")
                for data_dir in (odd_dir, tmp_path)
            )
        )


def test_imputation_is_robust_to_outliers_and_missing_values(frame):
    inliers = [(3.0 * i, float(i), 0.1, None) for i in range(300)]
    outliers = [(1e300, 150.0, 0.1, None), (450.0, -1e300, np.nan, None)]
    df = frame("value double, a double, b double, c double", inliers + outliers)
    model = ImputationModel.fit(df, ["a", "b", "c"])
    assert list(model.weights) == ["a"] and model.median_error(df) < 15
    assert np.isfinite([row.predicted_value for row in model.fill(df).collect()]).all()


def test_imputation_predicts_rare_valid_values(frame):
    values = [90.0 + i % 3 if i % 25 == 0 else 10 + i % 97 / 10 for i in range(1000)]
    model = ImputationModel.fit(
        frame("value double, a double", zip(values, values)), ["a"]
    )
    imputed_row = model.fill(frame("value double, a double", [(None, 90.0)])).first()
    assert imputed_row.filled_value == pytest.approx(90, abs=0.5)


def test_fitted_ranges_are_independent_of_task_grouping(spark, monkeypatch):
    # The second of the two merge groups contains only the 100 largest values.
    monkeypatch.setattr(sketches, "_TASKS_PER_MERGE", 4)
    df = spark.range(100_000, numPartitions=4).union(
        spark.range(100_000, 100_100, numPartitions=1)
    )
    for input_df in (df, df.coalesce(2)):
        value_range = ImputationModel.fit(
            input_df.selectExpr("double(id) AS value"), []
        ).ranges["value"]
        assert (value_range.median, value_range.width) == pytest.approx(
            (50_050, 90_090), abs=200
        )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_learned_bands_are_ordered_complete_and_near_optimal(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = """
    SELECT feed_id, list(value) FROM raw_records WHERE feed_id IS NOT NULL AND value BETWEEN 0 AND 100
    GROUP BY feed_id HAVING count(DISTINCT value) >= 3
    """
    values_by_feed = {
        feed: np.array(values)
        for feed, values in connect_duckdb(data_dir).sql(sql).fetchall()
    }
    bands = {
        row[:2]: row
        for row in learned.learned_value_bands(spark, str(data_dir)).collect()
    }
    assert len(bands) == 3 * len(values_by_feed)
    squared_error = 0.0
    for feed, values in values_by_feed.items():
        low, medium, high = (bands[feed, label] for label in ("low", "medium", "high"))
        assert low.max_value < medium.min_value and medium.max_value < high.min_value
        assert low.record_count + medium.record_count + high.record_count == len(values)
        for band in (low, medium, high):
            band_values = values[
                (values >= band.min_value) & (values <= band.max_value)
            ]
            assert (len(band_values), band_values.mean()) == (
                band.record_count,
                pytest.approx(band.avg_value),
            )
            squared_error += np.square(band_values - band.avg_value).sum()
    assert squared_error <= 1.01 * sum(
        map(least_squared_error, values_by_feed.values())
    )


def test_three_distinct_values_yield_three_bands_even_when_nearly_equal(frame):
    bands_df = fit_bands(
        frame("feed int, value double", [(1, 0.0), (1, -0.0), (1, 5e-324), (1, 1.0)]),
        ["feed"],
    )
    assert_rows_equal(
        bands_df.select("value_category", "record_count"),
        [("low", 2), ("medium", 1), ("high", 1)],
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_multivariate_scores_match_squared_mahalanobis_distances(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    wide_pdf = pd.read_parquet(data_dir / "wide_records.parquet")
    features = wide_pdf[list(learned.MEASURE_COLUMNS[:16])].to_numpy()
    complete_rows = features[np.isfinite(features).all(axis=1)]
    inv_cov = np.linalg.inv(np.cov(complete_rows.T))
    centered = features - complete_rows.mean(axis=0)
    scores = [
        float(row @ inv_cov @ row) if np.isfinite(row).all() else None
        for row in centered
    ]
    expected = [
        (key, score, score is not None and score > 39.25)
        for key, score in zip(wide_pdf.id.tolist(), scores)
    ]
    assert_rows_equal(
        learned.multivariate_outlier_scores(spark, str(data_dir)), expected
    )


@pytest.mark.parametrize("third", ["0.1D", "a * 0.3 - b"])
def test_singular_covariance_yields_null_scores(spark, third):
    df = (
        spark.range(100)
        .selectExpr("sin(id) AS a", "cos(id * 3) AS b")
        .withColumn("c", F.expr(third))
    )
    scored_df = MahalanobisModel.fit(df, ["a", "b", "c"]).score(df, limit=1)
    assert set(scored_df.select("score", "is_outlier").collect()) == {(None, False)}


def test_correlations_are_stable_with_small_arrow_batches_and_large_mean(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    df = session.range(200).selectExpr(
        "1e9 + id % 17 AS a", "IF(id < 60, NULL, 1e0 * id) AS b", "0.1D AS c"
    )
    expected = float(np.corrcoef(np.arange(60, 200) % 17, np.arange(60, 200))[0, 1])
    actual = sorted(correlations(df).collect())
    assert actual == [
        ("a", "b", 140, pytest.approx(expected, abs=1e-7)),
        ("a", "c", 200, None),
        ("b", "c", 140, None),
    ]


def test_forecast_matches_least_squares_for_arbitrary_date_range(frame):
    volumes = np.random.default_rng(5).integers(0, 9, 17) + np.arange(17)
    start = datetime(2025, 1, 3)
    rows = [
        (1, day, line_no, start + timedelta(day))
        for day in range(17)
        for line_no in range(volumes[day])
    ]
    df = frame(
        "feed_id long, batch_id long, line_no int, ingested_at timestamp_ntz", rows * 2
    )
    forecast_df = forecast_volume(
        df, (start.date(), date(2025, 1, 19)), (date(2025, 1, 20), date(2025, 1, 22))
    )

    design_matrix = np.array(
        [[day, *(day % 7 == weekday for weekday in range(7))] for day in range(20)],
        dtype=float,
    )
    expected = design_matrix[17:] @ np.linalg.lstsq(design_matrix[:17], volumes)[0]
    assert [
        row.expected_rows for row in sorted(forecast_df.collect())
    ] == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_suggested_rule_statistics_match_rule_check_results(spark, request, tables):
    data_dir = str(request.getfixturevalue(tables))
    rules_df = learned.suggest_quality_rules(spark, data_dir).withColumn(
        "rule_id", F.monotonically_increasing_id()
    )
    rules = rules_df.collect()
    assert rules and all(rule.violations <= 0.05 * rule.checked_rows for rule in rules)

    accepted_df = accepted_rows(
        read_table(spark, data_dir, "raw_records"),
        read_table(spark, data_dir, "feed_batches"),
    )
    results_df = check_rules(
        accepted_df, create_report_df(spark, rules, rules_df.schema)
    )
    status_by_severity = {"fail": "passed", "warn": "warned"}
    expected = [
        (
            rule.rule_id,
            rule.checked_rows,
            rule.violations,
            status_by_severity[rule.severity],
        )
        for rule in rules
    ]
    assert_rows_equal(results_df, expected)


@pytest.mark.parametrize(
    "query",
    [
        learned.batch_rejection_model,
        learned.value_imputation_model,
        learned.learned_value_bands,
        learned.multivariate_outlier_scores,
        learned.suggest_quality_rules,
    ],
)
def test_model_queries_return_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, str(empty_dir)).collect() == []


def test_predictions_are_finite_for_edge_case_rows(spark, odd_dir):
    risks = [
        row.risk for row in learned.batch_rejection_model(spark, str(odd_dir)).collect()
    ]
    values = [
        row.predicted_value
        for row in learned.value_imputation_model(spark, str(odd_dir)).collect()
    ]
    assert risks and values and np.isfinite(risks + values).all()
