"""Tests for approximate aggregates and stratified sampling, checked against exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import fmean

import pytest

from tallyweir.operators.sampling import stratified_sample
from tallyweir.queries import estimates
from tallyweir.queries.sql_parts import VALUE_BAND_SQL
from tests.comparing import assert_rows_equal, connect_duckdb


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def folder(request):
    return str(request.getfixturevalue(request.param))


def test_distinct_estimates_are_within_five_percent(spark, folder):
    connection = connect_duckdb(folder)
    actual = estimates.approx_distinct_profile(spark, folder).collect()
    assert [row.column_name for row in actual] == connection.table(
        "raw_records"
    ).columns
    for name, non_null_count, estimate in actual:
        statement = f"SELECT count({name}), count(DISTINCT {name}) FROM raw_records"
        [(exact_count, exact_distinct)] = connection.sql(statement).fetchall()
        assert (
            non_null_count == exact_count
            and min(exact_distinct, 1) <= estimate <= exact_count
        )
        assert abs(estimate - exact_distinct) <= max(0.05 * exact_distinct, 2)


def test_quantiles_are_feed_values_within_rank_tolerance(spark, folder):
    statement = "SELECT feed_id, list(value ORDER BY value) FROM raw_records WHERE isfinite(value) GROUP BY ALL"
    feed_values = dict(connect_duckdb(folder).sql(statement).fetchall())
    actual = estimates.approx_value_quantiles(spark, folder).collect()
    expected = [
        (feed, percent, len(feed_values[feed]))
        for feed in feed_values
        for percent in (1, 25, 50, 75, 99)
    ]
    assert_rows_equal([row[:3] for row in actual], expected)
    for feed, percent, count, value in actual:
        ranks = range(
            bisect_left(feed_values[feed], value) + 1,
            bisect_right(feed_values[feed], value) + 1,
        )
        assert any(
            abs(rank - count * percent / 100) <= count / 1000 + 1 for rank in ranks
        )


def test_rolling_estimates_count_each_id_once_per_window(spark, folder):
    statement = """
    WITH rows AS (SELECT feed_id, ingested_at::DATE AS day, id FROM raw_records WHERE id IS NOT NULL)
    SELECT days.*, count(DISTINCT id) FILTER (rows.day = days.day),
           count(DISTINCT id) FILTER (rows.day > days.day - 7), count(DISTINCT id)
    FROM (SELECT feed_id, day, count(*) FROM rows GROUP BY ALL) days
    JOIN rows ON rows.feed_id IS NOT DISTINCT FROM days.feed_id AND rows.day <= days.day GROUP BY ALL
    """
    exact = {
        row[:3]: row[3:] for row in connect_duckdb(folder).sql(statement).fetchall()
    }
    actual = {
        row[:3]: row[3:]
        for row in estimates.approx_rolling_distinct_ids(spark, folder).collect()
    }
    assert actual.keys() == exact.keys()
    assert all(actual[key] == pytest.approx(exact[key], rel=0.05) for key in exact)


def test_sample_draws_unbiased_one_percent_per_stratum(spark, folder):
    statement = f"""
    SELECT batch_id, line_no, feed_id, band, count(*) OVER stratum, id, value,
           (row_number() OVER (stratum ORDER BY batch_id, line_no) - 0.5) / count(*) OVER stratum
    FROM (SELECT DISTINCT *, {VALUE_BAND_SQL} AS band FROM raw_records) WINDOW stratum AS (PARTITION BY feed_id, band)
    """
    population = {
        row[:2]: row for row in connect_duckdb(folder).sql(statement).fetchall()
    }
    sample = estimates.stratified_review_sample(spark, folder).collect()
    assert_rows_equal(
        sample, [population[key][:-1] for key in {row[:2] for row in sample}]
    )
    assert Counter(row[2:4] for row in sample) == {
        row[2:4]: math.ceil(row[4] / 100) for row in population.values()
    }
    assert not sample or abs(
        fmean(population[row[:2]][-1] for row in sample) - 0.5
    ) <= 1.5 / math.sqrt(len(sample))


def test_sample_depends_on_seed_but_not_on_order_duplicates_or_partitioning(
    spark, crowded_spark
):
    def make_input_df(session):
        return session.range(3000).selectExpr(
            "id div 10 AS batch_id", "id % 10 AS line_no", "id % 3 = 0 AS kind"
        )

    sample = sorted(stratified_sample(make_input_df(spark), ["kind"]).collect())
    shuffled_df = (
        make_input_df(crowded_spark).union(make_input_df(crowded_spark)).repartition(5)
    )
    assert sorted(stratified_sample(shuffled_df, ["kind"]).collect()) == sample
    assert (
        sorted(stratified_sample(make_input_df(spark), ["kind"], seed=7).collect())
        != sample
    )
