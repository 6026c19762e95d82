"""Tests that skew handling distributes hot keys across tasks without changing results."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyweir.operators.bitmaps import IdSet, split_duplicate_candidates
from tallyweir.operators.duplicates import duplicate_rows, duplicate_summary
from tallyweir.operators.lookup import lookup_join
from tallyweir.operators.ordered import SLICE, OrderedGroups, running_totals
from tallyweir.operators.quantiles import exact_quantiles
from tallyweir.sources.frames import create_report_df
from tests.comparing import assert_rows_equal


@pytest.fixture(scope="module")
def lopsided():
    """Return skewed (key, position, value) rows: about half have a null key and a third share one value."""
    rng = random.Random(3)
    keys = [rng.choice([None, None, 1, rng.randrange(2, 200)]) for _ in range(3000)]
    return [
        (key, position, rng.choice([0.5, rng.random(), rng.random()]))
        for position, key in enumerate(keys)
    ]


@pytest.fixture(scope="module")
def rows(crowded_spark, lopsided):
    return create_report_df(crowded_spark, lopsided, "key long, at long, value double")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_handles_large_lookup_table(crowded_spark, rows, lopsided, how):
    labels = {key: f"label {key}" for key in [None, *range(2, 100)]}
    joined_df = lookup_join(
        rows,
        create_report_df(crowded_spark, labels.items(), "key long, label string"),
        ["key"],
        how,
    )
    expected = {
        "inner": [(*row, labels[row[0]]) for row in lopsided if row[0] in labels],
        "left": [(*row, labels.get(row[0])) for row in lopsided],
        "semi": [row for row in lopsided if row[0] in labels],
        "anti": [row for row in lopsided if row[0] not in labels],
    }
    assert_rows_equal(joined_df, expected[how])


def test_hot_key_matches_join_key_of_narrower_type(crowded_spark, rows, lopsided):
    joined_df = lookup_join(
        rows, create_report_df(crowded_spark, [(1,), (1,)], "key int"), ["key"], "semi"
    )
    assert_rows_equal(joined_df, [row for row in lopsided if row[0] == 1])


@pytest.mark.parametrize("key", ["key", "everything"])
def test_slices_have_bounded_size_and_match_unsliced_window(rows, key):
    rows = rows.withColumn("everything", F.col("at") >= 0)
    groups = OrderedGroups.of(rows, [key], ["at"])
    sizes_df = (
        groups.whole.groupBy(key)
        .count()
        .union(groups.sliced.groupBy(key, SLICE).count().drop(SLICE))
    )
    assert sizes_df.agg(F.max("count")).first()[0] <= 5

    window = Window.partitionBy(key).orderBy("at")
    expected = rows.select(
        "at",
        F.row_number().over(window),
        F.lag("value").over(window),
        F.lead("value").over(window),
    )
    actual = groups.with_neighbours(["value"]).rows.select(
        "at", "place", "previous.value", "next.value"
    )
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize("distinct, copies", [(False, 2), (True, 1)])
def test_duplicate_handling_is_consistent_for_skewed_and_unskewed_groups(
    crowded_spark, distinct, copies
):
    unique_df = crowded_spark.range(20).selectExpr("id = 0 AS key", "id AS at")
    groups = OrderedGroups.of(
        unique_df.union(unique_df), ["key"], ["at"], distinct=distinct
    )
    assert (groups.whole.count(), groups.sliced.count()) == (copies, 19 * copies)
    expected = [
        (at, max(at - 1, 0) * copies + copy_index + 1)
        for at in range(20)
        for copy_index in range(copies)
    ]
    assert_rows_equal(
        groups.with_neighbours(["at"]).rows.select("at", "place"), expected
    )


def test_running_totals_accumulate_across_slices_and_ties(rows):
    running_sum = F.sum("at").over(Window.partitionBy("key").orderBy("value"))
    actual = running_totals(rows, ["key"], ["value"], {"so_far": F.col("at")})
    assert_rows_equal(actual, rows.select("key", "value", running_sum).distinct())


def test_id_set_splits_rows_only_when_bitmap_is_small(spark, crowded_spark):
    matched = [(None,), (-(2**63),), (-1,), (63,)]
    unmatched = [(-65,), (0,), (62,), (127,), (2**63 - 1,)]

    def split_by_id(session):
        incoming_ids = IdSet.of(
            create_report_df(session, [*matched[1:], (5,)], "id long")
        )
        return incoming_ids.divide(
            create_report_df(session, matched + unmatched, "id long")
        )

    for actual, expected in zip(
        [*split_by_id(spark), *split_by_id(crowded_spark)],
        [matched, unmatched, matched + unmatched, []],
    ):
        assert_rows_equal(actual, expected)


@pytest.mark.parametrize("repeats", [[], [None], [-64, 63, 63], [5, 5, 5, 6, 700]])
def test_duplicate_counts_are_exact_when_only_candidates_are_shuffled(
    busy_spark, repeats
):
    data = [(key, "same") for key in [*range(-500, 500), *repeats]] + [
        (key, "other") for key in repeats[:1]
    ]
    df = create_report_df(busy_spark, data, "id long, text string")

    candidates = split_duplicate_candidates(df)[0].collect()
    assert len(candidates) <= 64 * len(repeats)
    assert duplicate_summary(df).first() == (
        len(data),
        len(set(data)),
        len(data) - len(set(data)),
    )
    assert_rows_equal(
        duplicate_rows(df),
        [(*row, n, n - 1) for row, n in Counter(data).items() if n > 1],
    )


def test_quantiles_are_exact_across_slices_and_ties(rows, lopsided):
    probabilities = {
        "low": Fraction(1, 100),
        "middle": Fraction(1, 2),
        "top": Fraction(1),
    }
    expected = []
    for key in {row[0] for row in lopsided}:
        values = sorted(value for row_key, _, value in lopsided if row_key == key)
        expected.append(
            (
                key,
                len(values),
                *(
                    values[math.ceil(len(values) * p) - 1]
                    for p in probabilities.values()
                ),
            )
        )
    assert_rows_equal(exact_quantiles(rows, ["key"], "value", probabilities), expected)
