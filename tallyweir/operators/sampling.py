"""Deterministic sampling for manual review."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.numbers import ceil_fraction, deterministic_uniform
from tallyweir.operators.bitmaps import count_lines
from tallyweir.operators.lookup import lookup_join
from tallyweir.operators.ordered import OrderedGroups
from tallyweir.records import LINE_KEY_COLUMNS
from tallyweir.sources.scratch import pin

# By the Chernoff bound, the probability that a stratum has too few candidates is at most 1e-20.
_TAIL_BOUND_EXPONENT = math.log(1e20)


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    fraction: Fraction = Fraction(1, 100),
    seed: int = 42,
) -> DataFrame:
    """Sample exactly `fraction` of each stratum's records, rounded up, adding the stratum size as `stratum_lines`.

    Each record gets a pseudorandom score from a hash of the seed and its key. The lowest scores are
    selected, so row order and redeliveries do not affect the sample. Only candidates below a score
    threshold are sorted (Meng, "Scalable Simple Random Sampling and Stratified Sampling", 2013).
    """
    sample_size = ceil_fraction("stratum_lines", fraction)
    oversample_size = (
        sample_size
        + _TAIL_BOUND_EXPONENT
        + F.sqrt(_TAIL_BOUND_EXPONENT**2 + 2 * _TAIL_BOUND_EXPONENT * sample_size)
    )
    sizes_df = count_lines(df, strata).select(
        *strata, F.col("distinct_lines").alias("stratum_lines")
    )
    candidates = pin(
        lookup_join(
            df,
            sizes_df.withColumn("_reach", oversample_size / F.col("stratum_lines")),
            strata,
        )
        .withColumn("_ticket", deterministic_uniform(seed, *LINE_KEY_COLUMNS))
        .where(F.col("_ticket") < F.col("_reach"))
    )
    groups = OrderedGroups.of(
        candidates.rows,
        strata,
        ["_ticket", *LINE_KEY_COLUMNS],
        candidates.count,
        distinct=True,
    )
    ranked_df = groups.with_neighbours(["_ticket"]).rows
    return ranked_df.where(F.col("place") <= sample_size).select(
        *df.columns, "stratum_lines"
    )
