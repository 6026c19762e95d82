"""Suggest entries for the rule table by profiling batches accepted in manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.columns import null_as_false
from tallyweir.operators.lookup import lookup_join
from tallyweir.operators.profiles import unpivot_columns
from tallyweir.operators.sketches import quantiles_from_sketch, build_value_sketches
from tallyweir.records import RECORD_COLUMNS
from tallyweir.sources.frames import union
from tallyweir.sources.scratch import pin

_TAIL_FRACTION = 0.02
_MARGIN_FRACTION = 0.25
_ALLOWED_ONE_IN = 200


def accepted_rows(df: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return the rows of batches that were reviewed and not rejected."""
    return lookup_join(
        df, manifests.where(~F.col("rejected")).select("batch_id"), ["batch_id"], "semi"
    )


def suggest_rules(
    accepted_df: DataFrame,
    declared_rules: DataFrame,
    min_rows: int = 30,
    tolerance: float = 0.05,
) -> DataFrame:
    """Suggest not-null, range and allowed-value rules per feed, using the rule table's columns except `rule_id`.

    Each candidate is evaluated on the feed's rows in `accepted_df` and kept only if its violation rate
    is at most `tolerance`. Its severity is 'fail' if there are no violations and 'warn' otherwise.
    `already_declared` flags suggestions for which the feed has a rule of the same type and column.
    """
    accepted_df = accepted_df.where(F.col("feed_id").isNotNull()).select(
        "feed_id", *RECORD_COLUMNS
    )
    profiles = pin(_profile_feeds(accepted_df).where(F.col("checked_rows") >= min_rows))
    profiled_df = lookup_join(
        accepted_df, profiles.rows, ["feed_id"], size_bytes=profiles.size_bytes
    )
    candidates = union(
        [
            _suggest_not_null_rules(profiles.rows),
            _suggest_range_rules(profiled_df),
            _suggest_allowed_value_rules(profiled_df),
        ]
    )

    join_keys = ["feed_id", "column_name", "rule_type"]
    declared_keys_df = declared_rules.select(
        *join_keys, F.lit(True).alias("_known")
    ).distinct()
    return (
        candidates.where(F.col("violations") <= F.col("checked_rows") * tolerance)
        .join(declared_keys_df, join_keys, "left")
        .select(
            *join_keys,
            "lower_bound",
            "upper_bound",
            "allowed_values",
            F.when(F.col("violations") == 0, "fail")
            .otherwise("warn")
            .alias("severity"),
            "checked_rows",
            "violations",
            null_as_false(F.col("_known")).alias("already_declared"),
        )
    )


def _profile_feeds(df: DataFrame) -> DataFrame:
    """Compute each feed's non-null counts and value bounds, which are its tail quantiles widened by a margin."""
    non_null_counts = {f"filled_{name}": F.count(name) for name in RECORD_COLUMNS}
    quantiles = quantiles_from_sketch([_TAIL_FRACTION, 1 - _TAIL_FRACTION])
    margin = (quantiles[1] - quantiles[0]) * _MARGIN_FRACTION
    return (
        build_value_sketches(
            df, ["feed_id"], checked_rows=F.count("*"), **non_null_counts
        )
        .withColumns(
            {"lower_bound": quantiles[0] - margin, "upper_bound": quantiles[1] + margin}
        )
        .drop("sketch")
    )


def _suggest_not_null_rules(profiles: DataFrame) -> DataFrame:
    null_counts = {
        name: F.col("checked_rows") - F.col(f"filled_{name}") for name in RECORD_COLUMNS
    }
    return unpivot_columns(
        profiles,
        null_counts,
        "violations",
        "feed_id",
        "checked_rows",
        F.lit("not_null").alias("rule_type"),
    )


def _suggest_range_rules(profiled_df: DataFrame) -> DataFrame:
    is_out_of_range = ~F.col("value").between(
        F.col("lower_bound"), F.col("upper_bound")
    )
    return (
        profiled_df.where(F.col("lower_bound").isNotNull())
        .groupBy("feed_id", "checked_rows", "lower_bound", "upper_bound")
        .agg(F.count_if(is_out_of_range).alias("violations"))
        .withColumns({"column_name": F.lit("value"), "rule_type": F.lit("range")})
    )


def _suggest_allowed_value_rules(profiled_df: DataFrame) -> DataFrame:
    """Suggest each feed's frequent categories as allowed values. At most `_ALLOWED_ONE_IN` can qualify."""
    categorized_df = profiled_df.dropna(subset="category")
    category_counts = categorized_df.groupBy(
        "feed_id", "checked_rows", "filled_category", "category"
    ).count()
    is_frequent = (F.col("count") > 1) & (
        F.col("count") * _ALLOWED_ONE_IN >= F.col("checked_rows")
    )
    return (
        category_counts.where(is_frequent)
        .groupBy("feed_id", "checked_rows")
        .agg(
            F.sort_array(F.collect_list("category")).alias("allowed_values"),
            (F.max("filled_category") - F.sum("count")).alias("violations"),
        )
        .withColumns({"column_name": F.lit("category"), "rule_type": F.lit("allowed")})
    )
