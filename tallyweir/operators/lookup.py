"""Skew-aware, null-safe joins between a large table and a lookup table."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir import settings
from tallyweir.functions.columns import column, quoted
from tallyweir.operators.hot_keys import hot_key_condition
from tallyweir.sources.scratch import pin

_FILTERING_JOINS = ("semi", "anti")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size_bytes: int | None = None,
    filled_keys: Collection[str] = (),
) -> DataFrame:
    """Join `rows` to a lookup table with few rows per key, using null-safe equality.

    The lookup is materialized to measure its size, unless `size_bytes` provides an upper bound.
    A small lookup is broadcast, so `rows` is never shuffled. For a large lookup, the hot-key subset is
    measured separately and either broadcast or salted; the remaining rows use a regular shuffle join.
    `how` is 'inner', 'left', 'semi' or 'anti'; the last two allow any number of lookup rows per key.
    See `null_safe_join` for `filled_keys`, which are inferred when `size_bytes` is omitted.
    """
    if size_bytes is None:
        null_counts_sql = ", ".join(f"count_if({quoted(key)} IS NULL)" for key in keys)
        materialized = pin(lookup, null_keys=F.expr(f"array({null_counts_sql})"))
        lookup = materialized.rows
        size_bytes = materialized.size_bytes
        filled_keys = [
            key
            for key, null_count in zip(keys, materialized.metrics["null_keys"])
            if not null_count
        ]
    join = partial(null_safe_join, keys=keys, how=how, filled_keys=filled_keys)
    if size_bytes <= settings.get_broadcast_threshold(rows.sparkSession):
        return join(rows, F.broadcast(lookup))

    if how in _FILTERING_JOINS:
        lookup = lookup.select(*map(column, keys)).distinct()
    is_hot = hot_key_condition(rows, keys)
    if is_hot is None:
        return join(rows, lookup)
    hot_df = rows.where(is_hot)
    hot_lookup = pin(lookup.where(is_hot))
    if hot_lookup.size_bytes <= settings.get_broadcast_threshold(rows.sparkSession):
        hot_joined_df = join(hot_df, F.broadcast(hot_lookup.rows))
    else:
        num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salted_lookup_df = hot_lookup.rows.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        hot_joined_df = join(
            hot_df.withColumn("_salt", F.spark_partition_id() % num_salts),
            salted_lookup_df,
            keys=[*keys, "_salt"],
        )
    return hot_joined_df.drop("_salt").unionByName(join(rows.where(~is_hot), lookup))


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    filled_keys: Collection[str] = (),
) -> DataFrame:
    """Perform a null-safe equi-join, taking the join key columns from the left side.

    `filled_keys` are known to be non-null on at least one side, so they use Spark's faster plain equality.
    """
    # Qualify the keys rather than renaming them, which would double Catalyst's constraints for each key.
    conditions = (
        f"_left.{quoted(key)} {'=' if key in filled_keys else '<=>'} _right.{quoted(key)}"
        for key in keys
    )
    right_cols = (
        []
        if how in _FILTERING_JOINS
        else [name for name in right.columns if name not in keys]
    )
    joined_df = left.alias("_left").join(
        right.alias("_right"), F.expr(" AND ".join(["true", *conditions])), how
    )
    return joined_df.selectExpr(
        "_left.*", *(f"_right.{quoted(name)}" for name in right_cols)
    )
