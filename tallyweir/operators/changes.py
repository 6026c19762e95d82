"""Change detection: snapshot diffs and version history for restated records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.columns import any_of, concat_flagged_names
from tallyweir.operators.ordered import OrderedGroups
from tallyweir.records import ARRIVAL_ORDER, CONTENT_COLUMNS


def snapshot_diff(
    old_df: DataFrame,
    new_df: DataFrame,
    key: str = "id",
    content_cols: Sequence[str] = CONTENT_COLUMNS,
) -> DataFrame:
    """Return the added, removed and changed keys, with each snapshot's content in the `old` and `new` structs.

    The key must be unique in each snapshot.
    """
    joined_df = old_df.select(key, F.struct(*content_cols).alias("old")).join(
        new_df.select(key, F.struct(*content_cols).alias("new")), key, "full"
    )
    changed_flags = {
        name: ~F.col("old")[name].eqNullSafe(F.col("new")[name])
        for name in content_cols
    }
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(any_of(changed_flags.values()), "changed")
    )
    return (
        joined_df.withColumn("change", change_type)
        .where(F.col("change").isNotNull())
        .withColumn(
            "changed_columns",
            F.when(F.col("change") == "changed", concat_flagged_names(changed_flags)),
        )
    )


def build_version_history(
    df: DataFrame,
    key: str = "id",
    content_cols: Sequence[str] = CONTENT_COLUMNS,
    order_cols: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Build an SCD Type 2 history with one row per key and run of unchanged content.

    Validity intervals come from `order_cols[0]`. Rows with a null key are dropped. A skewed key, such
    as a placeholder with billions of rows, is split into slices and still gets exact version numbers.
    """
    keyed_df = df.where(F.col(key).isNotNull()).select(key, *content_cols, *order_cols)
    is_new_version = ~F.col("previous").eqNullSafe(F.struct(*content_cols))
    versions = (
        OrderedGroups.of(keyed_df, [key], order_cols)
        .with_neighbours(content_cols)
        .where(is_new_version)
    )
    return versions.with_neighbours([order_cols[0]]).rows.select(
        key,
        F.col("place").alias("version"),
        *content_cols,
        F.col(order_cols[0]).alias("valid_from"),
        F.col("next")[order_cols[0]].alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
    )
