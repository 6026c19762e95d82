"""Exact, skew-aware window operations (row numbers, lag/lead, running totals) for groups of any size.

A regular window sends each group to a single task, which fails when one feed or id accounts for a third
of the table. Here, only non-skewed groups use a regular window. Hot groups are range-partitioned and
split into slices of consecutive rows. Windows run within each slice, and a table with one row per slice
propagates offsets and boundary values between slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyweir import settings
from tallyweir.functions.numbers import integer_divide, total
from tallyweir.operators.duplicates import drop_exact_duplicates
from tallyweir.operators.hot_keys import hot_key_condition
from tallyweir.operators.lookup import lookup_join
from tallyweir.sources.scratch import pin

SLICE = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted ascending by `order`. Only exact duplicates may tie.

    `whole` holds the non-skewed groups. `sliced` holds the hot groups, if any, with a `SLICE` column.
    """

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        row_count: int | None = None,
        distinct: bool = False,
    ) -> OrderedGroups:
        """Split `df` into non-skewed and hot groups. If `distinct` is set, drop exact duplicates from both."""
        is_hot = hot_key_condition(df, keys, row_count)
        regular_df = df if is_hot is None else df.where(~is_hot)
        if distinct:
            # Deduplication reuses the shuffle that the windows already require.
            regular_df = drop_exact_duplicates(regular_df.repartition(*keys))
        if is_hot is None:
            return cls(keys, order_cols, regular_df)
        hot_df = df.where(is_hot)
        return cls(
            keys,
            order_cols,
            regular_df,
            _range_partition(
                drop_exact_duplicates(hot_df) if distinct else hot_df, keys, order_cols
            ),
        )

    @property
    def rows(self) -> DataFrame:
        """The rows of all groups."""
        return (
            self.whole
            if self.sliced is None
            else self.whole.unionByName(self.sliced.drop(SLICE))
        )

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows by `condition`."""
        sliced_df = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, whole=self.whole.where(condition), sliced=sliced_df)

    def with_neighbours(self, columns: Sequence[str]) -> OrderedGroups:
        """Add a 1-based row number (`place`) and the lag and lead of `columns` as `previous` and `next` structs.

        `previous` is null for the first row of a group, and `next` is null for the last.
        """
        payload = F.struct(*columns)
        regular_df = self.whole.withColumns(
            _neighbour_columns(
                payload, Window.partitionBy(*self.keys).orderBy(*self.order)
            )
        )
        return replace(
            self,
            whole=regular_df,
            sliced=None if self.sliced is None else self._sliced_neighbours(payload),
        )

    def _sliced_neighbours(self, payload: Column) -> DataFrame:
        slice_keys = [*self.keys, SLICE]
        sort_key = F.struct(*self.order)
        boundaries_df = self.sliced.groupBy(*slice_keys).agg(
            F.count("*").alias("_rows"),
            F.min_by(payload, sort_key).alias("_first"),
            F.max_by(payload, sort_key).alias("_last"),
        )
        cross_slice_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        slice_context_df = boundaries_df.select(
            *slice_keys,
            (F.sum("_rows").over(cross_slice_window) - F.col("_rows")).alias(
                "_earlier"
            ),
            F.lag("_last").over(cross_slice_window).alias("_before"),
            F.lead("_first").over(cross_slice_window).alias("_after"),
        )
        windowed_df = self.sliced.withColumns(
            _neighbour_columns(
                payload, Window.partitionBy(*slice_keys).orderBy(*self.order)
            )
        )
        adjusted_cols = {
            "place": F.col("place") + F.col("_earlier"),
            "previous": F.coalesce("previous", "_before"),
            "next": F.coalesce("next", "_after"),
        }
        return (
            lookup_join(windowed_df, slice_context_df, slice_keys)
            .withColumns(adjusted_cols)
            .select(*windowed_df.columns)
        )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    measures: Mapping[str, Column],
    row_count: int | None = None,
) -> DataFrame:
    """Return the inclusive running total of each measure, with one row per group and distinct `order_cols` value."""

    def sum_by_sort_key(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(*keys, *order_cols).agg(
            *(total(measure).alias(name) for name, measure in measures.items())
        )

    def with_cumulative_sums(
        subset_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return subset_df.withColumns(
            {name: F.sum(name).over(window) for name in measures}
        )

    is_hot = hot_key_condition(df, keys, row_count)
    regular_df = df if is_hot is None else df.where(~is_hot)
    regular_totals_df = with_cumulative_sums(
        sum_by_sort_key(regular_df.repartition(*keys)), keys
    )
    if is_hot is None:
        return regular_totals_df

    slice_keys = [*keys, SLICE]
    cross_slice_window = Window.partitionBy(*keys).orderBy(SLICE)
    sliced_df = _range_partition(sum_by_sort_key(df.where(is_hot)), keys, order_cols)
    offsets = F.struct(
        *(
            (F.sum(name).over(cross_slice_window) - F.col(name)).alias(name)
            for name in measures
        )
    )
    slice_sums_df = sliced_df.groupBy(*slice_keys).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    offsets_df = slice_sums_df.select(*slice_keys, offsets.alias("_earlier"))
    hot_totals_df = lookup_join(
        with_cumulative_sums(sliced_df, slice_keys), offsets_df, slice_keys
    ).select(
        *keys,
        *order_cols,
        *((F.col(name) + F.col("_earlier")[name]).alias(name) for name in measures),
    )
    return regular_totals_df.unionByName(hot_totals_df)


def _neighbour_columns(payload: Column, window: WindowSpec) -> dict[str, Column]:
    return {
        "place": F.row_number().over(window).cast("long"),
        "previous": F.lag(payload).over(window),
        "next": F.lead(payload).over(window),
    }


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Range-partition the rows and add a `SLICE` id that increases with the sort order.

    The result is materialized because recomputing it could produce different slice boundaries.
    The source partition id acts as a tiebreaker, so heavily duplicated rows are also distributed.
    """
    tagged_df = df.withColumn(SLICE, F.spark_partition_id())
    sorted_df = tagged_df.repartitionByRange(
        *keys, *order_cols, SLICE
    ).sortWithinPartitions(*keys, *order_cols)
    slice_id = integer_divide(
        F.monotonically_increasing_id(), settings.hot_group_rows(df.sparkSession)
    )
    return pin(sorted_df.withColumn(SLICE, slice_id)).rows
