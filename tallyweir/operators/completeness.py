"""Completeness and timeliness checks: id gaps, manifest reconciliation and feed freshness."""

from __future__ import annotations

from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions.columns import null_as_false
from tallyweir.functions.numbers import (
    WORD_BITS,
    highest_set_bit,
    lowest_set_bit,
    ceil_fraction,
    total,
)
from tallyweir.functions.times import seconds_between, wall_time
from tallyweir.operators.bitmaps import count_lines, build_bitmaps
from tallyweir.operators.duplicates import deduplicate_redeliveries
from tallyweir.operators.lookup import lookup_join
from tallyweir.operators.ordered import running_totals
from tallyweir.operators.quantiles import value_cell
from tallyweir.records import LINE_KEY_COLUMNS
from tallyweir.sources.frames import union
from tallyweir.sources.scratch import MaterializedFrame, pin, temporary_pins

# Composite key of an arrival. Manifests populate `sent_at` and `declared_rows`; lines populate `ingested_at`.
ARRIVAL_KEY = ("batch_id", "ingested_at", "sent_at", "declared_rows")

_HOUR_SECONDS = 3600

# Ids form a hierarchy of blocks. Each block has at most 2**15 children, and the root covers all ids.
_BLOCK_BITS = (20, 35, 49, 63)


def id_gaps(rows: DataFrame, key: str = "id") -> DataFrame:
    """Return every range of missing integers between the minimum and maximum non-negative id.

    A gap lies within a bitmap word, between the words of a block, or between sibling blocks. Each window
    partition therefore holds only one block's children, and a gap of any length produces a single row.
    """
    bitmap_df = pin(build_bitmaps(rows.where(F.col(key) >= 0), key).drop("rows")).rows
    base_id = F.col("word") * WORD_BITS
    bits = F.col("bits")
    bit_index = F.col("place")
    higher_bits = F.call_function("shiftrightunsigned", bits, bit_index + 1)
    precedes_gap = (
        (F.getbit(bits, bit_index) == 1)
        & (F.getbit(higher_bits, F.lit(0)) == 0)
        & (higher_bits != 0)
    )
    id_pair_dfs = [
        bitmap_df.where(
            F.bit_count(bits) <= highest_set_bit(bits) - lowest_set_bit(bits)
        )
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(WORD_BITS - 2))))
        .where(precedes_gap)
        .select(
            base_id + bit_index, base_id + bit_index + 1 + lowest_set_bit(higher_bits)
        )
        .toDF("before", "after")
    ]

    id_ranges = bitmap_df.select(
        base_id + lowest_set_bit(bits), base_id + highest_set_bit(bits)
    ).toDF("first_id", "last_id")
    block_window = Window.partitionBy("block").orderBy("first_id")
    for block_bits in _BLOCK_BITS:
        child_ranges = id_ranges.withColumn(
            "block", F.shiftright("first_id", block_bits)
        )
        id_pair_dfs.append(
            child_ranges.select(F.lag("last_id").over(block_window), "first_id").toDF(
                "before", "after"
            )
        )
        id_ranges = child_ranges.groupBy("block").agg(
            F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id")
        )

    previous_id = F.col("before")
    next_id = F.col("after")
    return (
        union(id_pair_dfs)
        .where(next_id - previous_id > 1)
        .select(previous_id + 1, next_id - 1, next_id - previous_id - 1)
        .toDF("gap_start", "gap_end", "missing_ids")
    )


def reconcile_batches(rows: DataFrame, manifests: DataFrame) -> DataFrame:
    """Reconcile received line counts against manifests, returning a `status` for every batch in either input."""
    expected_df = manifests.select(
        "batch_id", "declared_rows", F.lit(True).alias("_announced")
    )
    declared_rows = F.col("declared_rows")
    difference = F.col("difference")
    status = (
        F.when(F.col("_announced").isNull(), "no_manifest")
        .when(
            (F.col("received_rows") == 0) & ~null_as_false(declared_rows <= 0), "lost"
        )
        .when(declared_rows.isNull(), "undeclared")
        .when(difference < 0, "short")
        .when(difference > 0, "excess")
        .otherwise("complete")
    )
    return (
        expected_df.join(count_lines(rows, ["batch_id"]), "batch_id", "full")
        .fillna(0, ["received_rows", "distinct_lines"])
        .withColumn("difference", F.col("distinct_lines") - declared_rows)
        .withColumn("status", status)
        .drop("_announced")
    )


def pack_arrivals(lines_and_manifests: DataFrame) -> DataFrame:
    """Compact a union of raw rows and manifests for `batch_completion`, encoding line numbers as bitmaps."""
    return build_bitmaps(lines_and_manifests, "line_no", ARRIVAL_KEY).drop("rows")


def batch_completion(
    arrivals: DataFrame,
    sla: timedelta = timedelta(hours=1),
    row_count: int | None = None,
) -> DataFrame:
    """Return when each batch with a manifest reached its declared line count, and whether that was within `sla`.

    `arrivals` comes from `pack_arrivals` and may contain duplicate lines or manifests. A manifest has a
    null ingest time and sorts first, so the running total carries its count forward without a join.
    """
    deduplicated_df = arrivals.groupBy(*ARRIVAL_KEY, "word").agg(
        F.bit_or("bits").alias("bits")
    )
    increments = {
        "received_lines": F.bit_count("bits"),
        "_wanted_lines": F.col("declared_rows"),
    }
    cumulative_df = running_totals(
        deduplicated_df, ARRIVAL_KEY[:1], ARRIVAL_KEY[1:], increments, row_count
    )
    is_complete = F.col("_wanted_lines").between(1, F.col("received_lines"))
    batches = cumulative_df.groupBy("batch_id").agg(
        *(
            F.max(name).alias(name)
            for name in ("sent_at", "declared_rows", "received_lines")
        ),
        F.min(F.when(is_complete, F.col("ingested_at"))).alias("completed_at"),
    )
    return (
        batches.where(F.col("sent_at").isNotNull())
        .withColumn(
            "on_time",
            null_as_false(F.col("completed_at") <= F.col("sent_at") + F.lit(sla)),
        )
        .drop("sent_at")
    )


def feed_freshness(
    rows: DataFrame,
    feeds: DataFrame,
    check_time: datetime,
    default_silence_hours: int = 24,
    late_after: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return a staleness flag and ingestion delay metrics for each registered feed.

    A single aggregation by feed and delay bucket (`value_cell`) produces all counts and locates the bucket
    containing each feed's 95th percentile. Only the lines in that bucket are materialized and sorted.
    """
    delay = F.col("delay")
    bucket_keys = ["feed_id", "cell"]
    lines = rows.select(
        *LINE_KEY_COLUMNS,
        "feed_id",
        "ingested_at",
        seconds_between("timestamp", "ingested_at").alias("delay"),
    )
    count_exprs = {
        "record_count": F.count("*"),
        "late_rows": F.count_if(delay > late_after.total_seconds()),
        "future_rows": F.count_if(delay < 0),
        "timed_rows": F.count(delay),
    }
    idle_seconds = seconds_between("last_ingested_at", wall_time(check_time))
    max_idle_seconds = (
        F.coalesce("max_silence_hours", F.lit(default_silence_hours)).cast("long")
        * _HOUR_SECONDS
    )
    with temporary_pins() as pin_result:
        registered_df = lookup_join(lines, feeds.select("feed_id"), ["feed_id"], "semi")
        bucketed_df = registered_df.withColumn("cell", value_cell("delay"))
        last_ingested_at = F.max("ingested_at").alias("last_ingested_at")
        grouped = deduplicate_redeliveries(bucketed_df).groupBy(*bucket_keys)
        bucket_stats = pin(
            grouped.agg(
                last_ingested_at,
                *(expr.alias(name) for name, expr in count_exprs.items()),
            )
        )
        partial_dfs = [
            feeds.select("feed_id", "max_silence_hours"),
            bucket_stats.rows,
            _tail_delays(bucketed_df, bucket_stats),
        ]
        feed_stats = (
            union(partial_dfs)
            .groupBy("feed_id")
            .agg(
                *(total(name).alias(name) for name in count_exprs),
                *(
                    F.max(name).alias(name)
                    for name in ("last_ingested_at", "max_silence_hours")
                ),
                F.min(delay).alias("p95_delay_seconds"),
            )
        )
        is_stale = (~null_as_false(idle_seconds <= max_idle_seconds)).alias("stale")
        output_cols = (
            "feed_id",
            "record_count",
            "last_ingested_at",
            is_stale,
            "late_rows",
            "future_rows",
            "p95_delay_seconds",
        )
        return pin_result(feed_stats.select(*output_cols)).rows


def _tail_delays(lines: DataFrame, bucket_stats: MaterializedFrame) -> DataFrame:
    """Return each feed's delays from its 95th percentile to the end of the bucket containing it."""
    feed_window = Window.partitionBy("feed_id")
    timed_rows = F.col("timed_rows")
    bucket_keys = ["feed_id", "cell"]
    preceding_rows = F.sum(timed_rows).over(feed_window.orderBy("cell")) - timed_rows
    ranked_df = bucket_stats.rows.withColumn(
        "place",
        ceil_fraction(F.sum(timed_rows).over(feed_window), Fraction(95, 100))
        - preceding_rows,
    )
    p95_buckets = ranked_df.where(F.col("place").between(1, timed_rows)).select(
        *bucket_keys, "place"
    )
    bucket_lines = pin(
        lookup_join(
            lines.drop("ingested_at"),
            p95_buckets,
            bucket_keys,
            "inner",
            bucket_stats.size_bytes,
            bucket_keys,
        ).distinct()
    )
    cumulative_df = running_totals(
        bucket_lines.rows,
        ["feed_id", "place"],
        ["delay"],
        {"so_far": F.lit(1)},
        bucket_lines.count,
    )
    return cumulative_df.where(F.col("so_far") >= F.col("place")).select(
        "feed_id", "delay"
    )
