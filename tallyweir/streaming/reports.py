"""Streaming jobs that maintain report tables. Late-arriving rows update the reports they belong to."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyweir.functions.columns import count_row_nulls
from tallyweir.functions.numbers import finite_or_null, total
from tallyweir.functions.score import ALERT_THRESHOLD, score_columns
from tallyweir.functions.times import truncate_to_hour
from tallyweir.operators.activity import active_slots, merge_activity_periods
from tallyweir.operators.completeness import batch_completion, pack_arrivals
from tallyweir.operators.derive import with_band
from tallyweir.operators.lookup import lookup_join
from tallyweir.operators.scoring import COUNT_COLUMNS
from tallyweir.operators.summaries import SUMMARY_KEYS, group_summary
from tallyweir.plans.environment import SUMMARY_TABLE
from tallyweir.plans.merging import KeyedTable
from tallyweir.records import ARRIVAL_ORDER, RECORD_COLUMNS
from tallyweir.sources.divided import DividedTable, Division
from tallyweir.sources.folders import Folder
from tallyweir.sources.frames import union
from tallyweir.sources.scratch import pin
from tallyweir.streaming.loads import EVENT_DAYS, mark_records_seen, get_unseen_records
from tallyweir.streaming.sinks import apply_deliveries

HOURLY_TABLE = "hourly_quality"
SCORED_RECORDS_TABLE = "scored_records"
BATCH_STATE_TABLE = "batch_state"
BATCH_ARRIVALS_TABLE = "batch_arrivals"
ACTIVITY_TABLE = "feed_activity"

SUMMARY_HASHES = Division.by_hash(SUMMARY_KEYS[:1])
BATCH_RANGES = Division.by_range("batch_id", bits=12)
FEED_RANGES = Division.by_range("feed_id", bits=6)

log = logging.getLogger(__name__)


def summary_table(tables: Folder, division: Division = SUMMARY_HASHES) -> KeyedTable:
    """Return the table of `group_summary` results per category and band."""
    return KeyedTable(tables / SUMMARY_TABLE, division, SUMMARY_KEYS)


def keep_summary(
    stream: DataFrame,
    tables: Folder,
    checkpoint: str,
    division: Division = SUMMARY_HASHES,
) -> DataStreamWriter:
    """Upsert the groups changed by each micro-batch into `summary_table`.

    Only finite values are aggregated, because a single NaN would permanently corrupt the running aggregates.
    """
    summary_df = group_summary(with_band(stream), value=finite_or_null("value"))
    return apply_deliveries(
        summary_df, summary_table(tables, division).put, checkpoint
    ).outputMode("update")


def hourly_table(tables: Folder) -> KeyedTable:
    """Return the table of counts and quality scores per event-time hour. Null timestamps form a single group."""
    division = Division("days_per_32", "shiftright(unix_date(date(window_start)), 5)")
    return KeyedTable(tables / HOURLY_TABLE, division, ["window_start"])


def score_hours(
    stream: DataFrame,
    tables: Folder,
    checkpoint: str,
    threshold: float = ALERT_THRESHOLD,
    division: Division = EVENT_DAYS,
) -> DataStreamWriter:
    """Incrementally update `hourly_table` and log a warning for hours that newly trigger an alert."""
    report_table = hourly_table(tables)
    seen_table = DividedTable(tables / SCORED_RECORDS_TABLE, division)

    def process_batch(batch_df: DataFrame, delivery_id: str) -> None:
        unseen = get_unseen_records(batch_df, seen_table)
        alerts = Observation()
        report_table.merge(
            _compute_hourly_deltas(batch_df, unseen.rows),
            lambda combined_df: _score_hourly_counts(combined_df, threshold, alerts),
            delivery_id,
        )
        if alerts.get.get("hours"):
            log.warning(
                "quality alert: %(hours)d more hours score too low, the latest from %(latest)s",
                alerts.get,
            )
        # Mark records last, so a retried micro-batch finds the same unseen records for any hours not yet merged.
        mark_records_seen(unseen, seen_table)

    return apply_deliveries(stream.select(*RECORD_COLUMNS), process_batch, checkpoint)


def _compute_hourly_deltas(batch_df: DataFrame, unseen_df: DataFrame) -> DataFrame:
    """Compute hourly count deltas. Count every incoming row as a duplicate, then subtract one per unseen record."""
    hour = truncate_to_hour("timestamp").alias("window_start")
    increments_df = batch_df.select(
        hour,
        F.lit(1).alias("total_records"),
        count_row_nulls(RECORD_COLUMNS).alias("null_cells"),
        F.lit(1).alias("duplicate_count"),
        F.lit(False).alias("alert"),
    )
    return _sum_hourly_counts(
        union(
            [increments_df, unseen_df.select(hour, F.lit(-1).alias("duplicate_count"))]
        )
    )


def _sum_hourly_counts(counts_df: DataFrame) -> DataFrame:
    sums = (total(name).alias(name) for name in COUNT_COLUMNS)
    return counts_df.groupBy("window_start").agg(*sums, F.some("alert").alias("alert"))


def _score_hourly_counts(
    counts_df: DataFrame, threshold: float, alerts: Observation
) -> DataFrame:
    """Aggregate and score each hour, recording newly triggered alerts in the `alerts` observation."""
    totals_df = _sum_hourly_counts(counts_df).withColumnRenamed(
        "alert", "_alerted_before"
    )
    is_new_alert = F.col("alert") & ~F.col("_alerted_before")
    scored_df = totals_df.withColumns(
        score_columns(len(RECORD_COLUMNS), threshold)
    ).observe(
        alerts,
        F.count_if(is_new_alert).alias("hours"),
        F.max(F.when(is_new_alert, F.col("window_start")))
        .cast("string")
        .alias("latest"),
    )
    return scored_df.drop("_alerted_before")


def batch_table(tables: Folder, division: Division = BATCH_RANGES) -> KeyedTable:
    """Return the table of `batch_completion` results for every batch declared in a manifest."""
    return KeyedTable(tables / BATCH_STATE_TABLE, division, ["batch_id"])


def track_batches(
    lines: DataFrame,
    manifests: DataFrame,
    tables: Folder,
    checkpoint: str,
    division: Division = BATCH_RANGES,
) -> DataStreamWriter:
    """Incrementally update `batch_table`, whether lines or manifests arrive first.

    A stream-stream join would keep every row in state indefinitely. Instead, both streams are appended to
    one log table, with lines encoded as bitmaps, and each affected batch is recomputed from all of its
    arrivals. Logging an arrival is idempotent.
    """
    events_df = union(
        [
            lines.select(*ARRIVAL_ORDER),
            manifests.select("batch_id", "sent_at", "declared_rows"),
        ]
    )
    state_table = batch_table(tables, division)
    arrivals_table = DividedTable(tables / BATCH_ARRIVALS_TABLE, division)

    def process_batch(batch_df: DataFrame, delivery_id: str) -> None:
        batch_id = F.col("batch_id")
        incoming = pin(
            pack_arrivals(batch_df),
            touched=division.touched(),
            least=F.min(batch_id),
            most=F.max(batch_id),
        )
        candidates_df = arrivals_table.read_partitions(
            incoming.metrics["touched"], incoming.rows.schema
        )
        candidates_df = candidates_df.where(
            batch_id.between(incoming.metrics["least"], incoming.metrics["most"])
        )
        existing_df = lookup_join(
            candidates_df,
            incoming.rows.select(batch_id),
            ["batch_id"],
            "semi",
            incoming.size_bytes,
            ["batch_id"],
        )
        combined = pin(incoming.rows.unionByName(existing_df))
        state_table.put(
            batch_completion(combined.rows, row_count=combined.count), delivery_id
        )
        arrivals_table.append(incoming.rows)

    return apply_deliveries(events_df, process_batch, checkpoint)


def activity_table(tables: Folder) -> KeyedTable:
    """Return the table of activity periods per feed."""
    return KeyedTable(tables / ACTIVITY_TABLE, FEED_RANGES, ["feed_id"])


def track_activity(
    stream: DataFrame,
    tables: Folder,
    checkpoint: str,
    longest_pause: timedelta = timedelta(hours=1),
) -> DataStreamWriter:
    """Incrementally update `activity_table`. The only state required is the stored periods of the affected feeds."""
    periods_table = activity_table(tables)

    def process_batch(batch_df: DataFrame, delivery_id: str) -> None:
        periods_table.merge(
            active_slots(batch_df, longest_pause),
            lambda combined_df: merge_activity_periods(combined_df, longest_pause),
            delivery_id,
        )

    return apply_deliveries(
        stream.select("feed_id", "value", "ingested_at"), process_batch, checkpoint
    )
