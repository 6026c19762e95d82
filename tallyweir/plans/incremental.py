"""Incremental table updates. Every job in this module is idempotent."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyweir.errors import verify_equal
from tallyweir.functions.columns import all_of, column
from tallyweir.functions.numbers import finite_or_null
from tallyweir.operators.derive import with_derived_columns, derived_columns, with_band
from tallyweir.operators.moments import moments, pool_moments
from tallyweir.plans.environment import MAIN_TABLE
from tallyweir.plans.merging import KeyedTable, apply_once
from tallyweir.records import ARRIVAL_ORDER, CONTENT_COLUMNS, RECORD_COLUMNS
from tallyweir.sources.divided import Division
from tallyweir.sources.folders import Folder
from tallyweir.sources.scratch import MaterializedFrame, pin, temporary_pins

LATEST_TABLE = "latest_records"
KEYLESS_TABLE = "records_without_id"
RUNNING_SUMMARY_TABLE = "running_summary"
DATED_TABLE = "records_by_date"

ID_RANGE_PARTITION_SPEC = Division.by_range("id", bits=20)

log = logging.getLogger(__name__)


def latest_table(
    tables: Folder, division: Division = ID_RANGE_PARTITION_SPEC
) -> KeyedTable:
    """Return the table holding the latest row per id by `ARRIVAL_ORDER`, with `first_ingested_at` and `times_seen`."""
    return KeyedTable(tables / LATEST_TABLE, division, ["id"])


def merge_latest(
    df: DataFrame,
    target: KeyedTable,
    delivery_id: str,
    origin: MaterializedFrame | None = None,
) -> None:
    """Merge rows with a non-null id into a `latest_table`. An older row never replaces a newer one.

    See `KeyedTable.merge` for `origin`.
    """
    updates_df = df.where(F.col("id").isNotNull()).select(
        *RECORD_COLUMNS,
        *ARRIVAL_ORDER,
        F.col("ingested_at").alias("first_ingested_at"),
        F.lit(1).cast("long").alias("times_seen"),
    )
    target.merge(updates_df, _get_latest_records, delivery_id, origin)


def upsert_latest(
    df: DataFrame,
    tables: Folder,
    delivery_id: str,
    division: Division = ID_RANGE_PARTITION_SPEC,
) -> None:
    """Upsert a delivery into the `latest_table` exactly once, even if it arrives late or is redelivered.

    Rows with a null id go to a separate table, partitioned by delivery. The source is read only once.
    """

    @temporary_pins()
    def apply_delivery() -> None:
        is_null_id = F.col("id").isNull()
        # Only rows with a null id need the extra columns, which may contain large strings.
        extra_cols = {
            name: F.when(is_null_id, column(name))
            for name in df.drop(*RECORD_COLUMNS, *ARRIVAL_ORDER).columns
        }
        incoming = pin(
            df.withColumns(extra_cols), touched=division.touched(where=~is_null_id)
        )
        merge_latest(
            incoming.rows, latest_table(tables, division), delivery_id, origin=incoming
        )
        (tables / KEYLESS_TABLE / f"delivery={quote(delivery_id, safe='')}").write(
            incoming.rows.where(is_null_id)
        )

    if not apply_once(tables, LATEST_TABLE, delivery_id, apply_delivery):
        log.info("%s was merged before", delivery_id)


def _get_latest_records(sightings: DataFrame) -> DataFrame:
    """Return the latest record per id, with its earliest `first_ingested_at` and total `times_seen`.

    Uses an aggregate rather than a window so each task reduces a skewed placeholder id to one row before the shuffle.
    """
    merged_df = sightings.groupBy("id").agg(
        F.max(F.struct(*ARRIVAL_ORDER, *CONTENT_COLUMNS)).alias("winner"),
        F.min("first_ingested_at").alias("first_ingested_at"),
        F.sum("times_seen").alias("times_seen"),
    )
    return merged_df.select("*", "winner.*").select(*sightings.columns)


@dataclass(frozen=True)
class MergeReport:
    """Counts of the rows inserted, updated and deleted by a merge."""

    inserted: int
    updated: int
    deleted: int


@temporary_pins()
def merge_snapshot(extract: DataFrame, tables: Folder, run_date: date) -> MergeReport:
    """Sync the main table to a full extract with unique ids, in a single write.

    Derived columns are computed with the run date for new and changed rows, and preserved for unchanged
    rows. The write is skipped if nothing has changed.
    """
    source_df = extract.select(*RECORD_COLUMNS)
    main = tables / MAIN_TABLE
    if main.finished_at() is None:
        return MergeReport(
            main.replace(with_derived_columns(source_df, run_date)), 0, 0
        )

    update_exprs = {name: F.col(name) for name in CONTENT_COLUMNS} | derived_columns(
        run_date
    )
    previous = F.col("_earlier")
    is_unchanged = previous.isNotNull() & all_of(
        previous[name].eqNullSafe(F.col(name)) for name in CONTENT_COLUMNS
    )
    target_df = main.read()
    observation = Observation()
    merged = pin(
        source_df.join(
            target_df.select("id", F.struct(*update_exprs).alias("_earlier")),
            "id",
            "left",
        )
        .observe(
            observation,
            F.count(previous).alias("matched"),
            F.count_if(is_unchanged).alias("unchanged"),
        )
        .withColumns(
            {
                name: F.when(is_unchanged, previous[name]).otherwise(expr)
                for name, expr in update_exprs.items()
            }
        )
        .drop("_earlier")
    )
    verify_equal("rows after the merge", source_df.count(), merged.count)

    matched_count = observation.get["matched"]
    unchanged_count = observation.get["unchanged"]
    report = MergeReport(
        merged.count - matched_count,
        matched_count - unchanged_count,
        target_df.count() - matched_count,
    )
    if report != MergeReport(0, 0, 0):
        main.replace(merged.rows)
    log.info("merged: %s", report)
    return report


def running_summary(tables: Folder, group_cols: Sequence[str]) -> KeyedTable:
    """Return the table holding each group's cumulative `record_count` and the `moments` of its finite values."""
    return KeyedTable(
        tables / RUNNING_SUMMARY_TABLE, Division.by_hash(group_cols), group_cols
    )


def refresh_summary(
    df: DataFrame, group_cols: Sequence[str], tables: Folder, delivery_id: str
) -> None:
    """Merge a delivery into the `running_summary` exactly once, without rereading earlier deliveries."""

    def merge_summaries(partial_df: DataFrame) -> DataFrame:
        return pool_moments(
            partial_df, group_cols, F.sum("record_count").alias("record_count")
        )

    summary_df = df.groupBy(*group_cols).agg(
        F.count("*").alias("record_count"), *moments(finite_or_null("value"))
    )
    target = running_summary(tables, group_cols)
    if not apply_once(
        tables,
        RUNNING_SUMMARY_TABLE,
        delivery_id,
        lambda: target.merge(summary_df, merge_summaries, delivery_id),
    ):
        log.info("%s was summarized before", delivery_id)


def load_by_date(df: DataFrame, tables: Folder, run_date: date) -> None:
    """Overwrite the table partitioned by `record_date`."""
    (tables / DATED_TABLE).replace(
        _prepare_date_partitions(df, run_date), "record_date"
    )


def backfill_dates(
    df: DataFrame, tables: Folder, start_date: date, end_date: date, run_date: date
) -> None:
    """Overwrite the partitions from `start_date` to `end_date` inclusive, emptying those with no source records.

    Partitions outside the range are neither read nor rewritten.
    """
    table = tables / DATED_TABLE
    record_date = F.col("timestamp").cast("date")
    in_range_df = df.where(record_date.between(start_date, end_date))
    backfill_df = _prepare_date_partitions(in_range_df, run_date)
    source_dates = {
        row[0] for row in in_range_df.select(record_date).distinct().collect()
    }
    table.replace_partitions(backfill_df, "record_date")
    for empty_date in {
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    } - source_dates:
        if (partition := table / f"record_date={empty_date}").exists():
            partition.write(backfill_df.drop("record_date").limit(0))


def _prepare_date_partitions(df: DataFrame, run_date: date) -> DataFrame:
    date_cols = {
        "processing_date": F.lit(run_date),
        "record_date": F.col("timestamp").cast("date"),
    }
    return (
        with_band(df.select(*RECORD_COLUMNS))
        .withColumns(date_cols)
        .hint("rebalance", "record_date")
    )
