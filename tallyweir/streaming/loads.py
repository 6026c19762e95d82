"""Streaming jobs that load records into tables.

These jobs set no watermark, because rows can arrive days late and must still be processed. To avoid unbounded
streaming state, they keep state in the stored tables, and each micro-batch reads only the affected partitions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyweir.functions.columns import any_of
from tallyweir.operators.derive import with_derived_columns
from tallyweir.operators.lookup import lookup_join
from tallyweir.plans.incremental import (
    ID_RANGE_PARTITION_SPEC,
    latest_table,
    merge_latest,
)
from tallyweir.records import LINE_KEY_COLUMNS, RECORD_COLUMNS
from tallyweir.sources.divided import DividedTable, Division
from tallyweir.sources.folders import Folder
from tallyweir.sources.scratch import MaterializedFrame, pin
from tallyweir.streaming.sinks import apply_deliveries

UNIQUE_TABLE = "unique_records"

EVENT_DAYS = Division("event_day", "unix_date(date(timestamp))")


def transform_and_load(
    stream: DataFrame,
    main_path: str,
    reject_path: str,
    checkpoint: str,
    run_date: date | None = None,
) -> list[DataStreamWriter]:
    """Append valid rows with derived columns to the main Parquet table, and rows with a null value to the reject table.

    Spark's file sink logs the files of each committed micro-batch, so readers see every row exactly once.
    """
    has_value = F.col("value").isNotNull()
    outputs = {
        "main": (
            with_derived_columns(
                stream.where(has_value).select(*LINE_KEY_COLUMNS, *RECORD_COLUMNS),
                run_date,
            ),
            main_path,
        ),
        "rejects": (stream.where(~has_value), reject_path),
    }
    return [
        df.writeStream.format("parquet").options(
            path=path, checkpointLocation=f"{checkpoint}/{name}"
        )
        for name, (df, path) in outputs.items()
    ]


def keep_latest(
    stream: DataFrame,
    tables: Folder,
    checkpoint: str,
    division: Division = ID_RANGE_PARTITION_SPEC,
) -> DataStreamWriter:
    """Upsert the stream into `latest_table`. A late-arriving older row never overwrites a newer one."""
    target_table = latest_table(tables, division)
    return apply_deliveries(
        stream,
        lambda batch_df, delivery_id: merge_latest(batch_df, target_table, delivery_id),
        checkpoint,
    )


def unique_table(tables: Folder, division: Division = EVENT_DAYS) -> DividedTable:
    """Return the table of deduplicated records. For high-volume streams, prefer hourly to daily partitions."""
    return DividedTable(tables / UNIQUE_TABLE, division)


def deduplicate(
    stream: DataFrame, tables: Folder, checkpoint: str, division: Division = EVENT_DAYS
) -> DataStreamWriter:
    """Append each distinct record to `unique_table` once, no matter how late its duplicates arrive."""
    seen_table = unique_table(tables, division)

    def append_unseen(batch_df: DataFrame, _: str) -> None:
        mark_records_seen(get_unseen_records(batch_df, seen_table), seen_table)

    return apply_deliveries(stream.select(*RECORD_COLUMNS), append_unseen, checkpoint)


def get_unseen_records(df: DataFrame, seen_table: DividedTable) -> MaterializedFrame:
    """Return the distinct records that are not yet in `seen_table`.

    Duplicates have the same partition and id, so the scan is pruned to the input's partitions and id ranges.
    Negative placeholder ids and regular ids each get their own range filter.
    """
    id_col = F.col("id")
    ids_by_sign = (F.when(id_col < 0, id_col), F.when(id_col >= 0, id_col))
    deduplicated = pin(
        df.distinct(),
        touched=seen_table.division.touched(),
        id_ranges=F.array(*(F.array(F.min(ids), F.max(ids)) for ids in ids_by_sign)),
        keyless=F.count_if(id_col.isNull()),
    )
    if not (partitions := seen_table.existing(deduplicated.metrics["touched"])):
        return deduplicated
    id_filters = [
        id_col.between(min_id, max_id)
        for min_id, max_id in deduplicated.metrics["id_ranges"]
        if min_id is not None
    ]
    if deduplicated.metrics["keyless"]:
        id_filters.append(id_col.isNull())
    existing_df = seen_table.read_partitions(partitions, df.schema).where(
        any_of(id_filters)
    )
    duplicates_df = lookup_join(
        existing_df, deduplicated.rows, df.columns, "semi", deduplicated.size_bytes
    )
    return pin(
        lookup_join(
            deduplicated.rows,
            duplicates_df,
            df.columns,
            "anti",
            deduplicated.size_bytes,
        )
    )


def mark_records_seen(unseen: MaterializedFrame, seen_table: DividedTable) -> None:
    """Append the result of `get_unseen_records` to `seen_table`."""
    if unseen.count:
        seen_table.append(unseen.rows)
    else:
        seen_table.create_empty(unseen.rows.schema)
