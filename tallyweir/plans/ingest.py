"""Ingest feed deliveries into staging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.errors import VerificationError, verify_equal
from tallyweir.functions.numbers import total
from tallyweir.operators.summaries import control_totals
from tallyweir.operators.text_records import parse_lines
from tallyweir.sources.folders import Folder
from tallyweir.sources.frames import create_report_df

TYPED_TABLE = "typed_records"
UNREADABLE_TABLE = "unreadable_lines"


def with_ingest_date(df: DataFrame) -> DataFrame:
    """Add an `ingest_date` column derived from `ingested_at`."""
    return df.withColumn("ingest_date", F.col("ingested_at").cast("date"))


def stage_feed_records(df: DataFrame, staging: Folder) -> DataFrame:
    """Overwrite staging with the input, partitioned by ingest date, and return the control totals per date.

    Raises `VerificationError` if the staged totals differ from the input totals. The input is roughly
    ordered by ingest time, so each task writes to few partitions and no shuffle is needed.
    """
    dated_df = with_ingest_date(df)
    expected_df = _compute_daily_totals(dated_df)
    expected_totals = expected_df.collect()
    staging.replace(dated_df, "ingest_date")
    actual_totals = _compute_daily_totals(staging.read(dated_df.schema)).collect()
    if mismatched_dates := {
        row.ingest_date for row in set(actual_totals) ^ set(expected_totals)
    }:
        raise VerificationError(
            f"control totals differ on {', '.join(map(str, sorted(mismatched_dates)))}"
        )
    return create_report_df(df.sparkSession, actual_totals, expected_df.schema)


def _compute_daily_totals(df: DataFrame) -> DataFrame:
    return control_totals(
        df,
        ["ingest_date"],
        F.count_distinct("batch_id").alias("batch_count"),
        F.count_if(F.col("category").isNull()).alias("null_categories"),
        total(F.length("note")).alias("note_chars"),
    )


def ingest_text(raw_df: DataFrame, tables: Folder) -> None:
    """Stage fully parsed rows as typed records, and quarantine malformed rows with their raw text."""
    parsed_df = parse_lines(raw_df)
    is_valid = F.col("bad_columns") == ""
    invalid_count = (tables / UNREADABLE_TABLE).replace(parsed_df.where(~is_valid))
    valid_count = (tables / TYPED_TABLE).replace(
        parsed_df.where(is_valid).select(*raw_df.columns)
    )
    verify_equal(
        "typed and quarantined lines", raw_df.count(), valid_count + invalid_count
    )
