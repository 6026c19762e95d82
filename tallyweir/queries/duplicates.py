"""Queries that detect duplicate rows, duplicate content and key conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyweir.operators import duplicates
from tallyweir.queries.sql_parts import RECORD_COLUMNS_SQL
from tallyweir.queries.support import read_table
from tallyweir.records import CONTENT_COLUMNS, RECORD_COLUMNS


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate raw records across all batches and feeds."""
    return duplicates.duplicate_summary(
        read_table(spark, data_dir, "raw_records"), RECORD_COLUMNS
    )


DUPLICATE_SUMMARY_SQL = f"""
SELECT count(*) AS total_records, count(DISTINCT ({RECORD_COLUMNS_SQL})) AS distinct_records,
       total_records - distinct_records AS duplicate_count
FROM raw_records
"""


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that contribute to the monitor's duplicate count."""
    return duplicates.duplicate_rows(read_table(spark, data_dir, "processed_records"))


DUPLICATE_ROWS_SQL = """
SELECT *, count(*) AS copies, count(*) - 1 AS surplus FROM processed_records GROUP BY ALL HAVING count(*) > 1
"""


def content_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wide records that were reloaded with identical content under a new ID."""
    return duplicates.content_duplicates(read_table(spark, data_dir, "wide_records"))


CONTENT_DUPLICATES_SQL = """
SELECT unnest(ids) AS id, list_min(ids) AS first_id, len(ids) AS group_size
FROM (SELECT * EXCLUDE (id), list(id) AS ids FROM wide_records GROUP BY ALL HAVING count(*) > 1)
"""


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs whose raw records have conflicting content."""
    return duplicates.key_conflicts(
        read_table(spark, data_dir, "raw_records"), CONTENT_COLUMNS
    )


KEY_CONFLICTS_SQL = """
SELECT id, count(*) AS row_count, count(DISTINCT (timestamp, value, category)) AS variant_count,
       count(DISTINCT feed_id) AS feed_count,
       concat_ws(',', CASE WHEN count(DISTINCT [timestamp]) > 1 THEN 'timestamp' END,
                      CASE WHEN count(DISTINCT [value]) > 1 THEN 'value' END,
                      CASE WHEN count(DISTINCT [category]) > 1 THEN 'category' END) AS differing_columns
FROM raw_records WHERE id IS NOT NULL GROUP BY id HAVING variant_count > 1
"""
