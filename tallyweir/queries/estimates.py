"""Approximate aggregation and sampling queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyweir.operators import sketches
from tallyweir.operators.derive import with_band
from tallyweir.operators.sampling import stratified_sample
from tallyweir.plans.ingest import with_ingest_date
from tallyweir.queries.support import read_table, create_scratch_table_folder
from tallyweir.records import LINE_KEY_COLUMNS

KEY_AND_TEXT_COLUMNS = ("id", "feed_id", "batch_id", "category", "note")


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column in the raw records."""
    return sketches.distinct_profile(read_table(spark, data_dir, "raw_records"))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each feed's values."""
    return sketches.approximate_quantiles(
        read_table(spark, data_dir, "raw_records"), ["feed_id"]
    )


def approx_rolling_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an ID sketch per feed and date, then estimate daily, weekly and all-time distinct counts from them."""
    raw_df = with_ingest_date(read_table(spark, data_dir, "raw_records"))
    sketch_folder = create_scratch_table_folder(spark)
    sketch_folder.replace(
        sketches.build_daily_id_sketches(raw_df, ["feed_id"], "ingest_date")
    )
    return sketches.estimate_rolling_distinct_ids(
        sketch_folder.read(), ["feed_id"], "ingest_date"
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholders and hot keys: key or text column values that occur in at least 1 in 500 rows."""
    return sketches.find_frequent_values(
        read_table(spark, data_dir, "raw_records"), KEY_AND_TEXT_COLUMNS
    )


APPROX_FREQUENT_VALUES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {name}::VARCHAR AS value_text, count(*) AS approx_count
    FROM raw_records WHERE {name} IS NOT NULL
    GROUP BY ALL HAVING 500 * count(*) >= (SELECT count(*) FROM raw_records)"""
    for name in KEY_AND_TEXT_COLUMNS
)


def stratified_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of batch lines, stratified by feed and value band."""
    strata = ["feed_id", "value_category"]
    banded_df = with_band(read_table(spark, data_dir, "raw_records")).select(
        *LINE_KEY_COLUMNS, *strata, "id", "value"
    )
    return stratified_sample(banded_df, strata).select(
        *LINE_KEY_COLUMNS, *strata, "stratum_lines", "id", "value"
    )
