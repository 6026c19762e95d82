"""Queries for data profiling and value distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyweir.operators import profiles, summaries
from tallyweir.operators.covariance import correlations
from tallyweir.operators.spellings import find_spelling_variants
from tallyweir.queries.sql_parts import FINITE_VALUE_SQL
from tallyweir.queries.support import union_with_label, read_table

TEXT_TABLES = ("raw_records", "untyped_records", "documents")

_MEASURE_COLUMNS = ("value", *(f"m{i:02d}" for i in range(1, 25)))
_WIDE_COLUMNS = (
    "id",
    "timestamp",
    "value",
    "category",
    *_MEASURE_COLUMNS[1:],
    "origin",
    "tags",
)
_UNPIVOTED_MEASURES_SQL = f"""
SELECT id, unnest({list(_MEASURE_COLUMNS)}) AS column_name, unnest([{", ".join(_MEASURE_COLUMNS)}]) AS value FROM wide_records"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in every column and struct field of the wide table."""
    return profiles.null_profile(read_table(spark, data_dir, "wide_records"))


NULL_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) FILTER ({name} IS NULL) AS null_count,
           null_count / greatest(total_rows, 1) AS null_share, null_count > 0 AS warning
    FROM wide_records""" for name in (*_WIDE_COLUMNS, "origin.site", "origin.rack"))


def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the wide table for each combination of null columns."""
    return profiles.null_patterns(read_table(spark, data_dir, "wide_records"))


NULL_PATTERNS_SQL = f"""
SELECT coalesce(array_to_string(names, ','), '') AS pattern, len(names)::INT AS null_columns, count(*) AS row_count,
       count(*) / sum(count(*)) OVER () AS share, min(id) AS first_id
FROM (SELECT id, list_where({list(_WIDE_COLUMNS)}, [{", ".join(f"{name} IS NULL" for name in _WIDE_COLUMNS)}]) AS names
      FROM wide_records)
GROUP BY names
"""


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and count high outliers for each measure column in the wide table."""
    return profiles.numeric_profile(read_table(spark, data_dir, "wide_records"))


NUMERIC_PROFILE_SQL = f"""
WITH readings AS (SELECT *, {FINITE_VALUE_SQL} AS usable FROM ({_UNPIVOTED_MEASURES_SQL}))
SELECT column_name, count(id) - count(value) AS null_count, count(*) FILTER (isnan(value)) AS nan_count,
       count(*) FILTER (isinf(value)) AS infinite_count, count(usable) AS finite_count, min(usable) AS min_value,
       max(usable) AS max_value, avg(usable) AS avg_value, stddev_samp(usable) AS stddev_value,
       CASE WHEN min_value < max_value THEN count(*) FILTER (usable > threshold) ELSE 0 END AS outlier_count
FROM (SELECT *, avg(usable) OVER measure + 3 * stddev_samp(usable) OVER measure AS threshold
      FROM readings WINDOW measure AS (PARTITION BY column_name))
RIGHT JOIN (SELECT unnest({list(_MEASURE_COLUMNS)}) AS column_name) USING (column_name)
GROUP BY column_name
"""


def text_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the string columns of three tables, including empty, blank, padded and non-ASCII counts."""
    profiles_by_table = {
        name: profiles.text_profile(read_table(spark, data_dir, name))
        for name in TEXT_TABLES
    }
    return union_with_label("table_name", profiles_by_table)


TEXT_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    rf"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) - count(cell) AS null_count,
           count(*) FILTER (cell = '') AS empty_count, count(*) FILTER (cell <> '' AND core = '') AS blank_count,
           count(*) FILTER (core <> '' AND core <> cell) AS padded_count,
           count(*) FILTER (regexp_matches(cell, '[^\x00-\x7f]')) AS non_ascii_count,
           count(DISTINCT cell) AS distinct_count, max(length(cell))::INT AS max_length, avg(length(cell)) AS avg_length
    FROM (SELECT "{name}" AS cell, trim(cell, E' \t\n\r') AS core FROM {table})"""
    for table, column_names in zip(
        TEXT_TABLES,
        [
            ("category", "note"),
            ("id", "timestamp", "value", "category"),
            ("text", "lang", "source"),
        ],
    )
    for name in column_names
)


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, share and frequency rank of each raw category."""
    counts_df = summaries.ranked_value_counts(
        read_table(spark, data_dir, "raw_records")
    )
    return counts_df.select("category", "record_count", "share", "count_rank")


CATEGORY_DISTRIBUTION_SQL = """
SELECT category, count(*) AS record_count, count(*) / sum(count(*)) OVER () AS share,
       rank() OVER (ORDER BY count(*) DESC) AS count_rank
FROM raw_records GROUP BY category
"""


def category_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw categories that differ only in padding, case or Unicode normalization to their most frequent spelling."""
    return find_spelling_variants(read_table(spark, data_dir, "raw_records"))


# DuckDB lowercases each character independently, so replace the dotted capital I and the final sigma first.
CATEGORY_SPELLING_VARIANTS_SQL = r"""
WITH spellings AS (
    SELECT category, count(*) AS record_count, nfc_normalize(trim(category, E' \t\n\r')) AS composed,
           lower(regexp_replace(replace(composed, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS normal_form
    FROM raw_records WHERE category IS NOT NULL GROUP BY category
)
SELECT category, normal_form, record_count,
       first(category) OVER (PARTITION BY normal_form ORDER BY record_count DESC, category) AS usual_spelling
FROM spellings QUALIFY count(*) OVER (PARTITION BY normal_form) > 1
"""


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 20-bucket value histogram per feed, with extra buckets for out-of-range, NaN and null values."""
    return summaries.histogram(read_table(spark, data_dir, "raw_records"), ["feed_id"])


VALUE_HISTOGRAM_SQL = """
SELECT feed_id,
       CASE WHEN value IS NULL THEN 22 WHEN isnan(value) THEN 21 WHEN value > 100 THEN 20 WHEN value = 100 THEN 19
            WHEN value < 0 THEN -1 ELSE floor(value / 5) END::INT AS bucket,
       count(*) AS record_count, count(*) / sum(count(*)) OVER (PARTITION BY feed_id) AS share
FROM raw_records GROUP BY feed_id, bucket
"""


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate processed records into a cube over category, value band and weekend flag."""
    processed_df = read_table(spark, data_dir, "processed_records")
    return summaries.summary_cube(
        processed_df, ["category", "value_category", "is_weekend"]
    )


SUMMARY_ROLLUP_SQL = """
SELECT concat_ws(',', CASE WHEN grouping(category) = 0 THEN 'category' END,
                      CASE WHEN grouping(value_category) = 0 THEN 'value_category' END,
                      CASE WHEN grouping(is_weekend) = 0 THEN 'is_weekend' END) AS grouped_by,
       category, value_category, is_weekend, count(*) AS record_count, count(DISTINCT id) AS distinct_ids,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM processed_records GROUP BY CUBE (category, value_category, is_weekend)
"""


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the measure columns of the wide table."""
    return correlations(read_table(spark, data_dir, "wide_records"))


MEASURE_CORRELATIONS_SQL = f"""
WITH readings AS (SELECT * FROM ({_UNPIVOTED_MEASURES_SQL}) WHERE isfinite(value)),
names AS (SELECT unnest({list(_MEASURE_COLUMNS)}) AS name),
found AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS pair_count,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS r
    FROM readings a JOIN readings b USING (id) WHERE a.column_name < b.column_name GROUP BY ALL
)
SELECT column_a, column_b, coalesce(pair_count, 0) AS pair_count, r AS correlation
FROM (SELECT a.name AS column_a, b.name AS column_b FROM names a JOIN names b ON a.name < b.name)
LEFT JOIN found USING (column_a, column_b)
"""
