"""SQL fragments shared by multiple queries."""

RECORD_COLUMNS_SQL = "id, timestamp, value, category"

VALUE_BAND_SQL = (
    "CASE WHEN value < 25 THEN 'low' WHEN value < 75 THEN 'medium' ELSE 'high' END"
)

# Cast through VARCHAR to round the decimal representation rather than its binary approximation.
ROUNDED_VALUE_SQL = """
CASE WHEN abs(value) < 0.001 THEN 0e0
     WHEN abs(value) < 1e16 THEN round(TRY_CAST(value::VARCHAR AS DECIMAL(38, 20)), 2)::VARCHAR::DOUBLE
     ELSE value END"""

IS_WEEKEND_SQL = "coalesce(isodow(timestamp) >= 6, false)"

SUMMARY_AGGREGATES_SQL = "count(*) AS record_count, avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value"

ID_SUM_SQL = "coalesce(sum(id), 0)::DECIMAL(38, 0)"

FINITE_VALUE_SQL = "CASE WHEN isfinite(value) THEN value END"

RECORD_NULL_COUNT_SQL = "(id IS NULL)::INT + (timestamp IS NULL)::INT + (value IS NULL)::INT + (category IS NULL)::INT"


def derived_columns_sql(run_date: str) -> str:
    """Return the SELECT expressions for the four derived columns."""
    return (
        f"{ROUNDED_VALUE_SQL} AS value_rounded, {VALUE_BAND_SQL} AS value_category, "
        f"{run_date} AS processing_date, {IS_WEEKEND_SQL} AS is_weekend"
    )


def score(column_count: object) -> str:
    """Return SQL computing `quality_score` and `alert` from `total_records`, `null_cells` and `duplicate_count`."""
    return f"""
    CASE WHEN total_records = 0 THEN 1e2 ELSE greatest(
        0, 1e2 - 1e2 * null_cells / (total_records * {column_count}) - 1e2 * duplicate_count / total_records
    ) END AS quality_score,
    10 * (null_cells + duplicate_count * {column_count}) > total_records * {column_count} AS alert"""


def table_score_sql(table: str) -> str:
    """Return a single-row query for a table's column count, quality metrics and quality score."""
    return f"""
    SELECT *, {score("column_count")} FROM (
        SELECT len(filled)::INT AS column_count, total_records,
               (total_records * len(filled) - list_sum(filled))::BIGINT AS null_cells,
               total_records - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicate_count
        FROM (SELECT (SELECT count(*) FROM {table}) AS total_records, list_value(*COLUMNS(*)) AS filled
              FROM (SELECT count(COLUMNS(*)) FROM {table})))"""


def record_scores_sql(group_by_sql: str) -> str:
    """Return a query for per-group quality metrics and scores over the four record columns of `raw_records`."""
    return f"""
    SELECT *, {score(4)} FROM (
        SELECT {group_by_sql}, count(*) AS total_records, sum({RECORD_NULL_COUNT_SQL})::BIGINT AS null_cells,
               count(*) - count(DISTINCT ({RECORD_COLUMNS_SQL})) AS duplicate_count
        FROM raw_records GROUP BY ALL)"""
