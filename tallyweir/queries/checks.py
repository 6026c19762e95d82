"""Queries for the release check jobs and standalone table-level checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.operators import gates
from tallyweir.operators.rule_checks import check_rules
from tallyweir.operators.schemas import validate_schemas
from tallyweir.plans import stages
from tallyweir.plans.monitor import check_published_pair
from tallyweir.plans.release_checks import check_integration, run_smoke, run_validation
from tallyweir.queries.sql_parts import ID_SUM_SQL
from tallyweir.queries.support import (
    RUN_DATE,
    union_with_label,
    read_table,
    scratch_environments,
    table_path,
)
from tallyweir.records import RECORD_COLUMNS
from tallyweir.sources.scratch import pin

INTEGRATION_INPUTS = ("source_records", "raw_records")
VALIDATED_TABLES = (
    "source_records",
    "revised_records",
    "raw_records",
    "untyped_records",
    "processed_records",
    "wide_records",
    "events",
)


def validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dev validation checks on a probe table with the same row count as the source."""
    return run_validation(read_table(spark, data_dir, "source_records")).to_frame(
        spark, "bigint"
    )


VALIDATION_JOB_SQL = """
SELECT unnest(['basic_count', 'table_round_trip']) AS check_name, count(*) AS expected, count(*) AS actual,
       true AS passed
FROM source_records
"""


def integration_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the integration checks on a clean and a raw input, returning check results and suite status for each."""

    def run_checks(table_name: str) -> DataFrame:
        suite = check_integration(read_table(spark, data_dir, table_name), RUN_DATE)
        return (
            suite.to_frame(spark)
            .drop("expected")
            .withColumn("suite_passed", F.lit(not suite.failed_checks))
        )

    return union_with_label(
        "input_table", {name: run_checks(name) for name in INTEGRATION_INPUTS}
    )


INTEGRATION_CHECK_JOB_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS input_table, *, bool_and(passed) OVER () AS suite_passed FROM (
        SELECT unnest(['ingestion', 'transformation', 'nulls', 'min_value', 'max_value']) AS check_name,
               unnest([count(*), count(*), count(*) - count(value), min(value), max(value)]) AS actual,
               unnest([true, true, count(*) = count(value), coalesce(min(value) BETWEEN 0 AND 100, false),
                       coalesce(max(value) BETWEEN 0 AND 100, false)]) AS passed
        FROM {name})""" for name in INTEGRATION_INPUTS)


def smoke_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the prod smoke checks on a probe table with the same row count as the source."""
    return run_smoke(read_table(spark, data_dir, "source_records")).to_frame(
        spark, "decimal(38,0)"
    )


SMOKE_CHECK_JOB_SQL = f"""
SELECT *, expected AS actual, true AS passed FROM (
    SELECT unnest(['row_count', 'id_sum', 'default_schema', 'table_listed', 'table_dropped']) AS check_name,
           unnest([count(*), {ID_SUM_SQL}, 1, 1, 0]) AS expected
    FROM source_records)
"""


def schema_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each table in `VALIDATED_TABLES` against the expected record schema."""
    return validate_schemas(
        spark,
        {name: read_table(spark, data_dir, name).schema for name in VALIDATED_TABLES},
    )


SCHEMA_VALIDATION_SQL = f"""
WITH present AS (
    SELECT table_name, column_name, ordinal_position::INT AS ordinal,
           CASE WHEN data_type LIKE '%[]' THEN 'list' WHEN data_type LIKE 'STRUCT%' THEN 'struct'
                WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp' WHEN data_type IN ('FLOAT', 'DOUBLE') THEN 'float'
                WHEN data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT') THEN 'integer'
                WHEN data_type = 'VARCHAR' THEN 'text' WHEN data_type IN ('DATE', 'BOOLEAN') THEN lower(data_type)
                ELSE 'other' END AS actual_kind
    FROM information_schema.columns WHERE table_name IN {VALIDATED_TABLES}
), expected AS (
    SELECT table_name, unnest(['id', 'timestamp', 'value', 'category']) AS column_name,
           unnest(['integer', 'timestamp', 'float', 'text']) AS expected_kind
    FROM (SELECT DISTINCT table_name FROM present)
)
SELECT table_name, column_name, ordinal, expected_kind, actual_kind,
       CASE WHEN actual_kind IS NULL THEN 'missing' WHEN expected_kind IS NULL THEN 'unexpected'
            WHEN actual_kind = expected_kind THEN 'ok' ELSE 'wrong_type' END AS status
FROM present FULL JOIN expected USING (table_name, column_name)
"""


def feed_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every feed's values against the bounds in the registry."""
    return gates.feed_range_check(
        read_table(spark, data_dir, "raw_records"), read_table(spark, data_dir, "feeds")
    )


FEED_RANGE_CHECK_SQL = """
SELECT feed_id, registered, low AS lower_bound, high AS upper_bound, count(value) AS value_count,
       count(*) FILTER (value < low) AS below_count, count(*) FILTER (value > high) AS above_count,
       min(value) AS min_value, max(value) AS max_value,
       coalesce(min(value) BETWEEN low AND high AND max(value) BETWEEN low AND high, false) AS passed
FROM (SELECT feed_id, value, feed_name IS NOT NULL AS registered,
             coalesce(lower_bound, 0) AS low, coalesce(upper_bound, 100) AS high
      FROM raw_records FULL JOIN feeds USING (feed_id))
GROUP BY feed_id, registered, low, high
"""


def rule_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every rule in the rule table against the raw records."""
    return check_rules(
        read_table(spark, data_dir, "raw_records"),
        read_table(spark, data_dir, "quality_rules"),
    )


_COLUMN_RULE_CASES = "".join(
    f"""
    WHEN ('not_null', '{name}') THEN count(batch_id) - count({name})
    WHEN ('unique', '{name}') THEN count({name}) - count(DISTINCT {name})"""
    for name in RECORD_COLUMNS
)

RULE_TABLE_CHECKS_SQL = f"""
WITH counted AS (
    SELECT rule_id, severity, count(batch_id) AS covered, CASE (rule_type, column_name) {_COLUMN_RULE_CASES}
        WHEN ('range', 'value') THEN count(value) FILTER (value < lower_bound OR value > upper_bound)
        WHEN ('allowed', 'category') THEN count(category) FILTER (list_contains(allowed_values, category) IS NOT true)
        END AS violations
    FROM quality_rules rule LEFT JOIN raw_records row ON rule.feed_id IS NULL OR rule.feed_id = row.feed_id
    GROUP BY rule_id, severity, rule_type, column_name
)
SELECT rule_id, CASE WHEN violations IS NOT NULL THEN covered END AS checked_rows, violations,
       CASE WHEN violations IS NULL THEN 'invalid' WHEN violations = 0 THEN 'passed'
            WHEN severity = 'warn' THEN 'warned' ELSE 'failed' END AS status
FROM counted
"""


def range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all processed values are between 0 and 100, and count those out of range."""
    return gates.range_check(read_table(spark, data_dir, "processed_records"))


RANGE_CHECK_SQL = """
SELECT count(value) AS value_count, count(*) FILTER (value < 0) AS below_count,
       count(*) FILTER (value > 100) AS above_count, min(value) AS min_value, max(value) AS max_value,
       coalesce(min(value) >= 0 AND max(value) <= 100, false) AS passed
FROM processed_records
"""


def any_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed records that fail the integration null check on `value` or `value_category`."""
    return gates.rows_with_nulls(
        read_table(spark, data_dir, "processed_records"), ["value", "value_category"]
    )


ANY_NULL_ROWS_SQL = (
    "SELECT * FROM processed_records WHERE value IS NULL OR value_category IS NULL"
)


def group_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the loaded summary table's counts with the main table's row count, including null groups."""
    with scratch_environments(spark) as make_environment:
        environment = make_environment(
            processed_path=table_path(data_dir, "processed_records")
        )
        stages.load(environment.processed, environment, RUN_DATE)
        return pin(check_published_pair(environment)).rows


GROUP_TOTAL_CHECK_SQL = """
SELECT count(DISTINCT (category, value_category)) AS group_count, count(*) AS summarized_rows,
       count(*) AS total_records, true AS passed
FROM processed_records
"""
