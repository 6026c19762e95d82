"""Queries over the table write and check outcome logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.operators import job_logs, lineage
from tallyweir.queries.support import read_table


def table_write_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged table's version history, flagging overwrites with anomalous row count changes."""
    history_df = job_logs.write_history(read_table(spark, data_dir, "table_writes"))
    return history_df.withColumn("version", F.col("version").cast("int"))


TABLE_WRITE_HISTORY_SQL = """
SELECT write_id, target_table, (row_number() OVER writes - 1)::INT AS version, written_at, rows_written,
       lag(rows_written) OVER writes AS previous_rows,
       coalesce(2 * rows_written::HUGEINT < previous_rows OR rows_written > 2 * previous_rows::HUGEINT, false)
           AS suspicious,
       lead(write_id) OVER writes IS NULL AS is_current
FROM (SELECT DISTINCT * FROM table_writes WHERE succeeded)
WINDOW writes AS (PARTITION BY target_table ORDER BY written_at, write_id)
"""


def write_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged table's write outages with their failure counts and durations."""
    return job_logs.write_outages(read_table(spark, data_dir, "table_writes"))


WRITE_OUTAGES_SQL = """
WITH attempts AS (
    SELECT *, first_value(CASE WHEN succeeded THEN write_id END IGNORE NULLS) OVER later AS recovered_by,
           first_value(CASE WHEN succeeded THEN written_at END IGNORE NULLS) OVER later AS recovered_at
    FROM (SELECT DISTINCT * FROM table_writes)
    WINDOW later AS (PARTITION BY target_table ORDER BY written_at, write_id
                     ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT target_table, min(written_at) AS started_at, count(*) AS failed_writes, recovered_at,
       (epoch_us(recovered_at) - epoch_us(started_at)) / 1e6 AS outage_seconds
FROM attempts WHERE NOT succeeded GROUP BY target_table, recovered_by, recovered_at
"""


def check_suite_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall result of each logged check suite run."""
    return job_logs.suite_verdicts(read_table(spark, data_dir, "check_outcomes"))


CHECK_SUITE_VERDICTS_SQL = """
WITH checks AS (
    SELECT run_id, release_id, suite, check_name, checked_at, bool_and(passed IS true) AS ok
    FROM (SELECT * FROM check_outcomes
          QUALIFY rank() OVER (PARTITION BY run_id, release_id, suite, check_name ORDER BY checked_at DESC) = 1)
    GROUP BY ALL
)
SELECT run_id, release_id, suite, count(*) AS total_checks, count(*) FILTER (ok) AS passed_checks,
       coalesce(string_agg(check_name, ',' ORDER BY check_name) FILTER (NOT ok), '') AS failed_checks,
       CASE WHEN bool_and(ok) THEN 'passed' WHEN suite = 'smoke' THEN 'warned' ELSE 'failed' END AS verdict,
       max(checked_at) AS finished_at
FROM checks GROUP BY run_id, release_id, suite
"""


def flaky_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each check passes only after a retry."""
    return job_logs.flaky_checks(read_table(spark, data_dir, "check_outcomes"))


FLAKY_CHECKS_SQL = """
WITH runs AS (
    SELECT suite, check_name, bool_and(passed IS true) AS always_ok,
           first(passed IS true ORDER BY checked_at DESC, passed IS true) AS ok
    FROM check_outcomes GROUP BY run_id, release_id, suite, check_name
)
SELECT suite, check_name, count(*) AS runs, count(*) FILTER (NOT ok) AS failed_runs,
       count(*) FILTER (ok AND NOT always_ok) AS flaky_runs, flaky_runs / count(*) AS flaky_share
FROM runs GROUP BY suite, check_name
"""


def release_promotion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag releases promoted to production before their integration checks passed."""
    return job_logs.promotion_audit(read_table(spark, data_dir, "check_outcomes"))


RELEASE_PROMOTION_AUDIT_SQL = f"""
SELECT *, CASE WHEN in_prod_at IS NULL THEN 'not_promoted' WHEN tested_at < in_prod_at THEN 'in_order'
               ELSE 'untested' END AS status
FROM (SELECT release_id, count(*) FILTER (suite = 'integration') AS integration_runs,
             min(finished_at) FILTER (suite = 'integration' AND verdict = 'passed') AS tested_at
      FROM ({CHECK_SUITE_VERDICTS_SQL}) GROUP BY release_id)
JOIN (SELECT release_id, min(checked_at) FILTER (suite = 'smoke') AS in_prod_at FROM check_outcomes GROUP BY release_id)
USING (release_id)
"""


def lineage_failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables that may be stale because of an upstream write failure."""
    return lineage.failure_impact(read_table(spark, data_dir, "table_writes"))


LINEAGE_FAILURE_IMPACT_SQL = """
WITH RECURSIVE links AS (SELECT DISTINCT unnest(input_tables) AS input, target_table FROM table_writes),
reached(table_name, hops, nearest_broken) USING KEY (table_name) AS (
    SELECT target_table, 0, target_table FROM table_writes
    GROUP BY target_table HAVING NOT arg_max(succeeded, (written_at, write_id))
    UNION ALL
    SELECT target_table, min(hops) + 1, min(nearest_broken) FROM reached JOIN links ON input = table_name
    WHERE target_table NOT IN (SELECT table_name FROM recurring.reached) GROUP BY target_table
)
SELECT * FROM reached
"""


def lineage_rebuild_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged table's topological rebuild level, flagging tables blocked by a dependency cycle."""
    return lineage.rebuild_order(read_table(spark, data_dir, "table_writes"))


LINEAGE_REBUILD_ORDER_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT * FROM (SELECT unnest(input_tables) AS input, target_table FROM table_writes)
    WHERE input <> target_table
), tables AS (
    SELECT table_name, count(input) AS input_count
    FROM (SELECT target_table AS table_name FROM table_writes UNION SELECT input FROM links)
    LEFT JOIN links ON target_table = table_name GROUP BY table_name
), built(table_name, wave) USING KEY (table_name) AS (
    SELECT table_name, 0 FROM tables WHERE input_count = 0
    UNION ALL
    SELECT target_table, max(done.wave) + 1 FROM links LEFT JOIN recurring.built done ON done.table_name = input
    WHERE target_table IN (SELECT target_table FROM links JOIN built ON table_name = input)
    GROUP BY target_table HAVING count(done.wave) = count(*)
)
SELECT *, wave IS NULL AS blocked FROM tables LEFT JOIN built USING (table_name)
"""
