"""Table and release reports built from the write log and the check run log."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.columns import null_as_false
from tallyweir.functions.times import seconds_between
from tallyweir.operators.ordered import OrderedGroups, running_totals

RUN_KEY = ("run_id", "release_id", "suite")
WRITE_ORDER = ("written_at", "write_id")


def write_history(writes_df: DataFrame, change_factor: int = 2) -> DataFrame:
    """Version each table's successful writes from 0, flagging row counts that rise or fall beyond `change_factor`."""
    successful_df = writes_df.where("succeeded").select(
        "write_id", "target_table", "written_at", "rows_written"
    )
    groups = OrderedGroups.of(
        successful_df, ["target_table"], WRITE_ORDER, distinct=True
    )
    count, prev_count = (
        F.col(name).cast("decimal(19,0)")
        for name in ("rows_written", "previous.rows_written")
    )
    return groups.with_neighbours(["rows_written"]).rows.select(
        "write_id",
        "target_table",
        (F.col("place") - 1).alias("version"),
        "written_at",
        "rows_written",
        F.col("previous.rows_written").alias("previous_rows"),
        null_as_false(
            (count * change_factor < prev_count) | (count > prev_count * change_factor)
        ).alias("suspicious"),
        F.col("next").isNull().alias("is_current"),
    )


def write_outages(writes_df: DataFrame) -> DataFrame:
    """Return each table's streaks of consecutive failed writes, with the recovery time if there is one."""
    succeeded = F.col("succeeded")
    written_at = F.col("written_at")
    attempts_df = writes_df.select("target_table", *WRITE_ORDER, succeeded).distinct()
    success_flag = succeeded.cast("long")
    cumulative_df = running_totals(
        attempts_df,
        ["target_table"],
        [*WRITE_ORDER, "succeeded"],
        {"_successes": success_flag},
    )
    # Consecutive failures and the success that ends them share the same count of prior successes.
    return (
        cumulative_df.groupBy(
            "target_table", (F.col("_successes") - success_flag).alias("_outage")
        )
        .agg(
            F.min(written_at).alias("started_at"),
            F.count_if(~succeeded).alias("failed_writes"),
            F.max(F.when(succeeded, written_at)).alias("recovered_at"),
        )
        .where(F.col("failed_writes") > 0)
        .withColumn("outage_seconds", seconds_between("started_at", "recovered_at"))
        .drop("_outage")
    )


def latest_check_outcomes(attempts_df: DataFrame) -> DataFrame:
    """Return one row per run and check. `passed` is true only if all attempts at the latest timestamp passed."""
    last_failed_at = F.max(F.when(~null_as_false(F.col("passed")), F.col("checked_at")))
    return attempts_df.groupBy(*RUN_KEY, "check_name").agg(
        (~last_failed_at.eqNullSafe(F.max("checked_at"))).alias("passed"),
        last_failed_at.isNotNull().alias("ever_failed"),
        F.min("checked_at").alias("started_at"),
        F.max("checked_at").alias("finished_at"),
    )


def flaky_checks(attempts_df: DataFrame) -> DataFrame:
    """Count failed runs and flaky runs (passed only on retry) for each suite and check."""
    is_flaky = F.col("passed") & F.col("ever_failed")
    return (
        latest_check_outcomes(attempts_df)
        .groupBy("suite", "check_name")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(~F.col("passed")).alias("failed_runs"),
            F.count_if(is_flaky).alias("flaky_runs"),
            F.avg(is_flaky.cast("double")).alias("flaky_share"),
        )
    )


def suite_verdicts(
    attempts_df: DataFrame, warning_suites: Collection[str] = ("smoke",)
) -> DataFrame:
    """Return one verdict per run. Any failed check fails the run, except in `warning_suites`, which only warn."""
    failed_names = F.collect_list(F.when(~F.col("passed"), F.col("check_name")))
    verdict = (
        F.when(F.every("passed"), "passed")
        .when(F.col("suite").isin(*warning_suites), "warned")
        .otherwise("failed")
    )
    return (
        latest_check_outcomes(attempts_df)
        .groupBy(*RUN_KEY)
        .agg(
            F.count("*").alias("total_checks"),
            F.count_if("passed").alias("passed_checks"),
            F.array_join(F.sort_array(failed_names), ",").alias("failed_checks"),
            verdict.alias("verdict"),
            F.max("finished_at").alias("finished_at"),
        )
    )


def promotion_audit(
    attempts_df: DataFrame,
    test_suite: str = "integration",
    production_suite: str = "smoke",
) -> DataFrame:
    """Report whether each release passed a test run before its first check ran in production."""
    runs_df = (
        latest_check_outcomes(attempts_df)
        .groupBy(*RUN_KEY)
        .agg(
            F.every("passed").alias("passed"),
            F.min("started_at").alias("started_at"),
            F.max("finished_at").alias("finished_at"),
        )
    )
    is_test = F.col("suite") == test_suite
    releases_df = runs_df.groupBy("release_id").agg(
        F.count_if(is_test).alias("integration_runs"),
        F.min(F.when(is_test & F.col("passed"), F.col("finished_at"))).alias(
            "tested_at"
        ),
        F.min(F.when(F.col("suite") == production_suite, F.col("started_at"))).alias(
            "in_prod_at"
        ),
    )
    status = (
        F.when(F.col("in_prod_at").isNull(), "not_promoted")
        .when(F.col("tested_at") < F.col("in_prod_at"), "in_order")
        .otherwise("untested")
    )
    return releases_df.withColumn("status", status)
