"""End-to-end tests for the CLI commands, from argument parsing to exit code."""

from __future__ import annotations

import pytest

from tallyweir.cli import main
from tallyweir.plans.environment import MAIN_TABLE
from tallyweir.plans.incremental import latest_table
from tallyweir.plans.monitor import REPORTS_TABLE
from tallyweir.plans.rule_gate import RULE_RESULTS_TABLE


@pytest.fixture
def place(environment, tmp_path):
    """Return the CLI arguments that select the test environment."""
    return [
        "--root",
        f"{tmp_path}/environments",
        "--schema-prefix",
        environment.schema.name.removesuffix("dev"),
    ]


def test_restore_rolls_back_after_two_daily_publishes(
    spark, place, environment, capsys
):
    for num_rows, day in (("10", "2025-03-01"), ("20", "2025-03-02")):
        assert (
            main(
                [
                    "process",
                    *place,
                    "--rows",
                    num_rows,
                    "--run-date",
                    day,
                    "--stop-after",
                    "transform",
                ],
                spark,
            )
            == 0
        )
        assert main(["publish", *place], spark) == 0
    assert main(["restore", *place, "0"], spark) == 0
    assert main(["history", *place], spark) == 0
    assert (
        "restore" in capsys.readouterr().out
        and environment.live.read(MAIN_TABLE).count() == 10
    )


def test_monitor_persists_report(spark, place, environment):
    assert main(["process", *place, "--rows", "10", "--format", "orc"], spark) == 0
    assert main(["monitor", *place], spark) == 0
    report_df = (environment.reports / REPORTS_TABLE).read()
    assert report_df.select("used_fallback", "total_records").collect() == [(False, 10)]


def test_failed_run_does_not_block_next_run_and_stopped_run_resumes(
    spark, place, environment, odd_dir
):
    assert (
        main(["process", *place, "--source", f"{odd_dir}/raw_records.parquet"], spark)
        == 1
    )
    assert (
        main(["process", *place, "--rows", "7", "--stop-after", "extract"], spark) == 0
    )
    assert main(["process", *place, "--run-no", "2"], spark) == 0
    assert environment.find_table(MAIN_TABLE).read().count() == 7


def test_invalid_data_fails_only_the_integration_suite(spark, odd_dir):
    source_args = ["--source", f"{odd_dir}/raw_records.parquet"]
    assert [
        main([suite, *source_args], spark)
        for suite in ("validate", "integration", "smoke")
    ] == [0, 1, 0]


def test_query_writes_full_result_to_output_path(spark, odd_dir, tmp_path):
    assert (
        main(
            ["query", "null_profile", str(odd_dir), "--output", f"{tmp_path}/profile"],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/profile").count() == 32


def test_stream_populates_latest_table(spark, place, environment, odd_dir, tmp_path):
    raw_df = spark.read.parquet(f"{odd_dir}/raw_records.parquet")
    raw_df.write.parquet(f"{tmp_path}/landing")
    assert main(["stream", *place, "latest", f"{tmp_path}/landing"], spark) == 0
    latest_df = latest_table(environment.streamed).read()
    assert latest_df.count() == raw_df.select("id").dropna().distinct().count()


def test_rules_command_fails_only_on_blocking_rules_and_persists_results(
    spark, place, environment, odd_dir, tmp_path
):
    source = f"{odd_dir}/raw_records.parquet"
    rules = spark.read.parquet(f"{odd_dir}/quality_rules.parquet")
    not_null_rules = rules.where("rule_type = 'not_null'")
    not_null_rules.where("severity = 'warn'").write.parquet(f"{tmp_path}/mild")
    not_null_rules.write.parquet(f"{tmp_path}/strict")
    assert [
        main(["rules", *place, source, f"{tmp_path}/{name}"], spark)
        for name in ("mild", "strict")
    ] == [0, 1]
    assert (
        environment.reports / RULE_RESULTS_TABLE
    ).read().count() == not_null_rules.count()
