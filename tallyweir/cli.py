"""The command line: one command for each job that a scheduler or a release process starts."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyweir.errors import TallyweirError
from tallyweir.functions.score import ALERT_THRESHOLD
from tallyweir.plans.environment import SCHEMA_PREFIX, SUMMARY_TABLE, Environment
from tallyweir.plans.monitor import run_monitor
from tallyweir.plans.processing import STAGES, Run, run_processing
from tallyweir.plans.release_checks import run_integration, run_smoke, run_validation
from tallyweir.plans.rule_gate import enforce_rules
from tallyweir.plans.stages import load_live
from tallyweir.queries.listing import discover_queries
from tallyweir.records import RAW_RECORD_SCHEMA
from tallyweir.session import build_session
from tallyweir.sources.frames import generate_synthetic_records
from tallyweir.streaming import loads, reports
from tallyweir.streaming.landing import LandingFolder
from tallyweir.streaming.sinks import run_available_now

STREAM_JOBS = {
    "summary": reports.keep_summary,
    "hourly-quality": reports.score_hours,
    "activity": reports.track_activity,
    "deduplicate": loads.deduplicate,
    "latest": loads.keep_latest,
}

log = logging.getLogger(__name__)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return the exit status, which is 1 if the job refused to go on."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyweir").setLevel(logging.INFO)
    try:
        options.command(spark or build_session(), options)
    except TallyweirError as error:
        log.error("%s", error)
        return 1
    return 0


def _process(spark: SparkSession, options: argparse.Namespace) -> None:
    """Extract, transform and load; naming an earlier run's number resumes that run."""
    environment = _build_environment(spark, options)
    number = (
        environment.run_log.last_run_no() + 1
        if options.run_no is None
        else options.run_no
    )
    log.info("this is run %d in %s", number, environment.name)
    run = Run(number, options.run_date, options.source or "generated", options.format)
    run_processing(_load_source(spark, options), environment, run, options.stop_after)
    if options.stop_after == STAGES[-1]:
        environment.find_table(SUMMARY_TABLE).read().show()


def _monitor(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score the main table and keep the report; an alert does not fail the command."""
    report = run_monitor(
        _build_environment(spark, options), options.report_time, options.threshold
    )
    report.details.show(vertical=True, truncate=False)


def _validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the development checks, failing at the first that does not pass."""
    run_validation(_load_source(spark, options))


def _integration(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run all integration checks, failing afterwards if one did not pass."""
    run_integration(_load_source(spark, options), _utc_now().date())


def _smoke(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the production smoke checks, which only warn."""
    run_smoke(_load_source(spark, options))


def _rules(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check raw rows against a rule table and keep the results, failing afterwards if a rule did."""
    rows = spark.read.parquet(options.source)
    rules = spark.read.parquet(options.rules)
    enforce_rules(rows, rules, _build_environment(spark, options).reports)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a table current from the raw rows that land in a folder."""
    environment = _build_environment(spark, options)
    rows = LandingFolder(
        spark, options.landing, RAW_RECORD_SCHEMA, options.max_bytes_per_batch
    ).stream()
    writer = STREAM_JOBS[options.job](
        rows, environment.streamed, f"{environment.checkpoints}/{options.job}"
    )
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Switch the live schema's main and summary tables, together, to the rows of the processed folder."""
    environment = _build_environment(spark, options)
    load_live(environment.processed, environment, _utc_now().date())


def _history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the latest versions of the live schema."""
    _build_environment(spark, options).live.history().orderBy(
        "version", ascending=False
    ).show(truncate=False)


def _restore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Switch the live schema back to an earlier version."""
    _build_environment(spark, options).live.restore(options.version)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of Parquet tables."""
    result = discover_queries()[options.name].run(spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _build_environment(spark: SparkSession, options: argparse.Namespace) -> Environment:
    return Environment(spark, options.root, options.environment, options.schema_prefix)


def _load_source(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return (
        spark.read.parquet(options.source)
        if options.source
        else generate_synthetic_records(spark, options.rows, _utc_now())
    )


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def _build_environment_parser() -> argparse.ArgumentParser:
    place = argparse.ArgumentParser(add_help=False)
    place.add_argument(
        "--root", required=True, help="the folder that holds all environments"
    )
    place.add_argument(
        "--environment", help="dev unless spark.tallyweir.environment says otherwise"
    )
    place.add_argument("--schema-prefix", default=SCHEMA_PREFIX)
    return place


def _build_source_parser() -> argparse.ArgumentParser:
    source = argparse.ArgumentParser(add_help=False)
    source.add_argument(
        "--source", help="Parquet records to read; without it records are generated"
    )
    source.add_argument(
        "--rows", type=int, default=1000, help="how many records to generate"
    )
    return source


def _build_parser() -> argparse.ArgumentParser:
    place = _build_environment_parser()
    source = _build_source_parser()
    parser = argparse.ArgumentParser(
        prog="tallyweir",
        description="Verified table loads and data-quality monitoring.",
    )
    commands = parser.add_subparsers(required=True)

    def add(command, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__.lstrip("_"), parents=parents, help=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    process = add(_process, place, source)
    process.add_argument(
        "--run-date", type=date.fromisoformat, default=_utc_now().date()
    )
    process.add_argument(
        "--run-no",
        type=int,
        help="the run to start or resume; without it a new one starts",
    )
    process.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])
    process.add_argument(
        "--format", default="parquet", help="the storage format of the two tables"
    )
    monitor = add(_monitor, place)
    monitor.add_argument(
        "--report-time", type=datetime.fromisoformat, default=_utc_now()
    )
    monitor.add_argument("--threshold", type=float, default=ALERT_THRESHOLD)
    for suite in (_validate, _integration, _smoke):
        add(suite, source)
    rules = add(_rules, place)
    rules.add_argument("source", help="the raw rows, as Parquet")
    rules.add_argument("rules", help="the rule table, as Parquet")
    stream = add(_stream, place)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("landing", help="the folder in which Parquet deliveries land")
    stream.add_argument(
        "--every",
        help="an interval such as '1 minute'; without it the job catches up and stops",
    )
    stream.add_argument("--max-bytes-per-batch", type=int)
    add(_publish, place)
    add(_history, place)
    add(_restore, place).add_argument("version", type=int)
    query = add(_query)
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("data_dir")
    query.add_argument(
        "--output",
        help="a new folder for the whole result; without it the first rows are shown",
    )
    return parser
