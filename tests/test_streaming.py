"""Streams under crashes, and cut into deliveries in ways that part every row from its copies."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tallyweir.plans import merging
from tallyweir.plans.incremental import latest_table, merge_latest
from tallyweir.queries import streams
from tallyweir.records import MANIFEST_SCHEMA, RAW_RECORD_SCHEMA
from tallyweir.sources.divided import DividedTable, Division
from tallyweir.sources.folders import Folder
from tallyweir.sources.frames import create_report_df
from tallyweir.streaming import loads, reports, sinks
from tallyweir.streaming.landing import LandingFolder
from tallyweir.streaming.sinks import run_available_now
from tests.comparing import assert_matches_sql, assert_rows_equal, connect_duckdb
from tests.measuring import count_rows_by_file, rows_written

JOBS = {
    reports.keep_summary: (reports.summary_table, streams.STREAM_SUMMARY_TABLE_SQL),
    loads.deduplicate: (loads.unique_table, streams.STREAM_DEDUPLICATE_SQL),
    reports.score_hours: (reports.hourly_table, streams.STREAM_HOURLY_QUALITY_SQL),
    loads.keep_latest: (latest_table, streams.STREAM_UPSERT_LATEST_SQL),
    reports.track_activity: (reports.activity_table, streams.STREAM_FEED_ACTIVITY_SQL),
    reports.track_batches: (reports.batch_table, streams.STREAM_BATCH_COMPLETION_SQL),
}
RECORD_SCHEMA = "id long, timestamp timestamp_ntz, value double, category string"


@pytest.fixture(scope="module")
def halves(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/raw_records.parquet").collect()
    return [
        create_report_df(spark, rows[start::2], RAW_RECORD_SCHEMA) for start in (0, 1)
    ]


@pytest.fixture(scope="module")
def crashed_runs(spark, halves, odd_dir, tmp_path_factory):
    """Each job's table after both halves, each of which died once: after its writes, before Spark noted it as done."""
    died = set()

    def crashing(stream, apply, checkpoint):
        def apply_and_die(rows, delivery):
            apply(rows, delivery)
            if delivery not in died:
                died.add(delivery)
                raise OSError("the process died")

        return sinks.apply_deliveries(stream, apply_and_die, checkpoint)

    def run(job, home):
        tables = Folder(spark, f"{home}/tables")
        landings = [LandingFolder(spark, f"{home}/rows", RAW_RECORD_SCHEMA)]
        if job is reports.track_batches:
            landings.append(LandingFolder(spark, f"{home}/manifests", MANIFEST_SCHEMA))
            landings[1].deliver(spark.read.parquet(f"{odd_dir}/feed_batches.parquet"))

        def resume():
            run_available_now(
                job(
                    *(landing.stream() for landing in landings),
                    tables,
                    f"{home}/checkpoint",
                )
            )

        for half in halves:
            landings[0].deliver(half)
            with pytest.raises(StreamingQueryException, match="the process died"):
                resume()
        resume()
        return JOBS[job][0](tables).read()

    with pytest.MonkeyPatch.context() as patched, ThreadPoolExecutor(len(JOBS)) as pool:
        for module in (loads, reports):
            patched.setattr(module, "apply_deliveries", crashing)
        return {
            job: pool.submit(run, job, tmp_path_factory.mktemp(job.__name__))
            for job in JOBS
        }


@pytest.mark.parametrize("job", JOBS)
def test_a_repeated_micro_batch_is_counted_once(crashed_runs, odd_dir, job):
    connection = connect_duckdb(odd_dir)
    statement = JOBS[job][1]
    assert_matches_sql(
        crashed_runs[job].result().select(connection.sql(statement).columns),
        connection,
        statement,
    )


def test_rows_without_a_value_end_in_the_reject_table(spark, halves, tmp_path):
    landing = LandingFolder(
        spark, f"{tmp_path}/rows", RAW_RECORD_SCHEMA, max_bytes_per_batch=1
    )
    for half in halves:
        landing.deliver(half.coalesce(1))
    paths = (f"{tmp_path}/{name}" for name in ("main", "rejects", "state"))
    run_available_now(*loads.transform_and_load(landing.stream(), *paths))
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/rejects"),
        halves[0].union(halves[1]).where("value IS NULL"),
    )
    assert len(list(tmp_path.glob("state/main/commits/[0-9]*"))) == 2


def test_an_hour_alerts_once_when_a_late_copy_spoils_it(
    spark, frame, tables, tmp_path, caplog
):
    landing = LandingFolder(spark, f"{tmp_path}/rows", RAW_RECORD_SCHEMA)
    alerts = []
    for _ in range(3):
        landing.deliver(
            frame(RECORD_SCHEMA, [(1, datetime(2025, 1, 1, 7, 30), 1.0, "A")])
        )
        run_available_now(
            reports.score_hours(landing.stream(), tables, f"{tmp_path}/checkpoint")
        )
        alerts.append(caplog.text.count("the latest from 2025-01-01 07:00:00"))
    assert alerts == [0, 1, 1]


def test_one_alert_counts_both_rewritten_and_appended_hours(
    spark, frame, tables, tmp_path, caplog
):
    landing = LandingFolder(spark, f"{tmp_path}/rows", RAW_RECORD_SCHEMA)
    january = datetime(2025, 1, 1, 7)
    june = datetime(2025, 6, 1, 7)
    for value, times in (
        (1.0, [january, june]),
        (None, [january, june.replace(hour=8), None]),
    ):
        landing.deliver(frame(RECORD_SCHEMA, [(1, time, value, "A") for time in times]))
        run_available_now(
            reports.score_hours(landing.stream(), tables, f"{tmp_path}/checkpoint")
        )
    assert (
        caplog.text.count(
            "3 more hours score too low, the latest from 2025-06-01 08:00:00"
        )
        == 1
    )
    hours = reports.hourly_table(tables).read().select("window_start", "total_records")
    assert_rows_equal(
        hours, [(january, 2), (june, 1), (june.replace(hour=8), 1), (None, 1)]
    )


def test_a_new_checkpoint_is_not_taken_for_a_repeat(spark, frame, tables, tmp_path):
    for number in range(2):
        landing = LandingFolder(spark, f"{tmp_path}/rows{number}", RAW_RECORD_SCHEMA)
        landing.deliver(frame(RECORD_SCHEMA, [(1, None, 1.0, "A")]))
        run_available_now(
            loads.keep_latest(landing.stream(), tables, f"{tmp_path}/checkpoint")
        )
        (tmp_path / "checkpoint").rename(tmp_path / f"checkpoint{number}")
    assert latest_table(tables).read().first().times_seen == 2


def test_a_micro_batch_is_copied_once_and_only_restated_ids_are_removed(
    spark, frame, tables, tmp_path, monkeypatch
):
    landing = LandingFolder(spark, f"{tmp_path}/rows", RAW_RECORD_SCHEMA)
    division = Division.by_range("id", bits=6)
    pinned = []
    looked_up = []
    pin = merging.pin
    join = merging.lookup_join

    def deliver(keys):
        landing.deliver(frame(RECORD_SCHEMA, [(key, None, 1.0, "A") for key in keys]))
        run_available_now(
            loads.keep_latest(
                landing.stream(), tables, f"{tmp_path}/checkpoint", division
            )
        )

    def noting_pin(rows, **metrics):
        pinned.append(pin(rows, **metrics))
        return pinned[-1]

    def noting_join(rows, lookup, keys, how, size_bytes):
        looked_up.append((how, lookup.count()))
        return join(rows, lookup, keys, how, size_bytes)

    monkeypatch.setattr(merging, "pin", noting_pin)
    monkeypatch.setattr(merging, "lookup_join", noting_join)
    deliver(range(100))
    deliver([3, 4, *range(100, 150)])
    assert [copy.count for copy in pinned] == [100, 52, 2] and looked_up == [
        ("semi", 52),
        ("anti", 2),
    ]
    latest = latest_table(tables, division).read().select("id", "times_seen")
    assert_rows_equal(latest, [(key, 2 if key in (3, 4) else 1) for key in range(150)])


@pytest.mark.parametrize("session", ["spark", "crowded_spark"])
def test_odd_micro_batches_are_merged_once_and_a_repeat_writes_nothing(
    request, session, tmp_path
):
    spark = request.getfixturevalue(session)
    latest = latest_table(Folder(spark, str(tmp_path)), Division.by_range("id", bits=2))

    def merge(day, *pairs):
        lines = [
            (key, None, value, None, 1, day, 1, datetime(2025, 1, day), None)
            for key, value in pairs
        ]
        rows = create_report_df(spark, lines, RAW_RECORD_SCHEMA)
        return rows_written(tmp_path, lambda: merge_latest(rows, latest, f"day {day}"))

    late = [(0, 9.0), (0, 9.0), (5, None), (-1, 9.0), (None, 9.0)]
    assert [
        merge(1),
        merge(2, (None, 1.0)),
        merge(4, (0, None), (1, 1.0), (4, 4.0)),
    ] == [0, 0, 3]
    assert [merge(3, *late), merge(3, *late), merge(5)] == [4, 0, 0]
    merged = [(-1, 9.0, 1), (0, None, 3), (1, 1.0, 1), (4, 4.0, 1), (5, None, 1)]
    assert_rows_equal(latest.read().select("id", "value", "times_seen"), merged)


def test_looking_for_copies_reads_only_the_days_and_ids_of_the_delivery(
    frame, tables, monkeypatch, capsys
):
    def records(*pairs):
        return frame(
            RECORD_SCHEMA,
            [(key, datetime(2025, 1, day), 1.0, "A") for key, day in pairs],
        )

    seen = loads.unique_table(tables)
    searched = []
    join = loads.lookup_join
    seen.append(records((-1, 6), *((key, 1 + key // 100) for key in range(1000))))
    monkeypatch.setattr(
        loads,
        "lookup_join",
        lambda rows, *others: searched.append(rows) or join(rows, *others),
    )
    unseen = loads.get_unseen_records(
        records((-1, 6), (550, 6), (552, 6), (551, 20)), seen
    )
    assert_rows_equal(unseen.rows, records((551, 20)))
    searched[0].explain("formatted")
    assert "GreaterThanOrEqual(id,550)" in capsys.readouterr().out
    assert (
        searched[0].count() == 4
        and len(searched[0].inputFiles()) == 1
        and len(count_rows_by_file(tables.path)) == 10
    )


def test_the_summary_rewrites_only_the_partitions_of_changed_groups(
    spark, frame, tables, tmp_path
):
    landing = LandingFolder(spark, f"{tmp_path}/rows", RAW_RECORD_SCHEMA)

    def deliver(categories):
        landing.deliver(
            frame(RECORD_SCHEMA, [(1, None, 1.0, str(name)) for name in categories])
        )
        writer = reports.keep_summary(
            landing.stream(), tables, f"{tmp_path}/checkpoint"
        )
        return rows_written(tables.path, lambda: run_available_now(writer))

    assert deliver(range(800)) == 800 and deliver([7]) < 150
    assert (
        reports.summary_table(tables).read().where("record_count = 2").first().category
        == "7"
    )


def test_one_late_line_touches_only_the_partition_of_its_batch(
    spark, frame, tables, tmp_path, monkeypatch
):
    lines = LandingFolder(spark, f"{tmp_path}/rows", RAW_RECORD_SCHEMA)
    manifests = LandingFolder(spark, f"{tmp_path}/manifests", MANIFEST_SCHEMA)
    noon = datetime(2025, 1, 1, 12)
    division = Division.by_range("batch_id", bits=6)
    asked = set()
    read = DividedTable.read_partitions

    def resume():
        run_available_now(
            reports.track_batches(
                lines.stream(),
                manifests.stream(),
                tables,
                f"{tmp_path}/checkpoint",
                division,
            )
        )

    def noting_read(table, numbers, schema):
        asked.update(numbers)
        return read(table, numbers, schema)

    manifests.deliver(
        frame(MANIFEST_SCHEMA, [(batch, 1, noon, 1, None) for batch in range(512)])
    )
    lines.deliver(frame(RAW_RECORD_SCHEMA, []))
    resume()
    lines.deliver(
        frame("batch_id long, line_no int, ingested_at timestamp_ntz", [(70, 1, noon)])
    )
    monkeypatch.setattr(DividedTable, "read_partitions", noting_read)
    assert rows_written(tables.path, resume) == 64 + 1 and asked == {1}
    assert_rows_equal(
        reports.batch_table(tables, division).read().where("on_time"),
        [(70, 1, 1, noon, True)],
    )
