"""Tests for the data that gated and incremental loads write and leave unchanged."""

from __future__ import annotations

import math
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyweir.errors import SchemaMismatchError, VerificationError
from tallyweir.plans import gated_loads, incremental, ingest
from tallyweir.plans.environment import MAIN_TABLE
from tallyweir.records import RAW_RECORD_SCHEMA
from tallyweir.sources.divided import DividedTable, Division
from tallyweir.sources.folders import Folder
from tests.comparing import assert_rows_equal
from tests.measuring import count_scans, count_rows_by_file, rows_written

MARCH_1 = date(2025, 3, 1)
MARCH_2 = date(2025, 3, 2)


@pytest.fixture
def lines(frame):
    """Return a factory for raw records from (id, value, day) tuples, with event and ingestion on that February day."""

    def make_records(*specs):
        rows = [
            (
                key,
                datetime(2025, 2, day),
                value,
                "A",
                1,
                day,
                line_no,
                datetime(2025, 2, day),
                "note",
            )
            for line_no, (key, value, day) in enumerate(specs)
        ]
        return frame(RAW_RECORD_SCHEMA, rows)

    return make_records


def test_quarantine_load_preserves_full_rows_and_negative_zero(lines, tables):
    df = lines((1, -0.0, 1), (2, 101.0, 1))
    gated_loads.load_with_quarantine(df.union(df), tables)
    assert_rows_equal(
        (tables / gated_loads.QUARANTINE_TABLE).read(),
        [(*df.collect()[1], 2, "out_of_range")],
    )
    assert math.copysign(1, (tables / MAIN_TABLE).read().first().value) == -1


def test_single_null_value_holds_back_entire_batch(lines, tables):
    df = lines((1, 1.0, 1), (2, None, 1), (None, math.nan, 2))
    gated_loads.load_clean_batches(df, tables)
    assert_rows_equal(
        (tables / gated_loads.HELD_BATCHES_TABLE).read(), df.collect()[:2]
    )
    assert_rows_equal((tables / MAIN_TABLE).read(), df.collect()[2:])


def test_candidate_is_published_at_quality_threshold_and_deleted_below_it(
    spark, tables
):
    assert not gated_loads.publish_if_sound(
        spark.range(9).union(spark.range(1)), tables
    ).alert
    assert gated_loads.publish_if_sound(
        spark.range(8).union(spark.range(1)), tables
    ).alert
    assert (
        sum(count_rows_by_file(tables.path).values())
        == (tables / MAIN_TABLE).read().count()
        == 10
    )


def test_malformed_rows_preserve_original_text(frame, tables):
    schema = "line_id long, id string, timestamp string, value string, category string"
    ingest.ingest_text(
        frame(schema, [(1, " 7", "", "1.5", "a "), (2, " 8", None, "1,5", "")]), tables
    )
    assert_rows_equal((tables / ingest.TYPED_TABLE).read(), [(1, 7, None, 1.5, "a")])
    malformed_df = (
        (tables / ingest.UNREADABLE_TABLE).read().select("delivered.*", "bad_columns")
    )
    assert_rows_equal(malformed_df, [(" 8", None, "1,5", "", "value")])


def test_staging_raises_on_control_total_mismatch(lines, tables, monkeypatch):
    original_write = Folder.write

    def write_without_notes(folder, df, partition_by):
        return original_write(folder, df.withColumn("note", F.lit("")), partition_by)

    monkeypatch.setattr(Folder, "write", write_without_notes)
    with pytest.raises(VerificationError, match="2025-02-02"):
        ingest.stage_feed_records(lines((2, 2.0, 2)), tables)


def test_upsert_rewrites_only_partitions_with_matched_ids(lines, tables):
    def upsert(batch_name, *specs, bits=7):
        folder = tables / incremental.LATEST_TABLE
        partition_spec = Division.by_range("id", bits)
        return rows_written(
            folder.path,
            lambda: incremental.upsert_latest(
                lines(*specs), tables, batch_name, partition_spec
            ),
        )

    assert upsert("first", *((key, 1.0, 5) for key in range(-1, 1000))) == 1001
    late_and_new = [
        (11, 2.0, 4),
        (12, None, 6),
        (-1, 4.0, 6),
        (1000, 5.0, 6),
        (5000, 6.0, 6),
        (None, 3.0, 6),
    ]
    assert upsert("second", *late_and_new) == 128 + 3
    assert upsert("second", *late_and_new) == 0
    latest_df = (
        incremental.latest_table(tables)
        .read()
        .select("id", "value", F.day("first_ingested_at"), "times_seen")
    )
    changed_rows = [
        (-1, 4.0, 5, 2),
        (11, 1.0, 4, 2),
        (12, None, 5, 2),
        (1000, 5.0, 6, 1),
        (5000, 6.0, 6, 1),
    ]
    assert_rows_equal(
        latest_df,
        changed_rows + [(key, 1.0, 5, 1) for key in range(1000) if key not in (11, 12)],
    )
    assert (tables / incremental.KEYLESS_TABLE).read().count() == 1
    with pytest.raises(SchemaMismatchError):
        upsert("third", (1, 1.0, 7), bits=5)


def test_upsert_can_be_retried_after_failure_between_writes(lines, tables, monkeypatch):
    def upsert(batch_name, *keys):
        incremental.upsert_latest(
            lines(*((key, 1.0, 5) for key in keys)),
            tables,
            batch_name,
            Division.by_range("id", 2),
        )

    def simulate_crash(*args):
        raise OSError("the process died")

    upsert("first", 0, 4)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DividedTable, "append", simulate_crash)
        upsert("second", 0, 5)
    upsert("second", 0, 5)
    assert_rows_equal(
        incremental.latest_table(tables).read().select("id", "times_seen"),
        [(0, 2), (4, 1), (5, 1)],
    )


def test_upsert_scans_batch_once_and_cleans_up_scratch_data(spark, lines, tables):
    def upsert(df):
        incremental.upsert_latest(df, tables, "first")

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    folders_before = set(checkpoint_dir.glob("*/*"))
    batch_df = lines((1, 1.0, 5), (None, 2.0, 5))
    assert [count_scans(batch_df, upsert) for _ in range(2)] == [1, 0]
    assert set(checkpoint_dir.glob("*/*")) == folders_before


@pytest.mark.parametrize(
    "division",
    [incremental.ID_RANGE_PARTITION_SPEC, Division.by_hash(["id"])],
    ids=["range", "hash"],
)
def test_upsert_handles_empty_batches_null_keys_and_duplicates(lines, tables, division):
    latest_table = incremental.latest_table(tables, division)
    null_key_df = lines((None, math.nan, 4))
    mixed_df = lines((1, 1.0, 5), (None, None, 5), (1, None, 6))
    for batch_name, df in {"keyless": null_key_df, "empty": lines()}.items():
        incremental.upsert_latest(df, tables, batch_name, division)
        assert_rows_equal(latest_table.read(), [])
    incremental.upsert_latest(mixed_df.union(mixed_df), tables, "mixed", division)
    assert_rows_equal(
        latest_table.read().select(
            "id", "value", F.day("first_ingested_at"), "times_seen"
        ),
        [(1, None, 5, 4)],
    )
    expected_null_key_rows = [
        (*null_key_df.first(), "keyless"),
        *[(*mixed_df.collect()[1], "mixed")] * 2,
    ]
    assert_rows_equal(
        (tables / incremental.KEYLESS_TABLE).read(), expected_null_key_rows
    )


def test_merge_snapshot_reports_changes_and_is_idempotent(lines, tables):
    incremental.merge_snapshot(
        lines((1, math.nan, 1), (2, 0.0, 1), (3, 3.0, 1), (4, 4.0, 1)), tables, MARCH_1
    )
    snapshot_df = lines(
        (1, math.nan, 1), (2, -0.0, 1), (3, 30.0, 1), (5, 5.0, 1), (6, 6.0, 1)
    )
    assert incremental.merge_snapshot(
        snapshot_df, tables, MARCH_2
    ) == incremental.MergeReport(2, 1, 1)
    files_before = count_rows_by_file(tables.path)
    assert incremental.merge_snapshot(
        snapshot_df, tables, MARCH_2
    ) == incremental.MergeReport(0, 0, 0)
    assert count_rows_by_file(tables.path) == files_before


def test_backfill_clears_dates_without_records_and_preserves_dates_outside_range(
    lines, tables
):
    incremental.load_by_date(
        lines((1, 1.0, 1), (2, 1.0, 2), (3, 1.0, 3)), tables, MARCH_1
    )
    partition_path = f"{tables.path}/{incremental.DATED_TABLE}/record_date=2025-02-01"
    files_before = count_rows_by_file(partition_path)
    for _ in range(2):
        incremental.backfill_dates(
            lines((1, 9.0, 1), (2, 9.0, 2)),
            tables,
            date(2025, 2, 2),
            date(2025, 2, 3),
            MARCH_2,
        )
    assert files_before and count_rows_by_file(partition_path) == files_before
    stored_df = (
        (tables / incremental.DATED_TABLE)
        .read()
        .select("id", "value", "processing_date")
    )
    assert_rows_equal(stored_df, [(1, 1.0, MARCH_1), (2, 9.0, MARCH_2)])


def test_running_stddev_is_numerically_stable_with_large_mean(lines, tables):
    for batch_id, offsets in enumerate([(1, 2), (3, 4, 5)]):
        df = lines(*((1, 1e12 + offset, 1) for offset in offsets))
        incremental.refresh_summary(df, ["feed_id"], tables, str(batch_id))
    summary_df = incremental.running_summary(tables, ["feed_id"]).read()
    assert summary_df.first().stddev_value == pytest.approx(2.5**0.5)
