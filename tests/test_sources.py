"""Tests for the catalog, staged file drops, generated records and checkpoint storage."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from math import inf, nan
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyweir import settings
from tallyweir.errors import SchemaMismatchError, TallyweirError
from tallyweir.plans.environment import Environment
from tallyweir.queries.processing import extract_stage
from tallyweir.sources.delivered import FileSource, read_file_sources
from tallyweir.sources.drops import read_file_drops, write_file_drop
from tallyweir.sources.scratch import pin, get_checkpoint_dir, temporary_pins
from tests.comparing import assert_rows_equal


def test_strict_overwrite_reports_schema_mismatches_and_ignores_column_order(
    frame, environment
):
    environment.create_schema()
    table = environment.schema.table("strict")
    table.overwrite(frame("a int, b string", [(1, "x")]))
    expected_message = (
        "a is int but would become bigint; b is string but would become absent"
    )
    with pytest.raises(SchemaMismatchError, match=expected_message):
        table.overwrite(frame("a long", [(2,)]))
    assert_rows_equal(table.read(), [(1, "x")])
    table.overwrite(frame("b string, a int", [("y", 3)]))
    assert_rows_equal(table.read(), [("y", 3)])
    assert table.history() is None


def test_session_config_sets_default_environment(spark, tmp_path):
    prod_session = spark.newSession()
    prod_session.conf.set(settings.ENVIRONMENT, "prod")
    assert Environment(spark, str(tmp_path)).schema.name == "tallyweir_dev"
    assert Environment(prod_session, str(tmp_path)).schema.name == "tallyweir_prod"
    assert (
        Environment(prod_session, str(tmp_path), "test").schema.name == "tallyweir_test"
    )
    assert not list(tmp_path.iterdir())


def test_file_drops_are_unioned_by_name_regardless_of_write_order(
    spark, frame, tmp_path
):
    staging_dir = str(tmp_path)
    write_file_drop(frame("unit string, id long", [("kg", 1)]), staging_dir, 10)
    write_file_drop(frame("id long, note string", [(1, "")]), staging_dir, 2)
    combined_df = read_file_drops(spark, staging_dir)
    assert combined_df.columns == ["drop_no", "id", "note", "unit"]
    assert_rows_equal(combined_df, [(2, 1, "", None), (10, 1, None, "kg")])

    write_file_drop(frame("id string", [("1",)]), staging_dir, 11)
    with pytest.raises(SchemaMismatchError, match="id is string in drop 11"):
        read_file_drops(spark, staging_dir)


def test_extracted_records_have_sequential_ids_and_uniformly_distributed_values(
    spark, sample_dir
):
    row_count = spark.read.parquet(f"{sample_dir}/source_records.parquet").count()
    records = sorted(extract_stage(spark, str(sample_dir)).collect())
    assert [(row.id, row.category) for row in records] == [
        (key, "ABC"[key % 3]) for key in range(row_count)
    ]
    assert {row.timestamp for row in records} == {datetime(2025, 3, 1, 6)}
    bucket_counts = Counter(row.value // 10 for row in records)
    assert set(bucket_counts) == set(range(10))
    assert all(
        abs(count - row_count / 10) <= 2 * row_count**0.5
        for count in bucket_counts.values()
    )


def test_pin_writes_to_checkpoint_dir_and_collects_metrics(spark, frame):
    pinned = pin(frame("text string", [("x" * 1000,), (None,)]), filled=F.count("text"))
    assert (pinned.count, pinned.metrics) == (
        2,
        {"filled": 1},
    ) and 1000 < pinned.size_bytes < 1100
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in pinned.rows.inputFiles()
    )


def test_temporary_pins_cleans_up_only_its_own_scope_on_error(spark):
    earlier = pin(spark.range(1))
    with pytest.raises(ZeroDivisionError), temporary_pins():
        temporary = pin(earlier.rows)
        raise ZeroDivisionError
    later = pin(earlier.rows)
    assert [pinned.folder.exists() for pinned in (earlier, temporary, later)] == [
        True,
        False,
        True,
    ]


def test_retained_pin_persists_until_outer_scope_exits(spark):
    with temporary_pins():
        with temporary_pins() as retain:
            intermediate = pin(spark.range(1))
            result = retain(intermediate.rows)
        assert result.folder.exists() and not intermediate.folder.exists()
    assert not result.folder.exists()


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_file_source_round_trip_preserves_values(spark, frame, tmp_path, file_format):
    # Synthetic edge-case strings that a misconfigured reader would alter.
    texts = [
        None,
        "",
        "NULL",
        " a ",
        'a,"b"',
        '"',
        "a\\",
        "a\nb",
        "a\r\nb",
        "\r",
        "#é漢",
        "x" * 20_000,
    ]
    values = [None, nan, inf, -inf, 0.1 + 0.2, 5e-324]
    schema = "id long, at timestamp_ntz, value double, text string"
    rows = [
        (2**63 - 1 - n, datetime(2025, 3, 9, 2, 30, 0, n), values[n % 6], text)
        for n, text in enumerate(texts)
    ]
    rows.append((None, None, None, None))
    source = FileSource(str(tmp_path), file_format)
    source.deliver(frame(schema, rows))
    assert_rows_equal(
        read_file_sources(spark, [source], schema),
        [(file_format, *row) for row in rows],
    )


# Synthetic records that are deliberately malformed.
@pytest.mark.parametrize(
    "file_format, content",
    [("csv", "id\nseven\n"), ("json", '{"id": 7'), ("orc", "seven")],
)
def test_reading_malformed_file_raises(spark, tmp_path, file_format, content):
    (tmp_path / "delivery").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        FileSource(str(tmp_path), file_format).read(spark, "id long").collect()


def test_checkpoint_dir_is_required_on_cluster():
    def make_stub_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert get_checkpoint_dir(make_stub_session("local[2]")).startswith("file:")
    with pytest.raises(TallyweirError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session("yarn"))
