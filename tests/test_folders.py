"""Tests that a Folder stores plain Parquet directly at its path, regardless of what was written there before."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from tallyweir.errors import VerificationError
from tallyweir.sources.folders import Folder
from tallyweir.sources.scratch import pin
from tests.comparing import assert_rows_equal
from tests.measuring import count_rows_by_file


@pytest.mark.parametrize("filled", [False, True])
def test_replace_writes_plain_parquet_and_removes_old_data(
    spark, tables, tmp_path, filled
):
    if filled:
        spark.range(7).toDF("other").write.parquet(tables.path)
    assert tables.replace(spark.range(100)) == 100
    assert_rows_equal(spark.read.parquet(tables.path), spark.range(100))
    assert (
        len(pq.read_table(tables.path))
        == sum(count_rows_by_file(tmp_path).values())
        == 100
    )


def test_replace_raises_on_row_count_mismatch(spark, tables, monkeypatch):
    monkeypatch.setattr(Folder, "read", lambda *args: spark.range(2))
    with pytest.raises(VerificationError, match="expected 3, found 2"):
        tables.replace(spark.range(3))


def test_task_retry_does_not_duplicate_rows_or_counts(spark, tables):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor was lost")

    df = spark.range(100, numPartitions=2).mapInArrow(fail_first_attempt, "id long")
    assert tables.replace(df) == pin(df).count == 100
    assert_rows_equal(tables.read(), spark.range(100))


def test_replace_removes_old_partitions_in_dynamic_overwrite_mode(spark, tables):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    df = session.sql(
        "SELECT * FROM VALUES (1, DATE '2025-01-01'), (2, DATE '2025-01-02') AS (id, day)"
    )
    folder = Folder(session, tables.path)
    folder.replace(df, "day")
    folder.replace(df.where("id = 2"), "day")
    assert_rows_equal(folder.read(), [(2, date(2025, 1, 2))])
    folder.replace(df.where("id = 3"), "day")
    assert folder.read().dtypes == df.dtypes and folder.read().isEmpty()
