"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
import sys
from pathlib import Path
from uuid import uuid4

import pytest

from tallyweir import settings
from tallyweir.plans.environment import Environment
from tallyweir.session import build_session
from tallyweir.sources.folders import Folder
from tallyweir.sources.frames import create_report_df
from tests.odd_tables import write_empty_tables, write_edge_case_tables


def jvm_options() -> str:
    """Return JVM options for short test jobs, where the optimizing JIT compiler costs more than it saves."""
    options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    # Without its native library, Hadoop spawns a process per local file. vfork makes this cheaper on Linux.
    return (
        f"{options} -Djdk.lang.Process.launchMechanism=VFORK"
        if sys.platform == "linux"
        else options
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    os.environ.setdefault("SPARK_SUBMIT_OPTS", jvm_options())
    session = build_session(
        # Retry failed tasks once to mimic cluster behavior.
        "local[*,2]",
        {
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            # Use a zone with daylight saving time to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def busy_spark(spark):
    """Return a session where five rows trigger skew handling and pre-scans, but lookups are still broadcast."""
    session = spark.newSession()
    session.conf.set(settings.HOT_GROUP_ROWS, "5")
    return session


@pytest.fixture(scope="session")
def crowded_spark(spark):
    """Return a session that simulates very large tables: five rows trigger skew handling and broadcasts are off."""
    session = spark.newSession()
    session.conf.set(settings.HOT_GROUP_ROWS, "5")
    session.conf.set(settings.BROADCAST_BYTES, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def odd_dir(sample_dir, tmp_path_factory) -> Path:
    return write_edge_case_tables(sample_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(sample_dir, tmp_path_factory) -> Path:
    return write_empty_tables(sample_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_report_df(spark, rows, schema)


@pytest.fixture
def tables(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "tables"))


@pytest.fixture
def environment(spark, tmp_path):
    env = Environment(
        spark, str(tmp_path / "environments"), schema_prefix=f"test_{uuid4().hex}_"
    )
    yield env
    for schema in (env.schema, env.live.schema):
        schema.drop(with_tables=True)
