"""Session-level configuration for the library. Set values with `--conf` or `spark.conf.set`."""

from __future__ import annotations

from pyspark.sql import SparkSession

ENVIRONMENT = "spark.tallyweir.environment"
BROADCAST_BYTES = "spark.tallyweir.broadcastBytes"
HOT_GROUP_ROWS = "spark.tallyweir.hotGroupRows"


def get_environment_name(spark: SparkSession) -> str:
    """Return the name of the environment that jobs use by default."""
    return spark.conf.get(ENVIRONMENT, "dev")


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in uncompressed bytes, for broadcasting a lookup table."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 1024 * 1024)))


def hot_group_rows(spark: SparkSession) -> int:
    """Return the skew threshold in rows per task. Smaller groups aren't split; smaller tables aren't pre-scanned."""
    return int(spark.conf.get(HOT_GROUP_ROWS, "250000"))
