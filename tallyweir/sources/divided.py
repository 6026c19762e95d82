"""Parquet tables partitioned by key range, so the cost of loading a delivery scales with its size."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyweir.functions.columns import quoted
from tallyweir.sources.folders import Folder
from tallyweir.sources.frames import create_report_df

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Division:
    """A partition column and the SQL expression that computes its integer value for each row."""

    name: str
    sql: str

    @staticmethod
    def by_range(key: str, bits: int) -> Division:
        """Partition an integer key into ranges of `2 ** bits` values, so partitions grow in number rather than size.

        Negative placeholder keys never share a partition with real keys.
        """
        return Division(f"{key}_per_{1 << bits}", f"shiftright(bigint({key}), {bits})")

    @staticmethod
    def by_hash(keys: Sequence[str], num_partitions: int = 8) -> Division:
        """Hash keys into a fixed number of partitions, for summary tables whose keys have no useful ordering."""
        return Division(
            f"hash_of_{num_partitions}",
            f"pmod(xxhash64({', '.join(map(quoted, keys))}), {num_partitions})",
        )

    @property
    def of_row(self) -> Column:
        return F.expr(self.sql).cast("long")

    def touched(self, where: Column | None = None) -> Column:
        """Return an aggregate of the distinct partition values, including null, optionally filtered by `where`."""
        partition = F.struct(self.of_row.alias("number"))
        return F.collect_set(
            partition if where is None else F.when(where, partition)
        ).getField("number")


@dataclass(frozen=True)
class DividedTable:
    """A standard partitioned Parquet folder that lets jobs list and read only the partitions they request."""

    folder: Folder
    division: Division

    def read(self) -> DataFrame:
        """Read the full table, dropping the partition column."""
        return self.folder.read().drop(self.division.name)

    def read_partitions(
        self, partition_values: Collection[int | None], schema: StructType
    ) -> DataFrame:
        """Read the given partitions, skipping any that do not exist."""
        spark = self.folder.spark
        paths = [
            self._partition(value).path for value in self.existing(partition_values)
        ]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_report_df(spark, [], schema)
        )

    def existing(self, partition_values: Collection[int | None]) -> list[int | None]:
        """Return the subset of `partition_values` whose partitions exist."""
        return [value for value in partition_values if self._partition(value).exists()]

    def append(self, df: DataFrame) -> None:
        """Append `df` as new files."""
        self._laid_out(df).write.parquet(self.folder.path, "append", self.division.name)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`."""
        self.folder.replace_partitions(self._laid_out(df), self.division.name)

    def create_empty(self, schema: StructType) -> None:
        """Write an empty Parquet file if the table does not exist, so readers can infer its schema."""
        if not self.folder.exists():
            self._partition(0).write(create_report_df(self.folder.spark, [], schema))

    def _partition(self, value: int | None) -> Folder:
        return (
            self.folder
            / f"{self.division.name}={_NULL_PARTITION if value is None else value}"
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance on it to avoid small files. Spark splits skewed partitions."""
        return df.withColumn(self.division.name, self.division.of_row).hint(
            "rebalance", self.division.name
        )
