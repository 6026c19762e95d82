"""Plain Parquet folders that external tools can read or write directly by path."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyweir.errors import verify_equal
from tallyweir.sources.files import Location


@dataclass(frozen=True)
class Folder:
    """A reference to a folder of Parquet files or nested Parquet folders. It may not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return Location(self.spark, self.path).exists()

    def children(self) -> list[str]:
        """List file and folder names directly under this folder."""
        return Location(self.spark, self.path).children()

    def finished_at(self) -> int | None:
        """Return the `_SUCCESS` marker's time in epoch milliseconds, or None if the output is missing or incomplete."""
        return Location(self.spark, f"{self.path}/_SUCCESS").modified_at()

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the folder, using the stored schema unless `schema` is given."""
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            self.path
        )

    def write(self, rows: DataFrame, partition_by: str | None = None) -> None:
        """Overwrite the folder, regardless of who wrote it. Spark deletes its data first, so validate `rows` beforehand."""
        rows.write.option("partitionOverwriteMode", "static").parquet(
            self.path, "overwrite", partition_by
        )

    def replace(self, rows: DataFrame, partition_by: str | None = None) -> int:
        """Overwrite the folder with `write`, verify the row count by reading it back, and return the count.

        Rows are counted with an `Observation` during the write, so the input is evaluated only once.
        """
        observation = Observation()
        self.write(rows.observe(observation, F.count("*").alias("rows")), partition_by)
        row_count = observation.get["rows"]
        if partition_by and not row_count:
            # An empty partitioned write produces no data files, so write one for readers to infer the schema from.
            self.write(rows.limit(0))
        verify_equal(f"rows in {self.path}", row_count, self.read(rows.schema).count())
        return row_count

    def replace_partitions(self, rows: DataFrame, partition_by: str) -> None:
        """Dynamically overwrite only the partitions present in `rows`. Spark commits them once all are written."""
        rows.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", partition_by
        )
