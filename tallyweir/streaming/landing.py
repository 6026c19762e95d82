"""Streaming file source for the landing folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class LandingFolder:
    """A folder of Parquet files with a declared schema. Columns missing from a file are read as null.

    `max_bytes_per_batch` prevents a large backlog from being processed as a single micro-batch.
    """

    spark: SparkSession
    path: str
    schema: str
    max_bytes_per_batch: int | None = None

    def deliver(self, df: DataFrame) -> None:
        """Append files to the folder to simulate a producer or replay a stored table."""
        df.write.mode("append").parquet(self.path)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over all existing and future files in the folder."""
        reader = self.spark.readStream.schema(self.schema)
        if self.max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        return reader.parquet(self.path)
