"""Path utilities for any file system that Spark supports."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path on HDFS, an object store or local disk, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._handle = self._system.makeQualified(hadoop_path)
        self.path: str = self._handle.toString()

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def modified_at(self) -> int | None:
        """Return the modification time in epoch milliseconds, or None if the path does not exist."""
        return (
            self._system.getFileStatus(self._handle).getModificationTime()
            if self.exists()
            else None
        )

    def children(self) -> list[str]:
        """List file and folder names directly under this path. Return an empty list if it does not exist."""
        return [status.getPath().getName() for status in self._statuses()]

    def subfolders(self) -> list[str]:
        """List folder names directly under this path."""
        return [
            status.getPath().getName()
            for status in self._statuses()
            if status.isDirectory()
        ]

    def _statuses(self) -> list:
        return list(self._system.listStatus(self._handle)) if self.exists() else []


class OwnedFolder(Location):
    """A folder with a unique, random name. This is the only kind of path that the library deletes."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}{uuid4().hex}"
        super().__init__(parent._spark, f"{parent.path}/{self.name}")

    def remove(self) -> None:
        """Recursively delete the folder if it exists."""
        self._system.delete(self._handle, True)

    def __enter__(self) -> OwnedFolder:
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()
