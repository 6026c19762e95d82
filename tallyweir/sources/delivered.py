"""Lossless reading of source files delivered by feeds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.sources.frames import union

# By default, Spark limits timestamps to millisecond precision, trims strings and escapes with backslashes.
_TEXT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "lineSep": "\n",
}
_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "multiLine": True,
}
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_OPTIONS = {
    "json": _TEXT_OPTIONS,
    "csv": _TEXT_OPTIONS | _CSV_OPTIONS | _PRESERVE_WHITESPACE_OPTIONS,
}
_FAIL_FAST_OPTIONS = {
    "mode": "FAILFAST",
    "ignoreCorruptFiles": False,
    "ignoreMissingFiles": False,
}


@dataclass(frozen=True)
class FileSource:
    """A file or folder in a Spark-supported format. In CSV, an empty field is null and `""` is an empty string."""

    path: str
    file_format: str
    options: Mapping[str, object] = field(default_factory=dict)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the source, failing the job on any unreadable file or malformed record."""
        # Spark treats even quoted fields as null if they match `nullValue`, so use a sentinel that never occurs.
        strict_options = {"nullValue": uuid4().hex, **_FAIL_FAST_OPTIONS}
        return spark.read.load(
            self.path, self.file_format, schema, **(strict_options | self._options())
        )

    def deliver(self, df: DataFrame) -> None:
        """Append `df` as new files to simulate an upstream delivery."""
        df.write.save(self.path, self.file_format, "append", **self._options())

    def _options(self) -> dict[str, object]:
        return _OPTIONS.get(self.file_format, {}) | dict(self.options)


def read_file_sources(
    spark: SparkSession, sources: Sequence[FileSource], schema: str
) -> DataFrame:
    """Read and union all sources, adding a `source_format` column."""
    return union(
        source.read(spark, schema).select(
            F.lit(source.file_format).alias("source_format"), "*"
        )
        for source in sources
    )
