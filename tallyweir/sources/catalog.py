"""Schemas, managed tables, external tables and views in the session catalog.

Table names are always schema-qualified, so jobs never change the session's current schema and
interfere with concurrent jobs.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyweir.errors import SchemaMismatchError, verify_equal
from tallyweir.functions.columns import quoted
from tallyweir.sources.files import Location

_PLAIN_FORMATS = ("parquet", "orc", "avro", "json", "csv", "text", "hive")


def require_same_columns(
    table_name: str, existing_schema: StructType, new_schema: StructType
) -> None:
    """Raise `SchemaMismatchError` listing any name or type differences. Column order and nullability are ignored."""
    existing_types = {
        field.name: field.dataType.simpleString() for field in existing_schema
    }
    new_types = {field.name: field.dataType.simpleString() for field in new_schema}
    differences = [
        f"{name} is {existing_types.get(name, 'absent')} but would become {new_types.get(name, 'absent')}"
        for name in {**existing_types, **new_types}
        if existing_types.get(name) != new_types.get(name)
    ]
    if differences:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(differences)}")


def quote_sql_string(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def list_schemas(spark: SparkSession) -> list[str]:
    """Return the names of all schemas in the current catalog."""
    return [row[0] for row in spark.sql("SHOW SCHEMAS").collect()]


@dataclass(frozen=True)
class Schema:
    """A reference to a catalog schema that may not exist yet."""

    spark: SparkSession
    name: str

    def exists(self) -> bool:
        return self.spark.catalog.databaseExists(quoted(self.name))

    def create(self, location: str | None = None) -> None:
        """Create the schema if it does not exist. Its managed tables are stored under `location`."""
        location_clause = f" LOCATION {quote_sql_string(location)}" if location else ""
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quoted(self.name)}{location_clause}"
        )

    def drop(self, with_tables: bool = False) -> None:
        """Drop the schema if it exists. Dropping a non-empty schema fails unless `with_tables` is set."""
        mode = "CASCADE" if with_tables else "RESTRICT"
        self.spark.sql(f"DROP SCHEMA IF EXISTS {quoted(self.name)} {mode}")

    def table_names(self) -> list[str]:
        """Return the sorted names of the schema's tables and views."""
        tables = self.spark.sql(f"SHOW TABLES IN {quoted(self.name)}").collect()
        return sorted(row.tableName for row in tables if not row.isTemporary)

    def table(self, name: str) -> Table:
        """Return a reference to the named table in this schema."""
        return Table(self.spark, f"{quoted(self.name)}.{quoted(name)}")


@dataclass(frozen=True)
class Table:
    """A reference to a catalog table or view that may not exist yet.

    Writes use the session's `spark.sql.sources.default` format, which defaults to Parquet.
    """

    spark: SparkSession
    name: str

    def exists(self) -> bool:
        """Return whether the table exists. A missing schema returns False; other errors propagate."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def overwrite(self, df: DataFrame, replace_schema: bool = False) -> None:
        """Overwrite a managed table. Schema changes are rejected unless `replace_schema` is set.

        Parquet overwrites are not atomic: Spark deletes the existing data first. Use `VersionedSchema`
        for tables that are read during a load.
        """
        if not replace_schema and self.exists():
            require_same_columns(self.name, self.read().schema, df.schema)
        df.write.saveAsTable(
            self.name, mode="overwrite", overwriteSchema=replace_schema
        )

    def create_verified(self, df: DataFrame, file_format: str | None = None) -> int:
        """Create a managed table, verify its row count by reading it back, and return the count."""
        observation = Observation()
        df.observe(observation, F.count("*").alias("rows")).write.saveAsTable(
            self.name, file_format
        )
        verify_equal(
            f"rows in {self.name}", observation.get["rows"], self.read().count()
        )
        return observation.get["rows"]

    def create_external(self, df: DataFrame, path: str) -> None:
        """Create an external table in an empty folder. Its files are retained when the table is dropped."""
        df.write.saveAsTable(self.name, path=Location(self.spark, path).path)

    def register(self, path: str, file_format: str | None = None) -> None:
        """Register existing files as an external table without rewriting them."""
        self.spark.catalog.createTable(
            self.name, Location(self.spark, path).path, file_format
        )

    def point_at(self, select_sql: str) -> None:
        """Create or update a view from `select_sql`. An existing view is altered in place so it stays available."""
        if not self.exists():
            try:
                self.spark.sql(f"CREATE VIEW {self.name} AS {select_sql}")
                return
            except AnalysisException as error:
                if error.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
                    raise
        self.spark.sql(f"ALTER VIEW {self.name} AS {select_sql}")

    def drop(self) -> None:
        """Drop the table if it exists. An external table's files are retained."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def details(self) -> dict:
        """Return the table's catalog metadata, such as its `type` and `provider` (format)."""
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
        )

    def history(self) -> DataFrame | None:
        """Return the table's change history, or None if its format does not support history."""
        # Skip built-in formats: Spark would log a misleading error for the unsupported DESCRIBE HISTORY.
        if self.details().get("provider", "").lower() in _PLAIN_FORMATS:
            return None
        try:
            return self.spark.sql(f"DESCRIBE HISTORY {self.name}")
        except AnalysisException:
            return None
