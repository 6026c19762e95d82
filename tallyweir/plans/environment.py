"""The schema, tables and intermediate folders of an environment such as dev, test or prod."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tallyweir import settings
from tallyweir.errors import MissingTableError
from tallyweir.plans.editions import VersionedSchema
from tallyweir.plans.run_log import RunLog
from tallyweir.sources.catalog import Schema, Table
from tallyweir.sources.files import Location
from tallyweir.sources.folders import Folder

SCHEMA_PREFIX = "tallyweir_"

STAGING_FOLDER = "raw_data"
PROCESSED_FOLDER = "clean_data"
MAIN_TABLE = "processed_data"
SUMMARY_TABLE = "data_summary"


class Environment:
    """The storage locations that one environment's jobs read and write, rooted at `<root>/<name>`.

    Instantiation has no side effects; the schemas and folders are created by the first load.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str | None = None,
        schema_prefix: str = SCHEMA_PREFIX,
        staging_path: str | None = None,
        processed_path: str | None = None,
    ):
        self.spark = spark
        self.name = name or settings.get_environment_name(spark)
        env_root = Folder(spark, f"{root}/{self.name}")
        self.schema = Schema(spark, schema_prefix + self.name)
        self.tables = env_root / "tables"
        self.staging = (
            Folder(spark, staging_path)
            if staging_path
            else env_root / f"staging/{STAGING_FOLDER}"
        )
        self.processed = (
            Folder(spark, processed_path)
            if processed_path
            else env_root / f"processed/{PROCESSED_FOLDER}"
        )
        self.live = VersionedSchema(
            Schema(spark, f"{self.schema.name}_live"), env_root / "live"
        )
        self.run_log = RunLog(env_root / "run_log")
        self.reports = env_root / "reports"
        self.streamed = env_root / "streamed"
        self.checkpoints = f"{env_root.path}/checkpoints"

    def create_schema(self) -> None:
        """Create the catalog schema if it does not exist."""
        self.schema.create(self.tables.path)

    def find_table(self, name: str) -> Table | None:
        """Return the named table, or None if it exists in neither the catalog nor storage.

        A session without a metastore starts with an empty catalog, so existing files are re-registered.
        """
        table = self.schema.table(name)
        folder = self.tables / name
        if table.exists():
            return table
        if not folder.exists():
            return None
        if folder.finished_at() is None:
            raise MissingTableError(f"{folder.path} is only half written")
        self.create_schema()
        formats = {
            file.rpartition(".")[2]
            for file in folder.children()
            if file.startswith("part-")
        }
        table.register(folder.path, min(formats, default=None))
        return table

    def replace_table(self, name: str, replacement: Table, file_format: str) -> None:
        """Replace the named table with a managed table from this schema, regardless of who created or altered it."""
        table = self.schema.table(name)
        folder = self.tables / name
        table.drop()
        if folder.exists():
            # Spark cannot create a managed table at a location that contains orphaned files.
            path = Location(self.spark, folder.path).path
            replacement.read().write.saveAsTable(
                table.name, file_format, "overwrite", path=path
            )
            replacement.drop()
        else:
            self.spark.sql(f"ALTER TABLE {replacement.name} RENAME TO {table.name}")
