"""Versioned tables that are published atomically for concurrent readers and support time travel.

Each publish writes a snapshot, identified by `edition`, with one new managed table per logical table.
The `current_edition` view unions the tables of one snapshot, and each logical table is a view that
selects its own rows from it. Altering that one view therefore switches all tables atomically, and
Catalyst optimizes both view layers into a plain scan. The history is an ordinary Parquet table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tallyweir.errors import MissingTableError, verify_equal
from tallyweir.functions.columns import quoted
from tallyweir.sources.catalog import Schema, Table, quote_sql_string
from tallyweir.sources.folders import Folder
from tallyweir.sources.frames import create_report_df

CURRENT_VERSION_VIEW = "current_edition"

_HISTORY_SCHEMA = (
    "operation string, restored_from int, changed_at timestamp_ntz, edition string, names array<string>, "
    "row_counts array<bigint>"
)


@dataclass(frozen=True)
class VersionedSchema:
    """A catalog schema of versioned tables and views, with the folder that stores their data and history."""

    schema: Schema
    home: Folder

    def publish(
        self, tables: Mapping[str, DataFrame], audit: Callable[..., None] | None = None
    ) -> list[int]:
        """Stage and verify the tables, publish them atomically, and return their row counts.

        `audit` receives the staged tables and may raise to reject them. With concurrent writers, the last commit wins.
        """
        snapshot_id = uuid4().hex
        self.schema.create((self.home / "tables").path)
        staged_tables = [self._table(name, snapshot_id) for name in tables]
        try:
            row_counts = [
                table.create_verified(df)
                for table, df in zip(staged_tables, tables.values())
            ]
            if audit:
                audit(*(table.read() for table in staged_tables))
        except Exception:
            for table in staged_tables:
                table.drop()
            raise
        self._switch("overwrite", None, snapshot_id, list(tables), row_counts)
        return row_counts

    def restore(self, version: int) -> None:
        """Restore an earlier version as a new version. Row counts are verified, but no data is copied."""
        entry = self._entry(version)
        for name, expected_count in zip(entry.names, entry.row_counts):
            actual_count = self._stored(name, entry.edition).count()
            verify_equal(
                f"rows of {name} in version {version}", expected_count, actual_count
            )
        self._switch("restore", version, entry.edition, entry.names, entry.row_counts)

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read a table at the given version, defaulting to the current one."""
        return (
            self.schema.table(name).read()
            if version is None
            else self._stored(name, self._entry(version).edition)
        )

    def history(self) -> DataFrame:
        """Return one row per commit, with its zero-based `version` and an `is_current` flag based on the catalog."""
        history_folder = self.home / "history"
        current_view = self.schema.table(CURRENT_VERSION_VIEW)
        if not history_folder.exists():
            raise MissingTableError(f"nothing has been published in {self.schema.name}")
        current_commit_id = (
            current_view.read().where("table_name IS NULL").first().change
            if current_view.exists()
            else None
        )
        return history_folder.read(f"{_HISTORY_SCHEMA}, change string").select(
            (F.row_number().over(Window.orderBy("changed_at", "change")) - 1).alias(
                "version"
            ),
            "*",
            F.col("change").eqNullSafe(current_commit_id).alias("is_current"),
        )

    def _switch(
        self,
        operation: str,
        restored_from: int | None,
        snapshot_id: str,
        names: Sequence[str],
        row_counts: Sequence[int],
    ) -> None:
        commit_id = uuid4().hex

        def build_select(table: str | None) -> str:
            columns = ", ".join(
                f"{'struct(*)' if name == table else 'NULL'} AS {quoted(name)}"
                for name in names
            )
            label, from_clause = (
                (
                    quote_sql_string(table),
                    f" FROM {self._table(table, snapshot_id).name}",
                )
                if table
                else ("NULL", "")
            )
            return f"SELECT '{commit_id}' AS change, {label} AS table_name, {columns}{from_clause}"

        current_view = self.schema.table(CURRENT_VERSION_VIEW)
        current_view.point_at(" UNION ALL ".join(map(build_select, [*names, None])))
        for name in names:
            self.schema.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self.schema.table(name).name} WITH SCHEMA EVOLUTION AS "
                f"SELECT {quoted(name)}.* FROM {current_view.name} WHERE table_name = {quote_sql_string(name)}"
            )
        entry = (
            operation,
            restored_from,
            datetime.now(UTC).replace(tzinfo=None),
            snapshot_id,
            names,
            row_counts,
        )
        (self.home / f"history/change={commit_id}").write(
            create_report_df(self.schema.spark, [entry], _HISTORY_SCHEMA)
        )

    def _entry(self, version: int) -> Row:
        entry = self.history().where(F.col("version") == version).first()
        if entry is None:
            raise MissingTableError(f"{self.schema.name} has no version {version}")
        return entry

    def _table(self, name: str, snapshot_id: str) -> Table:
        return self.schema.table(f"{name}_{snapshot_id}")

    def _stored(self, name: str, snapshot_id: str) -> DataFrame:
        table = self._table(name, snapshot_id)
        if not table.exists():
            raise MissingTableError(f"{table.name} has been dropped")
        self.schema.spark.catalog.refreshTable(table.name)
        return table.read()
