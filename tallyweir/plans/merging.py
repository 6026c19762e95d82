"""Idempotent merges of deliveries into keyed Parquet tables, safe to retry after a partial failure."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.errors import SchemaMismatchError
from tallyweir.functions.columns import null_as_false
from tallyweir.operators.lookup import lookup_join
from tallyweir.sources.divided import DividedTable
from tallyweir.sources.folders import Folder
from tallyweir.sources.frames import create_report_df
from tallyweir.sources.scratch import MaterializedFrame, pin, temporary_pins

CHANGED_BY = "changed_by"
APPLIED_TABLE = "applied_deliveries"

PartitionValues = Collection[int | None]


def apply_once(
    tables: Folder, table_name: str, delivery_id: str, apply_fn: Callable[[], None]
) -> bool:
    """Apply a delivery and record it in `applied_deliveries`, skipping it if already recorded for the table.

    Returns True if the delivery was applied and False if it was skipped.
    """
    entry = (
        tables
        / APPLIED_TABLE
        / f"entry={table_name}-{sha256(delivery_id.encode()).hexdigest()}"
    )
    if entry.finished_at() is not None:
        return False
    apply_fn()
    entry.write(
        create_report_df(
            tables.spark,
            [(table_name, delivery_id)],
            "table_name string, delivery string",
        )
    )
    return True


@dataclass(frozen=True)
class KeyedTable(DividedTable):
    """A table partitioned by a function of its `keys`. `changed_by` records the delivery that last changed each row.

    Concurrent writers are not supported.
    """

    keys: Sequence[str]

    def read(self) -> DataFrame:
        """Read all rows, excluding the partition column and `changed_by`."""
        return super().read().drop(CHANGED_BY)

    @temporary_pins()
    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        delivery_id: str,
        origin: MaterializedFrame | None = None,
    ) -> None:
        """Upsert `updates_df`, using `merge_fn` to combine the existing and incoming rows for each key.

        Only partitions that contain a matching key are rewritten; rows for other partitions are appended.
        Keys already updated by this delivery are skipped, so retry a failed delivery before applying another.
        `merge_fn` must process each key independently and must not add or drop keys.

        If `updates_df` is only a selection from a materialized frame, pass that frame as `origin` to avoid
        materializing it again. Its `touched` metric must list the partitions affected by the updates.
        """
        incoming = (
            replace(origin, rows=updates_df) if origin else self._measured(updates_df)
        )
        target_schema = _with_changed_by(updates_df, delivery_id).schema
        combined_df = incoming.rows
        touched = incoming.metrics["touched"]
        matched = None
        matched_partitions = []
        applied_count = 0
        if existing_partitions := self.existing(touched):
            is_applied = F.col(CHANGED_BY) == delivery_id
            matched_df = self._by_keys(
                self.read_partitions(existing_partitions, target_schema),
                incoming,
                "semi",
            )
            matched = self._measured(matched_df, done=F.count_if(is_applied))
            combined_df = combined_df.unionByName(matched.rows.drop(CHANGED_BY))
            matched_partitions = matched.metrics["touched"]
            if applied_count := matched.metrics["done"]:
                combined_df = lookup_join(
                    combined_df,
                    matched.rows.where(is_applied),
                    self.keys,
                    "anti",
                    matched.size_bytes,
                )
        merged_df = _with_changed_by(merge_fn(combined_df), delivery_id)
        if touched and not applied_count:
            self._store(merged_df, touched, matched_partitions, replaced=matched)
        else:
            # On a retry, the partitions left to write are only known once the result is materialized.
            # Evaluate it even when empty, because callers may be observing metrics on it.
            self._measure_and_store(merged_df, matched_partitions)

    @temporary_pins()
    def put(self, rows: DataFrame, delivery_id: str) -> None:
        """Upsert rows by key, rewriting only the affected partitions."""
        self._measure_and_store(_with_changed_by(rows, delivery_id))

    def _measure_and_store(
        self, rows: DataFrame, matched_partitions: PartitionValues | None = None
    ) -> None:
        updates = self._measured(rows)
        self._store(
            updates.rows,
            updates.metrics["touched"],
            matched_partitions,
            replaced=updates,
        )

    def _store(
        self,
        rows: DataFrame,
        touched: PartitionValues,
        matched_partitions: PartitionValues | None,
        replaced: MaterializedFrame | None,
    ) -> None:
        """Write rows to the `touched` partitions, rewriting `matched_partitions` to drop old rows for keys in `replaced`."""
        existing_partitions = self.existing(touched)
        if not existing_partitions:
            self._require_own_division()
        rewrite_partitions = set(touched).intersection(
            existing_partitions if matched_partitions is None else matched_partitions
        )
        append_partitions = set(existing_partitions) - rewrite_partitions
        should_append = self._lies_in(append_partitions)
        if set(touched) - append_partitions:
            overwrite_df = rows.where(~should_append)
            if rewrite_partitions:
                unchanged_df = self._by_keys(
                    self.read_partitions(rewrite_partitions, rows.schema),
                    replaced,
                    "anti",
                )
                overwrite_df = overwrite_df.unionByName(unchanged_df)
            self.overwrite_partitions(overwrite_df)
        if append_partitions:
            self.append(rows.where(should_append))
        self.create_empty(rows.schema)

    def _require_own_division(self) -> None:
        unexpected_cols = {
            name.partition("=")[0] for name in self.folder.children() if "=" in name
        } - {self.division.name}
        if unexpected_cols:
            raise SchemaMismatchError(
                f"{self.folder.path} is divided by {min(unexpected_cols)}, not by {self.division.name}"
            )

    def _measured(self, rows: DataFrame, **metrics: Column) -> MaterializedFrame:
        return pin(rows, touched=self.division.touched(), **metrics)

    def _by_keys(
        self, rows: DataFrame, lookup: MaterializedFrame, how: str
    ) -> DataFrame:
        return lookup_join(
            rows, lookup.rows.select(*self.keys), self.keys, how, lookup.size_bytes
        )

    def _lies_in(self, partitions: PartitionValues) -> Column:
        partition_expr = self.division.of_row
        is_listed = null_as_false(
            partition_expr.isin([value for value in partitions if value is not None])
        )
        return is_listed | partition_expr.isNull() if None in partitions else is_listed


def _with_changed_by(rows: DataFrame, delivery_id: str) -> DataFrame:
    return rows.withColumn(CHANGED_BY, F.lit(delivery_id))
