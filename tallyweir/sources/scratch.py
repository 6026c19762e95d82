"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager, suppress
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from tallyweir.errors import TallyweirError
from tallyweir.functions.columns import quoted
from tallyweir.sources.files import Location, OwnedFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FIELD_BYTES = 8
_application_folders: dict[tuple[str, str], OwnedFolder] = {}
_materialization_scope: ContextVar[ExitStack | None] = ContextVar(
    "temporary_pins", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to the system temp directory."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise TallyweirError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Create a scratch folder that exists until it is removed or the process exits."""
    checkpoint_dir = get_checkpoint_dir(spark)
    app_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if app_key not in _application_folders:
        _application_folders[app_key] = folder = OwnedFolder(
            Location(spark, checkpoint_dir), "tallyweir-"
        )
        atexit.register(_remove_at_exit, folder)
    return OwnedFolder(_application_folders[app_key], f"{prefix}-")


def _remove_at_exit(folder: OwnedFolder) -> None:
    with suppress(Py4JError, ConnectionError):
        folder.remove()


@dataclass(frozen=True)
class MaterializedFrame:
    """An intermediate DataFrame on shared storage, with the metrics observed while writing it."""

    rows: DataFrame
    count: int
    size_bytes: int
    metrics: dict[str, object]
    folder: OwnedFolder


def pin(rows: DataFrame, **metrics: Column) -> MaterializedFrame:
    """Materialize a DataFrame and truncate its lineage, computing the given aggregates in the same pass.

    The result is stored as Parquet rather than as an RDD checkpoint: downstream steps benefit from
    column pruning, and the planner sees actual sizes instead of estimates that iterative joins
    would square on every iteration.
    """
    folder = create_scratch_folder(rows.sparkSession, "pinned")
    if cleanup := _materialization_scope.get():
        cleanup.enter_context(folder)
    observation = Observation()
    rows.observe(
        observation,
        F.expr("count(*) AS _count"),
        F.expr(f"{_estimated_size_sql(rows.schema)} AS _bytes"),
        *(metric.alias(name) for name, metric in metrics.items()),
    ).write.parquet(folder.path)
    observed = dict(observation.get)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    return MaterializedFrame(
        stored_df, observed.pop("_count"), observed.pop("_bytes"), observed, folder
    )


@contextmanager
def temporary_pins() -> Iterator[Callable[..., MaterializedFrame]]:
    """On exit, delete the scratch data that this thread materialized with `pin` inside the block.

    Yields a variant of `pin` for results that must outlive the block.
    """
    outer_context = copy_context()
    with ExitStack() as cleanup:
        cleanup.callback(
            _materialization_scope.reset, _materialization_scope.set(cleanup)
        )
        yield partial(outer_context.run, pin)


@contextmanager
def temporary_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query. Use for steps that materialize or collect their results."""
    with ExitStack() as cleanup:
        if spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "false":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
            cleanup.callback(spark.conf.set, _SHUFFLE_CLEANUP_SETTING, "false")
        yield


def _estimated_size_sql(schema: StructType) -> str:
    """Build an aggregate that estimates in-memory size in bytes. A SQL string needs one JVM call instead of dozens."""
    size_exprs = [f"{_FIELD_BYTES * (len(schema) + 1)}L"]
    for field in schema:
        if isinstance(
            field.dataType, (ArrayType, MapType, StructType, StringType, BinaryType)
        ):
            size_exprs.append(
                f"coalesce({_field_size_sql(quoted(field.name), field.dataType)}, 0)"
            )
    return f"coalesce(sum({' + '.join(size_exprs)}), 0)"


def _field_size_sql(column: str, data_type: DataType) -> str:
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"{_FIELD_BYTES}L * array_size({column})"
    return f"octet_length({column if isinstance(data_type, (StringType, BinaryType)) else f'to_json({column})'})"
