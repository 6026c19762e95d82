"""A staging area of numbered file drops, each stored with the schema it arrived with."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from tallyweir.errors import SchemaMismatchError
from tallyweir.functions.columns import column
from tallyweir.sources.files import Location

DROP_NO = "drop_no"


def write_file_drop(df: DataFrame, staging_path: str, drop_no: int) -> None:
    """Write a file drop to the staging area. Drops are immutable, so reusing a `drop_no` raises an error."""
    df.write.parquet(f"{staging_path}/{DROP_NO}={drop_no}")


def read_file_drops(spark: SparkSession, staging_path: str) -> DataFrame:
    """Read all file drops in one scan with `drop_no` and a merged schema, filling missing columns with null.

    Schema inference reads one Parquet footer per drop, whereas Spark's `mergeSchema` reads every file's footer.
    """
    prefix = f"{DROP_NO}="
    child_names = Location(spark, staging_path).children()
    drop_numbers = sorted(
        int(name.removeprefix(prefix))
        for name in child_names
        if name.startswith(prefix)
    )
    schemas_by_drop = {
        drop_no: spark.read.parquet(f"{staging_path}/{prefix}{drop_no}").schema
        for drop_no in drop_numbers
    }
    merged_schema = StructType(
        [StructField(DROP_NO, IntegerType()), *_merge_schema_fields(schemas_by_drop)]
    )
    return (
        spark.read.schema(merged_schema)
        .parquet(staging_path)
        .select(*map(column, merged_schema.names))
    )


def _merge_schema_fields(
    schemas_by_drop: Mapping[int, StructType],
) -> list[StructField]:
    fields: dict[str, StructField] = {}
    for drop_no, schema in schemas_by_drop.items():
        for field in schema:
            expected_type = fields.setdefault(field.name, field).dataType.simpleString()
            actual_type = field.dataType.simpleString()
            if actual_type != expected_type:
                raise SchemaMismatchError(
                    f"{field.name} is {actual_type} in drop {drop_no} but {expected_type} before"
                )
    return list(fields.values())
