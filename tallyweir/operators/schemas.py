"""Schema inspection and validation. Uses metadata only and reads no rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    CharType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from tallyweir.records import RECORD_TYPE_FAMILIES
from tallyweir.sources.frames import create_report_df

_TYPE_FAMILIES = {
    "integer": (IntegralType,),
    "float": (FloatType, DoubleType),
    "text": (StringType, CharType, VarcharType),
    "timestamp": (TimestampType, TimestampNTZType),
    "date": (DateType,),
    "boolean": (BooleanType,),
    "list": (ArrayType,),
    "struct": (StructType,),
}


def get_type_family(data_type: DataType) -> str:
    """Return the family of a data type, ignoring width and time zone."""
    return next(
        (
            family
            for family, types in _TYPE_FAMILIES.items()
            if isinstance(data_type, types)
        ),
        "other",
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its ordinal position, data type and nullability."""
    rows = [
        (ordinal, field.name, field.dataType.simpleString(), field.nullable)
        for ordinal, field in enumerate(df.schema, start=1)
    ]
    return create_report_df(
        df.sparkSession,
        rows,
        "ordinal int, column_name string, data_type string, nullable boolean",
    )


def validate_schemas(
    spark: SparkSession,
    schemas: Mapping[str, StructType],
    expected: Mapping[str, str] = RECORD_TYPE_FAMILIES,
) -> DataFrame:
    """Return the validation `status` of every expected or actual column in each table."""
    rows = []
    for table, schema in schemas.items():
        actual = {
            field.name: (ordinal, get_type_family(field.dataType))
            for ordinal, field in enumerate(schema, start=1)
        }
        for name in {**actual, **expected}:
            ordinal, family = actual.get(name, (None, None))
            rows.append(
                (
                    table,
                    name,
                    ordinal,
                    expected.get(name),
                    family,
                    _get_match_status(expected.get(name), family),
                )
            )
    return create_report_df(
        spark,
        rows,
        "table_name string, column_name string, ordinal int, expected_kind string, actual_kind string, status string",
    )


def _get_match_status(expected_family: str | None, actual_family: str | None) -> str:
    if actual_family is None:
        return "missing"
    if expected_family is None:
        return "unexpected"
    return "ok" if expected_family == actual_family else "wrong_type"
