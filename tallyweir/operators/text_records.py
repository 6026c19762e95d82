"""Parse raw text records into typed columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.columns import concat_flagged_names
from tallyweir.functions.parsing import (
    parse_double,
    parse_integer,
    parse_timestamp,
    trim_to_null,
)

Parser = Callable[[Column], Column]

RECORD_PARSERS: Mapping[str, Parser] = {
    "id": parse_integer,
    "timestamp": parse_timestamp,
    "value": parse_double,
    "category": lambda text: text,
}


def parse_lines(
    raw_df: DataFrame, parsers: Mapping[str, Parser] = RECORD_PARSERS
) -> DataFrame:
    """Parse each field, listing failures in `bad_columns` and keeping the raw text of invalid rows in `delivered`.

    Empty fields become null and are valid. Fields that fail to parse become null and are flagged.
    """
    parsed_df = raw_df.withColumns(
        {
            "delivered": F.struct(*parsers),
            **{
                name: parse(trim_to_null(F.col(name)))
                for name, parse in parsers.items()
            },
        }
    )
    parse_failed = {
        name: F.col(name).isNull() & trim_to_null(F.col("delivered")[name]).isNotNull()
        for name in parsers
    }
    flagged_df = parsed_df.withColumn("bad_columns", concat_flagged_names(parse_failed))
    return flagged_df.withColumn(
        "delivered", F.when(F.col("bad_columns") != "", F.col("delivered"))
    )
