"""Detection of spelling variants in categorical columns."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.text import WHITESPACE
from tallyweir.operators.lookup import lookup_join
from tallyweir.sources.scratch import pin


def normal_form(text: Column) -> Column:
    """Trim whitespace, apply Unicode NFC normalization and convert to lowercase."""

    @F.pandas_udf("string")
    def normalize_and_lower(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda s: unicodedata.normalize("NFC", s).lower(), na_action="ignore"
        )

    return normalize_and_lower(F.btrim(text, F.lit(WHITESPACE)))


def find_spelling_variants(df: DataFrame, col_name: str = "category") -> DataFrame:
    """Return spellings that share a normalized form, each paired with the most frequent variant.

    Spark has no built-in Unicode normalization, so that step runs in a pandas UDF, applied only to
    the distinct spellings rather than to every row.
    """
    counts_df = (
        df.where(F.col(col_name).isNotNull())
        .groupBy(col_name)
        .agg(F.count("*").alias("record_count"))
    )
    spellings_df = pin(
        counts_df.select(
            col_name, normal_form(F.col(col_name)).alias("normal_form"), "record_count"
        )
    ).rows
    canonical_df = (
        spellings_df.groupBy("normal_form")
        .agg(
            F.count("*").alias("_spellings"),
            F.min_by(col_name, F.struct(-F.col("record_count"), col_name)).alias(
                "usual_spelling"
            ),
        )
        .where(F.col("_spellings") > 1)
    )
    return lookup_join(spellings_df, canonical_df.drop("_spellings"), ["normal_form"])
