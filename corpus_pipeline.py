"""Five-stage pipeline from raw documents to token ids. Each stage consumes the previous stage's full output.

A stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents`,
`labels` and `benchmark` tables. All stages except the last filter rows and preserve the input schema,
regardless of column names. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.functions.columns import column
from tallyweir.llm.decontamination import drop_leaks
from tallyweir.llm.language_id import UNDETERMINED, fit_languages, identify_languages
from tallyweir.llm.near_duplicates import drop_near_duplicates
from tallyweir.llm.pieces import decode_ids, encode_texts
from tallyweir.llm.queries import (
    TOXICITY_THRESHOLD,
    parse_benchmark_items,
    load_piece_model,
    read_documents,
)
from tallyweir.llm.toxicity import fit_toxicity, score_toxicity
from tallyweir.queries.support import read_table
from tallyweir.sources.scratch import temporary_pins

MIN_LANGUAGE_SCORE = 0.4


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels and drop documents scoring >= 0.5. Null and empty texts are kept."""
    model = fit_toxicity(
        read_documents(spark, sf_dir), read_table(spark, sf_dir, "labels")
    )
    return _filter_documents(
        docs,
        lambda df: score_toxicity(df, model),
        F.col("toxicity_score") < TOXICITY_THRESHOLD,
    )


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language on at least 40% of their n-grams.

    The model is trained on rows with a language label. If there are none, every text containing a letter is kept.
    """
    language_filters = fit_languages(docs)
    if not language_filters.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    is_known_language = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("lang_score") >= MIN_LANGUAGE_SCORE
    )
    return _filter_documents(
        docs, lambda df: identify_languages(df, language_filters), is_known_language
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_leaks(
        docs, parse_benchmark_items(read_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and `round_trip` (whether the ids decode to the original text).

    Null text is encoded as an empty string. Existing columns with these three names are overwritten.
    """
    model = load_piece_model()
    decoded_df = decode_ids(encode_texts(_pack_row(docs), model), model)
    token_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "token_ids": F.col("token_ids"),
        "round_trip": F.col("decoded") == F.coalesce("text", F.lit("")),
    }
    passthrough_columns = [
        name for name in docs.columns if name.lower() not in ("text", *token_columns)
    ]
    return decoded_df.select(
        *map(_unpack_column, passthrough_columns),
        *(expr.alias(name) for name, expr in token_columns.items()),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each output is kept as Parquet in shared storage until the next is written."""
    docs = read_documents(spark, sf_dir)
    checkpoint = None
    for _, stage in STAGES:
        with temporary_pins() as materialize:
            previous_checkpoint, checkpoint = checkpoint, materialize(
                stage(spark, docs, sf_dir)
            )
        if previous_checkpoint:
            previous_checkpoint.folder.remove()
        docs = checkpoint.rows
    return docs


def _filter_documents(
    docs: DataFrame, score_fn: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    return (
        score_fn(_pack_row(docs))
        .where(condition)
        .select(*map(_unpack_column, docs.columns))
    )


def _pack_row(docs: DataFrame) -> DataFrame:
    """Select `text` and a struct of the full row, so that an operator's output cannot overwrite input columns."""
    return docs.select("text", F.struct(*map(column, docs.columns)).alias("row"))


def _unpack_column(name: str) -> Column:
    return F.col("row")[name].alias(name)
