"""Tests for the built-in queries on the sample tables, checked against SQL, SentencePiece and held-out labels."""

from __future__ import annotations

import hashlib
import os
import zlib
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import numpy as np
import pandas as pd
import pytest
import sentencepiece

from tallyweir.llm import queries
from tallyweir.sources.scratch import pin
from tests.comparing import assert_matches_sql, connect_duckdb

QUERIES = [
    queries.near_duplicate_components,
    queries.language_model_scores,
    queries.nearest_embeddings,
    queries.document_shards,
    queries.piece_round_trip,
    queries.quality_scores,
    queries.licence_labels,
    queries.toxicity_scores,
    queries.language_predictions,
    queries.benchmark_contamination,
]
STATEMENTS = {
    queries.nearest_embeddings: queries.NEAREST_EMBEDDINGS_SQL,
    queries.near_duplicate_components: queries.NEAR_DUPLICATE_COMPONENTS_SQL,
    queries.language_model_scores: queries.UNIGRAM_SCORES_SQL,
    queries.licence_labels: queries.BASE_PHRASES_SQL,
}


@pytest.fixture(scope="module")
def result(spark, sample_dir, empty_dir):
    """Look up a query's materialized result. Queries run concurrently, since one small query leaves most cores idle."""

    def materialize(query, data_dir):
        return pin(query(spark, str(data_dir))).rows

    with ThreadPoolExecutor(4) as pool:
        futures = {
            case: pool.submit(materialize, *case)
            for case in product(QUERIES, [sample_dir, empty_dir])
        }
    return lambda query, data_dir=sample_dir: futures[query, data_dir].result()


@pytest.fixture(scope="module")
def documents(sample_dir):
    texts, labels = (
        pd.read_parquet(sample_dir / f"{name}.parquet")
        for name in ("documents", "labels")
    )
    labelled_df = texts.merge(labels, "left")
    return labelled_df.assign(
        checksum=[zlib.crc32(str(doc_id).encode()) for doc_id in labelled_df.doc_id]
    )


@pytest.fixture
def beside_documents(result, documents):
    def join_documents(query):
        df = result(query).toPandas()
        assert sorted(df.doc_id) == sorted(documents.doc_id)
        return df.merge(documents, on="doc_id")

    return join_documents


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_empty_result_with_same_schema(result, empty_dir, query):
    assert (
        result(query, empty_dir).isEmpty()
        and result(query, empty_dir).dtypes == result(query).dtypes
    )


@pytest.mark.parametrize("query", STATEMENTS)
def test_exact_columns_match_reference_sql(result, sample_dir, documents, query):
    connection = connect_duckdb(sample_dir)
    connection.register(
        "folds",
        pd.DataFrame(
            {"doc_id": documents.doc_id, "held_out": documents.checksum % 7 == 2}
        ),
    )
    assert_matches_sql(
        result(query).select(connection.sql(STATEMENTS[query]).columns),
        connection,
        STATEMENTS[query],
    )


def test_shards_are_equal_sized_hilbert_ranges(beside_documents):
    df = beside_documents(queries.document_shards).sort_values(
        ["curve_index", "doc_id"]
    )
    assert list(zip(df.shard, df.slot)) == [
        divmod(rank, len(df) // 40) for rank in range(len(df))
    ]
    expected = [(len(data) + 16, zlib.crc32(data)) for data in map(str.encode, df.text)]
    assert list(zip(df["size"], df.text_crc32)) == expected


def test_round_trip_digests_match_sentencepiece(beside_documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in beside_documents(queries.piece_round_trip).itertuples():
        ids = tokenizer.encode(row.text, add_bos=True, add_eos=True)
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (np.array(ids, "<u4"), tokenizer.decode(ids).encode())
        ]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [
            len(ids),
            *digests,
        ]


@pytest.mark.parametrize(
    "query, label, threshold",
    [(queries.quality_scores, "quality", 0.3), (queries.toxicity_scores, "toxic", 0.5)],
)
def test_classifier_halves_majority_baseline_error_on_held_out_labels(
    beside_documents, query, label, threshold
):
    df = beside_documents(query)
    assert (
        df.held_out.equals(df.checksum % 5 == 0)
        and (df.predicted == (df.score >= threshold)).all()
    )
    held_out = df[df.held_out].dropna(subset=label)
    assert (held_out.predicted != held_out[label]).sum() <= held_out[
        label
    ].value_counts().min() / 2


def test_class_model_outperforms_unigram_model_on_held_out_texts(beside_documents):
    held_out = beside_documents(queries.language_model_scores).query("held_out")
    assert (
        held_out.score > held_out.base_score
    ).mean() > 0.9 and held_out.score.sum() > 0.96 * held_out.base_score.sum()


def test_language_identification_is_accurate_on_held_out_texts(beside_documents):
    df = beside_documents(queries.language_predictions)
    assert (
        df.held_out.equals(df.checksum % 3 == 1)
        and (df.lang_pred == df.lang)[df.held_out].mean() > 0.99
    )


def test_contamination_flags_exactly_the_documents_quoting_benchmark_items(
    beside_documents, sample_dir
):
    def normalize(texts):
        return texts.str.lower().str.replace(r"\W+", " ", regex=True).str.strip()

    df = beside_documents(queries.benchmark_contamination)
    items = pd.read_parquet(sample_dir / "benchmark.parquet")
    halves = [
        half
        for item in normalize(items.text)
        for half in (item[: len(item) // 2], item[len(item) // 2 :])
    ]
    assert df.contaminated.any()
    assert list(df.contaminated) == [
        any(half in text for half in halves) for text in normalize(df.text)
    ]
