"""Predefined queries that run the corpus operators on a directory of Parquet tables.

Each query takes `(spark, data_dir)`, applies one operator to a full table, and returns a per-row summary
of its output. The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id,
quality, toxic), `embeddings` (vec_id, embedding) and `benchmark` (item_id, text). Where a result, or its
exact columns, can be expressed in plain SQL, a constant next to the function holds the DuckDB reference query.
"""

from __future__ import annotations

import hashlib
import os
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.llm.batches import map_chunks, configure_text_batches
from tallyweir.llm.decontamination import find_leaks
from tallyweir.llm.labelled import assign_fold
from tallyweir.llm.language_id import fit_languages, identify_languages
from tallyweir.llm.language_model import score_corpus
from tallyweir.llm.licence_templates import BASE_TEMPLATES
from tallyweir.llm.licences import scan_licences
from tallyweir.llm.near_duplicates import near_duplicates
from tallyweir.llm.pieces import PieceModel, encode_texts
from tallyweir.llm.quality import fit_quality, score_quality
from tallyweir.llm.runs import lengths_to_bounds
from tallyweir.llm.sharding import hilbert_shards
from tallyweir.llm.shingles import SimilarityConfig
from tallyweir.llm.top_k import top_k
from tallyweir.llm.toxicity import fit_toxicity, score_toxicity
from tallyweir.operators.lookup import lookup_join
from tallyweir.queries.support import read_table
from tallyweir.sources.scratch import pin

SHARDS = 40
ROW_OVERHEAD_BYTES = 16
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configure the session's batch sizes for long texts and read the `documents` table."""
    configure_text_batches(spark)
    return read_table(spark, data_dir, "documents")


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the default SentencePiece model from `tokenizer_dir`, falling back to the `TOKENIZER_DIR` env variable."""
    return PieceModel.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def parse_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's `text` into `question` and `answer`. The answer is the last sentence, if there are several."""
    question = F.regexp_extract("text", r"(?s)\A(.*[.?!]\s)\s*\S", 1)
    question = F.when(question != "", question).otherwise(F.col("text"))
    answer = F.substr("text", F.length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by integer inner product for each vector whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_k(embeddings.where(F.col("vec_id") % 100 == 0), embeddings, k=10)


NEAREST_EMBEDDINGS_SQL = """
WITH usable AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 40 shards of equal row count, ordered by language, source and size."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    size = F.octet_length(text).cast("long") + ROW_OVERHEAD_BYTES
    metadata = read_documents(spark, data_dir).select(
        "doc_id",
        size.alias("size"),
        F.crc32(text).alias("text_crc32"),
        "lang",
        "source",
    )
    return hilbert_shards(
        pin(metadata).rows, ["lang", "source", "size"], SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with SHA-256 digests of the ids and the decoded text."""
    model = load_piece_model()

    # Spark re-evaluates the encoder for each UDF that reads its ids, so compute all outputs in a single UDF.
    def compute_digests(id_lists: pa.ListArray) -> pa.StructArray:
        lengths = id_lists.value_lengths().cast(pa.int64())
        ids = id_lists.flatten().to_numpy().astype("<u4")
        bounds = lengths_to_bounds(lengths.to_numpy())
        hashes = pa.array(
            [
                hashlib.sha256(ids[start:end]).hexdigest()
                for start, end in pairwise(bounds)
            ]
        )
        return pa.StructArray.from_arrays(
            [lengths, hashes, model.decode(id_lists)],
            ["n_tokens", "ids_sha256", "text"],
        )

    digest = map_chunks(
        compute_digests,
        F.col("token_ids"),
        "struct<n_tokens: long, ids_sha256: string, text: string>",
    )
    with_digests = encode_texts(read_documents(spark, data_dir), model).withColumn(
        "digest", digest
    )
    decoded_sha256 = F.sha2("digest.text", 256).alias("decoded_sha256")
    return with_digests.select(
        "doc_id", "digest.n_tokens", "digest.ids_sha256", decoded_sha256
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component at 80% Jaccard similarity on two-word shingles."""
    return near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


# Split on ASCII whitespace and lowercase ASCII letters.
_SPACED_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
)"""

NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, {_SPACED_WORDS_SQL} AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest(words[:greatest(len(words) - 1, 1)]) || ' ' || coalesce(unnest(words[2:]), '') AS shingle
    FROM worded
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlapping AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM overlapping JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of one fifth of the ids from training."""
    documents = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    model = fit_quality(documents, labels.where(~_is_held_out()))
    return _select_predictions(
        score_quality(documents, model), F.col("quality_score"), QUALITY_THRESHOLD
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a class-based trigram model trained on six of seven folds."""
    scores = score_corpus(
        read_documents(spark, data_dir), train=assign_fold("doc_id", 7) != 2
    ).scores
    return scores.withColumn("trained", ~F.col("trained")).withColumnRenamed(
        "trained", "held_out"
    )


UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_SPACED_WORDS_SQL}, ' end')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS types FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (train_tokens + types + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, with the count and position range of its base template matches."""

    def join_labels(notices: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(notices["label"])), ",")

    scanned = scan_licences(read_documents(spark, data_dir))
    base_notices = F.filter(
        "licences", lambda notice: notice.template < len(BASE_TEMPLATES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices["first_word"]).alias("first_word"),
        F.array_max(base_notices["first_word"]).alias("last_word"),
        join_labels(base_notices).alias("base_labels"),
        join_labels(F.col("licences")).alias("labels"),
        F.coalesce(F.array_max("licences.score"), F.lit(0.0)).alias("score"),
    )


BASE_PHRASES_SQL = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words FROM documents
), triples AS (
    SELECT doc_id, unnest(range(len(words))) AS place,
           unnest(words) AS a, unnest(words[2:]) AS b, unnest(words[3:]) AS c
    FROM worded
), places AS (
    SELECT doc_id, place, CASE
        WHEN a = 'cc' AND b = 'by' THEN 'cc-by'
        WHEN a = 'general' AND b = 'public' AND c = 'license' THEN 'gpl'
        WHEN a = 'all' AND b = 'rights' AND c = 'reserved' THEN 'reserved'
    END AS label FROM triples WHERE label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one fifth of the ids from training."""
    documents = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    model = fit_toxicity(documents, labels.where(~_is_held_out()))
    return _select_predictions(
        score_toxicity(documents, model), F.col("toxicity_score"), TOXICITY_THRESHOLD
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using filters fitted on two thirds of the documents."""
    documents = read_documents(spark, data_dir)
    held_out = assign_fold("doc_id", 3) == 1
    predictions = identify_languages(
        documents, fit_languages(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the item count and the maximum scores and overlaps."""
    documents = read_documents(spark, data_dir)
    leaks = find_leaks(
        documents, parse_benchmark_items(read_table(spark, data_dir, "benchmark"))
    )
    metric_columns = ("bm25", "question_overlap", "answer_overlap")
    leak_stats = leaks.groupBy("doc_id").agg(
        F.count_distinct("item_id").alias("n_items"),
        *(F.max(name).alias(name) for name in metric_columns),
    )
    return lookup_join(
        documents.select("doc_id"), leak_stats, ["doc_id"], "left"
    ).select(
        "doc_id",
        F.col("bm25").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        *metric_columns,
    )


def _is_held_out() -> Column:
    return assign_fold("doc_id", 5) == 0


def _select_predictions(
    scored: DataFrame, score: Column, threshold: float
) -> DataFrame:
    predicted = (score >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score"), predicted
    )
