"""Text scoring with a class-based n-gram language model trained on the corpus (Brown et al., 1992).

A token's probability is P(class | preceding classes) * P(word | class). Every word in the training
texts is counted and assigned a class; the vocabulary is never truncated, collected or broadcast.

1. The texts are read once and tokenized into blocks, each with a local vocabulary. All later shuffles
   carry one row per block and word, so even the most frequent word is not a hot key.
2. The most frequent words (the *anchors*) are clustered with the exchange algorithm. Their bigrams are
   counted over all texts, in a matrix whose size is bounded by the config.
3. All other words are assigned in one parallel exchange step, based on the classes of their neighbours.
4. The blocks are joined with the vocabulary, and the resulting class n-grams are counted and scored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.columns import column, null_as_false
from tallyweir.llm.batches import map_chunks, iter_chunks, sanitize_text
from tallyweir.llm.exchange import (
    count_class_bigrams,
    exchange_classes,
    gain_per_neighbour,
)
from tallyweir.llm.runs import (
    lengths_to_bounds,
    byte_runs,
    change_mask,
    element_run_ids,
    reduce_runs,
    to_binaries,
    to_lists,
)
from tallyweir.llm.words import TokenizedTexts, tokenize_on_whitespace
from tallyweir.sources.frames import create_report_df
from tallyweir.sources.scratch import pin, temporary_pins, temporary_shuffles

_BLOCK_SCHEMA = (
    "ids array<long>, trained array<boolean>, lengths array<long>, words array<string>, counts array<long>, "
    "tokens binary"
)
_VOCABULARY_SCHEMA = "word string, count long, word_class int"
_SEQUENCE_SCHEMA = (
    "id long, trained boolean, known_words long, log_counts double, classes binary"
)
_MAX_CELLS = 1 << 22


@dataclass(frozen=True)
class ClassModelConfig:
    """Hyperparameters of the class-based language model.

    Transition probabilities of each order are smoothed towards the next lower order with a prior weight
    of `prior_tokens` observations, then interpolated with the class unigram distribution with weight
    `unigram_share`. Emissions use add-one smoothing. `block_bytes` is the amount of text per block and
    affects only how the work is partitioned.
    """

    classes: int = 32
    order: int = 3
    anchors: int = 1024
    sweeps: int = 12
    prior_tokens: float = 500.0
    unigram_share: float = 0.1
    block_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if min(self.classes, self.anchors) < 1 or self.order < 2 or self.states > 256:
            raise ValueError(
                "need 1 to 254 classes, an anchor, and an order of 2 or more"
            )
        if max(self.states**self.order, self.anchors**2) > _MAX_CELLS:
            raise ValueError(
                f"the tables of class n-grams and anchor bigrams may have {_MAX_CELLS} cells each"
            )

    @property
    def unassigned(self) -> int:
        """The class id of out-of-vocabulary words and, during clustering, of words not yet assigned."""
        return self.classes

    @property
    def end(self) -> int:
        """The class id of the end-of-sequence (EOS) token, also used as padding before the first word."""
        return self.classes + 1

    @property
    def states(self) -> int:
        return self.classes + 2


class ScoredCorpus(NamedTuple):
    """Document scores, the vocabulary (`count` and `word_class` per word) and class transition probabilities."""

    scores: DataFrame
    vocabulary: DataFrame
    transitions: np.ndarray


def score_corpus(
    docs: DataFrame,
    train: Column | None = None,
    config: ClassModelConfig = ClassModelConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ScoredCorpus:
    """Train on the rows where `train` is true (all by default), then score every row.

    Texts are split on ASCII whitespace, with A to Z lowercased and one EOS token appended. `scores` has
    the integer id, `trained`, `n_tokens`, `n_known`, `train_tokens`, the log10 probabilities `base_score`
    (from a unigram model with add-one smoothing) and `score`, and `perplexity`. Both models give an
    out-of-vocabulary word the same probability, so gibberish never scores well.

    A null or empty text consists of only the EOS token. Duplicate rows and rows with a null id are scored
    and trained on like any other; a null `train` is treated as false. Without training rows all scores
    are 0, and empty input gives an empty result. Other columns are ignored.
    """
    texts = docs.select(
        column(id_column).cast("long").alias("id"),
        (F.lit(True) if train is None else null_as_false(train)).alias("trained"),
        sanitize_text(text_column).alias("text"),
    )
    with temporary_pins() as retain, temporary_shuffles(docs.sparkSession):
        blocks_df = pin(_tokenize_into_blocks(texts, config.block_bytes)).rows
        vocabulary_df = retain(_cluster_vocabulary(blocks_df, config)).rows
        sequences_df = retain(_class_sequences(blocks_df, vocabulary_df, config)).rows

    def iter_ngram_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            _encode_ngrams(*byte_runs(chunk["classes"]), config.end, config.order)
            for chunk in iter_chunks(batches, "classes")
        )

    counts = _count_cells(
        sequences_df.where("trained").select("classes"),
        iter_ngram_ids,
        (config.states,) * config.order,
    )
    token_counts = counts.reshape(-1, config.states).sum(axis=0)
    type_counts = np.zeros(config.states)
    for word_class, num_words in vocabulary_df.groupBy("word_class").count().collect():
        type_counts[word_class] = num_words
    type_counts[[config.unassigned, config.end]] = 1, token_counts[config.end] > 0
    transitions = _smooth_transitions(counts, token_counts + type_counts, config)
    return ScoredCorpus(
        _scores(
            sequences_df, transitions, token_counts, type_counts, config, id_column
        ),
        vocabulary_df,
        transitions,
    )


def _tokenize_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block with its documents, local vocabulary, training word counts and token ids."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, limit=block_bytes):
            words = tokenize_on_whitespace(chunk["text"])
            counts = np.bincount(
                _filter_training_docs(words, chunk["trained"]).ids,
                minlength=len(words.vocabulary),
            )
            list_values = [
                chunk["id"],
                chunk["trained"],
                words.lengths,
                words.vocabulary.cast(pa.string()),
                counts,
            ]
            # Split into byte planes, the token ids compress to less than half the size.
            tokens = zstandard.compress(
                words.ids.view(np.uint8).reshape(-1, 4).T.tobytes(), 1
            )
            arrays = [
                *(to_lists(values, [0, len(values)]) for values in list_values),
                pa.array([tokens]),
            ]
            yield pa.record_batch(
                arrays, ["ids", "trained", "lengths", "words", "counts", "tokens"]
            )

    return texts.mapInArrow(pack_blocks, _BLOCK_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _unpack_block(
    blocks: pa.RecordBatch | pa.Table, row_idx: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's decompressed token ids and document offsets."""
    planes = np.frombuffer(
        zstandard.decompress(blocks["tokens"][row_idx].as_py()), np.uint8
    ).reshape(4, -1)
    return np.frombuffer(planes.T.tobytes(), np.int32), lengths_to_bounds(
        blocks["lengths"][row_idx].values.to_numpy()
    )


def _filter_training_docs(
    words: TokenizedTexts, is_training: pa.Array
) -> TokenizedTexts:
    mask = np.asarray(is_training, bool)
    return TokenizedTexts(
        words.vocabulary,
        words.ids[np.repeat(mask, words.lengths)],
        lengths_to_bounds(words.lengths[mask]),
    )


def _iter_training_words(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenizedTexts]:
    for blocks in batches:
        for row_idx in range(len(blocks)):
            words = TokenizedTexts(
                blocks["words"][row_idx].values, *_unpack_block(blocks, row_idx)
            )
            yield _filter_training_docs(words, blocks["trained"][row_idx].values)


def _cluster_vocabulary(blocks_df: DataFrame, config: ClassModelConfig) -> DataFrame:
    """Cluster the training vocabulary and return each word with its count and class."""
    block_counts_df = blocks_df.select(F.inline(F.arrays_zip("words", "counts"))).where(
        "counts > 0"
    )
    word_counts_df = block_counts_df.groupBy(F.col("words").alias("word")).agg(
        F.sum("counts").alias("count")
    )
    top_words = word_counts_df.orderBy(F.desc("count"), "word").take(config.anchors)
    anchors = pa.array([row.word for row in top_words], pa.string())
    non_anchor_id = len(anchors)
    eos_id = len(anchors) + 1
    training_df = blocks_df.select("trained", "lengths", "words", "tokens")

    def iter_bigram_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            _encode_ngrams(
                words.places_in(anchors, non_anchor_id), words.bounds, eos_id, 2
            )
            for words in _iter_training_words(batches)
        )

    counts = _count_cells(training_df, iter_bigram_ids, (eos_id + 1, eos_id + 1))
    assignments = exchange_classes(
        counts, config.classes, fixed=2, sweeps=config.sweeps
    )
    gains = gain_per_neighbour(
        count_class_bigrams(counts, assignments, config.states), config.classes
    )

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one row per block and non-anchor word, with two bytes per occurrence: the previous and next class."""
        for words in _iter_training_words(batches):
            anchor_ids = words.places_in(anchors, non_anchor_id)
            padded = np.insert(anchor_ids, words.bounds, eos_id)
            word_ids = words.ids[anchor_ids == non_anchor_id]
            positions = np.flatnonzero(padded == non_anchor_id)[np.argsort(word_ids)]
            classes = assignments.astype(np.uint8)[padded]
            occurrences = np.bincount(word_ids)
            present_ids = np.flatnonzero(occurrences)
            contexts = np.column_stack(
                [classes[positions - 1], classes[positions + 1]]
            ).ravel()
            arrays = [
                words.vocabulary.take(present_ids),
                to_binaries(contexts, 2 * lengths_to_bounds(occurrences[present_ids])),
            ]
            yield pa.record_batch(arrays, ["word", "around"])

    contexts_df = training_df.mapInArrow(extract_contexts, "word string, around binary")
    sorted_contexts_df = contexts_df.repartition("word").sortWithinPartitions("word")
    non_anchors_df = sorted_contexts_df.mapInArrow(
        lambda batches: _exchange_step(batches, gains), _VOCABULARY_SCHEMA
    )
    anchor_rows = [
        (*row, int(word_class)) for row, word_class in zip(top_words, assignments)
    ]
    return non_anchors_df.union(
        create_report_df(
            blocks_df.sparkSession, anchor_rows, _VOCABULARY_SCHEMA
        ).coalesce(1)
    )


def _exchange_step(
    batches: Iterator[pa.RecordBatch], gains: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Assign each word its highest-gain class. Input is sorted by word, so only a chunk's last word carries over."""
    width = len(gains)
    words, context_counts = pa.array([], pa.string()), np.zeros((0, width), np.int64)

    def assign_classes(completed: slice) -> pa.RecordBatch:
        best_classes = (
            (context_counts[completed] @ gains).round(9).argmax(axis=1).astype(np.int32)
        )
        return pa.record_batch(
            [
                words[completed],
                context_counts[completed].sum(axis=1) // 2,
                best_classes,
            ],
            ["word", "count", "word_class"],
        )

    for chunk in iter_chunks(batches, "around"):
        combined_words = pa.concat_arrays([words, chunk["word"].cast(pa.string())])
        word_ids = combined_words.dictionary_encode().indices.to_numpy()
        contexts, bounds = byte_runs(chunk["around"])
        flat_indices = (
            word_ids[len(words) :].astype(np.int64)[element_run_ids(bounds)] * width
            + contexts
        )
        flat_indices[1::2] += width // 2
        carryover, context_counts = context_counts, np.bincount(
            flat_indices, minlength=(word_ids[-1] + 1) * width
        ).reshape(-1, width)
        context_counts[: len(carryover)] += carryover
        words = combined_words.filter(change_mask(word_ids))
        yield assign_classes(slice(-1))
        words, context_counts = words[-1:], context_counts[-1:]
    yield assign_classes(slice(None))


def _class_sequences(
    blocks_df: DataFrame, vocabulary_df: DataFrame, config: ClassModelConfig
) -> DataFrame:
    """Return each document's in-vocabulary word count, sum of `log10(count + 1)` and class ids (one byte per word)."""

    def encode_block(block: pa.Table, entries: pa.Table) -> pa.Table:
        token_ids, bounds = _unpack_block(block, 0)
        word_ids = entries["place"].to_numpy()
        vocab_size = token_ids.max(initial=0) + 1
        counts = np.zeros(vocab_size)
        classes = np.full(vocab_size, config.unassigned, np.uint8)
        counts[word_ids], classes[word_ids] = (
            entries["count"].to_numpy(),
            entries["word_class"].to_numpy(),
        )
        return pa.table(
            {
                "id": block["ids"][0].values,
                "trained": block["trained"][0].values,
                "known_words": reduce_runs(
                    np.add, (counts > 0)[token_ids], bounds, np.int64
                ),
                "log_counts": reduce_runs(
                    np.add, np.log10(counts + 1)[token_ids], bounds
                ),
                "classes": to_binaries(classes[token_ids], bounds),
            }
        )

    block_words_df = blocks_df.select(
        F.col("block").alias("asking"), F.posexplode("words").alias("place", "word")
    )
    vocab_by_block = (
        block_words_df.join(vocabulary_df, "word").drop("word").groupBy("asking")
    )
    return (
        blocks_df.drop("words", "counts")
        .groupBy("block")
        .cogroup(vocab_by_block)
        .applyInArrow(encode_block, _SEQUENCE_SCHEMA)
    )


def _encode_ngrams(
    symbols: np.ndarray, bounds: np.ndarray, eos_id: int, order: int
) -> np.ndarray:
    """Return the id of the n-gram ending at each token, including EOS. `eos_id` must be the largest symbol."""
    history = np.insert(symbols.astype(np.int32), bounds[1:], eos_id)
    ngram_ids = history.copy()
    within_doc = np.ones(len(history), bool)
    for lag in range(1, order):
        history = np.roll(history, 1)
        within_doc &= history != eos_id
        ngram_ids += np.where(within_doc, history, eos_id) * (eos_id + 1) ** lag
    return ngram_ids


def _count_cells(
    df: DataFrame,
    index_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Count the flat indices from `index_fn` into a dense array of `shape`, pre-aggregating within each partition."""
    size = math.prod(shape)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for flat_indices in index_fn(batches):
            counts += np.bincount(flat_indices, minlength=size)
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            [nonzero.astype(np.int32), counts[nonzero]], ["cell", "count"]
        )

    totals_df = (
        df.mapInArrow(count_partition, "cell int, count long")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
    )
    sparse_counts = totals_df.toArrow()
    dense_counts = np.zeros(size)
    dense_counts[sparse_counts["cell"].to_numpy()] = sparse_counts["count"].to_numpy()
    return dense_counts.reshape(shape)


def _smooth_transitions(
    counts: np.ndarray, class_totals: np.ndarray, config: ClassModelConfig
) -> np.ndarray:
    """Return smoothed P(class | history). `class_totals` holds each class's sum of add-one-smoothed word counts."""
    oov_prob = class_totals[config.unassigned] / class_totals.sum()
    unigram = class_totals.copy()
    unigram[config.unassigned] = 0
    estimate = unigram = unigram / max(unigram.sum(), 1)
    for order in range(2, config.order + 1):
        observed = counts.sum(axis=tuple(range(config.order - order)))
        estimate = (observed + config.prior_tokens * estimate) / (
            observed.sum(axis=-1, keepdims=True) + config.prior_tokens
        )
    transitions = (1 - oov_prob) * (
        (1 - config.unigram_share) * estimate + config.unigram_share * unigram
    )
    # With no training data, the EOS token is out of vocabulary too.
    transitions[
        ...,
        (
            [config.unassigned]
            if class_totals[config.end]
            else [config.unassigned, config.end]
        ),
    ] = oov_prob
    return transitions


def _scores(
    sequences_df: DataFrame,
    transitions: np.ndarray,
    token_counts: np.ndarray,
    type_counts: np.ndarray,
    config: ClassModelConfig,
    id_column: str,
) -> DataFrame:
    class_totals = token_counts + type_counts
    eos_count = int(token_counts[config.end])
    # The emission probability is (word count + 1) / class total. `log_counts` already accounts for the numerators.
    log_weights = np.log10(
        transitions / np.maximum(class_totals, 1),
        out=np.zeros_like(transitions),
        where=transitions > 0,
    )

    def sum_log_weights(classes: pa.Array) -> pa.Array:
        symbols, bounds = byte_runs(classes)
        terms = log_weights.take(
            _encode_ngrams(symbols, bounds, config.end, config.order)
        )
        return pa.array(reduce_runs(np.add, terms, bounds + np.arange(len(bounds))))

    n_tokens = F.length("classes").cast("long") + 1
    log_counts = F.col("log_counts") + math.log10(eos_count + 1)
    scored_df = sequences_df.select(
        F.col("id").alias(id_column),
        "trained",
        n_tokens.alias("n_tokens"),
        (F.col("known_words") + min(eos_count, 1)).alias("n_known"),
        F.lit(int(token_counts.sum())).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * math.log10(class_totals.sum())).alias("base_score"),
        (log_counts + map_chunks(sum_log_weights, F.col("classes"), "double")).alias(
            "score"
        ),
    )
    return scored_df.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )
