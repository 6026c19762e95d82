"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash functions
and each occupies one bit per slot, so a few lookups and a bitwise AND return every language that
contains an n-gram. The predicted language is the one that matches the most n-grams in the text, after
correcting for the false positive rate implied by its filter's fill ratio.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions.columns import column
from tallyweir.llm.batches import map_chunks, iter_chunks, sanitize_text
from tallyweir.llm.runs import (
    lengths_to_bounds,
    byte_runs,
    mixed,
    element_run_ids,
    ranges,
    reduce_runs,
)
from tallyweir.llm.words import LETTERS, tokenize_by_char_class
from tallyweir.sources.scratch import pin, temporary_pins

UNDETERMINED = "und"

_NGRAM_ORDERS = (2, 3, 4)
_NUM_PROBES = 3
_SLOTS_PER_NGRAM = 10


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters by language. Filter `i` is bit `i % 8` of `slots[i // 8]`, with false positive rate `false_rates[i]`."""

    languages: tuple[str, ...]
    slots: np.ndarray
    false_rates: np.ndarray

    @staticmethod
    def of(ngrams: dict[str, np.ndarray]) -> LanguageFilters:
        """Build filters from each language's n-gram hashes. Prediction ties are broken by input order."""
        num_slots = (
            1
            << (
                _SLOTS_PER_NGRAM * max(map(len, ngrams.values()), default=0)
            ).bit_length()
        )
        slots = np.zeros(((len(ngrams) + 7) // 8, num_slots), np.uint8)
        fill_ratios = []
        for lang_idx, hashes in enumerate(ngrams.values()):
            occupied_slots = np.unique(_probe_slots(hashes, num_slots))
            slots[lang_idx // 8, occupied_slots] |= 1 << lang_idx % 8
            fill_ratios.append(len(occupied_slots) / num_slots)
        return LanguageFilters(
            tuple(ngrams), slots, np.array(fill_ratios) ** _NUM_PROBES
        )

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return the fraction of each text's n-grams that match each language, corrected for false positives."""
        words = tokenize_by_char_class(texts, LETTERS)
        hashes, bounds = word_ngrams(words.vocabulary)
        probes = _probe_slots(hashes, self.slots.shape[1])
        hits = []
        for plane, slots in enumerate(self.slots):
            masks = np.bitwise_and.reduce(slots[probes])
            for bit in range(min(8, len(self.languages) - 8 * plane)):
                hits.append(
                    words.total(reduce_runs(np.add, masks >> bit & 1, bounds, np.int32))
                )
        hit_rates = (
            np.column_stack(hits) / np.maximum(words.total(np.diff(bounds)), 1)[:, None]
        )
        return np.clip((hit_rates - self.false_rates) / (1 - self.false_rates), 0, 1)

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted `lang` and its `score` for each text."""
        lang_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            hit_rates = self.shares(texts)
            has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
            lang_indices[has_letter], scores[has_letter] = (
                hit_rates.argmax(axis=1)[has_letter],
                hit_rates.max(axis=1)[has_letter],
            )
        predictions = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays([predictions, scores], ["lang", "score"])


def fit_languages(
    docs: DataFrame,
    *,
    min_frequency: float = 1e-5,
    min_frequency_ratio: float = 0.25,
    max_languages: int = 256,
    lang_column: str = "lang",
    text_column: str = "text",
) -> LanguageFilters:
    """Fit language filters on the full text of every row that has a language label.

    An n-gram is added to a language's filter if its relative frequency there is at least `min_frequency`
    and at least `min_frequency_ratio` times its relative frequency in any other language. This keeps
    quotations and mislabelled rows from saturating the filters, and caps each filter at
    `1 / min_frequency` entries regardless of corpus size.

    Rows whose language is null or `und`, or whose text has no letters, are ignored. Rows are not
    deduplicated. Raises `ValueError` if there are more than `max_languages` languages.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                for chunk in iter_chunks(
                    [batch.filter(pc.equal(batch["lang"], language))]
                ):
                    words = tokenize_by_char_class(chunk["text"], LETTERS)
                    hashes, bounds = word_ngrams(words.vocabulary)
                    ngrams = pa.array(hashes.view(np.int64)).dictionary_encode()
                    weights = np.bincount(words.ids, minlength=len(words.vocabulary))[
                        element_run_ids(bounds)
                    ]
                    counts = np.bincount(ngrams.indices.to_numpy(), weights).astype(
                        np.int64
                    )
                    arrays = [
                        pa.repeat(language, len(counts)),
                        ngrams.dictionary,
                        counts,
                    ]
                    yield pa.record_batch(arrays, ["lang", "ngram", "count"])

    labelled_df = docs.where(column(lang_column).cast("string") != UNDETERMINED)
    texts = labelled_df.select(
        sanitize_text(lang_column).alias("lang"),
        sanitize_text(text_column).alias("text"),
    )
    partial_counts_df = texts.mapInArrow(
        count_ngrams, "lang string, ngram long, count long"
    )
    with temporary_pins():
        counts_df = pin(
            partial_counts_df.groupBy("lang", "ngram").agg(
                F.sum("count").alias("count")
            )
        ).rows
        totals_df = counts_df.groupBy("lang").agg(F.sum("count").alias("total"))
        languages = [
            row.lang
            for row in totals_df.orderBy(F.desc("total"), "lang").take(
                max_languages + 1
            )
        ]
        if len(languages) > max_languages:
            raise ValueError(f"{lang_column} has more than {max_languages} values")
        frequency = F.col("count") / F.col("total")
        frequent_df = counts_df.join(F.broadcast(totals_df), "lang").where(
            frequency >= min_frequency
        )
        flagged_df = frequent_df.withColumn(
            "home",
            frequency
            >= min_frequency_ratio * F.max(frequency).over(Window.partitionBy("ngram")),
        )
        entries = flagged_df.where("home").select("lang", "ngram").toArrow()
    hashes_by_lang = {
        lang: entries["ngram"].filter(pc.equal(entries["lang"], lang)).to_numpy()
        for lang in languages
    }
    return LanguageFilters.of(
        {
            lang: lang_hashes.view(np.uint64)
            for lang, lang_hashes in hashes_by_lang.items()
        }
    )


def identify_languages(
    docs: DataFrame, filters: LanguageFilters, *, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `lang_score`, the fraction of the full text's n-grams that match the predicted language.

    Texts that are null or have no letters get `und` with score 0, as do all texts if `filters` has no
    languages. Ties go to the language with more training text. There is no shuffle; duplicate rows are
    preserved and empty input gives empty output. Existing columns with either name are overwritten.
    """
    prediction = map_chunks(
        filters.identify,
        sanitize_text(text_column),
        "struct<lang: string, score: double>",
    )
    output_columns = {
        "lang_pred": F.col("lang_pred.lang"),
        "lang_score": F.col("lang_pred.score"),
    }
    return docs.withColumn("lang_pred", prediction).withColumns(output_columns)


def word_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the character n-gram hashes of each space-padded word, and the per-word offsets into them."""
    padded = pc.binary_join_element_wise(" ", vocabulary.cast(pa.string()), " ", "")
    code_points = np.frombuffer(
        byte_runs(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    lengths = pc.utf8_length(padded).to_numpy()
    counts = {order: np.maximum(lengths - order + 1, 0) for order in _NGRAM_ORDERS}
    word_starts = lengths_to_bounds(lengths)[:-1]
    bounds = lengths_to_bounds(sum(counts.values()))

    hashes = np.empty(bounds[-1], np.uint64)
    rolling_hashes = mixed(code_points.astype(np.uint64))
    write_offsets = bounds[:-1].copy()
    for order in range(2, max(_NGRAM_ORDERS) + 1):
        rolling_hashes = mixed(rolling_hashes[:-1] + code_points[order - 1 :])
        hashes[ranges(write_offsets, counts[order])] = rolling_hashes[
            ranges(word_starts, counts[order])
        ]
        write_offsets += counts[order]
    return hashes, bounds


def _probe_slots(hashes: np.ndarray, num_slots: int) -> np.ndarray:
    """Compute slot indices by double hashing, one row per probe. `num_slots` must be a power of two."""
    base = hashes.astype(np.uint32)
    stride = (hashes >> 32).astype(np.uint32) | 1
    return (base + np.arange(_NUM_PROBES, dtype=np.uint32)[:, None] * stride) & (
        num_slots - 1
    )
