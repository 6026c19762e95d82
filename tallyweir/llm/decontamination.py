"""Benchmark decontamination: detect training documents that contain benchmark items.

Items are stored in a BM25 index, with long items split into several entries. Each document is split into
overlapping passages, sized so that any entry fits entirely within one, and each passage retrieves all
entries that score above a threshold. BM25 ignores word order, so each candidate is then verified by
measuring the n-gram overlap between the item's question and answer and the text around the passage. The
index is shipped to the executors, so the documents are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyweir.functions.columns import column
from tallyweir.llm.batches import map_chunks, iter_chunks, sanitize_text
from tallyweir.llm.runs import lengths_to_bounds, element_run_ids, ranges, to_lists
from tallyweir.llm.wand import BlockMaxIndex
from tallyweir.llm.words import TokenizedTexts, tokenize_by_char_class
from tallyweir.operators.lookup import lookup_join
from tallyweir.sources.frames import create_report_df
from tallyweir.sources.scratch import pin, create_scratch_folder, temporary_pins

LEAK_SCHEMA = (
    "id long, item_id long, first_word long, last_word long, bm25 double, question_overlap double, "
    "answer_overlap double"
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Index entries have at most `entry_words` words. A passage retrieves an entry if it scores at least
    `min_bm25` times the entry's self-score. An item word is covered if it is part of an n-gram of
    `run_words` words that also occurs around the passage. The item has leaked if the covered words make up
    at least `min_overlap` of its question, or of its question and answer combined, and amount to at least
    `min_words` words or the whole item.
    """

    min_bm25: float = 0.5
    min_overlap: float = 0.5
    min_words: int = 8
    run_words: int = 3
    entry_words: int = 64

    def __post_init__(self) -> None:
        if not (
            0 < self.min_bm25 <= 1
            and 0 < self.min_overlap <= 1
            and min(self.run_words, self.entry_words) > 0
        ):
            raise ValueError(f"{self} is out of range")


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    index_bytes: int = 16 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document and leaked item, describing the match with the highest coverage.

    `items` has an integer `item_id`, a `question` and an `answer`. The result has the document's integer
    id, `item_id`, the zero-based span `first_word` to `last_word`, `bm25`, `question_overlap` and
    `answer_overlap`. Case and punctuation are ignored. BM25 statistics are computed over all items first.
    The items are then indexed in shards of about `index_bytes`, with one pass over the documents per shard.
    Sharding does not affect the result.

    Null or empty documents and items never match; a missing question or answer has a null overlap.
    Items are deduplicated, while duplicate documents each produce their own rows. Null ids are preserved.
    If either input is empty, so is the result. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(
        column(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    schema = to_arrow_schema(StructType.fromDDL(LEAK_SCHEMA))
    with temporary_pins():
        prepared = pin(
            _with_index_entries(items, rule),
            entries=F.sum(F.size("entries")),
            words=F.sum(F.size(F.flatten("entries"))),
        )
        if not prepared.count:
            return create_report_df(spark, [], LEAK_SCHEMA).withColumnRenamed(
                "id", id_column
            )
        terms = F.explode(F.array_distinct(F.concat("question", "answer"))).alias(
            "term"
        )
        item_counts_df = prepared.rows.select(terms).groupBy("term").count()
        idf_df = item_counts_df.select(
            "term", F.log((prepared.count + 1) / (F.col("count") + 0.5)).alias("idf")
        )
        mean_length = prepared.metrics["words"] / prepared.metrics["entries"]

        folder = create_scratch_folder(spark, "leaks")
        num_shards = math.ceil(prepared.size_bytes / index_bytes)
        for shard_id in range(num_shards):
            shard_df = prepared.rows.where(
                F.pmod(F.xxhash64("item_id", "question", "answer"), F.lit(num_shards))
                == shard_id
            )
            if len(shard_items := shard_df.toArrow()):
                shard_idf = idf_df.join(
                    shard_df.select(terms), "term", "semi"
                ).toArrow()
                finder = _LeakFinder(shard_items, shard_idf, mean_length, rule)
                leaks_df = texts.mapInArrow(
                    lambda batches, finder=finder: finder.leaks(batches, schema),
                    LEAK_SCHEMA,
                )
                leaks_df.write.parquet(folder.path, mode="append")
    return (
        spark.read.schema(LEAK_SCHEMA)
        .parquet(folder.path)
        .withColumnRenamed("id", id_column)
    )


def drop_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop contaminated documents, keeping all columns. Rows sharing an id (even null) are dropped together."""
    leaks_df = find_leaks(
        docs, items, rule, id_column=id_column, text_column=text_column
    )
    return lookup_join(docs, leaks_df.select(column(id_column)), [id_column], "anti")


def _with_index_entries(items: DataFrame, rule: LeakRule) -> DataFrame:
    """Tokenize and deduplicate the items, and add an `entries` column with the segments to index.

    A question shorter than two thirds of its item is also indexed separately, so it can match without its answer.
    """

    def tokenize(texts: pa.Array) -> pa.ListArray:
        words = tokenize_by_char_class(texts)
        return to_lists(words.vocabulary.take(words.ids), words.bounds)

    def split_into_entries(words: Column) -> Column:
        num_entries = F.ceil(F.size(words) / rule.entry_words).cast("int")
        length = F.ceil(F.size(words) / num_entries).cast("int")
        last_start = F.size(words) - length
        starts = F.transform(
            F.sequence(F.lit(0), num_entries - 1),
            lambda i: F.least(i * length, last_start),
        )
        return F.transform(starts, lambda start: F.slice(words, start + 1, length))

    fields = (
        map_chunks(tokenize, sanitize_text(name), "array<string>").alias(name)
        for name in ("question", "answer")
    )
    tokenized_df = items.select(F.col("item_id").cast("long"), *fields).distinct()
    item_words = F.concat("question", "answer")
    question_length = F.size("question")
    index_question = (question_length >= max(rule.min_words, 1)) & (
        3 * question_length < 2 * F.size(item_words)
    )
    entries = F.concat(
        split_into_entries(item_words),
        F.when(index_question, split_into_entries(F.col("question"))).otherwise(
            F.array()
        ),
    )
    return tokenized_df.where(F.size(item_words) > 0).withColumn("entries", entries)


class _LeakFinder:
    """Retrieve candidates from a BM25 index over one shard of items and verify them by n-gram overlap."""

    def __init__(
        self, items: pa.Table, idf_table: pa.Table, mean_length: float, rule: LeakRule
    ):
        item_entries = items["entries"].combine_chunks()
        # Entries of similar length have similar impact scores, so sorting keeps the block-max bounds tight.
        order = np.argsort(
            item_entries.flatten().value_lengths().to_numpy(), kind="stable"
        )
        entries = TokenizedTexts.of(item_entries.flatten().take(order))
        idf = (
            idf_table["idf"]
            .take(pc.index_in(entries.vocabulary, idf_table["term"]))
            .to_numpy()
        )
        self._rule = rule
        self._index = BlockMaxIndex(entries, idf, mean_length, rule.min_bm25)
        self._item_of_entry = element_run_ids(
            lengths_to_bounds(item_entries.value_lengths().to_numpy())
        )[order]
        self._item_ids = items["item_id"].to_pylist()
        self._questions, self._answers = (
            TokenizedTexts.of(items[name].combine_chunks()).within(entries.vocabulary)
            for name in ("question", "answer")
        )

    def leaks(
        self, batches: Iterator[pa.RecordBatch], schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            records = [
                (chunk["id"][doc_idx].as_py(), *leak)
                for doc_idx, leak in self._best_places(chunk["text"])
            ]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(schema.names, leak)) for leak in records], schema
            )

    def _best_places(self, texts: pa.Array) -> list[tuple[int, tuple]]:
        words = tokenize_by_char_class(texts)
        stride = self._rule.entry_words
        term_ids = words.places_in(self._index.vocabulary)
        passage_counts = np.maximum(-(-words.lengths // stride) - 1, words.lengths > 0)
        passage_to_doc = element_run_ids(lengths_to_bounds(passage_counts))
        starts = words.bounds[passage_to_doc] + stride * ranges(
            np.zeros_like(passage_counts), passage_counts
        )
        ends = np.minimum(starts + 2 * stride, words.bounds[passage_to_doc + 1])
        term_offsets = lengths_to_bounds(term_ids >= 0)
        sizes = term_offsets[ends] - term_offsets[starts]
        passages = TokenizedTexts(
            self._index.vocabulary,
            term_ids[term_ids >= 0][ranges(term_offsets[starts], sizes)],
            lengths_to_bounds(sizes),
        )

        best_matches: dict[tuple[int, int], tuple] = {}
        for passage_idx, entry_idx, score in self._index.search(passages.distinct()):
            doc_idx, item_idx = int(passage_to_doc[passage_idx]), int(
                self._item_of_entry[entry_idx]
            )
            question = self._questions.of_text(item_idx).tolist()
            answer = self._answers.of_text(item_idx).tolist()
            (doc_start, doc_end), margin = words.bounds[
                doc_idx : doc_idx + 2
            ].tolist(), len(question) + len(answer)
            low = max(doc_start, int(starts[passage_idx]) - margin)
            high = min(doc_end, int(ends[passage_idx]) + margin)
            if match := self._verify(question, answer, term_ids[low:high].tolist()):
                num_covered, start, end, *overlaps = match
                leak = (
                    self._item_ids[item_idx],
                    low - doc_start + start,
                    low - doc_start + end,
                    round(score, 6),
                    *overlaps,
                )
                candidate = ((num_covered, round(score, 6), -leak[1], -leak[2]), leak)
                if (doc_idx, item_idx) not in best_matches or candidate[
                    0
                ] > best_matches[doc_idx, item_idx][0]:
                    best_matches[doc_idx, item_idx] = candidate
        return [(doc_idx, leak) for (doc_idx, _), (_, leak) in best_matches.items()]

    def _verify(
        self, question: list[int], answer: list[int], context: list[int]
    ) -> tuple | None:
        """Return the covered word count, the span in `context` and both overlaps, or None if there is no leak."""
        rule, item = self._rule, question + answer
        n = min(rule.run_words, len(item))
        ngram_positions: dict[tuple, list[int]] = {}
        for pos, ngram in enumerate(_iter_ngrams(context, n)):
            ngram_positions.setdefault(ngram, []).append(pos)
        shared = [
            (offset, ngram_positions[ngram])
            for offset, ngram in enumerate(_iter_ngrams(item, n))
            if ngram in ngram_positions
        ]
        covered = {i for offset, _ in shared for i in range(offset, offset + n)}
        question_covered = sum(i < len(question) for i in covered)
        min_covered = max(1, min(rule.min_words, len(item)))
        coverages = (question_covered, len(question)), (len(covered), len(item))
        if not any(
            count >= max(min_covered, rule.min_overlap * length)
            for count, length in coverages
        ):
            return None
        # If an n-gram occurs more than once, use the occurrence closest to the item's best overall alignment.
        votes = np.bincount(
            [
                pos - offset + len(item)
                for offset, positions in shared
                for pos in positions
            ]
        )
        shift = int(votes.argmax()) - len(item)
        aligned = [
            min(positions, key=lambda pos, target=offset + shift: abs(pos - target))
            for offset, positions in shared
        ]
        return (
            len(covered),
            min(aligned),
            max(aligned) + n - 1,
            question_covered / len(question) if question else None,
            (len(covered) - question_covered) / len(answer) if answer else None,
        )


def _iter_ngrams(words: list[int], n: int) -> Iterator[tuple[int, ...]]:
    return zip(*(words[start:] for start in range(n)))
