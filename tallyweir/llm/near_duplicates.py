"""Near-duplicate detection using min-max hashing, with every edge verified against the full shingle sets.

1. Deduplicate documents with identical shingle sets, then assign each to one LSH bucket per band.
2. Compare each document in a large bucket with one pivot: the highest-degree document it shares a bucket
   with. This resolves a near-duplicate cluster of any size in linear time and produces *star* subgraphs.
3. In buckets that still contain several stars, compare all pairs of documents from different stars.
4. Compute connected components from the edges.

Comparisons run in tiles of bounded size, so a large group is spread across many tasks and candidate
pairs are never materialized. Text is shuffled only for documents that share a bucket.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.columns import column
from tallyweir.llm.batches import map_chunks, sanitize_text
from tallyweir.llm.components import connected_components
from tallyweir.llm.shingles import SIGNATURE_TYPE, SimilarityConfig
from tallyweir.operators.lookup import lookup_join
from tallyweir.sources.frames import union
from tallyweir.sources.scratch import MaterializedFrame, pin, temporary_pins

BLOCK_BYTES = 2 << 20

# Per-row overhead added to the text size, so that short texts cannot produce tiles with unbounded row counts.
_ROW_BYTES = 256
_LARGE_BUCKET_CONDITION = "crowd > 16"
# Maximum size of a row of bucket or group statistics, so existing row counts can bound those lookup sizes.
_FACT_BYTES = 64


def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's integer id, `n_shingles`, `component_id` (the smallest id in its component) and `kept`.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A tile holds two blocks of about
    `block_bytes` of text; this setting only affects how the work is partitioned.

    Text that is null or has no words has an empty shingle set and matches nothing. Rows that share an id
    are treated as one document that can match on any of its texts, and each gets an output row. Rows with
    a null id are excluded from matching and kept with a null component. Empty input gives empty output,
    and other columns are ignored.
    """
    texts = docs.select(
        column(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    with temporary_pins() as pin_result:
        signature = map_chunks(similarity.signatures, F.col("text"), SIGNATURE_TYPE)
        select_exprs = (
            "id",
            f"octet_length(text) + {_ROW_BYTES}L AS weight",
            "signature.*",
        )
        signatures = _with_canonical_ids(
            pin(texts.withColumn("signature", signature).selectExpr(*select_exprs)).rows
        )
        candidates = _find_bucket_collisions(
            signatures.where("id = original AND n_shingles > 0")
        )
        candidate_texts = lookup_join(
            texts,
            candidates.rows.select("id"),
            ["id"],
            "semi",
            16 * candidates.count,
            ["id"],
        )
        verify = partial(
            _verify_candidate_pairs,
            texts=pin(candidate_texts.distinct()).rows,
            similarity=similarity,
        )

        edges, with_stars = [], candidates.rows.selectExpr("*", "id AS star")
        bucket_bytes = candidates.metrics["buckets"] * _FACT_BYTES
        if candidates.metrics["crowded"]:
            stars = pin(
                verify(
                    _build_pivot_tiles(
                        candidates.rows.where(_LARGE_BUCKET_CONDITION),
                        bucket_bytes,
                        block_bytes,
                    )
                )
            )
            with_pivots = lookup_join(
                candidates.rows,
                stars.rows.toDF("pivot", "id"),
                ["id"],
                "left",
                stars.size_bytes,
            )
            edges, with_stars = [stars.rows], with_pivots.selectExpr(
                "*", "coalesce(pivot, id) AS star"
            )
        edges.append(
            verify(
                _split_into_tiles(
                    pin(_build_cross_star_groups(with_stars, bucket_bytes)), block_bytes
                )
            )
        )

        roots, root_bytes = connected_components(union(edges))
        with_roots = lookup_join(
            signatures,
            roots.toDF("original", "root"),
            ["original"],
            "left",
            root_bytes,
            ["original"],
        )
        component = "coalesce(root, original)"
        result = with_roots.selectExpr(
            "id",
            "n_shingles",
            f"{component} AS component_id",
            f"{component} <=> id AS kept",
        )
        return pin_result(result.withColumnRenamed("id", id_column)).rows


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that `near_duplicates` keeps, with all their columns and one row per non-null id."""
    with temporary_pins() as pin_result:
        components = near_duplicates(
            docs, similarity, id_column=id_column, text_column=text_column
        )
        id_counts = (
            components.where(column(id_column).isNotNull())
            .groupBy(column(id_column), "kept")
            .count()
        )
        duplicates = pin_result(
            id_counts.where(~F.col("kept") | (F.col("count") > 1)),
            repeated=F.count_if("kept"),
        )
    unique_docs = lookup_join(
        docs, duplicates.rows, [id_column], "anti", duplicates.size_bytes, [id_column]
    )
    if not duplicates.metrics["repeated"]:
        return unique_docs
    repeated_docs = lookup_join(
        docs,
        duplicates.rows.where("kept"),
        [id_column],
        "semi",
        duplicates.size_bytes,
        [id_column],
    )
    return unique_docs.union(repeated_docs.dropDuplicates([id_column]))


def _with_canonical_ids(signatures: DataFrame) -> DataFrame:
    """Add `original`, the smallest id among documents with the same shingle set."""
    id_ranges = _aggregate_by(
        signatures.where("n_shingles > 0"),
        "fingerprint",
        "min(id) AS least",
        "max(id) AS most",
    )
    joined = lookup_join(
        signatures,
        id_ranges.where("least < most").drop("most"),
        ["fingerprint"],
        "left",
    )
    return joined.selectExpr(
        "*", "IF(id IS NULL, NULL, coalesce(least, id)) AS original"
    )


def _find_bucket_collisions(canonical_docs: DataFrame) -> MaterializedFrame:
    """Find documents that share `buckets`, with the sum (`degree`) and maximum (`crowd`) of those buckets' sizes.

    Each bucket adds 1 / size to the `share` of each member, so the sum of `share` is the number of buckets.
    """
    exploded = _explode_buckets(canonical_docs)
    shared_buckets = _aggregate_by(exploded, "bucket", "count(*) AS size").where(
        "size > 1"
    )
    aggs = (
        "max(weight) AS weight",
        "sum(size) AS degree",
        "max(size) AS crowd",
        "collect_set(bucket) AS buckets",
    )
    candidates = _aggregate_by(
        lookup_join(exploded, shared_buckets, ["bucket"]),
        "id",
        *aggs,
        "sum(1 / size) AS share",
    )
    return pin(
        candidates,
        crowded=F.expr(f"count_if({_LARGE_BUCKET_CONDITION})"),
        buckets=F.expr("ceil(coalesce(sum(share), 0))"),
    )


def _build_pivot_tiles(
    large_bucket_docs: DataFrame, bucket_bytes: int, block_bytes: int
) -> DataFrame:
    """Tile each document with its highest-degree pivot, salted by the estimated bytes in the pivot's largest bucket."""
    exploded = _explode_buckets(large_bucket_docs)
    pivots = _aggregate_by(
        exploded, "bucket", "max(struct(degree, id, crowd * weight AS weight)) AS pivot"
    )
    assigned = _aggregate_by(
        lookup_join(exploded, pivots, ["bucket"], "inner", bucket_bytes),
        "id",
        "max(pivot) AS pivot",
    )
    non_pivots = assigned.where("id != pivot.id")
    members = non_pivots.selectExpr(
        "pivot.id AS group_id",
        f"pmod(xxhash64(id), ceil(pivot.weight / {block_bytes})) AS block",
        "inline(array(struct(id, false AS probes), struct(pivot.id AS id, true AS probes)))",
    )
    return members.distinct().selectExpr(
        "*", "id AS star", "block AS probe_block", "block AS target_block"
    )


def _build_cross_star_groups(candidates: DataFrame, bucket_bytes: int) -> DataFrame:
    """Build groups covering all same-bucket pairs from different stars. Members outside a group's star are probes.

    Each bucket is grouped under the star of its highest-degree document. This merges the many buckets
    that near duplicates share, so a text is shuffled once per group instead of once per band.
    """
    exploded = _explode_buckets(candidates)
    aggs = (
        "max(struct(degree, star)).star AS group_id",
        "min(star) < max(star) AS mixed",
    )
    buckets = _aggregate_by(exploded, "bucket", *aggs)
    members = lookup_join(
        exploded,
        buckets.where("mixed").drop("mixed"),
        ["bucket"],
        "inner",
        bucket_bytes,
    )
    return members.selectExpr(
        "group_id", "id", "weight", "star", "star != group_id AS probes"
    ).distinct()


def _split_into_tiles(members: MaterializedFrame, block_bytes: int) -> DataFrame:
    """Split large groups into one tile per block pair that includes a probe block. A small group is a single tile."""
    sizes = _aggregate_by(
        members.rows,
        "group_id",
        f"sum(weight) > {block_bytes} AS is_large",
        f"ceil(sum(IF(probes, weight, 0)) / {block_bytes}) AS probing",
        f"ceil(sum(IF(probes, 0, weight)) / {block_bytes}) AS others",
    )
    with_sizes = lookup_join(
        members.rows,
        sizes.where("is_large"),
        ["group_id"],
        "left",
        members.count * _FACT_BYTES,
    )
    block = "coalesce(IF(probes, pmod(xxhash64(id), probing), probing + pmod(xxhash64(id), others)), 0) AS block"
    partner = "explode(sequence(0, coalesce(probing + IF(probes, others, 0), 1) - 1)) AS partner"
    tile_exprs = (
        "least(block, partner) AS probe_block",
        "greatest(block, partner) AS target_block",
    )
    return with_sizes.selectExpr("*", block, partner).selectExpr(
        "group_id", "id", "star", "probes", "block", *tile_exprs
    )


def _verify_candidate_pairs(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges between stars by comparing the probes in each tile's `probe_block` with its whole `target_block`."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        probes, targets = (
            np.flatnonzero(tile[name].to_numpy()) for name in ("is_probe", "is_target")
        )
        edges = similarity.spanning_links(
            tile["text"].combine_chunks(), tile["star"].to_numpy(), probes, targets
        )
        return pa.table(
            list(np.array(list(edges), np.int64).reshape(-1, 2).T), ["probe", "target"]
        )

    tile_keys = "group_id", "probe_block", "target_block"
    role_exprs = (
        "probes AND block = probe_block AS is_probe",
        "block = target_block AS is_target",
    )
    with_texts = tiles.join(texts, "id").selectExpr(
        *tile_keys, *role_exprs, "star", "text"
    )
    return with_texts.groupBy(*tile_keys).applyInArrow(
        compare_tile, "probe long, target long"
    )


def _explode_buckets(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("*", "explode(buckets) AS bucket").drop("buckets")


def _aggregate_by(df: DataFrame, key: str, *aggs: str) -> DataFrame:
    return df.groupBy(key).agg(*map(F.expr, aggs))
