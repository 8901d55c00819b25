"""Near-duplicate detection using MinHash LSH with tensored banding (Christiani, 2019).

Each document gets two small collections of *half keys*. Every (left, right) pair of halves forms the
key of one hash table, so ``m * m`` tables need only ``2 * m`` halves of MinHash values. Documents that
share a key are candidate pairs, and a pair becomes an edge once verified on the full shingle sets.

Buckets are never expanded into all pairs or truncated:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each candidate is verified against a single *pivot*, the most representative member of its buckets.
   This connects a cluster of duplicates in time linear in its size.
3. Buckets that still span several components are pruned. A node can only have an edge to another
   component if enough of its shingles occur in one, which excludes most nodes that only share a passage.
4. The remaining nodes are compared in tiles of bounded size, which emit only edges that merge components.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standin.llm.chunks import Columns, map_text_column, to_list_array
from standin.llm.components import connected_components
from standin.llm.documents import document_key, exclude_documents
from standin.llm.shingles import Shingles
from standin.llm.spans import factorize, counts_to_offsets, ranges
from standin.operators.joins import join_lookup
from standin.sources.scratch import materialize, materialize_steps

Count = TypeVar("Count", Column, np.ndarray)


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold and LSH tuning parameters.

    ``miss_rate`` bounds the probability that a pair exactly at the ``threshold`` shares no bucket key;
    it drops sharply for more similar pairs. ``block_shingles`` is about half the shingles one task holds
    in step 4, and ``block_rows`` about half the documents it compares, no matter how short they are.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    hashes_per_half: int = 3
    miss_rate: float = 1e-5
    block_shingles: int = 250_000
    block_rows: int = 128

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("the threshold must lie between 0 and 1")

    @property
    def halves(self) -> int:
        """Number of half keys per side. A pair is missed only if one of the two sides has no matching half key."""
        return math.ceil(
            math.log(self.miss_rate / 2)
            / math.log(1 - self.threshold**self.hashes_per_half)
        )

    def reached(self, intersection_size: Count, union_size: Count) -> Count:
        """Return whether the Jaccard similarity is at least the threshold, using exact arithmetic."""
        ratio = Fraction(str(self.threshold))
        return intersection_size * ratio.denominator >= union_size * ratio.numerator


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row.

    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    Text that is null or has no words has no shingles and no edges. Rows with a null id are never
    compared, and are kept with a null component. Rows with the same id are treated as one document,
    represented by the text with the smallest hash. Text is never truncated, extra columns are ignored
    regardless of their names, and empty input produces no rows.
    """
    return _compute_groups(docs, config).select(
        "identity.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest id in each group and one row per duplicated id."""
    groups = _compute_groups(docs, config)
    has_duplicate_id = F.col("n_rows") > 1
    keyed = docs.select(document_key().alias("identity"), F.struct("*").alias("row"))
    duplicate_ids = groups.where(
        F.col("kept") & F.col("stands_for_id") & has_duplicate_id
    )
    unique_docs = exclude_documents(
        docs, groups.where(~F.col("kept") | has_duplicate_id)
    )
    if duplicate_ids.isEmpty():
        return unique_docs
    by_identity = keyed.join(duplicate_ids, "identity", "left_semi").groupBy("identity")
    return unique_docs.union(
        by_identity.agg(F.min_by("row", F.to_json("row")).alias("row")).select("row.*")
    )


def _compute_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def build_groups() -> DataFrame:
        texts = docs.select(document_key().alias("identity"), "text")
        sketches = materialize(_sketch_texts(texts, config), "sketches")
        node_sketches = sketches.select(
            F.col("identity.doc_id").cast("long").alias("node"), "*"
        )
        by_id = node_sketches.where(F.col("node").isNotNull()).groupBy("node")
        documents = by_id.agg(
            F.min(F.struct(*sketches.columns)).alias("first"),
            F.count("*").alias("n_rows"),
        )
        documents = materialize(
            documents.select("node", "n_rows", "first.*"), "documents"
        )

        by_digest = documents.where(F.col("n_shingles") > 0).groupBy("digest")
        representative = F.min(F.struct("node", "identity", "halves")).alias("first")
        distinct_sets = by_digest.agg(representative, F.count("*").alias("count"))
        distinct_sets = materialize(
            distinct_sets.select("digest", "count", "first.*"), "distinct-sets"
        )
        labelled = _with_components(
            distinct_sets,
            _cluster_distinct_sets(texts, distinct_sets.drop("count"), config),
        )
        set_components = materialize(
            labelled.select("digest", "component", "count"), "set-components"
        )

        assignments = join_lookup(
            documents.drop("halves"),
            set_components,
            ["digest"],
            key_counts=set_components,
        ).select(
            "node",
            "n_rows",
            F.col("identity").alias("chosen"),
            F.coalesce("component", "node").alias("component_id"),
        )
        return node_sketches.join(assignments, "node", "left").select(
            "identity",
            "n_shingles",
            "component_id",
            "n_rows",
            F.col("node").eqNullSafe(F.col("component_id")).alias("kept"),
            (F.col("identity") == F.col("chosen")).alias("stands_for_id"),
        )

    return materialize_steps(docs.sparkSession, build_groups, "near-duplicates")


def _sketch_texts(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each text's shingle count, shingle set digest and half keys (left, then right)."""
    n_half_keys = 2 * config.halves

    def sketch_chunk(chunk: pa.Array) -> Columns:
        shingle_sets = Shingles.sets_of(chunk, config.shingle_words)
        minhashes = shingle_sets.minhashes(n_half_keys * config.hashes_per_half)
        half_keys = minhashes.reshape(n_half_keys, config.hashes_per_half, -1).sum(
            axis=1
        )
        return {
            "n_shingles": shingle_sets.counts,
            "digest": [
                xxhash.xxh3_128_digest(shingle_sets.hashes[start:end])
                for start, end in pairwise(shingle_sets.offsets)
            ],
            "halves": to_list_array(
                n_half_keys * np.arange(len(chunk) + 1),
                half_keys.T.ravel().view(np.int64),
            ),
        }

    return map_text_column(
        texts, sketch_chunk, "n_shingles long, digest binary, halves array<long>"
    )


def _cluster_distinct_sets(
    texts: DataFrame, distinct_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``(node, component)`` for the distinct shingle sets that have at least one edge."""
    postings = materialize(_bucket_members(distinct_sets, config), "buckets")
    candidates = distinct_sets.join(postings.select("node").distinct(), "node").drop(
        "digest"
    )
    shingle_sets = materialize(
        _with_shingles(materialize(candidates, "candidates"), texts, config),
        "candidate-sets",
    )
    pivot_components = connected_components(
        _pivot_links(postings, shingle_sets, config)
    )

    unresolved_postings = materialize(
        _filter_cross_component_keys(
            _with_components(postings, pivot_components), "key"
        ),
        "contested",
    )
    linkable_nodes = materialize(
        _filter_linkable_nodes(unresolved_postings, shingle_sets, config),
        "able-to-link",
    )
    if linkable_nodes.isEmpty():
        return pivot_components
    remaining_postings = _filter_cross_component_keys(
        unresolved_postings.join(linkable_nodes, "node", "left_semi"), "key"
    )
    neighbourhoods = connected_components(
        remaining_postings.select("node", "first").toDF("a", "b").distinct()
    )
    members = materialize(
        linkable_nodes.join(neighbourhoods.toDF("node", "neighbourhood"), "node"),
        "neighbourhoods",
    )
    return connected_components(_tile_links(members, config).union(pivot_components))


def _with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _bucket_members(distinct_sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``(key, node, pivot)`` for every LSH bucket with more than one node.

    A half key unique to one node cannot be part of a shared bucket key, so most nodes skip key generation.
    """
    half_keys = distinct_sets.select(
        "node", F.posexplode("halves").alias("slot", "half")
    )
    shared_half_keys = materialize(
        half_keys.groupBy("half").count().where(F.col("count") > 1), "shared-halves"
    )
    is_left = F.col("slot") < config.halves
    node_half_keys = (
        join_lookup(
            half_keys, shared_half_keys, ["half"], "inner", key_counts=shared_half_keys
        )
        .groupBy("node")
        .agg(
            F.collect_list(F.when(is_left, F.col("half"))).alias("left"),
            F.collect_list(F.when(~is_left, F.col("half"))).alias("right"),
            F.struct(
                F.count("*").alias("halves"), F.sum("count").alias("sharers")
            ).alias("typicality"),
        )
    )
    bucket_keys = (
        materialize(
            node_half_keys.where((F.size("left") > 0) & (F.size("right") > 0)),
            "collections",
        )
        .withColumn("left", F.explode("left"))
        .withColumn("right", F.explode("right"))
        .select(F.xxhash64("left", "right").alias("key"), "node", "typicality")
    )
    pivot = F.max(F.struct("typicality", "node"))["node"]
    buckets = bucket_keys.groupBy("key").agg(
        pivot.alias("pivot"), F.count("*").alias("count")
    )
    buckets = materialize(buckets.where(F.col("count") > 1), "pivots")
    return join_lookup(
        bucket_keys, buckets, ["key"], "inner", key_counts=buckets
    ).select("key", "node", "pivot")


def _with_shingles(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def shingle_chunk(chunk: pa.Array) -> Columns:
        shingle_sets = Shingles.sets_of(chunk, config.shingle_words)
        return {
            "size": shingle_sets.counts,
            "shingles": to_list_array(
                shingle_sets.offsets, shingle_sets.hashes.view(np.int64)
            ),
        }

    node_texts = texts.join(nodes, "identity").drop("identity").dropDuplicates(["node"])
    return map_text_column(node_texts, shingle_chunk, "size long, shingles array<long>")


def _pivot_links(
    postings: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the verified edges from each node to the most frequent pivot among its buckets."""
    collision_counts = (
        postings.where(F.col("node") != F.col("pivot")).groupBy("node", "pivot").count()
    )
    best_pivots = collision_counts.groupBy("node").agg(
        F.max(F.struct("count", "pivot"))["pivot"].alias("pivot")
    )
    pivot_sets = shingle_sets.select("node", "size", "shingles").toDF(
        "pivot", "pivot_size", "pivot_shingles"
    )
    pairs = join_lookup(
        shingle_sets.drop("halves").join(best_pivots, "node"),
        pivot_sets,
        ["pivot"],
        "inner",
    )
    intersection_size = F.size(F.array_intersect("shingles", "pivot_shingles")).cast(
        "long"
    )
    overlaps = pairs.select(
        "node", "pivot", "size", "pivot_size", intersection_size.alias("shared")
    )
    meets_threshold = config.reached(
        F.col("shared"), F.col("size") + F.col("pivot_size") - F.col("shared")
    )
    return (
        materialize(overlaps, "pivot-overlaps")
        .where(meets_threshold)
        .select("node", "pivot")
        .toDF("a", "b")
    )


def _filter_cross_component_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` spans multiple components, adding that key's smallest node as ``first``."""
    spans_components = (F.min("component") != F.max("component")).alias("crosses")
    key_stats = rows.groupBy(key).agg(
        F.min("node").alias("first"), F.count("*").alias("count"), spans_components
    )
    spanning_keys = materialize(key_stats.where("crosses"), "crossing")
    node_keys = rows.select(key, "node", "component")
    return join_lookup(
        node_keys, spanning_keys, [key], "inner", key_counts=spanning_keys
    ).select(*node_keys.columns, "first")


def _filter_linkable_nodes(
    unresolved_postings: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep nodes that share enough shingles with other components, retaining only the shared shingles."""
    nodes = shingle_sets.join(
        materialize(
            unresolved_postings.select("node", "component").distinct(), "contestants"
        ),
        "node",
    )
    shared_shingles = _filter_cross_component_keys(
        nodes.withColumn("shingle", F.explode("shingles")), "shingle"
    )
    shingles_by_node = shared_shingles.groupBy("node").agg(
        F.collect_list("shingle").alias("shingles")
    )
    can_meet_threshold = config.reached(F.size("shingles").cast("long"), F.col("size"))
    return (
        nodes.drop("shingles").join(shingles_by_node, "node").where(can_meet_threshold)
    )


def _tile_links(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Find edges ``(a, b)`` between components by comparing pairs of blocks within each neighbourhood.

    The largest component gets dedicated blocks, which do not need to be compared with each other.
    """
    min_weight = F.lit(config.block_shingles // config.block_rows)
    weight = F.sum(F.greatest(F.size("shingles") + F.size("halves"), min_weight)).alias(
        "weight"
    )
    component_weights = members.groupBy("neighbourhood", "component").agg(weight)
    totals = component_weights.groupBy("neighbourhood").agg(
        F.max(F.struct("weight", "component")).alias("largest"),
        F.sum("weight").alias("weight"),
    )
    layouts = totals.select(
        "neighbourhood",
        F.col("largest.component").alias("largest"),
        F.ceil(F.col("largest.weight") / config.block_shingles).alias("settled_blocks"),
        F.ceil(
            (F.col("weight") - F.col("largest.weight")) / config.block_shingles
        ).alias("open_blocks"),
    )
    is_in_largest = F.col("component") == F.col("largest")
    node_hash = F.xxhash64("node")
    blocks_in_others = F.col("open_blocks")
    blocks_in_largest = F.col("settled_blocks")
    block = F.when(
        is_in_largest, blocks_in_others + F.pmod(node_hash, blocks_in_largest)
    ).otherwise(F.pmod(node_hash, blocks_in_others))
    n_tiles = F.when(is_in_largest, blocks_in_others).otherwise(
        blocks_in_others + blocks_in_largest
    )
    tiles = (
        join_lookup(
            members, materialize(layouts, "layouts"), ["neighbourhood"], "inner"
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .select(
            *members.columns,
            F.least(block, "partner").alias("row"),
            F.greatest(block, "partner").alias("column"),
        )
    )
    by_tile = tiles.groupBy("neighbourhood", "row", "column")
    return by_tile.applyInArrow(
        lambda tile: _verify_tile_candidates(tile, config), "a long, b long"
    )


def _verify_tile_candidates(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Verify a tile's candidate pairs, most bucket collisions first, skipping pairs that are already connected."""
    components = tile["component"].to_numpy().copy()
    sizes = tile["size"].to_numpy()
    half_keys = (
        tile["halves"].combine_chunks().flatten().to_numpy().reshape(len(tile), 2, -1)
    )
    shingle_sets = tile["shingles"].combine_chunks()
    lengths = shingle_sets.value_lengths().to_numpy()
    offsets = counts_to_offsets(lengths)
    shingle_ids, unique_indices = factorize(shingle_sets.flatten().to_numpy())
    in_current_row = np.zeros(len(unique_indices), bool)
    edges = []
    for row in range(1, len(tile)):
        other_rows = np.flatnonzero(components[:row] != components[row])
        collision_counts = (
            (half_keys[other_rows] == half_keys[row]).sum(axis=2).prod(axis=1)
        )
        pending = other_rows[
            np.argsort(-collision_counts)[: np.count_nonzero(collision_counts)]
        ]
        in_current_row[shingle_ids[offsets[row] : offsets[row + 1]]] = True
        batch_size = 4
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            is_shared = in_current_row[
                shingle_ids[ranges(offsets[batch], lengths[batch])]
            ]
            n_shared = np.add.reduceat(
                is_shared, counts_to_offsets(lengths[batch])[:-1], dtype=np.int64
            )
            for other_component in set(
                components[
                    batch[
                        config.reached(n_shared, sizes[row] + sizes[batch] - n_shared)
                    ]
                ]
            ):
                edges.append((components[row], other_component))
                components[components == other_component] = components[row]
            pending = pending[components[pending] != components[row]]
            batch_size = 8 * batch_size
        in_current_row[shingle_ids[offsets[row] : offsets[row + 1]]] = False
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})
