"""Near-duplicate vector detection with sorted LSH keys (Charikar, 2002; Ravichandran, Pantel and Hovy, 2005).

Each pass hashes a vector to a bit string, with one bit per random hyperplane indicating which side
the vector is on. Vectors are sorted by key and compared within a bounded window of neighbours, and
the verified pairs from all passes are unioned.

A *bucket* (the ``run`` column) holds the vectors that share a key prefix. A bucket that fits in the
window is compared exhaustively by the window scan. A larger one, a *hot bucket* (the ``crowds``
column), is compared in tiles, which emit link counts and a spanning forest instead of pairs. Two
vectors that share a bucket in any pass are therefore always compared, regardless of skew, and the
number of passes is derived from the accepted false negative rate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standin.llm.chunks import to_list_array
from standin.llm.components import connected_components, local_connected_components
from standin.operators.joins import join_lookup
from standin.shipping import ship_package
from standin.sources.scratch import materialize, materialize_steps

# Number of hash bits in a key. The pass index is stored in the bits above them.
KEY_BITS = 48
# Each task sorts a segment of 2 ** SEGMENT_BITS buckets, none of them larger than the window.
SEGMENT_BITS = 5

# Rows with null ``links`` are pairs, deduplicated across passes. Other rows add ``links`` to the count of node ``a``.
_MATCHES_SCHEMA = "a bigint, b bigint, a_copies bigint, b_copies bigint, links bigint"


@dataclass(frozen=True)
class CosineSearchConfig:
    """Settings for linking vectors whose cosine similarity is at least ``threshold``.

    ``miss_rate`` is the maximum probability of missing a pair. ``tile_rows`` limits the rows per
    side of a tile, and ``passes_per_job`` limits how many copies of the vectors are in shuffle
    files at once. These last two settings do not affect the results.
    """

    threshold: float = 0.95
    miss_rate: float = 1e-4
    window: int = 256
    seed: int = 0
    tile_rows: int = 1024
    passes_per_job: int = 3

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")
        if min(self.window, self.tile_rows, self.passes_per_job) < 1:
            raise ValueError("window, tile_rows and passes_per_job must be at least 1")

    def run_bits(self, num_vectors: int) -> int:
        """Return the bucket prefix length in bits, chosen so that an average bucket fills at most half a window."""
        return max(1, math.ceil(math.log2(max(2 * num_vectors / self.window, 1))))

    def passes(self, bucket_bits: int) -> int:
        """Return the passes needed for a pair at the threshold to share a bucket with probability ``1 - miss_rate``."""
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** bucket_bits
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: CosineSearchConfig = CosineSearchConfig()
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each row of ``embeddings(vec_id, embedding)``.

    ``n_links`` is the number of other rows linked to the row, ``component_id`` is the smallest id in
    its connected component, and ``kept`` is true if that is the row's own id. Cosine similarity is
    computed in double precision over the full vectors. Identical vectors, including duplicate rows,
    are searched once and count as linked to each other.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked,
    nor are vectors of different dimensions. A row with a null id is linked as usual but is never
    kept. Extra columns are ignored regardless of name, and empty input returns no rows.
    """
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    fingerprint = F.when(
        F.expr(is_valid),
        F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")),
    )
    fingerprinted = embeddings.select("vec_id", "embedding").withColumn(
        "fingerprint", fingerprint
    )

    def build_result() -> DataFrame:
        distinct = fingerprinted.dropna(subset="fingerprint").groupBy("fingerprint")
        distinct = distinct.agg(
            F.first("embedding").alias("embedding"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
        vectors = materialize(
            distinct.withColumn("node", F.monotonically_increasing_id()), "vectors"
        )
        assignments = materialize(
            _assign_components(vectors, _find_matches(vectors, config)),
            "vector-verdicts",
        )
        ids = materialize(
            fingerprinted.select(F.col("vec_id").cast("long"), "fingerprint"),
            "vector-ids",
        )
        key_counts = vectors.select("fingerprint", F.col("copies").alias("count"))
        labeled = join_lookup(
            ids.dropna(subset="fingerprint"),
            assignments,
            ["fingerprint"],
            "inner",
            key_counts,
        )
        labeled = labeled.unionByName(
            ids.where(F.col("fingerprint").isNull()), allowMissingColumns=True
        )
        return labeled.selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(smallest_id, vec_id) AS component_id",
            "coalesce(vec_id = coalesce(smallest_id, vec_id), false) AS kept",
        )

    return materialize_steps(embeddings.sparkSession, build_result, "vector-groups")


def _find_matches(vectors: DataFrame, config: CosineSearchConfig) -> DataFrame:
    """Run every LSH pass over the distinct ``vectors`` and union the matches."""
    bucket_bits = config.run_bits(vectors.count())
    num_passes = config.passes(bucket_bits)
    bucket_shift = KEY_BITS - bucket_bits
    annotated, has_hot_buckets = _with_hot_buckets(
        vectors, config, num_passes, bucket_shift
    )
    match_dfs = []
    for pass_ids in batched(range(num_passes), config.passes_per_job):
        keyed = annotated.select("*", _lsh_keys(config.seed, pass_ids).alias("keys"))
        keyed = keyed.withColumn("key", F.explode_outer("keys")).drop("keys")
        keyed = keyed.withColumn("run", F.shiftright("key", bucket_shift))
        hot_bucket_cols = {
            "blocks": F.try_element_at("crowds", F.col("run")),
            "crowd_runs": F.map_keys("crowds"),
        }
        keyed = keyed.withColumns(hot_bucket_cols).drop("crowds")
        segment = F.shiftright("run", min(SEGMENT_BITS, bucket_bits)).alias("stretch")
        segments = (
            keyed.where(F.col("blocks").isNull())
            .select("*", segment)
            .groupBy("width", "stretch")
        )
        matches = segments.applyInArrow(
            lambda rows: _compare_windows(rows, config, bucket_bits), _MATCHES_SCHEMA
        )
        if has_hot_buckets:
            tiles = _explode_tiles(keyed.where(F.col("blocks").isNotNull())).groupBy(
                "width", "run", "low", "high"
            )
            matches = matches.union(
                tiles.applyInArrow(
                    lambda rows: _compare_tile(rows, config, bucket_bits),
                    _MATCHES_SCHEMA,
                )
            )
        match_dfs.append(materialize(matches, "vector-links"))
    return reduce(DataFrame.union, match_dfs)


def _with_hot_buckets(
    vectors: DataFrame, config: CosineSearchConfig, num_passes: int, bucket_shift: int
) -> tuple[DataFrame, bool]:
    """Add a ``crowds`` column that maps each of a vector's hot buckets to its block count.

    Return the DataFrame and whether any hot buckets exist.
    """
    ship_package(vectors.sparkSession)
    # Break ties between equal keys by content hash, so the links do not depend on partitioning.
    vectors = vectors.selectExpr(
        "node",
        "copies",
        "embedding",
        "size(embedding) AS width",
        "fingerprint.col1 AS order",
    )
    keys = materialize(
        vectors.select(
            "node", "width", _lsh_keys(config.seed, range(num_passes)).alias("keys")
        ),
        "keys",
    )
    buckets = keys.withColumn("key", F.explode("keys")).withColumn(
        "run", F.shiftright("key", bucket_shift)
    )
    hot_sizes = materialize(
        buckets.groupBy("width", "run").count().where(F.col("count") > config.window),
        "crowds",
    )
    members = join_lookup(
        buckets.select("node", "width", "run"),
        hot_sizes,
        ["width", "run"],
        "inner",
        hot_sizes,
    )
    # A vector is in at most one hot bucket per pass.
    entries = F.collect_list(F.struct("run", F.ceil(F.col("count") / config.tile_rows)))
    hot_buckets = materialize(
        members.groupBy("node").agg(F.map_from_entries(entries).alias("crowds")),
        "crowded",
    )
    return vectors.join(hot_buckets, "node", "left"), not hot_sizes.isEmpty()


def _explode_tiles(hot_vectors: DataFrame) -> DataFrame:
    """Assign each hot-bucket vector a ``block`` and replicate it to every ``(low, high)`` tile that uses that block."""
    blocked = hot_vectors.withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks"))
    )
    paired = blocked.withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    )
    return paired.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )


def _assign_components(vectors: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each distinct vector's ``n_links`` and the ``smallest_id`` in its connected component."""
    pairs = materialize(
        matches.where(F.col("links").isNull()).distinct(), "vector-pairs"
    )
    tile_counts = matches.where(F.col("links").isNotNull())
    endpoints = pairs.selectExpr(
        "stack(2, a, b_copies, b, a_copies) AS (node, links)"
    ).union(tile_counts.select("a", "links"))
    link_counts = endpoints.groupBy("node").agg(F.sum("links").alias("links"))
    forest_edges = (
        tile_counts.where(F.col("a") != F.col("b")).select("a", "b").distinct()
    )
    components = connected_components(pairs.select("a", "b").union(forest_edges))

    nodes = (
        vectors.drop("embedding")
        .join(link_counts, "node", "left")
        .join(components, "node", "left")
    )
    nodes = materialize(
        nodes.withColumn("component", F.coalesce("component", "node")),
        "vector-components",
    )
    sizes = nodes.groupBy("component").agg(
        F.min("first_id").alias("smallest_id"), F.count("*").alias("count")
    )
    sizes = materialize(sizes.where(F.col("count") > 1), "component-ids")
    return join_lookup(nodes, sizes, ["component"], key_counts=sizes).selectExpr(
        "fingerprint",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "coalesce(smallest_id, first_id) AS smallest_id",
    )


def _lsh_keys(seed: int, pass_ids: Sequence[int]) -> Column:
    """Return an array column with the LSH key of ``embedding`` for each of the given passes."""

    @F.arrow_udf("array<bigint>")
    def compute_keys(embeddings: pa.Array) -> pa.Array:
        dims = pc.list_value_length(embeddings).to_numpy()
        result = np.empty((len(embeddings), len(pass_ids)), np.int64)
        for dim in np.unique(dims):
            row_indices = np.flatnonzero(dims == dim)
            # Quantize to integers so dot products are exact and keys are deterministic across batches and machines.
            quantized = np.rint(
                _normalize_embeddings(embeddings.take(row_indices)) * 2**24
            )
            for i, pass_id in enumerate(pass_ids):
                sign_bits = quantized @ _random_hyperplanes(seed, pass_id, int(dim)) > 0
                result[row_indices, i] = sign_bits @ (1 << np.arange(KEY_BITS)) + (
                    pass_id << KEY_BITS
                )
        return to_list_array(
            np.arange(len(embeddings) + 1) * len(pass_ids), result.ravel()
        )

    return compute_keys("embedding")


@lru_cache(maxsize=128)
def _random_hyperplanes(seed: int, pass_id: int, dim: int) -> np.ndarray:
    return np.rint(
        np.random.default_rng([seed, pass_id]).standard_normal((dim, KEY_BITS)) * 2**12
    )


def _normalize_embeddings(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors of equal dimension into matrix rows, rescaling first to avoid overflow and underflow."""
    matrix = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(float)
        .reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compare_windows(
    rows: pa.Table, config: CosineSearchConfig, bucket_bits: int
) -> pa.Table:
    """Find similar pairs with a sliding window over one segment of a pass, excluding pairs counted in a hot bucket."""
    rows = rows.sort_by([("key", "ascending"), ("order", "ascending")])
    unit_vectors = _normalize_embeddings(rows["embedding"])
    window = config.window
    pairs = []
    for start in range(0, len(rows), window):
        cosines = (
            unit_vectors[start : start + window]
            @ unit_vectors[start : start + 2 * window].T
        )
        a, b = np.nonzero(cosines >= config.threshold)
        pairs.append(np.stack([a, b])[:, (a < b) & (b <= a + window)] + start)
    a, b = _exclude_hot_bucket_pairs(
        _hot_buckets_by_pass(rows, bucket_bits), *np.concatenate(pairs, axis=1)
    )
    nodes = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()
    a, b = np.where(nodes[a] < nodes[b], [a, b], [b, a])
    links = pa.nulls(len(a), pa.int64())
    return pa.table(
        {
            "a": nodes[a],
            "b": nodes[b],
            "a_copies": copies[a],
            "b_copies": copies[b],
            "links": links,
        }
    )


def _compare_tile(
    rows: pa.Table, config: CosineSearchConfig, bucket_bits: int
) -> pa.Table:
    """Return the link count and local component root of each linked vector in a tile.

    Pairs already counted in a hot bucket of an earlier pass are excluded.
    """
    unit_vectors = _normalize_embeddings(rows["embedding"])
    blocks = rows["block"].to_numpy()
    low, high = (
        np.flatnonzero(blocks == rows[side][0].as_py()) for side in ("low", "high")
    )
    is_match = unit_vectors[low] @ unit_vectors[high].T >= config.threshold
    a, b = np.nonzero(
        np.triu(is_match, 1) if rows["low"][0] == rows["high"][0] else is_match
    )
    a, b = _exclude_hot_bucket_pairs(
        _hot_buckets_by_pass(rows, bucket_bits)[
            : rows["run"][0].as_py() >> bucket_bits
        ],
        low[a],
        high[b],
    )

    nodes = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()
    links = np.zeros(len(rows), np.int64)
    np.add.at(links, a, copies[b])
    np.add.at(links, b, copies[a])
    roots = nodes[local_connected_components(len(rows), a, b)]
    nulls = pa.nulls(len(rows), pa.int64())
    return pa.table(
        {"a": nodes, "b": roots, "a_copies": nulls, "b_copies": nulls, "links": links}
    ).filter(links > 0)


def _hot_buckets_by_pass(rows: pa.Table, bucket_bits: int) -> np.ndarray:
    """Return a pass-by-row matrix of hot bucket ids, up to the last pass that has a hot bucket.

    A row that is not in a hot bucket gets a negative sentinel unique to that row.
    """
    hot_buckets = rows["crowd_runs"].combine_chunks()
    bucket_ids = pc.list_flatten(hot_buckets).to_numpy()
    row_indices = pc.list_parent_indices(hot_buckets).to_numpy()
    by_pass = np.tile(
        -1 - np.arange(len(rows)), ((bucket_ids.max(initial=-1) >> bucket_bits) + 1, 1)
    )
    by_pass[bucket_ids >> bucket_bits, row_indices] = bucket_ids
    return by_pass


def _exclude_hot_bucket_pairs(
    buckets_by_pass: np.ndarray, a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop the pairs that share a hot bucket in any of the given passes."""
    for bucket_ids in buckets_by_pass:
        in_different_buckets = bucket_ids[a] != bucket_ids[b]
        a = a[in_different_buckets]
        b = b[in_different_buckets]
    return a, b
