"""Group rare spelling variants under much more frequent words at edit distance 1.

Neighbors are looked up in a trie of letter counts (see ``count_trie``). Spark traverses the upper
levels with a join that routes each word to the few nodes within its edit budget. Each task then builds
an in-memory trie from one block of a node's words and probes it with the stream of words routed there.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standin.llm.chunks import chunks, to_list_array, map_chunks
from standin.llm.count_trie import BOTH, DEFICIT, NOTHING, CountTrie, PackedWords
from standin.operators.joins import join_lookup
from standin.sources.scratch import materialize, materialize_steps

# Matches runs of ASCII and Latin-1 letters.
LATIN_LETTERS = r"[A-Za-zÀ-ÿ]+"

NUM_LETTER_GROUPS = 12
# Minimum number of trie levels traversed in Spark, so even a small vocabulary is distributed across many nodes.
MIN_UPPER_LEVELS = 5

_PAIR_SCHEMA = "a string, a_n bigint, b string, b_n bigint"


@dataclass(frozen=True)
class VariantRules:
    """Thresholds for grouping variants: word length, word count and the frequency ratio of preferred form to variant.

    ``block_words`` is the approximate maximum number of words a task holds in memory. It does not affect results.
    """

    min_length: int = 5
    min_count: int = 3
    min_ratio: float = 2
    block_words: int = 200_000

    def __post_init__(self) -> None:
        if (
            min(self.min_length, self.min_count, self.block_words) < 1
            or self.min_ratio <= 1
        ):
            raise ValueError(
                "min_length, min_count and block_words must be at least 1, and min_ratio above 1"
            )


def extract_word_occurrences(
    docs: DataFrame, word_pattern: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``(doc_id, word)`` for each match of ``word_pattern`` in the full text after ASCII lowercasing."""
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all(lowercased, F.lit(word_pattern), 0)).alias(
            "word"
        ),
    )


def group_variants(
    occurrences: DataFrame, rules: VariantRules = VariantRules()
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for each distinct word meeting the length and count thresholds.

    ``n`` is the word's row count, including duplicates, and ``n_near`` is its number of neighbors: words
    that differ by one code point insertion, deletion or substitution. ``form`` is the most frequent
    neighbor, with ties broken by code point order, or null unless it is at least ``min_ratio`` times as
    frequent as the word. ``root`` is found by following ``form`` links transitively.

    Null and empty words are dropped, and words are compared in full regardless of length. Other
    columns are ignored regardless of name, and empty input returns no rows.
    """

    def build_result() -> DataFrame:
        eligible_words = occurrences.select("word").where(
            F.length("word") >= rules.min_length
        )
        counts = eligible_words.groupBy("word").agg(F.count("*").alias("n"))
        words = materialize(counts.where(F.col("n") >= rules.min_count), "vocabulary")
        forms = materialize(
            _with_preferred_forms(
                words, find_one_edit_pairs(words, rules.block_words), rules.min_ratio
            ),
            "forms",
        )
        with_roots = forms.join(_resolve_roots(forms), "word", "left")
        return with_roots.select(
            "word",
            "form",
            F.coalesce("root", "word").alias("root"),
            "n",
            "n_near",
            "form_n",
        )

    return materialize_steps(
        occurrences.sparkSession, build_result, "spelling-variants"
    )


def find_one_edit_pairs(
    words: DataFrame, block_words: int = VariantRules.block_words
) -> DataFrame:
    """Return one ``(a, a_n, b, b_n)`` row per pair at edit distance 1 in the deduplicated ``words(word, n)``.

    The number of pairs per word is bounded by its length and the alphabet size, regardless of vocabulary size.
    """
    letter_groups = _assign_letter_groups(words)

    def add_count_vector(chunk: pa.RecordBatch) -> dict:
        vectors = (
            PackedWords(chunk["word"])
            .vectors(letter_groups, NUM_LETTER_GROUPS)
            .astype(np.int32)
        )
        vector_column = to_list_array(
            np.arange(len(chunk) + 1) * NUM_LETTER_GROUPS, vectors.ravel()
        )
        return {"word": chunk["word"], "n": chunk["n"], "vector": vector_column}

    vectorized = map_chunks(
        words, add_count_vector, "word string, n bigint, vector array<int>", text="word"
    )
    vectorized = materialize(vectorized, "letter-counts")
    depth, nodes = _plan_trie_partitions(vectorized, block_words)
    routed = join_lookup(
        vectorized.selectExpr("word", "n", f"inline({_routes_sql(depth)})"),
        nodes,
        ["node"],
        "inner",
    )
    probe_side = routed.withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    )
    build_side = routed.where(F.col("spent") == NOTHING).withColumn(
        "block", F.pmod(F.xxhash64("word"), F.col("blocks"))
    )
    combined = probe_side.unionByName(
        build_side.drop("spent"), allowMissingColumns=True
    ).drop("blocks")
    partitioned = combined.repartition("node", "block").sortWithinPartitions(
        "node", "block", F.asc_nulls_first("spent")
    )
    return partitioned.mapInArrow(
        partial(_search_blocks, letter_groups, depth), _PAIR_SCHEMA
    )


def _with_preferred_forms(
    words: DataFrame, pairs: DataFrame, min_ratio: float
) -> DataFrame:
    """Add each word's neighbor count ``n_near`` and, if it has one, its preferred ``form`` with count ``form_n``."""
    edges = pairs.selectExpr(
        "stack(2, a, a_n, b, b_n, b, b_n, a, a_n) AS (word, n, other, other_n)"
    )
    candidate = F.when(
        F.col("other").isNotNull(),
        F.struct((-F.col("other_n")).alias("rarity"), "other"),
    )
    by_word = edges.unionByName(words, allowMissingColumns=True).groupBy("word", "n")
    neighbor_stats = by_word.agg(
        F.count("other").alias("n_near"), F.min(candidate).alias("best")
    )
    form = F.when(-F.col("best.rarity") >= min_ratio * F.col("n"), F.col("best"))
    return neighbor_stats.select(
        "word",
        form["other"].alias("form"),
        "n",
        "n_near",
        (-form["rarity"]).alias("form_n"),
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a preferred form by pointer jumping.

    Each iteration doubles the number of hops. Word counts strictly increase with each hop, so there are no cycles.
    """
    edges = forms.where(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    while True:
        root_counts = materialize(edges.groupBy("root").count(), "followers")
        next_hops = join_lookup(
            edges, edges.toDF("root", "next"), ["root"], key_counts=root_counts
        )
        next_hops = materialize(next_hops, "roots")
        edges = next_hops.select("word", F.coalesce("next", "root").alias("root"))
        if next_hops.where(F.col("next").isNotNull()).isEmpty():
            return edges


def _assign_letter_groups(words: DataFrame) -> np.ndarray:
    """Assign each code point to a group, greedily balancing total frequency across groups.

    The number of rows collected to the driver is bounded by the number of Unicode code points.
    """
    letters = words.select(
        F.explode(F.regexp_extract_all("word", F.lit("(?s)."), 0)).alias("letter")
    )
    counts = {
        ord(letter): count
        for letter, count in letters.groupBy("letter").count().collect()
    }
    letter_groups = np.zeros(max(counts, default=0) + 1, np.uint8)
    totals = np.zeros(NUM_LETTER_GROUPS, np.int64)
    for code_point in sorted(
        counts, key=lambda code_point: (-counts[code_point], code_point)
    ):
        letter_groups[code_point] = totals.argmin()
        totals[letter_groups[code_point]] += counts[code_point]
    return letter_groups


def _plan_trie_partitions(
    vectorized: DataFrame, block_words: int
) -> tuple[int, DataFrame]:
    """Return the trie depth to partition at, and the ``node`` and number of ``blocks`` of each subtrie at that depth.

    A greater depth means more routes per word but fewer blocks per node. The chosen depth minimizes
    the estimated shuffle size.
    """
    depths = range(MIN_UPPER_LEVELS, NUM_LETTER_GROUPS + 1)
    leaves = (
        vectorized.groupBy("vector")
        .count()
        .withColumn("depth", F.explode(F.lit(list(depths))))
    )
    nodes = leaves.groupBy(
        "depth", F.xxhash64(F.slice("vector", 1, "depth")).alias("node")
    )
    nodes = nodes.agg(F.sum("count").alias("size")).withColumn(
        "blocks", F.ceil(F.col("size") / block_words)
    )
    nodes = materialize(nodes, "trie-nodes")
    shuffle_rows = dict(
        nodes.groupBy("depth").agg(F.sum(F.col("size") * F.col("blocks"))).collect()
    )
    depth = min(
        depths,
        key=lambda depth: len(_enumerate_count_changes(depth))
        * shuffle_rows.get(depth, 0),
    )
    return depth, materialize(
        nodes.where(F.col("depth") == depth).select("node", "blocks"), "subtries"
    )


def _enumerate_count_changes(depth: int) -> list[tuple[int, dict[int, int]]]:
    """List ``(budget spent, count delta by level)`` for every way to use the edit budget in the upper trie levels."""
    deficits = [(DEFICIT, {level: -1}) for level in range(depth)]
    return [
        (NOTHING, {}),
        *deficits,
        *((BOTH, {i: -1, j: 1}) for i, j in combinations(range(depth), 2)),
    ]


def _routes_sql(depth: int) -> str:
    """Build a SQL array expression of each ``node`` reachable from ``vector`` and the edit budget ``spent`` on it."""
    routes = []
    for spent, deltas in _enumerate_count_changes(depth):
        counts_sql = ", ".join(
            f"vector[{level}] + {deltas.get(level, 0)}" for level in range(depth)
        )
        routes.append(f"struct(xxhash64({counts_sql}) AS node, {spent} AS spent)")
    return f"array({', '.join(routes)})"


def _search_blocks(
    letter_groups: np.ndarray, depth: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build and probe a trie for each block, yielding the matching word pairs.

    A block's build rows must come first. Its probe rows are streamed and never fully buffered.
    """

    def encode_words(batch: pa.RecordBatch) -> tuple[PackedWords, np.ndarray]:
        words = PackedWords(batch["word"])
        return words, words.vectors(letter_groups, NUM_LETTER_GROUPS)[:, depth:]

    current_block_key = None
    for (*block_key, is_build_side), group in groupby(
        _split_batches_by_key(batches), key=lambda item: item[0]
    ):
        if is_build_side:
            build_side = pa.concat_batches([batch for _, batch in group])
            current_block_key = block_key
            trie = CountTrie(*encode_words(build_side))
        elif block_key == current_block_key:
            for _, batch in group:
                for a, b in trie.near(*encode_words(batch), batch["spent"].to_numpy()):
                    cols = (
                        batch["word"].take(a),
                        batch["n"].take(a),
                        build_side["word"].take(b),
                        build_side["n"].take(b),
                    )
                    yield pa.record_batch(list(cols), names=["a", "a_n", "b", "b_n"])


def _split_batches_by_key(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield ``(key, slice)`` pairs in input order, splitting wherever ``(node, block, is_build_side)`` changes."""
    for batch in chunks(batches, "word", max_rows=1 << 14):
        is_build_side = batch["spent"].is_null().to_numpy(zero_copy_only=False)
        keys = np.column_stack(
            [batch["node"].to_numpy(), batch["block"].to_numpy(), is_build_side]
        )
        starts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *starts, len(batch)]):
            yield tuple(keys[start]), batch.slice(start, end - start)
