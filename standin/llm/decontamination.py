"""Detect benchmark items in a corpus, either verbatim or with substituted numbers, names and units.

Items and documents are split into sliding token windows, each hashed both verbatim and as a
template, and joined on the hash. Windows of an item that match at the same offset in a document
form an *alignment*, which counts only if its slot substitutions are consistent.

Each item is evaluated independently. Items with the same template and the same pattern of repeated
slots form a *family*, whose shared windows are joined only once. Items that also have the same slot
values are one *variant* of the family.

Consecutive capitalised words may be one name or several, so a text that contains them gets a *view*
for each interpretation (the ``reading`` column). Either view of an item may match either view of a
document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from standin.functions.hashing import mix64
from standin.llm.chunks import Columns, map_text_column, to_list_array
from standin.llm.documents import document_key, exclude_documents
from standin.llm.spans import factorize, counts_to_offsets, ranges, sliding_hashes
from standin.llm.templates import NUMBER, PLAIN, Templates
from standin.operators.joins import join_lookup
from standin.sources.scratch import materialize, materialize_steps

MAX_BLOOM_FILTER_LOG2_BITS = 27

_DOC_VIEW_KEY = ["identity", "reading"]
_WINDOW_FIELDS = ("key", "start", "width", "n_slots", "verbatim", "kinds", "values")
_WINDOW_SCHEMA = (
    "struct<key: long, start: long, width: long, n_slots: long, verbatim: boolean,"
    " kinds: array<byte>, values: array<long>>"
)
_VIEW_SCHEMA = f"struct<n_tokens: long, windows: array<{_WINDOW_SCHEMA}>>"
_TEXT_VIEWS_SCHEMA = f"by_words {_VIEW_SCHEMA}, by_names {_VIEW_SCHEMA}"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    A match requires ``min_tokens`` matched tokens, or all tokens of a shorter item, with no gap longer
    than ``window``. An item shorter than ``window`` is a single window. An item is *short* if it has fewer
    than ``min_item_tokens`` tokens totalling fewer than ``min_item_chars`` characters. Short items are too
    common to flag a document as contaminated, so they are only matched verbatim and reported separately.
    Names and units must map one to one. So must numbers, but since two may be equal by chance,
    up to ``number_conflicts`` conflicts are allowed.

    Slots alone would match any table or list of names, so a template alignment requires
    ``min_plain_words`` plain words at any position. Matching the whole item counts as one
    plain word, or as two if the item is longer than a window.
    """

    window: int = 8
    min_tokens: int = 13
    min_item_tokens: int = 5
    number_conflicts: int = 1
    min_plain_words: int = 4
    min_item_chars: int = 20


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``(doc_id, contaminated, reparameterised, matched_tokens, item_ids, short_item_ids)`` for each row.

    ``benchmark_df`` has ``item_id`` and ``text``. ``matched_tokens`` counts the matched tokens in the longest
    span matching one item, and ``item_ids`` lists every item contained. ``reparameterised`` is true if some
    passage matches only with different slot values. Null and empty texts match nothing, and rows with a
    null or duplicate id are evaluated independently. Texts are never truncated, and other columns are
    ignored regardless of name. An empty corpus returns no rows, and an empty benchmark flags no documents.
    """
    results_df = _compute_contamination(docs_df, benchmark_df, config)
    return results_df.select("identity.doc_id", *results_df.columns[1:])


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``docs_df`` that contain no benchmark item."""
    return exclude_documents(
        docs_df,
        materialize(
            _compute_contamination(docs_df, benchmark_df, config).where("contaminated"),
            "contaminated",
        ),
    )


def _compute_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig
) -> DataFrame:
    spark = docs_df.sparkSession

    def build_results() -> DataFrame:
        items_df = materialize(_prepare_benchmark_items(benchmark_df, config), "items")
        item_windows_df = materialize(_index_item_windows(items_df), "item-windows")
        widths = sorted(
            row.width
            for row in item_windows_df.select("item.width").distinct().collect()
        ) or [config.window]
        bloom_filter = spark.sparkContext.broadcast(BloomFilter.of(item_windows_df))

        def extract_candidate_windows(chunk: pa.Array) -> Columns:
            return _build_text_views(
                Templates.of(chunk),
                lambda view: _extract_windows(
                    view, view.values, widths, bloom_filter.value.passes
                ),
            )

        texts_df = docs_df.select(
            document_key().alias("identity"), F.make_valid_utf8("text").alias("text")
        )
        doc_views_df = materialize(
            map_text_column(texts_df, extract_candidate_windows, _TEXT_VIEWS_SCHEMA),
            "document-windows",
        )
        candidates_df = (
            _explode_text_views(doc_views_df)
            .where(F.size("windows") > 0)
            .dropDuplicates(_DOC_VIEW_KEY)
        )
        matches_df = _join_windows(
            candidates_df.select(*_DOC_VIEW_KEY, F.inline("windows")), item_windows_df
        )
        spans_df = _compute_match_spans(
            _filter_consistent_alignments(matches_df, config), config
        )
        classified_df = materialize(
            _classify_documents(spans_df, items_df, config), "findings"
        )
        return join_lookup(
            doc_views_df.select("identity"), classified_df, ["identity"]
        ).select(
            "identity",
            F.coalesce("contaminated", F.lit(False)).alias("contaminated"),
            F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
            F.coalesce("matched_tokens", F.lit(0)).cast("long").alias("matched_tokens"),
            *(
                F.coalesce(name, F.array()).alias(name)
                for name in ("item_ids", "short_item_ids")
            ),
        )

    return materialize_steps(spark, build_results, "contamination")


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of at most ``2**MAX_BLOOM_FILTER_LOG2_BITS`` bits, used to prune windows before the join."""

    bits: int
    words: np.ndarray

    @classmethod
    def of(cls, windows_df: DataFrame) -> BloomFilter:
        log2_bits = min(
            MAX_BLOOM_FILTER_LOG2_BITS, math.ceil(math.log2(windows_df.count() + 1)) + 9
        )
        probes = F.array(
            F.shiftrightunsigned("key", 64 - log2_bits),
            F.col("key").bitwiseAND((1 << log2_bits) - 1),
        )
        bit_positions_df = windows_df.select(F.explode(probes).alias("place"))
        grouped_by_word = bit_positions_df.groupBy(
            F.shiftright("place", 6).alias("word")
        )
        table = grouped_by_word.agg(
            F.expr("bit_or(shiftleft(1L, int(place & 63)))").alias("content")
        ).toArrow()
        words = np.zeros(1 << (log2_bits - 6), np.uint64)
        words[table["word"].to_numpy()] = table["content"].to_numpy().view(np.uint64)
        return cls(log2_bits, words)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of keys that may be in the filter. False positives are possible, false negatives are not."""
        candidates = np.flatnonzero(self._is_set(keys >> np.uint64(64 - self.bits)))
        return candidates[
            self._is_set(keys[candidates] & np.uint64((1 << self.bits) - 1))
        ]

    def _is_set(self, bit_positions: np.ndarray) -> np.ndarray:
        words = self.words[(bit_positions >> np.uint64(6)).view(np.int64)]
        return (words >> (bit_positions & np.uint64(63)) & np.uint64(1)).astype(bool)


def _build_text_views(
    templates: Templates, extract_columns: Callable[[Templates], Columns]
) -> Columns:
    """Build each text's ``by_words`` view, and its ``by_names`` view if it has consecutive name tokens."""

    def build_view(view: Templates) -> pa.StructArray:
        return pa.record_batch(dict(extract_columns(view))).to_struct_array()

    by_words = build_view(templates)
    merged = templates.with_whole_names()
    by_names = by_words if merged is templates else build_view(merged)
    has_merged_names = merged.tokens.counts < templates.tokens.counts
    return {
        "by_words": by_words,
        "by_names": pc.if_else(
            has_merged_names, by_names, pa.scalar(None, by_names.type)
        ),
    }


def _explode_text_views(views_df: DataFrame) -> DataFrame:
    """Return one row per text view with ``n_tokens`` and ``windows``. ``reading`` is 0 for the ``by_words`` view."""
    exploded_df = views_df.select(
        "*", F.posexplode(F.array("by_words", "by_names")).alias("reading", "read")
    )
    return (
        exploded_df.where(F.col("read").isNotNull())
        .select("*", "read.*")
        .drop("by_words", "by_names", "read")
    )


def _extract_windows(
    templates: Templates,
    labels: np.ndarray,
    widths: Sequence[int],
    select_indices: Callable[[np.ndarray], np.ndarray],
) -> Columns:
    """Extract each text's windows that ``select_indices`` selects by key, along with their slot ``labels``.

    A template window has at least one slot. Slot-only windows are anchored to the surrounding plain words.
    """
    tokens = templates.tokens
    canonical = templates.canonical()
    slot_offsets = counts_to_offsets(templates.kinds != PLAIN)
    batches = []

    def add_windows(
        keys: np.ndarray, starts: np.ndarray, width: int, verbatim: bool
    ) -> None:
        valid = np.flatnonzero(
            tokens.owners[starts] == tokens.owners[starts + width - 1]
        )
        batches.append(
            (
                keys[valid],
                starts[valid],
                np.full(len(valid), width),
                np.full(len(valid), verbatim),
            )
        )

    for width in widths:
        keys = sliding_hashes(templates.values, width)
        starts = select_indices(keys)
        add_windows(keys[starts], starts, width, True)

        keys, slot_counts = (
            sliding_hashes(canonical, width),
            slot_offsets[width:] - slot_offsets[:-width],
        )
        starts = select_indices(keys)
        starts = starts[(slot_counts[starts] > 0) & (slot_counts[starts] < width)]
        add_windows(keys[starts], starts, width, False)

        keys, starts = _anchor_slot_windows(
            templates, keys, np.flatnonzero(slot_counts == width)
        )
        selected = select_indices(keys)
        add_windows(keys[selected], starts[selected], width, False)
    columns = [np.concatenate(column) for column in zip(*batches)]
    keys, starts, sizes, is_verbatim = (
        column[np.argsort(columns[1], kind="stable")] for column in columns
    )

    n_slots = slot_offsets[starts + sizes] - slot_offsets[starts]
    template_lengths = np.where(is_verbatim, 0, sizes)
    positions = ranges(starts, template_lengths)
    kinds = to_list_array(
        counts_to_offsets(template_lengths), templates.kinds[positions]
    )
    values = to_list_array(
        counts_to_offsets(template_lengths),
        labels[positions].view(np.int64) * (templates.kinds[positions] != PLAIN),
    )
    relative_starts = starts - tokens.bounds[tokens.owners[starts]]
    fields = [
        keys.view(np.int64),
        relative_starts,
        sizes,
        n_slots,
        is_verbatim,
        kinds,
        values,
    ]
    windows = pa.StructArray.from_arrays(fields, _WINDOW_FIELDS)
    return {
        "n_tokens": tokens.counts,
        "windows": to_list_array(np.searchsorted(starts, tokens.bounds), windows),
    }


def _anchor_slot_windows(
    templates: Templates, keys: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return keys and positions of slot-only windows, anchored once to the previous plain word and once to the next.

    The key includes the word and its distance, so an item's row of numbers does not join to every table in the corpus.
    """
    text_ids = templates.tokens.owners
    plain_positions = np.flatnonzero(templates.kinds == PLAIN)
    next_plain = np.searchsorted(plain_positions, starts)
    neighbours = np.concatenate([next_plain - 1, next_plain])
    in_bounds = (neighbours >= 0) & (neighbours < len(plain_positions))
    starts = np.tile(starts, 2)[in_bounds]
    anchors = plain_positions[neighbours[in_bounds]]
    anchored_keys = keys[starts] + mix64(
        templates.values[anchors] + (anchors - starts).view(np.uint64)
    )
    in_same_text = text_ids[starts] == text_ids[anchors]
    return anchored_keys[in_same_text], starts[in_same_text]


def _slot_pattern(templates: Templates) -> np.ndarray:
    """Return, for each token, the first position in its text with the same kind and value."""
    tokens = templates.tokens
    codes, representatives = factorize(
        templates.values + templates.kinds.astype(np.uint64)
    )
    _, first_indices, inverse = np.unique(
        tokens.owners * len(representatives) + codes,
        return_index=True,
        return_inverse=True,
    )
    return first_indices[inverse] - tokens.bounds[tokens.owners]


def _prepare_benchmark_items(benchmark_df: DataFrame, config: MatchConfig) -> DataFrame:
    """Return ``(item_id, n_tokens, n_chars, windows, is_short, family, variant)`` for each view of each item."""

    def extract_all_windows(templates: Templates) -> Columns:
        widths = np.unique(templates.tokens.counts.clip(1, config.window))
        return _extract_windows(
            templates,
            _slot_pattern(templates),
            widths,
            lambda keys: np.arange(len(keys)),
        )

    def build_item_views(chunk: pa.Array) -> Columns:
        templates = Templates.of(chunk)
        return {
            **_build_text_views(templates, extract_all_windows),
            "n_chars": templates.characters(),
        }

    texts_df = benchmark_df.select("item_id", F.make_valid_utf8("text").alias("text"))
    items_df = _explode_text_views(
        map_text_column(
            texts_df, build_item_views, f"{_TEXT_VIEWS_SCHEMA}, n_chars long"
        )
    )
    is_short = (F.col("n_tokens") < config.min_item_tokens) & (
        F.col("n_chars") < config.min_item_chars
    )
    width = F.least("n_tokens", F.lit(config.window))
    full_width_windows = F.filter(
        "windows",
        lambda window: (window["verbatim"] | ~is_short) & (window["width"] == width),
    )
    family = F.xxhash64("n_tokens", F.filter("windows", _is_shared_by_family))
    items_df = items_df.where((F.col("reading") == 0) | ~is_short).withColumns(
        {"windows": full_width_windows, "is_short": is_short}
    )
    return items_df.withColumns({"family": family, "variant": F.xxhash64("windows")})


def _is_shared_by_family(window: Column) -> Column:
    """Check whether all items of a family share the window, regardless of their slot values."""
    return ~window["verbatim"] | (window["n_slots"] == 0)


def _index_item_windows(items_df: DataFrame) -> DataFrame:
    """Build an inverted index of ``(key, item)`` occurrences. ``item.variant`` is null for family-wide windows."""
    windows_df = items_df.select(
        "family", "variant", "n_tokens", F.explode("windows").alias("window")
    )
    variant = F.when(~_is_shared_by_family(F.col("window")), F.col("variant")).alias(
        "variant"
    )
    item = F.struct(
        "family", variant, "n_tokens", "window.start", "window.width", "window.values"
    )
    return windows_df.select("window.key", item.alias("item")).distinct()


def _join_windows(doc_windows_df: DataFrame, item_windows_df: DataFrame) -> DataFrame:
    """Join document and item windows on ``key``, salting each key according to its output row count."""
    item_counts_df = item_windows_df.groupBy("key").agg(F.count("*").alias("places"))
    key_counts_df = doc_windows_df.groupBy("key").count().join(item_counts_df, "key")
    pair_counts_df = key_counts_df.select(
        "key", (F.col("count") * F.col("places")).alias("count")
    )
    return join_lookup(
        doc_windows_df, item_windows_df, ["key"], "inner", pair_counts_df
    )


def _filter_consistent_alignments(
    matches_df: DataFrame, config: MatchConfig
) -> DataFrame:
    item_values = F.col("item.values").alias("was")
    doc_values = F.col("values").alias("now")
    bindings = F.arrays_zip(F.col("kinds").alias("kind"), item_values, doc_values)
    offset = (F.col("start") - F.col("item.start")).alias("offset")
    positions = F.sequence("start", F.col("start") + F.col("width") - 1)
    alignments_df = matches_df.groupBy(
        *_DOC_VIEW_KEY,
        "item.family",
        "item.variant",
        "item.n_tokens",
        "verbatim",
        offset,
    ).agg(
        _collect_array_union(positions).alias("covered"),
        _collect_array_union(
            F.filter(positions, lambda _, index: F.get("kinds", index) == PLAIN)
        ).alias("plain"),
        _collect_array_union(
            F.filter(bindings, lambda binding: binding["kind"] != PLAIN)
        ).alias("fillings"),
    )
    number_bindings = F.filter("fillings", lambda binding: binding["kind"] == NUMBER)
    other_bindings = F.filter("fillings", lambda binding: binding["kind"] != NUMBER)
    is_consistent = (_count_slot_conflicts(other_bindings) == 0) & (
        _count_slot_conflicts(number_bindings) <= config.number_conflicts
    )
    n_tokens = F.col("n_tokens")
    full_match_bonus = (
        F.when(F.size("covered") < n_tokens, 0)
        .when(n_tokens > config.window, 2)
        .otherwise(1)
    )
    has_min_plain_words = F.size("plain") + full_match_bonus >= config.min_plain_words
    return alignments_df.where(
        F.col("verbatim") | (is_consistent & has_min_plain_words)
    )


def _count_slot_conflicts(bindings: Column) -> Column:
    """Count the distinct slot bindings in excess of a one-to-one mapping from item values to document values."""
    return F.size(bindings) - F.least(
        *(F.size(F.array_distinct(bindings[side])) for side in ("was", "now"))
    )


def _compute_match_spans(alignments_df: DataFrame, config: MatchConfig) -> DataFrame:
    """Compute the covered positions and longest matching span of each family and variant in a document."""
    coverage_df = alignments_df.groupBy(
        *_DOC_VIEW_KEY, "family", "variant", "n_tokens"
    ).agg(
        _collect_array_union(F.col("covered")).alias("covered"),
        _collect_array_union(F.when(F.col("verbatim"), F.col("covered"))).alias(
            "copied"
        ),
    )

    def union_with_family(positions_col: str) -> Column:
        family_positions = F.first(
            F.when(F.col("variant").isNull(), F.col(positions_col)), ignorenulls=True
        )
        return F.array_union(
            positions_col,
            F.coalesce(
                family_positions.over(Window.partitionBy(*_DOC_VIEW_KEY, "family")),
                F.array(),
            ),
        )

    def make_state(
        last_position: Column, span_tokens: Column, max_span_tokens: Column
    ) -> Column:
        return F.struct(
            last_position.cast("long").alias("last"),
            span_tokens.alias("run"),
            max_span_tokens.alias("longest"),
        )

    def update_state(acc: Column, position: Column) -> Column:
        span_tokens = F.when(
            position - acc["last"] <= config.window + 1, acc["run"] + 1
        ).otherwise(1)
        return make_state(
            position, span_tokens, F.greatest(acc["longest"], span_tokens)
        )

    matched_tokens = F.aggregate(
        "covered", make_state(F.lit(0), F.lit(0), F.lit(0)), update_state
    )["longest"]
    merged_df = coverage_df.withColumns(
        {
            "covered": F.sort_array(union_with_family("covered")),
            "copied": union_with_family("copied"),
        }
    )
    return merged_df.withColumns(
        {
            "matched_tokens": matched_tokens,
            "refilled": F.size("covered") > F.size("copied"),
        }
    )


def _classify_documents(
    spans_df: DataFrame, items_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Classify each document that has a matching span.

    A verbatim copy of an item is not considered reparameterised just because it also matches related items
    or is adjacent to a name. The ``by_names`` view therefore determines that flag only if it matches more items.
    """
    searchable_df = items_df.where(F.size("windows") > 0)
    groups_df = searchable_df.select(
        "item_id", "is_short", F.explode(F.array("family", "variant")).alias("group")
    )
    members_df = groups_df.groupBy("group").agg(
        F.collect_set("item_id").alias("item_ids"), F.min("is_short").alias("short")
    )
    members_df = materialize(members_df, "members")
    is_short = F.coalesce("short", F.lit(False))
    meets_threshold = ~is_short & (
        F.col("matched_tokens") >= F.least("n_tokens", F.lit(config.min_tokens))
    )
    keyed_spans_df = spans_df.withColumn("group", F.coalesce("variant", "family"))
    template_positions = _collect_array_union(
        F.when(meets_threshold & F.col("refilled"), F.col("covered"))
    )
    verbatim_positions = _collect_array_union(
        F.when(meets_threshold & ~F.col("refilled"), F.col("covered"))
    )
    grouped_by_view = join_lookup(keyed_spans_df, members_df, ["group"]).groupBy(
        *_DOC_VIEW_KEY
    )
    view_results_df = grouped_by_view.agg(
        F.bool_or(meets_threshold).alias("contaminated"),
        (F.size(F.array_except(template_positions, verbatim_positions)) > 0).alias(
            "reparameterised"
        ),
        F.max(F.when(~is_short, F.col("matched_tokens"))).alias("matched_tokens"),
        _collect_array_union(F.when(meets_threshold, F.col("item_ids"))).alias(
            "item_ids"
        ),
        _collect_array_union(F.when(is_short, F.col("item_ids"))).alias(
            "short_item_ids"
        ),
    )
    view_priority = F.struct("contaminated", F.size("item_ids"), -F.col("reading"))
    return view_results_df.groupBy("identity").agg(
        F.bool_or("contaminated").alias("contaminated"),
        F.max_by("reparameterised", view_priority).alias("reparameterised"),
        F.max("matched_tokens").alias("matched_tokens"),
        *(
            F.sort_array(_collect_array_union(F.col(name))).alias(name)
            for name in ("item_ids", "short_item_ids")
        ),
    )


def _collect_array_union(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))
