"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are concatenated in a seeded order into a stream (keyed by the ``tape`` column),
which is repeated as needed and split into blocks. Blocks are allocated to the sources with the highest
quotients ``target / (2 * allocated + 1)``. Any prefix of the blocks is then as close to the targets as
whole blocks allow, so every shard of consecutive blocks has nearly the same proportions as the full mix.

Only DataFrame operations are used, and document text is never shuffled to plan or apply a mix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standin.llm.documents import WORD_PATTERN, repeat_rows, explode_range
from standin.operators.joins import join_lookup
from standin.operators.ranking import with_position, with_prefix_sum
from standin.sources.scratch import materialize


@dataclass(frozen=True)
class MixSettings:
    """Settings for mixing a ``share`` of the total word count, with at most ``max_passes`` passes per source.

    The mix is split into about ``blocks`` blocks of whole words, so its precision does not depend on
    its size. Ties between quotients go to the null source first, then to sources in code point order.
    """

    share: float = 1.0
    max_passes: int = 3
    blocks: int = 100_000
    shard_blocks: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """A source mixing plan. A null source is treated as a separate source, and null text has zero words.

    Rows with the same id, text and source are adjacent in the stream, and the words sampled from them
    in the last pass are split evenly. Text is never truncated, extra columns are ignored regardless of
    their names, and empty input produces an empty mix.
    """

    settings: MixSettings
    block_words: int
    _sizes: DataFrame
    _tapes: DataFrame
    _blocks: DataFrame
    _sources: DataFrame

    @classmethod
    def plan(
        cls, docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
    ) -> Mix:
        """Plan the mix of ``docs`` for ``weights(source, weight)``. Sources without a weight are not sampled."""
        word_count = F.coalesce(
            F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)
        ).cast("long")
        doc_sizes = materialize(
            docs.select("doc_id", word_count.alias("size"), *_places(settings)), "sizes"
        )
        source_weights = weights.groupBy(F.struct("source").alias("tape")).agg(
            F.max("weight").cast("double").alias("weight")
        )
        totals = (
            doc_sizes.groupBy("tape")
            .agg(F.sum("size").alias("source_size"))
            .join(source_weights, "tape", "left")
        )
        sources = _with_targets(
            materialize(totals.fillna({"weight": 0.0}), "sources"), settings
        )

        target_words, n_sources = sources.agg(
            F.coalesce(F.sum("target"), F.lit(0.0)), F.count("*")
        ).first()
        block_words = max(1, round(target_words) // settings.blocks)
        n_blocks = round(round(target_words) / block_words)
        blocks = materialize(
            _apportion_blocks(sources, n_blocks, n_sources, block_words, settings),
            "blocks",
        )

        lengths = doc_sizes.groupBy("tape", "place").agg(
            F.sum("size").alias("length"), F.count("*").alias("n_rows")
        )
        stream_offsets = with_prefix_sum(
            materialize(lengths, "lengths"),
            "start",
            F.col("length"),
            ["place"],
            ["tape"],
        )
        source_plans = _with_cutoffs(
            _with_passes(sources, blocks, block_words, settings), stream_offsets
        )
        return cls(
            settings,
            block_words,
            doc_sizes,
            stream_offsets,
            blocks,
            materialize(source_plans, "source-plans"),
        )

    def quotas(self) -> DataFrame:
        """Return ``(shard, source, blocks, first_block)``: each source's range of blocks in each shard."""
        return _quotas(self._blocks).select(
            "shard", "tape.source", "blocks", "first_block"
        )

    def taken(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, source)`` per row; ``taken`` includes repeats."""
        size = F.col("size")
        last_pass_words = _in_last_pass(size, F.expr("stop_words div stop_rows"))
        sampled_words = (F.col("passes") * size + last_pass_words).alias("taken")
        planned = join_lookup(self._sizes, self._sources, ["tape"], "inner")
        return planned.select(
            "doc_id", "size", "source_size", "target", sampled_words, "tape.source"
        )

    def tape_positions(self) -> DataFrame:
        """Return ``(doc_id, source, start, size)``: each row's stream offset, which a loader uses to slice blocks."""
        return self._sizes.join(self._tapes, ["tape", "place"]).select(
            "doc_id", "tape.source", "start", "size"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Repeat each row of the planned ``docs`` once per pass that covers at least half of it."""
        rows = docs.where(F.col("text").rlike(WORD_PATTERN)).select(
            F.struct("*").alias("row"), *_places(self.settings)
        )
        planned = join_lookup(rows, self._sources, ["tape"], "inner").select(
            "row", _copy_count().alias("copies")
        )
        return repeat_rows(planned, "copies").select("row.*")

    def reading_order(self) -> DataFrame:
        """Return the read order as ``(position, shard, doc_id, source, size)`` for each row of ``apply``.

        Each row is assigned to the block it starts in. Every shard therefore has the proportions of the
        full mix, and copies of a row are one full pass over its source apart.
        """
        positioned = self._sizes.where(F.col("size") > 0).join(
            self._tapes, ["tape", "place"]
        )
        copies = explode_range(
            join_lookup(positioned, self._sources, ["tape"], "inner"),
            "pass",
            _copy_count(),
        )
        offset = F.col("pass") * F.col("source_size") + F.col("start")
        copies = copies.select("doc_id", "tape", "size", offset.alias("offset"))
        copies = copies.withColumn("block", F.expr(f"offset div {self.block_words}"))
        assigned = join_lookup(
            copies,
            self._blocks.withColumnRenamed("position", "turn"),
            ["tape", "block"],
            "inner",
        )
        ordered = with_position(materialize(assigned, "dealt-rows"), ["turn", "offset"])
        return ordered.select("position", "shard", "doc_id", "tape.source", "size")


def _places(settings: MixSettings) -> list[Column]:
    """Return a row's non-null stream key (``tape``) and its sort key within that stream (``place``)."""
    return [
        F.struct("source").alias("tape"),
        F.xxhash64(F.lit(settings.seed), "doc_id", "text").alias("place"),
    ]


def _with_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Allocate target word counts by weight, redistributing any excess until no source exceeds ``max_passes``."""
    weight = F.col("weight")
    max_words = F.col("source_size") * settings.max_passes
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (max_words <= weight * words_per_weight)
        n_capped, remaining_words, remaining_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * settings.share
            - F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped & (weight > 0), weight)),
        ).first()
        if n_capped == prev_n_capped or not remaining_weight:
            return sources.withColumn(
                "target",
                F.least(max_words, F.greatest(weight, F.lit(0)) * words_per_weight),
            )
        words_per_weight = max(words_per_weight, remaining_words / remaining_weight)
        prev_n_capped = n_capped


def _apportion_blocks(
    sources: DataFrame,
    n_blocks: int,
    n_sources: int,
    block_words: int,
    settings: MixSettings,
) -> DataFrame:
    """Return ``(tape, block, position, shard)`` for the ``n_blocks`` highest quotients."""
    # Rounding error is under half a block per source, which bounds how far any source can exceed its exact share.
    allocation_bound = F.ceil(
        F.col("target") / block_words * (1 + n_sources / max(n_blocks, 1))
    )
    available_blocks = F.ceil(F.col("source_size") * settings.max_passes / block_words)
    candidates = explode_range(
        sources, "block", F.least(allocation_bound, available_blocks), spread=True
    )
    quotients = candidates.select(
        "tape",
        "block",
        ((2 * F.col("block") + 1) / F.col("target")).alias("inverse_quotient"),
    )
    ranked = with_position(materialize(quotients, "bids"), ["inverse_quotient", "tape"])
    shard = F.expr(f"position div {settings.shard_blocks}").alias("shard")
    return ranked.where(F.col("position") < n_blocks).select(
        "tape", "block", "position", shard
    )


def _quotas(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy("shard", "tape").agg(
        F.count("*").alias("blocks"), F.min("block").alias("first_block")
    )


def _with_passes(
    sources: DataFrame, blocks: DataFrame, block_words: int, settings: MixSettings
) -> DataFrame:
    """Add each source's number of full ``passes`` and the word count of its final partial pass (``rest``)."""
    allocations = (
        _quotas(blocks)
        .groupBy("tape")
        .agg((F.sum("blocks") * block_words).alias("words"))
    )
    capped_words = F.least(
        F.coalesce("words", F.lit(0)), F.col("source_size") * settings.max_passes
    )
    return (
        sources.join(allocations, "tape", "left")
        .withColumn("words", capped_words)
        .withColumns(
            {
                "passes": F.expr("words div greatest(source_size, 1)"),
                "rest": F.expr("words % greatest(source_size, 1)"),
            }
        )
    )


def _with_cutoffs(sources: DataFrame, stream_offsets: DataFrame) -> DataFrame:
    """Add the sort key at which each source's last pass ends and the number of words sampled at that key."""
    sources = materialize(sources, "passes")
    offset_in_doc = F.col("rest") - F.col("start")
    cutoffs = join_lookup(stream_offsets, sources, ["tape"], "inner").where(
        (offset_in_doc >= 0) & (offset_in_doc < F.col("length"))
    )
    cutoffs = cutoffs.select("tape", "place", offset_in_doc, "length", "n_rows")
    return sources.join(
        cutoffs.toDF("tape", "stop_place", "stop_words", "stop_length", "stop_rows"),
        "tape",
        "left",
    )


def _copy_count() -> Column:
    return F.col("passes") + _in_last_pass(
        F.lit(1), (2 * F.col("stop_words") >= F.col("stop_length")).cast("long")
    )


def _in_last_pass(before_cutoff: Column, at_cutoff: Column) -> Column:
    sort_key = F.col("place")
    cutoff = F.col("stop_place")
    return (
        F.when(sort_key < cutoff, before_cutoff)
        .when(sort_key == cutoff, at_cutoff)
        .otherwise(0)
    )
