"""Quality filtering based on word counts, repetition and per-language perplexity bands."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standin.llm.chunks import Columns, map_text_column
from standin.llm.documents import document_key, exclude_documents
from standin.llm.kneser_ney import Corpus, LanguageModel, TokenMode
from standin.llm.spans import (
    WHITE_SPACE,
    Spans,
    TextBuffer,
    byte_class,
    factorize,
    sliding_hashes,
    within_one_text,
)
from standin.operators.joins import join_lookup
from standin.sources.schemas import schema_to_ddl
from standin.sources.scratch import materialize, materialize_steps, scratch_path

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_IS_SYMBOL = byte_class(SYMBOLS)
_BEGINS_NO_WORD_CHARACTER = byte_class(WHITE_SPACE + bytes(range(0x80, 0xC0)))
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Token mode of each language model, keyed by its output column prefix.
_TOKEN_MODE_BY_PREFIX = {"": TokenMode.WORDS, "shape_": TokenMode.SHAPES}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    A language's band extends ``fence`` interquartile ranges (IQRs) of log perplexity beyond its quartiles,
    and at least a factor of ``least_ratio`` on either side of its median. The word model's lower bound uses
    ``quoting_fence`` IQRs instead, because the model memorizes frequently quoted passages. A
    language with fewer than ``min_band_docs`` documents that pass the base rules has no bands.
    ``order`` and ``shape_order`` are the models' n-gram orders; n-grams with counts below ``min_count`` are pruned.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    order: int = 2
    shape_order: int = 3
    min_count: int = 2
    fence: float = 3.0
    quoting_fence: float = 8.0
    least_ratio: float = 2.5
    min_band_docs: int = 10


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_counts`` metrics, filter flags, and two perplexities with their bands.

    ``base_failed`` flags too few words or too many repeated words. ``kept`` additionally requires both
    perplexities to be within the bands for the row's ``lang``. Word perplexity is too high for garbled text
    and too low for pure boilerplate. Word-shape perplexity is too low for lists and runs of symbols.
    Null text has zero words, a null language is treated as a separate language, and rows with a null or
    duplicate id are evaluated independently. Text is never truncated, extra columns are
    ignored regardless of their names, and empty input produces no rows.
    """
    results = _compute_quality(docs, rules)
    return results.select("identity.doc_id", *results.columns[1:])


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that ``evaluate_quality`` marks as ``kept``."""
    return exclude_documents(docs, _compute_quality(docs, rules).where(~F.col("kept")))


def text_counts(texts: TextBuffer, words: Spans) -> Columns:
    """Count each text's words, code points in words, symbols, duplicate lines and words in repeated n-grams."""
    window_starts = np.flatnonzero(within_one_text(words.owners, REPEAT_WINDOW))
    window_hashes = sliding_hashes(words.hashes, REPEAT_WINDOW)[
        window_starts
    ] + words.owners[window_starts].view(np.uint64)
    window_ids, _ = factorize(window_hashes)
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[
        window_starts[np.bincount(window_ids)[window_ids] > 1, None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return {
        "n_words": words.counts,
        "word_chars": np.diff(texts.offsets)
        - texts.count(texts.mask(_BEGINS_NO_WORD_CHARACTER)),
        "n_symbols": texts.count(texts.mask(_IS_SYMBOL)),
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts.parts],
        "n_repeat_words": np.bincount(
            words.owners[is_repeated], minlength=len(texts.parts)
        ),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _compute_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    spark = docs.sparkSession

    def build_results() -> DataFrame:
        corpus = Corpus.of(docs, scratch_path(spark, "families"))
        orders = {TokenMode.WORDS: rules.order, TokenMode.SHAPES: rules.shape_order}
        models = {
            prefix: LanguageModel.fit(
                corpus,
                scratch_path(spark, mode.value),
                orders[mode],
                rules.min_count,
                mode,
            )
            for prefix, mode in _TOKEN_MODE_BY_PREFIX.items()
        }

        def score_chunk(chunk: pa.Array) -> Columns:
            texts = TextBuffer(chunk)
            words = texts.words()
            perplexities = {
                f"{prefix}perplexity": model.perplexities(words)
                for prefix, model in models.items()
            }
            return {**text_counts(texts, words), **perplexities}

        rows = docs.select(
            document_key().alias("identity"), F.struct("lang").alias("language"), "text"
        )
        schema = schema_to_ddl(
            dict.fromkeys(_COUNT_COLUMNS, "long")
            | {f"{prefix}perplexity": "double" for prefix in models}
        )
        scored = materialize(
            map_text_column(rows, score_chunk, schema).withColumn(
                "base_failed", _fails_base_rules(rules)
            ),
            "scores",
        )

        with_bands = scored
        passes_rules = ~F.col("base_failed")
        perplexity_columns = []
        for prefix in models:
            with_bands = join_lookup(
                with_bands,
                materialize(_compute_perplexity_bands(scored, prefix, rules), "bands"),
                ["language"],
            )
            perplexity, low, high = (
                F.col(prefix + name) for name in ("perplexity", "band_low", "band_high")
            )
            passes_rules &= F.coalesce(perplexity.between(low, high), F.lit(True))
            perplexity_columns += [perplexity, low, high]
        return with_bands.select(
            "identity",
            *_COUNT_COLUMNS,
            "base_failed",
            passes_rules.alias("kept"),
            *perplexity_columns,
        )

    return materialize_steps(spark, build_results, "quality")


def _fails_base_rules(rules: QualityRules) -> Column:
    n_words = F.col("n_words")
    return (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )


def _compute_perplexity_bands(
    scored: DataFrame, prefix: str, rules: QualityRules
) -> DataFrame:
    """Compute per-language bands. Quartiles use a histogram with 1% bins, so any language fits in one task."""
    log_perplexity_bin = F.round(F.log(f"{prefix}perplexity"), 2).alias("level")
    histogram = (
        scored.where(~F.col("base_failed"))
        .groupBy("language", log_perplexity_bin)
        .count()
    )
    language_stats = histogram.groupBy("language").agg(
        F.percentile("level", [0.25, 0.5, 0.75], F.col("count")).alias("quartiles"),
        F.sum("count").alias("n_docs"),
    )
    q1, median, q3 = (F.col("quartiles")[index] for index in range(3))
    iqr = q3 - q1
    min_half_width = math.log(rules.least_ratio)
    low_fence = (
        rules.quoting_fence
        if _TOKEN_MODE_BY_PREFIX[prefix] is TokenMode.WORDS
        else rules.fence
    )
    return language_stats.where(F.col("n_docs") >= rules.min_band_docs).select(
        "language",
        F.exp(F.least(q1 - low_fence * iqr, median - min_half_width)).alias(
            f"{prefix}band_low"
        ),
        F.exp(F.greatest(q3 + rules.fence * iqr, median + min_half_width)).alias(
            f"{prefix}band_high"
        ),
    )
