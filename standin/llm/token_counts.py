"""Count tokens without materializing token ids by tokenizing each distinct pre-token in the corpus once."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standin.llm.chunks import Columns, map_text_column, to_list_array, map_chunks
from standin.llm.documents import document_key, repeat_rows
from standin.llm.hash_arrays import ShardedLookupTable
from standin.llm.pieces import SharedTokenizer
from standin.llm.spans import TextBuffer, hash_strings, factorize
from standin.sources.scratch import materialize, materialize_steps, scratch_path

MAX_COMMON_PRE_TOKENS = 1 << 20

_FREQUENCIES_SCHEMA = (
    "tokens long, rare array<struct<pre_token: binary, frequency: long>>"
)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, common: int = MAX_COMMON_PRE_TOKENS
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` per row, matching the ``tokenizers`` library's count for the full text.

    No special tokens, truncation or padding are applied. Null text is treated as empty. Rows with
    null or duplicate ids each produce their own output row. Other columns are ignored regardless of
    name, and empty input returns no rows.

    To avoid skew, each text's pre-token frequencies are joined to the piece counts in two parts. Up to
    ``common`` of the most frequent pre-tokens use a map-side lookup, which keeps hot keys out of the
    shuffle. The rest use a regular join on ``pre_token``.
    """
    spark = docs.sparkSession
    tokenizer = SharedTokenizer.read(spark, tokenizer_path)

    def build_result() -> DataFrame:
        pre_token_stats = materialize(piece_counts(docs, tokenizer), "piece-counts")
        hot_keys = _filter_most_frequent(pre_token_stats, common).withColumnRenamed(
            "pieces", "value"
        )
        common_lookup = ShardedLookupTable.write(
            hot_keys, scratch_path(spark, "common-pieces")
        )
        frequencies = materialize(
            _compute_pre_token_frequencies(docs, tokenizer, common_lookup),
            "frequencies",
        )

        rare_counts = frequencies.select("identity", F.inline("rare")).join(
            pre_token_stats, "pre_token"
        )
        rare_counts = rare_counts.select(
            "identity", (F.col("frequency") * F.col("pieces")).alias("tokens")
        )
        totals = (
            frequencies.drop("rare")
            .unionByName(rare_counts, allowMissingColumns=True)
            .groupBy("identity")
            .agg(
                F.max("n_bytes").alias("n_bytes"),
                F.expr("sum(tokens) div count(n_bytes)").alias("n_tokens"),
                F.count("n_bytes").alias("n_rows"),
            )
        )
        return repeat_rows(totals, "n_rows").select(
            "identity.doc_id", "n_bytes", "n_tokens"
        )

    return materialize_steps(spark, build_result, "token-counts")


def piece_counts(docs: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    """Return ``(pre_token, occurrences, key, pieces)`` per distinct pre-token in the corpus; ``key`` is its hash."""

    def count_pre_tokens(chunk: pa.RecordBatch) -> Columns:
        spans = tokenizer.vocabulary().pre_tokens(TextBuffer(chunk["text"]))
        codes, unique_indices = factorize(spans.hashes)
        return {
            "pre_token": spans.strings(unique_indices),
            "occurrences": np.bincount(codes),
        }

    def count_pieces(pre_tokens: pa.Array) -> Columns:
        return {
            "key": hash_strings(pre_tokens).view(np.int64),
            "pieces": tokenizer.vocabulary().pieces(pre_tokens)[0],
        }

    partial_counts = map_chunks(
        docs.select("text"), count_pre_tokens, "pre_token binary, occurrences long"
    )
    total_counts = partial_counts.groupBy("pre_token").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return map_text_column(
        total_counts.withColumn("text", F.col("pre_token")),
        count_pieces,
        "key long, pieces long",
    )


def _filter_most_frequent(pre_token_stats: DataFrame, limit: int) -> DataFrame:
    """Keep at most ``limit`` of the most frequent pre-tokens, using a histogram cutoff to avoid a single-task sort."""
    bucket = F.floor(4 * F.log2("occurrences"))
    histogram = sorted(pre_token_stats.groupBy(bucket).count().collect(), reverse=True)
    totals = accumulate(count for _, count in histogram)
    return pre_token_stats.where(
        bucket.isin(
            [value for (value, _), total in zip(histogram, totals) if total <= limit]
        )
    )


def _compute_pre_token_frequencies(
    docs: DataFrame, tokenizer: SharedTokenizer, common_lookup: ShardedLookupTable
) -> DataFrame:
    """Return each row's token count from common pre-tokens (``tokens``) and its ``rare`` pre-token frequencies."""

    def compute_frequencies(texts: pa.Array) -> Columns:
        spans = tokenizer.vocabulary().pre_tokens(TextBuffer(texts))
        codes, unique_indices = factorize(spans.hashes + spans.owners.view(np.uint64))
        frequencies = np.bincount(codes)
        text_ids = spans.owners[unique_indices]
        n_pieces = common_lookup.look_up(spans.hashes[unique_indices])
        rare_indices = np.flatnonzero(n_pieces == 0)
        fields = [
            spans.strings(unique_indices[rare_indices]).cast(pa.binary()),
            frequencies[rare_indices],
        ]
        entries = pa.StructArray.from_arrays(fields, ["pre_token", "frequency"])
        return {
            "tokens": np.bincount(text_ids, frequencies * n_pieces, len(texts)).astype(
                np.int64
            ),
            "rare": to_list_array(
                np.searchsorted(text_ids[rare_indices], np.arange(len(texts) + 1)),
                entries,
            ),
        }

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return map_text_column(
        docs.select(document_key().alias("identity"), n_bytes, "text"),
        compute_frequencies,
        _FREQUENCIES_SCHEMA,
    )
