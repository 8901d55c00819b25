"""BM25 ranked search using integer scores and an inverted index of impact-sorted posting lists.

The index is partitioned by document into shards of bounded size, so posting lists stay short even
for a term that occurs in every document. Spark joins the posting lists to the query terms and groups
them by shard. Each task finds a shard's exact top-k documents (see ``score_bounds``), and the
per-shard results are merged. Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from standin.llm.chunks import chunks, map_text_column, to_list_array
from standin.llm.documents import explode_range
from standin.llm.score_bounds import Postings, find_top_k_documents
from standin.llm.spans import (
    Spans,
    TextBuffer,
    byte_class,
    factorize,
    counts_to_offsets,
)
from standin.operators.joins import join_lookup
from standin.sources.scratch import materialize, materialize_steps

# Every non-alphanumeric ASCII character is a term separator.
_IS_SEPARATOR = byte_class(
    bytes(set(range(128)) - set((string.ascii_letters + string.digits).encode()))
)

# A shard is flushed once it reaches this many postings or this many documents.
SHARD_POSTINGS = 1 << 21
SHARD_DOCUMENTS = 1 << 16
# Approximate total number of query terms processed per task.
BLOCK_TERMS = 100_000
_LISTS_PER_BATCH = 1 << 15

# An index row holds either one term's posting list in a shard, or the shard's document ids and
# impact floors, indexed by document number.
_INDEX_SCHEMA = "shard bigint, term bigint, docs array<int>, impacts array<int>, doc_ids array<bigint>, floors array<int>"


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation ``k1`` in tenths, and length normalisation ``b`` in percent."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must be 0 to 100"
            )

    def norms(self, lengths: np.ndarray, n_documents: int, n_terms: int) -> np.ndarray:
        """Return each document's normalised length, where an average-length document is 100."""
        scaled_lengths = [
            self.b_percent * length * n_documents // n_terms
            for length in lengths.tolist()
        ]
        return 100 - self.b_percent + np.array(scaled_lengths, np.int64)

    def impacts(self, frequencies: np.ndarray | int, norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies in millionths."""
        return 10**9 * frequencies // (1000 * frequencies + self.k1_tenths * norms)


@dataclass(frozen=True)
class LexicalIndex:
    """A reusable inverted index of all terms in a corpus. ``n_documents`` counts documents with at least one term."""

    rows: DataFrame
    n_documents: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        scoring: Bm25 = Bm25(),
        shard_postings: int = SHARD_POSTINGS,
    ) -> LexicalIndex:
        """Index the texts of ``docs(doc_id, text)`` without truncation, lowercasing ASCII letters.

        Every row is a document, including duplicates and rows with a null id. Null texts and texts
        without terms are never counted or returned. Other columns are ignored regardless of their
        names, and an empty index returns no results. ``shard_postings`` does not affect the results.
        """
        lengths = map_text_column(
            docs.select("text"),
            lambda texts: {"n": _extract_terms(texts).counts},
            "n bigint",
        )
        n_documents, n_terms = lengths.agg(
            F.count_if(F.col("n") > 0), F.sum("n")
        ).first()
        texts = docs.select(F.col("doc_id").cast("long"), "text")
        indexer = _Indexer(scoring, n_documents, n_terms, shard_postings)
        return cls(
            materialize(
                texts.mapInArrow(indexer.shards, _INDEX_SCHEMA), "lexical-index"
            ),
            n_documents,
        )

    def search(
        self, queries: DataFrame, k: int = 10, block_terms: int = BLOCK_TERMS
    ) -> DataFrame:
        """Return ``(item_id, rank, doc_id, score)`` for the top ``k`` documents per row of ``queries(item_id, text)``.

        The score is the sum of IDF weight (in thousandths) times impact over all query terms, including
        repeats. Only positive scores are returned, so a null or empty query yields no rows. Ties are
        broken by ascending id, nulls last. Duplicate queries each get their own results. Queries are
        run against the shards in blocks of about ``block_terms`` terms, which does not affect the results.
        """
        if min(k, block_terms) < 1:
            raise ValueError("k and block_terms must be at least 1")
        return materialize_steps(
            queries.sparkSession,
            partial(self._search, queries, k, block_terms),
            "search-results",
        )

    def _search(self, queries: DataFrame, k: int, block_terms: int) -> DataFrame:
        tokenized = map_text_column(
            queries.select("item_id", "text"),
            _extract_query_terms,
            "terms array<bigint>",
        )
        tokenized = materialize(
            tokenized.withColumn("query", F.monotonically_increasing_id()), "queries"
        )
        n_blocks = max(
            1,
            math.ceil(
                (tokenized.agg(F.sum(F.size("terms"))).first()[0] or 0) / block_terms
            ),
        )
        query_terms = (
            tokenized.select("query", F.explode("terms").alias("term"))
            .groupBy("query", "term")
            .count()
        )
        query_terms = query_terms.groupBy(
            "term", F.pmod(F.xxhash64("query"), F.lit(n_blocks)).alias("block")
        )
        query_terms = materialize(
            query_terms.agg(F.collect_list(F.struct("query", "count")).alias("uses")),
            "query-terms",
        )

        postings = self.rows.where(F.col("term").isNotNull()).select(
            "shard", "term", "docs", "impacts"
        )
        postings = materialize(
            join_lookup(postings, query_terms.select("term"), ["term"], "left_semi"),
            "asked-lists",
        )
        doc_frequency = F.sum(F.size("docs"))
        idf = F.floor(
            1000 * F.log(F.lit(2.0 * self.n_documents + 2) / (2 * doc_frequency + 1))
        ).alias("weight")
        weights = postings.groupBy("term").agg(idf).where(F.col("weight") > 0)
        weighted_postings = join_lookup(
            postings,
            materialize(query_terms.join(weights, "term"), "term-weights"),
            ["term"],
            "inner",
        )

        shards = self.rows.where(F.col("term").isNull()).select(
            F.col("shard").alias("part"), "doc_ids", "floors"
        )
        shards = explode_range(shards, "block", F.lit(n_blocks)).groupBy(
            "part", "block"
        )
        hits = weighted_postings.groupBy("shard", "block").cogroup(shards)
        hits = hits.applyInArrow(
            lambda rows, shard: _search_shard(rows, shard, k),
            "query long, doc_id long, score long",
        )
        rank_window = Window.partitionBy("query").orderBy(
            F.desc("score"), F.asc_nulls_last("doc_id")
        )
        top_k = hits.withColumn("rank", F.row_number().over(rank_window)).where(
            F.col("rank") <= k
        )
        return top_k.join(tokenized.select("query", "item_id"), "query").select(
            "item_id", "rank", "doc_id", "score"
        )


class _TermCounts(NamedTuple):
    """Ids, lengths, distinct term counts, terms and term frequencies for a batch of documents."""

    doc_ids: pa.Array
    lengths: np.ndarray
    sizes: np.ndarray
    terms: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, chunk: pa.RecordBatch) -> _TermCounts:
        spans = _extract_terms(chunk["text"])
        term_ids, unique_indices = factorize(spans.hashes)
        pairs, frequencies = np.unique(
            (spans.owners << 32) + term_ids, return_counts=True
        )
        sizes = np.bincount(pairs >> 32, minlength=len(chunk))
        has_terms = spans.counts > 0
        terms = spans.hashes[unique_indices[pairs & 0xFFFFFFFF]]
        return cls(
            chunk["doc_id"].filter(has_terms),
            spans.counts[has_terms],
            sizes[has_terms],
            terms,
            frequencies,
        )


@dataclass(frozen=True)
class _Indexer:
    scoring: Bm25
    n_documents: int
    n_terms: int
    shard_postings: int

    def shards(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stream a partition's documents into index shards, without a shuffle."""
        parts = []
        n_postings = 0
        n_docs = 0
        shard = TaskContext.get().partitionId() << 32
        for chunk in chunks(batches):
            if len((part := _TermCounts.of(chunk)).terms):
                parts.append(part)
                n_postings = n_postings + len(part.terms)
                n_docs = n_docs + len(part.lengths)
            if n_postings >= self.shard_postings or n_docs >= SHARD_DOCUMENTS:
                yield from self._invert(shard, parts)
                parts = []
                n_postings = 0
                n_docs = 0
                shard = shard + 1
        if parts:
            yield from self._invert(shard, parts)

    def _invert(
        self, shard: int, parts: Sequence[_TermCounts]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a shard's inverted index rows, numbering its documents in tie-break order."""
        doc_ids, *columns = zip(*parts)
        doc_ids, (lengths, sizes, terms, frequencies) = pa.concat_arrays(doc_ids), map(
            np.concatenate, columns
        )
        id_order = pc.array_sort_indices(doc_ids).to_numpy()
        norms = self.scoring.norms(lengths[id_order], self.n_documents, self.n_terms)
        doc_offsets = np.array([0, len(id_order)])
        floors = self.scoring.impacts(1, norms).astype(np.int32)
        yield _build_index_rows(
            shard,
            doc_ids=to_list_array(doc_offsets, doc_ids.take(id_order)),
            floors=to_list_array(doc_offsets, floors),
        )

        docs = np.repeat(np.argsort(id_order).astype(np.int32), sizes)
        impacts = self.scoring.impacts(frequencies, norms[docs]).astype(np.int32)
        term_ids, unique_indices = factorize(terms)
        order = np.argsort((term_ids << 32) - impacts)
        offsets = counts_to_offsets(np.bincount(term_ids))
        for start in range(0, len(unique_indices), _LISTS_PER_BATCH):
            bounds = offsets[start : start + _LISTS_PER_BATCH + 1]
            indices = order[bounds[0] : bounds[-1]]
            bounds = bounds - bounds[0]
            columns = {
                "docs": to_list_array(bounds, docs[indices]),
                "impacts": to_list_array(bounds, impacts[indices]),
            }
            yield _build_index_rows(
                shard,
                term=terms[unique_indices[start : start + _LISTS_PER_BATCH]].view(
                    np.int64
                ),
                **columns,
            )


def _build_index_rows(shard: int, **columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    int_list = pa.list_(pa.int32())
    dtypes = {
        "term": pa.int64(),
        "docs": int_list,
        "impacts": int_list,
        "doc_ids": pa.list_(pa.int64()),
        "floors": int_list,
    }
    null_columns = {name: pa.nulls(n_rows, dtype) for name, dtype in dtypes.items()}
    return pa.record_batch({"shard": np.full(n_rows, shard)} | null_columns | columns)


def _extract_terms(texts: pa.Array) -> Spans:
    lowercased = TextBuffer(pc.ascii_lower(texts))
    return lowercased.runs_between(lowercased.mask(_IS_SEPARATOR))


def _extract_query_terms(texts: pa.Array) -> dict[str, pa.Array]:
    spans = _extract_terms(texts)
    return {"terms": to_list_array(spans.bounds, spans.hashes.view(np.int64))}


def _search_shard(rows: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return a shard's top ``k`` documents for each query in a block, given its posting lists for the block's terms."""

    def flatten(column: pa.ChunkedArray) -> np.ndarray:
        return pc.list_flatten(column.combine_chunks()).to_numpy().astype(np.int64)

    offsets = counts_to_offsets(pc.list_value_length(rows["docs"]).to_numpy())
    postings = Postings(
        offsets,
        flatten(rows["docs"]),
        flatten(rows["impacts"]),
        flatten(shard["floors"]),
    )
    query_terms = rows["uses"].combine_chunks()
    term_indices = pc.list_parent_indices(query_terms).to_numpy()
    queries, frequencies = (
        column.to_numpy() for column in pc.list_flatten(query_terms).flatten()
    )
    weights = rows["weight"].to_numpy()[term_indices] * frequencies
    order = np.argsort(queries)

    hits = [np.empty((3, 0), np.int64)]
    unique_queries, starts = np.unique(queries[order], return_index=True)
    for query, indices in zip(unique_queries, np.split(order, starts[1:])):
        top_k = find_top_k_documents(
            postings, term_indices[indices], weights[indices], k
        )
        hits.append(
            np.stack([np.full(len(top_k.docs), query), top_k.docs, top_k.scores])
        )
    query, docs, score = np.concatenate(hits, axis=1)
    return pa.table(
        {
            "query": query,
            "doc_id": pc.list_flatten(shard["doc_ids"]).take(docs),
            "score": score,
        }
    )
