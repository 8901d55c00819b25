"""Queries that run each operator on a full table from a data directory, using production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standin.llm.decontamination import find_contamination
from standin.llm.embedding_dedup import find_near_duplicate_vectors
from standin.llm.html_text import extract_main_text
from standin.llm.language_id import LanguageIdentifier
from standin.llm.lexical_search import LexicalIndex
from standin.llm.line_dedup import dedup_lines
from standin.llm.mixing import Mix
from standin.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from standin.llm.quality import evaluate_quality
from standin.llm.spelling import group_variants, extract_word_occurrences
from standin.llm.token_counts import count_tokens
from standin.llm.token_files import read_token_files, write_token_files
from standin.operators.ranking import with_position
from standin.sources.scratch import materialize, scratch_path

TOKENIZER_NAME = "word_bpe_49k.json"
END_ID = 1
CONTEXT_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are near-duplicates of an earlier line in the corpus."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on an 80% split. ``held_out`` flags the other 20%."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True)
    )
    predictions = LanguageIdentifier.fit(docs.where(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(tokenizer_dir)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item and, if so, which one."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the production data mix."""
    return plan_mix(read_table(spark, data_dir, "documents")).taken()


def token_file_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write new token files and return each document's offset, length and checksum."""
    return write_and_digest(
        read_table(spark, data_dir, "documents"), tokenizer_dir=tokenizer_dir
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a similarity threshold of 0.85."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(threshold=0.85)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count metrics, perplexity and quality verdict."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and add its character count."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each frequent word in the corpus to the more frequent spelling it is a variant of, if any."""
    return group_variants(
        extract_word_occurrences(read_table(spark, data_dir, "documents"))
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and group at a cosine similarity threshold of 0.95."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matching documents for each benchmark item."""
    return LexicalIndex.build(read_table(spark, data_dir, "documents")).search(
        read_table(spark, data_dir, "benchmark")
    )


def plan_mix(docs: DataFrame) -> Mix:
    """Plan a data mix whose weights cycle through 1, 2, 3 over the sources sorted by code point, nulls last."""
    sources = materialize(
        docs.select("source", F.col("source").isNull().alias("is_null")).distinct(),
        "source-names",
    )
    ranked_sources = with_position(sources, ["is_null", "source"])
    return Mix.plan(
        docs,
        ranked_sources.select("source", (F.col("position") % 3 + 1).alias("weight")),
    )


def write_and_digest(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to ``output_dir`` or a scratch path and read back ``(doc_id, start, n_tokens, ids_crc32)``."""
    spark = docs.sparkSession
    output_dir = output_dir or scratch_path(spark, "token-files")
    write_token_files(docs, output_dir, resolve_tokenizer_path(tokenizer_dir), END_ID)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
