"""Helpers to key documents whose ids may be null or duplicated, and to exclude or replicate rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SEQUENCE_CHUNK_SIZE = 1 << 16


def document_key() -> Column:
    """Return a non-null join key that is equal for rows with the same id and text."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs_df`` against ``excluded_df.identity`` on the document key, preserving all columns."""
    keyed_df = docs_df.select(
        document_key().alias("identity"), F.struct("*").alias("row")
    )
    return keyed_df.join(
        excluded_df.select("identity"), "identity", "left_anti"
    ).select("row.*")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column."""
    return explode_range(df, "_copy", F.col(count_col)).drop("_copy", count_col)


def explode_range(
    df: DataFrame, index_col: str, count: Column, spread: bool = False
) -> DataFrame:
    """Explode each row into ``count`` rows, numbered from 0 in ``index_col``.

    Indices are generated in chunks to bound array size. ``spread`` repartitions the chunks across all tasks.
    """
    chunk_starts = F.when(
        count > 0,
        F.sequence(F.lit(0).cast("long"), count - 1, F.lit(_SEQUENCE_CHUNK_SIZE)),
    )
    chunks_df = df.withColumn(index_col, F.explode(chunk_starts))
    if spread:
        chunks_df = chunks_df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *chunks_df.columns
        )
    return chunks_df.withColumn(
        index_col,
        F.explode(
            F.sequence(
                F.col(index_col),
                F.least(F.col(index_col) + _SEQUENCE_CHUNK_SIZE, count) - 1,
            )
        ),
    )
