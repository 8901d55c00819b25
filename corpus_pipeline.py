"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the data directory.
All stages process texts without truncation and return no rows for empty input. All but the last
pass every column through unchanged, regardless of its name.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from standin.llm.decontamination import drop_contaminated
from standin.llm.near_dedup import drop_near_duplicates
from standin.llm.quality import drop_low_quality
from standin.llm.queries import plan_mix, read_table, write_and_digest
from standin.sources.scratch import materialize_steps


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outside their language's perplexity range.

    Null and empty texts count as too short. A null language has its own range. Duplicate rows get the same result.
    """
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates (five-word shingle similarity >= 0.8), keeping the first document of each group.

    Texts with no words and rows with a null id never match and are kept. Rows are also deduplicated by id.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage, even with different numbers, names or units.

    Null and empty texts are kept. Rows with a null or duplicate id are each checked on their own text.
    """
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Upsampled copies keep their id.

    Texts with no words are dropped. Null is a separate source, and identical rows get the same number of copies.
    """
    return plan_mix(docs).apply(docs)


def encode(
    spark: SparkSession, docs: DataFrame, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the token files and return each row's position, length and checksum.

    Every row is written: a null text as just the end token, and null ids last. Other columns are ignored.
    """
    return write_and_digest(docs, out)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_output", encode),
]


def run(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``, materializing to Parquet between stages.

    Token files are written to ``out`` in id order, along with a ``reading_order`` table that lists
    the documents in training order, in shards that each match the target mix. Without ``out``,
    the files last only for the application's lifetime and ``reading_order`` is not written.
    """
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        unmixed_docs = docs
        docs = materialize_steps(spark, partial(stage, spark, docs, data_dir), name)
    digests_df = encode(spark, docs, data_dir, out)
    if out is not None:
        plan_mix(unmixed_docs).reading_order().write.parquet(f"{out}/reading_order")
    return digests_df
