"""Blocked Bloom filter that drops most unmatched rows before a shuffle join (Putze, Sanders and Singler, 2007)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standin.sources.scratch import materialize

# Each key sets a few bits in one 64-bit word. These values give a false positive rate of about 1 in 200.
BITS_PER_KEY = 5
KEYS_PER_WORD = 4
# Cap the filter at 8 MB. Exceeding its capacity only raises the false positive rate.
MAX_WORDS = 1 << 20


def might_contain(df: DataFrame, key_col: str) -> Column:
    """Return a size-capped Bloom filter predicate matching every key in the materialized ``df``, with few false positives."""
    spark = df.sparkSession
    num_words = min(df.count() // KEYS_PER_WORD + 1, MAX_WORDS)
    word_index = F.pmod(
        F.shiftright(F.xxhash64(key_col), 6 * BITS_PER_KEY), F.lit(num_words)
    )
    bits = (
        F.expr(f"shiftleft(1L, int(shiftright(xxhash64({key_col}), {6 * n}) & 63))")
        for n in range(BITS_PER_KEY)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    words_df = df.select(word_index.alias("id"), mask.alias("bits")).union(
        spark.range(num_words).withColumn("bits", F.lit(0))
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("id", "bits")))["bits"].alias(
        "words"
    )
    bitset_df = materialize(
        words_df.groupBy("id").agg(F.bit_or("bits").alias("bits")).agg(sorted_words),
        "bloom-filter",
    )
    return F.get(bitset_df.scalar(), word_index.cast("int")).bitwiseAND(mask) == mask
