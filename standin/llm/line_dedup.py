"""Near-duplicate line removal using an exact set-similarity join (Xiao et al., 2008).

Each line is represented as a set of lowercase words. Two similar sets must share one of their first
few words under any fixed ordering, and ordering by rarity makes those *prefixes* selective. Pairs that
share a prefix word go through length, positional and bitmap filters before their Jaccard similarity
is verified.

One earlier match is enough to mark a line as a duplicate. Lines are therefore compared with each
word's earliest postings first, and only unresolved lines with progressively more, which avoids
generating all pairs within a cluster of duplicates.

The implementation uses only DataFrame operations.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from standin.llm.documents import document_key
from standin.operators import joins
from standin.operators.bloom import might_contain
from standin.operators.joins import join_lookup, fits_one_task, hot_keys
from standin.operators.ranking import with_position
from standin.session import session_setting
from standin.sources.scratch import materialize, materialize_steps

# Words are counted in this many hash buckets, which caps the rarity table sent to every task at 1 MB.
_RARITY_BITS = 20
RARITY_BUCKETS = 1 << _RARITY_BITS
# Each page of buckets is aggregated in one row, so all pages fit in Spark's 65,536-row codegen hash map.
_PAGE_BITS = 4
_PAGE_BUCKETS = 1 << _PAGE_BITS
# Most stages process few lines. Below this partition size, task startup costs more than the work itself.
_MIN_PARTITION_SIZE_CONF = (
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
    "4m",
)

_RARITY_LEVELS = 128
_RARITY_SHIFT = 56
_OTHER_WHITESPACE = "\t\v\f\r"
# The signature columns that together identify a word set.
_WORD_SET_KEY = ["digest", "low", "high"]
# Require one more prefix match for every this many words of minimum overlap. This compensates for
# the bitmap filter, which is not selective on large sets.
_WORDS_PER_REQUIRED_MATCH = 40
# One bitmap is enough to distinguish sets of up to this many words. Only larger sets get a second.
_ONE_BITMAP_WORDS = 64
_INITIAL_POSTING_LIMIT = 2
_POSTING_LIMIT_GROWTH = 32
# Hashes have high cardinality, so Parquet would build a dictionary only to discard it.
_PLAIN_ENCODING_OPTIONS = {"parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class _JaccardBounds:
    """Integer bounds implied by a Jaccard similarity of at least ``ratio``."""

    ratio: Fraction

    def prefix_length(self, size: Column) -> Column:
        return (size - self.least_overlap(size) + self.meetings(size, size)).cast("int")

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of words a set shares with any similar set."""
        return _ceil_div(
            size.cast("long") * self.ratio.numerator, self.ratio.denominator
        )

    def largest_partner(self, size: Column) -> Column:
        """Return the maximum size of a similar set."""
        return F.call_function(
            "div",
            size.cast("long") * self.ratio.denominator,
            F.lit(self.ratio.numerator),
        )

    def overlap(self, size: Column, other_size: Column) -> Column:
        """Return the minimum number of words shared by two similar sets of the given sizes."""
        total_size = size.cast("long") + other_size
        return _ceil_div(
            total_size * self.ratio.numerator,
            self.ratio.numerator + self.ratio.denominator,
        )

    def meetings(self, size: Column, other_size: Column) -> Column:
        """Return the minimum number of prefix words shared by two similar sets."""
        return _ceil_div(
            self.least_overlap(F.least(size, other_size)), _WORDS_PER_REQUIRED_MATCH
        )

    def plausible(self, left: str, right: str) -> Column:
        """Check whether two postings of the same word, given as struct names or table aliases, pass all filters."""
        sizes = [F.col(f"{side}.size") for side in (left, right)]
        overlap = self.overlap(*sizes)
        min_matches = self.meetings(*sizes)
        low, high = (
            F.col(f"{left}.{bitmap}").bitwiseXOR(F.col(f"{right}.{bitmap}"))
            for bitmap in ("low", "high")
        )
        hamming_distance = F.bit_count(high) + F.bit_count(low.bitwiseXOR(high))
        max_distance = sizes[0] + sizes[1] - 2 * overlap
        return (
            (F.bit_count(low) <= max_distance)
            & (
                (F.least(*sizes) <= _ONE_BITMAP_WORDS)
                | (hamming_distance <= max_distance)
            )
            & (F.least(*sizes) >= overlap)
            & (F.col(f"{left}.index") < sizes[0] - overlap + min_matches)
            & (F.col(f"{right}.index") < sizes[1] - overlap + min_matches)
        )


def dedup_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove near-duplicate lines and return ``(doc_id, text, n_lines, n_removed, removed_lines)`` for every row.

    A line is removed if any earlier line, removed or not, has a Jaccard similarity of at least
    ``threshold`` with it. Lines are ordered by ``doc_id`` (nulls first), then text hash, then zero-based
    line number. Lines without words are kept, and a null text stays null with no lines. Rows with the
    same id and text are treated as one document and get the same result. Words are compared by 56-bit
    hashes. Texts and lines are never truncated, other columns are ignored regardless of their names,
    and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = docs.select(document_key().alias("identity"), "text")
    bounds = _JaccardBounds(Fraction(str(threshold)))
    with session_setting(docs.sparkSession, *_MIN_PARTITION_SIZE_CONF):
        removals = materialize_steps(
            docs.sparkSession,
            lambda: _find_lines_to_remove(texts, bounds),
            "removed-lines",
        )

    joined = texts.join(removals, "identity", "left").select(
        "identity.doc_id",
        "text",
        F.split("text", "\n").alias("lines"),
        F.coalesce("removed_lines", F.array()).alias("removed_lines"),
    )
    retained_indices = F.array_except(
        F.transform("lines", lambda _, index: index), "removed_lines"
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda index: F.get("lines", index)), "\n"
    )
    return joined.select(
        "doc_id",
        F.when(F.size("removed_lines") > 0, deduped_text)
        .otherwise(F.col("text"))
        .alias("text"),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
    )


def _find_lines_to_remove(texts: DataFrame, bounds: _JaccardBounds) -> DataFrame:
    """Return ``(identity, removed_lines)`` for all documents with lines to remove, and for some with none."""
    lines = texts.select(
        "identity",
        F.posexplode(F.split(_normalize_text("text"), "\n")).alias("number", "line"),
    )
    keyed_lines = lines.select(F.struct("identity", "number").alias("place"), "line")
    signatures = _materialize_signatures(keyed_lines, bounds)
    maybe_duplicate, first_occurrences = _find_duplicate_sets(signatures)
    near_duplicates = _find_near_duplicate_sets(
        texts, signatures.where(~maybe_duplicate).unionByName(first_occurrences), bounds
    )

    def select_line_numbers(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("place.identity.*", F.col("place.number").alias(name))

    flagged_lines = select_line_numbers(signatures.where(maybe_duplicate), "repeat")
    for rows, name in ((first_occurrences, "first"), (near_duplicates, "near")):
        flagged_lines = flagged_lines.unionByName(
            select_line_numbers(rows, name), allowMissingColumns=True
        )
    exact_duplicates = F.array_except(F.collect_set("repeat"), F.collect_list("first"))
    removed_lines = F.sort_array(
        F.array_union(exact_duplicates, F.collect_list("near"))
    ).alias("removed_lines")
    by_document = flagged_lines.groupBy("text_hash", "doc_id").agg(removed_lines)
    return by_document.select(
        F.struct("doc_id", "text_hash").alias("identity"), "removed_lines"
    )


def _find_duplicate_sets(signatures: DataFrame) -> tuple[Column, DataFrame]:
    """Return a Bloom filter predicate for duplicate word sets, and the first line of each set it matches.

    The predicate matches every line with a duplicated word set, plus a few false positives.
    """
    digests = (
        signatures.groupBy("digest").count().where(F.col("count") > 1).select("digest")
    )
    maybe_duplicate = might_contain(
        materialize(digests, "repeated-digests", _PLAIN_ENCODING_OPTIONS), "digest"
    )
    line = F.struct("place", *signatures.drop("place", *_WORD_SET_KEY).columns)
    first_occurrences = (
        signatures.where(maybe_duplicate)
        .groupBy(*_WORD_SET_KEY)
        .agg(F.min(line).alias("first"))
        .select(*_WORD_SET_KEY, "first.*")
    )
    return maybe_duplicate, materialize(
        first_occurrences, "repeated-sets", _PLAIN_ENCODING_OPTIONS
    )


def _normalize_text(text: str) -> Column:
    """Lowercase the text and replace ASCII whitespace other than newlines with spaces.

    Splitting on a literal space is several times faster than splitting on a regex.
    """
    normalized = F.col(text)
    has_other_whitespace = F.lit(False)
    for char in _OTHER_WHITESPACE:
        normalized = F.replace(normalized, F.lit(char), F.lit(" "))
        has_other_whitespace = has_other_whitespace | F.col(text).contains(char)
    # Checking for a character is much cheaper than running a replace that matches nothing.
    return F.lower(F.when(has_other_whitespace, normalized).otherwise(F.col(text)))


def _hashes(normalized_line: Column) -> Column:
    return F.transform(F.split(normalized_line, " "), lambda word: F.xxhash64(word))


def _empty_word_hash() -> Column:
    """Return the hash of the empty token produced by consecutive spaces."""
    return F.xxhash64(F.lit(""))


def _word_set(normalized_line: Column) -> Column:
    return F.array_except(_hashes(normalized_line), F.array(_empty_word_hash()))


def _rarity_bucket(word: Column) -> Column:
    return word.bitwiseAND(RARITY_BUCKETS - 1)


def _build_rarity_table(lines: DataFrame, words: Column | None = None) -> DataFrame:
    """Build a single-row table with an array of log-scaled word counts, one byte per hash bucket.

    ``words`` holds the hashes to count and defaults to the hashes of all words in ``line``.
    """
    spark = lines.sparkSession
    bucket = _rarity_bucket(F.col("word"))
    exploded = lines.select(
        F.explode(_hashes(F.col("line")) if words is None else words).alias("word")
    )
    page = F.shiftright(bucket, _PAGE_BITS).alias("page")
    offset = bucket.bitwiseAND(_PAGE_BUCKETS - 1).alias("at")
    counts = (
        F.count(F.when(F.col("at") == index, 1)) for index in range(_PAGE_BUCKETS)
    )
    levels = F.array(
        *(
            F.ceil(2 * F.log2(F.greatest(count, F.lit(1)))).cast("byte")
            for count in counts
        )
    )
    page_levels = (
        exploded.select(page, offset).groupBy("page").agg(levels.alias("levels"))
    )
    # Include empty pages so that array indices line up with bucket numbers.
    all_pages = spark.range(RARITY_BUCKETS >> _PAGE_BITS, numPartitions=1).toDF("page")
    pages = all_pages.join(page_levels.hint("merge"), "page", "left")
    filled_levels = F.coalesce(
        "levels", F.array_repeat(F.lit(0).cast("byte"), _PAGE_BUCKETS)
    ).alias("levels")
    bucket_levels = F.flatten(
        F.sort_array(F.collect_list(F.struct("page", filled_levels)))["levels"]
    )
    return materialize(pages.agg(bucket_levels.alias("rarities")), "rarities")


def _lookup_constant(values: Iterable[int], index: Column) -> Column:
    """Look up a 64-bit constant by index. In Spark's interpreted lambdas, this is much cheaper than casts and shifts."""
    signed = (value - (1 << 64) if value >> 63 else value for value in values)
    return F.expr(f"array({', '.join(f'{value}L' for value in signed)})")[index]


def _small_bitmap_sql(indices: range) -> str:
    """Build SQL for the bitmap of the ``words`` at the given indices. Unlike a lambda, this supports codegen."""
    if len(indices) == 1:
        return f"IF(size(words) > {indices[0]}, shiftleft(1L, int(words[{indices[0]}] & 63)), 0L)"
    return f"({_small_bitmap_sql(indices[::2])} ^ {_small_bitmap_sql(indices[1::2])})"


def _materialize_signatures(lines: DataFrame, bounds: _JaccardBounds) -> DataFrame:
    """Materialize the signature of each non-blank line, with a ``line_id`` to use as a compact join key."""
    word_sets = lines.where(F.trim("line") != "").select(
        "place", _word_set(F.col("line")).alias("words")
    )
    # Word counts and signatures both read the sets. Persisting is much cheaper than tokenizing twice.
    word_sets.persist(StorageLevel.DISK_ONLY)
    try:
        signatures = _compute_set_signatures(
            word_sets, _build_rarity_table(word_sets, F.col("words")), bounds
        )
        return materialize(
            signatures.withColumn("line_id", F.monotonically_increasing_id()),
            "signatures",
            _PLAIN_ENCODING_OPTIONS,
        )
    finally:
        word_sets.unpersist(blocking=True)


def _compute_set_signatures(
    word_sets: DataFrame, rarities: DataFrame, bounds: _JaccardBounds
) -> DataFrame:
    """Compute each word set's size, digest, bitmaps and prefix, and whether the prefix contains a common word."""

    def build_sort_key(word: Column, rarities: Column) -> Column:
        rarity_bits = _lookup_constant(
            (level << _RARITY_SHIFT for level in range(_RARITY_LEVELS)),
            rarities[_rarity_bucket(word)],
        )
        # Keys are never null, but Spark only sorts an array without boxing if its elements are non-nullable.
        return F.coalesce(
            rarity_bits.bitwiseOR(F.shiftrightunsigned(word, 64 - _RARITY_SHIFT)), word
        )

    def build_bitmap(n_buckets: int) -> Column:
        """Build an XOR bitmap from the words in the first ``n_buckets`` of 128 hash buckets.

        Each word flips one bit, so two sets differ in at least as many words as their bitmaps do in bits.
        XORing the bitmap of all buckets with that of the first half gives the bitmap of the second half.
        """
        masks = [1 << bit % 64 if bit < n_buckets else 0 for bit in range(128)]
        zero = F.lit(0).cast("long")
        return F.aggregate(
            "words",
            zero,
            lambda acc, word: acc.bitwiseXOR(
                _lookup_constant(masks, word.bitwiseAND(127))
            ),
        )

    keys = F.transform("words", lambda word: build_sort_key(word, F.col("rarities")))
    sorted_sets = word_sets.withColumn("rarities", rarities.scalar()).select(
        "place", F.sort_array(keys).alias("words")
    )
    size = F.size("words")
    small_bitmap = F.expr(_small_bitmap_sql(range(_ONE_BITMAP_WORDS)))
    prefix = F.slice("words", 1, bounds.prefix_length(size))
    return sorted_sets.select(
        "place",
        size.alias("size"),
        F.xxhash64("words").alias("digest"),
        F.when(size > _ONE_BITMAP_WORDS, build_bitmap(128))
        .otherwise(small_bitmap)
        .alias("low"),
        F.when(size > _ONE_BITMAP_WORDS, build_bitmap(64)).otherwise(0).alias("high"),
        F.transform(prefix, lambda word: F.hash(word)).alias("prefix"),
        (
            F.shiftright(F.element_at(prefix, -1), _RARITY_SHIFT)
            >= 2 * math.log2(joins.MIN_HOT_ROWS)
        ).alias("is_common"),
    )


def _find_near_duplicate_sets(
    texts: DataFrame, distinct_sets: DataFrame, bounds: _JaccardBounds
) -> DataFrame:
    """Return the location (``place``) of each distinct word set that is similar to an earlier one."""
    hot_words = hot_keys(
        _build_prefix_postings(distinct_sets.where("is_common"), bounds)
        .groupBy("word")
        .count(),
        ["word"],
    )
    candidates = _find_candidate_postings(distinct_sets, hot_words, bounds)
    with_locations = candidates.join(
        distinct_sets.select("line_id", "place").hint("merge"), "line_id"
    )
    postings = materialize(
        _with_posting_positions(with_locations, hot_words),
        "holders",
        _PLAIN_ENCODING_OPTIONS,
    )
    word_sets = materialize(
        _load_word_sets(postings, texts), "line-sets", _PLAIN_ENCODING_OPTIONS
    )
    postings = postings.drop("place")
    locations = word_sets.drop("words")
    word_sets = word_sets.drop("place")

    duplicate_ids = postings.select("line_id").limit(0)
    unresolved = postings.where(F.col("position") > 0)
    limit = _INITIAL_POSTING_LIMIT
    while not unresolved.isEmpty():
        # The first pass needs nearly all postings and word sets. Later passes need few, so prefilter them.
        is_first_pass = limit == _INITIAL_POSTING_LIMIT
        earliest = postings.where(F.col("position") < limit)
        earliest = (
            earliest
            if is_first_pass
            else _prefilter_by_keys(earliest, unresolved.select("word"))
        )
        pairs = materialize(
            _find_candidate_pairs(unresolved, earliest, bounds), "line-pairs"
        )
        candidate_sets = (
            word_sets
            if is_first_pass
            else _prefilter_by_keys(
                word_sets, pairs.select("line_id").union(pairs.select("match"))
            )
        )
        matched_ids = materialize(
            _verified(pairs, candidate_sets, bounds), "matched-lines"
        )
        duplicate_ids = duplicate_ids.union(matched_ids)
        pending_ids = unresolved.where(F.col("position") > limit).select("line_id")
        if pending_ids.isEmpty():
            break
        unresolved = unresolved.join(
            pending_ids.join(matched_ids, "line_id", "left_anti"),
            "line_id",
            "left_semi",
        )
        unresolved = materialize(unresolved, "unsettled")
        limit = limit * _POSTING_LIMIT_GROWTH
    return locations.join(duplicate_ids, "line_id", "left_semi").select("place")


def _prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the rows that match the materialized ``keys``, possibly with a few false positives."""
    (key,) = keys.columns
    return (
        rows.join(F.broadcast(keys), key, "left_semi")
        if fits_one_task(keys)
        else rows.where(might_contain(keys, key))
    )


def _with_posting_positions(
    postings: DataFrame, hot_words: DataFrame | None
) -> DataFrame:
    """Add each posting's ``position`` in its word's posting list. Only ``hot_words`` need ranking across tasks."""
    if hot_words is not None:
        return with_position(materialize(postings, "postings"), ["place"], ["word"])
    position = F.row_number().over(Window.partitionBy("word").orderBy("place")) - 1
    return postings.withColumn("position", position.cast("long"))


def _build_prefix_postings(
    distinct_sets: DataFrame, bounds: _JaccardBounds
) -> DataFrame:
    """Emit a posting per prefix ``word`` of each set, keyed by size band so sets of very different sizes never join.

    A band starts at each power of two, and two sets join in the band of the larger one. A set therefore
    also emits postings in higher bands, but only for the shorter prefix that their smallest sets require.
    """
    size, band = F.col("size"), F.col("band")
    bands = F.sequence(
        *(
            F.length(F.bin(set_size)) - 1
            for set_size in (size, bounds.largest_partner(size))
        )
    )
    band_min_size = F.call_function("shiftleft", F.lit(1).cast("long"), band)
    short_prefix = F.slice(
        "prefix",
        1,
        (size - bounds.overlap(size, band_min_size) + bounds.meetings(size, size)).cast(
            "int"
        ),
    )
    prefix = F.when(band_min_size > size, short_prefix).otherwise(F.col("prefix"))
    postings = distinct_sets.withColumn("band", F.explode(bands)).select(
        "*", F.posexplode(prefix).alias("index", "word")
    )
    word = F.shiftleft(band.cast("long"), 32).bitwiseOR(
        F.col("word").bitwiseAND((1 << 32) - 1)
    )
    return postings.select(
        "line_id", "size", "low", "high", "index", word.alias("word")
    )


def _find_candidate_postings(
    distinct_sets: DataFrame, hot_words: DataFrame | None, bounds: _JaccardBounds
) -> DataFrame:
    """Return the prefix postings that match another set's posting and pass the filters. Typically few do.

    ``hot_words`` have too many postings for one task, so they bypass the self-join and keep all their postings.
    """
    postings = _build_prefix_postings(distinct_sets, bounds)
    non_hot = (
        postings if hot_words is None else postings.join(hot_words, "word", "left_anti")
    )
    join_condition = (F.col("own.word") == F.col("other.word")) & (
        F.col("own.line_id") != F.col("other.line_id")
    )
    # Both sides read the same materialized tables with the same plan, so Spark reuses one shuffle exchange.
    candidates = non_hot.alias("own").join(
        non_hot.alias("other"),
        bounds.plausible("own", "other") & join_condition,
        "left_semi",
    )
    return (
        candidates
        if hot_words is None
        else candidates.unionByName(postings.join(hot_words, "word", "left_semi"))
    )


def _load_word_sets(postings: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``(line_id, place, words)`` for the lines referenced by ``postings``."""
    locations = postings.select(
        "line_id", "place.identity.*", "place.number"
    ).distinct()
    line_refs = locations.groupBy("text_hash", "doc_id").agg(
        F.collect_list(F.struct("line_id", "number")).alias("wanted")
    )
    line_refs = materialize(
        line_refs.select(F.struct("doc_id", "text_hash").alias("identity"), "wanted"),
        "line-numbers",
    )
    texts = texts.where(might_contain(line_refs, "identity.doc_id"))
    split_docs = (
        line_refs.join(texts, "identity")
        .dropDuplicates(["identity"])
        .withColumn("lines", F.split("text", "\n"))
    )
    selected_lines = F.transform(
        "wanted", lambda ref: ref.withField("line", F.get("lines", ref["number"]))
    )
    lines = split_docs.select("identity", F.inline(selected_lines))
    words = _word_set(_normalize_text("line"))
    return lines.select(
        "line_id", F.struct("identity", "number").alias("place"), words.alias("words")
    )


def _find_candidate_pairs(
    unresolved: DataFrame, earliest: DataFrame, bounds: _JaccardBounds
) -> DataFrame:
    later = unresolved.select("word", F.struct("*").alias("later"))
    earlier = earliest.select("word", F.struct("*").alias("earlier"))
    # Exclude self-matches, which occur when two prefix words of one line collide on their 32-bit hash.
    precedes = F.expr(
        "earlier.position < later.position AND earlier.line_id != later.line_id"
    )
    prefix_matches = join_lookup(
        later, earlier, ["word"], "inner", key_counts=later.groupBy("word").count()
    ).where(bounds.plausible("later", "earlier") & precedes)
    min_matches = bounds.meetings(F.col("later.size"), F.col("earlier.size")).alias(
        "needed"
    )
    pairs = prefix_matches.groupBy(
        "later.line_id", F.col("earlier.line_id").alias("match"), min_matches
    ).count()
    return pairs.where(F.col("count") >= F.col("needed")).select("line_id", "match")


def _verified(
    pairs: DataFrame, word_sets: DataFrame, bounds: _JaccardBounds
) -> DataFrame:
    """Return the line ids in the materialized ``pairs`` that meet the Jaccard threshold with their ``match``."""
    line_sets = pairs.join(word_sets, "line_id")
    match_sets = word_sets.toDF("match", "match_words")
    joined = join_lookup(
        line_sets,
        match_sets,
        ["match"],
        "inner",
        key_counts=pairs.groupBy("match").count(),
    )
    overlap = F.size(F.array_intersect("words", "match_words"))
    return (
        joined.where(overlap >= bounds.overlap(F.size("words"), F.size("match_words")))
        .select("line_id")
        .distinct()
    )


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend + (divisor - 1), F.lit(divisor))
