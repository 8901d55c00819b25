"""Synthetic test documents: generated text and edge-case rows."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standin.llm.documents import WORD_PATTERN
from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = [
    "identity",
    "row",
    "kept",
    "size",
    "words",
    "place",
    "count",
    "n_rows",
    "copies",
    "turns",
    "a.b",
]

_SYLLABLES = "ka lo mi ne su ta ri vo pe da".split()
_WORDS = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(_SYLLABLES, repeat=length)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(_WORDS) + 1)))


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(
        random.Random(seed).choices(_WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with out-of-vocabulary tokens."""
    rng, tokens = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"new{seed}x{position}"
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\n\nTwo  Words\r\n",
    "12 345 !?",
    "nul\x00byte and no-break space \x1c \x85",
    "Straße İstanbul ΟΔΟΣ é ́ 東京タワー 😀👍🏽",
    "it's <|endoftext|> `quoted` a<|startoftext|>b <|ENDOFTEXT|> #*$%&",
    "x" * 3000,
    "same line\nsame line\n \n \nsame line",
]


def make_edge_case_rows(long_text_words: int = 300_000) -> list[tuple]:
    """Build rows covering the edge-case texts, a very long text, nulls, duplicates, and an ID with two texts."""
    rows = [
        (-index, text, "en", "web")
        for index, text in enumerate(EDGE_CASE_TEXTS, start=1)
    ]
    rows += [
        (2**62, generate_text(-100, long_text_words), "en", "web"),
        (-50, generate_text(9001, 80), None, None),
    ]
    rows += [(None, generate_text(9002, 80), "en", "web"), (None, None, None, None)]
    rows += [(-60, generate_text(9003, 80), "en", "web")] * 3
    return [
        *rows,
        (-70, generate_text(9004, 80), "en", "web"),
        (-70, generate_text(9005, 90), "en", "web"),
    ]


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return with_clashing_columns(make_df(spark, DOCUMENT_SCHEMA, rows))


def make_document_rows(texts: Sequence[str | None]) -> list[tuple]:
    return [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")))


def sort_rows(rows: Sequence[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``collect_sorted_tuples``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
