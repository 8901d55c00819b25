"""Tests for base counts and the language model against Python references, and perplexity bands on synthetic text."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from standin.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    Corpus,
    LanguageModel,
    TokenMode,
    estimate_discounts,
    extract_ngrams,
)
from standin.llm.ngram_counts import widened
from standin.llm.quality import evaluate_quality
from standin.llm.spans import TextBuffer
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    sort_rows,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import sample_folder, collect_sorted_tuples


def base_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def kneser_ney(counts, ngram, min_count):
    """Compute the interpolated Kneser-Ney probability recursively from a dictionary of n-gram counts."""
    continuation_counts = Counter(observed[1:] for observed in counts)
    lower_order_prob = (
        kneser_ney(continuation_counts, ngram[1:], min_count)
        if len(ngram) > 1
        else 2**-32
    )
    discounts = [
        0,
        *estimate_discounts(
            [list(counts.values()).count(frequency) for frequency in (1, 2, 3, 4)]
        ),
    ]
    discounts[:min_count] = range(min_count)
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    discounted_mass = sum(discounts[min(count, 3)] for count in context_counts)
    return (
        counts[ngram]
        - discounts[min(counts[ngram], 3)]
        + discounted_mass * lower_order_prob
    ) / sum(context_counts)


def tokenize_texts(texts):
    return TextBuffer(pa.array(texts)).words()


@pytest.mark.parametrize(
    ("order", "min_count", "kind"),
    [
        (3, 1, TokenMode.WORDS),
        (3, 2, TokenMode.WORDS),
        (2, 2, TokenMode.WORDS),
        (3, 2, TokenMode.SHAPES),
    ],
)
def test_model_matches_reference_and_probabilities_sum_to_one(
    spark, tmp_path, order, min_count, kind
):
    texts = [
        " ".join(
            f"{word}{len(word) * seed % 3}" for word in generate_text(seed, 60).split()
        )
        for seed in range(30)
    ]
    corpus = Corpus.of(
        make_documents_df(spark, make_document_rows(texts)), str(tmp_path / "families")
    )
    model = LanguageModel.fit(corpus, str(tmp_path / "model"), order, min_count, kind)
    train_ngrams = widened(extract_ngrams(tokenize_texts(texts), order, kind))
    counts = Counter(zip(*(tokens.tolist() for tokens in train_ngrams)))

    eval_tokens = tokenize_texts([f"{texts[0][:60]} Unheard-of {texts[1][:40]}"])
    eval_ngrams = zip(
        *(
            tokens.tolist()
            for tokens in widened(extract_ngrams(eval_tokens, order, kind))
        )
    )
    expected_probs = [kneser_ney(counts, ngram, min_count) for ngram in eval_ngrams]
    assert model.perplexities(eval_tokens)[0] == pytest.approx(
        math.exp(-np.log(expected_probs).mean()), rel=1e-5
    )

    vocabulary = np.append(np.unique(train_ngrams[-1]), np.uint64(12345))
    context = [np.full(len(vocabulary), tokens[5]) for tokens in train_ngrams[:-1]]
    *known_probs, unknown_prob = model.probabilities([*context, vocabulary])
    assert sum(known_probs) + unknown_prob * (
        2**32 - len(known_probs)
    ) == pytest.approx(1, rel=1e-5)


def test_discounts_use_counts_of_counts_with_fallback_for_sparse_data():
    assert estimate_discounts([60, 20, 10, 5]) == pytest.approx((0.6, 1.1, 1.8))
    assert (
        estimate_discounts([5, 0, 1, 1])
        == estimate_discounts([1, 1, 50, 1])
        == FALLBACK_DISCOUNTS
    )


def test_per_language_perplexity_bands_reject_outliers_and_retain_duplicated_prose(
    large_scale_spark,
):
    clean_texts = [generate_text(seed, 300) for seed in range(150)] + [
        replace_random_words(generate_text(777, 300), seed, 2) for seed in range(100)
    ]
    # Synthetic outliers: lists (perplexity too low) and out-of-vocabulary words (perplexity too high).
    list_texts = [
        " | ".join(f"entry{seed}x{i}ly" for i in range(100)) for seed in range(15)
    ]
    gibberish = " ".join(f"Zq{chr(97 + i % 26)}{chr(65 + i // 26)}" for i in range(100))
    list_language_rows = [
        (1000 + seed, text.replace("entry", "row"), "lists", "web")
        for seed, text in enumerate(list_texts)
    ]
    rows = (
        make_edge_case_rows(30_000)
        + make_document_rows([*clean_texts, *list_texts, gibberish])
        + list_language_rows
    )

    quality_df = evaluate_quality(make_documents_df(large_scale_spark, rows))
    assert collect_sorted_tuples(quality_df, *quality_df.columns[:7]) == sort_rows(
        [(row[0], *base_counts(row[1])) for row in rows]
    )
    by_id = {row.doc_id: row for row in quality_df.collect()}
    assert not any(row.kept and row.base_failed for row in by_id.values())
    assert all(
        by_id[doc_id].kept for doc_id in [*range(250), *range(1000, 1015), -50, -60]
    )
    assert all(
        row.shape_perplexity < row.shape_band_low and not row.kept
        for row in map(by_id.get, range(250, 265))
    )
    assert by_id[265].perplexity > by_id[265].band_high and not by_id[265].kept


def test_retains_sample_prose_and_rejects_garbled_copies(spark):
    sample = pq.read_table(f"{sample_folder('sf0.1')}/documents.parquet").to_pylist()
    rows = [(row["doc_id"], row["text"], row["lang"], row["source"]) for row in sample]
    word_counts = Counter(word for row in rows for word in words(row[1]))
    rng = random.Random(0)

    def compute_symbol_ratio(text, symbols):
        return sum(map(text.count, symbols)) / max(len(words(text)), 1)

    def garble_word(word):
        return (
            word
            if word_counts[word] > 400
            else "".join(rng.choices("qxzjkwv", k=len(word[:-2]))) + word[-2:]
        )

    symbols_by_label = {"symbols": "#*$%&", "lists": "|"}
    label_by_id = {
        row[0]: next(
            (
                label
                for label in symbols_by_label
                if compute_symbol_ratio(row[1], symbols_by_label[label]) > 0.2
            ),
            "prose",
        )
        for row in rows
    }
    clean_rows = [
        row
        for row in rows
        if label_by_id[row[0]] == "prose" and len(words(row[1])) >= 50
    ]
    # Garble clean texts to create synthetic negative examples.
    garbled_rows = [
        (-n, " ".join(map(garble_word, words(row[1]))), *row[2:])
        for n, row in enumerate(clean_rows[:100], start=1)
    ]

    keep_flags = {label: [] for label in ("prose", "garbled", *symbols_by_label)}
    for row in (
        evaluate_quality(make_documents_df(spark, rows + garbled_rows))
        .where("NOT base_failed")
        .collect()
    ):
        keep_flags[label_by_id.get(row.doc_id, "garbled")].append(row.kept)
    pass_rates = {label: np.mean(flags) for label, flags in keep_flags.items()}
    assert pass_rates["prose"] >= 0.98, pass_rates
    assert (
        max(pass_rates["garbled"], pass_rates["symbols"]) <= 0.1
        and pass_rates["lists"] <= 0.15
    ), pass_rates


@pytest.mark.parametrize("texts", [[], [None]])
def test_empty_or_null_corpus_retains_no_documents(spark, texts):
    assert collect_sorted_tuples(
        evaluate_quality(make_documents_df(spark, make_document_rows(texts))), "kept"
    ) == [(False,)] * len(texts)
