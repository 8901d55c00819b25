"""Tests for language identification, evaluated on held-out documents."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from standin.llm.language_id import UNDETERMINED, LanguageIdentifier
from standin.llm.queries import predicted_languages, read_table
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from tests.support import sample_folder, collect_sorted_tuples

# Synthetic languages with real language codes. Related languages differ in one syllable; families differ in vowels.
SPELLINGS = {
    "da": {},
    "sv": {"k": "g"},
    "nb": {"m": "b"},
    "es": {"a": "á", "o": "ue"},
    "pt": {"a": "á", "o": "ue", "l": "lh"},
    "unheard-of": {"a": "я", "i": "ы"},
}


def make_multilingual_rows(seeds, n_words):
    return [
        (
            100 * index + seed,
            generate_text(100 * index + seed, n_words).translate(
                str.maketrans(spelling)
            ),
            language,
            "web",
        )
        for index, (language, spelling) in enumerate(SPELLINGS.items())
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (1, "unlabelled", None, None),
        (2, None, "da", None),
        (3, "123", "digits", None),
    ]
    return LanguageIdentifier.fit(
        make_documents_df(spark, make_multilingual_rows(range(60), 80) + invalid_rows),
        docs_per_language=40,
    )


def test_distinguishes_languages_within_a_family(spark, model):
    assert model.families == (("da", "nb", "sv"), ("es", "pt"), ("unheard-of",))
    assert len(model.machines) == 3 + 3 + 1
    held_out = make_multilingual_rows(range(60, 90), 60)
    mislabelled = [(doc_id, text, "xx", "web") for doc_id, text, *_ in held_out]
    predicted = dict(
        collect_sorted_tuples(
            model.predict(make_documents_df(spark, mislabelled)), "doc_id", "lang_pred"
        )
    )
    assert sum(predicted[row[0]] == row[2] for row in held_out) >= 0.98 * len(held_out)


def test_uses_full_text_and_marks_only_texts_without_letters_undetermined(spark, model):
    mixed_text = generate_text(1, 2000) + generate_text(2, 40_000).translate(
        str.maketrans(SPELLINGS["unheard-of"])
    )
    rows = [*make_edge_case_rows(), (1, mixed_text, "da", "web")]
    predictions_df = model.predict(make_documents_df(spark, rows))
    assert predictions_df.where("score BETWEEN 0 AND 1").count() == len(rows)
    assert collect_sorted_tuples(
        predictions_df.where(f"lang_pred = '{UNDETERMINED}'"), "doc_id"
    ) == [(None,), (-6,), (-3,), (-2,), (-1,)]
    assert predictions_df.where("doc_id = 1").first().lang_pred == "unheard-of"


def reference_prediction(model, text):
    """Compute the expected label and score in plain Python, using n-gram counts and one-vs-one voting."""
    padded = b"   " + re.sub(rb"[^a-z\x80-\xff]", b" ", text.lower().encode()) + b"   "
    ngrams = [
        padded[start : start + length]
        for start in range(len(padded) - 3)
        for length in (1, 2, 3, 4)
    ]
    counts = Counter(
        int.from_bytes(ngram, "little") * 0x9E3779B1 % 2**32 >> 20 for ngram in ngrams
    )

    def compute_margin(candidate, other):
        if (candidate, other) not in model.machines:
            return -compute_margin(other, candidate)
        return sum(
            float(model.machines[candidate, other][bucket]) * math.sqrt(n / len(ngrams))
            for bucket, n in counts.items()
        )

    def select_by_vote(candidates):
        margins = {
            candidate: [
                compute_margin(candidate, other)
                for other in candidates
                if other != candidate
            ]
            for candidate in candidates
        }
        best = max(
            candidates,
            key=lambda candidate: (
                sum(margin > 0 for margin in margins[candidate]),
                min(margins[candidate], default=0),
            ),
        )
        return best, 1 / (1 + math.exp(-4 * min(margins[best], default=math.inf)))

    family, family_confidence = select_by_vote(model.families)
    (label,), confidence = select_by_vote([(language,) for language in family])
    return label, pytest.approx(family_confidence * confidence, rel=1e-4)


def test_predictions_match_reference_on_short_ambiguous_texts(spark, model):
    rows = make_multilingual_rows(range(60, 80), 3)
    expected = [(row[0], *reference_prediction(model, row[1])) for row in rows]
    assert (
        collect_sorted_tuples(model.predict(make_documents_df(spark, rows))) == expected
    )


def test_ties_resolve_to_first_label(model):
    zero_weight_model = LanguageIdentifier(
        model.families, {pair: np.zeros(4096) for pair in model.machines}
    )
    assert [*map(list, zero_weight_model.classify(pa.array(["ka lo"])).values())] == [
        ["da"],
        [0.25],
    ]


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    docs_df = make_documents_df(spark, make_multilingual_rows(range(20), 30))
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    relabelled_df = docs_df.withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    )
    for name, df in (("true", docs_df), ("false", relabelled_df)):
        df.write.parquet(str(tmp_path / name / "documents.parquet"))
    original_result, relabelled_result = (
        collect_sorted_tuples(predicted_languages(spark, str(tmp_path / name)))
        for name in ("true", "false")
    )
    assert original_result == relabelled_result


def test_handles_single_language_and_empty_input(spark):
    docs_df = make_documents_df(spark, [(1, "word", "da", None)])
    empty_df = make_documents_df(spark, [])
    assert collect_sorted_tuples(LanguageIdentifier.fit(docs_df).predict(docs_df)) == [
        (1, "da", 1.0)
    ]
    assert collect_sorted_tuples(LanguageIdentifier.fit(empty_df).predict(docs_df)) == [
        (1, UNDETERMINED, 0.0)
    ]
    assert LanguageIdentifier.fit(docs_df).predict(empty_df).collect() == []


def test_accuracy_on_held_out_sample_documents(spark):
    folder = sample_folder("sf0.01")
    docs_df = read_table(spark, folder, "documents")
    held_out_df = (
        predicted_languages(spark, folder).where("held_out").join(docs_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98
