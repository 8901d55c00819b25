"""Hierarchical language identification: predict the language family, then the language within that family.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed byte n-grams.
A classifier trained on only two related languages can focus on the features that distinguish them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from standin.llm.chunks import Columns, map_text_column
from standin.llm.spans import TextBuffer

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# ISO 639-1 codes by language family. Any other label is treated as its own family.
LANGUAGE_FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv".split(),
    "romance": "ca es fr gl it la oc pt ro".split(),
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "baltic": "lt lv".split(),
    "celtic": "br cy ga gd".split(),
    "uralic": "et fi hu".split(),
    "turkic": "az kk ky tr tt uz".split(),
    "semitic": "am ar he mt".split(),
    "indo-iranian": "bn fa gu hi ku mr ne pa ps si ur".split(),
    "dravidian": "kn ml ta te".split(),
    "austronesian": "id jv mg ms su tl".split(),
}

_FEATURE_BITS = 12
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_LETTERS_ONLY_TABLE = bytes(
    value if value > 127 or bytes([value]).isalpha() else ord(" ")
    for value in range(256)
)
_EXCERPT_CHARS = 40
_PENALTY = 10.0
_EPOCHS = 12
_CONFIDENCE_PER_MARGIN = 4.0

# The two groups of languages that a binary classifier separates. A positive margin predicts the first.
BinaryProblem = tuple[tuple[str, ...], tuple[str, ...]]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained model: its languages grouped by family, and the SVM weights for each binary problem."""

    families: tuple[tuple[str, ...], ...]
    machines: Mapping[BinaryProblem, np.ndarray]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        docs_per_language: int = 1000,
        families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    ) -> LanguageIdentifier:
        """Train on up to ``docs_per_language`` distinct texts per ``lang``, sampled by hash.

        Rows with a null language or no letters are ignored. Each SVM is trained in a single task on at
        most that many documents per class, using both the full text and a short excerpt of each.
        """
        valid_docs = labelled.where(F.col("lang").isNotNull() & _has_letter()).select(
            "lang", "text"
        )
        counts = dict(
            valid_docs.groupBy("lang")
            .agg(F.approx_count_distinct("text"))
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(counts) > MAX_LANGUAGES:
            raise ValueError(f"more than {MAX_LANGUAGES} languages are labelled")
        grouped = _group_by_family(sorted(counts), families)
        problems = [
            *combinations(grouped, 2),
            *(pair for family in grouped for pair in combinations(zip(family), 2)),
        ]
        if not problems:
            return cls(grouped, {})
        examples = _build_training_examples(
            _sample_per_language(valid_docs, counts, docs_per_language),
            problems,
            docs_per_language,
        )
        trained = (
            examples.groupBy("contest")
            .applyInArrow(_train_svm, "contest int, weights binary")
            .collect()
        )
        return cls(
            grouped,
            {
                problems[row.contest]: np.frombuffer(row.weights, np.float32)
                for row in trained
            },
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, lang_pred, score)`` for every row, based only on its full text.

        ``score`` is the product of the predicted class's lowest pairwise confidence at each stage. Null
        texts and texts without letters get ``und`` with score 0, as do all texts if the model has no
        languages. Ties are broken by family, then by label, in sorted order. Other columns are ignored
        regardless of their names, and empty input returns no rows.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        texts = docs.select(
            "doc_id", F.when(_has_letter(), F.col("text")).alias("text")
        )
        valid_texts = texts.withColumn("text", F.make_valid_utf8("text"))
        return map_text_column(
            valid_texts,
            lambda chunk: model.value.classify(chunk),
            "lang_pred string, score double",
        )

    def classify(self, texts: pa.Array) -> Columns:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            features = ngram_features(texts)
            has_text = texts.is_valid().to_numpy(zero_copy_only=False)
            family_ids, family_confidence = self._winners(self.families, features)
            for family_id, family in enumerate(self.families):
                rows = np.flatnonzero(has_text & (family_ids == family_id))
                language_ids, confidence = self._winners(
                    tuple(zip(family)), features[rows]
                )
                labels[rows], scores[rows] = (
                    np.array(family, object)[language_ids],
                    family_confidence[rows] * confidence,
                )
        return {"lang_pred": labels, "score": scores}

    def _winners(
        self, classes: Sequence[tuple[str, ...]], features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's top-voted class index and its lowest pairwise confidence, which also breaks ties."""
        votes = np.zeros((len(classes), len(features)))
        min_confidence = np.ones((len(classes), len(features)))
        for first, second in combinations(range(len(classes)), 2):
            margin = features @ self.machines[classes[first], classes[second]]
            for class_id, class_margin in ((first, margin), (second, -margin)):
                votes[class_id] += class_margin > 0
                min_confidence[class_id] = np.minimum(
                    min_confidence[class_id],
                    (1 + np.tanh(class_margin * _CONFIDENCE_PER_MARGIN / 2)) / 2,
                )
        predictions = np.argmax(2 * votes + min_confidence, axis=0)
        return predictions, min_confidence[predictions, np.arange(len(features))]


def ngram_features(chunk: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of its hashed lowercase n-grams' relative frequencies."""
    texts = TextBuffer(pc.utf8_lower(chunk))
    padding = b" " * (_MAX_NGRAM_LENGTH - 1)
    letters = np.frombuffer(
        padding.join([b"", *texts.parts, b""]).translate(_LETTERS_ONLY_TABLE), np.uint8
    )
    windows = np.ndarray(
        len(letters) - len(padding), "<u4", letters, strides=(1,)
    ).copy()
    buckets = np.empty((len(windows), _MAX_NGRAM_LENGTH), np.uint16)
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        ngrams = windows & np.uint32((1 << 8 * length) - 1)
        buckets[:, length - 1] = ngrams * np.uint32(0x9E3779B1) >> np.uint32(
            32 - _FEATURE_BITS
        )
    counts = np.empty((len(chunk), _NUM_FEATURES), np.float32)
    offsets = texts.offsets + (len(padding) - 1) * np.arange(len(chunk) + 1)
    for row, (start, end) in enumerate(pairwise(offsets)):
        counts[row] = np.bincount(buckets[start:end].ravel(), minlength=_NUM_FEATURES)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> tuple[tuple[str, ...], ...]:
    groups = [
        tuple(language for language in languages if language in members)
        for members in families.values()
    ]
    singletons = [
        (language,)
        for language in languages
        if not any(language in family for family in groups)
    ]
    return tuple(sorted(filter(None, groups + singletons)))


def _sample_per_language(
    docs: DataFrame, counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Rank and keep the ``sample_size`` lowest-hash distinct texts per language, dropping most others before the shuffle."""
    scaled_hash = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / (1 << 40)
    fractions = F.create_map(
        *(
            F.lit(part)
            for lang, count in counts.items()
            for part in (lang, 2 * sample_size / count)
        )
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(scaled_hash))
    sampled = docs.where(scaled_hash < fractions[F.col("lang")]).distinct()
    return sampled.withColumn("rank", rank).where(F.col("rank") <= sample_size)


def _build_training_examples(
    sample: DataFrame, problems: Sequence[BinaryProblem], docs_per_class: int
) -> DataFrame:
    """Build each problem's feature vectors, labelled by ``sign``. A class's languages split ``docs_per_class`` evenly."""
    entries = [
        (language, problem_id, sign, max(1, docs_per_class // len(languages)))
        for problem_id, problem in enumerate(problems)
        for languages, sign in zip(problem, (1, -1))
        for language in languages
    ]
    assignments = sample.sparkSession.createDataFrame(
        entries, "lang string, contest int, sign int, places int"
    )
    text = F.make_valid_utf8("text")
    start = 1 + F.pmod(
        F.hash("text"), F.greatest(F.length("text") - _EXCERPT_CHARS, F.lit(1))
    )
    excerpt = F.substring(text, start, 4 + F.col("rank") % _EXCERPT_CHARS)
    variants = sample.select(
        "lang", "rank", F.posexplode(F.array(text, excerpt)).alias("form", "text")
    )

    def extract_features(chunk: pa.Array) -> Columns:
        return {
            "features": [
                row.tobytes() for row in ngram_features(chunk).astype(np.float16)
            ]
        }

    vectors = map_text_column(variants, extract_features, "features binary")
    return vectors.join(F.broadcast(assignments), "lang").where(
        F.col("rank") <= F.col("places")
    )


def _train_svm(examples: pa.Table) -> pa.Table:
    """Minimise the squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    order = pc.sort_indices(
        examples, [(key, "ascending") for key in ("lang", "rank", "form")]
    ).to_numpy()
    signed_features = np.empty((len(examples), _NUM_FEATURES), np.float32)
    for row, (features, sign) in enumerate(
        zip(examples["features"], examples["sign"].to_pylist())
    ):
        signed_features[row] = sign * np.frombuffer(features.as_buffer(), np.float16)
    weights = np.zeros(_NUM_FEATURES, np.float32)
    duals = [0.0] * len(signed_features)
    ridge = 1 / (2 * _PENALTY)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for row in rng.permutation(order).tolist():
            gradient = float(signed_features[row] @ weights) - 1 + ridge * duals[row]
            if delta := max(-gradient / (1 + ridge), -duals[row]):
                duals[row] += delta
                weights += delta * signed_features[row]
    return pa.table(
        {"contest": examples["contest"][:1], "weights": [weights.tobytes()]}
    )
