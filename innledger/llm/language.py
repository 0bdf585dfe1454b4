"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed character n-grams.
Each family's classifiers are trained only on its own languages, so their weights focus on the
features that distinguish closely related languages.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from innledger.llm.batches import iter_batch_slices, text_udf
from innledger.llm.codepoints import LOWER, MARK, CodePoints
from innledger.llm.expressions import let
from innledger.llm.fitting import sample_labelled_documents, minimize

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Each unlisted language is treated as its own family.
FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "austronesian": ("id", "jv", "ms", "tl"),
}

LONGEST_NGRAM = 3
FEATURE_BITS = 12
HASH_MULTIPLIER = 0x9E3779B1
EXCERPT_WORDS = 6
ERROR_COST = 2.0
ITERATIONS = 40
# Sigmoid slope: a text on an SVM's margin gets a pairwise confidence of 0.98.
MARGIN_SLOPE = 4.0


def _count_per_text(code_points: CodePoints, mask: np.ndarray) -> np.ndarray:
    return np.add.reduceat(mask, code_points.offsets[:-1], dtype=np.int64)


def _extract_features(code_points: CodePoints) -> np.ndarray:
    """Return the square roots of each text's relative hashed n-gram frequencies."""
    in_word = code_points.kinds >= MARK
    # Collapse each run of non-word characters into one separator, and prepend one to each text.
    keep_mask = in_word | np.roll(in_word, 1)
    sizes = _count_per_text(code_points, keep_mask)
    starts = np.cumsum(sizes) - sizes
    symbols = np.insert(
        (code_points.folded * in_word)[keep_mask], starts, 0
    ) + np.uint32(1)
    row_offsets = np.repeat(
        np.arange(len(sizes), dtype=np.uint32) << FEATURE_BITS, sizes + 1
    )

    counts = np.zeros(len(sizes) << FEATURE_BITS, np.float32)
    hashes = np.zeros(len(symbols) + 1, np.uint32)
    for shift in range(min(LONGEST_NGRAM, len(symbols))):
        hashes = (hashes[:-1] ^ (hashes[:-1] >> 15) ^ symbols[shift:]) * np.uint32(
            HASH_MULTIPLIER
        )
        flat_idx = row_offsets[shift:] | (hashes >> (32 - FEATURE_BITS))
        counts += np.bincount(
            flat_idx[row_offsets[shift:] == row_offsets[: len(hashes)]],
            minlength=len(counts),
        )
    counts = counts.reshape(len(sizes), -1)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def _fit_svm(features: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit linear SVM weights by minimizing the class-balanced squared hinge loss."""
    signs = np.where(is_positive, 1.0, -1.0)
    costs = ERROR_COST / (
        2 * np.where(is_positive, is_positive.mean(), 1 - is_positive.mean())
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        slack = np.maximum(0, 1 - signs * (features @ weights.astype(np.float32)))
        weighted_feature_sum = (costs * signs * slack).astype(np.float32) @ features
        return (
            weights @ weights / 2 + costs @ slack**2,
            weights - 2 * weighted_feature_sum,
        )

    return minimize(objective, np.zeros(features.shape[1]), ITERATIONS)


@dataclass(frozen=True)
class Duels:
    """A one-vs-one classifier with a linear SVM for each pair of ``classes``."""

    classes: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "Duels":
        classes = np.unique(labels)
        svm_weights = []
        for first, second in combinations(classes, 2):
            pair_mask = (labels == first) | (labels == second)
            svm_weights.append(
                _fit_svm(features[pair_mask], labels[pair_mask] == first)
            )
        return cls(classes, np.reshape(svm_weights, (-1, features.shape[1])))

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes and its minimum pairwise confidence for each row.

        Ties are broken by that confidence, then alphabetically.
        """
        probs = (1 + np.tanh(MARGIN_SLOPE / 2 * (features @ self.weights.T))) / 2
        first, second = np.triu_indices(len(self.classes), 1)
        pairwise_probs = np.ones((len(features), len(self.classes), len(self.classes)))
        pairwise_probs[:, first, second], pairwise_probs[:, second, first] = (
            probs,
            1 - probs,
        )
        min_probs = pairwise_probs.min(axis=2)
        predicted_idx = ((pairwise_probs > 0.5).sum(axis=2) + min_probs).argmax(axis=1)
        return (
            self.classes[predicted_idx],
            min_probs[np.arange(len(features)), predicted_idx],
        )


@dataclass(frozen=True)
class LanguageModel:
    """The training alphabet, the family classifier and one language classifier per family."""

    alphabet: np.ndarray
    between_families: Duels | None
    within_family: Mapping[str, Duels]

    def predict(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the predicted language, confidence and family for each text.

        The classifiers always predict some language, so the confidence is scaled by the fraction
        of the text's letters seen in training. A text in an unseen script therefore scores 0.
        """
        languages, families = np.full((2, len(texts)), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.between_families is not None:
            code_points = CodePoints(texts)
            letter_counts = _count_per_text(code_points, code_points.kinds >= LOWER)
            features = _extract_features(code_points)
            has_letters = letter_counts > 0
            families[has_letters], scores[has_letters] = self.between_families.decide(
                features[has_letters]
            )
            for family, classifier in self.within_family.items():
                family_mask = has_letters & (families == family)
                languages[family_mask], confidence = classifier.decide(
                    features[family_mask]
                )
                scores[family_mask] *= confidence
            known_letter_counts = _count_per_text(
                code_points, np.isin(code_points.folded, self.alphabet, kind="table")
            )
            scores *= known_letter_counts / np.maximum(letter_counts, 1)
        return languages, scores, families


def fit_language_model(
    documents: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_documents: int = 1600,
    max_bytes: int = 8_000_000,
) -> LanguageModel:
    """Train on a sample of rows that have a ``lang`` label and at least one letter in ``text``.

    The sample is limited to ``max_documents`` texts and ``max_bytes``, split equally across
    languages. It is augmented with a short excerpt from the middle of each text, so the margins
    also generalize to short texts.
    """
    labels = documents.select("doc_id", col("lang").alias("label"))
    examples = [
        (text, example["label"])
        for example in sample_labelled_documents(
            documents, labels, max_documents, max_bytes
        )
        for text in (example["text"], _extract_excerpt(example["text"]))
        if any(map(str.isalpha, text))
    ]
    if not examples:
        return LanguageModel(np.zeros(0, np.uint32), None, {})

    texts, languages = zip(*examples, strict=True)
    features = np.empty((len(texts), 1 << FEATURE_BITS), np.float32)
    alphabet = np.zeros(0, np.uint32)
    for batch_slice in iter_batch_slices([len(text) for text in texts]):
        code_points = CodePoints(texts[batch_slice])
        features[batch_slice] = _extract_features(code_points)
        alphabet = np.union1d(alphabet, code_points.folded[code_points.kinds >= LOWER])
    family_by_language = {
        language: name for name, members in families.items() for language in members
    }
    family_labels = np.array(
        [family_by_language.get(language, language) for language in languages], object
    )
    language_labels = np.array(languages, object)
    return LanguageModel(
        alphabet,
        Duels.fit(features, family_labels),
        {
            name: Duels.fit(
                features[family_labels == name], language_labels[family_labels == name]
            )
            for name in {*family_labels}
        },
    )


def _extract_excerpt(text: str) -> str:
    words = text.split()
    return " ".join(words[len(words) // 2 :][:EXCERPT_WORDS])


def _predict_language(model: LanguageModel) -> Column:
    return text_udf(model.predict, "lang_pred string, score double, family string")(
        "text"
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``family`` for each row.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the
    model had no training data. Duplicate rows and null ids are preserved.
    """
    return documents.select("doc_id", _predict_language(model).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose language is identified with at least ``min_score``, preserving all columns.

    If the model had no training data, only texts with no letters are dropped.
    """
    if model.between_families is None:
        return documents.filter(col("text").rlike(r"\p{L}"))
    return documents.filter(
        let(
            _predict_language(model),
            lambda pred: (pred["lang_pred"] != UNDETERMINED)
            & (pred["score"] >= min_score),
        )
    )
