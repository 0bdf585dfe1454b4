"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on binary token labels. These come from annotated spans or, when only document
labels are available, are inferred from cue words and affixes that indicate toxicity.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from innledger.llm.batches import text_udf
from innledger.llm.codepoints import DIGIT, CodePoints, RollingHash, mix64, runs
from innledger.llm.crf import forward_backward
from innledger.llm.fitting import sample_labelled_documents, minimize

log = logging.getLogger(__name__)

FEATURE_BITS = 22
PREFIX_LENGTHS = (8, 7, 6, 5, 4, 3)
SUFFIX_LENGTH = 4
# Down-weight neighbour features so that a word is not flagged just for being between toxic words.
NEIGHBOUR_FEATURE_VALUE = 0.5
REPEATED_NGRAM_LENGTH = 4
MIN_CUE_TEXTS = 3
WEIGHT_DECAY = 0.1
ITERATIONS = 20
# The prior assumes that a single toxic word makes a text toxic.
PRIOR_SEVERITY = (3.0, 0.0, 0.0)
TOXICITY_THRESHOLD = 0.5
RESULT_FIELDS = "score double, spans array<struct<start: int, end: int, score: double>>"


class Chain:
    """A batch of texts as one token sequence, with an empty boundary token around every text.

    ``features`` has one column per distinct word, and ``word`` maps each token to its column. The
    rows hold hashed features for the word, its prefixes and its suffix, then for the word as a
    token's left and right neighbour. Feature 0 means no feature.
    """

    def __init__(self, texts: Sequence[str]):
        code_points = CodePoints(texts)
        starts, ends = runs(code_points.kinds >= DIGIT)
        insert_indices = np.searchsorted(starts, code_points.offsets)
        self.starts, self.ends = (
            np.insert(offsets, insert_indices, code_points.offsets)
            for offsets in (starts, ends)
        )
        self.borders = insert_indices + np.arange(len(insert_indices))

        hashes = RollingHash(code_points.folded)
        self.word, distinct_hashes = pd.factorize(hashes.of(self.starts, self.ends))
        start, end = np.empty((2, len(distinct_hashes)), np.int64)
        start[self.word], end[self.word] = self.starts, self.ends
        feature_spans = [
            (start, end),
            *((start, start + length) for length in PREFIX_LENGTHS),
            (end - SUFFIX_LENGTH, end),
            *[(start, end)] * 2,
        ]
        self.features = np.zeros((len(feature_spans), len(distinct_hashes)), np.int64)
        for row, (span_start, span_end) in enumerate(feature_spans):
            in_bounds = (span_start >= start) & (span_end <= end)
            salted = mix64(
                hashes.of(span_start[in_bounds], span_end[in_bounds])
                ^ np.uint64(row << 56)
            )
            self.features[row, in_bounds] = salted >> (64 - FEATURE_BITS)

    def emissions(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Return each token's toxic emission score, given one weight per entry of ``features``."""
        scores = weights[:-2].sum(axis=0, dtype=np.float64)[self.word] + bias
        scores[1:] += NEIGHBOUR_FEATURE_VALUE * weights[-2][self.word[:-1]]
        scores[:-1] += NEIGHBOUR_FEATURE_VALUE * weights[-1][self.word[1:]]
        scores[self.borders] = -np.inf
        return scores

    def feature_totals(self, values: np.ndarray) -> np.ndarray:
        """For each entry of ``features``, sum ``values`` over the tokens with that feature."""
        neighbour_values = NEIGHBOUR_FEATURE_VALUE * values
        bincount_args = [
            (self.word, values),
            (self.word[:-1], neighbour_values[1:]),
            (self.word[1:], neighbour_values[:-1]),
        ]
        word_totals, *neighbour_totals = (
            np.bincount(*args, minlength=self.features.shape[1])
            for args in bincount_args
        )
        return np.stack([word_totals] * (len(self.features) - 2) + neighbour_totals)


@dataclass(frozen=True)
class Field:
    """CRF weights for the hashed features seen in training."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    transition: float

    @classmethod
    def fit(cls, chain: Chain, is_toxic: np.ndarray) -> "Field":
        """Maximise the likelihood of the token labels. With no positives, every token scores 0."""
        if not is_toxic.any():
            log.warning("The labels show no toxic word, so every text will score 0")
            return cls(np.zeros(0, np.int32), np.zeros(0, np.float32), -np.inf, 0.0)
        feature_indices, features = pd.factorize(chain.features.ravel())

        def compute_sufficient_stats(tags: np.ndarray, pair_count: float) -> np.ndarray:
            totals = np.bincount(
                feature_indices, chain.feature_totals(tags).ravel()
            ) * (features != 0)
            return np.append(totals, [tags.sum(), pair_count])

        observed = compute_sufficient_stats(
            is_toxic.astype(float), (is_toxic[:-1] & is_toxic[1:]).sum()
        )
        initial_weights = np.append(
            np.zeros(len(features)), [np.log(is_toxic.mean()), 0.0]
        )
        # Precondition by each weight's expected curvature, which saves most iterations.
        baseline = compute_sufficient_stats(
            np.full(len(is_toxic), is_toxic.mean()), 0.0
        )
        scale = (WEIGHT_DECAY + (observed + baseline) / 100) ** -0.5

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            delta = scale * params
            weights = initial_weights + delta
            emissions = chain.emissions(
                weights[feature_indices].reshape(chain.features.shape), weights[-2]
            )
            posterior = forward_backward(emissions, weights[-1])
            expected = compute_sufficient_stats(
                posterior.marginals, posterior.expected_pairs
            )
            loss = (
                posterior.log_partition
                - weights @ observed
                + WEIGHT_DECAY / 2 * delta @ delta
            )
            return loss, scale * (expected - observed + WEIGHT_DECAY * delta)

        fitted = initial_weights + scale * minimize(
            objective, np.zeros(len(initial_weights)), ITERATIONS
        )
        return cls(
            features.astype(np.int32),
            fitted[:-2].astype(np.float32),
            fitted[-2],
            fitted[-1],
        )

    @cached_property
    def _weight_table(self) -> np.ndarray:
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[self.features] = self.weights
        return table

    def marginals(self, chain: Chain) -> np.ndarray:
        """Return each token's marginal probability of being toxic."""
        emissions = chain.emissions(self._weight_table[chain.features], self.bias)
        return forward_backward(emissions, self.transition).marginals


@dataclass(frozen=True)
class ToxicityTagger:
    """A CRF plus a logistic model that aggregates its marginals into a document score.

    The score is the maximum marginal times the probability that the whole text is toxic, given
    its count and density of toxic words.
    """

    field: Field
    severity: np.ndarray

    @classmethod
    def fit(
        cls, chain: Chain, token_labels: np.ndarray, text_labels: np.ndarray
    ) -> Self:
        crf = Field.fit(chain, token_labels)
        max_marginals, text_features = _aggregate_marginals(chain, crf.marginals(chain))

        def objective(severity: np.ndarray) -> tuple[float, np.ndarray]:
            log_odds = text_features @ severity
            delta = severity - PRIOR_SEVERITY
            loss = max_marginals @ (np.logaddexp(0, log_odds) - text_labels * log_odds)
            gradient = (
                max_marginals * (_logistic(log_odds) - text_labels) @ text_features
            )
            return (
                loss + WEIGHT_DECAY / 2 * delta @ delta,
                gradient + WEIGHT_DECAY * delta,
            )

        return cls(crf, minimize(objective, np.array(PRIOR_SEVERITY), ITERATIONS))

    def tag(self, texts: Sequence[str]) -> tuple[np.ndarray, list]:
        """Return the toxicity score and toxic spans of each text."""
        chain = Chain(texts)
        marginals = self.field.marginals(chain)
        spans = [[] for _ in texts]
        for run_start, run_end in zip(
            *runs(marginals >= TOXICITY_THRESHOLD), strict=True
        ):
            text_index = np.searchsorted(chain.borders, run_start) - 1
            text_offset = chain.starts[chain.borders[text_index]]
            start = chain.starts[run_start] - text_offset
            end = chain.ends[run_end - 1] - text_offset
            spans[text_index].append((start, end, marginals[run_start:run_end].max()))
        max_marginals, text_features = _aggregate_marginals(chain, marginals)
        return max_marginals * _logistic(text_features @ self.severity), spans


def _aggregate_marginals(
    chain: Chain, marginals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's maximum marginal and its features for the logistic model.

    The features are an intercept and log1p of the expected toxic words, in total and per hundred.
    """
    expected = np.add.reduceat(marginals, chain.borders[:-1])
    per_hundred = 100 * expected / np.diff(chain.borders)
    text_features = np.column_stack(
        [np.ones(len(expected)), np.log1p(expected), np.log1p(per_hundred)]
    )
    return np.maximum.reduceat(marginals, chain.borders[:-1]), text_features


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_from_spans(
    annotated: DataFrame, max_documents: int = 2000, max_bytes: int = 5_000_000
) -> ToxicityTagger:
    """Train on texts whose ``spans`` mark the toxic words with ``start`` and ``end`` offsets.

    Uses a sample of at most ``max_documents`` and ``max_bytes``, half of it with spans. Texts
    with null spans are treated as unannotated and skipped.
    """
    labels = annotated.where("spans IS NOT NULL").selectExpr(
        "doc_id", "size(spans) > 0 AS label"
    )
    sample = sample_labelled_documents(
        annotated, labels, max_documents, max_bytes, "spans"
    )
    chain = Chain([example["text"] for example in sample])
    token_labels = np.zeros(len(chain.word), bool)
    for example, left_boundary, right_boundary in zip(
        sample, chain.borders, chain.borders[1:], strict=False
    ):
        token_slice = slice(left_boundary + 1, right_boundary)
        starts, ends = (
            offsets[token_slice] - chain.starts[left_boundary]
            for offsets in (chain.starts, chain.ends)
        )
        for span in example["spans"]:
            if span and None not in (span["start"], span["end"]):
                token_labels[token_slice] |= (starts < span["end"]) & (
                    ends > span["start"]
                )
    return ToxicityTagger.fit(
        chain, token_labels, np.array([example["label"] for example in sample])
    )


def fit_from_document_labels(
    documents: DataFrame,
    labels: DataFrame,
    purity: float = 0.995,
    max_documents: int = 2000,
    max_bytes: int = 5_000_000,
) -> ToxicityTagger:
    """Train on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Uses a sample of at most ``max_documents`` and ``max_bytes``, half of it toxic. A cue is a
    word or affix whose fraction of occurrences in toxic documents is close to ``purity``.
    Tokens that match a cue are labelled toxic.
    """
    valid_labels = labels.where(col("toxic").isin(0, 1)).select(
        "doc_id", col("toxic").alias("label")
    )
    sample = sample_labelled_documents(
        documents, valid_labels, max_documents, max_bytes
    )
    chain = Chain([example["text"] for example in sample])
    text_labels = np.array([example["label"] == 1 for example in sample], bool)
    return ToxicityTagger.fit(
        chain, _find_cue_tokens(chain, text_labels, purity), text_labels
    )


def _find_cue_tokens(
    chain: Chain, text_labels: np.ndarray, purity: float
) -> np.ndarray:
    """Return a mask of cue tokens, iterating on toxic texts with no cue yet to find rarer ones."""
    text_ids = (
        np.searchsorted(chain.borders, np.arange(len(chain.word)), side="right") - 1
    )
    token_labels = np.zeros(len(text_ids), bool)
    is_word = chain.ends > chain.starts
    tokens = np.flatnonzero(is_word & ~_find_repeated_tokens(chain))
    while (
        is_cue := _select_cue_words(
            chain, chain.word[tokens], text_ids[tokens], text_labels, purity
        )
    ).any():
        token_labels |= is_cue[chain.word] & is_word
        is_covered = text_labels & np.logical_or.reduceat(
            token_labels, chain.borders[:-1]
        )
        tokens = tokens[~is_covered[text_ids[tokens]]]
    return token_labels


def _select_cue_words(
    chain: Chain,
    word_ids: np.ndarray,
    text_ids: np.ndarray,
    text_labels: np.ndarray,
    purity: float,
) -> np.ndarray:
    """Greedily select significant cues by descending score and return a mask of their words.

    Each cue is rescored without the words already selected, so a benign prefix is not chosen
    just because one toxic word starts with it.
    """
    base_rate = (text_labels[text_ids].sum() + 1) / (len(text_ids) + 2)
    log_ratio = np.log(
        np.where(
            text_labels, purity / base_rate, min(1, (1 - purity) / (1 - base_rate))
        )
    )

    def score_cues(features: np.ndarray, text_ids: np.ndarray) -> pd.Series:
        # Occurrences within a text are not independent, so weight by the square root of the count.
        keys, counts = np.unique(
            features * len(text_labels) + text_ids, return_counts=True
        )
        features, text_ids = np.divmod(keys, len(text_labels))
        text_scores = pd.Series(np.sqrt(counts) * log_ratio[text_ids]).groupby(features)
        scores = text_scores.sum()[text_scores.size() >= MIN_CUE_TEXTS]
        return scores[(scores > np.log(chain.features.size)) & (scores.index != 0)]

    candidates = [
        (-score, row, cue)
        for row, features in enumerate(chain.features[:-2])
        for cue, score in score_cues(features[word_ids], text_ids).items()
    ]
    is_cue = np.zeros(chain.features.shape[1], bool)
    for _, row, cue in sorted(candidates):
        is_new_match = (chain.features[row] == cue) & ~is_cue
        matched_text_ids = text_ids[is_new_match[word_ids]]
        if len(score_cues(np.full(len(matched_text_ids), cue), matched_text_ids)):
            is_cue |= is_new_match
    return is_cue


def _find_repeated_tokens(chain: Chain) -> np.ndarray:
    """Return a mask of tokens in previously seen n-grams, which add no independent evidence."""
    hashes = RollingHash(mix64(chain.word.astype(np.uint64)))
    starts = np.arange(len(chain.word) - REPEATED_NGRAM_LENGTH + 1)
    duplicate_starts = starts[
        pd.Series(hashes.of(starts, starts + REPEATED_NGRAM_LENGTH))
        .duplicated()
        .to_numpy()
    ]
    is_repeated = np.zeros(len(chain.word), bool)
    is_repeated[duplicate_starts[:, None] + np.arange(REPEATED_NGRAM_LENGTH)] = True
    return is_repeated


def tag_toxicity(documents: DataFrame, tagger: ToxicityTagger) -> DataFrame:
    """Return ``doc_id``, ``score`` and the toxic ``spans`` for every row.

    A span is a run of words that are each more likely toxic than not, scored by their maximum
    probability. A null text or one without words scores 0, and length alone never makes a text
    toxic. Duplicate rows and null ids are preserved.
    """
    prediction = text_udf(tagger.tag, RESULT_FIELDS)("text")
    return documents.select("doc_id", prediction.alias("found")).select(
        "doc_id", "found.*"
    )
