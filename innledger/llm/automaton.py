"""A backoff n-gram model represented as a weighted automaton with failure arcs.

Each state is a history seen in training, with an arc for every token observed after it. Any other
token follows the failure arc, which applies the backoff weight and drops the oldest token of the
history (Allauzen, Mohri and Roark, "Generalized Algorithms for Constructing Statistical Language
Models", 2003). The root state is the empty history and accepts every token.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd

END_TOKEN = 0
ROOT_STATE = 0
LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Add-one smoothing for unigrams and Witten-Bell-style interpolation for higher orders.

    A history seen c times gives the lower-order model a pseudocount of ``scale * c ** power``.
    This estimates its distinct continuations with Heaps' law, avoiding a second counting pass.
    """

    scale: float = 4.0
    power: float = 0.75

    def reserve(self, counts: np.ndarray) -> np.ndarray:
        return self.scale * np.maximum(counts, 1) ** self.power


@dataclass(frozen=True)
class Ngrams:
    """N-grams of one order: the n-gram ID ending at each token (or -1) and the training counts."""

    ending_at: np.ndarray
    counts: np.ndarray


class BackoffAutomaton:
    """An automaton restricted to the states and arcs needed to score a stream of ``tokens``.

    Each text ends with ``END_TOKEN``, which also marks the start of the next text.
    ``ngrams_by_order`` yields the stream's n-grams from unigrams (indexed by token ID) up to
    ``order``. ``unigram_total`` is the denominator for add-one smoothing.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        ngrams_by_order: Iterable[Ngrams],
        order: int,
        unigram_total: int,
        smoothing: Smoothing,
    ):
        ngrams_by_order = iter(ngrams_by_order)
        lower_order = next(ngrams_by_order)
        self._order = order
        self._labels = len(lower_order.counts)
        probs = (lower_order.counts + 1) / unigram_total
        suffix_states = np.full(self._labels, ROOT_STATE)
        failure_arcs = [(np.array([ROOT_STATE]), np.zeros(1))]

        def add_states(counts: np.ndarray, is_extendable: np.ndarray) -> np.ndarray:
            """Return each n-gram's target: a new state for a history, else its suffix's state."""
            states = suffix_states.copy()
            history_ids = np.flatnonzero((counts > 0) & is_extendable)
            states[history_ids] = sum(
                len(targets) for targets, _ in failure_arcs
            ) + np.arange(len(history_ids))
            pseudocounts = smoothing.reserve(counts[history_ids])
            failure_arcs.append(
                (
                    suffix_states[history_ids],
                    np.log10(pseudocounts / (counts[history_ids] + pseudocounts)),
                )
            )
            return states

        states = add_states(lower_order.counts, np.full(self._labels, order > 1))
        arcs = [(np.arange(self._labels), np.log10(probs), states)]
        for length, ngrams in enumerate(ngrams_by_order, 2):
            positions = np.empty(len(ngrams.counts) + 1, np.int64)
            positions[ngrams.ending_at] = np.arange(len(tokens))
            positions = positions[:-1]
            history = lower_order.ending_at[positions - 1]
            suffix = lower_order.ending_at[positions]
            pseudocounts = smoothing.reserve(lower_order.counts)[history]
            total = lower_order.counts[history] + pseudocounts
            probs = (ngrams.counts + pseudocounts * probs[suffix]) / total
            keys, suffix_states = (
                states[history] * self._labels + tokens[positions],
                states[suffix],
            )
            states = add_states(
                ngrams.counts, (tokens[positions] != END_TOKEN) & (length < order)
            )
            is_observed = ngrams.counts > 0
            lower_order = ngrams
            arcs.append(
                (keys[is_observed], np.log10(probs[is_observed]), states[is_observed])
            )

        keys, self._arc_weights, self._arc_targets = _concat_columns(arcs)
        self._arcs = pd.Index(keys)
        self._failure_targets, self._failure_weights = _concat_columns(failure_arcs)

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token, computed in one left-to-right pass.

        The stream is split into vectorized lanes. A state depends only on the last ``order - 1``
        tokens, so each lane starts that many tokens early to reach the correct initial state.
        """
        lane_starts = np.arange(0, len(tokens), LANE_TOKENS)
        states = np.full(len(lane_starts), ROOT_STATE)
        weights = [
            self._step(states, tokens.take(lane_starts + step, mode="wrap"))
            for step in range(1 - self._order, LANE_TOKENS)
        ]
        return np.column_stack(weights[self._order - 1 :]).ravel()[: len(tokens)]

    def _step(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Consume one label per lane, following failure arcs as needed, and return the weights."""
        weights = np.zeros(len(states))
        lanes = np.arange(len(states))
        while len(lanes):
            arcs = self._arcs.get_indexer(states[lanes] * self._labels + labels[lanes])
            matched_lanes, arcs, lanes = (
                lanes[arcs >= 0],
                arcs[arcs >= 0],
                lanes[arcs < 0],
            )
            weights[matched_lanes] += self._arc_weights[arcs]
            states[matched_lanes] = self._arc_targets[arcs]
            weights[lanes] += self._failure_weights[states[lanes]]
            states[lanes] = self._failure_targets[states[lanes]]
        return weights


def _concat_columns(parts: list[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    return [np.concatenate(column) for column in zip(*parts, strict=True)]
