"""Exact inference for a linear-chain conditional random field (CRF) with binary tags.

The score of a tag sequence is the sum of the emission scores of tokens tagged 1, plus the
transition weight for each adjacent pair tagged 1. With two tags, all other transition weights
can be absorbed into the emissions. An emission of -inf forces tag 0, so it can separate texts
concatenated into a single chain.
"""

from dataclasses import dataclass
from math import isqrt

import numpy as np

# Above this score, the probability of tag 1 rounds to 1 in double precision.
MAX_EMISSION = 100.0


@dataclass(frozen=True)
class Posterior:
    """Per-token marginals for tag 1, the expected number of 1-to-1 transitions, and log Z."""

    marginals: np.ndarray
    expected_pairs: float
    log_partition: float


def forward_backward(emissions: np.ndarray, transition: float) -> Posterior:
    """Compute the posterior over all tag sequences of a non-empty chain."""
    potentials = np.exp(np.minimum(emissions, MAX_EMISSION))
    transition_potential = np.exp(transition)
    forward = _compute_forward_odds(potentials, transition_potential)
    backward = np.append(
        _compute_forward_odds(potentials[::-1], transition_potential)[::-1][1:], 0.0
    )
    pair_odds = transition_potential * forward * backward
    normalizer = 1 + forward + backward + pair_odds
    log_partition = (
        np.log1p(forward).sum() + np.maximum(emissions - MAX_EMISSION, 0).sum()
    )
    return Posterior(
        (forward + pair_odds) / normalizer,
        (pair_odds / normalizer).sum(),
        log_partition,
    )


def _compute_forward_odds(
    potentials: np.ndarray, transition_potential: float
) -> np.ndarray:
    """Compute the ratio of the forward variables for tag 1 and tag 0 at each token.

    The chain is split into blocks and the recurrence is vectorized across them. A first pass
    accumulates each block's transfer matrix, which gives the exact initial odds of the next block.
    """
    block_size = isqrt(len(potentials) // 4) + 1
    blocks = (
        np.pad(potentials, (0, -len(potentials) % block_size))
        .reshape(-1, block_size)
        .T.copy()
    )

    alpha_0, alpha_1 = np.eye(2)[:, :, None].repeat(blocks.shape[1], axis=2)
    for potential in blocks:
        alpha_0, alpha_1 = alpha_0 + alpha_1, potential * (
            alpha_0 + transition_potential * alpha_1
        )
        scale = alpha_0[0] + alpha_0[1]
        alpha_0 = alpha_0 / scale
        alpha_1 = alpha_1 / scale

    initial_odds = [0.0]
    for t00, t10, t01, t11 in np.vstack([alpha_0, alpha_1]).T[:-1].tolist():
        initial_odds.append(
            (t01 + t11 * initial_odds[-1]) / (t00 + t10 * initial_odds[-1])
        )

    odds = np.array(initial_odds)
    for step, potential in enumerate(blocks):
        odds = blocks[step] = potential * (1 + transition_potential * odds) / (1 + odds)
    return blocks.T.ravel()[: len(potentials)]
