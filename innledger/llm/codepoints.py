"""Represent a batch of texts as one code point array, with word boundaries and substring hashes."""

import unicodedata
from collections.abc import Sequence

import numpy as np

from innledger.llm.batches import sizes_to_offsets

OTHER, DIGIT, MARK, LOWER, UPPER = range(5)

# SplitMix64 increment and multipliers.
GOLDEN = 0x9E3779B97F4A7C15
MIX_1 = 0xBF58476D1CE4E5B9
MIX_2 = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection where each bit depends on all others."""
    values = (values ^ (values >> 30)) * np.uint64(MIX_1)
    values = (values ^ (values >> 27)) * np.uint64(MIX_2)
    return values ^ (values >> 31)


class RollingHash:
    """Polynomial rolling hash with constant-time queries for any subarray."""

    def __init__(self, values: np.ndarray):
        self._undo = np.full(
            len(values) + 1, pow(GOLDEN, -1, 2**64), np.uint64
        ).cumprod()
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            np.full(len(values), GOLDEN, np.uint64).cumprod() * values,
            out=self._sums[1:],
        )

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Hash each ``[start, end)`` range. Equal contents hash equally, regardless of position."""
        return (self._sums[ends] - self._sums[starts]) * self._undo[starts]


class CodePoints:
    """Code points of newline-joined texts, with a leading and a trailing newline.

    ``folded`` holds the lowercased code points, ``kinds`` their character classes (caseless
    letters count as ``LOWER``), and ``offsets`` the start offset of each text.
    """

    def __init__(self, texts: Sequence[str]):
        joined = "\n".join(["", *texts, ""]).encode("utf-32-le", "replace")
        codes = np.frombuffer(joined, np.uint32).astype(np.intp)
        code_counts = np.bincount(codes)
        distinct_codes = np.flatnonzero(code_counts)
        lowercase_lookup = np.zeros(len(code_counts), np.uint32)
        class_lookup = np.zeros(len(code_counts), np.uint8)
        lowercase_lookup[distinct_codes] = [
            ord(chr(code).lower()[0]) for code in distinct_codes
        ]
        class_lookup[distinct_codes] = [
            _classify_character(chr(code)) for code in distinct_codes
        ]
        self.folded = lowercase_lookup[codes]
        self.kinds = class_lookup[codes]
        self.offsets = sizes_to_offsets([len(text) + 1 for text in texts]) + 1

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. Positions must be ascending."""
        counts = np.diff(np.searchsorted(positions, self.offsets))
        return np.repeat(np.arange(len(counts)), counts)


def _classify_character(character: str) -> int:
    if character.isalpha():
        return UPPER if character.isupper() else LOWER
    if character.isdecimal():
        return DIGIT
    return MARK if unicodedata.category(character).startswith("M") else OTHER


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of consecutive true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2].copy(), boundaries[1::2].copy()
