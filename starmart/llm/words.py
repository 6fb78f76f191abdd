"""Vectorized tokenization of texts into 64-bit word and shingle hashes.

A word is a run of letters, digits and combining marks. Words are lowercased before hashing, so
comparisons ignore case, punctuation and whitespace.
"""

import functools
import unicodedata
from collections.abc import Callable, Sequence

import numpy as np

from starmart.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    offsets_to_row_indices,
    ranges,
    mix64,
)

_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
_POWER_CACHE_SIZE = 5 << 16


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and text offsets, with a newline after each text."""
    encoded = "\n".join([*texts, ""]).encode("utf-32-le")
    return np.frombuffer(encoded, np.uint32), sizes_to_offsets(
        [len(text) + 1 for text in texts]
    )


def translate(codes: np.ndarray, char_mapper: Callable[[str], int]) -> np.ndarray:
    """Map code points through a lookup table, calling ``char_mapper`` once per distinct one."""
    alphabet = [*range(128), *np.flatnonzero(np.bincount(codes[codes > 127])).tolist()]
    lookup_table = np.zeros(alphabet[-1] + 1, np.uint32)
    lookup_table[alphabet] = [char_mapper(chr(code)) for code in alphabet]
    return lookup_table.take(codes)


def _normalize_word_character(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LNM" else 0
    )


@functools.cache
def _cached_powers(base: np.uint64) -> np.ndarray:
    return np.cumprod(np.full(_POWER_CACHE_SIZE, base))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    if count <= _POWER_CACHE_SIZE:
        return _cached_powers(base)[:count]
    return np.cumprod(np.full(count, base))


class SliceHasher:
    """Polynomial rolling hash that uses prefix sums to hash any slice in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(GOLDEN_GAMMA, len(values)), out=self._sums[1:])
        self._shifts = _powers(_GOLDEN_GAMMA_INVERSE, len(values) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])


class Words:
    """A batch of texts tokenized into words.

    ``codes`` holds the code points of all texts, and ``starts`` and ``ends`` locate each word in
    it. ``bounds`` holds each text's word offsets and ``text_bounds`` its offsets into ``codes``.
    """

    def __init__(self, texts: Sequence[str]):
        self.codes, self.text_bounds = to_code_points(texts)
        normalized = translate(self.codes, _normalize_word_character)
        word_boundaries = np.flatnonzero(np.diff(normalized > 0, prepend=False))
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.owners = offsets_to_row_indices(self.bounds)
        self._hash = SliceHasher(normalized)
        self.hashes = self._hash(self.starts, self.ends)

    def stems(self, prefix_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and prefix hashes of words longer than ``prefix_length``."""
        indices = np.flatnonzero(self.ends - self.starts > prefix_length)
        return indices, ~self._hash(
            self.starts[indices], self.starts[indices] + prefix_length
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles and their offsets per text.

        A text with fewer words yields a single shingle, or none if it has no words.
        """
        word_counts = np.diff(self.bounds)
        shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        starts = ranges(self.bounds[:-1], shingle_counts)
        ends = starts + np.repeat(np.minimum(word_counts, width), shingle_counts)
        return SliceHasher(self.hashes)(starts, ends), sizes_to_offsets(shingle_counts)
