"""Alignment prefilter: check from context whether a shared seed can extend to a matching passage.

An alignment chains shared word bigrams with a bounded gap between them. If no such path reaches the
minimum passage length, or too few words match, alignment can be skipped. Words are compared by a
short hash, their *fingerprint*, so collisions can cause false positives but not false negatives.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starmart.llm.arrays import chunk_slices, ranges, find_run_offsets

FINGERPRINT_DTYPE = np.dtype("<u2")
_PROBE_PADDING = np.iinfo(FINGERPRINT_DTYPE).max
_PAIR_BATCH_SIZE = 1 << 12
_ROW_BATCH_SIZE = 1 << 11
_PROBE_BLOCK_SIZE = 32


def to_fingerprints(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to nonzero fingerprints; 0 is reserved for padding outside the text."""
    return (hashes % (_PROBE_PADDING - 1) + 1).astype(FINGERPRINT_DTYPE)


def _doubling_strides(width: int) -> Iterator[int]:
    """Yield the shifts that propagate a value across ``width`` positions by repeated doubling."""
    covered = 1
    while covered < width:
        yield min(covered, width - covered)
        covered *= 2


def _sliding_reduce(combine: np.ufunc, rows: np.ndarray, width: int) -> np.ndarray:
    for stride in _doubling_strides(width):
        rows = combine(rows[:-stride], rows[stride:])
    return rows


def _rebatch_pairs(
    chunks: Iterable[tuple], batch_size: int = _PAIR_BATCH_SIZE
) -> Iterator[np.ndarray]:
    """Regroup row index pairs into batches of ``batch_size``; the last may be smaller."""
    buffer = np.empty((2, 0), np.int64)
    for chunk in chunks:
        buffer = np.hstack([buffer, chunk])
        while buffer.shape[1] >= batch_size:
            batch, buffer = np.hsplit(buffer, [batch_size])
            yield batch
    if buffer.size:
        yield buffer


def _prefix_lcs_lengths(probe: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the longest common subsequence length of each ``probe`` prefix and ``target``.

    Prefixes are up to 64 words long. Uses the bit-parallel algorithm of Crochemore et al. (2001),
    vectorised across rows.
    """
    unmatched = np.full(len(probe), np.iinfo(np.uint64).max, "<u8")
    for word in target.T:
        matched = unmatched & np.packbits(
            probe == word[:, None], bitorder="little"
        ).view("<u8")
        unmatched = (unmatched + matched) | (unmatched - matched)
    increments = np.unpackbits(~unmatched.view(np.uint8), bitorder="little").reshape(
        -1, 64
    )
    return np.pad(increments.cumsum(axis=1, dtype=np.uint8), ((0, 0), (1, 0)))


@dataclass(frozen=True)
class PathSearch:
    """A banded search for alignment paths through shared seeds.

    Attributes:
        span: Minimum distance from the first shared bigram to the last.
        step: Maximum distance between consecutive shared bigrams, in either text.
        identity: Minimum fraction of matching words.
    """

    span: int
    step: int
    identity: float

    @property
    def _longest(self) -> int:
        """Maximum passage length to check; any longer passage contains a shorter valid one."""
        return 2 * (self.span + self.step)

    @property
    def _side(self) -> int:
        return math.ceil(max(self.span + self.step, 32) / self.step) * self.step

    @property
    def _band(self) -> int:
        """Half-width of the alignment band: the maximum offset between the texts, in words."""
        max_edits = self._longest * (1 - self.identity) / self.identity
        return 32 * (int(max_edits) // 32 + 1)

    @property
    def radius(self) -> int:
        """Number of context fingerprints required before a seed."""
        return self._side + self._band

    @property
    def width(self) -> int:
        """Total number of fingerprints in a context window."""
        return 2 * self.radius + 2

    def between(
        self, seeds, ids, positions, is_probe, fingerprints
    ) -> Iterator[np.ndarray]:
        """Yield the id pairs that may share a passage: probes in row 0, earlier targets in row 1.

        In periodic text a seed repeats within one step. Only its first occurrence is kept, since a
        path can reach the others from there. If two texts share many seeds, one is checked first
        and the rest only if that check fails.
        """
        order = np.lexsort((positions, ~is_probe, ids, seeds))
        order = order[
            find_run_offsets(
                *(x[order] for x in (seeds, ids, is_probe, positions // self.step))
            )[:-1]
        ]
        seeds, ids, is_probe = seeds[order], ids[order], is_probe[order]
        fingerprints = fingerprints.reshape(-1, self.width)[order]
        # Give probes a different padding value so it never matches the padding of a target.
        np.putmask(
            fingerprints, (fingerprints == 0) & is_probe[:, None], _PROBE_PADDING
        )
        bigrams = (
            fingerprints[:, :-1] * FINGERPRINT_DTYPE.type(40_502) + fingerprints[:, 1:]
        )
        probes = np.flatnonzero(is_probe)
        targets = np.flatnonzero(~is_probe)
        starts = np.searchsorted(seeds[targets], seeds[probes])
        counts = np.cumsum(~is_probe)[probes] - starts
        candidates = self._candidates(bigrams, probes, targets, starts, counts)
        text_indices = np.unique(ids, return_inverse=True)[1]
        for pairs in _rebatch_pairs(candidates, 32 * _PAIR_BATCH_SIZE):
            pair_keys = text_indices[pairs[0]] << 32 | text_indices[pairs[1]]
            first_indices = np.sort(np.unique(pair_keys, return_index=True)[1])
            matched = self._linked(bigrams, fingerprints, pairs[:, first_indices])
            is_pending = ~np.isin(
                pair_keys, text_indices[matched[0]] << 32 | text_indices[matched[1]]
            )
            is_pending[first_indices] = False
            yield ids[
                np.hstack(
                    [matched, self._linked(bigrams, fingerprints, pairs[:, is_pending])]
                )
            ]

    def _linked(
        self, bigrams: np.ndarray, fingerprints: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidate row pairs with a long enough path and enough matching words."""
        prefiltered = (
            pairs[:, self._may_span(bigrams, *pairs)]
            for pairs in _rebatch_pairs([candidates])
        )
        connected = (
            pairs[
                :,
                self._reach(bigrams, *pairs) + self._reach(bigrams[:, ::-1], *pairs)
                >= self.span,
            ]
            for pairs in _rebatch_pairs(prefiltered)
        )
        similar = (
            pairs[:, self._are_alike(*fingerprints[pairs])]
            for pairs in _rebatch_pairs(connected)
        )
        return np.hstack([candidates[:, :0], *similar])

    def _candidates(self, bigrams, probes, targets, starts, counts) -> Iterator[tuple]:
        """Pair each probe with ``counts`` targets from ``starts``, prefiltering frequent seeds."""
        probes = probes[counts > 0]
        starts = starts[counts > 0]
        counts = counts[counts > 0]
        seed_offsets = find_run_offsets(starts)
        emit_all_pairs = np.ones(len(probes), bool)
        pair_counts = np.diff(np.append(0, np.cumsum(counts))[seed_offsets])
        for seed in np.flatnonzero(pair_counts > _ROW_BATCH_SIZE):
            seed_start, seed_end = seed_offsets[seed : seed + 2]
            if pair_counts[seed] < 8 * (seed_end - seed_start + counts[seed_end - 1]):
                continue
            emit_all_pairs[seed_start:seed_end] = False
            for probe_offset in range(seed_start, seed_end, _ROW_BATCH_SIZE):
                rows = np.arange(
                    probe_offset, min(probe_offset + _ROW_BATCH_SIZE, seed_end)
                )
                seed_targets = targets[starts[seed_start] :][: counts[rows[-1]]]
                for target_offset in range(0, len(seed_targets), _ROW_BATCH_SIZE):
                    target_batch = seed_targets[
                        target_offset : target_offset + _ROW_BATCH_SIZE
                    ]
                    probe_indices, target_indices = self._sift(
                        bigrams[probes[rows]], bigrams[target_batch]
                    )
                    is_earlier = (
                        target_offset + target_indices < counts[rows[probe_indices]]
                    )
                    yield probes[rows[probe_indices[is_earlier]]], target_batch[
                        target_indices[is_earlier]
                    ]
        probes = probes[emit_all_pairs]
        starts = starts[emit_all_pairs]
        counts = counts[emit_all_pairs]
        for rows in chunk_slices(counts, 8 * _PAIR_BATCH_SIZE):
            yield probes[rows].repeat(counts[rows]), targets[
                ranges(starts[rows], counts[rows])
            ]

    def _sift(
        self, probe_bigrams: np.ndarray, target_bigrams: np.ndarray
    ) -> np.ndarray:
        """Return the row pairs that have a path when bigram order in the target is ignored.

        Each target row is one bit in a bitset, so 64 targets are checked at a time.
        """
        bitset_bytes = 8 * math.ceil(len(target_bigrams) / 64)
        tables = []
        for start in range(self._band, self._band + 2 * self._side, self.step):
            probe_keys = probe_bigrams[:, start : start + self.step].T
            is_probed = np.zeros(1 << 16, bool)
            is_probed[probe_keys] = True
            distinct_keys = np.flatnonzero(is_probed)
            key_to_slot = np.zeros(1 << 16, np.int32)
            key_to_slot[distinct_keys] = np.arange(1, len(distinct_keys) + 1)
            target_slots = key_to_slot.take(
                target_bigrams[:, start - self._band : start + self.step + self._band]
            )
            byte_indices = (
                target_slots * bitset_bytes
                + np.arange(len(target_bigrams))[:, None] // 8
            )
            table = np.zeros((len(distinct_keys) + 1) * bitset_bytes, np.uint8)
            for bit in range(8):
                table[byte_indices[bit::8]] |= 128 >> bit
            tables.append(
                (
                    table.reshape(-1, bitset_bytes).view(np.uint64),
                    key_to_slot.take(probe_keys),
                )
            )
        matches = []
        for block_start in range(0, len(probe_bigrams), _PROBE_BLOCK_SIZE):
            rows = slice(block_start, block_start + _PROBE_BLOCK_SIZE)
            hits = np.concatenate(
                [table.take(probe_keys[:, rows], 0) for table, probe_keys in tables]
            )
            hit_within_step = _sliding_reduce(np.bitwise_or, hits[1:], self.step)
            covers_span = _sliding_reduce(np.bitwise_and, hit_within_step, self.span)
            match_bits = np.bitwise_or.reduce(
                hits[: len(covers_span)] & covers_span
            ).view(np.uint8)
            matches.append(
                np.flatnonzero(np.unpackbits(match_bits).view(bool))
                + block_start * 8 * bitset_bytes
            )
        return np.array(np.divmod(np.concatenate(matches), 8 * bitset_bytes), np.int32)

    def _may_span(
        self, bigrams: np.ndarray, probes: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Check that enough consecutive steps share a bigram, a necessary condition for a path."""
        steps = np.full(len(probes), 2)
        min_steps = math.ceil(self.span / self.step)
        for context in (bigrams, bigrams[:, ::-1]):
            active = np.flatnonzero(steps < min_steps)
            for offset in range(self.step, self._side, self.step):
                start = self.radius + offset + 1
                end = self.radius + offset + self.step + 1
                target_window = context[
                    targets[active], start - self._band : end + self._band - 1
                ].T.copy()
                has_match = np.zeros(len(active), bool)
                for position, probe_keys in enumerate(
                    context[probes[active], start:end].T.copy()
                ):
                    has_match |= (
                        target_window[position : position + 2 * self._band]
                        == probe_keys
                    ).any(axis=0)
                steps[active] += has_match
                if not len(active := active[has_match & (steps[active] < min_steps)]):
                    break
        return steps >= min_steps

    def _reach(
        self, bigrams: np.ndarray, probes: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return how far each pair's path extends right of the seed, tracking diagonals as bits."""
        diagonals_per_bit = self._band // 32
        active = np.arange(len(probes))
        extension = np.zeros(len(probes), np.int64)
        previous_masks = np.zeros((self.step, len(probes)), np.uint64)
        previous_masks[-1] = np.iinfo(np.uint64).max
        strides = list(
            _doubling_strides(math.ceil((self.step - 1) / diagonals_per_bit) + 1)
        )
        for offset in range(0, self._side, self.step):
            start = self.radius + offset + 1
            end = self.radius + offset + self.step + 1
            target_window = bigrams[
                targets[active], start - self._band : end + self._band - 1
            ]
            probe_keys = bigrams[probes[active], start:end, None]
            is_match = (
                sliding_window_view(target_window, 2 * self._band, 1) == probe_keys
            )
            if diagonals_per_bit > 1:
                is_match = is_match.reshape(-1, diagonals_per_bit).any(axis=1)
            masks = (
                np.packbits(is_match, bitorder="little")
                .view("<u8")
                .reshape(-1, self.step)
                .T.copy()
            )
            predecessors = np.bitwise_or.accumulate(previous_masks[::-1])[::-1]
            reached = np.zeros_like(masks[0])
            for distance, (mask, reachable) in enumerate(
                zip(masks, predecessors), offset + 1
            ):
                reachable |= reached
                for stride in strides:
                    reachable |= reachable << stride | reachable >> stride
                mask &= reachable
                reached |= mask
                extension[active[mask > 0]] = distance
            active = active[reached > 0]
            previous_masks = np.compress(reached > 0, masks, axis=1)
            if not len(active):
                break
        return extension

    def _are_alike(self, probe: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Check whether each pair can reach ``identity``, assuming words beyond the window match."""

        def score_prefixes(
            probe: np.ndarray, target: np.ndarray, seed_position: int
        ) -> np.ndarray:
            lcs_lengths = _prefix_lcs_lengths(
                probe[:, seed_position : seed_position + 64].copy(),
                target[:, seed_position - self._band :],
            )
            scores = lcs_lengths - self.identity * np.arange(65)
            scores[:, -1] += (1 - self.identity) * max(self._longest - 64, 0)
            return scores

        right_scores = np.maximum.accumulate(
            score_prefixes(probe, target, self.radius)[:, ::-1], axis=1
        )[:, ::-1]
        left_scores = score_prefixes(probe[:, ::-1], target[:, ::-1], self.radius + 2)
        min_right_lengths = np.append(self.span + 2 - np.arange(64), 0).clip(0, 64)
        start_offsets = np.arange(self.step)
        shifted_scores = (
            right_scores[:, (self.span + 2 + start_offsets).clip(0, 64)]
            + self.identity * start_offsets
        )
        return (
            np.hstack(
                [left_scores + right_scores[:, min_right_lengths], shifted_scores]
            ).max(axis=1)
            > -1e-9
        )
