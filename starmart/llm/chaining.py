"""Chaining and alignment of exact matches between two sequences of words."""

import bisect
import itertools
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple


class Match(NamedTuple):
    """An exact match of ``length`` words at document offset ``here``, source offset ``there``."""

    here: int
    there: int
    length: int

    @property
    def here_end(self) -> int:
        return self.here + self.length

    @property
    def there_end(self) -> int:
        return self.there + self.length


class AlignedSegment(NamedTuple):
    """An alignment from match ``first`` to ``last``; identity is ``matched / (matched + edits)``."""

    first: Match
    last: Match
    identity: float


class MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over (value, id) pairs."""

    def __init__(self, size: int):
        self._nodes = [(-math.inf, -1)] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        """Store ``entry`` at the zero-based ``index`` if it exceeds the current entry."""
        index += 1
        while index < len(self._nodes):
            self._nodes[index] = max(self._nodes[index], entry)
            index += index & -index

    def best(self, count: int) -> tuple[float, int]:
        """Return the maximum of the first ``count`` entries."""
        max_entry = self._nodes[0]
        while count:
            max_entry = max(max_entry, self._nodes[count])
            count &= count - 1
        return max_entry


def build_chains(matches: Sequence[Match], gap_cost: float) -> Iterator[list[Match]]:
    """Partition ``matches`` into collinear chains, yielding the highest-scoring chain first.

    A chain's score is its matched word count minus ``gap_cost`` per word skipped in either
    sequence. The gap penalty separates into one term per endpoint, so a single prefix-maximum
    query finds each match's best predecessor and the total running time is O(n log n).
    """
    matches = sorted(matches)
    source_ends = sorted({match.there_end for match in matches})
    pending = sorted(range(len(matches)), key=lambda i: -matches[i].here_end)
    tree = MaxFenwickTree(len(source_ends))
    scores = []
    predecessors = []
    for match in matches:
        while matches[pending[-1]].here_end <= match.here:
            candidate = matches[i := pending.pop()]
            adjusted_score = scores[i] + gap_cost * (
                candidate.here_end + candidate.there_end
            )
            tree.offer(
                bisect.bisect_left(source_ends, candidate.there_end),
                (adjusted_score, i),
            )
        adjusted_score, predecessor = tree.best(
            bisect.bisect_right(source_ends, match.there)
        )
        gain = adjusted_score - gap_cost * (match.here + match.there)
        scores.append(match.length + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else None)

    unused = set(range(len(matches)))
    for i in sorted(unused, key=lambda j: -scores[j]):
        chain = []
        while i in unused:
            unused.remove(i)
            chain.append(matches[i])
            i = predecessors[i]
        if chain:
            yield chain[::-1]


def edit_distance(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the Levenshtein distance between two sequences."""
    if set(left).isdisjoint(right):
        return max(len(left), len(right))
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def _extend_alignment(
    words: Sequence[int], source: Sequence[int], widest_gap: int
) -> Iterator[Match]:
    """Align both sequences from the start, resuming at the nearest shared bigram on a mismatch."""

    def get_bigrams(
        sequence: Sequence[int], start: int
    ) -> list[tuple[int, tuple[int, int]]]:
        return list(
            enumerate(itertools.pairwise(sequence[start : start + widest_gap + 2]))
        )

    doc_pos = source_pos = 0
    while True:
        length = 0
        max_length = min(len(words) - doc_pos, len(source) - source_pos)
        while (
            length < max_length
            and words[doc_pos + length] == source[source_pos + length]
        ):
            length += 1
        if length:
            yield Match(doc_pos, source_pos, length)
        if max_length - length < 2:
            return
        doc_pos, source_pos = doc_pos + length, source_pos + length
        source_skips = {
            bigram: skip for skip, bigram in reversed(get_bigrams(source, source_pos))
        }
        skips = [
            (skip, source_skips[bigram])
            for skip, bigram in get_bigrams(words, doc_pos)
            if bigram in source_skips
        ]
        if not skips:
            return
        doc_skip, source_skip = min(skips, key=lambda pair: (max(pair), sum(pair)))
        doc_pos, source_pos = doc_pos + doc_skip, source_pos + source_skip


def align(
    chain: Sequence[Match], words: Sequence[int], source: Sequence[int], widest_gap: int
) -> list[Match]:
    """Extend a chain with additional matches in its gaps and beyond both ends."""
    alignment = [Match(0, 0, 0)]
    for match, next_match in itertools.pairwise(
        [*chain, Match(len(words), len(source), 0)]
    ):
        doc_gap = words[alignment[-1].here_end : match.here]
        source_gap = source[alignment[-1].there_end : match.there]
        backward_matches = list(
            _extend_alignment(doc_gap[::-1], source_gap[::-1], widest_gap)
        )
        alignment += [
            Match(
                match.here - extension.here_end,
                match.there - extension.there_end,
                extension.length,
            )
            for extension in reversed(backward_matches)
        ]
        alignment.append(match)
        next_gaps = (
            words[match.here_end : next_match.here],
            source[match.there_end : next_match.there],
        )
        alignment += [
            Match(
                match.here_end + extension.here,
                match.there_end + extension.there,
                extension.length,
            )
            for extension in _extend_alignment(*next_gaps, widest_gap)
        ]
    return alignment[1:]


def _split_at_gaps(
    alignment: Sequence[Match], widest_gap: int
) -> Iterator[Sequence[Match]]:
    breaks = [
        i
        for i, (prev_match, next_match) in enumerate(itertools.pairwise(alignment), 1)
        if max(
            next_match.here - prev_match.here_end,
            next_match.there - prev_match.there_end,
        )
        > widest_gap
    ]
    return (
        alignment[start:end]
        for start, end in itertools.pairwise([0, *breaks, len(alignment)])
    )


def find_aligned_segments(
    alignment: Sequence[Match],
    words: Sequence[int],
    source: Sequence[int],
    min_words: int,
    min_identity: float,
    widest_gap: int,
) -> Iterator[AlignedSegment]:
    """Yield the longest segments that meet ``min_words`` and ``min_identity``, left to right."""
    for part in _split_at_gaps(alignment, widest_gap):
        if part[-1].here_end - part[0].here < min_words:
            continue
        # Cumulative edits and matched words before each match, including isolated matches in gaps.
        edits, matched_before = [0], [0]
        for prev_match, next_match in itertools.pairwise(part):
            gap = (
                words[prev_match.here_end : next_match.here],
                source[prev_match.there_end : next_match.there],
            )
            distance = edit_distance(*gap)
            edits.append(edits[-1] + distance)
            matched_before.append(
                matched_before[-1] + prev_match.length + max(map(len, gap)) - distance
            )
        matched_through = [n + match.length for n, match in zip(matched_before, part)]
        # A segment meets the identity threshold if its end score is at least its start score.
        end_scores = [
            n - min_identity * (n + cost) for n, cost in zip(matched_through, edits)
        ]
        suffix_maxima = list(itertools.accumulate(reversed(end_scores), max))
        first = 0
        while first < len(part):
            start_score = matched_before[first] - min_identity * (
                matched_before[first] + edits[first]
            )
            last = len(part) - 1 - bisect.bisect_left(suffix_maxima, start_score - 1e-9)
            if part[last].here_end - part[first].here >= min_words:
                num_matched = matched_through[last] - matched_before[first]
                num_edits = edits[last] - edits[first]
                yield AlignedSegment(
                    part[first], part[last], num_matched / (num_matched + num_edits)
                )
                first = last
            first += 1
