"""Next-bit counts per context, computed from a corpus vocabulary.

The vocabulary has one row per ``word``, with its ``count`` and, in ``next``, how often each
``byte`` starts the following token. Contexts of a few bytes share a fixed-size hash table.
Whole-word contexts grow in number with the corpus and would saturate that table, so they stay in
the vocabulary, which is range-partitioned by word; each task computes exact counts for one range.
Only the few word prefixes that span multiple ranges are added to the hash table.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    sizes_to_offsets,
    find_sorted,
    offsets_to_row_indices,
    chunk_slices,
    find_run_offsets,
)
from starmart.llm.context_mixing import (
    BITS,
    EVENT_DTYPE,
    NODES,
    Cuts,
    Mixer,
    PaddedWords,
    hashes_to_slots,
    lookup_states,
    quantize_counts,
)

SLICE_BITS = 16
_MAX_PENDING_COUNTS = 2 << 20
_CHUNK_BYTES = 1 << 18
_EVENT_BATCH_SIZE = 1 << 14
_SAMPLES_PER_RANGE = 16
_BOUNDARY_CHARACTERS = 256


def word_split_count() -> Column:
    """Return the number of split points in a vocabulary row, as a proxy for its memory usage."""
    return F.octet_length("word").cast("long") + F.size("next")


def _group_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique keys, the indices that sort ``keys``, and the sorted groups' offsets."""
    order = np.argsort(keys)
    keys = keys[order]
    offsets = find_run_offsets(keys)
    return keys[offsets[:-1]], order, offsets


class Lexicon:
    """A batch of vocabulary rows."""

    def __init__(self, rows: pa.Table | pa.RecordBatch):
        self.rows = rows
        self.spellings = PaddedWords(rows["word"])

    def links(self) -> tuple[Cuts, np.ndarray]:
        """Return the split points between each word and the next token, with their counts."""
        next_bytes, counts = (
            x.to_numpy() for x in pc.list_flatten(self.rows["next"]).flatten()
        )
        word_indices = offsets_to_row_indices(
            sizes_to_offsets(pc.list_value_length(self.rows["next"]).to_numpy())
        )
        return self.spellings.link_cuts(word_indices, next_bytes), counts

    def cuts(self) -> tuple[Cuts, np.ndarray]:
        """Return the split points within and after each word, with their counts."""
        inner_splits, (link_splits, link_counts) = (
            self.spellings.inner_cuts(),
            self.links(),
        )
        counts = np.append(
            self.rows["count"].to_numpy()[inner_splits.words], link_counts
        )
        return Cuts(*map(np.append, inner_splits, link_splits)), counts

    def counted(self, splits: Cuts, counts: np.ndarray) -> "ExactCounts":
        """Aggregate the counts of ``splits`` by whole-word context and next byte."""
        unique_keys, order, offsets = _group_by_key(self.spellings.keys(splits))
        return ExactCounts(
            unique_keys, sizes_to_offsets(np.add.reduceat(counts[order], offsets[:-1]))
        )

    def distinct_cuts(self) -> tuple[Cuts, "ExactCounts"]:
        """Return one split point per whole-word context and byte, and the counts, in key order."""
        splits, counts = self.cuts()
        unique_keys, order, offsets = _group_by_key(self.spellings.keys(splits))
        totals = sizes_to_offsets(np.add.reduceat(counts[order], offsets[:-1]))
        return splits.take(order[offsets[:-1]]), ExactCounts(unique_keys, totals)

    def all_counted(self) -> "ExactCounts":
        """Count the whole-word contexts within and after each word."""
        return self.counted(*self.cuts())


class ExactCounts(NamedTuple):
    """Sorted ``PaddedWords.keys`` and their cumulative counts, starting at zero."""

    keys: np.ndarray
    totals: np.ndarray

    def states(self, keys: np.ndarray) -> np.ndarray:
        """Return quantized counts for each bit of each key's byte, bisecting the range per bit."""
        low = self.totals[np.searchsorted(self.keys, keys >> 8 << 8)]
        high = self.totals[np.searchsorted(self.keys, keys | 0xFF, "right")]
        states = np.empty((len(keys), 8), np.uint16)
        for column, shift in zip(states.T, range(7, -1, -1)):
            pivot_keys = (keys >> shift | 1) << shift
            middle = self.totals[np.searchsorted(self.keys, pivot_keys)]
            column[:] = quantize_counts(middle - low, high - middle)
            is_bit_set = keys >= pivot_keys
            low = np.where(is_bit_set, middle, low)
            high = np.where(is_bit_set, high, middle)
        return states


@dataclass(frozen=True)
class WordRanges:
    """Range partition boundaries and the hashes of contexts that span multiple ranges."""

    boundaries: np.ndarray
    spanning: np.ndarray

    @classmethod
    def dividing(cls, vocabulary_df: DataFrame, splits_per_range: int) -> "WordRanges":
        """Build ranges of about ``splits_per_range`` split points, regardless of prefix skew."""
        uniform_hash = F.xxhash64("word") / 2.0**64 + 0.5
        sample_df = vocabulary_df.where(
            uniform_hash * splits_per_range < _SAMPLES_PER_RANGE * word_split_count()
        )
        sample = sample_df.select(
            F.substring("word", 1, _BOUNDARY_CHARACTERS)
        ).toArrow()[0]
        boundaries = sample.combine_chunks().sort()[
            _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
        ]
        # Words with a common prefix sort together, so only a boundary with that prefix splits them.
        padded_words = PaddedWords(boundaries)
        return cls(
            _as_bytes(boundaries),
            np.unique(padded_words.keys(padded_words.inner_cuts()) >> 8),
        )

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the range id of each word, including out-of-vocabulary words."""
        return np.searchsorted(self.boundaries, _as_bytes(words), "right")

    def label(self, vocabulary_df: DataFrame) -> DataFrame:
        """Add a ``range`` column with each word's range id."""

        @F.arrow_udf("long")
        def get_range_ids(words: pa.Array) -> pa.Array:
            return pa.array(self.of(words))

        # A nullable join key would add a null filter, which would need a second Python worker.
        return vocabulary_df.withColumn(
            "range", F.coalesce(get_range_ids("word"), F.lit(0))
        )

    def spanning_among(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of keys whose context spans multiple ranges."""
        return find_sorted(self.spanning, keys >> 8)[0]


def _as_bytes(words: pa.Array) -> np.ndarray:
    return words.cast(pa.binary()).to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class WordPredictors:
    """The model state needed to predict words whose contexts are in ``exact``."""

    table: np.ndarray
    ranges: WordRanges
    exact: ExactCounts

    def events(self, padded_words: PaddedWords, splits: Cuts) -> np.ndarray:
        """Build the mixer's input event for each split point."""
        keys = padded_words.keys(splits)
        table_size = len(self.table)
        states = self.exact.states(keys)
        spanning = self.ranges.spanning_among(keys)
        states[spanning] = lookup_states(
            self.table,
            hashes_to_slots(keys[spanning], table_size),
            splits.values[spanning],
        )
        columns = [
            padded_words.slots(splits, table_size).T,
            states,
            padded_words.places(splits),
            splits.values,
        ]
        events = np.empty(len(keys), EVENT_DTYPE)
        for name, column in zip(EVENT_DTYPE.names, columns):
            events[name] = column
        return events

    def spelling_costs(self, mixer: Mixer, padded_words: PaddedWords) -> np.ndarray:
        """Return the coding cost in bits of each word, given its first byte."""
        splits = padded_words.inner_cuts()
        return np.bincount(
            splits.words, self._costs(mixer, padded_words, splits), len(padded_words)
        )

    def link_costs(
        self, mixer: Mixer, padded_words: PaddedWords, links: np.ndarray
    ) -> np.ndarray:
        """Return the coding cost in bits of each link, packed as ``word_index << 8 | next_byte``."""
        encoded_links = pa.array(links).dictionary_encode()
        splits = padded_words.link_cuts(
            *divmod(encoded_links.dictionary.to_numpy(), 256)
        )
        return self._costs(mixer, padded_words, splits)[
            encoded_links.indices.to_numpy()
        ]

    def _costs(
        self, mixer: Mixer, padded_words: PaddedWords, splits: Cuts
    ) -> np.ndarray:
        """Return each split point's cost, scoring each unique key once, in sorted lookup order."""
        order, offsets = _group_by_key(padded_words.keys(splits))[1:]
        costs = np.empty(len(order))
        for start in range(0, len(offsets) - 1, _EVENT_BATCH_SIZE):
            run_offsets = offsets[start : start + _EVENT_BATCH_SIZE + 1]
            events = self.events(padded_words, splits.take(order[run_offsets[:-1]]))
            costs[order[run_offsets[0] : run_offsets[-1]]] = mixer.costs(
                self.table, events
            ).repeat(np.diff(run_offsets))
        return costs


def _sum_by_key(entries: list[np.ndarray]) -> np.ndarray:
    """Sum counts by key. Entries pack a key in the high 32 bits and a float32 count in the low."""
    fields = np.sort(np.concatenate(entries)).view("<u4")
    starts = find_run_offsets(fields[1::2])[:-1]
    return _pack_entries(
        fields[1::2][starts], np.add.reduceat(fields[::2].view("<f4"), starts)
    )


def _pack_entries(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return (
        keys.astype("<u8") << np.uint64(32) | counts.astype("<f4").view("<u4")
    ).ravel()


def build_count_table(
    vocabulary_df: DataFrame, ranges: WordRanges, table_bits: int
) -> np.ndarray:
    """Build the bit count table for short and spanning contexts, summing slices on executors."""
    table_size = 1 << table_bits

    def count_bytes(lexicon: Lexicon) -> np.ndarray:
        splits, counts = lexicon.cuts()
        keys = lexicon.spellings.keys(splits)
        spanning = ranges.spanning_among(keys)
        short_keys = (
            lexicon.spellings.slots(splits, table_size).astype(np.int64) << 8
            | splits.values
        )
        spanning_keys = (
            hashes_to_slots(keys[spanning], table_size).astype(np.int64) << 8
            | splits.values[spanning]
        )
        return _sum_by_key(
            [
                _pack_entries(short_keys, counts),
                _pack_entries(spanning_keys, counts[spanning]),
            ]
        )

    def partition_by_slice(entries: np.ndarray) -> pa.RecordBatch:
        slice_ids = (entries >> np.uint64(40 + SLICE_BITS)).astype(np.int32)
        offsets = find_run_offsets(slice_ids)
        parts = [part.tobytes() for part in np.split(entries, offsets[1:-1])]
        return pa.record_batch([slice_ids[offsets[:-1]], parts], ["slice", "entries"])

    def compute_partial_counts(batches):
        pending = []
        for batch in batches:
            for chunk in chunk_slices(
                pc.binary_length(batch["word"]).to_numpy(), _CHUNK_BYTES
            ):
                pending.append(count_bytes(Lexicon(batch[chunk])))
                if sum(map(len, pending)) >= _MAX_PENDING_COUNTS:
                    yield partition_by_slice(_sum_by_key(pending))
                    pending = []
        if pending:
            yield partition_by_slice(_sum_by_key(pending))

    def compute_slice_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << SLICE_BITS)
        for batch in batches:
            for part in batch["entries"]:
                fields = np.frombuffer(part.as_py(), "<u4")
                slots = fields[1::2] >> 8 & (1 << SLICE_BITS) - 1
                values = fields[1::2] & 0xFF
                cells = 2 * (slots[:, None] ^ NODES[values]) + BITS[values]
                counts += np.bincount(
                    cells.ravel(), fields[::2].view("<f4").repeat(8), len(counts)
                )
        states = quantize_counts(counts[0::2], counts[1::2]).tobytes()
        yield pa.record_batch([batch["slice"][:1], [states]], ["slice", "states"])

    partials_df = vocabulary_df.mapInArrow(
        compute_partial_counts, "slice int, entries binary"
    )
    slices_df = partials_df.groupBy("slice").applyInArrow(
        compute_slice_states, "slice int, states binary"
    )
    table = np.zeros((table_size >> SLICE_BITS, 1 << SLICE_BITS), np.uint16)
    for slice_id, states in slices_df.collect():
        table[slice_id] = np.frombuffer(states, np.uint16)
    return table.ravel()
