"""Detect exact and near-duplicate passages across documents using collinear chaining.

1. The first pass joins a few content-defined seeds from each text to their first occurrence in the
   corpus. This finds most duplicates, with ``n - 1`` pairs for a passage in ``n`` documents.
2. The second pass uses every n-gram of ``run_words`` words as a seed. N-grams outside the passages
   found so far (probes) are compared with their occurrences in all earlier documents (sources).
   Sources are processed in batches of increasing size, so a common passage is found before most of
   them are tried. No seed is capped or masked. Context words are compared inside a task (see
   ``surroundings``), which emits only the document pairs that could share a passage.
3. The matches between a document and each of its sources are chained (see ``chaining``).
4. Only the pages of text around candidate chains are fetched and aligned word by word.

Every word of an exact repeat of ``least_words`` words is reported. A phrase too short to be a
passage is still compared across all documents containing it, but 64 at a time and without
materializing a row per pair.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starmart.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    find_sorted,
    flatten_bytes,
    to_list_array,
    matrix_to_list_array,
    offsets_to_row_indices,
    ranges,
    find_run_offsets,
    chunk_texts,
)
from starmart.llm.chaining import Match, align, build_chains, find_aligned_segments
from starmart.llm.corpus import (
    SHARD_BYTES,
    Shards,
    deduplicate_texts_by_id,
    settle,
    short_lived_shuffles,
)
from starmart.llm.expressions import replace_spans
from starmart.llm.parcels import Columns, RepeatedSeeds, gather_repeats
from starmart.llm.surroundings import FINGERPRINT_DTYPE, PathSearch, to_fingerprints
from starmart.llm.words import SliceHasher, Words
from starmart.operators.key_filters import split_by_keys
from starmart.operators.merge import union_all
from starmart.workspace import (
    materialize_and_cleanup,
    union_materialized,
    input_bytes,
    materialize,
    materialize_buckets,
)

_PAGE_WORDS = 128
_BATCH_GROWTH = 16
# Estimated task memory per anchor, including the working copies made during chaining.
_ANCHOR_BYTES = 128
_NGRAM_PASSES = 3
_FINGERPRINT_PAGE_WORDS = 1 << 10
_TILE_ROWS = 1 << 15
# Seeds with at most this many occurrences use a single tile and skip the per-batch count.
_RARE_SEED_THRESHOLD = 64
# Consecutive repetitions of a phrase of up to this many words are collapsed into one row.
_SHORT_PERIOD = 8
_BROADCAST_BYTES = 4 << 20
_MAX_BUCKETS = 100_000
_LEAST_PASS_BYTES = 64 << 20
_SEED_LAYOUT = {"seed": "i8", "doc_id": "i8", "here": "i4", "length": "i4"}
_NGRAM_LAYOUT = {
    "seed": "i8",
    "doc_id": "i8",
    "here": "i4",
    "before": "u4",
    "asks": "u1",
    "holds": "u1",
}
_PROBE_AFTER_PASSAGE = 2
_CHAIN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "source_doc_id": pa.int64(),
        "margin": pa.int32(),
        "matches": pa.list_(pa.int32()),
    }
)
_BUNDLE_SCHEMA = pa.schema(
    [
        *(field for field in _CHAIN_SCHEMA if field.name != "matches"),
        ("chains", pa.list_(_CHAIN_SCHEMA.field("matches").type)),
        *((name, pa.int32()) for name in ("here", "here_end", "there", "there_end")),
    ]
)
_STREAK_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("doc_id", "seed", "size", "before", "after"), "int64"),
        **{"margin": "int32", "widens": "bool", "places": pa.list_(pa.int32())},
    }
)
_POSITION_COLUMNS = (
    "doc_id",
    "start",
    "end",
    "n_words",
    "source_doc_id",
    "source_start",
    "source_end",
)
_PASSAGE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_POSITION_COLUMNS, "int64"),
        "identity": "float64",
        "word": "int64",
        "is_whole": "bool",
    }
)


@dataclass(frozen=True)
class PassageSearch:
    """Match thresholds and seeding parameters for repeated passage detection.

    Attributes:
        least_words: Minimum length of a reported passage, in words.
        least_identity: Minimum ratio of matching words to matching words plus edits.
        widest_gap: Maximum number of consecutive mismatched words within a passage.
        seed_words, seed_window: The first pass uses the minimizer (smallest hash) of every
            ``seed_window`` consecutive n-grams of ``seed_words`` words as a short seed.
        gap_cost: Chain score penalty per skipped word; each matched word scores 1.
    """

    least_words: int = 50
    least_identity: float = 0.8
    widest_gap: int = 10
    seed_words: int = 5
    seed_window: int = 10
    gap_cost: float = 0.05

    def __post_init__(self):
        if not 0 < self.least_identity <= 1 or self.least_words < self.seed_words + 2:
            raise ValueError(
                "identity must lie in (0, 1], and passages must be longer than seeds"
            )

    @property
    def least_chain(self) -> int:
        """Minimum number of words a chain must span to be aligned in the first pass."""
        return self.least_words // 3

    def _most_edited(self) -> Iterator[tuple[int, int]]:
        """Yield the minimum matching words and maximum exact segments for each passage length."""
        for length in range(self.least_words, 3 * self.least_words):
            matched = math.ceil(length * self.least_identity - 1e-9)
            yield matched, length - matched + 1

    @property
    def run_words(self) -> int:
        """Length of the exact n-gram match guaranteed in every passage, wherever edits occur."""
        return min(
            math.ceil(matched / segments) for matched, segments in self._most_edited()
        )

    @property
    def least_runs(self) -> int:
        """Minimum number of n-grams of ``run_words`` words a passage shares with its source."""
        overlap = self.run_words - 1
        return min(
            matched - overlap * segments for matched, segments in self._most_edited()
        )

    @property
    def run_gap(self) -> int:
        """Maximum gap, in words, that two clusters of under ``least_runs`` n-grams can bridge."""
        edit_rate = 1 - self.least_identity
        surplus = 2 * (self.least_runs + self.run_words - 2) * edit_rate
        loss_per_word = (
            self.least_identity - (self.run_words - 1) * edit_rate
        ) / self.run_words
        return math.ceil(surplus / loss_per_word)

    @property
    def paths(self) -> PathSearch:
        """Alignment path constraints that every passage satisfies around one of its n-grams."""
        return PathSearch(
            self.least_words - 2, self.widest_gap + 2, self.least_identity
        )


def _find_minimizers(hashes: np.ndarray, words: Words, ngram_size: int, window: int):
    """Return the start and minimizer position of each sliding window of ``window`` n-grams."""
    keys = hashes >> np.uint64(32) << np.uint64(32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while covered < window:
        step = min(covered, window - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered = covered + step
    starts = ranges(
        words.bounds[:-1],
        np.maximum(np.diff(words.bounds) - ngram_size - window + 2, 0),
    )
    return starts, keys[starts].view(np.int64) & 0xFFFFFFFF


def pick_seeds(
    words: Words, search: PassageSearch
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield the start positions, hashes and length of the short seeds, then of the long seeds.

    Long seeds are mod-minimizers (Groot Koerkamp and Pibiri, 2024), which are sparser.
    """
    hasher = SliceHasher(words.hashes)
    short_length = search.seed_words
    positions = np.arange(len(words.hashes) - short_length + 1)
    hashes = hasher(positions, positions + short_length)
    stride = (search.least_words - short_length + 1) // 3
    window_starts, minimizers = _find_minimizers(
        hashes, words, short_length, 3 * stride
    )
    for starts, length in (
        (
            _find_minimizers(hashes, words, short_length, search.seed_window)[1],
            short_length,
        ),
        (
            window_starts + (minimizers - window_starts) % stride,
            short_length + 2 * stride,
        ),
    ):
        starts = starts[find_run_offsets(starts)[:-1]]
        seeds = hasher(starts, starts + length)
        doc_indices = words.owners[starts]
        # Periodic text yields the same seed in every period; one per short span is enough.
        spans = (starts - words.bounds[doc_indices]) // (2 * stride)
        unique_indices = find_run_offsets(seeds, doc_indices, spans)[:-1]
        yield starts[unique_indices], seeds[unique_indices].view(np.int64), length


def _iter_word_chunks(batches) -> Iterator[tuple[np.ndarray, list[str], Words]]:
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        for chunk in chunk_texts(batch["text"]):
            yield doc_ids[: len(chunk)], chunk, Words(chunk)
            doc_ids = doc_ids[len(chunk) :]


def _split_by_stored_keys(
    rows: DataFrame, stored_df: DataFrame, key="doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without a shuffle, into possible key matches in ``stored_df`` and the rest."""
    if input_bytes(stored_df) > _BROADCAST_BYTES:
        return split_by_keys(rows, stored_df, [key])
    keys = F.broadcast(stored_df.select(key))
    return rows.join(keys, key, "left_semi"), rows.join(keys, key, "left_anti")


def _find_anchors(texts: DataFrame, shards: Shards, search: PassageSearch) -> DataFrame:
    """Pair each seed that also appears in an earlier document with its first occurrence."""

    def extract_seeds(batch: pa.RecordBatch) -> Iterator[Columns]:
        for doc_ids, _, words in _iter_word_chunks([batch]):
            for starts, seeds, length in pick_seeds(words, search):
                doc_indices = words.owners[starts]
                doc_pos = (starts - words.bounds[doc_indices]).astype(np.int32)
                yield dict(
                    zip(
                        _SEED_LAYOUT,
                        (
                            seeds,
                            doc_ids[doc_indices],
                            doc_pos,
                            np.full_like(doc_pos, length),
                        ),
                    )
                )

    def join_first_occurrence(seeds: RepeatedSeeds) -> pa.Table:
        source_ids = seeds.of_seed(np.minimum, seeds["doc_id"])
        is_later = seeds["doc_id"] > source_ids
        source_pos = seeds.of_seed(
            np.minimum, np.where(is_later, np.iinfo("i4").max, seeds["here"])
        )
        columns = {name: seeds[name] for name in ("doc_id", "here", "length")}
        return pa.table(
            columns | {"source_doc_id": source_ids, "there": source_pos}
        ).filter(is_later)

    schema = "doc_id long, here int, length int, source_doc_id long, there int"
    anchors = gather_repeats(
        texts, extract_seeds, _SEED_LAYOUT, shards.count, join_first_occurrence, schema
    )
    return anchors.withColumn("margin", F.lit(search.least_words))


def _are_within_spans(
    places: np.ndarray, ngram_size: int, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return whether the n-gram at each position is fully contained in a single span."""
    order = np.argsort(starts)
    max_ends = np.append(-1, np.maximum.accumulate(ends[order]))
    return max_ends[starts[order].searchsorted(places, "right")] >= places + ngram_size


def _batch_ends(doc_count: int) -> list[int]:
    """Return the end offsets of at most eight exponentially growing document batches."""
    return [
        *(end for n in range(2, 9) if (end := _BATCH_GROWTH**n) < doc_count),
        max(doc_count, 1),
    ]


def _annotate_texts(
    texts: DataFrame, original_ids: DataFrame, passages: DataFrame
) -> DataFrame:
    """Annotate each text with the ``spans`` of any complete passages and its ``batch`` bit.

    Originals are assigned to batches by hash. Exact duplicates belong to no batch.
    """
    spans = F.collect_list(F.struct("word", "n_words")).alias("spans")
    spans = passages.where("is_whole").groupBy("doc_id").agg(spans)
    duplicates = texts.select("doc_id", F.lit(True).alias("is_copy")).join(
        original_ids, "doc_id", "anti"
    )
    annotations = settle(spans.join(duplicates, "doc_id", "full"))
    if input_bytes(annotations) <= _BROADCAST_BYTES:
        annotated = texts.join(F.broadcast(annotations), "doc_id", "left")
    else:
        candidates, unmatched = _split_by_stored_keys(texts, annotations)
        annotated = union_all(
            [settle(candidates.join(annotations, "doc_id", "left")), unmatched]
        )
    ends = _batch_ends(original_ids.count())
    batch_bit = F.when(F.col("is_copy"), 0)
    for batch_index, end in enumerate(ends):
        batch_bit = batch_bit.when(
            F.pmod(F.xxhash64("doc_id"), F.lit(ends[-1])) < end, 1 << batch_index
        )
    return annotated.withColumn("batch", batch_bit).drop("is_copy")


def _find_shared_ngrams(
    annotated: DataFrame, shards: Shards, ngram_size: int, pass_index: int
) -> DataFrame:
    """Find n-gram occurrences that are probes (``asks``) or sources for a later probe (``holds``).

    A document's probes are the n-grams outside its known passages. Among identical texts, only the
    first is a source. The corpus has one n-gram per word, so each pass handles one hash partition
    of the seeds. ``is_usual`` flags occurrences preceded by the same word as most of the others.

    ``holds`` is the document's own batch bit. ``asks`` is a bitmask of the batches with earlier
    sources, and ``asks_unusual`` of those with unusual ones, so each batch can select its n-grams
    with a simple filter.
    """

    def extract_ngrams(batch: pa.RecordBatch) -> Iterator[Columns]:
        offset = 0
        for doc_ids, _, words in _iter_word_chunks([batch]):
            annotations = batch.slice(offset, len(doc_ids))
            offset = offset + len(doc_ids)
            positions = ranges(
                words.bounds[:-1], np.maximum(np.diff(words.bounds) - ngram_size + 1, 0)
            )
            seeds = SliceHasher(words.hashes)(positions, positions + ngram_size)
            selected = np.flatnonzero(
                (seeds >> 48).astype(np.uint16) % _NGRAM_PASSES == pass_index
            )
            doc_indices = words.owners[positions := positions[selected]]
            doc_pos = (positions - words.bounds[doc_indices]).astype(np.int32)
            spans = annotations["spans"].flatten()
            counts = annotations["spans"].value_lengths().fill_null(0)
            starts = (
                words.bounds[:-1].repeat(counts.to_numpy())
                + spans.field("word").to_numpy()
            )
            ends = starts + spans.field("n_words").to_numpy()
            probe_flags = np.ones(len(words.hashes), np.uint8)
            probe_flags[np.minimum(ends - ngram_size + 1, len(probe_flags) - 1)] = (
                _PROBE_AFTER_PASSAGE
            )
            yield {
                "seed": seeds[selected].view(np.int64),
                "doc_id": doc_ids[doc_indices],
                "here": doc_pos,
                "before": words.hashes[positions - 1].astype(np.uint32) * (doc_pos > 0),
                "asks": probe_flags[positions]
                * ~_are_within_spans(positions, ngram_size, starts, ends),
                "holds": annotations["batch"].to_numpy().astype(np.uint8)[doc_indices],
            }

    def classify_occurrences(runs: RepeatedSeeds) -> pa.Table:
        doc_ids = runs["doc_id"]
        prev_words = runs["before"]
        sizes = runs.sizes
        first_doc_ids = runs.of_seed(np.minimum, doc_ids)

        def has_later_probe(is_probe: np.ndarray) -> np.ndarray:
            return doc_ids < runs.of_seed(
                np.maximum, np.where(is_probe, doc_ids, first_doc_ids)
            )

        def get_earlier_batch_mask(batch_bits: np.ndarray) -> np.ndarray:
            mask = np.zeros(len(doc_ids), np.int16)
            for bit in np.flatnonzero(np.bincount(batch_bits)[1:]) + 1:
                source_ids = np.where(
                    batch_bits == bit, doc_ids, np.iinfo(doc_ids.dtype).max
                )
                mask |= (runs.of_seed(np.minimum, source_ids) < doc_ids) * np.int16(bit)
            return mask

        probe_bits = get_earlier_batch_mask(runs["holds"]) * (runs["asks"] > 0)
        source_bits = runs["holds"].astype(np.int16) * has_later_probe(probe_bits > 0)
        medians = np.sort(offsets_to_row_indices(runs.bounds) << 32 | prev_words)[
            runs.bounds[:-1] + sizes // 2
        ]
        is_usual = (prev_words > 0) & (
            prev_words == medians.astype(np.uint32).repeat(sizes)
        )
        is_usual &= 2 * runs.of_seed(np.add, is_usual) > sizes.repeat(sizes)
        is_usual_probe = is_usual & (runs["asks"] != _PROBE_AFTER_PASSAGE)
        columns = {name: runs[name] for name in ("seed", "doc_id", "here")} | {
            "is_usual": is_usual,
            "is_rare": (sizes <= _RARE_SEED_THRESHOLD).repeat(sizes),
            "asks_as_usual": is_usual_probe,
            "has_usual_askers": has_later_probe((probe_bits > 0) & is_usual_probe),
            "has_unusual_askers": has_later_probe((probe_bits > 0) & ~is_usual_probe),
            "asks": probe_bits,
            "asks_unusual": probe_bits
            & get_earlier_batch_mask(source_bits * ~is_usual),
            "holds": source_bits,
        }
        return pa.table(columns).filter((probe_bits | source_bits) > 0)

    schema = """seed long, doc_id long, here int, is_usual boolean, is_rare boolean,
                asks_as_usual boolean, has_usual_askers boolean, has_unusual_askers boolean,
                asks short, asks_unusual short, holds short"""
    # An n-gram row is several times larger than a word, so each pass needs as many shards as the corpus.
    return gather_repeats(
        annotated,
        extract_ngrams,
        _NGRAM_LAYOUT,
        shards.count,
        classify_occurrences,
        schema,
    )


def _select_batch_probes(
    runs: DataFrame, batch_bit: int, search: PassageSearch
) -> DataFrame:
    """Select the shared n-grams that have an earlier source in the given batch."""
    return runs.where(F.col("asks").bitwiseAND(batch_bit) > 0).select(
        "seed",
        "doc_id",
        "here",
        "is_rare",
        F.col("asks_as_usual").alias("is_usual"),
        F.col("asks_as_usual").alias("was_usual"),
        (F.col("asks_unusual").bitwiseAND(batch_bit) > 0).alias("has_unusual_holders"),
        F.lit(search.least_words).alias("margin"),
    )


def _filter_outside_spans(
    runs: pa.Table, spans: pa.Table, search: PassageSearch
) -> pa.Table:
    doc_ids = np.concatenate([table["doc_id"].to_numpy() for table in (runs, spans)])
    doc_offsets = np.unique(doc_ids, return_inverse=True)[1] << 32
    positions = doc_offsets[: len(runs)] + runs["here"].to_numpy()
    sizes = spans["n_words"].to_numpy()
    starts = doc_offsets[len(runs) :] + spans["word"].to_numpy()
    edges, edge_indices = np.unique(
        np.append(starts, starts + sizes), return_inverse=True
    )
    edge_margins = np.zeros_like(edges)
    margin = np.full(len(runs), search.least_words, np.int32)
    np.maximum.at(edge_margins, edge_indices, np.tile(sizes, 2) + search.least_words)
    for step in range(1, ngram_size := search.run_words):
        crossing_ngrams, crossed_edges = find_sorted(edges, positions + step)
        margin[crossing_ngrams] = np.maximum(
            margin[crossing_ngrams], edge_margins[crossed_edges]
        )
    is_usual = runs["is_usual"].to_numpy() & ~np.isin(
        positions + ngram_size - 1, starts + sizes
    )
    columns = {name: runs[name] for name in runs.column_names if name != "shard"}
    columns |= {"is_usual": is_usual, "margin": margin}
    return pa.table(columns).filter(
        ~_are_within_spans(positions, ngram_size, starts, starts + sizes)
    )


def _find_uncovered_ngrams(
    runs: DataFrame, passages: DataFrame, shards: Shards, search: PassageSearch
) -> DataFrame:
    """Return the n-grams that are not contained in any complete passage.

    An n-gram crossing a passage boundary gets a ``margin`` wide enough to cover that passage. The
    first n-gram after a passage is never usual, since the preceding n-gram is no longer a probe.
    """
    spans = passages.where("is_whole").select("doc_id", "word", "n_words")
    return (
        shards.group(runs, "doc_id")
        .cogroup(shards.group(spans, "doc_id"))
        .applyInArrow(
            lambda ngrams, shard_spans: _filter_outside_spans(
                ngrams, shard_spans, search
            ),
            runs.schema,
        )
    )


def _refresh_probes_and_sources(
    asked: DataFrame,
    held: DataFrame,
    passages: DataFrame,
    shards: Shards,
    search: PassageSearch,
) -> tuple[DataFrame, DataFrame]:
    """Drop probes covered by new passages and add source rows for probes that became unusual."""
    if passages.isEmpty():
        return asked, held
    affected, unaffected = _split_by_stored_keys(asked, passages)
    uncovered = materialize(_find_uncovered_ngrams(affected, passages, shards, search))
    newly_unusual = uncovered.where("was_usual AND NOT is_usual")
    extra_sources, _ = _split_by_stored_keys(
        held.where("NOT has_unusual_askers"), newly_unusual, "seed"
    )
    flags = {"has_unusual_askers": F.lit(True), "has_usual_askers": F.lit(False)}
    return uncovered.unionByName(unaffected), held.unionByName(
        materialize(extra_sources.withColumns(flags))
    )


def _build_fingerprint_pages(texts: DataFrame, paths: PathSearch) -> DataFrame:
    """Split word fingerprints (``marks``) into pages that overlap to cover each word's context."""

    def build_page_batches(batches):
        for doc_ids, _, words in _iter_word_chunks(batches):
            fingerprints = np.zeros(
                len(words.hashes) + (len(doc_ids) + 1) * paths.width, FINGERPRINT_DTYPE
            )
            positions = (
                np.arange(len(words.hashes)) + words.owners * paths.width + paths.radius
            )
            fingerprints[positions] = to_fingerprints(words.hashes)
            counts = -(-np.diff(words.bounds) // _FINGERPRINT_PAGE_WORDS)
            doc_indices = offsets_to_row_indices(sizes_to_offsets(counts))
            page_ids = ranges(np.zeros_like(counts), counts)
            first_words = words.bounds[doc_indices] + page_ids * _FINGERPRINT_PAGE_WORDS
            sizes = (
                np.minimum(
                    words.bounds[doc_indices + 1] - first_words, _FINGERPRINT_PAGE_WORDS
                )
                + paths.width
            )
            fingerprints = fingerprints[
                ranges(first_words + doc_indices * paths.width, sizes)
            ]
            columns = [
                doc_ids[doc_indices],
                page_ids,
                to_binary_array(fingerprints, sizes_to_offsets(sizes)),
            ]
            yield pa.record_batch(columns, ["doc_id", "sheet", "marks"])

    return texts.mapInArrow(build_page_batches, "doc_id long, sheet long, marks binary")


def _build_candidate_tiles(asked: DataFrame, held: DataFrame, step: int) -> DataFrame:
    """Assign n-grams that can start a match to tiles, covering each probe-source pair once.

    Two usual n-grams can only continue a match, so usual probes are keyed by the bitwise-inverted
    seed, which only unusual sources share. A rare seed maps to a single tile and needs no shuffle.
    """
    seed = F.col("seed")
    is_usual = F.col("is_usual")
    is_rare = F.col("is_rare")
    inverted = F.bitwise_not(seed)
    asked = asked.where(~is_usual | F.col("has_unusual_holders"))
    asked = asked.withColumn("seed", F.when(is_usual, inverted).otherwise(seed))
    needs_plain = F.col("has_unusual_askers")
    needs_inverted = ~is_usual & F.col("has_usual_askers")
    seeds = F.when(~needs_inverted, F.array(seed)).when(~needs_plain, F.array(inverted))
    seeds, held = seeds.otherwise(F.array(seed, inverted)), held.where(
        needs_plain | needs_inverted
    )
    ngrams = union_all(
        side.select("seed", "doc_id", "here", "is_rare", F.lit(is_probe).alias("asks"))
        for side, is_probe in (
            (asked, True),
            (held.withColumn("seed", F.explode(seeds)), False),
        )
    )
    rare_tiles = ngrams.where(is_rare).select(
        F.xxhash64(seed).alias("tile"), "doc_id", "here", "asks"
    )
    return rare_tiles.union(_build_common_seed_tiles(ngrams.where(~is_rare), step))


def _build_common_seed_tiles(runs: DataFrame, step: int) -> DataFrame:
    """Split each seed's probes and sources into blocks, with one tile per pair of blocks.

    If a seed repeats within one path ``step``, only its first occurrence is kept.
    """
    is_probe = F.col("asks")
    seed_stats = runs.groupBy("seed").agg(
        F.ceil(F.count_if(is_probe) / _TILE_ROWS).alias("asking"),
        F.ceil(F.count_if(~is_probe) / _TILE_ROWS).alias("holding"),
        F.min(F.when(~is_probe, F.col("doc_id"))).alias("first"),
        F.max(F.when(is_probe, F.col("doc_id"))).alias("last"),
    )
    block_id = F.pmod(
        F.xxhash64("doc_id", F.shiftright("here", 7)),
        F.expr("if(asks, asking, holding)"),
    )
    tile = F.expr("xxhash64(seed, if(asks, own, other), if(asks, other, own))").alias(
        "tile"
    )
    return (
        runs.join(materialize(seed_stats.where("first < last")), "seed")
        .where("if(asks, doc_id > first, doc_id < last)")
        .withColumn("own", block_id)
        .withColumn(
            "other", F.expr("explode(sequence(0, if(asks, holding, asking) - 1))")
        )
        .groupBy(tile, "doc_id", "asks", F.floor(F.col("here") / step).alias("step"))
        .agg(F.min("here").alias("here"))
        .select("tile", "doc_id", "here", "asks")
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Rebatch input sorted by ``tile`` into column arrays, without splitting any tile."""
    buffer, current_tile = [], None

    def flush_buffer() -> list[np.ndarray]:
        concatenated = [np.concatenate(parts) for parts in zip(*buffer)]
        buffer.clear()
        return concatenated

    for batch in filter(len, batches):
        tiles = batch["tile"].to_numpy()
        columns = [
            tiles,
            *(np.asarray(batch[name]) for name in ("doc_id", "here", "asks")),
        ]
        columns.append(
            flatten_bytes(batch["marks"])[0]
            .view(FINGERPRINT_DTYPE)
            .reshape(len(batch), -1)
        )
        if last_tile_start := tiles.searchsorted(tiles[-1]):
            buffer.append([values[:last_tile_start] for values in columns])
        if buffer and tiles[-1] != current_tile:
            yield flush_buffer()
        buffer.append([values[last_tile_start:] for values in columns])
        current_tile = tiles[-1]
    if buffer:
        yield flush_buffer()


def _partners(
    meetings: DataFrame, sheets: DataFrame, paths: PathSearch, pass_bytes: int
) -> DataFrame:
    """Find ``(doc_id, source_doc_id)`` pairs with an alignment path through a shared n-gram.

    N-gram contexts are shuffled in passes of about ``pass_bytes``. Each task streams through its
    tiles and emits pairs as it finds them, so it never holds all contexts or pairs in memory.
    """

    def find_pairs(batches):
        for pair_chunks in itertools.starmap(paths.between, _rebatch_by_tile(batches)):
            for pairs in pair_chunks:
                pairs = pairs[:, np.lexsort(pairs)]
                pairs = pairs.take(find_run_offsets(*pairs)[:-1], axis=1)
                yield pa.record_batch(list(pairs), ["doc_id", "source_doc_id"])

    row_count = max(meetings.count(), 1)
    context_bytes = paths.width * FINGERPRINT_DTYPE.itemsize
    pass_count = math.ceil(row_count * context_bytes / pass_bytes)
    context = F.substring(
        "marks",
        F.col("here") % _FINGERPRINT_PAGE_WORDS * FINGERPRINT_DTYPE.itemsize + 1,
        context_bytes,
    )

    def run_pass(pass_index: int) -> DataFrame:
        tiles_with_context = (
            meetings.where(F.pmod("tile", F.lit(pass_count)) == pass_index)
            .withColumn("sheet", F.floor(F.col("here") / _FINGERPRINT_PAGE_WORDS))
            .join(sheets.hint("shuffle_hash"), ["doc_id", "sheet"])
            .select("tile", "doc_id", "here", "asks", context.alias("marks"))
            .repartition("tile")
            .sortWithinPartitions("tile")
        )
        return settle(
            tiles_with_context.mapInArrow(find_pairs, "doc_id long, source_doc_id long")
        )

    return union_all(map(run_pass, range(pass_count))).distinct()


def _find_original_doc_ids(texts: DataFrame) -> DataFrame:
    """Return the smallest ``doc_id`` for each distinct text."""
    return (
        texts.groupBy(F.sha2("text", 256))
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id")
    )


def _merge_anchors(anchors: pa.Table) -> list[np.ndarray]:
    """Merge overlapping or adjacent anchors on the same diagonal.

    Returns arrays of document id, source id, document position, source position, length and margin.
    """
    names = ("doc_id", "source_doc_id", "here", "there", "length", "margin")
    columns = [anchors[name].to_numpy().astype(np.int64) for name in names]
    doc_ids, source_ids, doc_pos, source_pos = columns[:4]
    order = np.lexsort((doc_pos, source_pos - doc_pos, source_ids, doc_ids))
    doc_ids, source_ids, doc_pos, source_pos, length, margin = (
        x[order] for x in columns
    )
    global_pos = (
        offsets_to_row_indices(
            find_run_offsets(doc_ids, source_ids, source_pos - doc_pos)
        )
        << 32
    ) + doc_pos
    max_ends = np.maximum.accumulate(global_pos + length)
    is_first = global_pos > np.append(-1, max_ends[:-1])
    if "goes_on" in anchors.column_names:
        is_first[1:] &= ~anchors["goes_on"].to_numpy()[order[:-1]]
    group_starts = np.flatnonzero(is_first)
    length = np.maximum.reduceat(max_ends, group_starts) - global_pos[group_starts]
    margin = np.maximum.reduceat(margin, group_starts)
    return [
        *(x[group_starts] for x in (doc_ids, source_ids, doc_pos, source_pos)),
        length,
        margin,
    ]


def _chain_shard(anchors: pa.Table, search: PassageSearch) -> pa.Table:
    """Chain each document pair's matches, keeping chains that span at least ``least_chain`` words."""
    doc_ids, source_ids, doc_pos, source_pos, length, margin = _merge_anchors(anchors)
    offsets = find_run_offsets(doc_ids, source_ids)
    matches = np.column_stack([doc_pos, source_pos, length])
    chains = []
    extents = np.maximum.reduceat(doc_pos + length, offsets[:-1]) - np.minimum.reduceat(
        doc_pos, offsets[:-1]
    )
    for pair in np.flatnonzero(extents >= search.least_chain):
        start, end = offsets[pair : pair + 2]
        chains += [
            (
                doc_ids[start],
                source_ids[start],
                margin[start],
                list(itertools.chain(*chain)),
            )
            for chain in build_chains(
                [Match(*x) for x in matches[start:end].tolist()], search.gap_cost
            )
            if chain[-1].here_end - chain[0].here >= search.least_chain
        ]
    return pa.Table.from_struct_array(pa.array(chains, pa.struct(_CHAIN_SCHEMA)))


def _expand_position_pairs(streaks: pa.Table) -> pa.Table:
    """Explode each row into the Cartesian product of its ``here`` and ``there`` position lists."""
    doc_pos, source_pos = (streaks[name].combine_chunks() for name in ("here", "there"))
    doc_sizes, source_sizes = (
        x.value_lengths().to_numpy().astype(np.int64) for x in (doc_pos, source_pos)
    )
    rows = offsets_to_row_indices(sizes_to_offsets(doc_sizes * source_sizes))
    indices = np.divmod(
        ranges(np.zeros_like(doc_sizes), doc_sizes * source_sizes), source_sizes[rows]
    )
    streaks = streaks.drop_columns(["here", "there"]).take(rows)
    for name, positions, sizes, index in zip(
        ("here", "there"), (doc_pos, source_pos), (doc_sizes, source_sizes), indices
    ):
        streaks = streaks.append_column(
            name, positions.flatten().take(sizes_to_offsets(sizes)[rows] + index)
        )
    return streaks


def _build_diagonal_anchors(streaks: pa.Table, search: PassageSearch) -> pa.Table:
    """Build anchors for pairs of streaks, which match at every shift; see ``_collapse_streaks``.

    The shorter streak is aligned with the start and end of the longer one, where a match can
    extend. Intermediate shifts cover additional words only for the longest source, so they are
    generated for that source alone.
    """
    streaks = _expand_position_pairs(streaks)
    names = ("doc_id", "here", "asked", "held", "source_doc_id", "there")
    doc_ids, doc_pos, probe_len, source_len, source_ids, source_pos = (
        streaks[name].to_numpy() for name in names
    )
    order = np.lexsort((source_pos, source_ids, -source_len, doc_pos, doc_ids))
    longest = order[find_run_offsets(doc_ids[order], doc_pos[order])[:-1]]
    unequal = np.flatnonzero(probe_len != source_len)
    # A streak that extends a passage is longer than its probed part, so any shift may be the best.
    extends_passage = streaks["margin"].to_numpy() > search.least_words
    min_shifts = np.where(extends_passage, 1 - source_len, 1)[longest]
    shift_counts = np.where(
        extends_passage,
        probe_len + source_len - 1,
        np.maximum(probe_len - source_len - 1, 0),
    )[longest]
    rows = np.concatenate(
        [np.arange(len(doc_ids)), unequal, longest.repeat(shift_counts)]
    )
    shifts = np.concatenate(
        [
            np.zeros_like(doc_ids),
            (probe_len - source_len)[unequal],
            ranges(min_shifts, shift_counts),
        ]
    )
    doc_shifts = np.maximum(shifts, 0)
    source_shifts = np.maximum(-shifts, 0)
    overlap = np.minimum(probe_len[rows] - doc_shifts, source_len[rows] - source_shifts)
    columns = {
        x: streaks[x].take(rows)
        for x in ("doc_id", "source_doc_id", "margin", "goes_on")
    }
    columns |= {
        "here": doc_pos[rows] + doc_shifts,
        "there": source_pos[rows] + source_shifts,
    }
    return pa.table(columns | {"length": overlap + search.run_words - 1})


def _chain_ngrams(streaks: pa.Table, search: PassageSearch) -> pa.Table:
    """Chain each match cluster that has at least ``least_runs`` n-grams or extends a passage."""
    columns = _merge_anchors(_build_diagonal_anchors(streaks, search))
    order = np.lexsort(columns[2::-1])
    doc_ids, source_ids, doc_pos, source_pos, length, margin = (
        x[order] for x in columns
    )
    global_pos = (
        offsets_to_row_indices(find_run_offsets(doc_ids, source_ids)) << 32
    ) + doc_pos
    max_ends = np.maximum.accumulate(global_pos + length) + search.run_gap
    cluster_starts = np.flatnonzero(global_pos > np.append(-1, max_ends[:-1]))
    sizes = np.diff(cluster_starts, append=len(doc_ids))
    margins = np.maximum.reduceat(margin, cluster_starts)
    ngram_counts = np.add.reduceat(length - search.run_words + 1, cluster_starts)
    is_candidate = (ngram_counts >= search.least_runs) | (margins > search.least_words)
    # A match can only follow one that has ended in both texts. Shifts of a repeated phrase cannot.
    may_follow = doc_pos >= np.minimum.reduceat(
        doc_pos + length, cluster_starts
    ).repeat(sizes)
    may_follow &= source_pos >= np.minimum.reduceat(
        source_pos + length, cluster_starts
    ).repeat(sizes)
    may_chain = np.logical_or.reduceat(may_follow, cluster_starts)

    matches = np.column_stack([doc_pos, source_pos, length])
    chains = []
    for start, size, max_margin in zip(
        *(x[is_candidate & may_chain] for x in (cluster_starts, sizes, margins))
    ):
        cluster = [Match(*x) for x in matches[start : start + size].tolist()]
        chains += [
            (
                doc_ids[start],
                source_ids[start],
                max_margin,
                list(itertools.chain(*chain)),
            )
            for chain in build_chains(cluster, search.gap_cost)
        ]
    is_singleton = (is_candidate & ~may_chain).repeat(sizes)
    margin = margins.repeat(sizes)
    columns = [
        doc_ids[is_singleton],
        source_ids[is_singleton],
        margin[is_singleton],
        matrix_to_list_array(matches[is_singleton]),
    ]
    chain_table = pa.Table.from_struct_array(pa.array(chains, pa.struct(_CHAIN_SCHEMA)))
    return pa.concat_tables(
        [pa.table(columns, _CHAIN_SCHEMA.names).cast(_CHAIN_SCHEMA), chain_table]
    )


def _bundle_chains(chains: pa.Table) -> pa.Table:
    """Group chains by document pair and starting fingerprint pages, with each group's word range.

    Texts that repeat a phrase produce one chain per shift, and all of those need the same pages.
    """
    match_lists = chains["matches"].combine_chunks()
    matches = match_lists.flatten().to_numpy().reshape(-1, 3)
    offsets = sizes_to_offsets(match_lists.value_lengths().to_numpy() // 3)
    starts = matches[offsets[:-1], :2]
    last_matches = matches[offsets[1:] - 1]
    pair_keys = [
        chains[name].to_numpy() for name in ("doc_id", "source_doc_id", "margin")
    ]
    order = np.lexsort(keys := [*(starts // _FINGERPRINT_PAGE_WORDS).T, *pair_keys])
    offsets = find_run_offsets(*(key[order] for key in keys))
    doc_start, source_start = np.minimum.reduceat(starts[order], offsets[:-1]).T
    doc_end, source_end = np.maximum.reduceat(
        (last_matches[:, :2] + last_matches[:, 2:])[order], offsets[:-1]
    ).T
    columns = [
        *(key[order[offsets[:-1]]] for key in pair_keys),
        to_list_array(match_lists.take(order), offsets),
    ]
    return pa.table(
        [*columns, doc_start, doc_end, source_start, source_end], schema=_BUNDLE_SCHEMA
    )


def _unbundle_chains(bundles: pa.Table) -> pa.Table:
    chain_lists = bundles["chains"].combine_chunks()
    rows = offsets_to_row_indices(
        sizes_to_offsets(chain_lists.value_lengths().to_numpy())
    )
    chains = bundles.select(["doc_id", "source_doc_id", "margin"]).take(rows)
    return chains.append_column("matches", chain_lists.flatten())


def _paginate_texts(texts: DataFrame) -> DataFrame:
    """Split texts into pages of a fixed word count, each with its starting character ``offset``."""

    def build_page_batches(batches):
        for doc_ids, chunk, words in _iter_word_chunks(batches):
            counts = -(-np.diff(words.bounds) // _PAGE_WORDS)
            doc_indices, page_ids = offsets_to_row_indices(
                sizes_to_offsets(counts)
            ), ranges(np.zeros_like(counts), counts)
            first_words = words.bounds[doc_indices] + page_ids * _PAGE_WORDS
            last_words = (
                np.minimum(first_words + _PAGE_WORDS, words.bounds[doc_indices + 1]) - 1
            )
            starts = words.starts[first_words] - words.text_bounds[doc_indices]
            ends = words.ends[last_words] - words.text_bounds[doc_indices]
            pages = [
                chunk[doc_index][start:end]
                for doc_index, start, end in zip(doc_indices, starts, ends)
            ]
            columns = [
                doc_ids[doc_indices],
                page_ids,
                starts,
                pa.array(pages, pa.string()),
            ]
            yield pa.record_batch(columns, ["holder", "page", "offset", "text"])

    return texts.mapInArrow(
        build_page_batches, "holder long, page long, offset long, text string"
    )


def _find_required_pages(bundles: DataFrame, shards: Shards) -> DataFrame:
    """Return the distinct pages each shard needs to align its chains, including their margins."""
    margin = F.col("margin")

    def build_page_range(holder: str, side: str) -> Column:
        start = F.greatest(F.col(side) - margin, F.lit(0))
        end = F.col(f"{side}_end") + margin
        pages = F.sequence(
            F.floor(start / _PAGE_WORDS), F.floor((end - 1) / _PAGE_WORDS)
        )
        return F.struct(F.col(holder).alias("holder"), pages.alias("pages"))

    sides = F.inline(
        F.array(
            build_page_range("doc_id", "here"),
            build_page_range("source_doc_id", "there"),
        )
    )
    page_ranges = bundles.select(shards.of("doc_id").alias("shard"), sides)
    return page_ranges.select(
        "shard", "holder", F.explode("pages").alias("page")
    ).distinct()


class _FetchedWords:
    """Lookup table of word hashes and start/end character offsets for a shard's pages."""

    def __init__(self, pages: pa.Table):
        pages = pages.sort_by([("holder", "ascending"), ("page", "ascending")])
        tables, sizes = [], []
        for chunk in chunk_texts(pages["text"]):
            words = Words(chunk)
            tables.append(
                np.stack([words.hashes.view(np.int64), words.starts, words.ends])
            )
            tables[-1][1:] -= words.text_bounds[words.owners]
            sizes.append(np.diff(words.bounds))
        self._table = np.hstack(tables)
        sizes = np.concatenate(sizes)
        self._table[1:] += pages["offset"].to_numpy().repeat(sizes)
        self._holders, ranks = np.unique(
            pages["holder"].to_numpy(), return_inverse=True
        )
        self._keys = ranges(
            (ranks << 32) + pages["page"].to_numpy() * _PAGE_WORDS, sizes
        )

    def places(self, doc_ids, numbers) -> np.ndarray:
        """Map document ids and word positions (``numbers``) to lookup table indices."""
        return self._keys.searchsorted(
            (self._holders.searchsorted(doc_ids) << 32) + numbers
        )

    def between(self, holder: int, start: int, end: int) -> np.ndarray:
        return self._table[:, slice(*self.places(holder, np.array([start, end])))]

    def characters(
        self, places: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end character offsets of each span of ``sizes`` words."""
        return self._table[1, places], self._table[2, places + sizes - 1]

    def around(self, places: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the hashes at ``offsets`` from each word; values beyond ``room`` are arbitrary."""
        return self._table[0].take(places[..., None] + offsets, mode="clip")

    def room(
        self, places: np.ndarray, limits: np.ndarray, direction: int
    ) -> np.ndarray:
        """Count the words available in ``direction`` from each word, capped at ``limits``."""
        side = "right" if direction > 0 else "left"
        bounds = self._keys.searchsorted(self._keys[places] + direction * limits, side)
        return bounds - places - 1 if direction > 0 else places - bounds


def _count_matches_beyond_edges(
    edges: np.ndarray,
    direction: int,
    margin: np.ndarray,
    lookup: _FetchedWords,
    widest_gap: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Count matching words past each pair of ``edges`` and flag where ``align`` resumes after a gap."""
    available = lookup.room(edges, margin, direction)
    offsets = np.arange(1, widest_gap + 3)
    counts = np.zeros_like(edges[0])
    active = np.arange(len(margin))
    while len(active):
        doc_hashes, source_hashes = lookup.around(
            edges[:, active] + direction * counts[active], direction * offsets
        )
        is_match = (doc_hashes == source_hashes) & (
            offsets <= (available[:, active].min(axis=0) - counts[active])[:, None]
        )
        is_match = np.logical_and.accumulate(is_match, axis=1)
        counts[active] += is_match.sum(axis=1)
        active = active[is_match[:, -1]]
    doc_hashes, source_hashes = lookup.around(
        edges + direction * counts, direction * offsets
    )
    in_doc, in_source = offsets <= (available - counts)[..., None]
    is_match = (
        (doc_hashes[:, :, None] == source_hashes[:, None])
        & in_doc[:, :, None]
        & in_source[:, None]
    )
    return counts, (is_match[:, 1:, 1:] & is_match[:, :-1, :-1]).any(axis=(1, 2))


def _extend_exact_matches(
    singletons: pa.RecordBatch, lookup: _FetchedWords, search: PassageSearch
) -> tuple[pa.Table, pa.RecordBatch]:
    """Extend single-match chains in bulk; return exact passages and chains needing gapped alignment."""
    *ids, margin = (
        singletons[name].to_numpy() for name in ("doc_id", "source_doc_id", "margin")
    )
    *starts, length = singletons["matches"].flatten().to_numpy().reshape(-1, 3).T
    indices = lookup.places(np.array(ids), np.array(starts))
    max_gap = search.widest_gap
    before, resumes_before = _count_matches_beyond_edges(
        indices, -1, margin, lookup, max_gap
    )
    after, resumes_after = _count_matches_beyond_edges(
        indices + length - 1, 1, margin, lookup, max_gap
    )
    size = before + length + after
    needs_alignment = resumes_before | resumes_after
    doc_spans, source_spans = (
        lookup.characters(first, size) for first in indices - before
    )
    is_whole = (
        margin - np.maximum(before * (np.maximum(*starts) > margin), after)
        >= max_gap + 2
    )
    columns = [
        ids[0],
        *doc_spans,
        size,
        ids[1],
        *source_spans,
        np.ones(len(singletons)),
        starts[0] - before,
        is_whole,
    ]
    exact = pa.table(columns, _PASSAGE_SCHEMA.names).cast(_PASSAGE_SCHEMA)
    return exact.filter(
        ~needs_alignment & (size >= search.least_words)
    ), singletons.filter(needs_alignment)


def _align_chain(
    row: dict, lookup: _FetchedWords, search: PassageSearch
) -> Iterator[dict]:
    """Align one chain and yield its passages. Those near the margin's edge may be truncated."""
    chain = np.reshape(row["matches"], (-1, 3))
    margin = row["margin"]
    starts = np.maximum(chain[0, :2] - margin, 0)
    ends = chain[-1, :2] + chain[-1, 2] + margin
    doc_words, source_words = map(
        lookup.between, (row["doc_id"], row["source_doc_id"]), starts, ends
    )
    doc_hashes = doc_words[0].tolist()
    source_hashes = source_words[0].tolist()
    chain[:, :2] -= starts
    aligned = align(
        [Match(*match) for match in chain.tolist()],
        doc_hashes,
        source_hashes,
        search.widest_gap,
    )
    thresholds = search.least_words, search.least_identity, search.widest_gap
    for first, last, identity in find_aligned_segments(
        aligned, doc_hashes, source_hashes, *thresholds
    ):
        before = np.array([first.here, first.there])[starts > 0]
        after = ends - starts - [last.here_end, last.there_end]
        yield {
            "doc_id": row["doc_id"],
            "start": doc_words[1, first.here],
            "end": doc_words[2, last.here_end - 1],
            "n_words": last.here_end - first.here,
            "source_doc_id": row["source_doc_id"],
            "source_start": source_words[1, first.there],
            "source_end": source_words[2, last.there_end - 1],
            "identity": identity,
            "word": starts[0] + first.here,
            "is_whole": min(*before, *after) >= search.widest_gap + 2,
        }


def _drop_nested_passages(passages: pa.Table) -> pa.Table:
    """Drop passages that are fully contained in another passage."""
    sort_keys = [
        "doc_id",
        "start",
        "-end",
        "-identity",
        "source_doc_id",
        "source_start",
        "source_end",
    ]
    passages = passages.sort_by(
        [
            (key.lstrip("-"), "descending" if "-" in key else "ascending")
            for key in sort_keys
        ]
    )
    ends = (
        offsets_to_row_indices(find_run_offsets(passages["doc_id"].to_numpy())) << 32
    ) + passages["end"].to_numpy()
    return passages.take(find_run_offsets(np.maximum.accumulate(ends))[:-1])


def _align_shard(bundles: pa.Table, pages: pa.Table, search: PassageSearch) -> pa.Table:
    lookup = _FetchedWords(pages)
    passage_tables = [_PASSAGE_SCHEMA.empty_table()]
    for batch in _unbundle_chains(bundles).to_batches(1 << 13):
        is_singleton = batch["matches"].value_lengths().to_numpy() == 3
        exact, gapped = _extend_exact_matches(
            batch.filter(is_singleton), lookup, search
        )
        rows = gapped.to_pylist() + batch.filter(~is_singleton).to_pylist()
        aligned = [
            passage for row in rows for passage in _align_chain(row, lookup, search)
        ]
        passage_tables += [
            _drop_nested_passages(exact),
            pa.Table.from_pylist(aligned, _PASSAGE_SCHEMA),
        ]
    return _drop_nested_passages(pa.concat_tables(passage_tables))


def _passages_along(
    anchors: DataFrame,
    chain: Callable,
    texts: DataFrame,
    shards: Shards,
    search: PassageSearch,
) -> DataFrame:
    """Apply ``chain`` to each shard's ``anchors`` and align the resulting chains into passages."""

    def group_by_shard(rows: DataFrame) -> GroupedData:
        # Small partitions can be compute-heavy here, so Spark must not coalesce them into fewer tasks.
        return rows.repartition(shards.count, "shard").groupBy("shard")

    bundles = settle(
        group_by_shard(anchors.withColumn("shard", shards.of("doc_id"))).applyInArrow(
            lambda shard_anchors: _bundle_chains(chain(shard_anchors, search)),
            from_arrow_schema(_BUNDLE_SCHEMA),
        )
    )
    doc_ids = bundles.select(
        F.explode(F.array("doc_id", "source_doc_id")).alias("doc_id")
    )
    texts, _ = _split_by_stored_keys(texts, settle(doc_ids.distinct()))
    pages = _find_required_pages(bundles, shards).join(
        _paginate_texts(texts), ["holder", "page"]
    )
    return settle(
        group_by_shard(bundles.withColumn("shard", shards.of("doc_id")))
        .cogroup(group_by_shard(pages))
        .applyInArrow(
            lambda shard_bundles, shard_pages: _align_shard(
                shard_bundles, shard_pages, search
            ),
            from_arrow_schema(_PASSAGE_SCHEMA),
        )
    )


def _rebatch_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``doc_id`` so that no document is split across batches."""
    buffer = []
    for batch in filter(len, batches):
        doc_ids = batch["doc_id"].to_numpy()
        if last_doc_start := doc_ids.searchsorted(doc_ids[-1]):
            yield pa.Table.from_batches([*buffer, batch[:last_doc_start]])
            buffer = []
        buffer.append(batch[last_doc_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_streak_batch(runs: pa.Table) -> pa.RecordBatch:
    doc_ids, seeds, doc_pos, margin = (
        runs[x].to_numpy() for x in ("doc_id", "seed", "here", "margin")
    )
    offsets = find_run_offsets(doc_ids, seeds, doc_pos - np.arange(len(doc_pos)))
    sizes = np.diff(offsets)
    margin = np.maximum.reduceat(margin, offsets[:-1])
    doc_ids, seeds, doc_pos = (x[offsets[:-1]] for x in (doc_ids, seeds, doc_pos))
    is_first = np.append(
        True, (np.diff(doc_pos) != 1) | (doc_ids[1:] != doc_ids[:-1]) | (sizes[1:] > 1)
    )
    is_last = np.roll(is_first, -1)
    prev_seeds = np.roll(seeds, 1) * ~is_first
    next_seeds = np.roll(seeds, -1) * ~is_last
    columns = [
        doc_ids,
        seeds,
        sizes,
        prev_seeds,
        next_seeds,
        margin,
        margin > np.roll(margin, 1),
    ]

    is_periodic = np.zeros(len(doc_ids), bool)
    for period in range(1, _SHORT_PERIOD + 1):
        is_periodic[period:] |= seeds[period:] == seeds[:-period]
    nonperiodic = np.flatnonzero(~is_periodic)
    keys = [x[is_periodic] for x in (is_first, is_last, *columns)]
    order = np.lexsort(keys)
    offsets = np.append(
        np.arange(len(nonperiodic)),
        len(nonperiodic) + find_run_offsets(*(x[order] for x in keys)),
    )
    order = np.append(nonperiodic, np.flatnonzero(is_periodic)[order])
    columns[3:5] = pa.array(prev_seeds, mask=is_first), pa.array(
        next_seeds, mask=is_last
    )
    columns = [pa.array(values).take(order[offsets[:-1]]) for values in columns]
    return pa.record_batch(
        [*columns, to_list_array(doc_pos[order], offsets)], schema=_STREAK_SCHEMA
    )


def _collapse_streaks(runs: DataFrame, size: str) -> DataFrame:
    """Run-length encode streaks: consecutive identical n-grams produced by a repeated word.

    ``size`` names the streak length column. A single n-gram also carries the seeds of the single
    n-grams directly before and after it. Identical streaks in a short repeated phrase share one
    row, with their positions listed in ``places``.
    """
    return (
        runs.select("doc_id", "seed", "here", "margin")
        .repartition("doc_id")
        .sortWithinPartitions("doc_id", "here")
        .mapInArrow(
            lambda x: map(_build_streak_batch, _rebatch_by_document(x)),
            from_arrow_schema(_STREAK_SCHEMA),
        )
        .withColumnsRenamed(
            {"size": size, "before": f"{size}_before", "after": f"{size}_after"}
        )
    )


def _anchors_between(
    partners: DataFrame, asked: DataFrame, held: DataFrame
) -> DataFrame:
    """Join probe streaks to source streaks on seed for each document pair in ``partners``.

    A match of many n-grams keeps only its endpoints; ``goes_on`` links the first to the last.
    """
    held, _ = _split_by_stored_keys(
        held, partners.selectExpr("source_doc_id AS doc_id")
    )
    sources = _collapse_streaks(held.withColumn("margin", F.lit(0)), "held").drop(
        "margin", "widens"
    )
    sources = sources.withColumnsRenamed({"doc_id": "source_doc_id", "places": "there"})
    probes = _collapse_streaks(asked, "asked").withColumnRenamed("places", "here")
    extends_left, extends_right = (
        (F.col(f"asked_{x}") == F.col(f"held_{x}")).eqNullSafe(True)
        for x in ("before", "after")
    )
    return (
        probes.join(partners, "doc_id")
        .join(sources, ["seed", "source_doc_id"])
        .where(~extends_left | ~extends_right | F.col("widens"))
        .withColumn("goes_on", extends_right)
        .select(
            "doc_id",
            "here",
            "source_doc_id",
            "there",
            "asked",
            "held",
            "margin",
            "goes_on",
        )
    )


def _find_passages(
    texts: DataFrame, search: PassageSearch, shard_bytes: int
) -> DataFrame:
    shards = Shards.sized_for(texts, shard_bytes)
    pass_bytes = max(shards.count * shard_bytes // 2, _LEAST_PASS_BYTES)
    initial_passages = materialize_and_cleanup(
        _passages_along,
        _find_anchors(texts, shards, search),
        _chain_shard,
        texts,
        shards,
        search,
    )
    original_ids = materialize(_find_original_doc_ids(texts))
    annotated = _annotate_texts(texts, original_ids, initial_passages)
    pass_dfs = (
        _find_shared_ngrams(annotated, shards, search.run_words, n)
        for n in range(_NGRAM_PASSES)
    )
    ngrams = union_materialized([settle(pass_df) for pass_df in pass_dfs])
    bucket_count = min(math.ceil(shards.count / 2), _MAX_BUCKETS)
    fingerprint_pages = materialize_buckets(
        _build_fingerprint_pages(texts, search.paths), bucket_count, "doc_id", "sheet"
    )

    def find_batch_passages(
        batch_bit: int, initial_df: DataFrame, additional_df: DataFrame
    ) -> DataFrame:
        probes = _select_batch_probes(ngrams, batch_bit, search)
        sources = ngrams.where(F.col("holds") == batch_bit)
        sides = _refresh_probes_and_sources(
            probes, sources, additional_df, shards, search
        )
        tiles = settle(_build_candidate_tiles(*sides, search.paths.step))
        candidate_pairs = materialize(
            _partners(tiles, fingerprint_pages, search.paths, pass_bytes)
        )
        if candidate_pairs.isEmpty():
            return initial_df.limit(0)
        probes = _find_uncovered_ngrams(
            _split_by_stored_keys(probes, candidate_pairs)[0],
            initial_df.union(additional_df),
            shards,
            search,
        )
        anchors = settle(_anchors_between(candidate_pairs, probes, sources))
        anchor_count = (
            anchors.agg(F.sum(F.size("here").cast("long") * F.size("there"))).first()[0]
            or 0
        )
        anchor_shards = Shards(
            max(shards.count, math.ceil(anchor_count * _ANCHOR_BYTES / SHARD_BYTES))
        )
        return _passages_along(anchors, _chain_ngrams, texts, anchor_shards, search)

    additional_passages = initial_passages.limit(0)
    for batch_index, _ in enumerate(_batch_ends(original_ids.count())):
        additional_passages = additional_passages.union(
            materialize_and_cleanup(
                find_batch_passages,
                1 << batch_index,
                initial_passages,
                additional_passages,
            )
        )
    grouped = shards.group(initial_passages.union(additional_passages), "doc_id")
    return grouped.applyInArrow(
        lambda passages: _drop_nested_passages(passages.drop_columns("shard")),
        initial_passages.schema,
    ).drop("word", "is_whole")


def find_repeated_passages(
    docs: DataFrame,
    search: PassageSearch = PassageSearch(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find passages that a document repeats from one with a smaller id.

    Returns one row per passage with ``doc_id``, ``start`` and ``end`` (code points, end exclusive),
    ``n_words``, the corresponding span in ``source_doc_id``, and the alignment ``identity``.
    Passages may overlap but are never nested. Case, punctuation and repeats within a single
    document are ignored.

    Null and short texts yield no passages. Rows with a null id are dropped, and duplicate ids are
    resolved by keeping the lexicographically greatest text.
    """
    with short_lived_shuffles(docs.sparkSession):
        return _find_passages(deduplicate_texts_by_id(docs), search, shard_bytes)


def cut_repeated_passages(
    docs: DataFrame,
    search: PassageSearch = PassageSearch(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id`` and ``text`` with repeated passages removed.

    The first occurrence of a passage is kept. Null texts, null ids and duplicate ids are handled as
    in ``find_repeated_passages``.
    """
    texts = deduplicate_texts_by_id(docs)
    spans = F.collect_list(
        F.struct(F.col("start").cast("int"), F.col("end").cast("int"))
    )
    spans = spans.cast("array<struct<start: int, end: int>>").alias("spans")
    with short_lived_shuffles(docs.sparkSession):
        spans_to_remove = (
            _find_passages(texts, search, shard_bytes).groupBy("doc_id").agg(spans)
        )
    deduplicated_text = replace_spans(
        F.col("text"), F.col("spans"), lambda _: F.lit("")
    )
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(deduplicated_text)
    return texts.join(spans_to_remove, "doc_id", "left").select(
        "doc_id", text.alias("text")
    )
