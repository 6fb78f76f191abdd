"""Benchmark contamination detection using size-partitioned MinHash containment search.

An item's containment in a document is the fraction of its distinct word shingles found in that
document. Jaccard similarity is unsuitable because it tends to zero for long documents. Only items
are sketched: an item's smallest shingle hashes are a uniform sample of it, and the fraction of them
found in a document estimates the containment regardless of document length.

Items are partitioned by size, in powers of two. Each partition gets its own sketch length and
number of allowed misses, chosen so that the false negative probability for a contained item is
at most 1e-9. Every shingle of every document probes the sketches, and each candidate
is then verified by its exact containment. Only built-in functions run on the executors.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.corpus import select_texts, clean_text_column
from starmart.llm.expressions import hash_shingles, extract_words
from starmart.workspace import materialize

MISS_PROBABILITY = 1e-9
_PARTITIONS = 32
_CONFIRMING_HITS = 3


@dataclass(frozen=True)
class ContainmentSearch:
    """Match criteria and size settings for the containment search.

    Attributes:
        threshold: Minimum containment to report.
        width: Words per shingle. Shorter items must occur as a whole phrase.
        least_words: Minimum words per item. Shorter items are ignored, since they match by chance.
        sketch_size: MinHash values per item; increased when the threshold requires it.
        broadcast_rows: Maximum number of index rows (20 bytes each) to broadcast. A larger index
            uses a shuffle join, with the same result.
    """

    threshold: float = 0.8
    width: int = 5
    least_words: int = 3
    sketch_size: int = 32
    broadcast_rows: int = 2_000_000

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.width, self.least_words, self.sketch_size) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and sizes must be positive"
            )

    def plan_for(self, max_shingles: int) -> tuple[int, int]:
        """Return the sketch length and allowed misses for items of size up to ``max_shingles``."""
        max_absent = min(
            math.ceil((1 - self.threshold) * max_shingles), max_shingles - 1
        )
        length = min(self.sketch_size, max_shingles)
        while True:
            tail_probability = 0.0
            total_ways = math.comb(max_shingles, length)
            for misses in range(length, -1, -1):
                ways = math.comb(max_absent, misses) * math.comb(
                    max_shingles - max_absent, length - misses
                )
                tail_probability += ways / total_ways
                if tail_probability > MISS_PROBABILITY:
                    break
            if misses < length:
                return length, misses
            length = min(2 * length, max_shingles)


def _row_key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), clean_text_column())


def _shingles_by_width(widths: list[int]) -> Column:
    """Hash the shingles of ``text`` using the row's ``width``, which must be in ``widths``."""
    return F.coalesce(
        *(F.when(F.col("width") == n, hash_shingles(F.col("text"), n)) for n in widths)
    )


def _item_shingles(items: DataFrame, search: ContainmentSearch) -> DataFrame:
    """Return each item's sorted distinct shingles, with a key shared by identical items."""
    word_count = F.size(extract_words(F.col("text")))
    shingles = _shingles_by_width(list(range(1, search.width + 1)))
    return (
        items.select("item_id", clean_text_column().alias("text"))
        .where(word_count >= search.least_words)
        .withColumn("width", F.least(word_count, F.lit(search.width)))
        .select(
            "item_id",
            "width",
            F.sort_array(F.array_distinct(shingles)).alias("shingles"),
        )
        .withColumn("item_key", F.xxhash64("shingles"))
        .distinct()
    )


def _build_sketch_index(items: DataFrame, search: ContainmentSearch) -> DataFrame:
    """Build an inverted index of (``shingle``, ``item_key``, ``needed``) rows.

    A candidate document must contain ``needed`` of an item's indexed shingles. Only a few are
    indexed beyond the allowed misses. Those shared by the fewest items are chosen, so that a
    phrase from a common template does not pair every document with every item.
    """
    plans = F.array(
        *(F.lit(list(search.plan_for(2**power))) for power in range(_PARTITIONS))
    )
    plan = plans[F.ceil(F.log2(F.size("shingles"))).cast("int")]
    sketches = items.select(
        "item_key",
        F.slice("shingles", 1, plan[0]).alias("sketch"),
        plan[1].alias("misses"),
    ).distinct()
    min_hits = F.expr(f"greatest(least(size(sketch) - misses, {_CONFIRMING_HITS}), 1)")
    postings = sketches.select(
        "item_key",
        "misses",
        min_hits.alias("needed"),
        F.explode("sketch").alias("shingle"),
    )
    rarest_first = Window.partitionBy("item_key").orderBy("count", "shingle")
    return (
        postings.join(postings.groupBy("shingle").count(), "shingle")
        .withColumn("place", F.row_number().over(rarest_first))
        .where("place <= misses + needed")
        .select("shingle", "item_key", "needed")
    )


def _find_verified_overlaps(
    docs: DataFrame, items: DataFrame, search: ContainmentSearch
) -> DataFrame:
    items = materialize(_item_shingles(items, search))
    index = materialize(_build_sketch_index(items, search))
    widths = [width for (width,) in items.select("width").distinct().collect()] or [
        search.width
    ]
    index_rows, max_hash = index.agg(F.count("*"), F.max("shingle")).first()

    texts = select_texts(docs, _row_key().alias("row_key"))
    probes = (
        texts.select(
            "row_key", F.explode(hash_shingles(F.col("text"), width)).alias("shingle")
        )
        for width in widths
    )
    candidates = materialize(
        reduce(lambda acc, df: acc.unionByName(df), probes)
        .where(F.col("shingle") <= F.lit(max_hash))
        .join(
            F.broadcast(index) if index_rows <= search.broadcast_rows else index,
            "shingle",
        )
        .groupBy("row_key", "item_key", "needed")
        .agg(F.count_distinct("shingle").alias("hits"))
        .where("hits >= needed")
        .select("row_key", "item_key")
    )
    # Join on exploded shingles to avoid copying a long text for every item it contains.
    item_shingles = candidates.join(items, "item_key").select(
        "row_key",
        "item_key",
        "item_id",
        F.size("shingles").cast("long").alias("item_shingles"),
        F.explode("shingles").alias("shingle"),
    )
    all_shingles = F.concat(*(hash_shingles(F.col("text"), width) for width in widths))
    doc_shingles = texts.join(candidates, "row_key", "left_semi").select(
        "row_key", "doc_id", F.explode(F.array_distinct(all_shingles)).alias("shingle")
    )
    return (
        doc_shingles.join(item_shingles, ["row_key", "shingle"])
        .groupBy("row_key", "doc_id", "item_key", "item_id", "item_shingles")
        .agg(F.count_distinct("shingle").alias("shared_shingles"))
        .withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
        .where(F.col("containment") >= search.threshold)
    )


def find_contamination(
    docs: DataFrame, items: DataFrame, search: ContainmentSearch = ContainmentSearch()
) -> DataFrame:
    """Find the ``items`` (``item_id``, ``text``) contained in each document, one row per pair.

    Returns ``doc_id``, ``item_id``, ``containment``, ``shared_shingles`` and ``item_shingles``.
    Case and punctuation are ignored. Null texts, empty texts and empty tables produce no matches.
    Rows that share an id (including null) are searched separately and the best match is reported.
    """
    best_match = F.max(
        F.struct("containment", "shared_shingles", "item_shingles")
    ).alias("best")
    overlaps = _find_verified_overlaps(docs, items, search)
    return (
        overlaps.groupBy("doc_id", "item_id")
        .agg(best_match)
        .select("doc_id", "item_id", "best.*")
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, search: ContainmentSearch = ContainmentSearch()
) -> DataFrame:
    """Drop the rows of ``docs`` whose text contains any of ``items``, preserving all columns."""
    contaminated = materialize(
        _find_verified_overlaps(docs, items, search).select("row_key", "doc_id")
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), _row_key().alias("key"))
    join_condition = F.expr("key = row_key AND CAST(row.doc_id AS long) <=> doc_id")
    return keyed_docs.join(contaminated, join_condition, "left_anti").select("row.*")
