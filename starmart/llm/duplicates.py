"""Near-duplicate document clustering using BagMinHash LSH banding and exact multiset overlap.

Two documents are linked if the weighted Jaccard similarity of their shingle counts reaches the
threshold, and a class is a connected component of those links. Documents with identical bags are
deduplicated first, so a group of exact duplicates costs no more than one document.

Candidate pairs are never materialized, and buckets are not capped. Documents that share buckets are
split into blocks of bounded size, in which a task verifies only the pairs not yet connected.
Each neighbourhood's hub (its smallest id) is replicated to all its blocks, which connects most of a
large group in linear time. Documents still outside a bucket's largest class then probe its other
blocks. Every pair that shares a bucket is therefore either connected or verified as dissimilar.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numbers import row_count
from starmart.llm.arrays import sizes_to_offsets, to_list_array, chunk_texts
from starmart.llm.bag_minhash import Bags, WeightedJaccard
from starmart.llm.corpus import deduplicate_texts_by_id
from starmart.operators.graphs import connected_components
from starmart.workspace import materialize

# Per-document overhead, so that a block's byte limit also bounds its document count.
_ROW_BYTES = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s^rows)^bands``. With the
    defaults that is 6e-5 at the threshold and 3e-11 at 0.9. ``block_bytes`` is the target amount of
    text per block and has no effect on the result.
    """

    threshold: float = 0.8
    width: int = 5
    bands: int = 32
    rows: int = 6
    block_bytes: int = 1 << 20


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle bag ``digest`` and LSH ``buckets``."""

    def sketch_chunk(chunk: list[str]) -> pa.Array:
        bags = Bags.of_shingles(chunk, config.width)
        entries = np.column_stack([bags.elements.view(np.int64), bags.weights])
        digests = [
            hashlib.sha256(bag.tobytes() or text.strip().encode()).digest()[:16]
            for bag, text in zip(np.split(entries, bags.bounds[1:-1]), chunk)
        ]
        has_words = np.diff(bags.bounds) > 0
        keys = bags.band_keys(config.bands, config.rows)[has_words]
        buckets = to_list_array(
            keys.ravel(), sizes_to_offsets(has_words * config.bands)
        )
        return pa.StructArray.from_arrays(
            [pa.array(digests), buckets], ["digest", "buckets"]
        )

    @F.arrow_udf("struct<digest: binary, buckets: array<long>>")
    def sketch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([sketch_chunk(chunk) for chunk in chunk_texts(batch)])

    return texts.select("doc_id", sketch("text").alias("sketch")).select(
        "doc_id", "sketch.*"
    )


def _with_group_min_id(df: DataFrame, group_col: str) -> DataFrame:
    """Keep the groups with more than one row and add each group's smallest id as ``first``."""
    min_ids = df.groupBy(group_col).agg(F.min("doc_id").alias("first"), row_count("n"))
    # Spark can split a skewed join key only if the aggregate is materialized before the join.
    return materialize(
        df.join(materialize(min_ids.where("n > 1").drop("n")), group_col)
    )


def _split_groups_by_size(
    df: DataFrame, group_col: str, part_col: str, target_bytes: int
) -> DataFrame:
    """Add a key ``part_col`` that splits each group into parts of about ``target_bytes``."""
    part_counts = materialize(
        df.groupBy(group_col).agg(F.ceil(F.sum("size") / target_bytes).alias("parts"))
    )
    salt = F.pmod(F.xxhash64(group_col, "doc_id"), "parts")
    return (
        df.join(part_counts, group_col)
        .withColumn(part_col, F.xxhash64(group_col, salt))
        .drop("parts")
    )


def _find_spanning_edges(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return the edges that merge the classes of similar documents within a tile.

    Each probe row (``asks``) is compared with earlier build rows (``resides``) that share a bucket.
    """
    tile = tile.sort_by([("resides", "descending"), ("doc_id", "ascending")])
    bags = Bags.of_shingles(tile["text"].to_pylist(), config.width)
    keys = bags.band_keys(config.bands, config.rows)
    jaccard = WeightedJaccard(bags)
    initial_classes = tile["class_id"].to_numpy()
    num_build_rows = tile["resides"].to_numpy().sum()
    classes = initial_classes.copy()

    def merge_similar(probe: int, candidates: np.ndarray) -> None:
        candidates = candidates[classes[candidates] != classes[probe]]
        if len(candidates):
            matches = candidates[
                jaccard.similarities(probe, candidates) >= config.threshold
            ]
            matched_classes = classes[np.append(matches, probe)]
            classes[np.isin(classes, matched_classes)] = matched_classes.min()

    for probe in np.flatnonzero(tile["asks"].to_numpy()):
        candidates = np.flatnonzero(
            (keys[: min(probe, num_build_rows)] == keys[probe]).any(axis=1)
        )
        # Check one representative per class first: if it matches, the rest can be skipped.
        representatives = np.unique(classes[candidates], return_index=True)[1]
        merge_similar(probe, candidates[representatives])
        merge_similar(probe, np.delete(candidates, representatives))
    edges = np.unique(
        np.column_stack([initial_classes, classes])[initial_classes != classes], axis=0
    )
    return pa.table({"a": edges[:, 0], "b": edges[:, 1]})


def _merge_classes(
    classes: DataFrame,
    tile_assignments: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Verify the candidate pairs in each assigned tile and merge the ``classes`` that match."""
    edges = (
        tile_assignments.join(texts.join(classes, "doc_id"), "doc_id")
        .groupBy("tile")
        .applyInArrow(lambda tile: _find_spanning_edges(tile, config), "a long, b long")
    )
    class_mapping = connected_components(edges).toDF("class_id", "merged")
    class_id = F.coalesce("merged", "class_id").alias("class_id")
    return materialize(
        classes.join(class_mapping, "class_id", "left").select("doc_id", class_id)
    )


def _assign_tiles(
    df: DataFrame, id_col: str, tile_col: str, *, resides: bool, asks: bool
) -> DataFrame:
    assignments = df.select(id_col, tile_col, F.lit(resides), F.lit(asks))
    return assignments.toDF("doc_id", "tile", "resides", "asks")


def _assign_home_tiles(doc_blocks: DataFrame) -> DataFrame:
    """Assign each document to its own block and each ``hub`` to all its neighbourhood's blocks."""
    hubs = (
        doc_blocks.groupBy("hub", "block")
        .agg(F.min("doc_id").alias("first"))
        .where("first != hub")
    )
    return _assign_tiles(
        doc_blocks, "doc_id", "block", resides=True, asks=True
    ).unionByName(_assign_tiles(hubs, "hub", "block", resides=True, asks=False))


def _find_probe_blocks(members: DataFrame) -> DataFrame:
    """Find the other blocks in which each document may still have a match from another class."""
    class_sizes = members.groupBy("bucket", "class_id").count()
    largest_class = F.max(F.struct("count", "class_id"))["class_id"].alias("main")
    mixed_buckets = (
        class_sizes.groupBy("bucket").agg(largest_class, row_count("n")).where("n > 1")
    )
    members = materialize(members.join(materialize(mixed_buckets), "bucket"))
    target_blocks = members.groupBy("bucket", F.col("block").alias("host")).agg(
        F.bool_or(F.col("class_id") == F.col("main")).alias("has_main"),
        F.min("class_id").alias("lowest"),
    )
    return (
        members.where("class_id != main")
        .join(target_blocks, "bucket")
        .where("host != block AND (has_main OR lowest < class_id)")
        .select("doc_id", "size", F.col("host").alias("block"))
        .distinct()
    )


def _assign_probe_tiles(
    probes: DataFrame, doc_blocks: DataFrame, target_bytes: int
) -> DataFrame:
    """Split a block's probes into size-bounded tiles and replicate its documents to each tile."""
    probes = _split_groups_by_size(probes, "block", "tile", target_bytes)
    build_rows = doc_blocks.join(probes.select("block", "tile").distinct(), "block")
    return _assign_tiles(
        probes, "doc_id", "tile", resides=False, asks=True
    ).unionByName(_assign_tiles(build_rows, "doc_id", "tile", resides=True, asks=False))


def find_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``doc_id``, with the smallest id in its duplicate class as ``class_id``.

    Case and punctuation are ignored. A text shorter than a shingle counts as one shingle. Texts
    without words match only if equal after trimming whitespace; null is treated as empty. Rows with
    a null id are dropped, and for duplicate ids the lexicographically largest text is used.
    """
    texts = deduplicate_texts_by_id(docs)
    sketches = materialize(_compute_sketches(texts, config))
    exact_duplicates = _with_group_min_id(
        sketches.select("doc_id", "digest"), "digest"
    ).where("doc_id != first")
    distinct = sketches.join(exact_duplicates, "doc_id", "left_anti")
    members = _with_group_min_id(
        distinct.select("doc_id", F.explode("buckets").alias("bucket")), "bucket"
    )

    hubs = members.groupBy("doc_id").agg(F.min("first").alias("hub"))
    size = F.octet_length("text").cast("long") + _ROW_BYTES
    candidates = materialize(texts.join(hubs, "doc_id").withColumn("size", size))
    doc_blocks = materialize(
        _split_groups_by_size(
            candidates.drop("text"), "hub", "block", config.block_bytes
        )
    )
    candidates = candidates.select("doc_id", "text")
    classes = doc_blocks.select("doc_id", F.col("doc_id").alias("class_id"))
    classes = _merge_classes(
        classes, _assign_home_tiles(doc_blocks), candidates, config
    )
    probes = materialize(
        _find_probe_blocks(members.join(doc_blocks.join(classes, "doc_id"), "doc_id"))
    )
    if not probes.isEmpty():
        tile_assignments = _assign_probe_tiles(probes, doc_blocks, config.block_bytes)
        classes = _merge_classes(classes, tile_assignments, candidates, config)

    return (
        sketches.join(exact_duplicates, "doc_id", "left")
        .select("doc_id", F.coalesce("first", "doc_id").alias("original"))
        .join(classes.toDF("original", "class_id"), "original", "left")
        .select("doc_id", F.coalesce("class_id", "original").alias("class_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row for the smallest id in each class, plus all rows with a null id."""
    canonical_ids = find_duplicate_classes(docs, config).where("doc_id = class_id")
    text_desc_window = Window.partitionBy("doc_id").orderBy(F.desc("row.text"))
    return (
        docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
        .join(canonical_ids, "doc_id", "left_semi")
        .withColumn("place", F.row_number().over(text_desc_window))
        .where("place = 1")
        .select("row.*")
        .union(docs.where(F.col("doc_id").isNull()))
    )
