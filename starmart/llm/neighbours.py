"""Maximum inner product search using one-bit quantization (RaBitQ; Gao and Long, 2024).

Each vector is mean-centred, randomly rotated and reduced to its sign bits. With two correction
factors, these bits give an unbiased estimate of its inner product with any query and an error
bound. A vector is scored exactly only if its upper bound reaches the ``k``-th best exact score.

Queries and index are hash-partitioned into blocks by id, and each task searches one index block
with one query block. This bounds memory use and spreads duplicate vectors across all tasks.

Rows are dropped if the id or vector is null, or the vector is all zeros or has a null or non-finite
component. Rows are deduplicated by id, keeping the lexicographically greatest vector. Shorter
vectors are zero-padded.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.arrays import to_binary_array, flatten_bytes
from starmart.workspace import materialize

_QUANTIZED_SCHEMA = (
    "vec_id long, embedding array<double>, code binary, scale double, spread double"
)
_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_QUERY_BATCH_SIZE = 128


def select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and a double-precision ``embedding`` for valid rows, deduplicated by id."""
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_nonzero = F.exists(embedding, lambda x: x != 0)
    return (
        vectors.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(embedding).alias("embedding"))
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dim]


def _normalize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(matrix, axis=1)
    return matrix / np.where(norms > 0, norms, 1)[:, None], norms


@dataclass(frozen=True)
class Quantizer:
    """A one-bit quantizer defined by a centroid and a rotation into one dimension per code bit."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centre: np.ndarray, least_bits: int, seed: int) -> "Quantizer":
        """Create a quantizer with one code bit per dimension and a minimum of ``least_bits``."""
        num_bits = 8 * math.ceil(max(least_bits, len(centre)) / 8)
        q, r = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(num_bits, len(centre)))
        )
        return cls(centre, (q * np.sign(np.diag(r))).T)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's packed sign bits, bias correction factor and standard error."""
        num_bits = self.rotation.shape[1]
        unit_vectors, norms = _normalize_rows(vectors - self.centre)
        rotated = unit_vectors @ self.rotation
        cosine = np.maximum(np.abs(rotated).sum(axis=1), 1) / math.sqrt(num_bits)
        scale = norms / cosine / math.sqrt(num_bits)
        std_error = (
            norms / cosine * np.sqrt(np.maximum(1 - cosine**2, 0) / (num_bits - 1))
        )
        return np.packbits(rotated > 0, axis=1), scale, std_error

    def signs(self, codes: np.ndarray) -> np.ndarray:
        """Unpack codes into rows of -1 and 1, so one matrix product can score many queries."""
        return np.float32([-1, 1])[
            np.unpackbits(codes).reshape(-1, self.rotation.shape[1])
        ]

    def estimate(
        self, queries: np.ndarray, signs: np.ndarray, scale: np.ndarray
    ) -> np.ndarray:
        """Estimate inner products, returning one row per query and one column per code."""
        unit_vectors, norms = _normalize_rows(queries)
        dot_products = (unit_vectors @ self.rotation).astype(np.float32) @ signs.T
        return dot_products * scale * norms[:, None] + (queries @ self.centre)[:, None]


def _search_block(
    quantizer: Quantizer,
    query_block: pa.Table,
    index_block: pa.Table,
    k: int,
    confidence: float,
) -> pa.Table:
    """Return the top ``k`` matches in one index block for each query."""
    query_ids = query_block["vec_id"].to_numpy()
    ids = index_block["vec_id"].to_numpy()
    queries, vectors = (
        _to_matrix(x["embedding"], len(quantizer.centre))
        for x in (query_block, index_block)
    )
    signs = quantizer.signs(flatten_bytes(index_block["code"])[0])
    scale = index_block["scale"].to_numpy()
    error_bounds = confidence * index_block["spread"].to_numpy()
    # Add a tolerance so rounding cannot prune a tie, even when the quantization error is zero.
    error_bounds += 1e-6 * (
        np.linalg.norm(vectors, axis=1) + np.linalg.norm(quantizer.centre)
    )

    def rerank(query_id: int, query: np.ndarray, estimates: np.ndarray):
        candidates = np.flatnonzero(ids != query_id)
        if len(candidates) > k:
            approx_top_k = candidates[np.argpartition(estimates[candidates], -k)[-k:]]
            upper_bounds = estimates + error_bounds * np.linalg.norm(query)
            upper_bounds[approx_top_k] = np.inf
            candidates = candidates[
                upper_bounds[candidates]
                >= (vectors[approx_top_k] * query).sum(axis=1).min()
            ]
        scores = (vectors[candidates] * query).sum(axis=1)
        top_k = np.lexsort((ids[candidates], -scores))[:k]
        return np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k]

    matches = [(ids[:0], ids[:0], scale[:0])]
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        estimates = quantizer.estimate(queries[batch], signs, scale)
        matches += map(rerank, query_ids[batch], queries[batch], estimates)
    return pa.table(
        [np.concatenate(part) for part in zip(*matches)],
        ["query_id", "vec_id", "score"],
    )


def _assign_block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")


def _explode_blocks(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


@dataclass(frozen=True)
class OneBitIndex:
    """An index of all valid vectors with their quantized codes and correction factors."""

    quantizer: Quantizer
    rows: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, least_bits: int = 256, seed: int = 0
    ) -> "OneBitIndex":
        """Build an index from (``vec_id``, ``embedding``) rows, centred on their global mean."""
        vectors = materialize(select_valid_vectors(vectors))
        means = (
            vectors.select(F.posexplode("embedding"))
            .groupBy("pos")
            .avg("col")
            .collect()
        )
        centre = np.array([mean for _, mean in sorted(means)])
        quantizer = Quantizer.around(centre, least_bits, seed)

        def encode(batches):
            for batch in batches:
                matrix = _to_matrix(batch["embedding"], len(quantizer.centre))
                codes, scale, std_error = quantizer.encode(matrix)
                code_array = to_binary_array(
                    codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
                )
                names = [*batch.schema.names, "code", "scale", "spread"]
                yield pa.record_batch(
                    [*batch.columns, code_array, scale, std_error], names
                )

        return cls(
            quantizer, materialize(vectors.mapInArrow(encode, _QUANTIZED_SCHEMA))
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        confidence: float = 3.0,
        block_bytes: int = 16 << 20,
    ) -> DataFrame:
        """Find the top ``k`` vectors by inner product for each query, excluding its own id.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``; ties go to the
        smaller id. Error bounds are ``confidence`` standard errors wide: at 3, a true neighbour is
        missed at most about 0.1% of the time. Returns no rows if the index or ``queries`` is empty.
        """
        quantizer, queries = self.quantizer, select_valid_vectors(queries)
        dim, num_bits = quantizer.rotation.shape
        num_index_blocks, num_query_blocks = (
            max(math.ceil(df.count() * (8 * dim + 4 * num_bits) / block_bytes), 1)
            for df in (self.rows, queries)
        )
        blocked_queries = queries.withColumn(
            "index_block", _explode_blocks(num_index_blocks)
        )
        blocked_queries = blocked_queries.withColumn(
            "query_block", _assign_block(num_query_blocks)
        )
        blocked_index = self.rows.withColumn(
            "index_block", _assign_block(num_index_blocks)
        )
        blocked_index = blocked_index.withColumn(
            "query_block", _explode_blocks(num_query_blocks)
        )

        def search_block_pair(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
            return _search_block(quantizer, query_block, index_block, k, confidence)

        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (
            blocked_queries.groupBy("index_block", "query_block")
            .cogroup(blocked_index.groupBy("index_block", "query_block"))
            .applyInArrow(search_block_pair, _MATCH_SCHEMA)
            .select(
                "query_id",
                F.row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .where(F.col("rank") <= k)
        )
