"""Exact top-k dot products of non-negative sparse vectors (Ding and Suel, 2011).

Each term's posting list is split into blocks of adjacent examples, and each block stores its
maximum weight. These maxima give an upper bound on the score of any example in a block, so blocks
are scored in descending order of that bound until none can reach the ``k``-th best score.
"""

from typing import NamedTuple

import numpy as np

from starmart.llm.arrays import offsets_to_row_indices, ranges, find_run_offsets

BLOCK_SIZE = 64


class BlockMaxIndex(NamedTuple):
    """A block-max inverted index. Each entry holds one term's postings within one block."""

    term_bounds: np.ndarray
    entry_blocks: np.ndarray
    entry_maxima: np.ndarray
    entry_bounds: np.ndarray
    examples: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(
        cls,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        vocabulary_size: int,
    ) -> "BlockMaxIndex":
        """Index sparse vectors in CSR layout, using their row indices as example ids."""
        examples = offsets_to_row_indices(offsets)
        # Cluster examples into blocks by their highest-weight term to tighten the upper bounds.
        top_terms = np.full(len(offsets) - 1, vocabulary_size)
        weight_order = np.lexsort((-weights, examples))
        top_postings = weight_order[find_run_offsets(examples)[:-1]]
        top_terms[examples[top_postings]] = terms[top_postings]
        blocks = (
            np.argsort(np.argsort(top_terms, kind="stable"))[examples] // BLOCK_SIZE
        )

        order = np.lexsort((blocks, terms))
        terms = terms[order]
        blocks = blocks[order]
        weights = weights[order]
        entry_offsets = find_run_offsets(terms, blocks)
        starts = entry_offsets[:-1]
        term_offsets = np.searchsorted(terms[starts], np.arange(vocabulary_size + 1))
        maxima = np.maximum.reduceat(weights, starts)
        return cls(
            term_offsets,
            blocks[starts],
            maxima,
            entry_offsets,
            examples[order],
            weights,
        )

    def top(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` examples sharing a query term, with scores. Lower ids win ties."""
        sizes = self.term_bounds[terms + 1] - self.term_bounds[terms]
        entries = ranges(self.term_bounds[terms], sizes)
        query_weights = np.repeat(weights, sizes)
        blocks = self.entry_blocks[entries]
        upper_bounds = np.bincount(blocks, query_weights * self.entry_maxima[entries])
        queue = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        top_ids = self.examples[:0]
        scores = self.weights[:0]
        batch_size = 4
        while len(queue):
            block_mask = np.zeros(len(upper_bounds), bool)
            block_mask[queue[:batch_size]] = True
            entry_mask = block_mask[blocks]
            starts = self.entry_bounds[entries[entry_mask]]
            lengths = self.entry_bounds[entries[entry_mask] + 1] - starts
            postings = ranges(starts, lengths)
            batch_ids, inverse = np.unique(self.examples[postings], return_inverse=True)
            batch_scores = np.bincount(
                inverse,
                np.repeat(query_weights[entry_mask], lengths) * self.weights[postings],
            )

            top_ids = np.append(top_ids, batch_ids)
            scores = np.append(scores, batch_scores)
            top_k = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[top_k]
            scores = scores[top_k]
            queue = queue[batch_size:]
            batch_size = 4 * batch_size
            if len(top_ids) == k:
                queue = queue[upper_bounds[queue] >= scores[-1]]
        return top_ids, scores
