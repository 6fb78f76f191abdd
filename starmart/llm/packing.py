"""Cost-balanced packing of documents into training sequences.

Attention is limited to each piece, so a piece of ``n`` tokens costs ``linear * n + quadratic * n^2``.
Documents are assigned greedily, longest first, to the lowest-cost sequence with enough remaining
capacity. This balances training time across sequences and avoids straggler devices.

Texts are shuffled once, into shards that mix all sources, and each shard is tokenized and packed
independently. The result does not depend on the order or the partitioning of the input.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.arrays import to_binary_array, sizes_to_offsets
from starmart.llm.corpus import SHARD_BYTES, Shards, select_texts
from starmart.llm.tokens import load_tokenizer, tokenize_texts

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "cost double, ids binary"
)


@dataclass(frozen=True)
class AttentionCost:
    """Relative compute cost of a piece. By default, attention is half the cost at 12,288 tokens."""

    linear: float = 1.0
    quadratic: float = 1 / 12_288

    def __call__(self, num_tokens):
        return self.linear * num_tokens + self.quadratic * num_tokens * num_tokens


class Piece(NamedTuple):
    """A document span of ``length`` tokens from ``start``, placed at ``offset`` in a sequence."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def assign_pieces(
    lengths: Sequence[int], capacity: int, cost: AttentionCost, cut_to_fit: bool = True
) -> Iterator[Piece]:
    """Bin-pack documents of the given lengths into the fewest sequences that can hold their tokens.

    A document that fits in no sequence is split: its prefix fills the largest gap and the remainder
    is requeued. If ``cut_to_fit`` is false, a new sequence is added instead.
    """
    pending = [
        (-min(capacity, length - start), document, start)
        for document, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    heapq.heapify(pending)
    num_sequences = -(-sum(lengths) // capacity)
    # Piece lengths never increase, so a sequence with enough space stays available until selected.
    available = [(0.0, sequence, 0) for sequence in range(num_sequences)]
    deferred: list[tuple[int, float, int]] = []
    while pending:
        neg_length, document, start = heapq.heappop(pending)
        length = -neg_length
        while deferred and deferred[0][0] + length <= capacity:
            used_tokens, total_cost, sequence = heapq.heappop(deferred)
            heapq.heappush(available, (total_cost, sequence, used_tokens))
        if available:
            total_cost, sequence, used_tokens = heapq.heappop(available)
        elif cut_to_fit:
            used_tokens, total_cost, sequence = heapq.heappop(deferred)
            prefix_length = capacity - used_tokens
            heapq.heappush(
                pending, (prefix_length - length, document, start + prefix_length)
            )
            length = prefix_length
        else:
            total_cost, sequence, used_tokens = 0.0, num_sequences, 0
            num_sequences += 1
        yield Piece(document, start, length, sequence, used_tokens)
        heapq.heappush(
            deferred, (used_tokens + length, total_cost + cost(length), sequence)
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    capacity: int = 2048,
    cost: AttentionCost = AttentionCost(),
    cut_to_fit: bool = True,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack documents, each ending in ``eos_token_id``, into sequences of up to ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``sequence_id``, its ``offset`` in that sequence, its ``cost``, and its token
    ``ids`` as little-endian uint32. Every token belongs to exactly one piece. With ``cut_to_fit``,
    the total padding per shard is less than one sequence.

    Null or empty text has only the EOS token. Every input row is packed, including duplicates and
    rows with a null id. Ties in length are broken by id. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    texts = select_texts(docs)
    shards = Shards.sized_for(texts, shard_bytes)
    tokenizer = docs.sparkSession.sparkContext.broadcast(load_tokenizer(tokenizer_file))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        token_ids, doc_offsets = tokenize_texts(tokenizer.value, shard["text"])
        token_ids = np.insert(token_ids, doc_offsets[1:], eos_token_id)
        doc_lengths = np.diff(doc_offsets) + 1
        pieces = sorted(assign_pieces(doc_lengths.tolist(), capacity, cost, cut_to_fit))
        document, start, length, sequence, offset = np.array(pieces).T
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(document),
                "start": start,
                "length": length,
                "doc_tokens": doc_lengths[document],
                "sequence_id": sequence * shards.count + shard["shard"][0].as_py(),
                "offset": offset,
                "cost": cost(length.astype(float)),
                "ids": to_binary_array(
                    token_ids.astype("<u4", copy=False), sizes_to_offsets(length)
                ),
            }
        )

    return shards.group(texts, "doc_id", "text").applyInArrow(pack_shard, _PIECE_SCHEMA)
