"""Test token IDs against the reference tokenizer, and that sequence packing round-trips."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starmart.llm.packing import AttentionCost, assign_pieces, pack_documents
from starmart.llm.tokens import load_tokenizer, tokenize_texts
from tests.llm.support import TextGenerator, make_documents, make_documents_with_ids
from tests.support import bag


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    rng = random.Random(0)
    fragments = [*"    \n\t\r'.1aé漢🚗\xa0\u2003\u3000\x85\x1c\x00"]
    fragments += ["'s", "the", "ll", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(3000)]
    reference = Tokenizer.from_file(tokenizer_file(name))
    tokenizer = load_tokenizer(tokenizer_file(name))
    for batch in (texts, ["", ""], [" "]):
        ids, offsets = tokenize_texts(
            tokenizer, pa.chunked_array([batch[:1], batch[1:]], pa.string())
        )
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_assigns_each_document_to_lowest_cost_sequence_with_capacity():
    rng = random.Random(1)
    cost = AttentionCost(quadratic=0.5)
    lengths = [rng.randint(1, 100) for _ in range(300)]
    sequences = [[] for _ in range(-(-sum(lengths) // 100))]
    expected = []
    for doc_index in sorted(range(300), key=lambda n: -lengths[n]):
        if all(sum(seq) + lengths[doc_index] > 100 for seq in sequences):
            sequences.append([])
        candidates = [
            n for n, seq in enumerate(sequences) if sum(seq) + lengths[doc_index] <= 100
        ]
        seq_index = min(candidates, key=lambda n: sum(map(cost, sequences[n])))
        expected.append(
            (doc_index, 0, lengths[doc_index], seq_index, sum(sequences[seq_index]))
        )
        sequences[seq_index].append(lengths[doc_index])
    assert list(assign_pieces(lengths, 100, cost, cut_to_fit=False)) == expected


def test_splits_document_when_no_sequence_has_enough_capacity():
    assert list(assign_pieces([6, 17, 6], 10, AttentionCost())) == [
        (1, 0, 10, 0, 0),
        (1, 10, 7, 1, 0),
        (0, 0, 6, 2, 0),
        (2, 0, 4, 2, 6),
        (2, 4, 2, 1, 7),
    ]


def test_packing_fills_sequences_and_round_trips(spark):
    generator = TextGenerator(10)
    reference = Tokenizer.from_file(tokenizer_file())
    texts = [
        None,
        "",
        generator.text(20_000),
        *(generator.text(n % 70) for n in range(300)),
    ]
    texts_by_id = {None: "no id", **dict(enumerate(texts))}
    docs_df = make_documents_with_ids(spark, texts_by_id.items())
    pieces = pack_documents(
        docs_df, tokenizer_file(), 1, capacity=256, shard_bytes=60_000
    ).collect()

    unpacked = defaultdict(list)
    seq_lengths = Counter()
    for piece in sorted(pieces, key=lambda x: x.start):
        assert piece.start == len(unpacked[piece.doc_id])
        unpacked[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    for piece in sorted(pieces, key=lambda x: x.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        assert (4 * piece.length, piece.doc_tokens) == (
            len(piece.ids),
            len(unpacked[piece.doc_id]),
        )
        seq_lengths[piece.sequence_id] += piece.length
    assert unpacked == {
        n: [*reference.encode(text or "").ids, 1] for n, text in texts_by_id.items()
    }
    assert max(seq_lengths.values()) == 256 and seq_lengths.total() > 0.99 * 256 * len(
        seq_lengths
    )

    repacked_df = pack_documents(
        docs_df.repartition(3), tokenizer_file(), 1, 256, shard_bytes=60_000
    )
    assert bag(repacked_df) == bag(pieces)


def test_packing_preserves_duplicate_rows_and_handles_empty_input(spark):
    packed_df = pack_documents(
        make_documents_with_ids(spark, [(7, None)] * 2), tokenizer_file(), 1
    )
    assert bag(packed_df.select("doc_id", "length", "offset")) == bag(
        [(7, 1, 0), (7, 1, 1)]
    )
    assert pack_documents(make_documents(spark, []), tokenizer_file(), 1).count() == 0
