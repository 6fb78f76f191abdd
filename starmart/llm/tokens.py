"""Batch tokenization with a tokenizer loaded from a Hugging Face ``tokenizers`` file."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from starmart.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    chunk_slices,
    ranges,
    chunk_texts,
)

# Bytes that can start a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTE_MASK = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_WORDS_PER_CALL = 256


def _encode(
    tokenizer: Tokenizer, batches: Iterable[list[str]]
) -> tuple[np.ndarray, np.ndarray]:
    rows = [
        np.array(encoding.ids, np.uint32)
        for batch in batches
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]
    return np.concatenate([np.empty(0, np.uint32), *rows]), sizes_to_offsets(
        [len(row) for row in rows]
    )


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Check that tokens map exactly to the input bytes and never cross the space before a word."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(tokenizer.model, models.BPE)
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.content.isascii()
            and not (" " in token.content or token.lstrip or token.rstrip)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _encode_distinct_words(
    tokenizer: Tokenizer, texts: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each distinct word once, in batches, then reassemble the token ids of each text."""
    # Disable the BPE cache: distinct words never hit it, and its memory outlives the model.
    tokenizer.model._resize_cache(0)
    text_bytes, text_offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    is_boundary[:-2] = (text_bytes[:-1] == ord(" ")) & ~_WHITESPACE_LEAD_BYTE_MASK[
        text_bytes[1:]
    ]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    first_word_indices = np.searchsorted(boundaries, text_offsets)
    encoded = to_binary_array(text_bytes, boundaries).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    word_bytes, word_offsets = flatten_bytes(encoded.dictionary)

    # A text's first word has no leading space, so it must also start its tokenizer input.
    first_word_ids = word_ids[first_word_indices[first_word_indices < len(word_ids)]]
    input_offsets = np.union1d(
        word_offsets[first_word_ids],
        [*word_offsets[::_WORDS_PER_CALL], len(word_bytes)],
    )
    token_ids, _ = _encode(
        tokenizer,
        chunk_texts(to_binary_array(word_bytes, input_offsets).cast(pa.string())),
    )
    distinct_ids = np.flatnonzero(np.bincount(token_ids))
    token_lengths = np.zeros(token_ids.max(initial=0) + 1, np.int32)
    token_lengths[distinct_ids] = [
        len(tokenizer.id_to_token(token_id)) for token_id in distinct_ids.tolist()
    ]
    token_offsets = np.searchsorted(
        sizes_to_offsets(token_lengths[token_ids]), word_offsets
    )

    token_counts = np.diff(token_offsets).astype(np.int32)[word_ids]
    token_chunks = (
        token_ids[ranges(token_offsets[word_ids[chunk]], token_counts[chunk])]
        for chunk in chunk_slices(token_counts, 1 << 16)
    )
    return (
        np.concatenate([token_ids[:0], *token_chunks]),
        sizes_to_offsets(token_counts)[first_word_indices],
    )


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from ``path`` with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def tokenize_texts(
    tokenizer: Tokenizer, texts: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and per-text offsets, without adding special tokens."""
    if _encodes_words_independently(tokenizer):
        return _encode_distinct_words(tokenizer, texts)
    return _encode(tokenizer, chunk_texts(texts))
