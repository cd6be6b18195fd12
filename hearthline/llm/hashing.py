"""Vectorized 64-bit hashing of byte spans, words and word n-grams."""

import numpy as np
import pyarrow as pa

from hearthline.llm.batches import sizes_to_offsets, flatten_binary, iter_slices

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Words consist of digits, letters and non-ASCII bytes. This table lowercases A-Z and maps separators to zero.
WORD_BYTE_TABLE = bytes(
    code if code >= 0x80 or chr(code).isalnum() else 0 for code in range(256)
).lower()

_SPAN_BATCH_SIZE = 65_536


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a little-endian uint64, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span ``data[start:end]`` in eight-byte blocks. Spans must be non-empty."""
    windows = sliding_uint64(data)
    hashes = np.empty(len(starts), np.uint64)
    for batch_slice in iter_slices(len(starts), _SPAN_BATCH_SIZE):
        block_counts = (ends[batch_slice] - starts[batch_slice] + 7) >> 3
        block_offsets = sizes_to_offsets(block_counts)
        positions = np.repeat(
            starts[batch_slice] - 8 * block_offsets[:-1], block_counts
        ) + 8 * np.arange(block_offsets[-1])
        remaining_bytes = np.repeat(ends[batch_slice], block_counts) - positions
        blocks = windows[positions] << (8 * np.maximum(8 - remaining_bytes, 0)).view(
            np.uint64
        )
        hashes[batch_slice] = np.add.reduceat(
            mix64(blocks + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA),
            block_offsets[:-1],
        )
    return hashes


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the lowercased words of all texts, returning a flat array of hashes and each text's offsets into it."""
    data, offsets = flatten_binary(texts)
    normalized = np.insert(
        np.frombuffer(data.tobytes().translate(WORD_BYTE_TABLE), np.uint8), offsets, 0
    )
    in_word = normalized != 0
    word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    return hash_spans(normalized, starts, ends), np.searchsorted(
        starts, offsets + np.arange(len(offsets))
    )


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` words, indexed by the position of its first word."""
    ngram_count = max(len(word_hashes) - ngram_size + 1, 0)
    ngram_hashes = word_hashes[:ngram_count].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += word_hashes[offset : offset + ngram_count]
    return mix64(ngram_hashes)


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values, in O(log window_size) passes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
