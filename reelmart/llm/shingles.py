"""Vectorized word shingling and min-max hash signatures for batches of texts.

Texts are split into words on ASCII whitespace, and only A to Z are lowercased. Each shingle is
represented by a 64-bit hash of its words.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmart.llm.batches import get_bytes_and_offsets

# The multipliers of the SplitMix64 finaliser, and 2**64 divided by the golden ratio.
_MIX_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    mixed = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    return mixed ^ (mixed >> 31)


def _run_positions_and_offsets(
    run_lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's position within its run, and the run offsets."""
    offsets = np.append(0, np.cumsum(run_lengths))
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], run_lengths), offsets


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word in 8-byte chunks, returning the hashes and each text's offset into them."""
    data, offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    word_starts = np.flatnonzero(in_word & ~continues_word[:-1])
    word_lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - word_starts
    chunk_counts = (word_lengths + 7) // 8
    chunk_positions, chunk_offsets = _run_positions_and_offsets(chunk_counts)
    bytes_left = np.repeat(word_lengths, chunk_counts) - 8 * chunk_positions
    padded = np.append(data, np.zeros(8, np.uint8))
    sliding_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    chunks = sliding_view[np.repeat(word_starts, chunk_counts) + 8 * chunk_positions]
    chunks &= _BYTE_MASKS[np.minimum(bytes_left, 8)]
    chunk_hashes = mix64(mix64(chunks) + bytes_left.view(np.uint64) * _GOLDEN_GAMMA)
    return np.add.reduceat(chunk_hashes, chunk_offsets[:-1]), np.searchsorted(
        word_starts, offsets
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingles in one flat array, and the per-text offsets.

    A text with fewer than ``width`` words yields one shingle of all its words. A text with no words
    yields none.
    """
    word_hashes, word_offsets = _word_hashes(texts)
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    positions, offsets = _run_positions_and_offsets(shingle_counts)
    # Zero-pad every text so that short texts need no special handling.
    padded = np.insert(word_hashes, np.repeat(word_offsets[1:], width), 0)
    hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        hashes = mix64(hashes * _GOLDEN_GAMMA + padded[shift : shift + len(hashes)])
    text_starts = word_offsets[:-1] + width * np.arange(len(texts))
    shingles = hashes[np.repeat(text_starts, shingle_counts) + positions]
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = positions == 0
    is_first_occurrence[1:] |= shingles[1:] != shingles[:-1]
    distinct_indices = np.flatnonzero(is_first_occurrence)
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def min_max_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_permutations: int, seed: int
) -> np.ndarray:
    """Return each set's minimum and maximum shingle hash under each permutation, interleaved.

    Each value matches between two sets with probability equal to their Jaccard similarity. One pass
    over the shingles gives two values, and because they are sampled without replacement, their mean
    has lower variance than that of two minima (Ji et al. 2013). An empty set's signature is all 0.
    """
    multipliers, increments = np.random.default_rng(seed).integers(
        0, 2**32, (2, n_permutations), np.uint32
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    keys = shingles.astype(np.uint32)
    permuted = np.empty_like(keys)
    extrema = np.empty((n_permutations, 2, len(non_empty)), np.uint32)
    for multiplier, increment, (minima, maxima) in zip(
        multipliers | 1, increments, extrema
    ):
        np.multiply(keys, multiplier, out=permuted)
        permuted += increment
        np.minimum.reduceat(permuted, starts, out=minima)
        np.maximum.reduceat(permuted, starts, out=maxima)
    signatures = np.zeros((len(offsets) - 1, 2 * n_permutations), np.uint32)
    signatures[non_empty] = extrema.reshape(2 * n_permutations, len(non_empty)).T
    return signatures
