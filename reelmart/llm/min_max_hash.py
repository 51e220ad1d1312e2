"""Executor-side near-duplicate detection: sketch texts, filter candidate pairs and verify them."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from reelmart.llm.batches import (
    ColumnArrays,
    as_rows,
    matrix_to_binary_array,
    iter_slices,
)
from reelmart.llm.shingles import min_max_signatures, mix64, shingle_sets
from reelmart.llm.tiles import (
    BLOCK_ROWS,
    TILE_KEY,
    select_paired_rows,
    get_pair_indices,
)

# Prune a pair only if its estimated similarity is this many standard deviations below the threshold.
_SCREEN_DEVIATIONS = 5


@dataclass(frozen=True)
class MinMaxHash:
    """Parameters and operations for near-duplicate detection with min-max hash LSH.

    Texts are linked if their sets of ``words``-word shingles have a Jaccard similarity of at least
    ``threshold``. With the default bands, the false negative rate is about 1 in 50,000 at a
    similarity of exactly 0.8, and negligible above it. Lower thresholds need more or narrower bands.
    """

    words: int = 5
    threshold: float = 0.8
    bands: int = 40
    permutations_per_band: int = 3
    seed: int = 0
    block_rows: int = BLOCK_ROWS

    @property
    def signature_length(self) -> int:
        """The number of values in a signature: two for each permutation."""
        return 2 * self.bands * self.permutations_per_band

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, for exact comparisons at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def shingles(self, texts: pa.Array) -> list[pa.Array]:
        """Return the shingle set of each text."""
        shingles, offsets = shingle_sets(texts, self.words)
        return [pa.ListArray.from_arrays(offsets, shingles.view(np.int64))]

    def sketch(self, texts: pa.Array) -> list[pa.Array]:
        """Return each shingle set's size, fingerprint, and signature at 8 and 2 bits per value."""
        shingles, offsets = shingle_sets(texts, self.words)
        prefix_sums = (
            np.append(np.uint64(0), np.cumsum(x)) for x in (shingles, mix64(shingles))
        )
        fingerprint_parts = [
            np.diff(sums[offsets]).view(np.int64) for sums in prefix_sums
        ]
        min_max_hashes = min_max_signatures(
            shingles, offsets, self.signature_length // 2, self.seed
        )
        signature = mix64(min_max_hashes.astype(np.uint64)).astype(np.uint8)
        padded = np.pad(signature, ((0, 0), (0, -self.signature_length % 64)))
        summary = np.packbits(np.hstack([padded & 1, padded & 2]), axis=1)
        return [
            np.diff(offsets),
            *fingerprint_parts,
            matrix_to_binary_array(signature),
            matrix_to_binary_array(summary),
        ]

    def screen(self, left: ColumnArrays, right: ColumnArrays) -> list[np.ndarray]:
        """Return bucket members that may link to another component, based on size and summary."""
        # Unequal values still differ with probability 3/4 when truncated to two bits.
        mismatch_prob = (1 - self.threshold) * 3 / 4
        mean_mismatches = self.signature_length * mismatch_prob
        left_bits, right_bits = (
            side["summary"].view(np.uint64).T for side in (left, right)
        )
        mismatches = np.zeros((left_bits.shape[1], right_bits.shape[1]), np.uint16)
        half = len(left_bits) // 2
        for low, high in zip(range(half), range(half, len(left_bits))):
            mismatch_bits = (left_bits[low, :, None] ^ right_bits[low]) | (
                left_bits[high, :, None] ^ right_bits[high]
            )
            mismatches += np.bitwise_count(mismatch_bits)
        is_close = mismatches <= mean_mismatches + _SCREEN_DEVIATIONS * math.sqrt(
            mean_mismatches * (1 - mismatch_prob)
        )
        is_cross_component = left["component"][:, None] != right["component"]
        left_idx, right_idx = get_pair_indices(
            is_close & is_cross_component, left, right
        )
        sizes = left["n_shingles"][left_idx], right["n_shingles"][right_idx]
        size_mask = np.minimum(*sizes) >= np.floor(self.threshold * np.maximum(*sizes))
        member_columns = ["anchor", *TILE_KEY[1:], "block", "node"]
        return select_paired_rows(
            left, right, left_idx[size_mask], right_idx[size_mask], member_columns
        )

    def read_sets(self, batch: pa.RecordBatch) -> ColumnArrays:
        """Return the batch's bucket members with ``text`` replaced by its shingle ``set``."""
        texts, sets = batch["text"], []
        for chunk in iter_slices(texts):
            shingles, offsets = shingle_sets(texts[chunk], self.words)
            sets += [shingles[start:stop] for start, stop in pairwise(offsets.tolist())]
        return as_rows(batch.drop_columns("text")) | {"set": np.fromiter(sets, object)}

    def confirm(self, left: ColumnArrays, right: ColumnArrays) -> list[np.ndarray]:
        """Verify pairs by exact Jaccard similarity and return edges that span their components.

        The edges give the same connected components as linking every pair that meets the threshold.
        """
        sets, nodes = left["set"], left["node"]
        if left is not right:
            sets, nodes = np.append(sets, right["set"]), np.append(nodes, right["node"])
        sizes = np.array([len(shingles) for shingles in sets])
        offsets = np.append(0, np.cumsum(sizes))
        vocabulary, codes = np.unique(np.concatenate(sets), return_inverse=True)
        in_left_set = np.zeros(len(vocabulary), bool)
        (numerator, denominator), labels = self.ratio, nodes.copy()
        for i in range(min(len(left["node"]), len(nodes) - 1)):
            start = i + 1 if left is right else len(left["node"])
            left_codes = codes[offsets[i] : offsets[i + 1]]
            right_codes = codes[offsets[start] :]
            in_left_set[left_codes] = True
            overlaps = np.add.reduceat(
                in_left_set[right_codes], offsets[start:-1] - offsets[start], dtype=int
            )
            in_left_set[left_codes] = False
            union_sizes = sizes[i] + sizes[start:] - overlaps
            matches = start + np.flatnonzero(
                denominator * overlaps >= numerator * union_sizes
            )
            if len(matches):
                labels[np.isin(labels, labels[matches])] = labels[i]
        return [nodes[labels != nodes], labels[labels != nodes]]
