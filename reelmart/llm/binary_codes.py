"""Binary codes and Hamming hash tables for approximate nearest neighbour search.

Iterative quantisation (ITQ, Gong and Lazebnik 2011) rotates centred vectors to minimise their
distance to the vertices of a hypercube, then uses the signs as the code. Each code is split into
substrings, each the key of one hash table (multi-index hashing, Norouzi et al. 2012). The table
count and Hamming radius needed for the target recall are calibrated on held-out vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from reelmart.llm.vectors import random_rotation, unit

# Length of the code prefix used for Hamming distances. Later bits only provide more table keys.
HEAD_BITS = 256
MAX_COMPONENTS = 128
BUCKET_ROWS = 256
MIN_KEY_BITS, MAX_KEY_BITS = 4, 24

_ITERATIONS = 30
_TRIAL_PAIRS = 4_000
# Fully centring a tight cluster would leave only noise and give similar vectors unrelated codes.
_MAX_CENTRE_NORM = 0.5


@dataclass(frozen=True)
class HammingIndex:
    """Encodes vectors as binary codes and uses them to identify candidate neighbours."""

    centre: np.ndarray
    projection: np.ndarray
    key_bits: int
    tables: int
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Return the binary code of each vector as packed bytes."""
        return np.packbits((unit(vectors) - self.centre) @ self.projection > 0, axis=1)

    def buckets(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's bucket id (table index and key) for every table its bits cover."""
        tables = min(self.tables, 8 * codes.shape[1] // max(self.key_bits, 1))
        bits = np.unpackbits(codes, axis=1)[:, : tables * self.key_bits]
        keys = bits.reshape(len(codes), tables, self.key_bits) @ 2 ** np.arange(
            self.key_bits
        )
        return (np.arange(tables) << self.key_bits) + keys

    def within_radius(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean matrix marking the code pairs within the Hamming radius."""
        distances = np.zeros((len(left), len(right)), np.uint16)
        for x, y in zip(
            left.view(np.uint64).T[: HEAD_BITS // 64], right.view(np.uint64).T
        ):
            distances += np.bitwise_count(x[:, None] ^ y)
        return distances <= self.radius


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn an ITQ rotation from a random start by alternating sign and Procrustes updates."""
    rotation = random_rotation(points.shape[1], rng)
    for _ in range(_ITERATIONS):
        u, _, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vt
    return rotation


def _fit_projection(
    centred: np.ndarray, bits: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit a projection to ``bits`` dimensions by stacking ITQ rotations of the principal axes."""
    axes = np.linalg.eigh(centred.T @ centred)[1][:, -MAX_COMPONENTS:]
    num_rotations = math.ceil(bits / axes.shape[1])
    rotations = [learn_rotation(centred @ axes, rng) for _ in range(num_rotations)]
    return axes @ np.hstack(rotations)[:, :bits]


def _generate_pairs_at_cosine(
    cosine: float, points: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs of unit vectors with exactly the given cosine similarity.

    Each sampled point is paired with a copy rotated roughly towards another sampled point.
    """
    base, targets = points[rng.integers(len(points), size=(2, _TRIAL_PAIRS))]
    targets = targets + 0.1 * unit(rng.standard_normal(base.shape))
    orthogonal = unit(targets - base * (targets * base).sum(axis=1, keepdims=True))
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal


def fit_index(
    sample: np.ndarray, rows: int, cosine: float, recall: float, seed: int
) -> HammingIndex:
    """Fit an index for ``rows`` vectors that achieves ``recall`` on pairs at similarity ``cosine``.

    Half of the sample is used to fit the rotations and half to validate them. The key length keeps
    bucket sizes near ``BUCKET_ROWS``, but is reduced if needed to reach the target recall.
    """
    rng = np.random.default_rng(seed)
    points = unit(sample)
    train = points[: math.ceil(len(points) / 2)]
    held_out = points[len(points) // 2 :]
    centre = train.mean(axis=0)
    centre /= max(np.linalg.norm(centre) / _MAX_CENTRE_NORM, 1)
    max_key_bits = min(
        max(round(math.log2(rows / BUCKET_ROWS)), MIN_KEY_BITS), MAX_KEY_BITS
    )
    collision_prob = (1 - math.acos(cosine) / math.pi) ** max_key_bits
    table_budget = 2 * -math.log(1 - recall) / collision_prob
    bits = min(max(64 * math.ceil(table_budget * max_key_bits / 64), HEAD_BITS), 2**15)
    index = HammingIndex(centre, _fit_projection(train - centre, bits, rng), 0, 1, bits)
    left, right = map(index.encode, _generate_pairs_at_cosine(cosine, held_out, rng))
    for key_bits in range(max_key_bits, 0, -1):
        trial = replace(index, key_bits=key_bits, tables=bits // key_bits)
        is_found = np.logical_or.accumulate(
            trial.buckets(left) == trial.buckets(right), axis=1
        )
        if (meets_recall := is_found.mean(axis=0) >= recall).any():
            index = replace(trial, tables=int(meets_recall.argmax()) + 1)
            break
    used_bits = max(64 * math.ceil(index.tables * index.key_bits / 64), HEAD_BITS)
    distances = np.bitwise_count(left ^ right)[:, : HEAD_BITS // 8].sum(axis=1)
    radius = math.ceil(distances.max() + math.sqrt(HEAD_BITS) / 2)
    return replace(index, projection=index.projection[:, :used_bits], radius=radius)
