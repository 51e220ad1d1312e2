"""Test near-duplicate embedding detection against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest

from reelmart.llm import binary_codes
from reelmart.llm.binary_codes import fit_index, learn_rotation
from reelmart.llm.embedding_duplicates import group_embeddings
from reelmart.llm.lookups import BROADCAST_ROWS_SETTING
from reelmart.llm.vectors import random_rotation, unit
from tests.llm.corpus import make_embeddings, reference_component_ids
from tests.support import assert_rows


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = unit(noise - vectors * (noise * vectors).sum(axis=1, keepdims=True))
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force(ids: list, vectors: np.ndarray) -> list[tuple]:
    adjacency = unit(vectors) @ unit(vectors).T >= 0.9
    component_ids = reference_component_ids(ids, np.argwhere(adjacency).tolist())
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    return [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, degree, min_id in zip(ids, degrees, component_ids)
    ]


def test_learned_rotation_has_lower_quantization_loss_than_random():
    rng = np.random.default_rng(0)
    noisy_vertices = rng.choice([-1.0, 1.0], (2_000, 8)) + 0.2 * rng.standard_normal(
        (2_000, 8)
    )
    vectors = noisy_vertices @ random_rotation(8, rng)

    def quantization_loss(rotation):
        return np.square(np.sign(vectors @ rotation) - vectors @ rotation).mean()

    learned_rotation = learn_rotation(vectors, rng)
    assert learned_rotation @ learned_rotation.T == pytest.approx(np.eye(8))
    assert quantization_loss(learned_rotation) < min(
        quantization_loss(random_rotation(8, rng)) for _ in range(20)
    )


@pytest.mark.parametrize(
    ("length", "offset", "rows"), [(64, 0, 10**6), (200, 0.3, 10**4), (3, 0, 99)]
)
def test_codes_are_balanced_and_recall_held_out_pairs_at_threshold(
    length, offset, rows
):
    rng = np.random.default_rng(1)
    train, held_out = (
        unit(rng.standard_normal((2_000, length)) + offset) for _ in range(2)
    )
    index = fit_index(train, rows, cosine=0.9, recall=0.99, seed=0)
    query_codes = index.encode(held_out)
    neighbor_codes = index.encode(rotate_vectors(held_out, 0.9, rng))
    shares_bucket = (index.buckets(query_codes) == index.buckets(neighbor_codes)).any(
        axis=1
    )
    assert (
        np.mean(
            shares_bucket & index.within_radius(query_codes, neighbor_codes).diagonal()
        )
        >= 0.97
    )
    assert np.unpackbits(query_codes, axis=1).mean(axis=0) == pytest.approx(
        0.5, abs=0.1
    )


@pytest.mark.parametrize("as_if_large", [True, False])
def test_link_counts_and_components_match_brute_force(
    spark, settings, monkeypatch, as_if_large
):
    if as_if_large:
        settings({BROADCAST_ROWS_SETTING: -1})
        monkeypatch.setattr(binary_codes, "BUCKET_ROWS", 1)
    rng = np.random.default_rng(2)
    base_vectors = unit(rng.standard_normal((300, 32)))
    chain = [base_vectors[1:2]]
    for _ in range(12):
        chain.append(rotate_vectors(chain[-1], 0.93, rng))
    cluster = np.vstack(
        [
            rotate_vectors(base_vectors[[0] * 70], cosine, rng)
            for cosine in (0.995, 0.98, 0.95)
        ]
    )
    near_threshold = [
        rotate_vectors(base_vectors[2:22], 0.9001, rng),
        rotate_vectors(base_vectors[22:42], 0.8999, rng),
    ]
    duplicates = [
        base_vectors[[50] * 30],
        1e200 * base_vectors[51:53],
        1e-200 * base_vectors[51:52],
        cluster[:5],
    ]
    vectors = np.vstack(
        [base_vectors, *chain[1:], cluster, *near_threshold, *duplicates]
    )
    ids = [*rng.permutation(len(vectors) - 3).tolist(), None, 7, 7]
    invalid_vectors = [None, [], [0.0] * 32, [1.0] * 31]
    invalid_vectors += [[value] + [1.0] * 31 for value in (None, math.nan, math.inf)]
    invalid_rows = list(enumerate(invalid_vectors * 2, 1_000))
    embeddings_df = make_embeddings(spark, [*zip(ids, vectors.tolist()), *invalid_rows])
    assert_rows(
        group_embeddings(
            embeddings_df, recall=0.9999, block_rows=40 if as_if_large else 1_000
        ),
        [
            *brute_force(ids, vectors),
            *((vec_id, 0, vec_id, True) for vec_id, _ in invalid_rows),
        ],
    )


def test_counts_large_near_duplicate_cluster_without_pairwise_comparison(spark):
    num_rows = 100_000
    embedding_expr = "transform(sequence(1, 16), place -> 1 + pmod(xxhash64(id, place), 1000) / 10000)"
    embeddings_df = spark.range(num_rows).selectExpr(
        "id AS vec_id", f"{embedding_expr} AS embedding"
    )
    result_df = (
        group_embeddings(embeddings_df).groupBy("n_links", "component_id").count()
    )
    assert_rows(result_df, [(num_rows - 1, 0, num_rows)])


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(1, None), (None, [0.0])], [(1, 0, 1, True), (None, 0, None, True)]),
        (
            [(2, [1]), (1, [3]), (3, [-1])],
            [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)],
        ),
    ],
    ids=["empty", "unusable", "one dimension"],
)
def test_handles_empty_and_small_inputs(spark, rows, expected):
    assert_rows(group_embeddings(make_embeddings(spark, rows)), expected)
