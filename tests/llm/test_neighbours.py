"""Test nearest neighbour search against exact brute-force distances."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from reelmart.llm.neighbours import Quantiser, Shard, build_index, nearest_neighbours
from tests.llm.corpus import make_embeddings
from tests.support import assert_rows


def make_clustered_vectors(n_rows: int, dim: int) -> np.ndarray:
    """Generate vectors with a non-zero mean and varied norms, about half of them in clusters."""
    rng = np.random.default_rng(3)
    centres = 4 * rng.standard_normal((20, dim)) * (np.arange(20) % 2)[:, None]
    noise = rng.standard_normal((n_rows, dim)) * rng.uniform(0.5, 2, (n_rows, 1))
    return 5 + centres[rng.integers(20, size=n_rows)] + noise


def test_distance_estimates_are_unbiased_calibrated_and_prune_most_rows():
    points = make_clustered_vectors(3_000, 48)
    quantiser = Quantiser.fit(points, seed=0)
    column = pa.array(points.tolist())
    names = ["vec_id", "embedding", "code", "norm", "alignment"]
    shard = Shard(
        quantiser,
        pa.table([np.arange(3_000), column, *quantiser.encode(column)], names),
    )
    z_scores, candidate_counts = [], []
    for query_id, query in enumerate(points[:50]):
        estimates, errors = shard.estimate(query)
        z_scores.append((estimates - np.square(points - query).sum(axis=1)) / errors)
        candidate_counts.append(
            len(shard.contenders(query_id, query, k=10, margin=3.5))
        )
    assert np.mean(z_scores) == pytest.approx(0, abs=0.1)
    assert 0.7 < np.std(z_scores) < 1.05
    assert np.mean(candidate_counts) < 0.1 * len(points)


@pytest.mark.parametrize(
    "block_values", [24 * 15, 2**22], ids=["many blocks", "one block"]
)
def test_recall_and_exact_scores(spark, block_values):
    points = make_clustered_vectors(2_500, 24)
    embeddings = make_embeddings(spark, enumerate(points.tolist()))
    queries = embeddings.filter("vec_id % 100 = 0")
    actual = nearest_neighbours(
        build_index(embeddings, 500), queries, block_values=block_values
    ).collect()
    hits = 0
    for query_id in range(0, len(points), 100):
        distances = np.linalg.norm(points - points[query_id], axis=1)
        _, ranks, ids, scores = zip(
            *sorted(row for row in actual if row.query_id == query_id)
        )
        assert ranks == tuple(range(1, 11)) and scores == tuple(sorted(scores))
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(distances)[1:11]))
    assert hits / 250 >= 0.99


def test_handles_ties_invalid_rows_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    duplicates = [(vec_id, [1.0, 1.0]) for vec_id in range(40)]
    id_edge_cases = [
        (None, [1.0, 1.0]),
        (50, [4.0, 5.0]),
        (50, [4.0, 5.0]),
        (50, [1.0, 1.0]),
    ]
    embeddings = make_embeddings(
        spark, [*duplicates, *id_edge_cases, *enumerate(invalid_vectors, 100)]
    )
    index = build_index(embeddings)
    queries = embeddings.filter("vec_id IS NULL OR vec_id = 1 OR vec_id >= 50")
    assert_rows(
        nearest_neighbours(index, queries, k=2),
        [(1, 1, 0, 0.0), (1, 2, 2, 0.0), (50, 1, 0, 5.0), (50, 2, 1, 5.0)],
    )
    all_neighbours = nearest_neighbours(index, embeddings.filter("vec_id = 50"), k=99)
    assert_rows(all_neighbours, [(50, vec_id + 1, vec_id, 5.0) for vec_id in range(40)])
    assert nearest_neighbours(index, make_embeddings(spark, [])).collect() == []
    assert (
        nearest_neighbours(build_index(make_embeddings(spark, [])), queries).collect()
        == []
    )
