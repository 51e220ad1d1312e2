"""Test near-duplicate text detection against a brute-force all-pairs comparison."""

from __future__ import annotations

from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from reelmart.llm import text_links
from reelmart.llm.groups import label_components
from reelmart.llm.lookups import BROADCAST_ROWS_SETTING
from reelmart.llm.min_max_hash import MinMaxHash
from reelmart.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from reelmart.llm.shingles import min_max_signatures, shingle_sets
from reelmart.operators.frames import create_literal_df
from tests.llm.corpus import (
    make_documents,
    lower_ascii,
    random_words,
    reference_component_ids,
    split_words,
)
from tests.support import assert_rows


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_words(lower_ascii(text or ""))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + bool(words))
    }


def brute_force(rows, width: int) -> list[tuple]:
    ids = [row[0] for row in rows]
    sets = [shingles(row[1], width) for row in rows]

    def is_near_duplicate(left: set, right: set) -> bool:
        overlap = len(left & right)
        return bool(overlap) and 100 * overlap >= 80 * (
            len(left) + len(right) - overlap
        )

    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if is_near_duplicate(sets[a], sets[b])
    ]
    components = reference_component_ids(ids, edges)
    return [
        (doc_id, len(ngrams), root, doc_id == root)
        for doc_id, ngrams, root in zip(ids, sets, components)
    ]


def corpus() -> list[tuple]:
    """Build a near-threshold cluster, a chain, texts that share a passage, and edge cases."""
    rng = Random(8)

    def mutate(words: list[str], n_edits: int) -> list[str]:
        replacements = dict(
            zip(rng.sample(range(len(words)), n_edits), random_words(rng, n_edits))
        )
        return [replacements.get(i, word) for i, word in enumerate(words)]

    base, chain_words, passage, long_text = (
        random_words(rng, size) for size in (100, 300, 60, 150_000)
    )
    texts = [mutate(base, rng.randint(0, 7)) for _ in range(150)]
    texts += [chain_words[start : start + 100] for start in range(0, 200, 8)]
    texts += [passage + random_words(rng, rng.randint(1, 30)) for _ in range(60)]
    texts += [
        long_text,
        long_text[:-20_000],
        long_text[:100_000] + random_words(rng, 50_000),
    ]
    rng.shuffle(texts)
    return [
        *enumerate(map(" ".join, texts)),
        *[
            (-1, None),
            (-2, None),
            (-3, ""),
            (-4, " \n"),
            (-5, "One"),
            (-6, " oNE\t"),
            (-7, "É"),
        ],
        *[(-8, "é"), (-9, "a b c d e"), (-10, "a b c d e f")],
        *[(-11, "v w x y"), (-12, "v w x y z")],
        *[(None, "one"), (None, "no id"), (500, "twice"), (500, "twice"), (500, "ONE")],
    ]


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingle_hashing_preserves_set_sizes_and_overlaps(width):
    rng = Random(9)
    parts = ["a", "A", "b", "É", "é", "\x00", "abcdefgh", " ", " ", "\n", "\x0b", " "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(150)]
    hashes, offsets = shingle_sets(pa.array(["skipped", *texts])[1:], width)
    actual = [hashes[start:stop].tolist() for start, stop in pairwise(offsets)]
    expected = [shingles(text, width) for text in texts]
    assert list(map(len, actual)) == list(map(len, expected))
    overlaps = [len(set(left) & set(right)) for left, right in combinations(actual, 2)]
    assert overlaps == [len(left & right) for left, right in combinations(expected, 2)]
    assert shingle_sets(pa.array(["", " "]), width)[1].tolist() == [0, 0, 0]


def test_min_max_hash_is_unbiased_with_lower_variance_than_minhash():
    items = np.random.default_rng(0).integers(0, 2**63, (4_000, 4), np.uint64)
    pairs = items[:, [0, 1, 2, 1, 2, 3]]
    signatures = min_max_signatures(
        pairs.ravel(), np.arange(0, pairs.size + 1, 3), 8, seed=0
    )
    matches = signatures[::2] == signatures[1::2]
    assert [matches[:, ::2].mean(), matches[:, 1::2].mean()] == pytest.approx(
        [0.5, 0.5], abs=0.01
    )
    assert matches.mean(axis=1).var() < 0.8 * 0.5 * 0.5 / 16


@pytest.mark.parametrize(
    ("hashing", "broadcast_rows"),
    [(MinMaxHash(words=2, block_rows=8), -1), (MinMaxHash(), 1000)],
    ids=["word pairs in small tiles without broadcasts", "five words"],
)
def test_groups_match_brute_force(
    spark, settings, monkeypatch, hashing, broadcast_rows
):
    monkeypatch.setattr(text_links, "CROWDED_BLOCKS", 1_000)
    settings({BROADCAST_ROWS_SETTING: broadcast_rows})
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    expected = brute_force(corpus(), hashing.words)
    assert_rows(
        group_near_duplicates(make_documents(spark, corpus()), hashing), expected
    )
    assert 0.1 < np.mean([kept for *_, kept in expected]) < 0.9


def test_rare_shingle_blocking_preserves_groups(spark, monkeypatch):
    """Treat every unresolved bucket as oversized and make rare-shingle blocking look cheaper."""
    costs = iter([2, 1])
    monkeypatch.setattr(text_links, "CROWDED_BLOCKS", 0)
    monkeypatch.setattr(text_links, "_comparisons", lambda _: next(costs))
    actual = group_near_duplicates(
        make_documents(spark, corpus()), MinMaxHash(words=2, block_rows=20)
    )
    assert_rows(actual, brute_force(corpus(), width=2))


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    def record_cost(buckets, count_comparisons=text_links._comparisons):
        costs.append(count_comparisons(buckets))
        return costs[-1]

    rng, costs = Random(12), []
    passage = random_words(rng, 80)
    rows = [
        (doc_id, " ".join(passage + random_words(rng, 14))) for doc_id in range(3_000)
    ]
    rows += [(-1 - doc_id, f"{text} and more") for doc_id, text in rows[:50]]
    monkeypatch.setattr(text_links, "_comparisons", record_cost)
    actual = group_near_duplicates(
        make_documents(spark, rows), MinMaxHash(words=2, block_rows=100)
    )
    assert_rows(actual.filter("NOT kept"), [(i, 93, -1 - i, False) for i in range(50)])
    banding_cost, rare_shingle_cost = costs
    assert rare_shingle_cost < len(rows) and banding_cost > 1_000 * len(rows)


def test_keeps_one_full_row_per_group_including_large_groups(spark):
    base = " ".join(random_words(Random(10), 80))
    cluster = [(doc_id, f"{base} {doc_id % 4_000}") for doc_id in range(10, 6_000)]
    expected = [
        (1, None),
        (1, None),
        (2, ""),
        (3, "twice"),
        (None, "no id"),
        (3, "other"),
        cluster[0],
    ]
    duplicates = [(3, "twice"), (None, "no id"), (None, "Other"), *cluster[1:]]
    deduped_df = drop_near_duplicates(make_documents(spark, expected + duplicates))
    assert_rows(deduped_df, make_documents(spark, expected).collect())


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize("per_task", [40, 1000], ids=["many tasks", "one task"])
def test_labels_connected_components_of_shuffled_chains(spark, per_task):
    nodes = Random(11).sample(range(10**6), 120)
    edges = [*pairwise(nodes[:100]), *pairwise(nodes[100:]), (nodes[0], nodes[0])]
    edges_df = create_literal_df(spark, edges, "one long, other long")
    labels = dict(label_components(edges_df, per_task).collect())
    for chain in (nodes[:100], nodes[100:]):
        (label,) = {labels[node] for node in chain}
        assert label in chain
