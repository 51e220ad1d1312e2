"""Test pair statistics against brute-force results, with and without groups over the block size."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest

from reelmart.operators.frames import create_literal_df
from reelmart.operators.pairs import CooccurrenceCounts, generate_incremental_pairs
from tests.support import assert_rows, max_partition_share

SCHEMA = "genre string, title string, person string"


def make_memberships() -> list[tuple[str, str, str]]:
    """Build overlapping casts of varied sizes, some identical, and a genre with one large cast."""
    rng = Random(6)
    people = [f"p{number}" for number in range(60)]
    cast_sizes = {
        "mixed": [1, 2, 2, 3, 4, 4, 5, 9, 9, 17, 30, 30],
        "": [3, 12],
        "single": [25],
    }
    casts = {
        genre: [rng.sample(people, n) for n in sizes]
        for genre, sizes in cast_sizes.items()
    }
    casts["spin-offs"] = [
        people[:20],
        people[:20],
        people[10:30],
        people[15:40],
        people[18:22],
    ]
    return [
        (genre, f"t{number}", person)
        for genre, genre_casts in casts.items()
        for number, cast in enumerate(genre_casts)
        for person in cast
    ]


def count_pairs(rows) -> Counter:
    casts = defaultdict(list)
    for genre, title, person in sorted(rows):
        casts[genre, title].append(person)
    return Counter(
        (genre, *pair)
        for (genre, _), cast in casts.items()
        for pair in combinations(cast, 2)
    )


EXPECTED = count_pairs(make_memberships())


@pytest.fixture(scope="module", params=[4, 100], ids=["tiled", "in one task"])
def shared(request, spark):
    members_df = create_literal_df(spark, make_memberships(), SCHEMA)
    return CooccurrenceCounts(
        members_df, "title", "person", ["genre"], block_size=request.param
    )


def test_all_pairs(shared):
    assert_rows(shared.pairs, [(*pair, count) for pair, count in EXPECTED.items()])


@pytest.mark.parametrize("at_least", [1, 2, 3])
def test_repeated_pairs(shared, at_least):
    expected = [(*pair, count) for pair, count in EXPECTED.items() if count >= at_least]
    assert_rows(shared.repeated(at_least), expected)


@pytest.mark.parametrize("at_least", [2, 3])
def test_network_components_and_degrees_match_repeated_pairs(shared, at_least):
    def find_connected_components(edges):
        components = defaultdict(set)
        for genre, *people in edges:
            merged = {(genre, x) for x in people}.union(
                *(components[genre, x] for x in people)
            )
            components.update(dict.fromkeys(merged, merged))
        return set(map(frozenset, components.values()))

    repeated = [pair for pair, count in EXPECTED.items() if count >= at_least]
    edges_df, degrees_df = shared.network(at_least)
    assert find_connected_components(edges_df.collect()) == find_connected_components(
        repeated
    )
    assert_rows(
        degrees_df, Counter(person for _, *pair in repeated for person in pair).items()
    )


@pytest.mark.parametrize("limit", [1, 7, 400])
def test_top_pairs_by_count(shared, limit):
    ranked = defaultdict(list)
    for (genre, *pair), count in sorted(
        EXPECTED.items(), key=lambda item: (-item[1], item[0])
    ):
        ranked[genre].append((len(ranked[genre]) + 1, genre, *pair, count))
    assert_rows(
        shared.strongest(limit),
        [row for rows in ranked.values() for row in rows[:limit]],
    )


def test_prunes_only_pairs_unique_to_one_minor_group(shared):
    all_rows = {tuple(row) for row in shared.meetings.collect()}
    retained_rows = shared.meetings_that_matter(minor="group_id != 't11'").collect()
    assert len(set(retained_rows)) == len(retained_rows) and all_rows.issuperset(
        retained_rows
    )
    for genre, title, *pair in all_rows.difference(retained_rows):
        assert title != "t11" and EXPECTED[genre, *pair] == 1


def test_frequencies(shared):
    expected = Counter((genre, count) for (genre, _, _), count in EXPECTED.items())
    assert_rows(
        shared.frequencies(),
        [(*key, pair_count) for key, pair_count in expected.items()],
    )


def test_member_totals(shared):
    counts_by_person = defaultdict(list)
    for (_, *pair), count in EXPECTED.items():
        for person in pair:
            counts_by_person[person].append(count)
    expected = [
        (person, len(counts), sum(counts))
        for person, counts in counts_by_person.items()
    ]
    assert_rows(shared.member_totals(), expected)


@pytest.mark.parametrize("block_size", [4, 100])
def test_incremental_pairs_are_exactly_the_new_pairs(spark, block_size):
    rows = make_memberships()
    new_rows = {
        *Random(7).sample(rows, 30),
        *(row for row in rows if row[0] == "single"),
    }
    existing_rows = set(rows) - new_rows
    dfs = [
        create_literal_df(spark, subset, SCHEMA) for subset in (new_rows, existing_rows)
    ]
    new_pairs_df = generate_incremental_pairs(
        *dfs, ["genre", "title"], "person", block_size
    )
    assert_rows(
        new_pairs_df.drop("title"), (EXPECTED - count_pairs(existing_rows)).elements()
    )


def test_large_cast_is_summarised_without_enumerating_pairs(spark):
    size = 200_000
    large_cast_df = spark.range(size).selectExpr("'giant' AS title", "id AS person")
    small_cast_df = create_literal_df(
        spark, [("duo", 5), ("duo", 9)], "title string, person bigint"
    )
    cooccurrences = CooccurrenceCounts(
        large_cast_df.union(small_cast_df), "title", "person"
    )
    assert_rows(cooccurrences.frequencies(), [(1, size * (size - 1) // 2 - 1), (2, 1)])
    assert_rows(cooccurrences.strongest(3), [(1, 5, 9, 2), (2, 0, 1, 1), (3, 0, 2, 1)])
    totals_df = cooccurrences.member_totals().groupBy("pairs", "strength").count()
    assert_rows(totals_df, [(size - 1, size - 1, size - 2), (size - 1, size, 2)])


def test_identical_large_casts_are_summarised_without_enumerating_pairs(spark):
    size = 50_000
    title_expr = "explode(array('giant', 'spin-off', concat('duo', id div 2))) AS title"
    cooccurrences = CooccurrenceCounts(
        spark.range(size).selectExpr(title_expr, "id AS person"), "title", "person"
    )
    assert_rows(
        cooccurrences.frequencies(), [(2, size * (size - 2) // 2), (3, size // 2)]
    )
    assert_rows(cooccurrences.strongest(2), [(1, 0, 1, 3), (2, 2, 3, 3)])
    totals_df = cooccurrences.member_totals().groupBy("pairs", "strength").count()
    assert_rows(totals_df, [(size - 1, 2 * size - 1, size)])
    edges_df, degrees_df = cooccurrences.network(2)
    assert edges_df.count() < 2 * size
    assert_rows(degrees_df.groupBy("partners").count(), [(size - 1, size)])


def test_pair_expansion_of_block_sized_casts_is_distributed_across_partitions(spark):
    casts_df = spark.range(200 * 512).selectExpr("id div 512 AS title", "id AS person")
    assert (
        max_partition_share(CooccurrenceCounts(casts_df, "title", "person").meetings)
        < 0.25
    )
