"""Test graph algorithms on graphs with known results."""

from __future__ import annotations

from collections import defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from reelmart.operators import joins
from reelmart.operators.frames import create_literal_df
from reelmart.operators.graph import (
    detect_communities,
    connected_components,
    weighted_page_rank,
)
from tests.support import assert_rows


def partition(node_labels) -> set[frozenset]:
    nodes_by_label = defaultdict(set)
    for node, label in node_labels:
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


def make_members_df(spark, casts):
    rows = [(f"t{i}", person) for i, cast in enumerate(casts) for person in cast]
    return create_literal_df(spark, rows, "group_id string, member string")


def test_connected_components_of_chain_star_and_pair(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_TABLE_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    chain = [f"c{i:04d}" for i in range(400)]
    star = ["hub", *(f"s{i}" for i in range(150))]
    edges = [*pairwise(chain), *((leaf, "hub") for leaf in star[1:]), ("x", "y")]
    df = connected_components(
        create_literal_df(spark, edges, "a string, b string"), "a", "b"
    )
    rows = df.collect()
    assert len(rows) == len(chain) + len(star) + 2
    assert partition(rows) == {frozenset(chain), frozenset(star), frozenset("xy")}


@pytest.mark.parametrize("per_task", [3, 1000], ids=["salted", "plain"])
def test_page_rank_matches_power_iteration_on_adjacency_matrix(spark, per_task):
    rng = Random(8)
    people = [f"p{i}" for i in range(20)]
    casts = [people, *({"p0", *rng.sample(people[1:], 3)} for _ in range(12))]
    incidence_matrix = np.array(
        [[int(person in cast) for cast in casts] for person in people]
    )
    weights = incidence_matrix @ incidence_matrix.T
    np.fill_diagonal(weights, 0)
    scores = np.full(len(people), 1 / len(people))
    for _ in range(5):
        scores = 0.15 / len(people) + 0.85 * weights @ (scores / weights.sum(axis=0))
    members_df = make_members_df(spark, [*casts, ["p1"], ["loner"]])
    assert_rows(
        weighted_page_rank(members_df, 5, 0.85, per_task), zip(people, scores.tolist())
    )


def test_detects_planted_communities_connected_by_hubs(spark):
    rng = Random(9)
    teams = [[f"team{team}-{member}" for member in range(8)] for team in range(25)]
    hubs = ["star1", "star2", "star3"]
    casts = [
        rng.sample(team, 6) + rng.sample(hubs, 2) for team in teams for _ in range(6)
    ]
    for guest_team, cast in zip(teams[1:], casts[::6]):
        cast.append(guest_team[0])
    rng.shuffle(casts)
    rows = detect_communities(make_members_df(spark, casts)).collect()
    non_hub_labels = [(row.member, row.label) for row in rows if row.member not in hubs]
    assert partition(non_hub_labels) == set(map(frozenset, teams))
    assert all(row.votes / row.groups < 0.1 for row in rows if row.member in hubs)


def test_single_shared_member_does_not_merge_communities(spark):
    casts = [["a", "b", "c", "both"], ["x", "y", "z", "both"], ["loner"]]
    rows = (
        detect_communities(make_members_df(spark, casts))
        .select("member", "label")
        .collect()
    )
    assert partition(rows) == {frozenset(casts[0]), frozenset("xyz")}


def test_small_genre_communities_are_unaffected_by_large_genre_converging_early(spark):
    rng = Random(10)
    teams = [[f"team{team}-{member}" for member in range(12)] for team in range(10)]
    small_df = make_members_df(
        spark, [rng.sample(team, 5) for team in teams for _ in range(14)]
    )
    large_df = spark.range(60_000).selectExpr(
        "string(id div 2)", "string((id + 1) div 2)", "'large'"
    )
    df = detect_communities(
        small_df.selectExpr("*", "'small' AS genre").union(large_df), ["genre"]
    )
    small_genre_labels = (
        df.filter("genre = 'small'").select("member", "label").collect()
    )
    assert_rows(
        detect_communities(small_df).select("member", "label"), small_genre_labels
    )
    assert partition(small_genre_labels) == set(map(frozenset, teams))


def test_community_detection_terminates_on_graph_prone_to_label_oscillation(spark):
    rng = Random(11)
    people = [f"p{i}" for i in range(40)]
    casts = [rng.sample(people, rng.randint(2, 6)) for _ in range(60)]
    rows = detect_communities(make_members_df(spark, casts)).collect()
    assert sorted(row.member for row in rows) == sorted(
        {x for cast in casts for x in cast}
    )
