"""Test that pair lists with person names are complete and built with minimal shuffles."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import pytest

from reelmart.analytics.collaboration import GenreCollaborations
from reelmart.operators import pairs
from reelmart.operators.frames import create_literal_df
from reelmart.plans.build import build_silver
from reelmart.warehouse.views import CatalogViews
from tests.support import (
    assert_matches_sql,
    assert_rows,
    max_partition_share,
    plan_of,
    write_catalog,
)

SCHEMA = "title string, genres array<string>, person int"


@pytest.fixture
def no_broadcasts(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.mark.usefixtures("no_broadcasts")
def test_materialized_pair_lists_require_no_shuffle(spark, awkward):
    collaborations = GenreCollaborations(CatalogViews(spark, awkward)).stored()
    results = {
        "collab_pairs": collaborations.pairs(),
        "cross_genre_pairs": collaborations.across_genres(),
    }
    for name, df in results.items():
        assert "Exchange" not in plan_of(df)
        assert_matches_sql(df, name, awkward)


@pytest.mark.usefixtures("no_broadcasts")
def test_pairs_are_shuffled_once_without_joins(spark, awkward):
    collaborations = GenreCollaborations(CatalogViews(spark, awkward))
    for plan in map(plan_of, (collaborations.pairs(), collaborations.across_genres())):
        assert "Join" not in plan and len(re.findall(r"Exchange .*member1", plan)) == 1


@pytest.mark.usefixtures("no_broadcasts")
def test_known_for_lookup_does_not_shuffle_participations(
    spark, awkward, tmp_path, written_plans
):
    name = "fact_participations"
    fact_df = build_silver(spark, awkward, str(tmp_path), [name])[name]
    (plan,) = [plan for plan in written_plans if "participation_count" in plan]
    assert not re.search(r"Exchange hashpartitioning\(sk_title#\d+, sk_person", plan)
    assert_matches_sql(fact_df, name, awkward)


@pytest.mark.parametrize("block_size", [8, 512])
def test_pairs_by_label_are_exact_and_evenly_partitioned(
    spark, monkeypatch, block_size
):
    monkeypatch.setattr(pairs, "MEETINGS_PER_TASK", 50)
    casts = {
        "t1": ("AB", range(40)),
        "t2": ("BC", range(20, 45)),
        "t3": ("B", [0, 30, 31]),
    }
    rows = [
        (title, list(genres), person)
        for title, (genres, cast) in casts.items()
        for person in cast
    ]
    members_df = create_literal_df(spark, rows, SCHEMA)
    cooccurrences = pairs.CooccurrenceCounts(
        members_df, "title", "person", [], ["genres"], block_size
    )
    pairs_df = cooccurrences.pairs_by_label("genres")
    expected = Counter(
        (*pair, genre)
        for genres, cast in casts.values()
        for pair in combinations(cast, 2)
        for genre in genres
    )
    counts_df = pairs_df.selectExpr("member1", "member2", "inline(counts)")
    assert_rows(counts_df, [(*key, count) for key, count in expected.items()])
    assert max_partition_share(pairs_df) < 0.1


def test_missing_and_duplicate_people_do_not_affect_pair_counts(spark, tmp_path):
    genres = {"t1": "A", "t2": "A", "t3": None}
    names = [("n1", "Ann"), ("n1", None), ("n2", "Bo")]
    tables = {
        "title_basics": [
            (t, "tvSeries", "", "", 0, "2010", None, None, genres[t]) for t in genres
        ],
        "name_basics": [(*person, None, None, "actor", None) for person in names],
        "title_principals": [
            (title, ordering, person, "actor", None, None)
            for title in genres
            for ordering, person in enumerate(["n1", "n2", "n2", "n3", None])
        ],
    }
    pairs_df = GenreCollaborations(
        CatalogViews(spark, write_catalog(tmp_path, tables))
    ).pairs()
    assert_rows(
        pairs_df,
        [
            ("A", "n1", "n2", 2, "Ann", "Bo"),
            ("A", "n1", "n2", 2, None, "Bo"),
            ("A", "n1", "n3", 2, "Ann", None),
            ("A", "n1", "n3", 2, None, None),
            ("A", "n2", "n3", 2, "Bo", None),
        ],
    )
