"""Test every query against its reference SQL, or against a brute-force check if it has none."""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from reelmart import statements
from reelmart.registry import QUERIES
from tests.support import (
    get_accepted_rows,
    assert_rows,
    run_reference_sql,
    get_reference_columns,
    write_catalog,
)

CATALOGS = ["awkward", "generated", "empty"]
SLOW_PLAN_NODES = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "Python",
    "Pandas",
    "Arrow",
]


def check_reach_estimates(rows, catalog_dir, _):
    reference_rows = run_reference_sql(
        "exact_reach_by_genre_year", catalog_dir
    ).fetchall()
    expected = {row[:2]: row[2:] for row in reference_rows}
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for genre, year, fact_row_count, *estimates in rows:
        exact_row_count, *exact_counts = expected[genre, year]
        assert fact_row_count == exact_row_count
        for estimate, count in zip(estimates, exact_counts, strict=True):
            assert estimate >= 1 and abs(estimate - count) <= max(2, 0.05 * count)


def check_vote_quantiles(rows, catalog_dir, _):
    votes_by_genre = dict(
        run_reference_sql("genre_episode_votes", catalog_dir).fetchall()
    )
    assert sorted(row.genre_nm for row in rows) == sorted(votes_by_genre)
    for genre, count, min_votes, max_votes, *estimates in rows:
        votes = votes_by_genre[genre]
        assert (count, min_votes, max_votes) == (len(votes), votes[0], votes[-1])
        assert estimates == sorted(estimates)
        for probability, estimate in zip(
            (0.25, 0.5, 0.75, 0.99), estimates, strict=True
        ):
            min_rank = bisect_left(votes, estimate) + 1
            max_rank = bisect_right(votes, estimate)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def check_rating_model(rows, catalog_dir, _):
    seasons = run_reference_sql("seasons", catalog_dir).df()
    seasons["longevity"] = seasons.groupby("sk_title").sk_season.transform("size")
    rated = seasons.dropna(subset="avg_rating").assign(
        one=1, age=seasons.start_year - 2000
    )
    design_matrix = rated[
        ["one", "sk_season", "num_episodes", "longevity", "age"]
    ].to_numpy(float)
    fitted = (
        design_matrix
        @ np.linalg.lstsq(design_matrix, rated.avg_rating.to_numpy(float))[0]
    )
    assert_rows(rows, zip(rated.sk_season_id, rated.avg_rating, fitted.tolist()))


def check_communities(rows, catalog_dir, _):
    pairs = run_reference_sql("collab_pairs", catalog_dir).fetchall()
    collaborators = {
        (genre, person) for genre, *people in pairs for person in people[:2]
    }
    assert sorted((row.genre, row.sk_person) for row in rows) == sorted(collaborators)
    members_by_community = defaultdict(list)
    for row in rows:
        members_by_community[row.genre, row.community_id].append(row.sk_person)
    for row in rows:
        members = members_by_community[row.genre, row.community_id]
        assert (row.community_id, row.community_size) == (min(members), len(members))
        assert 0 < row.loyalty <= 1
    community_ids = {(row.genre, row.sk_person): row.community_id for row in rows}
    weight_totals = Counter()
    for genre, person1, person2, weight, *_ in pairs:
        weight_totals[
            community_ids[genre, person1] == community_ids[genre, person2]
        ] += weight
    assert weight_totals[True] >= weight_totals[False]


def check_published_snapshot(rows, catalog_dir, tmp_path):
    accepted_dir = write_catalog(tmp_path, get_accepted_rows(catalog_dir))
    assert_rows(
        rows, run_reference_sql("fact_series_performance", accepted_dir).fetchall()
    )


CHECKS_WITHOUT_SQL = {
    "approx_reach_by_genre_year": check_reach_estimates,
    "approx_vote_quantiles": check_vote_quantiles,
    "season_rating_model": check_rating_model,
    "collaboration_communities": check_communities,
    "files_to_warehouse": check_published_snapshot,
}


@pytest.fixture(scope="module")
def answers(request, spark, written_plans):
    """Run the selected queries concurrently, since a single query underutilises the machine."""

    def run_query(name, catalog_dir):
        df = QUERIES[name](spark, catalog_dir)
        return df.dtypes, df.collect(), df._jdf.queryExecution().simpleString()

    selected = [
        item.callspec.params for item in request.session.items if item.obj is test_query
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["catalog"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["catalog"])
        )
        for case in selected
        if case["catalog"] != "generated" or "TEST_DATA_DIR" in os.environ
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("catalog", CATALOGS)
def test_query(request, answers, tmp_path, catalog, name):
    catalog_dir = request.getfixturevalue(catalog)
    columns, rows, plan = answers[name, catalog].result()
    assert not [node for node in SLOW_PLAN_NODES if node in plan]
    if name in statements.names():
        assert columns == get_reference_columns(name, catalog_dir)
        assert_rows(rows, run_reference_sql(name, catalog_dir).fetchall())
    else:
        CHECKS_WITHOUT_SQL[name](rows, catalog_dir, tmp_path)
    if catalog == "awkward":
        assert rows, "the awkward catalog should exercise every query"


def test_materialized_intermediates_have_no_slow_plan_nodes(written_plans):
    assert not [
        node for plan in written_plans for node in SLOW_PLAN_NODES if node in plan
    ]
