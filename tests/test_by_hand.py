"""Test every query family against hand-computed rows, independently of the reference SQL.

The catalog is small, and nearly every row covers a tie, a threshold, a null or a duplicate.
"""

from __future__ import annotations

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from reelmart.concurrency import run_concurrently
from reelmart.registry import QUERIES
from tests.support import assert_rows, write_catalog

# ID, type, adult flag, start year, runtime and genres. The series filter excludes x1 to x5.
TITLES = [
    ("t1", "tvSeries", 0, "2000", None, "Drama,Comedy,Drama"),
    ("t2", "tvSeries", 0, " 2010.7 ", None, "drama"),
    ("t3", "tvSeries", 0, "2015", None, None),
    ("t4", "tvSeries", 0, "2020", None, "Action"),
    ("t10", "tvSeries", 0, "2031", None, "Drama"),
    ("x1", "tvSeries", 0, "1999", None, "War"),
    ("x2", "tvseries", 0, "2005", None, "War"),
    ("x3", "tvSeries", 1, "2005", None, "War"),
    ("x4", "tvSeries", None, "2005", None, "War"),
    ("x5", "tvSeries", 0, "tba", None, "War"),
    ("e1", "tvEpisode", 0, "2000", "30", None),
    ("e2", "tvEpisode", 0, "2000", "45 min", None),
    ("e3", "tvEpisode", 0, "2010", "0", None),
]
PEOPLE = [("n1", "Ada", "actor,director"), ("n2", "Bo", None), ("n3", "Di", "writer")]
PEOPLE += [("n10", "Cy", "actor")]
# Title ID, credit order, person ID, category and characters.
CREDITS = [
    *[("t1", 1, "n1", "actor", '["A","B"]')] * 2,
    ("t1", 2, "n2", "director", None),
    ("t1", 3, "n10", None, "[]"),
    ("t2", 1, "n1", "director", '["A'),
    ("t2", 2, "n2", "Actor", None),
    ("t3", 1, "n4", "self", None),
    ("t10", 1, "n1", "actor", None),
    ("t10", 2, "n10", "actor", "[null]"),
    *[
        (f"x{i}", order, f"n{order}", "actor", None)
        for i in range(1, 6)
        for order in (1, 3)
    ],
    *[("e1", 1, "n1", "actor", None)] * 2,
    ("e1", 2, "n10", "actor", None),
    ("e1", 3, "n3", "writer", None),
    ("e1", 4, "n4", "self", None),
    ("e2", 1, "n1", "actor", None),
    ("e2", 2, "n3", "writer", None),
    ("e2", 3, "n4", "self", None),
    ("e3", 1, "n10", "actor", None),
    ("e3", 2, "n1", "director", None),
    ("e8", 1, "n2", "director", None),
    ("e9", 1, "n2", "director", None),
]
EPISODES = [
    ("e1", "t1", "1", "1"),
    ("e2", "t1", "01", "3"),
    ("e3", "t2", "1", "3"),
    ("e4", "t1", "2", "0"),
    ("e5", "t1", "S2", None),
    ("e6", "t4", "1", "1"),
    ("e7", "t10", "1", "1"),
    ("e8", "t3", None, "5"),
    ("e9", "t3", None, "6"),
]
RATINGS = [
    ("e1", "7.0", 50_001),
    ("e2", "7.5", 49_999),
    ("e3", "11.0", 49_998),
    ("e6", "10.0", 0),
    ("e7", "0.0", -1),
    ("e8", "6.0", 60_000),
    ("e9", "9.0", 50_000),
]
# Update ID, event date, arrival month, title ID, rating and votes.
UPDATES = [
    (1, date(2026, 1, 20), 1, "e1", "8.0", 10),
    *[(2, date(2026, 1, 31), 2, "e2", "7.0", 1)] * 2,
    (3, date(2026, 1, 20), 3, "e1", "6.0", 5),
    (4, date(2026, 1, 5), 4, "e1", "9.9", 99),
    (5, date(2026, 2, 1), 5, "e2", "1.0", 2),
    (6, date(2026, 2, 1), 6, "new", "5.0", 3),
]
RATING_LINES = [
    "id",
    "t1\t11.0\t5",
    "t1\t7.0\t5",
    "t1\t8.0\t6",
    "t2\t\\N\t-1",
    "t3\t7.25\t1",
    "",
]

# Maps each query name to the columns to compare, followed by the expected rows.
EXPECTED = {
    "bridge_genres": (
        "*",
        ("t1", "gen_2", "g_grp_1", 0.5),
        ("t1", "gen_3", "g_grp_1", 0.5),
        ("t10", "gen_3", "g_grp_2", 1.0),
        ("t2", "gen_4", "g_grp_3", 1.0),
    ),
    "dim_roles": (
        "sk_role characters",
        *[(f"n1_t1_1_{rank}", name) for rank, name in enumerate("ABAB", start=1)],
        ("n1_t2_1_1", '["A'),
        *[
            (f"{x}_1", None)
            for x in "n2_t1_2 n10_t1_3 n2_t2_2 n4_t3_1 n1_t10_1 n10_t10_2".split()
        ],
    ),
    "fact_series_performance": (
        "*",
        ("t1", "t1_s1", 101, "gen_2", 2, 30, 100_000, 7.3, 7.5, 7.0, 0.35),
        ("t1", "t1_s1", 101, "gen_3", 2, 30, 100_000, 7.3, 7.5, 7.0, 0.35),
        ("t1", "t1_s2", 101, "gen_2", 1, 0, 0, None, None, None, None),
        ("t1", "t1_s2", 101, "gen_3", 1, 0, 0, None, None, None, None),
        ("t2", "t2_s1", 111, "gen_4", 1, 0, 49_998, 11.0, 11.0, 11.0, None),
    ),
    "source_check_violations": (
        "column_name tconst bad_value",
        ("runtime_minutes", "e3", 0.0),
        ("episode_number", "e4", 0.0),
        ("average_rating", "e3", 11.0),
        ("num_votes", "e7", -1.0),
    ),
    "source_duplicate_keys": ("key_value row_count", ("t1:1", 2), ("e1:1", 2)),
    "role_totals": (
        "*",
        (1, "actor", 6),
        (2, "director", 2),
        (3, "Actor", 1),
        (4, "self", 1),
    ),
    "career_peak": (
        "*",
        (1, "n1", "Ada", 2000, 4, 2000, 2030, 30),
        (2, "n10", "Cy", 2000, 1, 2000, 2030, 30),
        (3, "n2", None, 2000, 1, 2000, 2010, 10),
        (4, "n4", None, 2010, 1, 2010, 2010, 0),
    ),
    "genre_specialization": ("*", ("specialist", 1, "n10", "Cy", 2, 3, 1.5, 8 / 3)),
    "strongest_collaborations": (
        "*",
        (1, "n1", "n10", 2, "Ada", "Cy"),
        (2, "n1", "n2", 2, "Ada", None),
        (3, "n10", "n2", 1, "Cy", None),
    ),
    "high_impact_collaborations": ("*", ("n1", "n3", 2, 1, 100_000, 7.25)),
    "collaboration_clusters": (
        "*",
        ("n1", "n1", 3, 2),
        ("n10", "n1", 3, 1),
        ("n2", "n1", 3, 1),
    ),
    "season_length_impact": ("*", ("very short", 3, 9.15, 0.35)),
    "consistency_by_longevity": (
        "*",
        ("short", 1, 2, 7.3, 0.35),
        ("mini", 1, 1, 11.0, None),
    ),
    "top_rated_people": (
        "*",
        ("actor", 1, "n1", "Ada", 21.5 / 3, 100_000, 2),
        ("director", 1, "n2", None, 7.5, 110_000, 2),
        ("writer", 1, "n3", None, 7.25, 100_000, 2),
    ),
    "episode_fatigue": ("*", (1, 1, 7.0, None, 0.0), (5, 1, 6.0, -1.0, 1.0)),
    "load_checked_sources": (
        "line_id reason",
        *[
            (2, "check"),
            (4, "duplicate"),
            (5, "null"),
            (6, "malformed"),
            (7, "malformed"),
        ],
    ),
    "upsert_ratings": (
        "tconst num_votes",
        *[("e1", 5), ("e2", 2), ("new", 3)],
        *[(tconst, votes) for tconst, _, votes in RATINGS[2:]],
    ),
    "stream_monthly_snapshot": (
        "*",
        ("t1", date(2026, 1, 1), 2, 6, 6.5),
        ("t1", date(2026, 2, 1), 1, 2, 1.0),
    ),
    "stream_load_credits": (
        "tconst ordering_no nconst category character_list",
        *set(CREDITS),
    ),
}


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory):
    tables = {
        "title_basics": [
            (tconst, title_type, tconst, tconst, is_adult, year, None, minutes, genres)
            for tconst, title_type, is_adult, year, minutes, genres in TITLES
        ],
        "name_basics": [
            (nconst, name, None, None, jobs, None) for nconst, name, jobs in PEOPLE
        ],
        "title_principals": [
            (*credit, None, characters) for *credit, characters in CREDITS
        ],
        "title_episode": EPISODES,
        "title_ratings": [
            (tconst, Decimal(rating), votes) for tconst, rating, votes in RATINGS
        ],
        "rating_updates": [
            (
                update_id,
                day,
                datetime(2026, month, 25, tzinfo=UTC),
                tconst,
                Decimal(rating),
                votes,
            )
            for update_id, day, month, tconst, rating, votes in UPDATES
        ],
        "dump_lines": [
            (n, "title_ratings", "a", n, x) for n, x in enumerate(RATING_LINES, 1)
        ],
    }
    catalog_dir = write_catalog(tmp_path_factory.mktemp("by_hand"), tables)

    def run_query(name):
        return (
            QUERIES[name](spark, catalog_dir)
            .select(*EXPECTED[name][0].split())
            .collect()
        )

    return run_concurrently(spark, run_query, EXPECTED)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_rows(answers, name):
    assert_rows(answers[name], EXPECTED[name][1:])
