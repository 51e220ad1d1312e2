"""Test large-table query plans on a small catalog by disabling broadcasts and salting hot keys."""

from __future__ import annotations

import re
from decimal import Decimal
from functools import partial
from types import SimpleNamespace

import pytest

from reelmart.analytics.ratings import approx_reach_by_genre_year
from reelmart.concurrency import run_concurrently
from reelmart.operators import joins
from reelmart.operators.frames import number_copies
from reelmart.plans import ingest
from reelmart.registry import QUERIES
from reelmart.sources.tables import open_catalog
from reelmart.streaming.ratings import RatingFact
from reelmart.warehouse import dimensions
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    max_partition_share,
    plan_of,
    run_reference_sql,
    write_catalog,
)


@pytest.fixture(scope="module")
def lopsided(awkward, tmp_path_factory) -> str:
    """The awkward catalog with two much-copied credits, a long series and casts of 600."""
    rating_rows = run_reference_sql("rating_rows", awkward).filter("genres IS NOT NULL")
    episode_id, series_id = min(rating_rows.select("sk_episode, sk_title").fetchall())
    tables = generate_edge_case_tables()
    for tconst in (episode_id, series_id):
        tables["title_principals"] += [
            (tconst, 99, "nm1", "actor", None, '["A","B"]')
        ] * 1500
    hot_titles = [series_id, *(f"tt_more{i}" for i in range(3))]
    tables["title_principals"] += [
        (tconst, 100 + person_idx, f"nm{person_idx}", "actor", None, None)
        for title_idx, tconst in enumerate(hot_titles)
        for person_idx in range(600)
        if title_idx < 2 or person_idx % 2 == title_idx % 2
    ]
    tables["title_ratings"] += [
        (tconst, Decimal("7.0"), 60_000) for tconst in hot_titles[1:]
    ]
    tables["title_episode"] += [
        (f"tt_more{i}", series_id, "1", "1") for i in range(900)
    ]
    return write_catalog(tmp_path_factory.mktemp("lopsided"), tables)


@pytest.fixture
def large_table_plans(settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_TABLE_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 400)


@pytest.mark.usefixtures("large_table_plans")
def test_large_table_plans_match_reference_sql(spark, lopsided):
    credits_df = open_catalog(spark, lopsided)["title_principals"]
    counts = (
        credits_df.groupBy("tconst")
        .count()
        .filter(f"count >= {joins.HOT_KEY_ROWS}")
        .collect()
    )
    assert counts and set(joins.get_hot_keys(credits_df, "tconst")) == set(dict(counts))
    query_names = [
        "fact_participations",
        "fact_ratings",
        "fact_series_performance",
        "top_credited_by_type",
        "runtime_leaders",
        "top_rated_people",
        "rating_by_genre",
        "strongest_collaborations",
        "collab_genre_stats",
        "collab_network_edges",
        "prolific_collaborators",
        "high_impact_collaborations",
        "stream_fact_ratings",
        "cascade_title_deletes",
        "market_report",
    ]
    results = run_concurrently(
        spark, lambda name: QUERIES[name](spark, lopsided), query_names
    )
    for name, result_df in results.items():
        assert_matches_sql(result_df, name, lopsided)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, awkward, settings):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    result_df = QUERIES["new_entrants_per_decade"](spark, awkward)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(title_type,tvSeries), EqualTo(is_adult,0)" in plan
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "tconst:string,nconst:string",
        "tconst:string,title_type:string,is_adult:int,start_year:string",
    }


@pytest.mark.usefixtures("large_table_plans")
@pytest.mark.parametrize("hot", ["busy person", "long series", "copied credit"])
def test_hot_key_is_spread_across_partitions(
    spark, settings, tmp_path, monkeypatch, hot
):
    """The hot key accounts for half of the series credits and half of the episode credits."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    titles = range(200)
    tables = {
        "title_basics": [
            (f"t{n}", "tvSeries", "", "", 0, "2010", None, None, "A") for n in titles
        ],
        "name_basics": [(f"n{n}", "", None, None, "actor", f"t{n}") for n in titles],
        "title_episode": [(f"e{n}", f"t{n}", "1", "1") for n in titles],
        "title_ratings": [(f"e{n}", Decimal("7.0"), 1) for n in titles],
    }
    catalog_dir = write_catalog(tmp_path, tables)
    title_expr = "id div 40" if hot == "busy person" else "if(id % 2 = 0, 0, id div 40)"
    person_expr = "id" if hot == "long series" else "if(id % 2 = 0, 0, id)"
    credits_df = spark.range(0, 8_000, 1, 8).selectExpr(
        f"explode(array(concat('t', {title_expr}), concat('e', {title_expr}))) AS tconst",
        f"int({person_expr}) AS ordering_no",
        f"concat('n', {person_expr}) AS nconst",
        "'actor' AS category",
    )
    open_catalog(spark, catalog_dir).write("title_principals", credits_df)
    monkeypatch.setattr(
        dimensions, "number_copies", partial(number_copies, per_task=100)
    )
    assert max_partition_share(QUERIES["fact_participations"](spark, catalog_dir)) < 0.4
    catalog = open_catalog(spark, catalog_dir)
    batches = []
    job = RatingFact(catalog, str(tmp_path / "stream"))
    monkeypatch.setattr(job.table, "commit", lambda label, rows: batches.append(rows))
    job.apply(catalog["title_ratings"], 0)
    assert max_partition_share(batches[0]) < 0.4


def test_loads_shuffle_raw_text_at_most_once(
    spark, awkward, settings, tmp_path, monkeypatch, written_plans
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(ingest, "MAX_BROADCAST_REFUSALS", 0)
    lines_df = open_catalog(spark, awkward)["dump_lines"]
    written_plans.clear()
    ingest.load_typed(lines_df, str(tmp_path / "typed"))
    assert len(written_plans) == 8 and not any(
        "Exchange" in plan for plan in written_plans
    )
    written_plans.clear()
    rejected_df = QUERIES["load_checked_sources"](spark, awkward)
    assert (
        sum("Exchange" in plan and "line_text" in plan for plan in written_plans) == 1
    )
    assert_matches_sql(rejected_df, "load_checked_sources", awkward)


@pytest.mark.parametrize(
    "name",
    """season_rating_trend top_voted_series top_series_season_curves largest_season_drop
    genre_decade_dominance consistency_by_longevity engagement_by_year season_length_impact
    genre_year_heatmap season_rating_model""".split(),
)
def test_season_queries_push_series_filter_down_to_title_scans(
    spark, awkward, settings, written_plans, name
):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    written_plans.clear()
    plans = "\n".join([plan_of(QUERIES[name](spark, awkward)), *written_plans])
    scans = [line for line in plans.splitlines() if "title_basics.parquet" in line]
    assert scans and all("EqualTo(title_type,tvSeries)" in scan for scan in scans)


def test_top_rated_people_name_lookup_uses_broadcast_semi_join(
    spark, awkward, settings
):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    plan = plan_of(QUERIES["top_rated_people"](spark, awkward))
    for table in ("title_principals", "name_basics"):
        plan_above_scan, _ = plan.split(f"{table}.parquet")
        nearest_operator = re.findall(r"\w*(?:Join|Exchange) .*", plan_above_scan)[-1]
        assert re.match(
            r"BroadcastHashJoin .*\[sk_person#\d+\], LeftSemi", nearest_operator
        )


def test_sketch_aggregation_over_many_groups_avoids_sort_fallback(spark, settings):
    settings({"spark.sql.adaptive.enabled": False})
    credits_df = spark.range(0, 5_000, 1, 1).selectExpr(
        "array(string(id % 25)) genre_names",
        "id % 41 start_year",
        "id sk_person",
        "id sk_episode",
    )
    result_df = approx_reach_by_genre_year(SimpleNamespace(episode_credits=credits_df))
    assert len(result_df.collect()) == 25 * 41
    plan = result_df._jdf.queryExecution().executedPlan()
    for node in (plan, plan.child()):
        assert node.metrics().apply("numTasksFallBacked").value() == 0
