"""Test writing the star schema and its reports, including failure recovery and reruns."""

from __future__ import annotations

import csv
import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from reelmart.analytics import queries as analytics
from reelmart.operators.frames import create_literal_df
from reelmart.plans import reports
from reelmart.plans.build import build_silver, get_completed_build_id
from reelmart.quality.warehouse import (
    CHECKED_TABLES,
    RATING_FOREIGN_KEYS,
    count_orphans,
    validate,
)
from reelmart.sources.csv_files import read_csv
from reelmart.sources.tables import IncompleteTableError, TableFolder
from reelmart.warehouse.star import STAR_TABLES, look_up_known_titles, open_silver
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    run_reference_sql,
    get_reference_columns,
    write_catalog,
)

# Maps gold outputs to their reference queries where the names differ.
GOLD_STATEMENTS = {
    "active_film_participants": "top_active_known_titles",
    "long_runtime_title": "runtime_leaders",
    "decades_participant_activity": "decade_activity",
    "career_peak_by_decade": "career_peak",
    "top_collaborations_by_genre": "collab_top_by_genre",
    "collaborations_by_genre": "collab_pairs",
    "genre_collaboration_stats": "collab_genre_stats",
    "person_collaboration_summary": "prolific_collaborators",
    "top_collaboration_pairs": "pair_genres",
    "run_summary": "collaboration_report",
}


@pytest.fixture(scope="module")
def silver(spark, awkward, tmp_path_factory) -> str:
    silver_dir = str(tmp_path_factory.mktemp("warehouse") / "silver")
    build_silver(spark, awkward, silver_dir)
    return silver_dir


def list_part_files(silver_dir: Path, table: str) -> set[str]:
    return {file.name for file in silver_dir.glob(f"{table}.parquet/*.snappy.parquet")}


def fail_build_at_dim_season(spark, catalog_dir, silver_dir, monkeypatch):
    def failing(dim_episode):
        return dim_episode.selectExpr(
            "string(raise_error('stopped for the test')) AS sk_title"
        )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setitem(
            STAR_TABLES, "dim_season", replace(STAR_TABLES["dim_season"], build=failing)
        )
        build_silver(spark, catalog_dir, str(silver_dir), ["dim_season"])


@pytest.mark.parametrize("table", STAR_TABLES)
def test_silver_table_matches_reference_sql(spark, awkward, silver, table):
    stored_df = spark.read.parquet(f"{silver}/{table}.parquet")
    assert stored_df.dtypes == open_silver(spark, silver)[table].dtypes
    assert list_part_files(Path(silver), table)
    assert_matches_sql(stored_df, table, awkward)


def test_restart_skips_completed_tables_and_rerun_overwrites_them(
    spark, awkward, tmp_path, monkeypatch
):
    fail_build_at_dim_season(spark, awkward, tmp_path, monkeypatch)
    episode_files = list_part_files(tmp_path, "dim_episode")
    with pytest.raises(IncompleteTableError):
        open_silver(spark, str(tmp_path))["dim_season"]
    with pytest.raises(IncompleteTableError):
        get_completed_build_id(spark, str(tmp_path))

    restart_tables = build_silver(spark, awkward, str(tmp_path), ["dim_season"])
    assert list_part_files(tmp_path, "dim_episode") == episode_files
    assert_matches_sql(restart_tables["dim_season"], "dim_season", awkward)

    rerun_tables = build_silver(spark, awkward, str(tmp_path), ["dim_season"])
    assert list_part_files(tmp_path, "dim_episode").isdisjoint(episode_files)
    assert_matches_sql(rerun_tables["dim_episode"], "dim_episode", awkward)


def test_restart_rebuilds_when_sources_change(spark, tmp_path, monkeypatch):
    catalog_dir = write_catalog(tmp_path / "catalog", generate_edge_case_tables(seed=1))
    fail_build_at_dim_season(spark, catalog_dir, tmp_path / "silver", monkeypatch)
    write_catalog(tmp_path / "catalog", generate_edge_case_tables(seed=2))
    rebuilt_tables = build_silver(
        spark, catalog_dir, str(tmp_path / "silver"), ["dim_season"]
    )
    assert_matches_sql(rebuilt_tables["dim_season"], "dim_season", catalog_dir)


def test_validation_rejects_incomplete_or_mixed_builds(
    spark, awkward, silver, tmp_path, monkeypatch
):
    def assert_rejected(reason):
        with pytest.raises(IncompleteTableError, match=reason):
            validate(spark, silver_copy, str(tmp_path / "report"))
        with pytest.raises(IncompleteTableError, match=reason):
            count_orphans(spark, silver_copy, RATING_FOREIGN_KEYS)

    silver_copy = shutil.copytree(silver, str(tmp_path / "silver"))
    fail_build_at_dim_season(spark, awkward, silver_copy, monkeypatch)
    assert_rejected("has not finished")
    build_silver(spark, awkward, silver_copy, ["dim_season"])
    assert_rejected("left out")
    assert get_completed_build_id(spark, silver_copy, ["dim_season", "dim_episode"])


def test_lookup_filter_is_pushed_down_to_bridge_table(spark, silver):
    result_df = look_up_known_titles(spark, silver, "nm_nobody")
    assert result_df.collect() == []
    assert "EqualTo(sk_person,nm_nobody)" in result_df._jdf.queryExecution().toString()


def test_validation_reports_null_and_duplicate_keys(spark, tmp_path):
    keys = [
        ("t1", "g1"),
        ("t1", "g1"),
        ("t1", "g2"),
        ("t2", None),
        ("t2", None),
        (None, None),
    ]
    invalid_silver = open_silver(spark, str(tmp_path / "silver"))
    for table in CHECKED_TABLES:
        rows = (
            [(*key, "group", 1.0) for key in keys] if table == "bridge_genres" else []
        )
        invalid_silver.write(
            table, create_literal_df(spark, rows, STAR_TABLES[table].schema)
        )
    summary_df = validate(spark, invalid_silver.root, str(tmp_path / "report"))
    check = ("bridge_genres", "sk_title,sk_genre")
    assert_rows(summary_df.filter("NOT passed"), [(*check, 6, 4, 4, False, 9)])
    report = TableFolder(spark, str(tmp_path / "report"))
    assert report["key_nulls"].count() == 18
    null_counts_df = report["key_nulls"].filter("null_count > 0")
    assert_rows(null_counts_df, [(*check, "sk_title", 1), (*check, "sk_genre", 3)])
    assert_rows(
        report["duplicate_keys"], [(*check, ["t1", "g1"], 2), (*check, ["t2", None], 2)]
    )


@pytest.mark.parametrize(
    ("write_report", "outputs"),
    [
        (reports.write_participation_report, 6),
        (reports.write_collaboration_report, 8),
        (reports.write_market_report, 10),
    ],
)
def test_gold_reports_are_idempotent(
    spark, awkward, silver, tmp_path, write_report, outputs
):
    for _ in range(2):
        write_report(spark, silver, str(tmp_path))
    assert len(list(tmp_path.iterdir())) == outputs
    for output in tmp_path.iterdir():
        name = GOLD_STATEMENTS.get(output.stem, output.stem)
        if output.suffix == ".csv":
            schema = ", ".join(map(" ".join, get_reference_columns(name, awkward)))
            assert_matches_sql(read_csv(spark, str(output), schema), name, awkward)
        else:
            assert_matches_sql(spark.read.parquet(str(output)), name, awkward)


def test_collaboration_export_is_sorted_across_part_files(
    spark, settings, silver, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    reports.write_collaboration_report(spark, silver, str(tmp_path))
    part_files = sorted(tmp_path.glob("collaborations_by_genre.csv/*.csv"))
    sort_keys = []
    for part_file in part_files:
        with part_file.open(encoding="utf-8", newline="") as file:
            rows = csv.DictReader(file)
            sort_keys += [
                (row["genre"], -int(row["shared_titles_count"])) for row in rows
            ]
    assert len(part_files) > 1 and sort_keys == sorted(sort_keys)


def test_heatmap_also_writes_pivoted_matrix(spark, awkward, tmp_path):
    cells = analytics.genre_year_heatmap(spark, awkward, str(tmp_path)).collect()
    matrix_df = TableFolder(spark, str(tmp_path))["genre_year_matrix"]
    genres = sorted({cell.genre_nm for cell in cells})
    assert {"", "year", "Drama", "drama"} <= set(genres)
    assert [column.partition(",")[0] for column in matrix_df.columns] == [
        "year",
        *genres,
    ]
    ratings = {(cell.year, cell.genre_nm): cell.avg_rating for cell in cells}
    years = {cell.year for cell in cells}
    assert_rows(
        matrix_df, [(year, *(ratings.get((year, g)) for g in genres)) for year in years]
    )


def test_heatmap_returns_all_rows_when_pivot_limit_is_exceeded(
    spark, awkward, settings, tmp_path
):
    settings({"spark.sql.pivotMaxValues": 2})
    with pytest.warns(UserWarning, match="pivotMaxValues"):
        heatmap_df = analytics.genre_year_heatmap(spark, awkward, str(tmp_path))
    assert_matches_sql(heatmap_df, "genre_year_heatmap", awkward)


def test_saved_coefficients_reproduce_predictions(spark, awkward, tmp_path):
    predictions = analytics.season_rating_model(spark, awkward, str(tmp_path)).collect()
    coefficients = dict(
        TableFolder(spark, str(tmp_path))["season_rating_coefficients"].collect()
    )
    seasons = run_reference_sql("seasons", awkward).df().set_index("sk_season_id")
    seasons["series_seasons"] = seasons.groupby("sk_title").sk_season.transform("size")
    features = seasons.assign(intercept=1, years_since_2000=seasons.start_year - 2000)
    expected = sum(features[term] * weight for term, weight in coefficients.items())
    for season_id, _, prediction in predictions:
        assert prediction == pytest.approx(expected[season_id])
