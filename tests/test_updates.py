"""Tests for incremental tables with out-of-order, duplicate and interrupted batches."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest

from reelmart.operators.frames import create_literal_df
from reelmart.sources.incremental import IncrementalTable
from reelmart.sources.schemas import CATALOG_SCHEMAS
from reelmart.sources.tables import open_catalog
from reelmart.updates import queries
from reelmart.updates.deliveries import split_by_arrival, split_by_hash
from reelmart.updates.history import TitleHistory
from reelmart.updates.ratings import CurrentRatings, SeasonSnapshot
from reelmart.updates.titles import CASCADE_COLUMNS, CurrentTitles, cascade_deletes
from reelmart.warehouse.star import derive_from_catalog
from tests.support import assert_matches_sql, assert_rows, run_reference_sql

SCHEMA = "name string, value int"


def test_commits_replace_all_rows_per_key_across_compactions(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), SCHEMA, ["name"], compact_after=2)
    commits = [
        [("a", 1), ("a", 2), ("b", 1)],
        [("a", 3)],
        [("c", 1), ("c", 2)],
        [("b", None)],
        [],
    ]
    expected = []
    for step, rows in enumerate(commits):
        table.commit(f"step-{step}", create_literal_df(spark, rows, SCHEMA))
        assert_rows(table.read(before=f"step-{step}"), expected)
        expected = [row for row in expected if row[0] not in dict(rows)] + rows
        assert_rows(table.read(), expected)
    table.commit("step-1", create_literal_df(spark, [("a", 99)], SCHEMA))
    assert_rows(table.read(), expected)
    assert_rows(table.changes("step-1"), commits[1])


def test_table_without_key_compacts_in_levels(spark, tmp_path):
    writer, reader = (
        IncrementalTable(spark, str(tmp_path), SCHEMA, compact_after=1) for _ in "ab"
    )
    rows = [("a", step // 2) for step in range(5)]
    for step, row in enumerate(rows):
        writer.commit(f"step-{step}", create_literal_df(spark, [row], SCHEMA))
        assert_rows(reader.read(), rows[: step + 1])
    assert len({path.rpartition("/")[0] for path in reader.read().inputFiles()}) == 2
    assert_rows(reader.read(before="step-3"), rows[:3])


def test_commit_without_marker_is_ignored_and_overwritten(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), SCHEMA, ["name"])
    table.commit("start", create_literal_df(spark, [("a", 1)], SCHEMA))
    create_literal_df(spark, [("a", 2), ("b", 2)], SCHEMA).write.parquet(
        str(tmp_path / "commit_no=1")
    )
    assert_rows(table.read(), [("a", 1)])
    table.commit("next", create_literal_df(spark, [("a", 3)], SCHEMA))
    assert_rows(table.read(), [("a", 3)])


def test_batches_contain_each_row_once_in_arrival_order(spark, awkward):
    updates_df = open_catalog(spark, awkward)["rating_updates"]
    batches = [
        batch_df.collect()
        for batch_df in split_by_arrival(updates_df, "month").values()
    ]
    assert len(batches) == 9
    assert_rows([row for batch in batches for row in batch], updates_df.collect())
    arrival_times = [
        ts for batch in batches for ts in sorted(row.received_at for row in batch)
    ]
    assert arrival_times == sorted(arrival_times)


@pytest.mark.parametrize(
    ("stored", "base", "feed", "statement"),
    [
        (CurrentTitles, "title_basics", "title_updates", "merge_title_updates"),
        (TitleHistory, "title_basics", "title_updates", "dim_title_history"),
        (CurrentRatings, "title_ratings", "rating_updates", "upsert_ratings"),
    ],
)
def test_applying_batches_is_order_independent_and_idempotent(
    spark, awkward, tmp_path, stored, base, feed, statement
):
    catalog = open_catalog(spark, awkward)
    table = stored(spark, str(tmp_path))
    table.start(catalog[base])
    first, second, third = split_by_hash(catalog[feed], ("update_id",), count=3)
    for label, batch_df in [
        ("c", third),
        ("a", first),
        ("a", first),
        ("b", second),
        ("c2", third),
    ]:
        table.apply(label, batch_df)
    result_df = table.read()
    if "average_rating" in result_df.columns:
        result_df = result_df.withColumn(
            "average_rating", result_df.average_rating.cast("double")
        )
    assert_matches_sql(result_df, statement, awkward)


def test_late_arriving_updates_split_and_delete_versions(spark, tmp_path):
    def make_update(update_id, tconst, day, title):
        attributes = ("tvSeries", title, None, 0, "2010", None, None, None)
        received_at = datetime(2026, 3, 1, tzinfo=UTC)
        return (
            update_id,
            date(2026, 1, day),
            received_at,
            tconst,
            title is None,
            *attributes,
        )

    def apply_batch(label, *updates):
        history.apply(
            label, create_literal_df(spark, updates, CATALOG_SCHEMAS["title_updates"])
        )
        return history.read().selectExpr(
            "sk_title",
            "version_no",
            "primary_title",
            "day(valid_from)",
            "day(valid_to)",
        )

    history = TitleHistory(spark, str(tmp_path))
    initial_df = apply_batch(
        "1",
        make_update(1, "t1", 1, "A"),
        make_update(2, "t1", 9, "A"),
        make_update(3, "t2", 1, "X"),
    )
    assert_rows(initial_df, [("t1", 1, "A", 1, None), ("t2", 1, "X", 1, None)])
    updated_df = apply_batch(
        "2", make_update(4, "t1", 5, "B"), make_update(5, "t2", 1, None)
    )
    assert_rows(
        updated_df,
        [("t1", 1, "A", 1, 5), ("t1", 2, "B", 5, 9), ("t1", 3, "A", 9, None)],
    )


def test_upsert_resumes_from_first_uncommitted_batch(spark, awkward, tmp_path):
    catalog = open_catalog(spark, awkward)
    ratings = CurrentRatings(spark, str(tmp_path))
    ratings.start(catalog["title_ratings"])
    ratings.apply(*next(iter(split_by_arrival(catalog["rating_updates"]).items())))
    existing_files = set(tmp_path.glob("commit_no=*/*.parquet"))
    resumed_df = queries.upsert_ratings(spark, awkward, str(tmp_path))
    assert_matches_sql(resumed_df, "upsert_ratings", awkward)
    assert existing_files < set(tmp_path.glob("commit_no=*/*.parquet"))
    assert len(list(tmp_path.glob("commit_no=*"))) == 4


def test_refresh_writes_only_affected_seasons(spark, awkward, tmp_path):
    catalog = open_catalog(spark, awkward)
    star = derive_from_catalog(catalog, "fact_series_performance", "dim_episode")
    snapshot = SeasonSnapshot(spark, str(tmp_path))
    snapshot.start(star["fact_series_performance"], catalog["title_ratings"])
    first, second = split_by_hash(catalog["rating_updates"], ("update_id",), count=2)
    for label, batch_df in [
        ("b", second),
        ("a", first),
        ("again", catalog["rating_updates"]),
    ]:
        snapshot.apply(label, batch_df, star["dim_episode"], catalog["title_basics"])
    assert_matches_sql(snapshot.read(), "refresh_series_performance", awkward)
    refreshed_rows = (
        run_reference_sql("refresh_series_performance", awkward)
        .filter("refreshed")
        .fetchall()
    )
    assert_rows(snapshot.table.changes("again"), refreshed_rows)


def test_cascade_deletes_leaves_no_new_orphans_and_never_overwrites_input(
    spark, awkward, tmp_path
):
    catalog = open_catalog(spark, awkward)
    with pytest.raises(ValueError):
        cascade_deletes(catalog, f"file://{awkward}/")
    for _ in range(2):
        assert_matches_sql(
            cascade_deletes(catalog, str(tmp_path)), "cascade_title_deletes", awkward
        )
    output_catalog = open_catalog(spark, str(tmp_path))
    deleted_ids = {
        row.tconst
        for row in catalog["title_basics"]
        .subtract(output_catalog["title_basics"])
        .collect()
    }
    assert deleted_ids
    for name, columns in CASCADE_COLUMNS.items():
        rows = catalog[name].collect()
        assert_rows(
            output_catalog[name],
            [row for row in rows if deleted_ids.isdisjoint(row[c] for c in columns)],
        )
