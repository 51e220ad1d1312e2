"""Test that the collaboration report avoids recomputation and handles edge-case rows."""

from __future__ import annotations

import pytest

from reelmart.operators.pairs import CooccurrenceCounts
from reelmart.plans import reports
from reelmart.plans.queries import collaboration_report
from reelmart.warehouse.views import StarViews
from tests.support import (
    assert_matches_sql,
    assert_rows,
    count_spark_jobs,
    write_catalog,
)


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_output_is_written_and_counted_in_one_job(spark, tmp_path, file_format):
    views = StarViews(spark, str(tmp_path))
    outputs = {
        "numbers": reports.ReportOutput(lambda _: spark.range(10), "id", file_format)
    }
    assert (
        count_spark_jobs(
            spark, lambda: reports._write_outputs(views, str(tmp_path), outputs)
        )
        == 1
    )


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_control_totals_for_sorted_null_and_empty_outputs(spark, tmp_path, file_format):
    numbers_df = spark.range(1_000).selectExpr("id", "nullif(id % 4, 0) AS rest")
    queries = {
        "sorted": lambda _: numbers_df.orderBy("rest"),
        "nulls": lambda _: numbers_df.filter("rest IS NULL"),
        "empty": lambda _: numbers_df.filter("rest > 3").orderBy("rest"),
    }
    outputs = {
        name: reports.ReportOutput(query, "rest", file_format)
        for name, query in queries.items()
    }
    summary_df = reports._write_outputs(
        StarViews(spark, str(tmp_path)), str(tmp_path), outputs
    )
    expected = [("sorted", 1_000, 1_500), ("nulls", 250, 0), ("empty", 0, 0)]
    assert_rows(summary_df.drop("file_format"), expected)


def test_pairs_by_label_does_not_recompute_group_sizes(spark):
    members_df = spark.range(20).selectExpr(
        "id % 3 AS title", "array('A') AS genres", "id AS person"
    )
    cooccurrences = CooccurrenceCounts(
        members_df, "title", "person", details=["genres"]
    )
    assert count_spark_jobs(spark, lambda: cooccurrences.pairs_by_label("genres")) == 0


def test_genre_counts_per_person_are_computed_once(spark, awkward, written_plans):
    written_plans.clear()
    summary_df = collaboration_report(spark, awkward)
    assert sum("posexplode(genre_names" in plan for plan in written_plans) == 1
    assert_matches_sql(summary_df, "collaboration_report", awkward)


def test_report_handles_null_unknown_duplicate_and_genreless_people(spark, tmp_path):
    genres = {"t1": "A,B", "t2": "A", "t3": None}
    casts = {"t1": ["n1", "n2", "n2", None], "t2": ["n1", "n3"], "t3": ["n4"]}
    names = [("n1", "Ann"), ("n1", None), ("n2", "Bo")]
    tables = {
        "title_basics": [
            (t, "tvSeries", "", "", 0, "2010", None, None, genres[t]) for t in genres
        ],
        "name_basics": [(*person, None, None, "actor", None) for person in names],
        "title_principals": [
            (title, ordering, person, "actor", None, None)
            for title, cast in casts.items()
            for ordering, person in enumerate(cast)
        ],
    }
    summary_df = collaboration_report(spark, write_catalog(tmp_path, tables))
    assert_rows(
        summary_df.drop("file_format"),
        [
            ("top_collaborations_by_genre", 6, 6, 5),
            ("genre_specialization", 5, 11, 5),
            ("participation_intensity", 5, 7, 5),
            ("collaborations_by_genre", 6, 6, 5),
            ("genre_collaboration_stats", 2, 3, 5),
            ("person_collaboration_summary", 4, 9, 5),
            ("top_collaboration_pairs", 4, 6, 5),
        ],
    )
