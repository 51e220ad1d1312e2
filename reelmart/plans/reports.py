"""Silver to gold: the participation, collaboration and market reports.

Each report overwrites its outputs and returns one summary row per output. The row count and control
total are collected during the write, so consumers can reconcile the data they receive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, desc, expr

from reelmart.analytics import (
    careers,
    collaboration,
    participation,
    ratings,
    seasons,
    specialization,
)
from reelmart.concurrency import run_concurrently
from reelmart.operators.frames import create_literal_df
from reelmart.plans.build import get_completed_build_id
from reelmart.sources.csv_files import write_csv
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import IncompleteTableError, TableFolder
from reelmart.warehouse.views import StarViews, Views

# Silver tables read by the reports, excluding their upstream dependencies.
PEOPLE_TABLES = ("fact_participations", "bridge_genres")
MARKET_TABLES = (
    "fact_ratings",
    "fact_series_performance",
    "dim_season",
    "dim_person",
    "bridge_genres",
)


class ReportOutput(NamedTuple):
    """A gold dataset: the analysis that produces it and the column summed for its control total."""

    analysis: Callable[[Views], DataFrame]
    control: str
    file_format: str = "parquet"


PARTICIPATION_OUTPUTS = {
    "active_film_participants": ReportOutput(
        participation.top_active_known_titles, "total_participations"
    ),
    "long_runtime_title": ReportOutput(
        participation.runtime_leaders, "total_runtime_minutes"
    ),
    "strongest_collaborations": ReportOutput(
        collaboration.strongest_collaborations, "shared_titles_count"
    ),
    "decades_participant_activity": ReportOutput(
        careers.decade_activity, "total_participations"
    ),
    "new_entrants_per_decade": ReportOutput(
        careers.new_entrants_per_decade, "new_entrants"
    ),
    "career_peak_by_decade": ReportOutput(
        careers.career_peak, "participations_in_decade"
    ),
}

MARKET_OUTPUTS = {
    "season_rating_trend": ReportOutput(seasons.season_rating_trend, "rated_seasons"),
    "genre_year_heatmap": ReportOutput(seasons.genre_year_heatmap, "seasons"),
    "consistency_by_longevity": ReportOutput(
        seasons.consistency_by_longevity, "series_count"
    ),
    "engagement_by_year": ReportOutput(seasons.engagement_by_year, "total_votes"),
    "top_voted_series": ReportOutput(seasons.top_voted_series, "total_votes"),
    "season_length_impact": ReportOutput(seasons.season_length_impact, "seasons"),
    "rating_by_genre": ReportOutput(ratings.rating_by_genre, "unique_episodes"),
    "genre_vote_share": ReportOutput(ratings.genre_vote_share, "corrected_votes"),
    "top_rated_people": ReportOutput(ratings.top_rated_people, "corrected_votes"),
    "episode_fatigue": ReportOutput(ratings.episode_fatigue, "unique_episodes"),
}


@contextmanager
def _open_consistent_views(
    spark: SparkSession, silver_dir: str, tables: Sequence[str]
) -> Iterator[StarViews]:
    """Yield views of a completed build, raising on exit if another build has since started."""
    build_id = get_completed_build_id(spark, silver_dir, tables)
    yield StarViews(spark, silver_dir)
    if get_completed_build_id(spark, silver_dir) != build_id:
        raise IncompleteTableError(f"{silver_dir} was rebuilt during the report")


def _write_outputs(
    views: StarViews, gold_dir: str, outputs: Mapping[str, ReportOutput]
) -> DataFrame:
    gold = TableFolder(views.silver.spark, gold_dir)

    def write_output(name: str) -> tuple[str, str, int, int]:
        analysis, control_column, file_format = outputs[name]
        metrics = Observation()
        # Keep observe() last: a later sort would sample the rows and double-count them.
        output_df = analysis(views).observe(
            metrics,
            count("*").alias("rows"),
            expr(f"coalesce(sum({control_column}), 0) AS total"),
        )
        if file_format == "csv":
            write_csv(output_df, gold.root, name)
        else:
            gold.write(name, output_df)
        return name, file_format, metrics.get["rows"], metrics.get["total"]

    return create_literal_df(
        gold.spark,
        run_concurrently(gold.spark, write_output, outputs).values(),
        "output_name string, file_format string, row_count bigint, control_total bigint",
    )


def write_participation_report(
    spark: SparkSession, silver_dir: str, gold_dir: str
) -> DataFrame:
    """Write the gold tables for activity, runtime, collaborations and careers."""
    with _open_consistent_views(spark, silver_dir, PEOPLE_TABLES) as views:
        return _write_outputs(views, gold_dir, PARTICIPATION_OUTPUTS).drop(
            "file_format"
        )


def write_market_report(
    spark: SparkSession, silver_dir: str, gold_dir: str
) -> DataFrame:
    """Write the gold tables for the fatigue, genre, engagement and talent dashboards."""
    with _open_consistent_views(spark, silver_dir, MARKET_TABLES) as views:
        return _write_outputs(views, gold_dir, MARKET_OUTPUTS).drop("file_format")


def write_collaboration_report(
    spark: SparkSession, silver_dir: str, gold_dir: str
) -> DataFrame:
    """Write the gold tables and CSV exports for collaboration and specialisation.

    The returned summary includes the participant count and is also saved as ``run_summary``.
    """
    with _open_consistent_views(spark, silver_dir, PEOPLE_TABLES) as views:
        network = collaboration.GenreCollaborations(views).stored()
        totals_df = materialize(specialization.person_totals(views))

        def make_csv_output(
            df: DataFrame, control_column: str, *order_by: Column | str
        ) -> ReportOutput:
            return ReportOutput(lambda _: df.orderBy(*order_by), control_column, "csv")

        pair_key = ("person1_id", "person2_id")
        shared_titles_column = "shared_titles_count"
        strength_column = "total_collab_strength"
        outputs = {
            "top_collaborations_by_genre": ReportOutput(
                lambda _: network.strongest(), shared_titles_column
            ),
            "genre_specialization": ReportOutput(
                partial(specialization.genre_specialization, totals=totals_df),
                "participation_count",
            ),
            "participation_intensity": ReportOutput(
                partial(specialization.participation_intensity, totals=totals_df),
                "total_titles",
            ),
            "collaborations_by_genre": make_csv_output(
                network.pairs(),
                shared_titles_column,
                "genre",
                desc(shared_titles_column),
                *pair_key,
            ),
            "genre_collaboration_stats": make_csv_output(
                network.statistics(), "pairs_count", desc("max_shared_titles"), "genre"
            ),
            "person_collaboration_summary": make_csv_output(
                network.people(), strength_column, desc(strength_column), "person_id"
            ),
            "top_collaboration_pairs": make_csv_output(
                network.across_genres(min_genres=1),
                "total_collabs",
                desc("total_collabs"),
                *pair_key,
            ),
        }
        participant_count = (
            views.casts_with_genres.select("sk_person").distinct().count()
        )
        summary_df = _write_outputs(views, gold_dir, outputs).selectExpr(
            "*", f"{participant_count}L AS participants"
        )
        return TableFolder(spark, gold_dir).write("run_summary", summary_df.coalesce(1))
