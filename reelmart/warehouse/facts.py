"""The three fact tables: participations, episode ratings and season snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, explode_outer, expr

from reelmart.functions.measures import rounded_quotient, stddev_hundredths, to_tenths
from reelmart.functions.text import parse_numeric_text
from reelmart.operators.joins import get_hot_keys, join_lookup
from reelmart.warehouse.dimensions import LAST_YEAR, season_key, time_key


def fact_participations(
    dim_roles: DataFrame,
    dim_title: DataFrame,
    dim_person: DataFrame,
    bridge_kwn_titles: DataFrame,
    title_principals: DataFrame,
) -> DataFrame:
    """Build the factless fact table: one row per role, enriched with names and group keys.

    ``title_principals`` is used only to detect hot title and person keys for salting.
    """
    hot_title_keys, hot_person_keys = (
        get_hot_keys(title_principals, column) for column in ("tconst", "nconst")
    )
    # Joining known titles as an array avoids an extra shuffle of the roles. Each person's array
    # is bounded because it comes from one source row.
    known_titles_agg = expr(
        "collect_list(struct(sk_title, sk_kwn_title_group)) AS known"
    )
    known_titles = bridge_kwn_titles.groupBy("sk_person").agg(known_titles_agg)
    people = dim_person.join(known_titles, "sk_person", "full")
    matching_group_keys = expr(
        "filter(known, title -> title.sk_title = sk_title).sk_kwn_title_group"
    )
    roles_with_people = join_lookup(
        dim_roles.drop("title_type"), people, ["sk_person"], "left", hot_person_keys
    )
    roles_with_groups = roles_with_people.withColumn(
        "sk_kwn_title_group", explode_outer(matching_group_keys)
    )
    enriched_roles = join_lookup(
        roles_with_groups,
        dim_title,
        ["sk_title"],
        "left",
        hot_title_keys,
        row_key="sk_role",
    )
    return enriched_roles.selectExpr(
        "sk_person",
        "primary_name",
        "sk_title",
        "title_type",
        "primary_title",
        "runtime_minutes",
        "sk_genre_group",
        "sk_role",
        "category",
        "job",
        "characters",
        "sk_profession_group",
        "sk_kwn_title_group",
        "1 AS participation_count",
    )


def select_professional_credits(
    title_principals: DataFrame, professions: DataFrame
) -> DataFrame:
    """Return credits whose category matches ``professions.profession_nm``, including duplicates."""
    credits = title_principals.selectExpr(
        "tconst AS sk_episode", "nconst AS sk_person", "category AS profession_nm"
    )
    return credits.join(professions, "profession_nm")


def build_episode_participants(
    title_principals: DataFrame,
    episodes: DataFrame,
    dim_title: DataFrame,
    dim_profession: DataFrame,
    measures: Sequence[str] = (),
) -> DataFrame:
    """Return the ``fact_ratings`` keys and episode ``measures`` for each credit on ``episodes``."""
    enriched_episodes = join_lookup(episodes, dim_title, ["sk_title"], "left")
    credits = select_professional_credits(title_principals, dim_profession)
    hot_keys = get_hot_keys(title_principals, "tconst")
    return join_lookup(credits, enriched_episodes, ["sk_episode"], hot=hot_keys).select(
        "sk_episode", "sk_person", "sk_profession", "sk_genre_group", *measures
    )


def select_episode_ratings(title_ratings: DataFrame) -> DataFrame:
    """Rename and cast the rating columns to match the ``fact_ratings`` schema."""
    return title_ratings.selectExpr(
        "tconst AS sk_episode", "double(average_rating) AS average_rating", "num_votes"
    )


def with_ratings(episodes: DataFrame, title_ratings: DataFrame) -> DataFrame:
    """Join episodes to their ratings, dropping unrated episodes."""
    return episodes.join(select_episode_ratings(title_ratings), "sk_episode")


def fact_ratings(
    title_principals: DataFrame,
    title_ratings: DataFrame,
    dim_episode: DataFrame,
    dim_title: DataFrame,
    dim_profession: DataFrame,
) -> DataFrame:
    """Build the rating fact table, with one row per credit on a rated episode.

    Do not sum ``num_votes``: it is repeated for every credit on an episode.
    """
    rated_episodes = with_ratings(dim_episode, title_ratings)
    measures = ["average_rating", "num_votes"]
    return build_episode_participants(
        title_principals, rated_episodes, dim_title, dim_profession, measures
    )


def aggregate_season_metrics(
    episodes: DataFrame, title_ratings: DataFrame, title_basics: DataFrame | None = None
) -> DataFrame:
    """Aggregate episode metrics by ``sk_title`` and ``sk_season``.

    The mean rating is rounded to ``rating_tenths`` and the standard deviation to
    ``stddev_hundredths``. Runtime requires a join with all titles, so it is computed only when
    ``title_basics`` is provided.
    """
    episode_key = col("tconst").alias("sk_episode")
    rating_tenths = to_tenths("average_rating").alias("tenths")
    ratings = title_ratings.select(episode_key, rating_tenths, "num_votes")
    season_episodes = episodes.filter("sk_season IS NOT NULL")
    runtime_aggs = []
    if title_basics is not None:
        runtimes = title_basics.select(
            episode_key, parse_numeric_text("runtime_minutes").alias("minutes")
        )
        season_episodes = season_episodes.join(runtimes, "sk_episode", "left")
        runtime_aggs = [expr("coalesce(sum(minutes), 0) AS total_runtime_min")]
    season_metrics = (
        season_episodes.join(ratings, "sk_episode", "left")
        .groupBy("sk_title", "sk_season")
        .agg(
            expr("count(*) AS num_episodes"),
            *runtime_aggs,
            expr("coalesce(sum(num_votes), 0) AS total_votes"),
            expr("max(tenths) / 10 AS rating_max"),
            expr("min(tenths) / 10 AS rating_min"),
            expr("count(tenths) AS rated"),
            expr("sum(tenths) AS total"),
            expr("sum(tenths * tenths) AS squares"),
        )
    )
    rating_count = col("rated")
    rating_sum = col("total")
    sum_of_squares = col("squares")
    rounded_stats = {
        "rating_tenths": rounded_quotient(rating_sum, rating_count),
        "stddev_hundredths": stddev_hundredths(
            rating_count, rating_sum, sum_of_squares
        ),
    }
    return season_metrics.withColumns(rounded_stats).drop("rated", "total", "squares")


def snapshot_columns() -> list[Column | str]:
    """Return the snapshot columns to select from season metrics joined with time and genre keys."""
    return [
        "sk_title",
        season_key().alias("sk_season_id"),
        "sk_time",
        "sk_genre",
        "num_episodes",
        "total_runtime_min",
        "total_votes",
        expr("rating_tenths / 10 AS avg_rating"),
        "rating_max",
        "rating_min",
        expr("stddev_hundredths / 100 AS stddev_rating"),
    ]


def fact_series_performance(
    title_basics: DataFrame,
    title_ratings: DataFrame,
    series: DataFrame,
    dim_episode: DataFrame,
    dim_genres: DataFrame,
) -> DataFrame:
    """Build the periodic snapshot, repeating each season's unweighted metrics per series genre."""
    dimension_keys = (
        series.filter(f"start_year <= {LAST_YEAR}")
        .select(
            "sk_title",
            time_key("start_year").alias("sk_time"),
            explode("genre_names").alias("genre_nm"),
        )
        .join(dim_genres, "genre_nm")
    )
    season_metrics = aggregate_season_metrics(dim_episode, title_ratings, title_basics)
    return season_metrics.join(dimension_keys, "sk_title").select(*snapshot_columns())
