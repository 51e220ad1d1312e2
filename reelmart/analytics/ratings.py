"""Episode rating analytics.

The rating fact table has one row per episode credit. Average ratings are computed at that grain,
so episodes with more credits have more weight. *Corrected* votes count each episode once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    row_number,
    try_divide,
    xxhash64,
)

from reelmart.functions.measures import mean_rating
from reelmart.operators.joins import join_lookup
from reelmart.operators.ranking import top_n_per_group, with_previous
from reelmart.operators.regression import fit_trend_lines
from reelmart.sources.scratch import materialize
from reelmart.warehouse.views import CatalogViews, Views

HIGH_VOTE_THRESHOLD = 50_000

# 2^14 HyperLogLog registers give a 0.8% standard error, so a 5% error is six standard deviations.
_SKETCH_BITS = 14


def _aggregate_episode_measures(
    episodes: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate rating measures by ``group_cols``. Expects one row per episode in each group."""
    return episodes.groupBy(*group_cols).agg(
        F.sum("fact_rows").alias("fact_rows"),
        mean_rating("rating_tenths", "fact_rows").alias("avg_rating"),
        F.sum("num_votes").alias("corrected_votes"),
        count("*").alias("unique_episodes"),
    )


def _by_genre(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "explode(genre_names) AS genre_nm")


def series_rating_measures(views: Views) -> DataFrame:
    """Return the average rating, corrected votes and episode count for each series."""
    return _aggregate_episode_measures(
        views.credited_episodes, ["sk_title", "primary_title"]
    )


def rating_by_genre(views: Views) -> DataFrame:
    """Return the average rating, corrected votes, and episode and series counts by genre."""
    return (
        _by_genre(views.credited_episodes)
        .groupBy("genre_nm")
        .agg(
            mean_rating("rating_tenths", "fact_rows").alias("avg_rating"),
            F.sum("num_votes").alias("corrected_votes"),
            count("*").alias("unique_episodes"),
            count_distinct("sk_title").alias("series_count"),
        )
    )


def genre_vote_share(views: Views) -> DataFrame:
    """Return each genre's vote share and rank by series release year."""
    genre_year_votes = (
        _by_genre(views.credited_episodes)
        .groupBy(col("start_year").alias("year"), "genre_nm")
        .agg(F.sum("num_votes").alias("corrected_votes"))
    )
    year_window = Window.partitionBy("year")
    return genre_year_votes.withColumns(
        {
            "vote_share": try_divide(
                "corrected_votes", F.sum("corrected_votes").over(year_window)
            ),
            "rank_no": row_number().over(
                year_window.orderBy(desc("corrected_votes"), "genre_nm")
            ),
        }
    )


def top_rated_people(
    views: Views, limit: int = 10, min_votes: int = 100_000
) -> DataFrame:
    """Return the top-rated people per profession with at least ``min_votes`` corrected votes.

    As in the person dimension, names are populated only for people with a series-level credit.
    """
    person_keys = ["profession_nm", "sk_person"]
    episodes = views.episode_credits.groupBy(
        *person_keys, "sk_episode", "rating_tenths", "num_votes"
    )
    people = _aggregate_episode_measures(
        episodes.agg(count("*").alias("fact_rows")), person_keys
    )
    eligible = people.filter(col("corrected_votes") >= min_votes)
    order_by = [desc("avg_rating"), "sk_person"]
    top_people = materialize(
        top_n_per_group(eligible, ["profession_nm"], order_by, limit)
    )
    names = views.credited_people(among=top_people.select("sk_person"))
    return top_people.join(names, "sk_person", "left").select(
        "profession_nm",
        "rank_no",
        "sk_person",
        "primary_name",
        "avg_rating",
        "corrected_votes",
        "unique_episodes",
    )


def episode_fatigue(
    views: Views, vote_threshold: int = HIGH_VOTE_THRESHOLD
) -> DataFrame:
    """Return the average rating and drop from peak by episode number, for high-vote episodes."""
    episodes = views.credited_episodes.filter(col("num_votes") > vote_threshold)
    avg_ratings = materialize(
        _aggregate_episode_measures(
            episodes.filter("episode_num IS NOT NULL"), ["episode_num"]
        )
    )
    peak_rating = avg_ratings.select(F.max("avg_rating")).scalar()
    return with_previous(avg_ratings, [], "episode_num", "avg_rating").select(
        "episode_num",
        "unique_episodes",
        "avg_rating",
        expr("avg_rating - previous.avg_rating AS change_from_previous"),
        (peak_rating - col("avg_rating")).alias("drop_from_peak"),
    )


def series_decline_point(
    views: CatalogViews, vote_threshold: int = HIGH_VOTE_THRESHOLD, drop_tenths: int = 2
) -> DataFrame:
    """Return each series' peak episode and the first episode of its sustained decline.

    From that episode on, every rating is at least ``drop_tenths`` below the peak. Only numbered
    episodes above ``vote_threshold`` are included. The decline starts right after the last episode
    near the peak, so aggregations can find it without sorting a whole series in a single task.
    """
    episodes = materialize(
        views.rated_episodes.filter(col("num_votes") > vote_threshold)
        .dropna(subset=["sk_season", "episode_num"])
        .selectExpr(
            "sk_title",
            "rating_tenths",
            "struct(sk_season, episode_num, sk_episode, rating_tenths) AS episode",
        )
    )
    # Each series has at most one row per rating value, which bounds the window partition size.
    rating_groups = episodes.groupBy("sk_title", "rating_tenths").agg(
        F.min("episode").alias("earliest"),
        F.max("episode").alias("latest"),
        expr(
            "max(rating_tenths) OVER (PARTITION BY sk_title) - rating_tenths AS below_peak"
        ),
    )
    peaks = rating_groups.groupBy("sk_title").agg(
        expr("min(earliest) FILTER (WHERE below_peak = 0) AS peak"),
        expr(f"max(latest) FILTER (WHERE below_peak < {drop_tenths}) AS last_high"),
    )
    declines = (
        join_lookup(episodes, peaks, ["sk_title"])
        .groupBy("sk_title", "peak")
        .agg(expr("min(episode) FILTER (WHERE episode > last_high) AS decline"))
    )
    return declines.selectExpr(
        "sk_title",
        "peak.sk_episode AS peak_episode",
        "peak.rating_tenths / 10 AS peak_rating",
        "decline.sk_episode AS decline_episode",
        "decline.sk_season AS decline_season",
        "decline.episode_num AS decline_episode_num",
        "decline.rating_tenths / 10 AS decline_rating",
    )


def episodes_vs_rating(views: Views) -> DataFrame:
    """Regress series rating on episode count, overall and per genre."""
    genre_scopes = (
        "transform(coalesce(genre_names, array()), name -> concat('genre:', name))"
    )
    observations = _aggregate_episode_measures(
        views.credited_episodes, ["sk_title", "genre_names"]
    ).selectExpr("*", f"explode(array_prepend({genre_scopes}, 'all')) AS scope")
    return fit_trend_lines(
        observations, "scope", "unique_episodes", "avg_rating", "series_count"
    )


def approx_reach_by_genre_year(views: Views) -> DataFrame:
    """Return approximate distinct counts of people and episodes by genre and release year.

    Shuffles fixed-size HyperLogLog sketches instead of the raw IDs.
    """
    estimates = [
        hll_sketch_estimate(hll_sketch_agg(xxhash64(column), _SKETCH_BITS)).alias(name)
        for name, column in (
            ("approx_people", "sk_person"),
            ("approx_episodes", "sk_episode"),
        )
    ]
    return (
        _by_genre(views.episode_credits)
        .groupBy("genre_nm", col("start_year").alias("year"))
        .agg(count("*").alias("fact_rows"), *estimates)
    )


def approx_vote_quantiles(
    views: CatalogViews,
    percentiles: Sequence[int] = (25, 50, 75, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate episode vote quantiles by genre, with relative rank error at most 1 / accuracy."""
    probabilities = [pct / 100 for pct in percentiles]
    genre_stats = (
        _by_genre(views.rated_episodes)
        .groupBy("genre_nm")
        .agg(
            count("*").alias("episodes"),
            F.min("num_votes").alias("min_votes"),
            F.max("num_votes").alias("max_votes"),
            percentile_approx("num_votes", probabilities, accuracy).alias("quantiles"),
        )
    )
    quantile_cols = {
        f"votes_p{pct}": col("quantiles")[i] for i, pct in enumerate(percentiles)
    }
    return genre_stats.withColumns(quantile_cols).drop("quantiles")
