"""Market analytics on the season snapshot.

Each season is counted once, except in genre breakdowns, where it is counted once per genre of its
series. Averages weight all seasons equally and exclude unrated seasons.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number

from reelmart.functions.bands import LONGEVITIES, SEASON_LENGTHS, TV_ERAS, band, decade
from reelmart.functions.measures import mean_rating
from reelmart.operators.frames import create_literal_df
from reelmart.operators.joins import join_lookup
from reelmart.operators.ranking import top_n, with_previous
from reelmart.operators.regression import fit_linear
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import TableFolder
from reelmart.warehouse.dimensions import FIRST_SERIES_YEAR, season_key
from reelmart.warehouse.views import Views

MODEL_FEATURES = ("sk_season", "num_episodes", "series_seasons", "years_since_2000")


class TooManyColumnsError(ValueError):
    """Raised when a pivot would exceed ``spark.sql.pivotMaxValues`` columns."""


def _avg_rating() -> Column:
    return mean_rating("rating_tenths").alias("avg_rating")


def _by_genre(seasons: DataFrame) -> DataFrame:
    return seasons.selectExpr("*", "posexplode(genre_names) AS (genre_no, genre_nm)")


def _series_totals(seasons: DataFrame, *series_cols: str) -> DataFrame:
    """Pre-aggregate sums and counts per series so that season averages can be rolled up."""
    return seasons.groupBy("sk_title", *series_cols).agg(
        expr("sum(total_votes) AS total_votes"),
        expr("count(*) AS seasons"),
        expr("sum(num_episodes) AS num_episodes"),
        expr("sum(rating_tenths) AS tenths"),
        expr("count(rating_tenths) AS rated"),
        expr("sum(stddev_hundredths) AS hundredths"),
        expr("count(stddev_hundredths) AS with_stddev"),
    )


def _merged_avg_rating() -> Column:
    return expr("try_divide(sum(tenths), 10 * sum(rated)) AS avg_rating")


def season_rating_trend(views: Views, max_season: int = 20) -> DataFrame:
    """Return the average rating by season number, with a linear trend to measure decline."""
    avg_ratings = (
        views.seasons.filter(col("sk_season") <= max_season)
        .filter("rating_tenths IS NOT NULL")
        .groupBy("sk_season")
        .agg(count("*").alias("rated_seasons"), _avg_rating())
    )
    return avg_ratings.selectExpr(
        "*",
        "regr_slope(avg_rating, sk_season) OVER () AS trend_slope",
        "regr_intercept(avg_rating, sk_season) OVER () AS trend_intercept",
    )


def _top_series_by_votes(seasons: DataFrame, limit: int) -> DataFrame:
    totals = _series_totals(seasons, "primary_title").select(
        "sk_title", "primary_title", "total_votes", "seasons", "num_episodes"
    )
    return top_n(totals, [desc("total_votes"), "sk_title"], limit)


def top_voted_series(views: Views, limit: int = 10) -> DataFrame:
    """Return the top series by total episode votes."""
    return _top_series_by_votes(views.seasons, limit)


def top_series_season_curves(views: Views, limit: int = 50) -> DataFrame:
    """Return season ratings and season-over-season changes for the most-voted series."""
    seasons = materialize(views.seasons)
    top_series = _top_series_by_votes(seasons, limit).selectExpr(
        "sk_title", "rank_no AS series_rank"
    )
    lagged_seasons = with_previous(
        seasons.join(top_series, "sk_title"), ["sk_title"], "sk_season", "rating_tenths"
    )
    return lagged_seasons.selectExpr(
        "series_rank",
        "sk_title",
        "primary_title",
        "sk_season",
        "rating_tenths / 10 AS avg_rating",
        "(rating_tenths - previous.rating_tenths) / 10 AS rating_change",
    )


def largest_season_drop(views: Views) -> DataFrame:
    """Return each series' largest drop between consecutive rated seasons (earliest on ties)."""
    rated_seasons = materialize(
        views.seasons.filter("rating_tenths IS NOT NULL").select(
            "sk_title", "primary_title", "sk_season", "rating_tenths"
        )
    )
    change_expr = "rating_tenths - previous.rating_tenths AS change"
    largest_drops = (
        with_previous(rated_seasons, ["sk_title"], "sk_season", "rating_tenths")
        .filter("rating_tenths < previous.rating_tenths")
        .groupBy("sk_title", "primary_title")
        .agg(
            expr(
                f"min(struct({change_expr}, sk_season, rating_tenths, previous)) AS fall"
            )
        )
    )
    return largest_drops.selectExpr(
        "sk_title",
        "primary_title",
        "fall.previous.sk_season AS from_season",
        "fall.sk_season AS to_season",
        "fall.previous.rating_tenths / 10 AS from_rating",
        "fall.rating_tenths / 10 AS to_rating",
        "-fall.change / 10 AS rating_drop",
    )


def genre_year_heatmap(
    views: Views, max_year: int = 2021, num_top_genres: int = 5
) -> DataFrame:
    """Average season ratings by release year and genre, and flag the top genres by season count."""
    genre_year_stats = (
        _by_genre(views.seasons.filter(col("start_year") <= max_year))
        .groupBy(col("start_year").alias("year"), "genre_nm")
        .agg(count("*").alias("seasons"), _avg_rating())
    )
    materialized_stats = materialize(genre_year_stats)
    season_counts = materialized_stats.groupBy("genre_nm").agg(
        F.sum("seasons").alias("volume")
    )
    top_genres = top_n(season_counts, [desc("volume"), "genre_nm"], num_top_genres)
    return materialized_stats.join(top_genres, "genre_nm", "left").selectExpr(
        *genre_year_stats.columns, "volume IS NOT NULL AS is_top_genre"
    )


def genre_year_matrix(heatmap: DataFrame) -> DataFrame:
    """Pivot the heatmap ratings to one row per year and one column per genre.

    Column names are case-insensitive, so empty or colliding genre names are suffixed with their
    position. Like any pivot, this fails above ``spark.sql.pivotMaxValues`` columns.
    """
    max_values = int(heatmap.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    genre_rows = (
        heatmap.select("genre_nm").distinct().orderBy("genre_nm").take(max_values + 1)
    )
    if len(genre_rows) > max_values:
        raise TooManyColumnsError(
            f"more than {max_values} genres: raise spark.sql.pivotMaxValues"
        )
    genres = [row.genre_nm for row in genre_rows]
    if not genres:
        return heatmap.select("year")
    name_counts = Counter(name.lower() for name in ["", "year", *genres])
    genre_cols = [
        name if name_counts[name.lower()] == 1 else f"{name},{position}"
        for position, name in enumerate(genres, start=1)
    ]
    matrix = heatmap.groupBy("year").pivot("genre_nm", genres).agg(F.max("avg_rating"))
    return matrix.toDF("year", *genre_cols)


def genre_decade_dominance(views: Views) -> DataFrame:
    """Return each genre's share of series, rank and average season rating by decade."""
    genre_decade_stats = (
        _by_genre(_series_totals(views.seasons, "start_year", "genre_names"))
        .groupBy(decade("start_year").alias("decade"), "genre_nm")
        .agg(
            count("*").alias("series_count"),
            expr("count_if(genre_no = 0) AS own_series"),
            _merged_avg_rating(),
        )
    )
    decade_window = Window.partitionBy("decade")
    rank = row_number().over(decade_window.orderBy(desc("series_count"), "genre_nm"))
    return genre_decade_stats.select(
        "decade",
        "genre_nm",
        "series_count",
        (col("series_count") / F.sum("own_series").over(decade_window)).alias(
            "series_share"
        ),
        "avg_rating",
        rank.alias("rank_no"),
    )


def consistency_by_longevity(views: Views) -> DataFrame:
    """Return the average season rating and average standard deviation by series longevity band."""
    return (
        _series_totals(views.seasons)
        .groupBy(band("seasons", LONGEVITIES).alias("longevity"))
        .agg(
            count("*").alias("series_count"),
            F.sum("seasons").alias("seasons"),
            _merged_avg_rating(),
            expr("try_divide(sum(hundredths), 100 * sum(with_stddev)) AS avg_stddev"),
        )
    )


def engagement_by_year(views: Views) -> DataFrame:
    """Return total votes and average season rating by release year, labeled with the TV era."""
    return (
        _series_totals(views.seasons, "start_year")
        .groupBy(
            col("start_year").alias("year"), band("start_year", TV_ERAS).alias("tv_era")
        )
        .agg(
            count("*").alias("series_count"),
            F.sum("total_votes").alias("total_votes"),
            _merged_avg_rating(),
        )
    )


def season_length_impact(views: Views) -> DataFrame:
    """Return the average season rating and average standard deviation by episode count band."""
    return views.seasons.groupBy(
        band("num_episodes", SEASON_LENGTHS).alias("season_length")
    ).agg(
        count("*").alias("seasons"),
        _avg_rating(),
        expr(
            "try_divide(sum(stddev_hundredths), 100 * count(stddev_hundredths)) AS avg_stddev"
        ),
    )


def weighted_genre_totals(views: Views) -> DataFrame:
    """Sum votes, episodes and runtime by genre, allocated equally across each series' genres."""
    return (
        _by_genre(views.timed_seasons)
        .groupBy("genre_nm")
        .agg(
            expr("sum(total_votes) AS unweighted_votes"),
            expr("sum(total_votes / size(genre_names)) AS weighted_votes"),
            expr("sum(num_episodes / size(genre_names)) AS weighted_episodes"),
            expr("sum(total_runtime_min / size(genre_names)) AS weighted_runtime_min"),
        )
    )


def season_rating_model(views: Views, gold: TableFolder) -> DataFrame:
    """Fit a linear regression on :data:`MODEL_FEATURES` and score each rated season.

    The coefficients are written to the ``season_rating_coefficients`` table in ``gold``.
    """
    seasons = materialize(
        views.seasons.selectExpr(
            "sk_title",
            "sk_season",
            "num_episodes",
            f"start_year - {FIRST_SERIES_YEAR} AS years_since_2000",
            "rating_tenths / 10 AS avg_rating",
        )
    )
    season_counts = seasons.groupBy("sk_title").agg(count("*").alias("series_seasons"))
    rated_seasons = join_lookup(
        seasons.filter("avg_rating IS NOT NULL"), season_counts, ["sk_title"]
    )
    model = fit_linear(rated_seasons, MODEL_FEATURES, "avg_rating")
    terms = [("intercept", model.intercept), *model.coefficients.items()]
    gold.write(
        "season_rating_coefficients",
        create_literal_df(
            gold.spark, terms, "term string, coefficient double"
        ).coalesce(1),
    )
    return rated_seasons.select(
        season_key().alias("sk_season_id"),
        "avg_rating",
        model.prediction().alias("predicted_rating"),
    )
