"""Dimension tables of the star schema.

The warehouse covers *series*: non-adult television series that started in 2000 or later. A
series is *credited* if someone has a credit on the series itself rather than on its episodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr

from reelmart.functions.bands import PERIODS, TV_ERAS, band, decade
from reelmart.functions.text import (
    parse_character_names,
    split_distinct_items,
    parse_numeric_text,
)
from reelmart.operators.frames import number_copies
from reelmart.operators.joins import get_hot_keys, join_lookup, prefilter_by_lookup
from reelmart.operators.numbering import with_surrogate_key

SERIES_TYPE = "tvSeries"
FIRST_SERIES_YEAR = 2000

# Inclusive year range of the time dimension.
FIRST_YEAR = 1900
LAST_YEAR = 2030

_TITLE_TYPE_EXPR = f"'{SERIES_TYPE}' AS title_type"


def is_series() -> Column:
    """Return a predicate matching the ``title_basics`` rows in scope for the warehouse."""
    is_recent = parse_numeric_text("start_year") >= FIRST_SERIES_YEAR
    return expr(f"title_type = '{SERIES_TYPE}' AND is_adult = 0") & is_recent


def time_key(year_column: str) -> Column:
    """Derive ``sk_time`` from a year column."""
    return col(year_column) - (FIRST_YEAR - 1)


def season_key() -> Column:
    """Derive ``sk_season_id`` from ``sk_title`` and ``sk_season``."""
    return expr("concat(sk_title, '_s', string(sk_season))")


def select_series(title_basics: DataFrame) -> DataFrame:
    """Return one row per series, with parsed numeric columns and a ``genre_names`` array."""
    numeric_columns = ("start_year", "end_year", "runtime_minutes")
    return title_basics.filter(is_series()).select(
        col("tconst").alias("sk_title"),
        "title_type",
        "primary_title",
        "original_title",
        *[parse_numeric_text(name).alias(name) for name in numeric_columns],
        split_distinct_items("genres").alias("genre_names"),
    )


def series_credits(
    title_principals: DataFrame, series: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return series-level credits, including duplicates. An ``inner`` join adds series columns."""
    credits = prefilter_by_lookup(select_credits(title_principals), series, "sk_title")
    return join_lookup(
        credits, series, ["sk_title"], how, get_hot_keys(title_principals, "tconst")
    )


def select_credits(title_principals: DataFrame) -> DataFrame:
    """Return all credits, with the ID columns renamed to the warehouse key names."""
    return title_principals.withColumnsRenamed(
        {"tconst": "sk_title", "nconst": "sk_person"}
    )


def episodes(title_episode: DataFrame) -> DataFrame:
    """Return the episodes of all titles, with parsed season and episode numbers."""
    return title_episode.select(
        col("tconst").alias("sk_episode"),
        col("parent_tconst").alias("sk_title"),
        parse_numeric_text("season_number").alias("sk_season"),
        parse_numeric_text("episode_number").alias("episode_num"),
    )


def select_professionals(name_basics: DataFrame) -> DataFrame:
    """Return the name, birth year and death year of each person with a profession."""
    return name_basics.filter("primary_profession IS NOT NULL").selectExpr(
        "nconst AS sk_person", "primary_name", "birth_year", "death_year"
    )


def select_profession_names(name_basics: DataFrame) -> DataFrame:
    """Return the distinct profession names across all people."""
    profession_name = explode(split_distinct_items("primary_profession"))
    return name_basics.select(profession_name.alias("profession_nm")).distinct()


def dim_filter(series_credits: DataFrame) -> DataFrame:
    """Build the master filter, with one row per series and credited person."""
    title_person_pairs = series_credits.select("sk_title", "sk_person").distinct()
    return title_person_pairs.selectExpr(
        "sk_title", _TITLE_TYPE_EXPR, "0 AS is_adult", "sk_person"
    )


def dim_genres(series: DataFrame) -> DataFrame:
    """Build the genre dimension from all series, assigning surrogate keys in name order."""
    genre_names = series.selectExpr("explode(genre_names) AS genre_nm").distinct()
    return with_surrogate_key(genre_names, "genre_nm", "sk_genre", "gen_")


def dim_profession(name_basics: DataFrame) -> DataFrame:
    """Build the profession dimension from all people, assigning surrogate keys in name order."""
    profession_names = select_profession_names(name_basics)
    return with_surrogate_key(
        profession_names, "profession_nm", "sk_profession", "prf_"
    )


def dim_title(series: DataFrame, dim_filter: DataFrame) -> DataFrame:
    """Build the title dimension, with one row per series.

    Genre group keys are generated over all series with genres, but are null for uncredited series.
    """
    series_with_genres = series.filter("genre_names IS NOT NULL").select("sk_title")
    genre_groups = with_surrogate_key(
        series_with_genres, "sk_title", "sk_genre_group", "g_grp_"
    )
    credited_groups = genre_groups.join(
        dim_filter.select("sk_title").distinct(), "sk_title", "left_semi"
    )
    return series.drop("genre_names").join(credited_groups, "sk_title", "left")


def dim_person(name_basics: DataFrame, dim_filter: DataFrame) -> DataFrame:
    """Build the person dimension from people with a profession and a series credit.

    Profession group keys are generated before uncredited people are filtered out.
    """
    people = select_professionals(name_basics)
    people_with_keys = with_surrogate_key(
        people, "sk_person", "sk_profession_group", "p_grp_"
    )
    return people_with_keys.join(
        dim_filter.select("sk_person").distinct(), "sk_person", "left_semi"
    )


def dim_roles(series_credits: DataFrame) -> DataFrame:
    """Build the role dimension, with one row per character in a series credit.

    ``char_rank`` keeps incrementing across duplicate credits.
    """
    roles = (
        number_copies(series_credits, "copy_no")
        .withColumn("names", parse_character_names("character_list"))
        .selectExpr("*", "size(names) AS listed")
        .selectExpr("*", "posexplode_outer(names) AS (place, characters)")
        .selectExpr("*", "int(copy_no * listed + place + 1) AS char_rank")
    )
    return roles.selectExpr(
        "concat_ws('_', sk_person, sk_title, string(ordering_no), string(char_rank)) AS sk_role",
        "sk_person",
        "sk_title",
        _TITLE_TYPE_EXPR,
        "category",
        "job",
        "characters",
        "char_rank",
    )


def dim_episode(title_episode: DataFrame, dim_filter: DataFrame) -> DataFrame:
    """Build the episode dimension, restricted to credited series."""
    credited_series = dim_filter.select("sk_title").distinct()
    hot_keys = get_hot_keys(title_episode, "parent_tconst")
    matched_episodes = join_lookup(
        episodes(title_episode), credited_series, ["sk_title"], "left_semi", hot_keys
    )
    return matched_episodes.select("sk_episode", "sk_title", "sk_season", "episode_num")


def dim_season(dim_episode: DataFrame) -> DataFrame:
    """Build the season dimension, with one row per series and season number."""
    seasons = (
        dim_episode.filter("sk_season IS NOT NULL")
        .select("sk_title", "sk_season")
        .distinct()
    )
    return seasons.select(season_key().alias("sk_season_id"), "sk_title", "sk_season")


def dim_time(spark: SparkSession) -> DataFrame:
    """Build the time dimension: one row per year, with its decade, television era and period."""
    years = spark.range(FIRST_YEAR, LAST_YEAR + 1, numPartitions=1).selectExpr(
        "int(id) AS year"
    )
    return years.select(
        time_key("year").alias("sk_time"),
        "year",
        decade("year").alias("decade"),
        band("year", TV_ERAS).alias("tv_era"),
        band("year", PERIODS).alias("period"),
    )
