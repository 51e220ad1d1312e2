"""Weighted many-to-many bridge tables. Weights sum to 1 per series or per person."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, explode

from reelmart.functions.text import split_distinct_items
from reelmart.operators.numbering import with_surrogate_key
from reelmart.sources.scratch import materialize


def _explode_with_weights(
    df: DataFrame, array_column: str, item_column: str, weight_column: str
) -> DataFrame:
    """Explode ``array_column`` into one row per element, each weighted by 1 / array size."""
    weighted_df = df.selectExpr("*", f"1 / size({array_column}) AS {weight_column}")
    return weighted_df.selectExpr("*", f"explode({array_column}) AS {item_column}")


def bridge_genres(
    series: DataFrame, dim_title: DataFrame, dim_genres: DataFrame
) -> DataFrame:
    """Build the genre bridge, with one row per credited series and genre."""
    genre_groups = dim_title.filter("sk_genre_group IS NOT NULL").select(
        "sk_title", "sk_genre_group"
    )
    credited_series = series.join(genre_groups, "sk_title")
    return (
        _explode_with_weights(
            credited_series, "genre_names", "genre_nm", "weight_factor_gen"
        )
        .join(dim_genres, "genre_nm")
        .select("sk_title", "sk_genre", "sk_genre_group", "weight_factor_gen")
    )


def bridge_profession_group(
    name_basics: DataFrame, dim_person: DataFrame, dim_profession: DataFrame
) -> DataFrame:
    """Build the profession bridge, with one row per profession of each person in ``dim_person``."""
    person_professions = name_basics.select(
        col("nconst").alias("sk_person"),
        split_distinct_items("primary_profession").alias("professions"),
    )
    credited_people = person_professions.join(dim_person, "sk_person")
    return (
        _explode_with_weights(
            credited_people, "professions", "profession_nm", "weight_factor_prf"
        )
        .join(dim_profession, "profession_nm")
        .select(
            "sk_person", "sk_profession", "sk_profession_group", "weight_factor_prf"
        )
    )


def known_for(name_basics: DataFrame) -> DataFrame:
    """Explode known-for titles into (``sk_title``, ``sk_person``) pairs, credited or not."""
    return name_basics.select(
        explode(split_distinct_items("known_for_titles")).alias("sk_title"),
        col("nconst").alias("sk_person"),
    )


def bridge_kwn_titles(name_basics: DataFrame, dim_filter: DataFrame) -> DataFrame:
    """Return one row per person and series that they are both known for and credited on.

    Partitions are sorted by person so that lookups on the stored table can skip most of each file.
    """
    credited_titles = known_for(name_basics).join(
        dim_filter, ["sk_title", "sk_person"], "left_semi"
    )
    known_titles = materialize(credited_titles)
    title_keys = known_titles.select("sk_title").distinct()
    title_groups = with_surrogate_key(
        title_keys, "sk_title", "sk_kwn_title_group", "kwn_t_grp_"
    )
    # A person's rows come from a list in one source row, which bounds the window partition size.
    weight = 1 / count("*").over(Window.partitionBy("sk_person"))
    return (
        known_titles.join(title_groups, "sk_title")
        .withColumn("weighting_factor_grp", weight)
        .sortWithinPartitions("sk_person")
    )
