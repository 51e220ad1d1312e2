"""Genre specialization metrics per person. Each series counts in full toward all of its genres."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, desc, expr, when

from reelmart.operators.ranking import top_n, top_n_per_group
from reelmart.operators.regression import fit_trend_lines
from reelmart.warehouse.views import Views


def _explode_cast_genres(views: Views) -> DataFrame:
    return views.casts_with_genres.selectExpr(
        "sk_person", "sk_title", "posexplode(genre_names) AS (genre_no, genre_nm)"
    )


def _titles_per_genre(views: Views) -> DataFrame:
    """Count series by person and genre. ``own_titles`` counts each under its first genre only."""
    return (
        _explode_cast_genres(views)
        .groupBy("sk_person", "genre_nm")
        .agg(
            count("*").alias("title_count"),
            expr("count_if(genre_no = 0) AS own_titles"),
        )
    )


def person_title_genres(views: Views) -> DataFrame:
    """Return one row per person, series and genre."""
    return views.with_name(
        _explode_cast_genres(views).drop("genre_no"), "sk_person", "primary_name"
    )


def top_people_by_genre(views: Views, limit: int = 10) -> DataFrame:
    """Return the top people in each genre by distinct series count."""
    order_by = [desc("title_count"), "sk_person"]
    return (
        top_n_per_group(_titles_per_genre(views), ["genre_nm"], order_by, limit)
        .join(views.people, "sk_person", "left")
        .select("genre_nm", "rank_no", "sk_person", "primary_name", "title_count")
    )


def genre_diversity(views: Views, limit: int = 20) -> DataFrame:
    """Return the top people by distinct genre count."""
    people = (
        views.participations.selectExpr(
            "sk_person", "participation_count", "explode(genre_names) AS genre_nm"
        )
        .groupBy("sk_person")
        .agg(
            count_distinct("genre_nm").alias("distinct_genres_count"),
            F.sum("participation_count").alias("participation_count"),
        )
    )
    top_people = top_n(people, [desc("distinct_genres_count"), "sk_person"], limit)
    return top_people.join(views.people, "sk_person", "left").select(
        "rank_no",
        "sk_person",
        "primary_name",
        "birth_year",
        "death_year",
        "distinct_genres_count",
        "participation_count",
    )


def genre_concentration(views: Views, *extra_aggs: Column) -> DataFrame:
    """Compute each person's genre Herfindahl index: 1 for one genre, lower when more diverse.

    Any ``extra_aggs`` are computed over the person's genres in the same aggregation.
    """
    return (
        _titles_per_genre(views)
        .groupBy("sk_person")
        .agg(
            count("*").alias("num_genres"),
            F.sum("title_count").alias("participation_count"),
            expr("sum(pow(title_count, 2)) / pow(sum(title_count), 2) AS herfindahl"),
            expr("min(struct(-title_count, genre_nm)).genre_nm AS top_genre"),
            *extra_aggs,
        )
    )


def person_totals(views: Views) -> DataFrame:
    """Count the genres, series-genre pairs and distinct series for each person."""
    people = genre_concentration(views, F.sum("own_titles").alias("total_titles"))
    return people.select(
        "sk_person", "num_genres", "participation_count", "total_titles"
    )


def concentration_vs_activity(views: Views) -> DataFrame:
    """Regress the Herfindahl index on participation count, overall and by a person's top genre."""
    observations = genre_concentration(views).selectExpr(
        "*", "explode(array('all', concat('genre:', top_genre))) AS scope"
    )
    return fit_trend_lines(
        observations, "scope", "participation_count", "herfindahl", "people"
    )


def genre_specialization(
    views: Views,
    limit: int = 10,
    specialist_threshold: int = 2,
    generalist_threshold: int = 10,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return the top specialists and generalists by participation count.

    Specialists have at most ``specialist_threshold`` genres; generalists have more than
    ``generalist_threshold``. Pass ``totals`` to reuse a materialized :func:`person_totals` result.
    """
    people = person_totals(views) if totals is None else totals
    num_genres = col("num_genres")
    profile = when(num_genres <= specialist_threshold, "specialist").when(
        num_genres > generalist_threshold, "generalist"
    )
    classified_people = people.withColumn("profile", profile).filter(
        "profile IS NOT NULL"
    )
    order_by = [desc("participation_count"), "sk_person"]
    top_people = top_n_per_group(classified_people, ["profile"], order_by, limit)
    return views.with_name(top_people, "sk_person", "person_name").select(
        "profile",
        "rank_no",
        "sk_person",
        "person_name",
        "num_genres",
        "participation_count",
        expr("participation_count / num_genres AS intensity"),
        people.select(avg("num_genres")).scalar().alias("overall_avg_genres"),
    )


def participation_intensity(views: Views, totals: DataFrame | None = None) -> DataFrame:
    """Return each person's series count, distinct genre count and series per genre.

    Series without genres are excluded. Pass ``totals`` to reuse a materialized
    :func:`person_totals` result.
    """
    people = person_totals(views) if totals is None else totals
    return views.with_name(people, "sk_person", "person_name").selectExpr(
        "sk_person",
        "person_name",
        "total_titles",
        "num_genres AS unique_genres",
        "total_titles / num_genres AS avg_titles_per_genre",
    )
