"""Participation analyses by person, runtime, role and known-for title.

A *participation* is one character in one credit on a series. All rankings break ties by
ascending ID so that results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr, inline, lit

from reelmart.operators.joins import get_hot_keys, join_lookup, with_size_stats
from reelmart.operators.ranking import top_n, top_n_per_group
from reelmart.operators.regression import fit_trend_lines
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import TableFolder
from reelmart.warehouse.views import Views

_PERSON_DETAILS = ("primary_name", "birth_year", "death_year")


def _sum_participations_by(
    df: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    return df.groupBy(*group_cols).agg(F.sum("participation_count").alias(output_col))


def participations_by_type(views: Views) -> DataFrame:
    """Count participations per title type."""
    return _sum_participations_by(
        views.participations, ["title_type"], "participations"
    )


def top_active_people(views: Views, limit: int = 10) -> DataFrame:
    """Return the top people by participations per title type, with the total for that type."""
    person_counts = _sum_participations_by(
        views.participations, ["title_type", "sk_person"], "total_participations"
    )
    type_totals = person_counts.groupBy("title_type").agg(
        F.sum("total_participations").alias("type_participations")
    )
    order_by = [desc("total_participations"), "sk_person"]
    return (
        top_n_per_group(person_counts, ["title_type"], order_by, limit)
        .join(type_totals, "title_type")
        .join(views.people, "sk_person", "left")
        .select(
            "title_type",
            "rank_no",
            "sk_person",
            "total_participations",
            "type_participations",
            *_PERSON_DETAILS,
        )
    )


def _participations_per_series(views: Views, *series_cols: str) -> DataFrame:
    """Count ``participations`` per person and series, flagging known-for titles as ``is_known``."""
    keys = ["sk_title", "sk_person"]
    counts = _sum_participations_by(
        views.participations, [*keys, *series_cols], "participations"
    )
    return counts.join(views.known_for.withColumn("is_known", lit(True)), keys, "left")


def top_active_known_titles(views: Views, limit: int = 10) -> DataFrame:
    """Return the known-for series of the most active people, excluding null titles."""
    # The collect_list size is bounded because known-for titles come from a single source row.
    collect_titles_expr = "collect_list(struct(sk_title, title_type, primary_title))"
    person_stats = (
        _participations_per_series(views, "title_type", "primary_title")
        .groupBy("sk_person")
        .agg(
            expr("sum(participations) AS total_participations"),
            expr(
                f"{collect_titles_expr} FILTER (WHERE is_known AND primary_title IS NOT NULL) AS known"
            ),
        )
    )
    top_people = person_stats.orderBy(desc("total_participations"), "sk_person").limit(
        limit
    )
    return top_people.join(views.people, "sk_person", "left").select(
        "sk_person", *_PERSON_DETAILS, "total_participations", inline("known")
    )


def top_credited_by_type(
    catalog: TableFolder,
    title_types: Sequence[str] = ("movie", "tvSeries"),
    limit: int = 10,
) -> DataFrame:
    """Return the top people by credit count per title type, across the full catalog."""
    filtered_titles = catalog["title_basics"].filter(
        col("title_type").isin(*title_types)
    )
    titles = with_size_stats(filtered_titles.select("tconst", "title_type"))
    credits = catalog["title_principals"]
    counts = (
        join_lookup(credits, titles, ["tconst"], hot=get_hot_keys(credits, "tconst"))
        .selectExpr("title_type", "nconst AS sk_person", "tconst", "ordering_no")
        .groupBy("title_type", "sk_person", "tconst")
        .agg(count_distinct("ordering_no").alias("credits"))
        .groupBy("title_type", "sk_person")
        .agg(F.sum("credits").alias("credit_count"), count("*").alias("title_count"))
    )
    names = catalog["name_basics"].selectExpr("nconst AS sk_person", "primary_name")
    return (
        top_n_per_group(
            counts, ["title_type"], [desc("credit_count"), "sk_person"], limit
        )
        .join(names, "sk_person", "left")
        .select(
            "title_type",
            "rank_no",
            "sk_person",
            "credit_count",
            "title_count",
            "primary_name",
        )
    )


def runtime_leaders(views: Views, limit: int = 20) -> DataFrame:
    """Return the top people by total runtime across participations, with their longest series."""
    longest_first = "runtime_minutes IS NULL, -runtime_minutes, sk_title"
    totals = views.participations.groupBy("sk_person").agg(
        expr(
            "coalesce(sum(bigint(runtime_minutes) * participation_count), 0)"
            " AS total_runtime_minutes"
        ),
        expr("sum(participation_count) AS participation_count"),
        expr(
            f"min(struct({longest_first}, primary_title, runtime_minutes)) AS longest"
        ),
    )
    return (
        top_n(totals, [desc("total_runtime_minutes"), "sk_person"], limit)
        .join(views.people, "sk_person", "left")
        .select(
            "rank_no",
            "sk_person",
            *_PERSON_DETAILS,
            "total_runtime_minutes",
            "participation_count",
            "longest.sk_title",
            "longest.primary_title",
            "longest.runtime_minutes",
        )
    )


def _count_known_titles_and_participations(views: Views) -> DataFrame:
    return (
        _participations_per_series(views)
        .groupBy("sk_person")
        .agg(
            count("is_known").alias("known_title_count"),
            F.sum("participations").alias("actual_participation_count"),
        )
        .filter("known_title_count > 0")
    )


def _top_by_known_titles(person_counts: DataFrame, limit: int) -> DataFrame:
    return top_n(person_counts, [desc("known_title_count"), "sk_person"], limit)


def known_title_leaders(views: Views, limit: int = 20) -> DataFrame:
    """Return the top people by known-for series count, with their participation counts."""
    top_people = _top_by_known_titles(
        _count_known_titles_and_participations(views), limit
    )
    return top_people.join(views.people, "sk_person", "left").select(
        "rank_no",
        "sk_person",
        "primary_name",
        "known_title_count",
        "actual_participation_count",
    )


def known_vs_actual_trend(views: Views, limit: int = 20) -> DataFrame:
    """Regress known-for series count on participations, overall and for the top ``limit``."""
    person_counts = materialize(_count_known_titles_and_participations(views))
    top_people = _top_by_known_titles(person_counts, limit).drop("rank_no")
    points = person_counts.withColumn("scope", lit("all")).unionByName(
        top_people.withColumn("scope", lit(f"top{limit}"))
    )
    return fit_trend_lines(
        points, "scope", "actual_participation_count", "known_title_count", "people"
    )


def role_totals(views: Views, limit: int = 10) -> DataFrame:
    """Return the top role categories by participation count."""
    roles = views.participations.filter("category IS NOT NULL")
    totals = _sum_participations_by(roles, ["category"], "participations")
    return top_n(totals, [desc("participations"), "category"], limit)


def role_genre_distribution(views: Views) -> DataFrame:
    """Count participations by role category and genre; each counts in full for all its genres."""
    roles = views.participations.filter("category IS NOT NULL").selectExpr(
        "category", "participation_count", "explode(genre_names) AS genre_nm"
    )
    return _sum_participations_by(roles, ["category", "genre_nm"], "participations")


def role_share_by_genre(views: Views) -> DataFrame:
    """Return each genre's most common role category and its percentage of participations."""
    genre_stats = (
        role_genre_distribution(views)
        .groupBy("genre_nm")
        .agg(
            expr("sum(participations) AS participations"),
            expr("min(struct(-participations, category, participations)) AS leader"),
        )
    )
    return genre_stats.selectExpr(
        "genre_nm",
        "participations",
        "leader.category AS top_category",
        "leader.participations AS top_participations",
        "100 * leader.participations / participations AS top_share_pct",
    )
