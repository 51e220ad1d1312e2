"""Career activity over time. Participations are attributed to the series' start year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, desc, expr

from reelmart.functions.bands import decade
from reelmart.functions.measures import rounded_ratio
from reelmart.operators.distributions import quantile, with_running_counts
from reelmart.operators.ranking import top_n
from reelmart.warehouse.views import Views


def _participations_by_person_decade(views: Views) -> DataFrame:
    return views.participations.groupBy(
        "sk_person", decade("start_year").alias("decade")
    ).agg(F.sum("participation_count").alias("participations"))


def _get_career_stats(views: Views) -> DataFrame:
    """Return each person's peak decade (earliest on ties), first and last decades, and span."""
    career_stats = (
        _participations_by_person_decade(views)
        .groupBy("sk_person")
        .agg(
            expr("min(struct(-participations, decade)).decade AS peak_decade"),
            F.max("participations").alias("participations_in_decade"),
            F.min("decade").alias("first_decade"),
            F.max("decade").alias("last_decade"),
        )
    )
    return career_stats.selectExpr("*", "last_decade - first_decade AS career_span")


def decade_activity(views: Views) -> DataFrame:
    """Return distinct participants and total and per-person participations for each decade."""
    person_count = count("*")
    total = F.sum("participations")
    return (
        _participations_by_person_decade(views)
        .groupBy("decade")
        .agg(
            person_count.alias("unique_participants"),
            total.alias("total_participations"),
            rounded_ratio(total, person_count, 2).alias(
                "avg_participations_per_person"
            ),
        )
    )


def new_entrants_per_decade(views: Views) -> DataFrame:
    """Count people by the decade in which their first series started."""
    entrants = views.participations.groupBy("sk_person").agg(
        F.min("start_year").alias("entry")
    )
    return entrants.groupBy(decade("entry").alias("entry_decade")).agg(
        count("*").alias("new_entrants")
    )


def career_peak(views: Views, limit: int = 25) -> DataFrame:
    """Return the top people by participations in a single decade, with their career spans."""
    ranked = top_n(
        _get_career_stats(views), [desc("participations_in_decade"), "sk_person"], limit
    )
    return ranked.join(views.people, "sk_person", "left").select(
        "rank_no",
        "sk_person",
        "primary_name",
        "peak_decade",
        "participations_in_decade",
        "first_decade",
        "last_decade",
        "career_span",
    )


def career_distributions(views: Views) -> DataFrame:
    """Count people by career span and by peak decade, in long format."""
    measures = _get_career_stats(views).unpivot(
        [], ["career_span", "peak_decade"], "measure_name", "measure_value"
    )
    return measures.groupBy("measure_name", "measure_value").agg(
        count("*").alias("people")
    )


def career_summary(views: Views) -> DataFrame:
    """Return one row with the mean, median and maximum career span and the modal peak decade."""
    counts = (
        _get_career_stats(views)
        .groupBy("career_span", "peak_decade")
        .agg(count("*").alias("n"))
    )
    peak_counts = counts.withColumn(
        "peaking", F.sum("n").over(Window.partitionBy("peak_decade"))
    )
    return with_running_counts(peak_counts, [], "career_span", "n").agg(
        expr("coalesce(sum(n), 0) AS people"),
        expr("sum(career_span * n) / sum(n) AS avg_span"),
        quantile("career_span", 0.5).alias("median_span"),
        F.max("career_span").alias("max_span"),
        expr("min(struct(-peaking, peak_decade)).peak_decade AS modal_peak_decade"),
    )


def people_vs_series_by_year(views: Views) -> DataFrame:
    """Count series and the distinct people credited on them by series start year."""
    series_counts = views.series.groupBy("start_year").agg(
        count("*").alias("series_count")
    )
    participant_counts = views.participations.groupBy("start_year").agg(
        count_distinct("sk_person").alias("people")
    )
    return series_counts.join(participant_counts, "start_year", "left").selectExpr(
        "start_year AS year",
        "series_count",
        "coalesce(people, 0) AS unique_participants",
    )


def intensity_by_entry_year(views: Views) -> DataFrame:
    """Compute the average number of series per active year for each entry-year cohort."""
    person_stats = (
        views.casts("start_year")
        .groupBy("sk_person")
        .agg(
            F.min("start_year").alias("entry_year"),
            count("*").alias("titles"),
            expr("max(start_year) - min(start_year) + 1 AS years_active"),
        )
    )
    return person_stats.groupBy("entry_year").agg(
        count("*").alias("people"),
        avg("titles").alias("avg_titles"),
        avg("years_active").alias("avg_years_active"),
        expr("avg(titles / years_active) AS avg_intensity"),
    )
