"""Pairwise collaboration analyses. A pair's strength is its number of shared series."""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    desc,
    explode,
    explode_outer,
    expr,
    size,
    when,
)

from reelmart.functions.measures import rounded_ratio
from reelmart.operators.distributions import histogram, quantile, with_running_counts
from reelmart.operators.joins import get_hot_keys, join_lookup
from reelmart.operators.pairs import ExplicitPairCounts, CooccurrenceCounts
from reelmart.operators.ranking import top_n
from reelmart.sources.scratch import materialize
from reelmart.warehouse.views import Views

_PAIR_COLUMNS = {
    "member1": "person1_id",
    "member2": "person2_id",
    "shared": "shared_titles_count",
}


class ChartLimits(NamedTuple):
    """Maximum number of genres, and of pairs per genre, shown in a chart."""

    genres: int
    pairs: int


CHART_LIMITS = {
    "network": ChartLimits(genres=4, pairs=15),
    "bars": ChartLimits(genres=6, pairs=8),
}
BAR_LABEL_LENGTH = 15


def shared_series(views: Views) -> CooccurrenceCounts:
    """Return co-occurrence counts of people in series, regardless of genre."""
    return CooccurrenceCounts(views.casts(), "sk_title", "sk_person")


def genre_casts(views: Views) -> DataFrame:
    """Explode series casts into one row per ``genre``, series and person."""
    return views.casts_with_genres.selectExpr(
        "explode(genre_names) AS genre", "sk_title", "sk_person"
    )


def _with_names(views: Views, pairs: DataFrame) -> DataFrame:
    named = views.with_name(
        pairs.withColumnsRenamed(_PAIR_COLUMNS), "person1_id", "person1_name"
    )
    return views.with_name(named, "person2_id", "person2_name")


def _select_with_pair_names(pairs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and explode the ``names1`` and ``names2`` arrays into name columns."""
    with_name1 = pairs.selectExpr(
        *columns, "explode_outer(names1) AS person1_name", "names2"
    )
    with_names = with_name1.withColumn("person2_name", explode_outer("names2")).drop(
        "names2"
    )
    return with_names.withColumnsRenamed(_PAIR_COLUMNS)


def strongest_collaborations(views: Views, limit: int = 30) -> DataFrame:
    """Return the top pairs by number of shared series."""
    return _with_names(views, shared_series(views).strongest(limit))


def high_impact_collaborations(views: Views, min_votes: int = 100_000) -> DataFrame:
    """Return pairs whose shared episodes total at least ``min_votes``, with their mean rating."""
    detail_cols = ["sk_title", "num_votes", "rating_tenths"]
    credits = materialize(
        views.episode_credits.select("sk_episode", "sk_person", *detail_cols)
    )
    # Each person's vote total is an upper bound for their pairs, so most people can be pruned.
    totals = credits.groupBy("sk_person").agg(
        expr("sum(greatest(num_votes, 0D)) AS votes")
    )
    candidates = totals.filter(col("votes") >= min_votes)
    hot_keys = get_hot_keys(credits, "sk_person")
    eligible = join_lookup(
        credits, candidates, ["sk_person"], "left_semi", hot_keys
    ).distinct()
    cooccurrences = CooccurrenceCounts(
        eligible, "sk_episode", "sk_person", details=detail_cols
    )
    per_series = (
        cooccurrences.meetings_that_matter(minor=f"num_votes < {min_votes}")
        .groupBy("member1", "member2", "sk_title")
        .agg(
            count("*").alias("episodes"),
            F.sum("num_votes").alias("votes"),
            F.sum("rating_tenths").alias("tenths"),
        )
    )
    pairs = per_series.groupBy("member1", "member2").agg(
        F.sum("episodes").alias("shared_episodes"),
        count("*").alias("shared_series"),
        F.sum("votes").alias("corrected_votes"),
        expr("sum(tenths) / (10 * sum(episodes)) AS avg_rating"),
    )
    return pairs.filter(col("corrected_votes") >= min_votes).withColumnsRenamed(
        _PAIR_COLUMNS
    )


class GenreCollaborations:
    """Queries over the per-genre collaboration networks."""

    def __init__(self, views: Views) -> None:
        self._views = views

    @cached_property
    def _shared(self) -> CooccurrenceCounts | ExplicitPairCounts:
        return CooccurrenceCounts(
            genre_casts(self._views), "sk_title", "sk_person", ["genre"]
        )

    @cached_property
    def _partners(self) -> DataFrame:
        """One row per pair, with both name arrays and per-genre shared series ``counts``.

        Names are joined before pair generation because there are far fewer cast rows than pairs.
        """
        casts = self._views.casts_with_genres.dropna()
        named_casts = self._views.with_name_list(casts).selectExpr(
            "sk_title",
            "array_distinct(genre_names) AS genres",
            "struct(sk_person AS id, names) AS person",
        )
        cooccurrences = CooccurrenceCounts(
            named_casts, "sk_title", "person", details=["genres"]
        )
        return cooccurrences.pairs_by_label("genres").selectExpr(
            "member1.id AS member1",
            "member2.id AS member2",
            "member1.names AS names1",
            "member2.names AS names2",
            "counts",
        )

    def _by_genre(self) -> DataFrame:
        return self._partners.selectExpr("*", "inline(counts) AS (genre, shared)")

    def stored(self) -> GenreCollaborations:
        """Materialize all pairs once, for callers that need the pairs and several summaries."""
        self._partners = materialize(self._partners)
        self._shared = ExplicitPairCounts(
            self._by_genre().select("genre", *_PAIR_COLUMNS), ["genre"]
        )
        return self

    def pairs(self) -> DataFrame:
        """Return the number of shared series for every genre and pair."""
        return _select_with_pair_names(self._by_genre(), "genre", *_PAIR_COLUMNS)

    def strongest(self, limit: int = 5) -> DataFrame:
        """Return the top pairs per genre by number of shared series."""
        top_pairs = self._shared.strongest(limit).select(
            "genre", "rank_no", *_PAIR_COLUMNS
        )
        return _with_names(self._views, top_pairs)

    @cached_property
    def _strengths(self) -> DataFrame:
        return with_running_counts(
            self._shared.frequencies(), ["genre"], "shared", "pairs"
        )

    def statistics(self) -> DataFrame:
        """Return the pair count and the mean, median and maximum pair strength per genre."""
        pair_count = F.sum("pairs")
        return self._strengths.groupBy("genre").agg(
            pair_count.alias("pairs_count"),
            rounded_ratio(expr("sum(shared * pairs)"), pair_count, 2).alias(
                "avg_shared_titles"
            ),
            quantile("shared", 0.5).alias("median_shared_titles"),
            F.max("shared").alias("max_shared_titles"),
        )

    def boxplot(self, limit: int = 8) -> DataFrame:
        """Return the five-number summary of pair strength for the top genres by pair count."""
        genre_stats = self._strengths.groupBy("genre").agg(
            F.sum("pairs").alias("pairs_count"),
            F.min("shared").alias("min_shared"),
            quantile("shared", 0.25).alias("q1_shared"),
            quantile("shared", 0.5).alias("median_shared"),
            quantile("shared", 0.75).alias("q3_shared"),
            F.max("shared").alias("max_shared"),
        )
        return genre_stats.orderBy(desc("pairs_count"), "genre").limit(limit)

    def histogram(self, bins: int = 30) -> DataFrame:
        """Return a histogram of pair strength across all genres."""
        bin_counts = histogram(self._shared.frequencies(), "shared", "pairs", bins)
        return bin_counts.withColumnRenamed("pairs", "pairs_count")

    def chart_edges(self) -> DataFrame:
        """Return labelled top pairs of the top genres for each chart in :data:`CHART_LIMITS`."""
        counts = (
            self._shared.frequencies()
            .groupBy("genre")
            .agg(F.sum("pairs").alias("pairs"))
        )
        max_genres, max_pairs = map(max, zip(*CHART_LIMITS.values()))
        top_genres = top_n(
            counts, [desc("pairs"), "genre"], max_genres, rank="genre_rank"
        )
        chart_exprs = [
            when(
                (col("genre_rank") <= chart.genres) & (col("rank_no") <= chart.pairs),
                name,
            )
            for name, chart in CHART_LIMITS.items()
        ]
        edges = _with_names(
            self._views, self._shared.strongest(max_pairs).join(top_genres, "genre")
        )
        return edges.withColumn(
            "chart", explode(array_compact(array(*chart_exprs)))
        ).select(
            "chart",
            "genre",
            "rank_no",
            *_PAIR_COLUMNS.values(),
            _chart_label("person1").alias("person1_label"),
            _chart_label("person2").alias("person2_label"),
        )

    def people(self) -> DataFrame:
        """Return each person's total strength and pair count, counting a partner once per genre."""
        totals = self._shared.member_totals().withColumnRenamed("member", "person_id")
        return self._views.with_name(totals, "person_id", "person_name").selectExpr(
            "person_id",
            "person_name",
            "strength AS total_collab_strength",
            "pairs AS num_unique_pairs",
        )

    def across_genres(self, min_genres: int = 2) -> DataFrame:
        """Return pairs that collaborate in at least ``min_genres`` genres, with the genre list."""
        return _select_with_pair_names(
            self._partners.filter(size("counts") >= min_genres),
            "member1",
            "member2",
            "bigint(size(counts)) AS total_collabs",
            "bigint(size(counts)) AS num_genres",
            "array_join(sort_array(counts.label), ',') AS genres",
        )

    def summary(self) -> DataFrame:
        """Return one row with the genre, pair, collaboration and participant counts."""
        participant_count = self._views.participations.select(
            count_distinct("sk_person")
        )
        totals = self._shared.frequencies().agg(
            count_distinct("genre").alias("genres"),
            expr("coalesce(sum(pairs), 0) AS genre_pairs"),
            expr("coalesce(sum(shared * pairs), 0) AS collaborations"),
        )
        return totals.withColumn("participants", participant_count.scalar())


def _chart_label(prefix: str) -> Column:
    name_expr = f"nullif({prefix}_name, '')"
    return expr(
        f"if(chart = 'bars', coalesce(left({name_expr}, {BAR_LABEL_LENGTH}), 'Unknown'),"
        f" coalesce({name_expr}, concat('ID:', {prefix}_id)))"
    )
