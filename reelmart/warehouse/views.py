"""Denormalized warehouse views, the only data source that analyses read from.

Views are built either directly from the catalog, for ad hoc queries, or from a stored star schema,
for reports. Both give the same result for every analysis, and Spark prunes unused columns.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, count, expr, size, sort_array

from reelmart.concurrency import once_per_key
from reelmart.functions.measures import to_tenths
from reelmart.functions.text import parse_character_names
from reelmart.operators.joins import get_hot_keys, join_lookup, with_size_stats
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import open_catalog
from reelmart.warehouse import bridges, dimensions, facts
from reelmart.warehouse.star import open_silver


def view(builder: Callable[[Any], DataFrame]) -> property:
    """Create a cached property that is built only once, even under concurrent access."""
    return property(lambda views: views._defined(builder), doc=builder.__doc__)


class Views(ABC):
    """Base class for warehouse views. *Series columns* means all columns of :attr:`series`."""

    def __init__(self) -> None:
        self._defined = once_per_key(lambda builder: builder(self))

    @property
    @abstractmethod
    def series(self) -> DataFrame:
        """All series, with ``sk_title``, ``title_type``, ``primary_title``, ``start_year``,
        ``runtime_minutes`` and, at least for credited series, the ``genre_names`` array.
        """

    @property
    @abstractmethod
    def people(self) -> DataFrame:
        """``sk_person``, ``primary_name``, ``birth_year`` and ``death_year`` of people with a
        profession. Includes at least those credited on a series."""

    @property
    @abstractmethod
    def participations(self) -> DataFrame:
        """Series credits: ``sk_person``, ``category``, series columns and the additive measure
        ``participation_count``, which counts a credit once per character played."""

    @property
    @abstractmethod
    def known_for(self) -> DataFrame:
        """(``sk_person``, ``sk_title``) pairs linking people to their known-for titles. Includes
        at least the known-for series on which the person is credited."""

    @property
    @abstractmethod
    def seasons(self) -> DataFrame:
        """One row per season in the snapshot: ``sk_season``, ``num_episodes``, ``total_votes``,
        ``rating_tenths``, ``stddev_hundredths`` and series columns."""

    @property
    @abstractmethod
    def timed_seasons(self) -> DataFrame:
        """:attr:`seasons` with ``total_runtime_min``, which may require a large join."""

    @property
    @abstractmethod
    def episode_credits(self) -> DataFrame:
        """Rows of the ratings fact table: ``sk_episode``, ``episode_num``, ``sk_person``,
        ``profession_nm``, ``rating_tenths``, ``num_votes`` and series columns."""

    @property
    @abstractmethod
    def credited_episodes(self) -> DataFrame:
        """The ratings fact table at episode grain, so votes can be summed. Has the columns of
        :attr:`episode_credits`, with a ``fact_rows`` count replacing person and profession.
        """

    @property
    @abstractmethod
    def busy_people(self) -> list[str]:
        """Hot person keys, which have enough credits that joins on them are salted."""

    @abstractmethod
    def credited_people(self, among: DataFrame) -> DataFrame:
        """Return :attr:`people` with a series credit in ``among`` (small and materialized)."""

    def casts(self, *series_columns: str) -> DataFrame:
        """Return distinct credited (``sk_title``, ``sk_person``) pairs with ``series_columns``."""
        return self.participations.select(
            "sk_title", "sk_person", *series_columns
        ).distinct()

    @view
    def casts_with_genres(self) -> DataFrame:
        """:meth:`casts` with the ``genre_names`` of each series."""
        return self.casts("genre_names")

    def with_name(self, df: DataFrame, person_col: str, name_col: str) -> DataFrame:
        """Add the name of the person in ``person_col`` as ``name_col``; null if unmatched."""
        names_df = self.people.selectExpr(
            f"sk_person AS {person_col}", f"primary_name AS {name_col}"
        )
        joined_df = join_lookup(df, names_df, [person_col], "left", self.busy_people)
        return joined_df.select(*df.columns, name_col)

    def with_name_list(self, df: DataFrame) -> DataFrame:
        """Add a ``names`` array for each ``sk_person``; null if unmatched.

        A person listed twice yields two elements, whereas :meth:`with_name` would yield two rows.
        """
        names_agg = expr("collect_list(struct(primary_name)).primary_name AS names")
        names_df = self.people.groupBy("sk_person").agg(names_agg)
        return join_lookup(df, names_df, ["sk_person"], "left", self.busy_people)


class CatalogViews(Views):
    """Views over the source tables. Surrogate keys are not needed, so none are generated."""

    def __init__(self, spark: SparkSession, catalog_dir: str) -> None:
        super().__init__()
        self.catalog = open_catalog(spark, catalog_dir)

    @property
    def busy_people(self) -> list[str]:
        return get_hot_keys(self.catalog["title_principals"], "nconst")

    def credited_people(self, among: DataFrame) -> DataFrame:
        credits_df = dimensions.select_credits(self.catalog["title_principals"])
        matched_credits_df = credits_df.join(among, "sk_person", "left_semi").select(
            "sk_title", "sk_person"
        )
        series_credits_df = matched_credits_df.distinct().join(
            self.series, "sk_title", "left_semi"
        )
        people_df = self.people.join(among, "sk_person", "left_semi")
        return people_df.join(
            series_credits_df.select("sk_person").distinct(), "sk_person", "left_semi"
        )

    def _with_series(self, episodes_df: DataFrame) -> DataFrame:
        hot_series_keys = get_hot_keys(self.catalog["title_episode"], "parent_tconst")
        return join_lookup(
            episodes_df, self.credited_series, ["sk_title"], hot=hot_series_keys
        )

    @view
    def series(self) -> DataFrame:
        return with_size_stats(dimensions.select_series(self.catalog["title_basics"]))

    @view
    def credited_series(self) -> DataFrame:
        """Series with at least one series-level credit."""
        credited_titles_df = (
            self.catalog["title_principals"].selectExpr("tconst AS sk_title").distinct()
        )
        return self.series.join(credited_titles_df, "sk_title", "left_semi")

    @view
    def people(self) -> DataFrame:
        return dimensions.select_professionals(self.catalog["name_basics"])

    @view
    def participations(self) -> DataFrame:
        credits_df = dimensions.series_credits(
            self.catalog["title_principals"], self.series, "inner"
        )
        return credits_df.withColumn(
            "participation_count", size(parse_character_names("character_list"))
        )

    @view
    def known_for(self) -> DataFrame:
        return bridges.known_for(self.catalog["name_basics"])

    def _measured_seasons(self, title_basics_df: DataFrame | None) -> DataFrame:
        # Aggregate episodes before the series join so long-running series don't become hot keys.
        episodes_df = dimensions.episodes(self.catalog["title_episode"])
        metrics_df = facts.aggregate_season_metrics(
            episodes_df, self.catalog["title_ratings"], title_basics_df
        )
        snapshot_filter = (
            f"genre_names IS NOT NULL AND start_year <= {dimensions.LAST_YEAR}"
        )
        return metrics_df.join(self.credited_series.filter(snapshot_filter), "sk_title")

    @view
    def seasons(self) -> DataFrame:
        return self._measured_seasons(None)

    @view
    def timed_seasons(self) -> DataFrame:
        return self._measured_seasons(self.catalog["title_basics"])

    @view
    def _all_rated_episodes(self) -> DataFrame:
        episodes_df = dimensions.episodes(self.catalog["title_episode"])
        rated_df = facts.with_ratings(episodes_df, self.catalog["title_ratings"])
        return rated_df.withColumn("rating_tenths", to_tenths("average_rating"))

    @view
    def rated_episodes(self) -> DataFrame:
        """All rated episodes of credited series, including episodes without credits."""
        return self._with_series(self._all_rated_episodes)

    @view
    def _professional_credits(self) -> DataFrame:
        professions_df = with_size_stats(
            dimensions.select_profession_names(self.catalog["name_basics"])
        )
        return facts.select_professional_credits(
            self.catalog["title_principals"], professions_df
        )

    @view
    def episode_credits(self) -> DataFrame:
        hot_keys = get_hot_keys(self.catalog["title_principals"], "tconst")
        return join_lookup(
            self._professional_credits,
            self.rated_episodes,
            ["sk_episode"],
            hot=hot_keys,
        )

    @view
    def credited_episodes(self) -> DataFrame:
        counts_df = self._professional_credits.groupBy("sk_episode").agg(
            count("*").alias("fact_rows")
        )
        return self._with_series(counts_df.join(self._all_rated_episodes, "sk_episode"))


class StarViews(Views):
    """Views over the silver layer. Small views shared by many analyses are materialized once."""

    def __init__(self, spark: SparkSession, silver_dir: str) -> None:
        super().__init__()
        self.silver = open_silver(spark, silver_dir)

    @view
    def series(self) -> DataFrame:
        genres_df = (
            self.silver["bridge_genres"]
            .join(self.silver["dim_genres"], "sk_genre")
            .groupBy("sk_title")
            .agg(sort_array(collect_list("genre_nm")).alias("genre_names"))
        )
        titles_df = self.silver["dim_title"].select(
            "sk_title", "title_type", "primary_title", "start_year", "runtime_minutes"
        )
        return materialize(titles_df.join(genres_df, "sk_title", "left"))

    @view
    def people(self) -> DataFrame:
        return self.silver["dim_person"].drop("sk_profession_group")

    @property
    def busy_people(self) -> list[str]:
        return get_hot_keys(self.silver["fact_participations"], "sk_person")

    def credited_people(self, among: DataFrame) -> DataFrame:
        return self.people.join(among, "sk_person", "left_semi")

    @view
    def participations(self) -> DataFrame:
        participations_df = self.silver["fact_participations"].select(
            "sk_title", "sk_person", "category", "participation_count"
        )
        return join_lookup(
            participations_df,
            self.series,
            ["sk_title"],
            hot=get_hot_keys(participations_df, "sk_title"),
        )

    @view
    def casts_with_genres(self) -> DataFrame:
        return materialize(self.casts("genre_names"))

    @view
    def known_for(self) -> DataFrame:
        return self.silver["bridge_kwn_titles"].select("sk_title", "sk_person")

    @view
    def seasons(self) -> DataFrame:
        deduplicated_df = (
            self.silver["fact_series_performance"].drop("sk_genre").distinct()
        )
        metrics_df = deduplicated_df.select(
            "sk_season_id",
            "num_episodes",
            "total_runtime_min",
            "total_votes",
            to_tenths("avg_rating").alias("rating_tenths"),
            expr("int(rint(stddev_rating * 100)) AS stddev_hundredths"),
        )
        seasons_df = metrics_df.join(self.silver["dim_season"], "sk_season_id").drop(
            "sk_season_id"
        )
        return materialize(seasons_df.join(self.series, "sk_title"))

    timed_seasons = seasons

    def _describe_episodes(
        self, ratings_df: DataFrame, hot_episode_keys: Sequence[str] = ()
    ) -> DataFrame:
        hot_series_keys = get_hot_keys(self.silver["dim_episode"], "sk_title")
        episodes_df = join_lookup(
            self.silver["dim_episode"], self.series, ["sk_title"], hot=hot_series_keys
        )
        scaled_ratings_df = ratings_df.withColumn(
            "rating_tenths", to_tenths("average_rating")
        )
        return join_lookup(
            scaled_ratings_df, episodes_df, ["sk_episode"], hot=hot_episode_keys
        )

    @view
    def episode_credits(self) -> DataFrame:
        ratings_df = self.silver["fact_ratings"]
        credits_df = ratings_df.join(self.silver["dim_profession"], "sk_profession")
        return self._describe_episodes(
            credits_df, get_hot_keys(ratings_df, "sk_episode")
        )

    @view
    def credited_episodes(self) -> DataFrame:
        counts_df = (
            self.silver["fact_ratings"]
            .groupBy("sk_episode", "average_rating", "num_votes")
            .agg(count("*").alias("fact_rows"))
        )
        return materialize(self._describe_episodes(counts_df))
