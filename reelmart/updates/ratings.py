"""Incremental updates to the ratings and the season snapshot derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelmart.operators.joins import join_lookup
from reelmart.sources.incremental import IncrementalTable
from reelmart.sources.schemas import SOURCE_TABLES
from reelmart.updates.deliveries import INITIAL_LABEL, VERSION_COLUMNS
from reelmart.warehouse.dimensions import season_key
from reelmart.warehouse.facts import aggregate_season_metrics, snapshot_columns
from reelmart.warehouse.star import STAR_TABLES


class CurrentRatings:
    """Persisted rating table. Updates contain new totals that overwrite the existing values."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        schema = (
            f"{SOURCE_TABLES['title_ratings'].schema}, dump_date date, update_id bigint"
        )
        self.table = IncrementalTable(spark, root, schema, ["tconst"])

    def start(self, title_ratings: DataFrame) -> None:
        """Load the initial ratings from the full export, if not already loaded."""
        null_version_exprs = ("date(NULL) AS dump_date", "bigint(NULL) AS update_id")
        self.table.commit(
            INITIAL_LABEL, title_ratings.selectExpr("*", *null_version_exprs)
        )

    def apply(self, label: str, rating_updates: DataFrame) -> None:
        """Upsert one batch of updates. Idempotent, even if replayed under a different label."""
        self.table.upsert(label, rating_updates, VERSION_COLUMNS)

    def read(self) -> DataFrame:
        """Return each title's current rating, with the ``dump_date`` of its last update, if any."""
        return self.table.read().drop("update_id")


class SeasonSnapshot:
    """Persisted ``fact_series_performance``, with recomputed seasons flagged as ``refreshed``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        schema = f"{STAR_TABLES['fact_series_performance'].schema}, refreshed boolean"
        self.table = IncrementalTable(
            spark, f"{root}/snapshot", schema, ["sk_season_id"]
        )
        self.ratings = CurrentRatings(spark, f"{root}/ratings")

    def start(
        self, fact_series_performance: DataFrame, title_ratings: DataFrame
    ) -> None:
        """Load the initial snapshot and its source ratings, if not already loaded."""
        self.ratings.start(title_ratings)
        self.table.commit(
            INITIAL_LABEL, fact_series_performance.withColumn("refreshed", lit(False))
        )

    def apply(
        self,
        label: str,
        rating_updates: DataFrame,
        dim_episode: DataFrame,
        title_basics: DataFrame,
    ) -> None:
        """Upsert one batch of ratings, then recompute and replace only the affected seasons."""
        self.ratings.apply(label, rating_updates)
        join_keys = ["sk_title", "sk_season"]
        updated_ids = rating_updates.selectExpr("tconst AS sk_episode").distinct()
        affected_seasons = (
            dim_episode.join(updated_ids, "sk_episode", "left_semi")
            .select(*join_keys)
            .distinct()
        )
        episodes = join_lookup(dim_episode, affected_seasons, join_keys, "left_semi")
        season_metrics = aggregate_season_metrics(
            episodes, self.ratings.read(), title_basics
        )
        dimension_keys = self.read().select("sk_season_id", "sk_time", "sk_genre")
        refreshed_rows = season_metrics.withColumn("sk_season_id", season_key()).join(
            dimension_keys, "sk_season_id"
        )
        self.table.commit(
            label,
            refreshed_rows.select(*snapshot_columns(), lit(True).alias("refreshed")),
        )

    def read(self) -> DataFrame:
        """Return the current snapshot."""
        return self.table.read()
