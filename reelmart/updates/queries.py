"""Query entry points that run the update jobs against a catalog directory.

Each job stores its tables in ``work_dir``, by default a new directory under ``spark.checkpoint.dir``.
Rerunning a job with the same directory resumes from the first unapplied batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelmart.sources.scratch import new_scratch_path
from reelmart.sources.tables import open_catalog
from reelmart.updates.deliveries import split_by_arrival
from reelmart.updates.history import TitleHistory
from reelmart.updates.ratings import CurrentRatings, SeasonSnapshot
from reelmart.updates.titles import CurrentTitles, cascade_deletes
from reelmart.warehouse.star import derive_from_catalog


def dim_title_history(
    spark: SparkSession, catalog_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return every version of each series with its validity period."""
    catalog = open_catalog(spark, catalog_dir)
    history = TitleHistory(spark, work_dir or new_scratch_path(spark, "history"))
    history.start(catalog["title_basics"])
    for label, batch in split_by_arrival(catalog["title_updates"]).items():
        history.apply(label, batch)
    return history.read()


def merge_title_updates(
    spark: SparkSession, catalog_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the title table after applying all inserts, updates and deletes."""
    catalog = open_catalog(spark, catalog_dir)
    titles = CurrentTitles(spark, work_dir or new_scratch_path(spark, "titles"))
    titles.start(catalog["title_basics"])
    for label, batch in split_by_arrival(catalog["title_updates"]).items():
        titles.apply(label, batch)
    return titles.read()


def cascade_title_deletes(
    spark: SparkSession, catalog_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the catalog without deleted titles and their dependent rows, and return row counts."""
    return cascade_deletes(
        open_catalog(spark, catalog_dir), work_dir or new_scratch_path(spark, "kept")
    )


def upsert_ratings(
    spark: SparkSession, catalog_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the rating table after upserting all incremental updates."""
    catalog = open_catalog(spark, catalog_dir)
    ratings = CurrentRatings(spark, work_dir or new_scratch_path(spark, "ratings"))
    ratings.start(catalog["title_ratings"])
    for label, batch in split_by_arrival(catalog["rating_updates"]).items():
        ratings.apply(label, batch)
    return ratings.read().withColumn(
        "average_rating", col("average_rating").cast("double")
    )


def refresh_series_performance(
    spark: SparkSession, catalog_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the season snapshot after recomputing the seasons with rating updates."""
    catalog = open_catalog(spark, catalog_dir)
    star_tables = derive_from_catalog(catalog, "fact_series_performance", "dim_episode")
    snapshot = SeasonSnapshot(spark, work_dir or new_scratch_path(spark, "snapshot"))
    snapshot.start(star_tables["fact_series_performance"], catalog["title_ratings"])
    for label, batch in split_by_arrival(
        catalog["rating_updates"], period="year"
    ).items():
        snapshot.apply(
            label, batch, star_tables["dim_episode"], catalog["title_basics"]
        )
    return snapshot.read()
