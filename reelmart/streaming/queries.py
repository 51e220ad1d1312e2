"""Entry points that backfill the streaming jobs from a directory of catalog tables.

Each function writes a full table to a new landing directory in several batches, runs the stream to
completion after each batch, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmart.sources.scratch import new_scratch_path
from reelmart.sources.tables import open_catalog
from reelmart.streaming.credits import CollaborationCounts, CreditLoader
from reelmart.streaming.inbox import Inbox, backfill
from reelmart.streaming.ratings import MonthlySnapshot, RatingFact
from reelmart.updates.deliveries import split_by_arrival, split_round_robin


def stream_load_credits(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Load the credits in micro-batches, deduplicating by key."""
    catalog = open_catalog(spark, catalog_dir)
    root = new_scratch_path(spark, "stream")
    job = CreditLoader(spark, root)
    backfill(
        split_round_robin(catalog["title_principals"]),
        Inbox(f"{root}/inbox"),
        job.start,
    )
    return job.read()


def stream_collaborations(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Count the series shared by each pair of people from the credits stream."""
    catalog = open_catalog(spark, catalog_dir)
    root = new_scratch_path(spark, "stream")
    job = CollaborationCounts(catalog, root)
    backfill(
        split_round_robin(catalog["title_principals"]),
        Inbox(f"{root}/inbox"),
        job.start,
    )
    return job.read()


def stream_fact_ratings(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Build the ratings fact table incrementally from the ratings stream."""
    catalog = open_catalog(spark, catalog_dir)
    root = new_scratch_path(spark, "stream")
    job = RatingFact(catalog, root)
    backfill(
        split_round_robin(catalog["title_ratings"]), Inbox(f"{root}/inbox"), job.start
    )
    return job.read()


def stream_monthly_snapshot(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Aggregate re-rated episodes by series and month from the rating updates stream."""
    catalog = open_catalog(spark, catalog_dir)
    root = new_scratch_path(spark, "stream")
    job = MonthlySnapshot(catalog, root)
    backfill(
        split_by_arrival(catalog["rating_updates"]).values(),
        Inbox(f"{root}/inbox"),
        job.start,
    )
    return job.read()
