"""Streaming jobs that maintain tables from incoming ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trunc
from pyspark.sql.streaming import StreamingQuery

from reelmart.functions.measures import mean_rating, to_tenths
from reelmart.operators.joins import get_hot_keys, join_lookup
from reelmart.operators.ranking import get_latest_records
from reelmart.sources.incremental import IncrementalTable
from reelmart.sources.scratch import materialize
from reelmart.sources.shards import (
    SHARD_COLUMN,
    build_pruning_filter,
    repartition_by_shard,
)
from reelmart.sources.tables import TableFolder
from reelmart.streaming.inbox import Inbox
from reelmart.updates.deliveries import VERSION_COLUMNS
from reelmart.warehouse.facts import build_episode_participants, select_episode_ratings
from reelmart.warehouse.star import STAR_TABLES, derive_from_catalog


class RatingFact:
    """Appends to ``fact_ratings`` as episode ratings arrive.

    Participants are precomputed for every episode in the catalog and sharded by episode. Each
    batch joins against a pruned scan of them, salting hot episode keys to reduce skew. Commits are
    labeled with the batch ID, which makes replays idempotent.
    """

    def __init__(self, catalog: TableFolder, root: str) -> None:
        self._spark = spark = catalog.spark
        self._root = root
        dim_names = ("dim_episode", "dim_title", "dim_profession")
        credits = catalog["title_principals"]
        star_tables = derive_from_catalog(catalog, *dim_names)
        participants = build_episode_participants(
            credits, *[star_tables[name] for name in dim_names]
        )
        self._participants = materialize(
            repartition_by_shard(participants, "sk_episode"), SHARD_COLUMN
        )
        self._crowded = get_hot_keys(credits, "tconst")
        schema = STAR_TABLES["fact_ratings"].schema
        self.table = IncrementalTable(spark, f"{root}/fact_ratings", schema)

    def apply(self, title_ratings: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of ratings."""
        ratings = select_episode_ratings(title_ratings)
        participants = self._participants.filter(
            build_pruning_filter(ratings, "sk_episode")
        )
        fact_df = join_lookup(
            participants,
            ratings,
            ["sk_episode"],
            hot=self._crowded,
            is_sorted_table=True,
        )
        self.table.commit(f"batch-{batch_id}", fact_df)

    def start(self, source: Inbox) -> StreamingQuery:
        """Start or resume the streaming query."""
        ratings = source.read(self._spark, "title_ratings")
        return source.start(ratings.writeStream.foreachBatch(self.apply), self._root)

    def read(self) -> DataFrame:
        """Return the fact rows appended so far."""
        return self.table.read()


class MonthlySnapshot:
    """Maintains one row per series and month, aggregating the episodes re-rated in that month.

    The state holds the latest update per episode and month. There is no watermark: late data is
    always upserted into its own month, and aggregates are recomputed only for the series and
    months whose state changed.
    """

    def __init__(self, catalog: TableFolder, root: str) -> None:
        self._spark = spark = catalog.spark
        self._root = root
        episodes = derive_from_catalog(catalog, "dim_episode")["dim_episode"]
        self._episodes = materialize(
            episodes.selectExpr("sk_episode AS tconst", "sk_title")
        )
        self.winners = IncrementalTable(
            spark,
            f"{root}/winners",
            "tconst string, month_start date, sk_title string, dump_date date, update_id bigint, "
            "rating_tenths int, num_votes int",
            ["tconst", "month_start"],
        )
        self.snapshot = IncrementalTable(
            spark,
            f"{root}/snapshot",
            "sk_title string, month_start date, episodes_updated bigint, total_votes bigint, "
            "avg_rating double",
            ["sk_title", "month_start"],
        )

    def apply(self, rating_updates: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of rating updates."""
        label = f"batch-{batch_id}"
        derived_columns = {
            "month_start": trunc("dump_date", "month"),
            "rating_tenths": to_tenths("average_rating"),
        }
        updates = rating_updates.withColumns(derived_columns)
        month_filter = col("month_start") >= lit(
            updates.agg(F.min("month_start")).first()[0]
        )
        latest_updates = get_latest_records(
            updates, self.winners.key, VERSION_COLUMNS
        ).join(self._episodes, "tconst")
        self.winners.upsert(label, latest_updates, VERSION_COLUMNS, within=month_filter)
        changed_keys = self.winners.changes(label).select(*self.snapshot.key).distinct()
        totals = (
            join_lookup(
                self.winners.read().filter(month_filter),
                changed_keys,
                self.snapshot.key,
                "left_semi",
            )
            .groupBy(*self.snapshot.key)
            .agg(
                count("*").alias("episodes_updated"),
                F.sum("num_votes").alias("total_votes"),
                mean_rating("rating_tenths").alias("avg_rating"),
            )
        )
        self.snapshot.commit(label, totals)

    def start(self, source: Inbox) -> StreamingQuery:
        """Start or resume the streaming query."""
        updates = source.read(self._spark, "rating_updates").drop("received_at")
        return source.start(updates.writeStream.foreachBatch(self.apply), self._root)

    def read(self) -> DataFrame:
        """Return the snapshot as of the last committed batch."""
        return self.snapshot.read()
