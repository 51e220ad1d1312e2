"""Streaming jobs that maintain tables from incoming credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from reelmart.operators.joins import join_lookup
from reelmart.operators.pairs import generate_incremental_pairs
from reelmart.sources.incremental import IncrementalTable
from reelmart.sources.schemas import SOURCE_TABLES
from reelmart.sources.scratch import materialize, short_lived_intermediates
from reelmart.sources.shards import key_bounds_aggregates
from reelmart.sources.tables import TableFolder
from reelmart.streaming.inbox import Inbox
from reelmart.warehouse.dimensions import select_series

_CREDITS = SOURCE_TABLES["title_principals"]


def _filter_new_rows(
    batch_df: DataFrame, existing_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the rows of a materialized batch whose key is not in ``existing_df``.

    A small batch is broadcast in the semi join against the existing keys.
    """

    def join_on_keys(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        right_keys = right.select(struct(*keys).alias("_key"))
        return left.join(right_keys, struct(*keys) == col("_key"), how)

    return join_on_keys(
        batch_df, join_on_keys(existing_df, batch_df, "left_semi"), "left_anti"
    )


class CreditLoader:
    """Deduplicates incoming credits and appends them to a table.

    Duplicates can arrive arbitrarily late, so no watermark is used. Instead of holding every key in
    streaming state, each batch looks up its keys with a pruned scan of the table. Commits are
    labeled with the batch ID, which makes replays idempotent.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self.table = IncrementalTable(
            spark, f"{root}/credits", _CREDITS.schema, shard_by="tconst"
        )

    def apply(self, credits: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of credits."""
        label = f"batch-{batch_id}"
        keys = list(_CREDITS.key)
        if label not in self.table:
            with short_lived_intermediates(self._spark):
                key_bounds = Observation()
                deduped_df = materialize(
                    credits.dropDuplicates(keys).observe(
                        key_bounds, *key_bounds_aggregates("tconst")
                    )
                )
                self.table.commit(
                    label,
                    _filter_new_rows(
                        deduped_df, self.table.read(near=key_bounds), keys
                    ),
                )

    def start(self, source: Inbox) -> StreamingQuery:
        """Start or resume the streaming query."""
        credits = source.read(self._spark, "title_principals")
        return source.start(credits.writeStream.foreachBatch(self.apply), self._root)

    def read(self) -> DataFrame:
        """Return the credits loaded so far."""
        return self.table.read()


class CollaborationCounts:
    """Incrementally counts the series shared by each pair of people.

    Each batch stores the new cast members, pairs them with each other and with existing members of
    the same cast, and adds the count deltas to the pairs table without reading it. Both commits
    are labeled with the batch ID, so a replayed batch skips any write it has already committed.
    """

    def __init__(self, catalog: TableFolder, root: str) -> None:
        self._spark = spark = catalog.spark
        self._root = root
        self._series = materialize(
            select_series(catalog["title_basics"]).select("sk_title")
        )
        self.casts = IncrementalTable(
            spark,
            f"{root}/casts",
            "sk_title string, sk_person string",
            shard_by="sk_title",
        )
        self.pairs = IncrementalTable(
            spark,
            f"{root}/pairs",
            "person1_id string, person2_id string, shared_titles_count bigint",
            ["person1_id", "person2_id"],
            additive=True,
        )

    def apply(self, credits: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of credits."""
        label = f"batch-{batch_id}"
        if label in self.pairs:
            return
        incoming_df = credits.selectExpr(
            "tconst AS sk_title", "nconst AS sk_person"
        ).distinct()
        with short_lived_intermediates(self._spark):
            members = materialize(
                join_lookup(incoming_df, self._series, ["sk_title"], "left_semi")
            )
            previous_casts = self.casts.read(before=label, near=members)
            existing_members = materialize(
                previous_casts.join(members.select("sk_title").distinct(), "sk_title")
            )
            self.casts.commit(
                label, members.join(existing_members, self.casts.columns, "left_anti")
            )
            new_pairs = generate_incremental_pairs(
                self.casts.changes(label), existing_members, ["sk_title"], "sk_person"
            )
            count_deltas = new_pairs.groupBy("member1", "member2").count()
            self.pairs.commit(label, count_deltas.toDF(*self.pairs.columns))

    def start(self, source: Inbox) -> StreamingQuery:
        """Start or resume the streaming query."""
        credits = source.read(self._spark, "title_principals").select(
            "tconst", "nconst"
        )
        return source.start(credits.writeStream.foreachBatch(self.apply), self._root)

    def read(self) -> DataFrame:
        """Return the shared series count for each pair, as of the last committed batch."""
        return self.pairs.read()
