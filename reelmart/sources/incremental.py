"""A merge-on-read Parquet table that supports incremental writes without a full rewrite."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from reelmart.operators.frames import create_literal_df
from reelmart.operators.ranking import get_latest_records
from reelmart.sources import storage
from reelmart.sources.shards import (
    SHARD_COLUMN,
    build_pruning_filter,
    repartition_by_shard,
)

_COMPACTED = "_compacted"

_log = logging.getLogger(__name__)


class _Commit(NamedTuple):
    number: int
    label: str

    @property
    def merged(self) -> tuple[int, int]:
        """The first commit number covered by this commit, and this commit's compaction level."""
        if not self.label.startswith(_COMPACTED):
            return self.number, 0
        first_commit_no, level = self.label.split("-")[1:] or (0, 1)
        return int(first_commit_no), int(level)


class IncrementalTable:
    """A single-writer table stored as a base plus incremental commits, one directory each.

    A commit replaces all rows for the keys it contains. In an ``additive`` table its values are
    added to the existing values instead. A table without a ``key`` is append-only.

    A commit becomes visible once its marker file exists, so a failure leaves the last committed
    state readable, and commit labels make retries idempotent. After ``compact_after`` commits, a
    keyed table is compacted into a new base. An append-only table uses tiered compaction, merging
    only commits of the same level, so each row is rewritten a logarithmic number of times.
    Cleanup of old directories is left to retention policies. With ``shard_by``, files are
    partitioned so that reads can be pruned to the values of that column passed as ``near``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: Sequence[str] = (),
        additive: bool = False,
        compact_after: int = 24,
        shard_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.key = list(key)
        self.columns = StructType.fromDDL(schema).names
        self._schema = schema
        self._additive = additive
        self._compact_after = compact_after
        self._shard_by = shard_by
        self._known: list[_Commit] = []

    def _folder(self, commit_no: int) -> str:
        return f"{self.root}/commit_no={commit_no}"

    def _commits(self) -> list[_Commit]:
        """Return all commits, refreshing the cache only if another writer has started a commit."""
        if not self._known or storage.exists(
            self.spark, self._folder(len(self._known))
        ):
            markers = storage.list_names(self.spark, f"{self.root}/_commits")
            marker_parts = (name.split("-", 1) for name in markers)
            self._known = [
                _Commit(int(commit_no), label) for commit_no, label in marker_parts
            ]
        return self._known

    def _live(self, before: str | None = None) -> list[_Commit]:
        """Return the commits that have not been superseded by a compaction."""
        live_commits: list[_Commit] = []
        for commit in self._commits():
            if commit.label == before:
                break
            while live_commits and live_commits[-1].number >= commit.merged[0]:
                live_commits.pop()
            live_commits.append(commit)
        return live_commits

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        shard_ddl = f", {SHARD_COLUMN} int" if self._shard_by else ""
        reader = self.spark.read.schema(f"{self._schema}, commit_no int{shard_ddl}")
        paths = [self._folder(commit.number) for commit in commits]
        return reader.option("basePath", self.root).parquet(*paths)

    def _write(self, label: str, df: DataFrame) -> None:
        commit_no = len(self._commits())
        df = df.select(*self.columns)
        if self._shard_by:
            repartition_by_shard(df, self._shard_by).write.parquet(
                self._folder(commit_no), "overwrite", SHARD_COLUMN
            )
        else:
            df.write.parquet(self._folder(commit_no), "overwrite")
        storage.write_marker(
            self.spark, f"{self.root}/_commits/{commit_no:010d}-{label}"
        )
        self._known = [*self._known[:commit_no], _Commit(commit_no, label)]
        _log.info("Committed %s to %s", label, self.root)

    def _compact(self) -> None:
        if self.key:
            if len(self._live()) > self._compact_after:
                self._write(_COMPACTED, self.read())
            return
        for level in count():
            level_commits = [
                commit for commit in self._live() if commit.merged[1] == level
            ]
            if len(level_commits) <= self._compact_after:
                return
            self._write(
                f"{_COMPACTED}-{level_commits[0].merged[0]}-{level + 1}",
                self._scan(level_commits),
            )

    def __contains__(self, label: str) -> bool:
        return any(commit.label == label for commit in self._commits())

    def read(
        self, before: str | None = None, near: DataFrame | Observation | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding the commit labelled ``before``.

        With ``near``, rows may be pruned unless their ``shard_by`` value is in that DataFrame, or
        in the DataFrame observed with :func:`~reelmart.sources.shards.key_bounds_aggregates`.
        """
        live_commits = self._live(before)
        if not live_commits:
            return create_literal_df(self.spark, [], self._schema)
        df = self._scan(live_commits)
        if near is not None:
            df = df.filter(build_pruning_filter(near, self._shard_by))
        if self._additive and len(live_commits) > 1:
            value_columns = [name for name in self.columns if name not in self.key]
            df = df.groupBy(*self.key).agg(
                *[F.sum(name).alias(name) for name in value_columns]
            )
        elif self.key and len(live_commits) > 1:
            latest_commit_df = (
                self._scan(live_commits[1:])
                .groupBy(*self.key)
                .agg(F.max("commit_no").alias("newest"))
            )
            df = df.join(latest_commit_df, self.key, "left").filter(
                "newest IS NULL OR commit_no = newest"
            )
        return df.select(*self.columns)

    def changes(self, label: str) -> DataFrame:
        """Return the rows written by the commit with the given label."""
        commits_by_label = {commit.label: commit for commit in self._commits()}
        return self._scan([commits_by_label[label]]).select(*self.columns)

    def commit(self, label: str, df: DataFrame) -> None:
        """Write the rows as a new commit, unless a commit with this label already exists."""
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", label):
            raise ValueError(f"a label must be usable as a file name: {label!r}")
        if label in self:
            _log.info("Skipped %s, which %s already holds", label, self.root)
            return
        self._write(label, df)
        self._compact()

    def upsert(
        self,
        label: str,
        updates_df: DataFrame,
        version_columns: Sequence[str],
        within: Column | str = "true",
    ) -> None:
        """Upsert the latest update for each key if its version is newer than the stored version.

        Stale and duplicate updates are ignored, so the result does not depend on update order or
        batching. A stored row with a null version is always overwritten. If all updated keys
        satisfy a predicate, pass it as ``within`` to skip files with no matching keys.
        """
        latest_df = get_latest_records(
            updates_df.select(*self.columns), self.key, version_columns
        )
        existing_df = (
            self.read().filter(within).filter(f"{version_columns[0]} IS NOT NULL")
        )
        versions_df = existing_df.select(
            *self.key, struct(*version_columns).alias("stored")
        )
        is_newer = col("stored").isNull() | (struct(*version_columns) > col("stored"))
        self.commit(
            label, latest_df.join(versions_df, self.key, "left").filter(is_newer)
        )
