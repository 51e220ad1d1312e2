"""An LSM-style index of previously seen lines, stored as levels of sorted runs of line hashes.

A run is a bucketed, sorted Parquet table covering a range of consecutive batches. The range is
encoded in its folder name, and the run becomes visible once its write is committed. All runs share
the same bucketing, so a batch is shuffled once and then sort-merge joined with each run, without
shuffling the runs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.frames import union_all
from reelmart.sources import storage

LINE_HASH_COLUMNS = ["hash_high", "hash_low"]

_RUN_NAME = re.compile(r"batches-(\d+)-(\d+)-buckets-(\d+)-\w+")


class Run(NamedTuple):
    """Metadata for a sorted run of the lines first seen in batches ``first`` through ``last``."""

    first: int
    last: int
    buckets: int
    path: str

    @property
    def batches(self) -> int:
        """The number of batches the run covers, equal to ``fan_in ** level``."""
        return self.last - self.first + 1


class LineRuns:
    """A folder of sorted runs that store each line hash once, along with its ``owner`` document.

    When a level has ``fan_in`` runs, they are compacted into one run at the next level, so the
    number of runs is logarithmic in the number of batches. Superseded runs are not deleted, since
    readers may still be using them. The first batch fixes the number of ``buckets`` (by default
    the session's shuffle partition count), so choose it for the eventual size of the corpus.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fan_in: int = 3,
        buckets: int | None = None,
    ) -> None:
        if fan_in < 2:
            raise ValueError("it takes at least two runs to compact")
        self._spark = spark
        self._folder = storage.qualify_path(spark, folder)
        self._fan_in = fan_in
        self._buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def live(self) -> list[Run]:
        """Return the committed runs that have not been superseded, oldest first."""
        matches = map(
            _RUN_NAME.fullmatch, storage.list_names(self._spark, self._folder)
        )
        all_runs = [
            Run(*map(int, m.groups()), f"{self._folder}/{m[0]}") for m in matches if m
        ]
        runs: list[Run] = []
        for run in sorted(all_runs, key=lambda run: (run.first, -run.last, run.path)):
            is_superseded = runs and run.last <= runs[-1].last
            if not is_superseded and storage.exists(
                self._spark, f"{run.path}/_SUCCESS"
            ):
                runs.append(run)
        return runs

    def add(self, batch_id: int, lines: DataFrame) -> Run:
        """Store a batch's previously unseen line hashes and return the run that contains them.

        Batch ids start at 0, and adding the same batch again is a no-op. Within a batch, a line's
        owner is the largest ``doc_id`` that contains it.
        """
        runs = self.live()
        next_batch_id = runs[-1].last + 1 if runs else 0
        if not 0 <= batch_id <= next_batch_id:
            raise ValueError(f"batch {next_batch_id} must come before batch {batch_id}")
        if batch_id < next_batch_id:
            return next(run for run in runs if batch_id <= run.last)
        runs = self._compact(runs)
        buckets = runs[0].buckets if runs else self._buckets
        new_hashes = lines.groupBy(*LINE_HASH_COLUMNS).agg(
            F.max("doc_id").cast("long").alias("owner")
        )
        new_hashes = new_hashes.repartition(buckets, *LINE_HASH_COLUMNS)
        for run in runs:
            new_hashes = new_hashes.join(
                self.read(run).hint("merge"), LINE_HASH_COLUMNS, "left_anti"
            )
        return self._write(new_hashes, batch_id, batch_id, buckets)

    def read(self, run: Run) -> DataFrame:
        """Read a run's hashes and owners as a table, so the planner can use its bucketing."""
        bucket_columns = ", ".join(LINE_HASH_COLUMNS)
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} (hash_high long, hash_low long, owner long) USING parquet "
                f"CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {run.buckets} BUCKETS "
                "LOCATION {path}",
                path=run.path,
            )
            return self._spark.table(table)

    def _compact(self, runs: list[Run]) -> list[Run]:
        while (
            len(runs) >= self._fan_in
            and runs[-self._fan_in].batches == runs[-1].batches
        ):
            runs, level_runs = runs[: -self._fan_in], runs[-self._fan_in :]
            buckets = level_runs[0].buckets
            merged = union_all(map(self.read, level_runs)).repartition(
                buckets, *LINE_HASH_COLUMNS
            )
            runs.append(
                self._write(merged, level_runs[0].first, level_runs[-1].last, buckets)
            )
        return runs

    def _write(
        self, df: DataFrame, first_batch: int, last_batch: int, buckets: int
    ) -> Run:
        path = f"{self._folder}/batches-{first_batch}-{last_batch}-buckets-{buckets}-{uuid4().hex}"
        writer = df.write.bucketBy(buckets, *LINE_HASH_COLUMNS).sortBy(
            *LINE_HASH_COLUMNS
        )
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        with self._table_name() as table:
            writer.saveAsTable(table, format="parquet", path=path)
        return Run(first_batch, last_batch, buckets, path)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark only tracks bucketing for catalog tables. Dropping an external table keeps its files.
        """
        table = f"line_run_{uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")
