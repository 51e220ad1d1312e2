"""Streaming sources that read a table's Parquet files from a landing directory."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelmart.session import apply_defaults
from reelmart.sources.schemas import CATALOG_SCHEMAS


@dataclass(frozen=True)
class Inbox:
    """A landing directory and the trigger settings used to ingest its files.

    Each micro-batch reads at most ``batch_bytes`` of files. Without a trigger ``interval`` such as
    ``1 minute``, the stream processes all available files and then stops.
    """

    path: str
    batch_bytes: int = 64 * 2**30
    interval: str | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Return a streaming DataFrame with the declared schema of a catalog table or feed."""
        reader = apply_defaults(spark).readStream.schema(CATALOG_SCHEMAS[table])
        return reader.option("maxBytesPerTrigger", self.batch_bytes).parquet(self.path)

    def start(self, writer: DataStreamWriter, root: str) -> StreamingQuery:
        """Start a streaming query, resuming from the checkpoint under ``root`` if one exists."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{root}/progress")
            .trigger(**trigger)
            .start()
        )


def backfill(
    batches: Iterable[DataFrame],
    source: Inbox,
    start_query: Callable[[Inbox], StreamingQuery],
) -> None:
    """Replay stored batches through a stream, running the query to completion for each one."""
    for batch_df in batches:
        batch_df.write.parquet(source.path, mode="append")
        start_query(source).awaitTermination()
