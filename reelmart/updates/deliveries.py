"""Helpers that split a stored feed into batches for backfilling a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_trunc, lit, pmod, unix_micros, xxhash64

# A title's latest update is determined by dump date, with ties broken by arrival order.
VERSION_COLUMNS = ("dump_date", "update_id")

# Commit label for a table's initial load.
INITIAL_LABEL = "start"


def split_by_arrival(feed: DataFrame, period: str = "quarter") -> dict[str, DataFrame]:
    """Split the feed into labeled, chronological batches by calendar period of ``received_at``.

    A label changes only when rows are added to its period, so rerunning a job on a feed with new
    data skips the periods that it has already applied.
    """
    period_stats = feed.groupBy(date_trunc(period, "received_at").alias("period")).agg(
        unix_micros(F.min("received_at")),
        unix_micros(F.max("received_at")),
        F.count("*"),
    )
    return {
        f"received-{min_micros}-{max_micros}-{row_count}": feed.filter(
            f"received_at BETWEEN timestamp_micros({min_micros}) AND timestamp_micros({max_micros})"
        )
        for min_micros, max_micros, row_count in sorted(
            period_stats.drop("period").collect()
        )
    }


def split_round_robin(df: DataFrame, count: int = 3) -> list[DataFrame]:
    """Split a Parquet table round-robin, so duplicate rows can arrive in different batches."""
    batch_index = col("_metadata.row_index") % count
    return [df.filter(batch_index == i) for i in range(count)]


def split_by_hash(
    df: DataFrame, keys: tuple[str, ...], count: int = 3
) -> list[DataFrame]:
    """Split a table that has no arrival timestamps into roughly equal batches by key hash."""
    batch_index = pmod(xxhash64(*keys), lit(count))
    return [df.filter(batch_index == i) for i in range(count)]
