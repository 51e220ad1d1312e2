"""Gapless surrogate keys without a single-task sort."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, expr, lit

from reelmart.sources.scratch import materialize


def with_surrogate_key(
    df: DataFrame, order_by: str, key_column: str, prefix: str
) -> DataFrame:
    """Add ``key_column``: ``prefix`` plus the 1-based row number, ordered by a unique column.

    Rows are range-partitioned, sorted and numbered within each partition. Cumulative partition
    sizes then convert those numbers to global row numbers. The sorted rows are materialized first
    because Spark resamples the range boundaries on every evaluation.
    """
    sorted_df = materialize(
        df.orderBy(order_by).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _slot",
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_slot"), count("*")).collect()
    )
    partition_starts = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = {
        partition_id: start - min_id
        for (partition_id, min_id, _), start in zip(partition_stats, partition_starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    row_number = expr(f"string(_slot + array({offsets_sql})[_range])")
    return sorted_df.select(
        *df.columns, concat(lit(prefix), row_number).alias(key_column)
    )
