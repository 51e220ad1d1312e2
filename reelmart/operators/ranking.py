"""Top-N, latest-record and lag operators that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lag, struct

Ordering = Sequence[Column | str]

STEP_BUCKET_SIZE = 65_536


def top_n(
    df: DataFrame, order_by: Ordering, limit: int, rank: str = "rank_no"
) -> DataFrame:
    """Return the top rows by a total order, ranked from 1. Each task emits at most ``limit``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(row_number.alias(rank), "*")


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Ordering, limit: int
) -> DataFrame:
    """Return the top rows of each group by a total order, with ``rank_no`` starting at 1.

    Spark applies a limit of up to 1,000 on both sides of the shuffle (``WindowGroupLimit``), so a
    group's task receives at most ``limit`` rows from each input partition.
    """
    if not group_cols:
        return top_n(df, order_by, limit)
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.select(row_number.alias("rank_no"), "*").filter(col("rank_no") <= limit)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the highest-version row per key, deduplicating each partition before the shuffle."""
    value_cols = [name for name in df.columns if name not in (*keys, *version_cols)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*version_cols, *value_cols)).alias("_row")
    )
    return latest_df.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )


def with_previous(
    df: DataFrame,
    group_cols: Sequence[str],
    step_col: str,
    value_col: str,
    stretch: int = STEP_BUCKET_SIZE,
) -> DataFrame:
    """Add ``previous``: a struct of the step and value of the group's preceding row, or null.

    Steps must be integers that are unique within a group. They are bucketed into ranges of width
    ``stretch`` to bound each window; a bucket's first row uses the previous bucket's last row.
    """
    bucket_keys = [*group_cols, "_stretch"]
    step_value = struct(step_col, value_col)
    bucketed_df = df.withColumn("_stretch", floor(col(step_col) / stretch))
    previous_bucket_end = lag(F.max(step_value)).over(
        Window.partitionBy(*group_cols).orderBy("_stretch")
    )
    boundaries_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(previous_bucket_end.alias("_carried"))
        .filter("_carried IS NOT NULL")
    )
    previous_in_bucket = lag(step_value).over(
        Window.partitionBy(*bucket_keys).orderBy(step_col)
    )
    lagged_df = bucketed_df.withColumn("_before", previous_in_bucket).join(
        boundaries_df, bucket_keys, "left"
    )
    return lagged_df.select(
        *df.columns, coalesce("_before", "_carried").alias("previous")
    )
