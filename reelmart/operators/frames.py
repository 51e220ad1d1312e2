"""Helpers for creating, combining and repartitioning DataFrames."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

COPIES_PER_TASK = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a job summary, that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def row_counts(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each table in a single job."""
    if not tables:
        return {}
    tagged = union_all(
        df.select(lit(name).alias("name")) for name, df in tables.items()
    )
    return dict.fromkeys(tables, 0) | dict(tagged.groupBy("name").count().collect())


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def required_partitions(rows: DataFrame, row_count: int, per_task: int) -> int:
    """Return the partition count for ``row_count`` rows, at least the session's shuffle setting."""
    return max(shuffle_partitions(rows), math.ceil(row_count / per_task))


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ahead of a fan-out step such as an explode.

    The partition count is explicit because adaptive query execution (AQE) would otherwise
    coalesce the partitions based on their size before the fan-out.
    """
    return rows.repartition(shuffle_partitions(rows), *keys)


def number_copies(
    rows: DataFrame, name: str, per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Keep all rows and add column ``name``, a 0-based index within each set of duplicates.

    Duplicates are counted before the shuffle and regenerated after it in chunks of ``per_task``
    spread across tasks, so a row repeated a billion times is never sorted in a single task.
    """
    duplicate_counts = rows.groupBy(*rows.columns).agg(count("*").alias("_copies"))
    first_chunks = duplicate_counts.selectExpr("*", "0L AS _start")
    remaining_chunks = duplicate_counts.where(f"_copies > {per_task}").selectExpr(
        "*", f"explode(sequence({per_task}L, _copies - 1, {per_task}L)) AS _start"
    )
    chunks = first_chunks.unionByName(
        repartition_for_fanout(remaining_chunks, *rows.columns, "_start")
    )
    indices = expr(f"sequence(_start, least(_start + {per_task}, _copies) - 1)")
    return chunks.select(*rows.columns, explode(indices).alias(name))
