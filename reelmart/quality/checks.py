"""Shared helpers for the source and warehouse data quality checks."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, xxhash64

from reelmart.functions.text import split_distinct_items, parse_numeric_text
from reelmart.operators.frames import required_partitions, union_all
from reelmart.operators.joins import get_hot_keys
from reelmart.sources.schemas import Range, SourceTable
from reelmart.sources.tables import TableFolder

# Aggregating this many keys uses about 200 MB of memory per task.
KEYS_PER_TASK = 750_000


class ForeignKey(NamedTuple):
    """A child column whose values, or list elements, must exist in a parent table."""

    child: str
    column: str
    parent: str
    parent_column: str
    is_list: bool = False


def as_number(table: SourceTable, column: str, value: Column) -> Column:
    """Parse the value as a number if the column is a string. Non-numeric text becomes null."""
    return parse_numeric_text(value) if table.columns[column] == "string" else value


def is_out_of_range(value: Column, bounds: Range) -> Column:
    """Check whether the value is out of bounds. As in SQL, a null is not a violation."""
    too_low = value < bounds.low
    return too_low if bounds.high is None else too_low | (value > bounds.high)


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate keys of a stored table, with the row ``count`` of each.

    Nearly all keys are unique, so map-side aggregation would hold an entire input split in memory
    without reducing the shuffle. Keys also compress so well that partitions coalesced by byte size
    would hold many millions. Keys are therefore repartitioned based on row count, then aggregated.
    Only hot keys are aggregated map-side.
    """
    keys_df = df.select(*key)
    hot_hashes = get_hot_keys(keys_df.select(xxhash64(*key).alias("hash")), "hash")
    is_hot = xxhash64(*key).isin(hot_hashes)
    num_partitions = required_partitions(keys_df, keys_df.count(), KEYS_PER_TASK)
    subsets = [keys_df.filter(~is_hot).repartition(num_partitions, *key)]
    if hot_hashes:
        subsets.append(keys_df.filter(is_hot))
    return union_all(subset_df.groupBy(*key).count() for subset_df in subsets).filter(
        "count > 1"
    )


def profile_foreign_keys(
    tables: TableFolder, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return ``row_count`` and ``is_orphan`` for each distinct non-null foreign key ``value``.

    Child and parent rows are counted in a single aggregation by value. This needs one shuffle for
    all foreign keys, and even a heavily skewed value is shuffled only once per task.
    """
    parent_keys = list(
        dict.fromkeys((fk.parent, fk.parent_column) for fk in foreign_keys)
    )

    def tag_values(values_df: DataFrame, parent_index: int, fk_index: int) -> DataFrame:
        non_null_df = values_df.toDF("value").filter("value IS NOT NULL")
        return non_null_df.selectExpr(
            f"{parent_index} AS parent", "string(value)", f"{fk_index} AS key"
        )

    def select_child_values(fk: ForeignKey) -> DataFrame:
        value = explode(split_distinct_items(fk.column)) if fk.is_list else fk.column
        return tables[fk.child].select(value)

    parent_dfs = [
        tag_values(tables[table].select(column), index, -1)
        for index, (table, column) in enumerate(parent_keys)
    ]
    child_dfs = [
        tag_values(
            select_child_values(fk),
            parent_keys.index((fk.parent, fk.parent_column)),
            index,
        )
        for index, fk in enumerate(foreign_keys)
    ]
    count_structs_sql = ", ".join(
        f"struct('{fk.child}' AS child_table, '{fk.column}' AS column_name,"
        f" count_if(key = {index}) AS row_count)"
        for index, fk in enumerate(foreign_keys)
    )
    return (
        union_all(parent_dfs + child_dfs)
        .groupBy("parent", "value")
        .agg(
            expr("min(key) >= 0 AS is_orphan"),
            expr(f"array({count_structs_sql}) AS uses"),
        )
        .selectExpr("inline(uses)", "value", "is_orphan")
        .filter("row_count > 0")
    )
