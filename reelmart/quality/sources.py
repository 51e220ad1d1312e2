"""Validate the catalog tables against their declared constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelmart.concurrency import run_concurrently
from reelmart.operators.frames import union_all
from reelmart.quality.checks import (
    ForeignKey,
    as_number,
    profile_foreign_keys,
    is_out_of_range,
    find_duplicate_keys,
)
from reelmart.sources.schemas import SOURCE_TABLES
from reelmart.sources.tables import TableFolder

FOREIGN_KEYS = [
    ForeignKey(name, column, parent, *SOURCE_TABLES[parent].key)
    for name, table in SOURCE_TABLES.items()
    for column, parent in table.parents.items()
]
LIST_FOREIGN_KEYS = [
    ForeignKey(
        "name_basics", "known_for_titles", "title_basics", "tconst", is_list=True
    ),
    ForeignKey("title_crew", "directors", "name_basics", "nconst", is_list=True),
    ForeignKey("title_crew", "writers", "name_basics", "nconst", is_list=True),
]


def count_required_nulls(catalog: TableFolder) -> DataFrame:
    """Return the null count of every required column, including columns with no nulls."""

    def count_nulls(name: str) -> DataFrame:
        counts_sql = ", ".join(
            f"struct('{column}' AS column_name, count(*) AS row_count,"
            f" count(*) - count({column}) AS null_count)"
            for column in SOURCE_TABLES[name].required
        )
        return catalog[name].selectExpr(
            f"'{name}' AS table_name", f"inline(array({counts_sql}))"
        )

    return union_all(map(count_nulls, SOURCE_TABLES)).selectExpr(
        "*", "null_count = 0 AS passed"
    )


def duplicate_keys(catalog: TableFolder) -> DataFrame:
    """Find duplicate primary keys. Composite key values are colon-separated."""

    def find_table_duplicates(name: str) -> DataFrame:
        key = SOURCE_TABLES[name].key
        key_sql = ", ".join(f"string({column})" for column in key)
        return find_duplicate_keys(catalog[name], key).selectExpr(
            f"'{name}' AS table_name",
            f"concat_ws(':', {key_sql}) AS key_value",
            "count AS row_count",
        )

    return union_all(
        run_concurrently(catalog.spark, find_table_duplicates, SOURCE_TABLES).values()
    )


def find_range_violations(catalog: TableFolder) -> DataFrame:
    """Return one row for each value outside its column's declared range."""
    violation_dfs = []
    for name, table in SOURCE_TABLES.items():
        for column, bounds in table.ranges.items():
            value = as_number(table, column, col(column))
            invalid_df = (
                catalog[name]
                .withColumn("number", value)
                .filter(is_out_of_range(value, bounds))
            )
            violation_dfs.append(
                invalid_df.selectExpr(
                    f"'{name}' AS table_name",
                    f"'{column}' AS column_name",
                    "tconst",
                    "double(number) AS bad_value",
                )
            )
    return union_all(violation_dfs)


def find_orphans(catalog: TableFolder, foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """Find referenced title and person IDs that are missing from their parent tables."""
    return (
        profile_foreign_keys(catalog, foreign_keys)
        .filter("is_orphan")
        .selectExpr(
            "child_table AS table_name",
            "column_name",
            "value AS missing_id",
            "row_count",
        )
    )
