"""Raw lines to bronze: seven typed tables and a quarantine table for rejected lines.

The bronze directory has the same layout as a catalog directory, so every other job can read it.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    when,
)

from reelmart.concurrency import run_concurrently
from reelmart.operators.frames import create_literal_df, union_all
from reelmart.operators.joins import get_hot_keys, join_lookup
from reelmart.quality.checks import as_number, is_out_of_range
from reelmart.sources.schemas import SOURCE_TABLES, SourceTable
from reelmart.sources.scratch import materialize, short_lived_intermediates
from reelmart.sources.tables import TableFolder, open_catalog
from reelmart.sources.text_files import (
    filter_data_lines,
    is_well_formed,
    typed_field,
    with_fields,
)

QUARANTINE_TABLE = "quarantine"
MAX_BROADCAST_REFUSALS = 1_000_000

_LINE_COLUMNS = ("line_id", "source_name", "file_name", "line_no", "line_text")


def _apply_rule_by_source(rule: Callable[[SourceTable], Column]) -> Column:
    """Evaluate ``rule`` against each line's source table."""
    source_name = col("source_name")
    cases = [
        when(source_name == name, rule(table)) for name, table in SOURCE_TABLES.items()
    ]
    return coalesce(*cases)


def _first_violation(table: SourceTable) -> Column:
    """Return the first row-level constraint that a line violates, or null."""
    null_checks = [typed_field(table, column).isNull() for column in table.required]
    violation = when(~is_well_formed(table), "malformed").when(
        reduce(operator.or_, null_checks), "null"
    )
    for column, valid_range in table.ranges.items():
        numeric_value = as_number(table, column, typed_field(table, column))
        violation = violation.when(is_out_of_range(numeric_value, valid_range), "check")
    return violation


def _primary_key(table: SourceTable) -> Column:
    return concat_ws(
        "\t", *[typed_field(table, column).cast("string") for column in table.key]
    )


def _write(
    bronze: TableFolder,
    get_valid_lines: Callable[[str], DataFrame],
    rejected_df: DataFrame,
) -> None:
    """Write each source's valid lines, which must already be parsed, and the quarantine table."""

    def write_table(name: str) -> None:
        if name == QUARANTINE_TABLE:
            bronze.write(name, rejected_df.select(*_LINE_COLUMNS, "reason"))
        else:
            table = SOURCE_TABLES[name]
            typed_cols = [
                typed_field(table, column).alias(column) for column in table.columns
            ]
            bronze.write(name, get_valid_lines(name).select(*typed_cols))

    run_concurrently(bronze.spark, write_table, [QUARANTINE_TABLE, *SOURCE_TABLES])


def _parse_source_lines(lines: DataFrame, source_name: str) -> DataFrame:
    return with_fields(lines.filter(col("source_name") == source_name))


def load_typed(lines: DataFrame, bronze_dir: str) -> TableFolder:
    """Overwrite bronze with all well-formed lines, including duplicates, without a shuffle."""
    bronze = open_catalog(lines.sparkSession, bronze_dir)
    data_lines_df = filter_data_lines(lines)
    malformed_df = with_fields(data_lines_df).filter(
        ~_apply_rule_by_source(is_well_formed)
    )
    _write(
        bronze,
        lambda name: _parse_source_lines(data_lines_df, name).filter(
            is_well_formed(SOURCE_TABLES[name])
        ),
        malformed_df.withColumn("reason", lit("malformed")),
    )
    return bronze


def _find_rejected_lines(data_lines_df: DataFrame) -> DataFrame:
    """Return the ``line_id`` and ``reason`` of each rejected line without shuffling line text."""
    validation_cols = _apply_rule_by_source(_first_violation).alias(
        "reason"
    ), _apply_rule_by_source(_primary_key).alias("key")
    checked_df = materialize(
        with_fields(data_lines_df).select("line_id", "source_name", *validation_cols)
    )
    valid_df = checked_df.filter("reason IS NULL")
    dedup_keys = ["key", "source_name"]
    duplicate_keys_df = (
        valid_df.groupBy(*dedup_keys)
        .agg(F.min("line_id").alias("first_id"), count("*").alias("claims"))
        .filter("claims > 1")
    )
    conflicts_df = join_lookup(
        valid_df, duplicate_keys_df, dedup_keys, hot=get_hot_keys(valid_df, "key")
    )
    duplicates_df = conflicts_df.filter("line_id != first_id").selectExpr(
        "line_id", "'duplicate'"
    )
    return (
        checked_df.filter("reason IS NOT NULL")
        .select("line_id", "reason")
        .union(duplicates_df)
    )


def load_checked(lines: DataFrame, bronze_dir: str) -> TableFolder:
    """Overwrite the bronze tables with the lines that satisfy their table's constraints.

    A line is rejected for the first ``reason`` that applies: it is ``malformed``, has a ``null``
    in a required column, fails a range ``check``, or is a ``duplicate`` of an earlier valid line
    by primary key. Foreign keys are not enforced.

    Line text is not shuffled if the rejections fit in a broadcast; otherwise it is shuffled once.
    """
    bronze = open_catalog(lines.sparkSession, bronze_dir)
    data_lines_df = filter_data_lines(lines)
    with short_lived_intermediates(bronze.spark):
        rejections_df = materialize(_find_rejected_lines(data_lines_df))
        if rejections_df.count() <= MAX_BROADCAST_REFUSALS:
            flagged_df = data_lines_df.join(broadcast(rejections_df), "line_id", "left")
        else:
            flagged_df = materialize(
                data_lines_df.join(rejections_df, "line_id", "left"), "source_name"
            )
        valid_df = flagged_df.filter("reason IS NULL")
        _write(
            bronze,
            lambda name: _parse_source_lines(valid_df, name),
            flagged_df.filter("reason IS NOT NULL"),
        )
    return bronze


def profile(bronze: TableFolder) -> DataFrame:
    """Return null and distinct counts for each bronze column, with its source's line counts."""
    columns = [
        (name, column)
        for name, table in SOURCE_TABLES.items()
        for column in table.columns
    ]

    def unpivot_table(name: str) -> DataFrame:
        table_cols = SOURCE_TABLES[name].columns
        stack_args = ", ".join(
            f"{columns.index((name, column))}, string({column})"
            for column in table_cols
        )
        return bronze[name].selectExpr(
            f"stack({len(table_cols)}, {stack_args}) AS (column_no, value)"
        )

    value_counts_df = (
        union_all(map(unpivot_table, SOURCE_TABLES))
        .groupBy("column_no", "value")
        .count()
    )
    column_stats_df = value_counts_df.groupBy("column_no").agg(
        expr("sum(count) AS loaded_rows"),
        expr("sum(if(value IS NULL, count, 0)) AS null_count"),
        expr("count(value) AS distinct_count"),
    )
    malformed_counts_df = (
        bronze[QUARANTINE_TABLE]
        .groupBy("source_name")
        .agg(expr("count_if(reason = 'malformed') AS malformed_lines"))
    )
    columns_df = create_literal_df(
        bronze.spark,
        [(column_no, *column) for column_no, column in enumerate(columns)],
        "column_no int, source_name string, column_name string",
    )
    profile_df = columns_df.join(column_stats_df, "column_no", "left").join(
        malformed_counts_df, "source_name", "left"
    )
    return profile_df.fillna(0).select(
        "source_name",
        "column_name",
        "loaded_rows",
        "malformed_lines",
        "null_count",
        "distinct_count",
    )
