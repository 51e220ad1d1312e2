"""Data quality checks for the stored star schema. Failures are reported without failing the job.

All tables must come from the same completed build, since keys may be inconsistent otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from reelmart.concurrency import run_concurrently
from reelmart.operators.frames import create_literal_df, union_all
from reelmart.plans.build import get_completed_build_id
from reelmart.quality.checks import ForeignKey, profile_foreign_keys
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import TableFolder
from reelmart.warehouse.star import open_silver

KEY_CHECKS = (
    ("dim_profession", ("sk_profession",)),
    ("dim_person", ("sk_person",)),
    ("dim_roles", ("sk_role",)),
    ("dim_genres", ("sk_genre",)),
    ("dim_title", ("sk_title",)),
    ("bridge_profession_group", ("sk_person", "sk_profession")),
    ("bridge_genres", ("sk_title", "sk_genre")),
    ("bridge_kwn_titles", ("sk_title", "sk_person")),
    ("fact_participations", ("sk_person", "sk_title", "sk_role")),
    ("fact_participations", ("sk_person", "sk_title", "category", "job")),
)
CHECKED_TABLES = tuple(dict.fromkeys(table for table, _ in KEY_CHECKS))

# Maps each (key column, parent table) in the participation star schema to its child tables.
_REFERENCING_TABLES = {
    ("sk_person", "dim_person"): (
        "dim_roles",
        "bridge_profession_group",
        "bridge_kwn_titles",
        "fact_participations",
    ),
    ("sk_title", "dim_title"): (
        "dim_roles",
        "bridge_genres",
        "bridge_kwn_titles",
        "fact_participations",
    ),
    ("sk_profession_group", "bridge_profession_group"): (
        "dim_person",
        "fact_participations",
    ),
    ("sk_genre_group", "bridge_genres"): ("dim_title", "fact_participations"),
    ("sk_profession", "dim_profession"): ("bridge_profession_group",),
    ("sk_genre", "dim_genres"): ("bridge_genres",),
    ("sk_kwn_title_group", "bridge_kwn_titles"): ("fact_participations",),
}
PARTICIPATION_FOREIGN_KEYS = [
    ForeignKey(child, column, parent, column)
    for (column, parent), children in _REFERENCING_TABLES.items()
    for child in children
]
RATING_FOREIGN_KEYS = [
    ForeignKey(child, column, parent, column)
    for child, column, parent in (
        ("fact_ratings", "sk_episode", "dim_episode"),
        ("fact_ratings", "sk_person", "dim_person"),
        ("fact_ratings", "sk_profession", "dim_profession"),
        ("fact_ratings", "sk_genre_group", "bridge_genres"),
        ("fact_series_performance", "sk_title", "dim_title"),
        ("fact_series_performance", "sk_season_id", "dim_season"),
        ("fact_series_performance", "sk_time", "dim_time"),
        ("fact_series_performance", "sk_genre", "dim_genres"),
        ("dim_episode", "sk_title", "dim_title"),
        ("dim_season", "sk_title", "dim_title"),
    )
]


def _count_key_violations(silver: TableFolder) -> DataFrame:
    """Count rows per check and invalid ``key``. Valid keys are grouped under a null ``key``."""
    check_columns = ["table_name", "key_columns"]
    keys_df = union_all(
        silver[table].selectExpr(
            f"{check_no} AS check_no", f"array({', '.join(columns)}) AS key"
        )
        for check_no, (table, columns) in enumerate(KEY_CHECKS)
    )
    invalid_key = expr(
        "if(count > 1 OR exists(key, part -> part IS NULL), key, NULL) AS key"
    )
    key_counts_df = keys_df.groupBy("check_no", "key").count()
    results_df = key_counts_df.groupBy("check_no", invalid_key).agg(
        F.sum("count").alias("rows")
    )
    checks_df = create_literal_df(
        silver.spark,
        [
            (check_no, table, ",".join(columns))
            for check_no, (table, columns) in enumerate(KEY_CHECKS)
        ],
        "check_no int, table_name string, key_columns string",
    )
    joined_df = results_df.join(broadcast(checks_df), "check_no").selectExpr(
        *check_columns, "key", "rows"
    )
    zero_counts_df = checks_df.selectExpr(*check_columns, "NULL", "0L")
    return joined_df.union(zero_counts_df).withColumnRenamed("rows", "row_count")


def validate(spark: SparkSession, silver_dir: str, report_dir: str) -> DataFrame:
    """Check :data:`KEY_CHECKS` for nulls and duplicates, and return one row per check.

    Writes three tables to ``report_dir``: ``key_checks`` (the returned summary), ``key_nulls``
    (null count per key column) and ``duplicate_keys`` (row count per duplicate key).
    """
    check_columns = ["table_name", "key_columns"]
    get_completed_build_id(spark, silver_dir, CHECKED_TABLES)
    results_df = materialize(_count_key_violations(open_silver(spark, silver_dir)))
    is_duplicate = "key IS NOT NULL AND row_count > 1"
    null_count_sql = "if(key IS NULL, 0, size(key) - size(array_compact(key)))"
    totals_df = results_df.groupBy(*check_columns).agg(
        expr("sum(row_count) AS row_count"),
        expr(f"sum(row_count * {null_count_sql}) AS null_key_values"),
        expr(f"sum(if({is_duplicate}, row_count, 0)) AS duplicate_rows"),
    )
    summary_df = totals_df.selectExpr(
        "*", "null_key_values + duplicate_rows = 0 AS passed"
    )
    exploded_df = results_df.selectExpr(
        "*", "posexplode(split(key_columns, ',')) AS (place, column_name)"
    )
    outputs = {
        "key_checks": summary_df.selectExpr(
            "*", "int(count_if(passed) OVER ()) AS checks_passed"
        ),
        "key_nulls": exploded_df.groupBy(*check_columns, "column_name").agg(
            expr(
                "sum(if(key IS NOT NULL AND key[place] IS NULL, row_count, 0)) AS null_count"
            )
        ),
        "duplicate_keys": results_df.filter(is_duplicate),
    }
    report = TableFolder(spark, report_dir)
    run_concurrently(spark, lambda name: report.write(name, outputs[name]), outputs)
    return report["key_checks"]


def count_orphans(
    spark: SparkSession, silver_dir: str, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count the checked rows, orphan rows and distinct orphan values for each foreign key."""
    get_completed_build_id(
        spark,
        silver_dir,
        [table for fk in foreign_keys for table in (fk.child, fk.parent)],
    )
    counts_df = (
        profile_foreign_keys(open_silver(spark, silver_dir), foreign_keys)
        .groupBy("child_table", "column_name")
        .agg(
            expr("sum(row_count) AS checked_rows"),
            expr("sum(if(is_orphan, row_count, 0)) AS orphan_rows"),
            expr("count_if(is_orphan) AS orphan_values"),
        )
    )
    foreign_keys_df = create_literal_df(
        spark,
        [(fk.child, fk.column, fk.parent) for fk in foreign_keys],
        "child_table string, column_name string, parent_table string",
    )
    return foreign_keys_df.join(
        counts_df, ["child_table", "column_name"], "left"
    ).fillna(0)
