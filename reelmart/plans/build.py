"""Bronze to silver: build the star schema, resuming after an interruption."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators.frames import create_literal_df, row_counts
from reelmart.sources import storage
from reelmart.sources.journal import Journal, get_last_run, get_completed_steps
from reelmart.sources.schemas import SOURCE_TABLES
from reelmart.sources.tables import IncompleteTableError, open_catalog
from reelmart.warehouse.star import (
    STAR_TABLES,
    build_star_tables,
    open_silver,
    resolve_build_order,
)


def _get_journal_dir(silver_dir: str) -> str:
    return f"{silver_dir}/_builds"


def build_silver(
    spark: SparkSession,
    catalog_dir: str,
    silver_dir: str,
    tables: Collection[str] = STAR_TABLES,
) -> dict[str, DataFrame]:
    """Write the star tables and their dependencies as snappy Parquet; return the stored tables.

    Each table is recorded in the journal once fully written. An interrupted build resumes from the
    recorded tables if the source files are unchanged; any other run overwrites every table.
    """
    catalog = open_catalog(spark, catalog_dir)
    silver = open_silver(spark, silver_dir)
    source_paths = [
        catalog.path(name)
        for name in resolve_build_order(tables)
        if name in SOURCE_TABLES
    ]
    fingerprint = storage.fingerprint_files(spark, source_paths)

    with Journal(spark, _get_journal_dir(silver_dir), fingerprint) as journal:

        def get_or_build_table(
            name: str, build_fn: Callable[[], DataFrame]
        ) -> DataFrame:
            if name not in journal or not silver.is_finished(name):
                silver.write(name, build_fn())
                journal.record(name)
            return silver[name]

        return build_star_tables(catalog, tables, get_or_build_table)


def get_completed_build_id(
    spark: SparkSession, silver_dir: str, tables: Iterable[str] = ()
) -> str:
    """Return the id of the build stored in the silver directory.

    Raises :class:`IncompleteTableError` if the last build is unfinished or omitted any of the star
    ``tables``, because a stale table from an earlier build may have different surrogate keys.
    """
    journal_dir = _get_journal_dir(silver_dir)
    run_id, is_complete = get_last_run(spark, journal_dir) or ("", True)
    if not is_complete:
        raise IncompleteTableError(f"the last build of {silver_dir} has not finished")
    if run_id and (
        stale_tables := (STAR_TABLES.keys() & tables)
        - get_completed_steps(spark, journal_dir, run_id).keys()
    ):
        names = ", ".join(sorted(stale_tables))
        raise IncompleteTableError(f"the last build of {silver_dir} left out {names}")
    return run_id


def describe_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each table."""
    stats = [
        (name, row_count, len(tables[name].columns))
        for name, row_count in row_counts(tables).items()
    ]
    return create_literal_df(
        spark, stats, "table_name string, row_count bigint, column_count int"
    )
