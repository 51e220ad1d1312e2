"""Incremental changes to the titles: inserts, updates and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmart.concurrency import run_concurrently
from reelmart.operators.frames import create_literal_df, row_counts
from reelmart.operators.joins import get_hot_keys, join_lookup
from reelmart.operators.ranking import get_latest_records
from reelmart.sources import storage
from reelmart.sources.incremental import IncrementalTable
from reelmart.sources.schemas import SOURCE_TABLES
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import TableFolder, open_catalog
from reelmart.updates.deliveries import INITIAL_LABEL, VERSION_COLUMNS

# Maps each table to the key columns through which a title delete cascades.
CASCADE_COLUMNS = {"title_basics": ["tconst"]} | {
    name: [
        column for column, parent in table.parents.items() if parent == "title_basics"
    ]
    for name, table in SOURCE_TABLES.items()
    if "title_basics" in table.parents.values()
}


class CurrentTitles:
    """Persisted title table.

    Deleted titles are retained as tombstones so that an older, late-arriving row cannot
    reinsert them.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        source_schema = SOURCE_TABLES["title_basics"].schema
        schema = (
            f"{source_schema}, dump_date date, update_id bigint, is_deleted boolean"
        )
        self.table = IncrementalTable(spark, root, schema, ["tconst"])

    def start(self, title_basics: DataFrame) -> None:
        """Load the initial titles from the full export, if not already loaded."""
        null_version_exprs = ("date(NULL) AS dump_date", "bigint(NULL) AS update_id")
        self.table.commit(
            INITIAL_LABEL,
            title_basics.selectExpr("*", *null_version_exprs, "false AS is_deleted"),
        )

    def apply(self, label: str, title_updates: DataFrame) -> None:
        """Merge one batch of updates. Idempotent, even if replayed under a different label."""
        self.table.upsert(label, title_updates, VERSION_COLUMNS)

    def read(self) -> DataFrame:
        """Return each non-deleted title, with the ``dump_date`` of its last update, if any."""
        return (
            self.table.read().filter("NOT is_deleted").drop("update_id", "is_deleted")
        )


def find_deleted_titles(title_basics: DataFrame, title_updates: DataFrame) -> DataFrame:
    """Return the ``tconst`` of each title in ``title_basics`` whose latest update is a delete."""
    latest_updates = get_latest_records(
        title_updates.select("tconst", *VERSION_COLUMNS, "is_deleted"),
        ["tconst"],
        VERSION_COLUMNS,
    )
    return title_basics.select("tconst").join(
        latest_updates.filter("is_deleted"), "tconst", "left_semi"
    )


def cascade_deletes(catalog: TableFolder, output_dir: str) -> DataFrame:
    """Write the tables in :data:`CASCADE_COLUMNS` without deleted titles, and return row counts.

    Deletes cascade one level only: the episodes of a deleted series lose their link to it but
    are not deleted themselves.
    """
    spark = catalog.spark
    output_catalog = open_catalog(spark, output_dir)
    if storage.qualify_path(spark, output_dir) == storage.qualify_path(
        spark, catalog.root
    ):
        raise ValueError(
            "the remaining tables must go to another folder than the catalog"
        )
    deleted_titles = materialize(
        find_deleted_titles(catalog["title_basics"], catalog["title_updates"])
    )

    def write_filtered_table(name: str) -> DataFrame:
        filtered_df = source_df = catalog[name]
        for column in CASCADE_COLUMNS[name]:
            hot_keys = get_hot_keys(source_df, column)
            filtered_df = join_lookup(
                filtered_df,
                deleted_titles.toDF(column),
                [column],
                "left_anti",
                hot_keys,
            )
        return output_catalog.write(name, filtered_df.select(*source_df.columns))

    counts_after = row_counts(
        run_concurrently(spark, write_filtered_table, CASCADE_COLUMNS)
    )
    counts_before = row_counts({name: catalog[name] for name in CASCADE_COLUMNS})
    return create_literal_df(
        spark,
        [
            (
                name,
                counts_before[name],
                counts_before[name] - counts_after[name],
                counts_after[name],
            )
            for name in CASCADE_COLUMNS
        ],
        "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint",
    )
