"""Query entry points that run the multi-step jobs on a catalog directory.

Each job uses a new directory under ``spark.checkpoint.dir`` unless ``work_dir`` is provided, and
returns a summary of its output.
"""

from __future__ import annotations

import hashlib
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators.frames import create_literal_df
from reelmart.plans import build, end_to_end, ingest, publish, reports
from reelmart.sources import text_files
from reelmart.sources.scratch import materialize, new_scratch_path
from reelmart.sources.tables import open_catalog
from reelmart.sources.targets import CatalogTarget
from reelmart.warehouse.star import derive_from_catalog

# Tables in the regular warehouse load. May include tables that no job produces yet.
LOAD_MANIFEST = (
    "bridge_genres",
    "bridge_profession_group",
    "bridge_kwn_titles",
    "dim_episode",
    "dim_filter",
    "dim_genres",
    "dim_person",
    "dim_roles",
    "dim_profession",
    "dim_title",
    "dim_season",
    "fact_ratings",
    "fact_participations",
    "fact_series_performance",
    "dim_absent",
)

# The (write mode, row limit) of each write in the lifecycle of a published table.
WRITE_SEQUENCE = (
    ("replace", None),
    ("append", None),
    ("fail", None),
    ("replace", 100_000),
)


def _get_catalog_target(spark: SparkSession, work_dir: str) -> CatalogTarget:
    """Return a catalog target whose database is unique to ``work_dir`` and stored under it."""
    database = f"reelmart_{hashlib.sha256(work_dir.encode()).hexdigest()[:16]}"
    return CatalogTarget(spark, database, f"{work_dir}/warehouse")


def ingest_source_files(
    spark: SparkSession, catalog_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the raw lines to files, load them into bronze tables and profile every column."""
    work_dir = work_dir or new_scratch_path(spark, "ingest")
    raw_dir = f"{work_dir}/raw-{uuid4().hex}"
    text_files.write_files(open_catalog(spark, catalog_dir)["dump_lines"], raw_dir)
    lines_df = text_files.read_files(spark, raw_dir)
    return ingest.profile(ingest.load_typed(lines_df, f"{work_dir}/bronze"))


def load_checked_sources(
    spark: SparkSession, catalog_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the raw lines, enforcing the declared constraints, and return the quarantined lines."""
    lines_df = open_catalog(spark, catalog_dir)["dump_lines"]
    bronze = ingest.load_checked(
        lines_df, f"{work_dir or new_scratch_path(spark, 'load')}/bronze"
    )
    return bronze[ingest.QUARANTINE_TABLE].select(
        "line_id", "source_name", "line_text", "reason"
    )


def build_warehouse(
    spark: SparkSession, catalog_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the fifteen star schema tables and return the size of each."""
    silver_dir = f"{work_dir or new_scratch_path(spark, 'build')}/silver"
    return build.describe_tables(
        spark, build.build_silver(spark, catalog_dir, silver_dir)
    )


def publish_warehouse(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Build the star schema, load :data:`LOAD_MANIFEST` into a new target, and count its rows."""
    work_dir = new_scratch_path(spark, "publish")
    build.build_silver(spark, catalog_dir, f"{work_dir}/silver")
    target = _get_catalog_target(spark, work_dir)
    loads_df = publish.publish(
        f"{work_dir}/silver", target, {name: name for name in LOAD_MANIFEST}
    )
    counts_df = publish.get_table_row_counts(target).withColumnRenamed(
        "row_count", "target_rows"
    )
    return loads_df.drop("target_rows").join(counts_df, "table_name", "left")


def publish_table_modes(
    spark: SparkSession, catalog_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run :data:`WRITE_SEQUENCE` on the person dimension and report table stats after each step."""
    dim_person_df = materialize(
        derive_from_catalog(open_catalog(spark, catalog_dir), "dim_person")[
            "dim_person"
        ]
    )
    target = _get_catalog_target(spark, work_dir or new_scratch_path(spark, "publish"))
    table, steps = "Dim_Person", []
    for step_no, (mode, limit) in enumerate(WRITE_SEQUENCE, start=1):
        succeeded = publish.write_table(
            target, dim_person_df, table, mode, limit, ["sk_person"]
        )
        stats_df = target.read(table.lower()).selectExpr(
            "count(*)", "count(DISTINCT sk_person)", "max(sk_person)"
        )
        steps.append((step_no, mode, table.lower(), succeeded, *stats_df.first()))
    return create_literal_df(
        spark,
        steps,
        "step_no int, write_mode string, table_name string, succeeded boolean, row_count bigint, "
        "distinct_people bigint, max_sk_person string",
    )


def files_to_warehouse(
    spark: SparkSession, catalog_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the pipeline from raw lines to published tables and return the season snapshot."""
    work_dir = work_dir or new_scratch_path(spark, "warehouse")
    target = _get_catalog_target(spark, work_dir)
    end_to_end.load_warehouse(
        open_catalog(spark, catalog_dir).path("dump_lines"), work_dir, target
    )
    return target.read("fact_series_performance")


def participation_report(
    spark: SparkSession, catalog_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the participation star schema and write the activity and careers report."""
    work_dir = work_dir or new_scratch_path(spark, "report")
    build.build_silver(spark, catalog_dir, f"{work_dir}/silver", reports.PEOPLE_TABLES)
    return reports.write_participation_report(
        spark, f"{work_dir}/silver", f"{work_dir}/gold"
    )


def collaboration_report(
    spark: SparkSession, catalog_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the participation star schema and write the collaboration and specialisation report."""
    work_dir = work_dir or new_scratch_path(spark, "report")
    build.build_silver(spark, catalog_dir, f"{work_dir}/silver", reports.PEOPLE_TABLES)
    return reports.write_collaboration_report(
        spark, f"{work_dir}/silver", f"{work_dir}/gold"
    )


def market_report(
    spark: SparkSession, catalog_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build both rating star schemas and write the market dashboard datasets."""
    work_dir = work_dir or new_scratch_path(spark, "report")
    build.build_silver(spark, catalog_dir, f"{work_dir}/silver", reports.MARKET_TABLES)
    return reports.write_market_report(spark, f"{work_dir}/silver", f"{work_dir}/gold")
