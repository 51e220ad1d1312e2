"""Query entry points that run the data quality checks on a catalog directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans.build import build_silver
from reelmart.quality import sources, warehouse
from reelmart.sources.scratch import new_scratch_path
from reelmart.sources.tables import open_catalog


def source_required_nulls(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Count the nulls in each required source column."""
    return sources.count_required_nulls(open_catalog(spark, catalog_dir))


def source_duplicate_keys(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Find duplicate primary keys in the source tables."""
    return sources.duplicate_keys(open_catalog(spark, catalog_dir))


def source_check_violations(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Find out-of-range runtimes, season and episode numbers, ratings and vote counts."""
    return sources.find_range_violations(open_catalog(spark, catalog_dir))


def source_orphans(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Find title and person IDs referenced by source rows but missing from the catalog."""
    return sources.find_orphans(open_catalog(spark, catalog_dir), sources.FOREIGN_KEYS)


def source_list_orphans(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Find IDs in the known-for, director and writer lists that are missing from the catalog."""
    return sources.find_orphans(
        open_catalog(spark, catalog_dir), sources.LIST_FOREIGN_KEYS
    )


def validate_warehouse(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Build the participation star schema and check its keys for nulls and duplicates."""
    work_dir = new_scratch_path(spark, "validation")
    build_silver(spark, catalog_dir, f"{work_dir}/silver", warehouse.CHECKED_TABLES)
    return warehouse.validate(spark, f"{work_dir}/silver", f"{work_dir}/report")


def warehouse_orphans(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Build the participation star schema and check its foreign keys."""
    silver_dir = new_scratch_path(spark, "silver")
    build_silver(spark, catalog_dir, silver_dir, warehouse.CHECKED_TABLES)
    return warehouse.count_orphans(
        spark, silver_dir, warehouse.PARTICIPATION_FOREIGN_KEYS
    )


def rating_star_orphans(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Build both rating star schemas and check their foreign keys."""
    silver_dir = new_scratch_path(spark, "silver")
    tables = {
        table for fk in warehouse.RATING_FOREIGN_KEYS for table in (fk.child, fk.parent)
    }
    build_silver(spark, catalog_dir, silver_dir, tables)
    return warehouse.count_orphans(spark, silver_dir, warehouse.RATING_FOREIGN_KEYS)
