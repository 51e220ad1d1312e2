"""Query entry points that build the star schema tables from a catalog directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmart.sources.scratch import new_scratch_path
from reelmart.sources.tables import open_catalog
from reelmart.warehouse.star import (
    derive_from_catalog,
    look_up_known_titles,
    open_silver,
)

DEFAULT_PERSON = "nm190000001"


def _build_star_table(spark: SparkSession, catalog_dir: str, name: str) -> DataFrame:
    return derive_from_catalog(open_catalog(spark, catalog_dir), name)[name]


def dim_filter(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return one row per series and credited person."""
    return _build_star_table(spark, catalog_dir, "dim_filter")


def dim_title(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return all series, with parsed years and runtime and their genre group key."""
    return _build_star_table(spark, catalog_dir, "dim_title")


def dim_genres(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return the genres of all series, with surrogate keys assigned in name order."""
    return _build_star_table(spark, catalog_dir, "dim_genres")


def dim_profession(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return the professions of all people, with surrogate keys assigned in name order."""
    return _build_star_table(spark, catalog_dir, "dim_profession")


def dim_person(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return people with a profession and a series credit."""
    return _build_star_table(spark, catalog_dir, "dim_person")


def dim_roles(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return one row per character in a series credit."""
    return _build_star_table(spark, catalog_dir, "dim_roles")


def dim_episode(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return the episodes of credited series, with season and episode numbers."""
    return _build_star_table(spark, catalog_dir, "dim_episode")


def dim_season(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return one row per credited series and season number."""
    return _build_star_table(spark, catalog_dir, "dim_season")


def bridge_genres(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return the weighted bridge between credited series and their genres."""
    return _build_star_table(spark, catalog_dir, "bridge_genres")


def bridge_profession_group(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return the weighted bridge between series participants and their professions."""
    return _build_star_table(spark, catalog_dir, "bridge_profession_group")


def bridge_kwn_titles(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return the weighted bridge between people and the series they are known for."""
    return _build_star_table(spark, catalog_dir, "bridge_kwn_titles")


def fact_participations(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return one row per person, series and role."""
    return _build_star_table(spark, catalog_dir, "fact_participations")


def fact_ratings(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return one row per credit on a rated episode."""
    return _build_star_table(spark, catalog_dir, "fact_ratings")


def fact_series_performance(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Return episode count, runtime, votes and rating statistics per season and genre."""
    return _build_star_table(spark, catalog_dir, "fact_series_performance")


def person_known_titles(
    spark: SparkSession, catalog_dir: str, person: str = DEFAULT_PERSON
) -> DataFrame:
    """Write the known-titles bridge and return its rows for the given person."""
    silver = open_silver(spark, new_scratch_path(spark, "silver"))
    silver.write("bridge_kwn_titles", bridge_kwn_titles(spark, catalog_dir))
    return look_up_known_titles(spark, silver.root, person)
