"""Schemas, dependencies and build orchestration for the fifteen star schema tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelmart.concurrency import once_per_key, run_concurrently
from reelmart.operators.joins import with_size_stats
from reelmart.sources.schemas import SOURCE_TABLES
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import TableFolder
from reelmart.warehouse import bridges, dimensions, facts


@dataclass(frozen=True)
class StarTable:
    """Definition of a silver table.

    ``build`` takes the ``inputs`` in order, or the SparkSession if there are none.
    """

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    schema: str


# In topological order: every table must be listed after its dependencies.
STAR_TABLES = {
    "dim_time": StarTable(
        dimensions.dim_time,
        (),
        "sk_time int, year int, decade int, tv_era string, period string",
    ),
    "dim_filter": StarTable(
        dimensions.dim_filter,
        ("series_credits",),
        "sk_title string, title_type string, is_adult int, sk_person string",
    ),
    "dim_genres": StarTable(
        dimensions.dim_genres,
        ("series",),
        "genre_nm string, sk_genre string",
    ),
    "dim_profession": StarTable(
        dimensions.dim_profession,
        ("name_basics",),
        "profession_nm string, sk_profession string",
    ),
    "dim_roles": StarTable(
        dimensions.dim_roles,
        ("series_credits",),
        "sk_role string, sk_person string, sk_title string, title_type string, category string, "
        "job string, characters string, char_rank int",
    ),
    "dim_title": StarTable(
        dimensions.dim_title,
        ("series", "dim_filter"),
        "sk_title string, title_type string, primary_title string, original_title string, "
        "start_year int, end_year int, runtime_minutes int, sk_genre_group string",
    ),
    "dim_person": StarTable(
        dimensions.dim_person,
        ("name_basics", "dim_filter"),
        "sk_person string, primary_name string, birth_year int, death_year int, "
        "sk_profession_group string",
    ),
    "dim_episode": StarTable(
        dimensions.dim_episode,
        ("title_episode", "dim_filter"),
        "sk_episode string, sk_title string, sk_season int, episode_num int",
    ),
    "dim_season": StarTable(
        dimensions.dim_season,
        ("dim_episode",),
        "sk_season_id string, sk_title string, sk_season int",
    ),
    "bridge_genres": StarTable(
        bridges.bridge_genres,
        ("series", "dim_title", "dim_genres"),
        "sk_title string, sk_genre string, sk_genre_group string, weight_factor_gen double",
    ),
    "bridge_profession_group": StarTable(
        bridges.bridge_profession_group,
        ("name_basics", "dim_person", "dim_profession"),
        "sk_person string, sk_profession string, sk_profession_group string, "
        "weight_factor_prf double",
    ),
    "bridge_kwn_titles": StarTable(
        bridges.bridge_kwn_titles,
        ("name_basics", "dim_filter"),
        "sk_title string, sk_person string, sk_kwn_title_group string, weighting_factor_grp double",
    ),
    "fact_participations": StarTable(
        facts.fact_participations,
        (
            "dim_roles",
            "dim_title",
            "dim_person",
            "bridge_kwn_titles",
            "title_principals",
        ),
        "sk_person string, primary_name string, sk_title string, title_type string, "
        "primary_title string, runtime_minutes int, sk_genre_group string, sk_role string, "
        "category string, job string, characters string, sk_profession_group string, "
        "sk_kwn_title_group string, participation_count int",
    ),
    "fact_ratings": StarTable(
        facts.fact_ratings,
        (
            "title_principals",
            "title_ratings",
            "dim_episode",
            "dim_title",
            "dim_profession",
        ),
        "sk_episode string, sk_person string, sk_profession string, sk_genre_group string, "
        "average_rating double, num_votes int",
    ),
    "fact_series_performance": StarTable(
        facts.fact_series_performance,
        ("title_basics", "title_ratings", "series", "dim_episode", "dim_genres"),
        "sk_title string, sk_season_id string, sk_time int, sk_genre string, num_episodes bigint, "
        "total_runtime_min bigint, total_votes bigint, avg_rating double, rating_max double, "
        "rating_min double, stddev_rating double",
    ),
}

# Direct dependencies of each table. Two staging tables sit between the sources and the star schema
# so that the titles and the credits (the largest source) are each filtered only once.
_DEPENDENCIES = {
    **dict.fromkeys(SOURCE_TABLES, ()),
    "series": ("title_basics",),
    "series_credits": ("title_principals", "series"),
    **{name: table.inputs for name, table in STAR_TABLES.items()},
}

Materializer = Callable[[str, Callable[[], DataFrame]], DataFrame]


def open_silver(spark: SparkSession, root: str) -> TableFolder:
    """Open the star schema stored under ``root``. Reading a partially written table fails."""
    return TableFolder(
        spark, root, {name: table.schema for name, table in STAR_TABLES.items()}
    )


def look_up_known_titles(
    spark: SparkSession, silver_dir: str, person: str
) -> DataFrame:
    """Read a person's rows from the stored known-titles bridge using Parquet predicate pushdown."""
    bridge = open_silver(spark, silver_dir)["bridge_kwn_titles"]
    return bridge.filter(bridge.sk_person == person)


def resolve_build_order(names: Iterable[str]) -> list[str]:
    """Return the requested star tables and their transitive dependencies in topological order."""
    required = set(names)
    if unknown := required - STAR_TABLES.keys():
        raise ValueError(f"not in the star schema: {', '.join(sorted(unknown))}")
    for name in reversed(_DEPENDENCIES):
        if name in required:
            required.update(_DEPENDENCIES[name])
    return [name for name in _DEPENDENCIES if name in required]


def _count_consumers(names: Collection[str]) -> Counter[str]:
    """Count the consumers of each table when building ``names``, including the caller."""
    return Counter(
        [
            *names,
            *(
                dependency
                for name in resolve_build_order(names)
                for dependency in _DEPENDENCIES[name]
            ),
        ]
    )


def build_star_tables(
    catalog: TableFolder, names: Collection[str], materializer: Materializer
) -> dict[str, DataFrame]:
    """Build the requested star tables and their dependencies, each as soon as its inputs are ready.

    ``materializer`` takes a table name and a build function, and returns the DataFrame that
    downstream tables read. It decides whether the table is persisted, reused or left as a lazy
    plan. Reusing a table triggers no upstream computation.
    """
    consumer_counts = _count_consumers(names)

    def build_table(name: str) -> DataFrame:
        inputs = run_concurrently(
            catalog.spark, resolve_table, _DEPENDENCIES[name]
        ).values()
        return STAR_TABLES[name].build(*inputs or [catalog.spark])

    @once_per_key
    def resolve_table(name: str) -> DataFrame:
        if name in STAR_TABLES:
            return materializer(name, lambda: build_table(name))
        if name == "series":
            return with_size_stats(dimensions.select_series(catalog["title_basics"]))
        if name == "series_credits":
            credits = dimensions.series_credits(
                catalog["title_principals"], resolve_table("series")
            )
            return materialize(credits) if consumer_counts[name] > 1 else credits
        return catalog[name]

    tables_to_build = [
        name for name in resolve_build_order(names) if name in STAR_TABLES
    ]
    return run_concurrently(catalog.spark, resolve_table, tables_to_build)


def derive_from_catalog(catalog: TableFolder, *names: str) -> dict[str, DataFrame]:
    """Build star tables directly from the catalog, without writing a silver layer.

    Tables with multiple consumers are materialized once; the rest stay in their consumer's plan.
    """
    consumer_counts = _count_consumers(names)

    def materialize_if_shared(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return materialize(build()) if consumer_counts[name] > 1 else build()

    return build_star_tables(catalog, names, materialize_if_shared)
