"""Schemas and constraints for the catalog tables and their update feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple


class Range(NamedTuple):
    """Inclusive bounds of a numeric column."""

    low: int
    high: int | None = None


@dataclass(frozen=True)
class SourceTable:
    """A catalog table definition. ``parents`` maps each foreign key column to its parent table."""

    schema: str
    key: tuple[str, ...]
    required: tuple[str, ...]
    ranges: Mapping[str, Range] = field(default_factory=dict)
    parents: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> dict[str, str]:
        """Column names mapped to data types, in the column order of the export files."""
        return dict(column.split(" ") for column in self.schema.split(", "))


SOURCE_TABLES = {
    "name_basics": SourceTable(
        "nconst string, primary_name string, birth_year int, death_year int, "
        "primary_profession string, known_for_titles string",
        key=("nconst",),
        required=("nconst", "primary_name"),
    ),
    "title_basics": SourceTable(
        "tconst string, title_type string, primary_title string, original_title string, "
        "is_adult int, start_year string, end_year string, runtime_minutes string, genres string",
        key=("tconst",),
        required=(
            "tconst",
            "title_type",
            "primary_title",
            "original_title",
            "is_adult",
        ),
        ranges={"runtime_minutes": Range(1)},
    ),
    "title_akas": SourceTable(
        "title_id string, ordering_no int, title string, region_code string, "
        "language_code string, aka_types string, aka_attributes string, is_original_title int",
        key=("title_id", "ordering_no"),
        required=("title_id", "ordering_no", "title"),
        parents={"title_id": "title_basics"},
    ),
    "title_crew": SourceTable(
        "tconst string, directors string, writers string",
        key=("tconst",),
        required=("tconst",),
        parents={"tconst": "title_basics"},
    ),
    "title_episode": SourceTable(
        "tconst string, parent_tconst string, season_number string, episode_number string",
        key=("tconst",),
        required=("tconst", "parent_tconst"),
        ranges={"season_number": Range(1), "episode_number": Range(1)},
        parents={"tconst": "title_basics", "parent_tconst": "title_basics"},
    ),
    "title_principals": SourceTable(
        "tconst string, ordering_no int, nconst string, category string, job string, "
        "character_list string",
        key=("tconst", "ordering_no"),
        required=("tconst", "ordering_no", "nconst", "category"),
        parents={"tconst": "title_basics", "nconst": "name_basics"},
    ),
    "title_ratings": SourceTable(
        "tconst string, average_rating decimal(3,1), num_votes int",
        key=("tconst",),
        required=("tconst", "average_rating", "num_votes"),
        ranges={"average_rating": Range(0, 10), "num_votes": Range(0)},
        parents={"tconst": "title_basics"},
    ),
}

FEED_SCHEMAS = {
    "dump_lines": (
        "line_id bigint, source_name string, file_name string, line_no bigint, line_text string"
    ),
    "title_updates": (
        "update_id bigint, dump_date date, received_at timestamp, tconst string, "
        "is_deleted boolean, title_type string, primary_title string, original_title string, "
        "is_adult int, start_year string, end_year string, runtime_minutes string, genres string"
    ),
    "rating_updates": (
        "update_id bigint, dump_date date, received_at timestamp, tconst string, "
        "average_rating decimal(3,1), num_votes int"
    ),
}

CATALOG_SCHEMAS = {
    name: table.schema for name, table in SOURCE_TABLES.items()
} | FEED_SCHEMAS
