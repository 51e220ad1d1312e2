"""Test text and CSV file round trips. The names and malformed lines are synthetic."""

from __future__ import annotations

import csv
import gzip

import pytest

from reelmart.operators.frames import create_literal_df
from reelmart.plans import ingest
from reelmart.sources.csv_files import write_csv
from reelmart.sources.schemas import SOURCE_TABLES
from reelmart.sources.tables import open_catalog
from reelmart.sources.text_files import (
    filter_data_lines,
    open_lines,
    read_files,
    write_files,
)
from tests.awkward import NAMES
from tests.support import get_accepted_rows, assert_rows


def test_lines_round_trip_through_part_files(spark, awkward, tmp_path):
    lines_df = open_catalog(spark, awkward)["dump_lines"]
    write_files(lines_df, str(tmp_path / "raw"), lines_per_file=200)
    files = list(tmp_path.glob("raw/source_name=title_principals/*/*/*.txt"))
    header = "\t".join(SOURCE_TABLES["title_principals"].columns)
    assert len(files) > 4
    assert {file.read_text("utf-8").partition("\n")[0] for file in files} == {header}
    columns = ["source_name", "file_name", "line_text"]
    actual_df = filter_data_lines(read_files(spark, str(tmp_path / "raw")))
    assert_rows(
        actual_df.select(*columns),
        filter_data_lines(lines_df).select(*columns).collect(),
    )


def test_line_numbers_are_sequential_across_file_splits(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 1500,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    files = {
        "a+b 100%.tsv": [f"tt{i}\t\t" for i in range(700)],
        "b.tsv": ["h", "", "x"],
    }
    (tmp_path / "title_crew").mkdir()
    for name, texts in files.items():
        (tmp_path / "title_crew" / name).write_text("\n".join(texts) + "\n")
    lines = [
        (name, *line)
        for name, texts in files.items()
        for line in enumerate(texts, start=1)
    ]
    expected = [
        (line_id, "title_crew", *line) for line_id, line in enumerate(lines, start=1)
    ]
    assert_rows(read_files(spark, str(tmp_path)), expected)


def test_loads_gzip_exports_with_dotted_names_and_alternate_headers(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    text = (
        "tconst\taverageRating\tnumVotes\ntt1\t7.5\t10\nNone\t\\N\t-3\ntt2\t7.25\t1\n\n"
    )
    (raw_dir / "title.ratings.tsv.gz").write_bytes(gzip.compress(text.encode()))
    (raw_dir / "read.me").write_text("not a source")
    bronze = ingest.load_typed(
        read_files(spark, str(raw_dir)), str(tmp_path / "bronze")
    )
    ratings_df = bronze["title_ratings"].selectExpr(
        "tconst", "double(average_rating)", "num_votes"
    )
    assert_rows(ratings_df, [("tt1", 7.5, 10), ("None", None, -3)])
    assert_rows(
        bronze[ingest.QUARANTINE_TABLE].select("file_name", "line_no", "line_text"),
        [("title.ratings.tsv.gz", 4, "tt2\t7.25\t1"), ("title.ratings.tsv.gz", 5, "")],
    )
    assert bronze["title_crew"].isEmpty()


@pytest.mark.parametrize("folder", ["absent", "."])
def test_missing_or_empty_raw_directory_raises(spark, tmp_path, folder):
    with pytest.raises(FileNotFoundError):
        open_lines(spark, str(tmp_path / folder))


def test_load_checked_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        bronze = ingest.load_checked(
            open_catalog(spark, awkward)["dump_lines"], str(tmp_path)
        )
    for name, rows in get_accepted_rows(awkward).items():
        assert bronze[name].dtypes == list(SOURCE_TABLES[name].columns.items())
        assert_rows(bronze[name], rows)


def test_csv_export_preserves_special_characters(spark, tmp_path):
    rows = list(
        enumerate([*NAMES, '"', "\\", 'ends in \\"', "#hash", " ", "\\N", "a\r\nb"])
    )
    names_df = create_literal_df(spark, rows, "no int, name string").coalesce(1)
    assert_rows(write_csv(names_df, str(tmp_path), "names"), rows)
    with next(tmp_path.glob("names.csv/*.csv")).open(
        encoding="utf-8", newline=""
    ) as file:
        csv_rows = list(csv.reader(file))
    assert csv_rows == [
        ["no", "name"],
        *([str(row_id), name or ""] for row_id, name in rows),
    ]
