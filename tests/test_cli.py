"""Test the CLI end to end, from raw ingestion to reporting."""

from __future__ import annotations

import json

import pytest

from reelmart.cli import main
from tests.support import (
    get_accepted_rows,
    assert_matches_sql,
    assert_rows,
    run_reference_sql,
    write_catalog,
)


def test_commands_run_pipeline_end_to_end(spark, awkward, tmp_path):
    bronze, silver, gold = (
        str(tmp_path / layer) for layer in ("bronze", "silver", "gold")
    )
    manifest = tmp_path / "manifest.json"
    manifest.write_text(json.dumps({"dim_title": "Series"}))

    main(["ingest", f"{awkward}/dump_lines.parquet", bronze, "--checked"])
    main(["build", bronze, silver])
    main(["validate", silver, gold, "--foreign-keys"])
    main(["publish", silver, "from_the_command_line", "--manifest", str(manifest)])
    main(["report", "participation", silver, gold])
    main(["query", "role_totals", bronze, "--output", f"{gold}/roles"])

    accepted_dir = write_catalog(tmp_path / "accepted", get_accepted_rows(awkward))
    results = {
        "validate_warehouse": spark.read.parquet(f"{gold}/key_checks.parquet"),
        "dim_title": spark.table("from_the_command_line.series"),
        "career_peak": spark.read.parquet(f"{gold}/career_peak_by_decade.parquet"),
        "role_totals": spark.read.parquet(f"{gold}/roles"),
    }
    for name, result_df in results.items():
        assert_matches_sql(result_df, name, accepted_dir)
    queries = ("warehouse_orphans", "rating_star_orphans")
    expected = [
        row
        for name in queries
        for row in run_reference_sql(name, accepted_dir).fetchall()
    ]
    assert_rows(spark.read.parquet(f"{gold}/foreign_keys.parquet"), expected)


def test_rejects_unknown_query(awkward):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", awkward])
