"""Test that duplicate key counts are exact and per-task load does not grow with table size."""

from __future__ import annotations

from reelmart.operators import joins
from reelmart.quality import checks
from reelmart.quality.queries import source_duplicate_keys
from tests.support import assert_rows, max_partition_share, plan_of, write_catalog


def run_duplicate_key_check(spark, catalog_dir, keys):
    credits = [(*key, "nm1", None, None, None) for key in keys]
    return source_duplicate_keys(
        spark, write_catalog(catalog_dir, {"title_principals": credits})
    )


def test_no_partial_aggregation_before_shuffle(spark, tmp_path):
    nodes = plan_of(run_duplicate_key_check(spark, tmp_path, [("t1", 1)])).splitlines()
    shuffle_inputs = [
        child for node, child in zip(nodes, nodes[1:]) if "Exchange" in node
    ]
    assert len(shuffle_inputs) == 7 and not any(
        "Aggregate" in node for node in shuffle_inputs
    )


def test_partition_count_scales_with_key_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(checks, "KEYS_PER_TASK", 200)
    keys = [(f"t{number // 10}", number % 10) for number in range(3_000)]
    result_df = run_duplicate_key_check(spark, tmp_path, keys * 2)
    assert_rows(
        result_df,
        [("title_principals", f"{title}:{ordering}", 2) for title, ordering in keys],
    )
    assert max_partition_share(result_df) < 0.06


def test_hot_keys_use_map_side_aggregation(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "HOT_TABLE_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 400)
    counts = {
        ("t1", 1): 2_000,
        (None, None): 1_500,
        ("t1", 2): 2,
        ("t1", None): 3,
        ("t2", 1): 1,
    }
    keys = [key for key, count in counts.items() for _ in range(count)]
    result_df = run_duplicate_key_check(spark, tmp_path, keys)
    assert plan_of(result_df).count("ENSURE_REQUIREMENTS") == 1
    assert_rows(
        result_df.drop("table_name"),
        [("t1:1", 2_000), ("", 1_500), ("t1:2", 2), ("t1", 3)],
    )
