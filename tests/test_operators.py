"""Test the generic operators against brute-force results, using low thresholds to cover all paths."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, desc, expr, spark_partition_id

from reelmart.operators.distributions import histogram, quantile, with_running_counts
from reelmart.operators.frames import create_literal_df, number_copies, row_counts
from reelmart.operators.joins import join_lookup
from reelmart.operators.numbering import with_surrogate_key
from reelmart.operators.ranking import (
    get_latest_records,
    top_n_per_group,
    with_previous,
)
from reelmart.operators.regression import fit_linear, fit_trend_lines
from tests.support import assert_rows


def test_surrogate_keys_are_contiguous_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    names = [f"nm{number}" for number in Random(2).sample(range(10**6), 3000)] + [
        "",
        "Ｚ",
        "😀",
    ]
    df = create_literal_df(
        spark, [(name,) for name in names], "name string"
    ).repartition(5)
    expected = [
        (name, f"id_{index}") for index, name in enumerate(sorted(names), start=1)
    ]
    assert_rows(with_surrogate_key(df, "name", "key", "id_"), expected)


def test_duplicates_are_numbered_across_partitions(spark):
    counts = {"a": 1, "b": 10, None: 11, "hot": 95}
    df = create_literal_df(
        spark, [(name,) for name in Counter(counts).elements()], "name string"
    )
    numbered_df = number_copies(df, "copy_no", per_task=10)
    assert_rows(
        numbered_df, [(name, i) for name, count in counts.items() for i in range(count)]
    )
    row_partitions = numbered_df.select("name", spark_partition_id()).collect()
    assert len({partition for name, partition in row_partitions if name == "hot"}) > 3


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    df = spark.range(0, 90_000, 1, 8).selectExpr("if(id % 9 > 0, -1, id) AS key", "id")
    min_ids_df = df.groupBy("key").agg(F.min("id").alias("lowest"))
    joined_df = join_lookup(df, min_ids_df, ["key"]).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    per_key = (
        joined_df.groupBy("key")
        .agg(collect_set("task"), expr("max(id - lowest)"))
        .collect()
    )
    _, hot_key_partitions, id_range = min(per_key)
    assert len(hot_key_partitions) > 3 and id_range == 89_998


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_keys_and_matches_unsalted_join(
    spark, settings, how
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    key_expr = (
        "array('hot', 'hot', 'unmatched', 'unmatched', NULL, string(id))[id % 6] AS key"
    )
    df = spark.range(0, 600, 1, 8).selectExpr(key_expr)
    lookup_df = create_literal_df(
        spark, [("hot", 1), ("5", 2), ("unused", 3)], "key string, value int"
    )
    joined_df = join_lookup(df, lookup_df, ["key"], how, hot=["hot", "unmatched"])
    assert_rows(joined_df, df.join(lookup_df, "key", how).collect())
    row_partitions = joined_df.select("key", spark_partition_id()).collect()
    assert (
        len(
            {
                partition
                for key, partition in row_partitions
                if key in ("hot", "unmatched")
            }
        )
        > 3
    )


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    rows = [(number % 3, number) for number in range(50)]
    df = create_literal_df(spark, rows, "part int, value int").repartition(4)
    top_df = top_n_per_group(df, ["part"], [desc("value")], 2)
    assert_rows(
        top_df, [(1, 0, 48), (2, 0, 45), (1, 1, 49), (2, 1, 46), (1, 2, 47), (2, 2, 44)]
    )
    assert (
        "row_number(), 2, Partial"
        in top_df._jdf.queryExecution().executedPlan().toString()
    )


def test_get_latest_records_returns_entire_latest_row(spark):
    updates = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "x"),
        ("a", 2, 3, None),
        ("a", 2, 3, None),
    ]
    df = create_literal_df(spark, updates, "key string, day int, id int, value string")
    assert_rows(get_latest_records(df, ["key"], ["day", "id"]), [("a", 2, 3, None)])


def test_with_previous_handles_bucket_boundaries_and_gaps(spark):
    rng = Random(3)
    steps = {name: sorted(rng.sample(range(-40, 90), 25)) for name in "ab"}
    value_by_step = {step: rng.choice([None, step * 2]) for step in range(-40, 90)}
    rows = [(name, step, value_by_step[step]) for name in steps for step in steps[name]]
    df = create_literal_df(spark, rows, "name string, step int, value int")
    lagged_df = with_previous(df, ["name"], "step", "value", stretch=8)
    expected = [
        (name, step, previous_step, value_by_step.get(previous_step))
        for name, group_steps in steps.items()
        for step, previous_step in zip(group_steps, [None, *group_steps])
    ]
    assert_rows(
        lagged_df.select("name", "step", "previous.step", "previous.value"), expected
    )


def test_quantiles_of_frequency_tables(spark):
    rng = Random(4)
    samples = {
        size: [rng.randint(1, 6) ** 2 for _ in range(size)] for size in range(1, 30)
    }
    frequencies = [
        (size, *entry) for size in samples for entry in Counter(samples[size]).items()
    ]
    frequency_df = create_literal_df(
        spark, frequencies, "sample int, value int, n bigint"
    )
    probabilities = (0.0, 0.25, 0.5, 0.75, 1.0)
    grouped = with_running_counts(frequency_df, ["sample"], "value", "n").groupBy(
        "sample"
    )
    assert_rows(
        grouped.agg(*[quantile("value", probability) for probability in probabilities]),
        [
            (size, *np.quantile(values, probabilities).tolist())
            for size, values in samples.items()
        ],
    )


@pytest.mark.parametrize(
    ("frequencies", "expected"),
    [
        (
            [(1, 5), (3, 2), (7, 1)],
            [(1, 1.0, 3.0, 5), (2, 3.0, 5.0, 2), (3, 5.0, 7.0, 1)],
        ),
        ([(4, 9)], [(1, 3.5, 4.0, 0), (2, 4.0, 4.5, 9)]),
    ],
)
def test_histogram_bin_edges(spark, frequencies, expected):
    frequency_df = create_literal_df(spark, frequencies, "value int, n bigint")
    assert_rows(histogram(frequency_df, "value", "n", len(expected)), expected)


def test_trend_lines_return_nulls_for_zero_variance(spark):
    points = [("line", 1, 0.3), ("line", 2, 0.5), ("point", 1, 0.1)]
    points += [("flat", x, 0.1) for x in range(3)] + [
        ("upright", 2, y / 10) for y in range(3)
    ]
    df = create_literal_df(spark, points, "shape string, x int, y double")
    assert_rows(
        fit_trend_lines(df, "shape", "x", "y", "points"),
        [
            ("line", 2, 1.0, 0.2, 0.1),
            ("point", 1, None, None, None),
            ("flat", 3, None, 0.0, 0.1),
            ("upright", 3, None, None, None),
        ],
    )


def test_linear_fit_with_collinear_and_constant_features(spark):
    rng = Random(5)
    rows = [(a, 2 * a + 1, 4, a * a, rng.random()) for a in range(40)]
    df = create_literal_df(
        spark, rows, "a int, b int, c int, d int, y double"
    ).repartition(3)
    design_matrix = np.array([(1, *row[:4]) for row in rows], dtype=float)
    fitted = design_matrix @ np.linalg.lstsq(design_matrix, [row[4] for row in rows])[0]
    model = fit_linear(df, ["a", "b", "c", "d"], "y")
    assert_rows(df.select("a", model.prediction()), enumerate(fitted.tolist()))


def test_row_counts_include_empty_tables(spark):
    assert row_counts({"some": spark.range(3), "none": spark.range(0)}) == {
        "some": 3,
        "none": 0,
    }
