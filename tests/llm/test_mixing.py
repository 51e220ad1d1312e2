"""Test source mixing: target sizes, sampling rate optimality and rounding."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from reelmart.llm import mixing
from reelmart.llm.lookups import BROADCAST_ROWS_SETTING
from reelmart.llm.queries import cyclic_weights
from tests.llm.corpus import make_documents, split_words
from tests.support import assert_rows

COLUMNS = (
    "document.doc_id",
    "document.source",
    "size",
    "source_size",
    "target",
    "rate",
    "copies",
)

# Document count per source, with sources in code point order.
SOURCES = {"": 150, "Z": 900, "a": 4, "blank": 0, "Ｚ": 200, "😀": 300, None: 150}


def corpus() -> list[tuple]:
    rng = Random(6)
    sources = Counter(SOURCES).elements()
    sizes = (int(rng.lognormvariate(3, 1)) + 1 for _ in range(10**6))
    rows = [
        (i, "w x\t" * size, name) for i, (name, size) in enumerate(zip(sources, sizes))
    ]
    edge_cases = [
        (-1, None, "blank"),
        (-2, " \n", "Z"),
        (None, "no id", "Z"),
        (-3, "w " * 20_000, "Z"),
    ]
    return [*rows, *edge_cases, *[(-4, "a much repeated row", "😀")] * 500]


@pytest.fixture(scope="module")
def mix(spark):
    return mixing.mix_sources(make_documents(spark, corpus()), cyclic_weights)


@pytest.fixture(scope="module")
def by_source(mix):
    grouped = defaultdict(list)
    for row in mix.select(*COLUMNS).collect():
        grouped[row.source].append(row)
    return grouped


def test_redistributes_excess_from_capped_sources():
    shares = mixing.allocate_with_caps(
        100, np.array([1.0, 2, 3, 4]), np.array([100.0, 100, 40, 10])
    )
    assert shares.tolist() == pytest.approx([50 / 3, 100 / 3, 40, 10])
    assert mixing.allocate_with_caps(
        100, np.array([1.0, 0]), np.array([30.0, 500])
    ).tolist() == [30, 0]


def test_sizes_and_targets(by_source):
    actual = [row[:3] for rows in by_source.values() for row in rows]
    assert_rows(
        actual,
        [(doc_id, source, len(split_words(text))) for doc_id, text, source in corpus()],
    )
    sizes = {source: sum(row.size for row in by_source[source]) for source in SOURCES}
    per_weight = (sum(sizes.values()) - 3 * sizes["a"]) / 9
    targets = [
        per_weight,
        2 * per_weight,
        3 * sizes["a"],
        0,
        *np.array([2, 3, 1]) * per_weight,
    ]
    for source, target in zip(SOURCES, targets, strict=True):
        ((size, actual_target),) = {
            (row.source_size, row.target) for row in by_source[source]
        }
        assert (size, actual_target) == (sizes[source], pytest.approx(target))


def test_rates_satisfy_entropy_optimality_conditions(by_source):
    for rows in by_source.values():
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, abs=0.5
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in rows
            if row.size and 0 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        assert all(row.rate == 1 for row in rows if not row.size)


def test_copy_counts_are_rounded_rates_and_approximate_targets(by_source):
    for rows in by_source.values():
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in rows
        )
        sampled_size = sum(row.copies * row.size for row in rows)
        assert sampled_size == pytest.approx(rows[0].target, rel=0.005)


def test_copy_counts_are_independent_of_query_plan_and_row_order(spark, settings, mix):
    settings({BROADCAST_ROWS_SETTING: -1, "spark.sql.shuffle.partitions": 3})
    reordered_mix = mixing.mix_sources(
        make_documents(spark, corpus()[::-1]), cyclic_weights
    )
    columns = ("document.doc_id", "copies")
    assert_rows(reordered_mix.select(*columns), mix.select(*columns).collect())


def test_repeat_documents_replicates_full_rows(spark, mix, by_source):
    mixed = mixing.repeat_documents(mix)
    assert mixed.columns == make_documents(spark, []).columns
    copies = [
        row for rows in by_source.values() for row in rows for _ in range(row.copies)
    ]
    assert_rows(
        mixed.select("doc_id", "size"), [(row.doc_id, "extra") for row in copies]
    )


def test_handles_skewed_source_with_uniform_sizes_and_zero_weight_source(spark):
    docs = spark.range(90_000).selectExpr(
        "id AS doc_id", "array('a', 'a', 'b')[id % 3] AS source"
    )
    mixed = mixing.mix_sources(docs, lambda _: [1, 0], lit(10), budget=0.5)
    copies_by_source = dict(
        mixed.groupBy("document.source").agg(F.sum("copies")).collect()
    )
    assert copies_by_source == {"a": pytest.approx(45_000, rel=0.025), "b": 0}


def test_empty_input_returns_no_rows_and_invalid_weights_raise(spark):
    assert mixing.mix_sources(make_documents(spark, []), cyclic_weights).collect() == []
    with pytest.raises(ValueError):
        mixing.mix_sources(make_documents(spark, [(1, "a")]), lambda _: [-1])
