"""Builders for small test corpora and shared brute-force reference implementations."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelmart.operators.frames import create_literal_df

PYTHON_PLAN_NODES = re.compile("Python|Pandas|Arrow|ExistingRDD")
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Column names used by the operators themselves, plus one that requires quoting.
CLASHING_COLUMNS = """value size lot rate copies target known document node bucket block first score kept
component_id n_lines n_shingles n_links spans licenses toxic terms lost key batch text_hash row_hash
token_ids code rank count a.b""".split()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add extra columns whose names collide with those used by the operators."""
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, source])`` rows and add clashing columns."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    df = create_literal_df(
        spark, padded_rows, "doc_id long, text string, source string"
    )
    return with_clashing_columns(df.repartition(3))


def make_embeddings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(vec_id, embedding)`` rows and add clashing columns."""
    df = create_literal_df(spark, rows, "vec_id long, embedding array<double>")
    return with_clashing_columns(df.repartition(3))


def random_words(rng: Random, num_words: int) -> list[str]:
    """Generate random words; duplicates are possible but unlikely."""
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=7))
        for _ in range(num_words)
    ]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str) -> str:
    """Lowercase ASCII letters only."""
    return text.encode().lower().decode()


def reference_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list:
    """For each index in ``ids``, return the smallest non-null ID in its connected component."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in list(components[dst]):
                components[node] = components[src]
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]
