"""Embedding validation and bounded sampling for index training."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, size, xxhash64

from reelmart.llm.batches import map_values, to_numpy

SAMPLE_ROWS = 8_192

# Encoding allocates many doubles per component, so vectors use smaller batch slices than texts.
_SLICE_VALUES = 2**16


def _is_valid_vector() -> Column:
    is_finite = (
        "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), false))"
    )
    return expr(f"coalesce({is_finite} AND exists(embedding, x -> x != 0), false)")


def most_common_dimension(embeddings: DataFrame) -> int:
    """Return the most common dimension of valid vectors (smallest on ties), or 0 if none exist."""
    dimension_counts = (
        embeddings.filter(_is_valid_vector())
        .groupBy(size("embedding").alias("length"))
        .count()
    )
    most_common = dimension_counts.orderBy(desc("count"), "length").first()
    return most_common.length if most_common else 0


def is_usable(dimension: int) -> Column:
    """Check that ``embedding`` is a finite, nonzero vector of the given dimension."""
    return _is_valid_vector() & (size("embedding") == dimension)


def sample_vectors(vectors: DataFrame, max_rows: int) -> np.ndarray:
    """Collect up to ``max_rows`` vectors, in hash order, from a non-empty DataFrame as a matrix."""
    sample = vectors.select("embedding").orderBy(xxhash64("embedding")).limit(max_rows)
    return to_numpy(sample.toArrow()["embedding"]).astype(float)


def map_vectors(
    df: DataFrame,
    passthrough_columns: Sequence[str],
    encode: Callable[[pa.Array], Sequence[pa.Array]],
    result_schema: str,
) -> DataFrame:
    """Apply ``encode`` to the embeddings and return ``passthrough_columns`` plus its results."""
    return map_values(
        df, passthrough_columns, col("embedding"), encode, result_schema, _SLICE_VALUES
    )


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to double and scale each vector by an exact power of two so squaring cannot overflow."""
    doubles = vectors.astype(float)
    return np.ldexp(doubles, -np.frexp(np.abs(doubles).max(axis=1, keepdims=True))[1])


def unit(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize the vectors, leaving zero vectors unchanged."""
    scaled = rescale_vectors(vectors)
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.where(norms > 0, norms, 1)


def random_rotation(dimension: int, rng: np.random.Generator) -> np.ndarray:
    """Sample an orthogonal matrix uniformly at random."""
    q, r = np.linalg.qr(rng.standard_normal((dimension, dimension)))
    return q * np.sign(np.diag(r))
