"""Helpers for converting Arrow strings and arrays to NumPy in size-bounded batches on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_SIZE = 2**20

ColumnArrays = dict[str, np.ndarray]


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the buffer offset of each string or list, followed by the final end offset."""
    is_large = values.type in (pa.large_string(), pa.large_binary())
    dtype = np.int64 if is_large or pa.types.is_large_list(values.type) else np.int32
    offsets = np.frombuffer(values.buffers()[1], dtype, values.offset + len(values) + 1)
    return offsets[values.offset :].astype(np.int64)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes and the offsets delimiting each text."""
    offsets = get_offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Convert a byte matrix to a binary array with one value per row."""
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column without nulls to a NumPy array.

    Binary values and lists must have equal lengths and are returned as a matrix.
    """
    array = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    if array.type in (pa.binary(), pa.large_binary()):
        return get_bytes_and_offsets(array)[0].reshape(len(array), -1)
    if pa.types.is_nested(array.type):
        return array.flatten().to_numpy().reshape(len(array), -1)
    return array.to_numpy(zero_copy_only=False)


def as_rows(batch: pa.RecordBatch) -> ColumnArrays:
    """Convert a record batch to a dict of column arrays using :func:`to_numpy`."""
    return {name: to_numpy(batch[name]) for name in batch.schema.names}


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield slices of about ``size`` bytes or list elements, never splitting a value."""
    offsets = get_offsets(values)
    starts = np.flatnonzero(np.diff((offsets[:-1] - offsets[0]) // size, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(values)])
    )


def map_values(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    value: Column,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    result_schema: str,
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply ``func`` to a variable-length column in size-bounded slices.

    Each output row has the ``passthrough_cols`` followed by the fields in ``result_schema``.
    """
    input_df = df.select(*passthrough_cols, value.alias("value"))
    schema = StructType(
        input_df.schema.fields[:-1] + StructType.fromDDL(result_schema).fields
    )
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["value"], size):
                *passthrough, values = batch[row_slice].columns
                result = pa.record_batch(
                    [*passthrough, *func(values)], names=arrow_schema.names
                )
                yield result.cast(arrow_schema)

    return input_df.mapInArrow(process_batches, schema)
