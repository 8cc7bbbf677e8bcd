"""Helpers for running NumPy and Arrow code on text columns in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive row slices of about `target_bytes` each, never splitting a text."""
    start_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    boundaries = np.flatnonzero(np.diff(start_offsets // target_bytes)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def make_text_udf(
    func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from `func`, which returns one value per row of a slice.

    The first column must be the text column. The UDF is marked nondeterministic only to stop
    Spark from inlining it into downstream filters and evaluating it twice.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = (
            func(*[column[row_slice] for column in columns])
            for row_slice in slice_by_bytes(columns[0])
        )
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    return F.arrow_udf(apply, spark_type).asNondeterministic()


def flatten_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all values, and the values' offsets into them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_bytes(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Split `data` at the given offsets into a zero-copy Arrow binary array."""
    offsets = np.ascontiguousarray(offsets if len(offsets) else [0], np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
