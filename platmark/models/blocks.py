"""Convert Arrow batches of examples into bounded-size NumPy blocks for forest tasks."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

import platmark.models

# Pickle the task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(platmark.models)


def matrix(column: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    if not np.isfinite(values).all():
        raise ValueError(
            "a forest needs finite numbers; drop or fill incomplete rows first"
        )
    return values.reshape(len(list_array), -1)


def example_dtype(features: int) -> np.dtype:
    """Return the dtype of a binned example: seeded key hash, quantised label, one byte per feature."""
    return np.dtype([("draw", "<i8"), ("label", "<u4"), ("bins", "u1", (features,))])


def unpack_records(column: Iterable[pa.Scalar], dtype: np.dtype) -> np.ndarray:
    """Concatenate binary values and decode them as an array of ``dtype`` records."""
    return np.frombuffer(b"".join(value.as_buffer() for value in column), dtype)
