"""Ragged arrays stored as flat values and offsets, with conversion to and from Arrow."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_ROW_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, dtype: str = "u1") -> Ragged:
        """Reinterpret a string or binary column as rows of ``dtype``; nulls become empty rows."""
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        itemsize = np.dtype(dtype).itemsize
        if itemsize > 1 and (np.diff(offsets) % itemsize).any():
            raise ValueError(
                f"a value is not a whole number of {itemsize}-byte integers"
            )
        values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values.view(dtype), (offsets - offsets[0]) // itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def lengths(self) -> np.ndarray:
        """Return the number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def sums(self) -> np.ndarray:
        """Return the sum of each row as float64."""
        return np.bincount(self.owners(), self.values, len(self)).astype(
            np.float64, copy=False
        )

    def through(self, lookup_table: np.ndarray) -> Ragged:
        """Map each value ``v`` to ``lookup_table[v]``, preserving row boundaries."""
        return Ragged(lookup_table[self.values], self.offsets)

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter each row to the values where ``mask`` is true."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def expand(self, expansions: Ragged) -> Ragged:
        """Replace each value ``v`` with ``expansions[v]``, flattening within each row."""
        expanded = Ragged.of(
            expansions.to_binary().take(self.values), expansions.values.dtype
        )
        return Ragged(expanded.values, expanded.offsets[self.offsets])

    def to_binary(self) -> pa.BinaryArray:
        """Convert to an Arrow binary array containing the raw bytes of each row."""
        data = np.ascontiguousarray(self.values)
        offsets_buffer = pa.array(self.offsets * data.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets_buffer, pa.py_buffer(data)]
        )

    def to_lists(self, dictionary: pa.Array | None = None) -> pa.ListArray:
        """Convert to an Arrow list array, decoding values as ``dictionary`` indices if given."""
        items = (
            pa.array(self.values)
            if dictionary is None
            else dictionary.take(self.values)
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), items)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each ``n`` in ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def iter_row_slices(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield row slices with at most ``max_values`` values; an oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch a partition so that each batch has about ``target_bytes`` in the binary ``column``.

    A fixed overhead is counted per row, so that batches of empty rows are also bounded.
    """
    buffer: list[pa.RecordBatch] = []
    buffered_bytes = 0
    for batch in batches:
        offsets = Ragged.of(batch[column]).offsets + _ROW_OVERHEAD_BYTES * np.arange(
            len(batch) + 1
        )
        for row_slice in iter_row_slices(offsets, target_bytes // 8):
            buffer.append(batch[row_slice])
            buffered_bytes += offsets[row_slice.stop] - offsets[row_slice.start]
            if buffered_bytes >= target_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
