"""Store packed sequences as flat binary files that a trainer can memory-map without parsing."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, format_string, shiftright, unhex

from platmark.llm.packing import SequenceLayout
from platmark.llm.raw_files import write_null_terminated


def record_type(layout: SequenceLayout) -> np.dtype:
    """Return the dtype of one sequence: token ids, position ids and non-padding token count."""
    field_spec = (layout.dtype, (layout.length,))
    return np.dtype(
        [("input_ids", *field_spec), ("position_ids", *field_spec), ("n_tokens", "<u4")]
    )


def write_token_files(
    sequences: DataFrame, layout: SequenceLayout, output_dir: str
) -> None:
    """Write the output of ``packing.pack`` to a new directory of ``.bin`` files, without a shuffle.

    Files contain only ``record_type`` records. Every row is written, including duplicates. Other
    columns are ignored, and empty input produces an empty file.
    """
    if layout.length >= 2**24:
        raise ValueError("a sequence in a token file must be shorter than 2 ** 24")
    # The record's null terminator doubles as the count's fourth (most significant) byte.
    low_bytes = (shiftright("n_tokens", shift) % 256 for shift in (0, 8, 16))
    count_bytes = unhex(format_string("%02x%02x%02x", *low_bytes))
    records = sequences.select(
        concat("input_ids", "position_ids", count_bytes).alias("value")
    )
    write_null_terminated(records, output_dir, ".bin")


def map_token_file(path: str | os.PathLike, layout: SequenceLayout) -> np.ndarray:
    """Memory-map a local token file; ``["input_ids"]`` and ``["position_ids"]`` are 2-D arrays."""
    dtype = record_type(layout)
    return np.memmap(path, dtype, "r") if os.path.getsize(path) else np.zeros(0, dtype)


def cumulative_lengths(record: np.void) -> np.ndarray:
    """Return the ``cu_seqlens`` of one record; a segment starts wherever the position id is 0."""
    n_tokens = record["n_tokens"]
    return np.append(
        np.flatnonzero(record["position_ids"][:n_tokens] == 0), n_tokens
    ).astype(np.int32)
