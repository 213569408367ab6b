"""Executor-side Arrow batch operations on households and their aggregated answer counts.

An ``ANSWER_LIST_SCHEMA`` row summarizes ``total`` households in three parallel arrays: a category's
slot, one of its non-default values, and the number of households with that value.

A *packed* row replaces the arrays with one string, ``answers``, of semicolon-delimited
``count:slot:value`` entries. Spark transfers it as a single value at a fraction of the size.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ANSWER_LIST_SCHEMA = (
    "total long, slots array<int>, answers array<string>, counts array<long>"
)
# Escape sequences, applied in this order so that values never contain the semicolon delimiter.
_ESCAPES = (("%", "%25"), (";", "%3B"))

# Adding defaults and names makes rows many times larger, so shares are computed in small chunks.
_SHARE_BATCH_ROWS = 512


def count(
    key: Sequence[str],
    defaults: Sequence[str | None],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count households' non-default ``answers`` (indexed by slot) per batch and ``key``."""
    for batch in filter(len, batches):
        values = batch["answers"].flatten()
        row_idx, slots = np.divmod(np.flatnonzero(values.is_valid()), len(defaults))
        answers = values.drop_null()
        default_values = pa.array(defaults, values.type).take(slots)
        non_default = np.flatnonzero(
            pc.not_equal(answers, default_values).fill_null(True)
        )
        entries = (
            row_idx[non_default],
            slots[non_default],
            answers.take(non_default),
            None,
        )
        yield _sum_entries_by_key(batch.select(key), None, *entries)


def add_up(
    key: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum key-sorted rows by key, holding only one batch and one partial aggregate in memory."""
    pending = []
    for batch in filter(len, batches):
        tables = [pa.table(chunk).cast(batch.schema) for chunk in (*pending, batch)]
        (combined,) = pa.concat_tables(tables).combine_chunks().to_batches()
        row_idx = combined["slots"].value_parent_indices()
        entry_columns = (
            combined[name].flatten() for name in ("slots", "answers", "counts")
        )
        sums = _sum_entries_by_key(
            combined.select(key), combined["total"], row_idx, *entry_columns
        )
        if len(sums) > 1:
            yield sums[:-1]
        pending = [sums[-1:]]
    yield from pending


def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each row's arrays into a packed ``answers`` string."""
    for batch in filter(len, batches):
        values = batch["answers"].flatten().cast("string")
        for raw, escaped in _ESCAPES:
            values = pc.replace_substring(values, raw, escaped)
        numeric_fields = (
            batch[name].flatten().cast("string") for name in ("counts", "slots")
        )
        entries = pc.binary_join_element_wise(*numeric_fields, values, ":")
        entry_lists = _build_list_array(
            batch["slots"].value_parent_indices().to_numpy(), len(batch), entries
        )
        passthrough = batch.drop_columns(["slots", "answers", "counts"])
        yield passthrough.append_column("answers", pc.binary_join(entry_lists, ";"))


def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize each row's packed ``answers`` string into arrays."""
    for batch in filter(len, batches):
        (row_idx, codes, entries), result = _parse_packed_entries(
            batch["answers"]
        ), batch.drop_columns("answers")
        for name in entries.schema.names:
            result = result.append_column(
                name, _build_list_array(row_idx, len(batch), entries[name].take(codes))
            )
        yield result


def pool(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch of packed rows into one ``ANSWER_LIST_SCHEMA`` row."""
    for batch in filter(len, batches):
        _, codes, entries = _parse_packed_entries(batch["answers"])
        counts = entries["counts"].to_numpy() * np.bincount(codes)
        entry_columns = entries["slots"], entries["answers"], counts
        columns = [
            pa.ListArray.from_arrays([0, len(entries)], column)
            for column in entry_columns
        ]
        total = pa.array([pc.sum(batch["total"]).as_py()], pa.int64())
        yield pa.record_batch([total, *columns], names=["total", *entries.schema.names])


def with_defaults(
    defaults: Sequence[str | None],
    total: pa.Array,
    slots: pa.Array,
    answers: pa.Array,
    counts: pa.Array,
) -> pa.Array:
    """Return each row's ``(slot, value, households)`` list, assigning remainders to defaults."""
    row_idx = slots.value_parent_indices().to_numpy()
    slots = slots.flatten().to_numpy()
    counts = counts.flatten().to_numpy()
    remaining = _compute_remaining_counts(
        total.to_numpy(), len(defaults), row_idx, slots, counts
    )
    default_rows, default_slots, default_counts = remaining
    default_values = pa.array(defaults, answers.type.value_type).take(default_slots)
    entries = {
        "slot": np.concatenate([slots, default_slots]).astype(np.int32),
        "value": pa.concat_arrays([answers.flatten(), default_values]),
        "households": np.concatenate([counts, default_counts]),
    }
    row_idx = np.concatenate([row_idx, default_rows])
    order = np.argsort(row_idx, kind="stable")
    return _build_list_array(
        row_idx[order],
        len(total),
        pa.record_batch(entries).to_struct_array().take(order),
    )


def shares(
    names: Sequence[str],
    defaults: Sequence[str | None],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace ``total`` and packed ``answers`` with a map from ``name_value`` to its share."""
    names = pa.array(names, pa.string())
    defaults = pa.array(defaults, pa.string())
    chunks = (
        b[start : start + _SHARE_BATCH_ROWS]
        for b in batches
        for start in range(0, len(b), _SHARE_BATCH_ROWS)
    )
    for chunk in chunks:
        (row_idx, codes, entries), total = (
            _parse_packed_entries(chunk["answers"]),
            chunk["total"].to_numpy(),
        )
        slots, counts = (
            entries[name].to_numpy()[codes] for name in ("slots", "counts")
        )
        default_rows, default_slots, default_counts = _compute_remaining_counts(
            total, len(names), row_idx, slots, counts
        )
        features = pc.binary_join_element_wise(
            pa.concat_arrays([names.take(entries["slots"]), names]),
            pa.concat_arrays([entries["answers"], defaults]),
            "_",
        )
        row_idx = np.concatenate([row_idx, default_rows])
        order = np.argsort(row_idx, kind="stable")
        keys = features.take(
            np.concatenate([codes, len(entries) + default_slots])[order]
        )
        share_values = (np.concatenate([counts, default_counts]) / total[row_idx])[
            order
        ]
        key_lists = _build_list_array(row_idx[order], len(chunk), keys)
        if pc.any(pc.match_substring(names, "_")).as_py():
            _require_unique_feature_names(key_lists)
        share_maps = pa.MapArray.from_arrays(key_lists.offsets, keys, share_values)
        yield chunk.drop_columns(["total", "answers"]).append_column(
            "shares", share_maps
        )


def _compute_remaining_counts(
    total: np.ndarray, num_slots: int, row_idx, slots, counts
) -> tuple[np.ndarray, ...]:
    """Return the row indices, slots and remainders where the counts sum to less than the total."""
    remaining = total[:, None].repeat(num_slots, axis=1)
    np.subtract.at(remaining.reshape(-1), row_idx * num_slots + slots, counts)
    return *np.nonzero(remaining), remaining[remaining != 0]


def _require_unique_feature_names(features: pa.ListArray) -> None:
    """Raise on map key collisions, e.g. ``a_b`` with value ``c`` and ``a`` with value ``b_c``."""
    map_keys = pa.table(
        {"row": features.value_parent_indices(), "name": features.flatten()}
    )
    if len(map_keys.group_by(map_keys.column_names).aggregate([])) < len(map_keys):
        raise ValueError("two attributes give a city shares of the same name")


def _parse_packed_entries(
    packed: pa.Array,
) -> tuple[np.ndarray, np.ndarray, pa.RecordBatch]:
    """Return each entry's row index and dictionary code, plus the parsed distinct entries."""
    entry_lists = pc.split_pattern(packed.cast("string"), ";")
    entries = entry_lists.flatten().dictionary_encode()
    fields = pc.split_pattern(entries.dictionary, ":", max_splits=2)
    counts, slots, values = (pc.list_element(fields, position) for position in range(3))
    for raw, escaped in reversed(_ESCAPES):
        values = pc.replace_substring(values, escaped, raw)
    distinct = {
        "slots": slots.cast("int32"),
        "answers": values,
        "counts": counts.cast("int64"),
    }
    row_idx = entry_lists.value_parent_indices().to_numpy()
    return row_idx, entries.indices.to_numpy(), pa.record_batch(distinct)


def _sum_entries_by_key(
    keys: pa.RecordBatch, totals, row_idx, slots, answers, counts
) -> pa.RecordBatch:
    """Sum entries by key, preserving key order. ``totals`` or ``counts`` of None means 1 each."""
    group_ids = np.zeros(len(keys), np.int64)
    for column in keys.columns:
        codes = (
            group_ids * len(keys)
            + column.dictionary_encode("encode").indices.to_numpy()
        )
        group_ids = np.asarray(pa.array(codes).dictionary_encode().indices, np.int64)
    first_rows = np.unique(group_ids, return_index=True)[1]
    encoded = answers.dictionary_encode()
    shape = len(first_rows), np.asarray(slots).max() + 1, len(encoded.dictionary)
    flat_idx = np.ravel_multi_index(
        (group_ids[np.asarray(row_idx)], slots, encoded.indices), shape
    )
    flat_idx, inverse = np.unique(flat_idx, return_inverse=True)
    group_idx, slot_idx, answer_idx = np.unravel_index(flat_idx, shape)
    entry_columns = (
        slot_idx.astype(np.int32),
        encoded.dictionary.take(answer_idx),
        _sum_by_index(inverse, counts),
    )
    columns = [
        _sum_by_index(group_ids, totals),
        *(
            _build_list_array(group_idx, len(first_rows), values)
            for values in entry_columns
        ),
    ]
    names = [*keys.schema.names, "total", "slots", "answers", "counts"]
    return pa.record_batch([*keys.take(first_rows).columns, *columns], names=names)


def _sum_by_index(indices: np.ndarray, weights: pa.Array | None) -> np.ndarray:
    return np.bincount(indices, weights).astype(np.int64)


def _build_list_array(
    row_idx: np.ndarray, num_rows: int, entries: pa.Array | np.ndarray
) -> pa.ListArray:
    offsets = row_idx.searchsorted(np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, entries)
