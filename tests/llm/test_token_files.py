"""Test that packed sequences round-trip exactly through flat token files."""

import pytest

from platmark.llm.packing import SequenceLayout, pack_texts
from platmark.llm.token_files import (
    cumulative_lengths,
    map_token_file,
    write_token_files,
)
from platmark.runtime import materialize


def read_stored_sequences(directory, layout):
    records = (
        record
        for path in directory.glob("*.bin")
        for record in map_token_file(path, layout)
    )
    return sorted(
        (
            record["input_ids"].tobytes(),
            record["position_ids"].tobytes(),
            [*cumulative_lengths(record)],
        )
        for record in records
    )


@pytest.mark.parametrize("length", [300, 70_000], ids=["16-bit", "32-bit"])
def test_sequences_round_trip_exactly(odd_docs, vocabulary, tmp_path, length):
    layout = SequenceLayout(vocabulary.size, length)
    sequences_df = materialize(pack_texts(odd_docs, vocabulary, layout))
    write_token_files(sequences_df, layout, str(tmp_path / "tokens"))
    packed = sequences_df.select("input_ids", "position_ids", "cu_seqlens").collect()
    assert packed and read_stored_sequences(tmp_path / "tokens", layout) == sorted(
        map(tuple, packed)
    )


def test_empty_input_writes_no_records(no_docs, vocabulary, tmp_path):
    layout = SequenceLayout(vocabulary.size)
    write_token_files(
        pack_texts(no_docs, vocabulary, layout), layout, str(tmp_path / "tokens")
    )
    assert read_stored_sequences(tmp_path / "tokens", layout) == []
