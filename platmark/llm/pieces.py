"""Pre-tokenization: split text into the pieces that byte-level BPE encodes independently.

Whether ``SPLIT_PATTERN`` starts a match at a character depends only on the few characters around
it, so a whole block is split with vectorised comparisons instead of one regex match per piece.
"""

from __future__ import annotations

import sys

import numpy as np
import tiktoken

from platmark.llm.ragged import Ragged
from platmark.llm.texts import translate

# The regex that the rank files were trained with, and the contractions it matches as one piece.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_LOOKAHEAD = 4


def character_kinds() -> np.ndarray:
    """Build a lookup table classifying each code point as letter, number, whitespace or other.

    The classes grow with every Unicode release, so they are read from tiktoken's own regex engine:
    with a character class as its pattern and no merges, it encodes only characters in that class.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "ignore")
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    char_classes = np.full(len(code_points), _OTHER, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}",
        _NUMBER: r"\p{N}",
        _SPACE: r"\s",
    }.items():
        encoder = tiktoken.Encoding(
            "kind", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched_chars = bytes(encoder.encode_ordinary(all_chars)).decode()
        char_classes[np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")] = (
            char_class
        )
    return char_classes


def compute_piece_offsets(texts: Ragged, char_classes: np.ndarray) -> np.ndarray:
    """Return the start byte offset of each piece in the UTF-8 texts, plus the final end offset."""
    data = np.concatenate([texts.values, np.zeros(_LOOKAHEAD, np.uint8)])
    byte_classes = translate(data, char_classes[:256].tobytes())
    lead_offsets, widths, code_points = _decode_multibyte_characters(data)
    for i in range(4):
        byte_classes[lead_offsets[widths > i] + i] = char_classes[
            code_points[widths > i]
        ]

    is_text_boundary = np.zeros(len(data), bool)
    is_text_boundary[texts.offsets] = True
    is_piece_start = is_text_boundary.copy()
    is_piece_start[1:] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last character of a whitespace run. If it is a space, it starts the next piece.
    ends_whitespace = (
        (byte_classes[:-1] == _SPACE)
        & (byte_classes[1:] != _SPACE)
        & ~is_text_boundary[1:]
    )
    is_piece_start[1:] &= ~(ends_whitespace & (data[:-1] == ord(" ")))
    is_piece_start[:-1] |= ends_whitespace & (data[:-1] < 0x80)
    is_piece_start[lead_offsets[ends_whitespace[lead_offsets + widths - 1]]] = True

    apostrophes = np.flatnonzero(is_piece_start & (data == ord("'")))
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for i in range(1, len(contraction)):
            matches = matches[
                (data[matches + i] == contraction[i]) & ~is_text_boundary[matches + i]
            ]
        is_piece_start[matches + 1] = False
        is_piece_start[matches + len(contraction)] = True
    return np.flatnonzero(is_piece_start[: len(texts.values) + 1])


def _decode_multibyte_characters(
    data: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lead byte offset, byte width and code point of each non-ASCII character."""
    lead_offsets = np.flatnonzero(data >= 0xC0)
    lead_bytes = data[lead_offsets].astype(np.int64)
    widths = 2 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    code_points = lead_bytes & (0x7F >> widths)
    for i in range(1, 4):
        code_points = np.where(
            widths > i, code_points << 6 | data[lead_offsets + i] & 0x3F, code_points
        )
    return lead_offsets, widths, np.minimum(code_points, sys.maxunicode)
