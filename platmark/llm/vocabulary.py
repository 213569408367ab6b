"""A byte-level BPE vocabulary stored as merge tables, with a dynamic programming encoder.

An encoding truncated at any token boundary is the encoding of the corresponding byte prefix. Every
byte prefix of a piece therefore has exactly one valid last token, and a table of those tokens gives
the encoding of any prefix by backtracking: read an entry, step back by its length, and repeat.

Each entry is computed from the earlier ones. The new byte starts as a single-byte token. Its left
neighbour is, in merge order, each token on the right spine of the preceding entry's merge tree. The
two merge as soon as their merge ranks ahead of the competing merge that would consume the
neighbour. This repeats for the merged token and its own left neighbour until no merge applies.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from platmark.llm.pieces import character_kinds
from platmark.llm.ragged import Ragged

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

_NO_MERGE_RANK = 2**31 - 1
_FEW_PIECES = 128


class Vocabulary:
    """BPE tokens indexed by rank. A token's id is its rank, and lower ranks merge first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        """Every byte must be a token, and every longer token must be a merge of two earlier ones."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.size = max(ranks.values()) + 1
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self.spellings = Ragged.of(
            pa.array(map(token_by_rank.get, range(self.size)), pa.binary())
        )
        self.lengths = self.spellings.lengths()
        self.kinds = character_kinds()
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])

        merges = [
            (*_find_merge_pair(token, ranks), rank)
            for token, rank in ranks.items()
            if len(token) > 1
        ]
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left * self.size + right)
        self._merged = np.append(merged, _NO_MERGE_RANK)
        self._merge_of = dict(zip(self._pairs, merged.tolist(), strict=True))
        self._right_half = np.full(self.size, -1)
        self._right_half[merged] = right

    @classmethod
    def load(
        cls, name: str = DEFAULT_RANK_FILE, directory: str | None = None
    ) -> Vocabulary:
        """Load a file of base64 tokens and their ranks from ``directory`` or ``$TOKENIZER_DIR``."""
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], name)
            .read_bytes()
            .splitlines()
        )
        entries = (line.split() for line in lines if line.strip())
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def last_tokens(self, pieces: Ragged) -> Ragged:
        """Compute the last token of every byte prefix of every piece.

        Each byte position is vectorised across pieces, falling back to a scalar loop once too few
        pieces remain to benefit.
        """
        last_ids = self.byte_ids[pieces.values]
        starts = pieces.offsets[:-1]
        lengths = pieces.lengths()
        offset = 1
        while True:
            starts = starts[lengths > offset]
            lengths = lengths[lengths > offset]
            if len(starts) < _FEW_PIECES:
                break
            self._settle_all(last_ids, starts + offset, offset + 1)
            offset += 1
        for start, length in zip(starts.tolist(), lengths.tolist(), strict=True):
            for pos in range(start + offset, start + length):
                self.settle(last_ids, pos, pos + 1 - start)
        return Ragged(last_ids, pieces.offsets)

    def settle(self, last_ids: np.ndarray, pos: int, prefix_bytes: int) -> None:
        """Replace the single-byte token at ``last_ids[pos]`` with the last token of its prefix."""
        token = last_ids.item(pos)
        while (length := self.lengths.item(token)) < prefix_bytes:
            neighbour = last_ids.item(pos - length)
            competing_rank = _NO_MERGE_RANK
            merged = _NO_MERGE_RANK
            while neighbour >= 0:
                rank = self._merge_of.get(neighbour * self.size + token, _NO_MERGE_RANK)
                merged = rank if rank < competing_rank else merged
                neighbour, competing_rank = self._right_half.item(neighbour), neighbour
            if merged == _NO_MERGE_RANK:
                break
            token = merged
        last_ids[pos] = token

    def _settle_all(
        self, last_ids: np.ndarray, positions: np.ndarray, prefix_bytes: int
    ) -> None:
        """Apply a vectorised ``settle`` to equal-length prefixes of many pieces."""
        while len(positions):
            tokens = last_ids[positions]
            rows = np.arange(len(positions))
            neighbours = last_ids[positions - self.lengths[tokens]]
            competing_ranks = _NO_MERGE_RANK
            merged = np.full(len(positions), _NO_MERGE_RANK)
            while len(rows):
                ranks = self._merged[
                    self._pairs.get_indexer(neighbours * self.size + tokens[rows])
                ]
                mergeable_idx = np.flatnonzero(ranks < competing_ranks)
                merged[rows[mergeable_idx]] = ranks[mergeable_idx]
                non_leaf_idx = np.flatnonzero(self._right_half[neighbours] >= 0)
                rows = rows[non_leaf_idx]
                competing_ranks = neighbours[non_leaf_idx]
                neighbours = self._right_half[competing_ranks]
            merged_idx = np.flatnonzero(merged != _NO_MERGE_RANK)
            positions = positions[merged_idx]
            merged = merged[merged_idx]
            last_ids[positions] = merged
            positions = positions[self.lengths[merged] < prefix_bytes]

    def read_back(self, last_ids: Ragged) -> Ragged:
        """Backtrack through each last-token table to recover its encoding as uint32 ids."""
        is_token_end = np.zeros(len(last_ids.values), bool)
        starts = last_ids.offsets[:-1]
        positions = last_ids.offsets[1:] - 1
        while len(active_idx := np.flatnonzero(positions >= starts)):
            starts = starts[active_idx]
            positions = positions[active_idx]
            is_token_end[positions] = True
            positions = positions - self.lengths[last_ids.values[positions]]
        return Ragged(last_ids.values.astype("<u4"), last_ids.offsets).where(
            is_token_end
        )

    def spell(self, ids: Ragged) -> Ragged:
        """Decode each row of token ids to bytes. Raise ``ValueError`` on an unknown id."""
        if len(ids.values) and (
            ids.values.max() >= self.size or not self.lengths[ids.values].all()
        ):
            raise ValueError("an id is not in the vocabulary")
        return ids.expand(self.spellings)


def _find_merge_pair(token: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int]:
    """Return the ids of the two tokens merged last when encoding the bytes of ``token``."""
    parts = [token[pos : pos + 1] for pos in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, _NO_MERGE_RANK) for left, right in pairwise(parts)
        ]
        if min(pair_ranks) > ranks[token]:
            raise ValueError(f"token {token!r} is not the merge of two earlier tokens")
        pos = pair_ranks.index(min(pair_ranks))
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return ranks[parts[0]], ranks[parts[1]]
