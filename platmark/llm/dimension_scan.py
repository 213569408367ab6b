"""Adaptive dimension scan of one inverted list (after Gao and Long, *ADSampling*, 2023).

A candidate beats a query's k-th best inner product if and only if their unit vectors lie within
some radius. After a random rotation, the first ``m`` of ``D`` dimensions hold a fraction of that
squared distance which follows Beta(m / 2, (D - m) / 2). Dimensions are therefore read a block at a
time, and a candidate is pruned as soon as its partial distance rejects the hypothesis that it is
within the radius. Exact scores are computed only for candidates that pass every test.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from platmark.llm.inverted_lists import (
    MAX_BATCH_CELLS,
    normalise_vectors,
    squared_distances,
)
from platmark.llm.ragged import concat_ranges

_QUERY_BATCH_SIZE = 256
_ROUNDING_TOLERANCE = 1e-5
_DENSE_FRACTION = 0.1


@dataclass(frozen=True)
class RotatedVectors:
    """Vectors with their ids and norms, and their rotated unit vectors as column blocks."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    blocks: list[np.ndarray]

    def __getitem__(self, rows: slice) -> RotatedVectors:
        blocks = [block[rows] for block in self.blocks]
        return RotatedVectors(
            self.ids[rows], self.vectors[rows], self.norms[rows], blocks
        )


class DimensionScan:
    """Top-k search using a random rotation and a per-block limit on the partial distance.

    ``significance`` is the probability that one test prunes a candidate exactly at the radius.
    """

    def __init__(
        self, dimensions: int, block_width: int, significance: float, seed: int
    ):
        rng = np.random.default_rng(seed)
        self.rotation, _ = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))
        self.cuts = list(range(block_width, dimensions, block_width))
        beta_samples = (
            rng.beta(cut / 2, (dimensions - cut) / 2, 2**16) for cut in self.cuts
        )
        self.limits = [
            *(float(np.quantile(sample, 1 - significance)) for sample in beta_samples),
            1.0,
        ]

    def rotate(self, ids: np.ndarray, vectors: np.ndarray) -> RotatedVectors:
        """Normalise and rotate the vectors, then split them into column blocks for scanning."""
        unit_vectors, norms = normalise_vectors(vectors)
        blocks = np.split(unit_vectors @ self.rotation, self.cuts, axis=1)
        return RotatedVectors(
            ids, vectors, norms, [block.astype(np.float32) for block in blocks]
        )

    def top(
        self,
        queries: RotatedVectors,
        min_scores: np.ndarray,
        members: RotatedVectors,
        k: int,
    ) -> tuple[np.ndarray, ...]:
        """Return each query's top ``k`` matches as ``(query row, member id, score)``.

        Matches scoring below the query's entry in ``min_scores`` are excluded.
        """
        results = []
        for start in range(0, len(min_scores), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            rows, ids, scores = self._top(
                queries[batch], min_scores[batch].copy(), members, k
            )
            results.append((rows + start, ids, scores))
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    def _top(
        self,
        queries: RotatedVectors,
        min_scores: np.ndarray,
        members: RotatedVectors,
        k: int,
    ) -> tuple[np.ndarray, ...]:
        """Scan members in growing chunks, raising ``min_scores`` in place after each chunk."""
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        start, chunk_size = 0, 2 * k
        while start < len(members.ids):
            chunk = members[start : start + chunk_size]
            rows, columns = self.survivors(queries, min_scores, chunk)
            scores = _sum_pair_terms(
                np.multiply, queries.vectors, rows, chunk.vectors, columns
            )
            is_match = (scores >= min_scores[rows]) & (
                queries.ids[rows] != chunk.ids[columns]
            )
            matches = (rows[is_match], chunk.ids[columns[is_match]], scores[is_match])
            rows, ids, scores = map(np.concatenate, zip(best, matches, strict=True))
            order = np.lexsort((ids, -scores, rows))
            ranks = concat_ranges(np.bincount(rows))
            top_k = order[ranks < k]
            kth = order[ranks == k - 1]
            best, min_scores[rows[kth]] = (
                rows[top_k],
                ids[top_k],
                scores[top_k],
            ), scores[kth]
            start = start + chunk_size
            chunk_size = min(4 * chunk_size, MAX_BATCH_CELLS // _QUERY_BATCH_SIZE)
        return best

    def survivors(
        self, queries: RotatedVectors, min_scores: np.ndarray, members: RotatedVectors
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and member indices of the pairs that pass every pruning test.

        While many pairs remain, each block is one dense matrix product. After that, only the rows
        of the remaining pairs are read.
        """
        cosines = (min_scores / queries.norms)[:, None] / members.norms
        radii = 2 - 2 * np.clip(cosines, -np.inf, 2).astype(np.float32)
        tests = list(zip(queries.blocks, members.blocks, self.limits, strict=True))
        partial_dist = np.zeros_like(radii)
        active = np.ones(radii.shape, bool)
        while tests and np.count_nonzero(active) > _DENSE_FRACTION * active.size:
            query_block, member_block, limit = tests.pop(0)
            partial_dist += squared_distances(query_block, member_block)
            active &= partial_dist <= limit * radii + _ROUNDING_TOLERANCE
        (rows, columns), partial_dist, radii = (
            np.nonzero(active),
            partial_dist[active],
            radii[active],
        )
        for query_block, member_block, limit in tests:
            partial_dist = partial_dist + _sum_pair_terms(
                lambda a, b: (a - b) ** 2, query_block, rows, member_block, columns
            )
            passed = np.flatnonzero(partial_dist <= limit * radii + _ROUNDING_TOLERANCE)
            rows = rows[passed]
            columns = columns[passed]
            partial_dist = partial_dist[passed]
            radii = radii[passed]
        return rows, columns


def _sum_pair_terms(
    term_fn, left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
):
    """Sum ``term_fn`` over the components of each vector pair, in batches to bound memory."""
    sums = np.empty(len(rows), left.dtype)
    batch_size = max(MAX_BATCH_CELLS // 16 // left.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        sums[batch] = term_fn(left[rows[batch]], right[columns[batch]]).sum(axis=1)
    return sums
