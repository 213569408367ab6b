"""Sampling for shallow forests: one sample for split thresholds and a bootstrap sample per tree.

Both are determined by the seed and row positions and match the samples drawn by MLlib's random
forest, so a given seed produces the same forest with either implementation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
from pyspark.sql import DataFrame

from platmark.models.blocks import matrix

_BINS = 32
_MIN_THRESHOLD_SAMPLE_ROWS = 10_000

_STATE_WORDS = 624
_STATE_BITS = 19_937
# No word depends on lags 2 through 69, so blocks of this size can be vectorized.
_BLOCK_WORDS = 64
# A uniform below 1/e ends a Poisson draw wherever it began. P(a run has none) is below 1e-100.
_RUN_WORDS = 1_024


def compute_split_thresholds(
    examples: DataFrame, num_rows: int, seed: int
) -> np.ndarray:
    """Return each feature's upper bounds for approximate quantile bins, ending with infinity."""
    spark = examples.sparkSession
    features_jdf = examples.select("features")._jdf
    fraction = min(_MIN_THRESHOLD_SAMPLE_ROWS / num_rows, 1.0)
    # Sample on the JVM because the Python sampler would select different rows.
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sample_rdd = features_jdf.javaRDD().sample(False, fraction, sample_seed)
    sample_df = DataFrame(
        spark._jsparkSession.createDataFrame(sample_rdd, features_jdf.schema()), spark
    )
    columns = matrix(sample_df.toArrow()["features"]).T
    feature_splits = [
        _find_quantile_splits(column, fraction * num_rows, min(_BINS, num_rows))
        for column in columns
    ]
    num_bins = max(map(len, feature_splits)) + 1
    return np.array(
        [splits + [math.inf] * (num_bins - len(splits)) for splits in feature_splits]
    )


def _find_quantile_splits(
    sample: np.ndarray, expected_size: float, num_bins: int
) -> list[float]:
    """Return the midpoints nearest to evenly spaced quantiles, zero-padding a short sample."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    num_zeros = expected_size - counts.sum()
    if num_zeros > 100 * np.finfo(float).eps * counts.sum():
        zero_idx = values.searchsorted(0)
        values = np.insert(values, zero_idx, 0)
        counts = np.insert(counts.astype(float), zero_idx, num_zeros)
    midpoints = ((values[:-1] + values[1:]) / 2).tolist()
    if len(midpoints) < num_bins:
        return midpoints
    splits = []
    target = expected_size / num_bins
    cumulative = counts.cumsum()
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative, cumulative[1:]
    ):
        if abs(current_count - target) < abs(next_count - target):
            splits.append(midpoint)
            target += expected_size / num_bins
    return splits


class PoissonSampler:
    """Poisson(1) sampler using Knuth's method and the WELL19937c PRNG (Panneton et al., 2006).

    The random stream is split into substreams (*lanes*) that are vectorized with NumPy. ``jumps``
    comes from ``jump_polynomials`` and is used to jump ahead to each lane (Haramoto et al., 2008).
    """

    def __init__(self, seed: int, jumps: Sequence[int]):
        words = [*divmod(seed % 2**64, 2**32)]
        for i in range(2, _STATE_WORDS):
            signed = (words[i - 2] ^ 2**31) - 2**31
            words.append((1812433253 * (signed ^ signed >> 30) + i) % 2**32)
        self._jumps = jumps
        self._state = np.array(words, np.uint32)[:, None]
        self._ready = np.zeros(0, np.uint8)
        self._product = 1.0
        self._begun = 0

    def take(self, size: int) -> np.ndarray:
        """Return the next ``size`` samples."""
        while len(self._ready) < size:
            self._ready = np.concatenate(
                [self._ready, *self._draw(size - len(self._ready))]
            )
        samples, self._ready = np.split(self._ready, [size])
        return samples

    def _draw(self, size: int) -> Iterator[np.ndarray]:
        """Generate samples, usually a little over ``size``. Each uses four words on average."""
        num_words = 4.02 * size
        # Initializing a lane costs about as much as advancing all lanes by 400 steps.
        log2_lane_size = max(
            round(math.log2(400 * num_words) / 2), _RUN_WORDS.bit_length()
        )
        num_lanes = math.ceil(num_words / 2**log2_lane_size)
        state = self._state
        for level in range((num_lanes - 1).bit_length()):
            jumped_state = _jump_ahead(
                state[:, : num_lanes - 2**level], self._jumps[log2_lane_size + level]
            )
            state = np.hstack([state, jumped_state])

        product = np.full(num_lanes, self._product)
        end_bitmaps = []
        for _ in range(2**log2_lane_size // _RUN_WORDS + 1):
            uniforms, state = _generate_uniforms(state)
            end_mask = np.empty(uniforms.shape, bool)
            for uniform, is_end in zip(uniforms, end_mask):
                product *= uniform
                np.less(product, math.exp(-1), out=is_end)
                np.maximum(product, is_end, out=product)
            end_bitmaps.append(np.packbits(end_mask.T.copy(), axis=1))
        self._state, self._product = state[:, -1:], product[-1]

        # A lane may start partway through a draw, so the previous lane covers its first run.
        for lane, bitmap in enumerate(np.hstack(end_bitmaps)):
            end_mask = np.unpackbits(bitmap).view(bool)[
                _RUN_WORDS // 2 if lane else 0 :
            ]
            end_idx = np.flatnonzero(end_mask)
            yield (np.diff(end_idx, prepend=-1 - self._begun) - 1).astype(np.uint8)
            self._begun = len(end_mask) - 1 - end_idx[-1]


@cache
def jump_polynomials() -> tuple[int, ...]:
    """Return, for each ``k``, a bitmask of upcoming states that XOR to the one 2^k steps ahead."""
    initial_state = np.arange(_STATE_WORDS, dtype=np.uint32)[:, None]
    # Berlekamp-Massey finds the linear recurrence that every state bit satisfies.
    poly, prev_poly, length, history = 1, 1, 0, 0
    for step, word in enumerate(
        _advance_state(initial_state, 2 * _STATE_BITS)[0][1:, 0].tolist()
    ):
        history = history << 1 | word & 1
        prev_poly = prev_poly << 1
        if (poly & history).bit_count() % 2:
            poly ^= prev_poly
            if 2 * length <= step:
                prev_poly = poly ^ prev_poly
                length = step + 1 - length
    modulus, jumps = int(f"{poly:b}"[::-1], 2), [2]
    while len(jumps) < 32:
        square = int(f"{jumps[-1]:b}", 4)
        while (shift := square.bit_length() - modulus.bit_length()) >= 0:
            square ^= modulus << shift
        jumps.append(square)
    return tuple(jumps)


def _advance_state(state: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the head and tail words of successive states by step and lane, oldest first."""
    tail_size = _STATE_WORDS - 1
    num_lanes = state.shape[1]
    heads, tail = (
        np.empty((prefix_size + steps, num_lanes), np.uint32)
        for prefix_size in (1, tail_size)
    )
    heads[0], tail[:tail_size] = state[0], state[:0:-1]
    shift_9, shift_21, shift_25 = (np.array(bits, np.uint32) for bits in (9, 21, 25))
    for start in range(0, steps, _BLOCK_WORDS):
        stop = min(start + _BLOCK_WORDS, steps)
        lagged = (
            tail[tail_size + start - lag : tail_size + stop - lag]
            for lag in (70, 179, 449, 622, 623)
        )
        lag_70, lag_179, lag_449, lag_622, lag_623 = lagged
        z1 = lag_70 ^ lag_70 >> 27
        z2 = lag_179 >> 9 ^ lag_449 ^ lag_449 >> 1
        z3, block_heads = z1 ^ z2, heads[start:stop]
        tail_terms = (
            lag_623 & 0x80000000 ^ lag_622 & 0x7FFFFFFF ^ z1 << 9 ^ z2 << 21 ^ z3 >> 21
        )
        for head, tail_term, next_head in zip(
            block_heads, tail_terms, heads[start + 1 :]
        ):
            np.bitwise_xor(
                tail_term,
                head << shift_9 ^ (head ^ head << shift_25) >> shift_21,
                out=next_head,
            )
        tail[tail_size + start : tail_size + stop] = (
            z3 ^ block_heads ^ block_heads << 25
        )
    return heads, tail


def _jump_ahead(state: np.ndarray, polynomial: int) -> np.ndarray:
    heads, tail = _advance_state(state, _STATE_BITS)
    steps = [step for step, bit in enumerate(f"{polynomial:b}"[::-1]) if bit == "1"]
    new_tail = np.zeros_like(tail[: _STATE_WORDS - 1])
    for step in steps:
        new_tail ^= tail[step : step + len(new_tail)]
    return np.vstack([np.bitwise_xor.reduce(heads[steps]), new_tail[::-1]])


def _generate_uniforms(state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one run of uniforms in [0, 1), using 26 bits each of two words, and the next state."""
    heads, tail = _advance_state(state, _RUN_WORDS)
    uniforms = np.empty((_RUN_WORDS // 2, state.shape[1]))
    num_blocks = _RUN_WORDS // _BLOCK_WORDS
    for words, block in zip(
        np.split(heads[1:], num_blocks), np.split(uniforms, num_blocks)
    ):
        words = words ^ words << 7 & 0xE46E1700
        words = (words ^ words << 15 & 0x9B868000) >> 6
        np.add(words[::2] * 2.0**-26, words[1::2] * 2.0**-52, out=block)
    return uniforms, np.vstack([heads[-1], tail[:-_STATE_WORDS:-1]])
