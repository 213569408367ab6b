"""Feature binning and label quantisation for forest training.

The grid is computed from exact counts over all rows, and quantised labels sum without rounding
error. The resulting trees are therefore independent of row order and partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_if,
    floor,
    lit,
    log2,
    posexplode,
)

from platmark.functions.numbers import is_finite
from platmark.models.blocks import example_dtype, matrix

BINS = 64

# Integer labels are quantised losslessly as long as their range needs fewer than this many bits.
_LABEL_BITS = 24
# Values are counted in log-scale bands, this many per doubling of the distance from the minimum.
_BANDS = 256


@dataclass(frozen=True)
class BinGrid:
    """Feature bin edges and the label range.

    ``edges[feature, bin]`` is a bin's inclusive upper bound, or infinity for unused bins.
    """

    rows: int
    edges: np.ndarray
    lowest: float
    highest: float

    @property
    def step(self) -> float:
        """The label quantisation step, a power of two. Steps are counted from the minimum label."""
        return math.ldexp(1, math.frexp(self.highest - self.lowest)[1] - _LABEL_BITS)

    def labels(self, steps: np.ndarray) -> np.ndarray:
        """Convert quantised labels back to the original scale."""
        return np.minimum(self.lowest + steps * self.step, self.highest)

    def place(
        self, num_stripes: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Bin each ``(draw, label, features)`` batch and pack its ``examples`` by ``stripe``."""
        for batch in batches:
            examples = np.empty(len(batch), example_dtype(len(self.edges)))
            examples["draw"] = batch["draw"].to_numpy()
            examples["label"] = np.rint(
                (batch["label"].to_numpy() - self.lowest) / self.step
            )
            examples["bins"] = assign_bins(self.edges, matrix(batch["features"]))
            examples = examples[np.argsort(examples["draw"] % num_stripes)]
            stripe_ids, starts = np.unique(
                examples["draw"] % num_stripes, return_index=True
            )
            packed = [part.tobytes() for part in np.split(examples, starts)[1:]]
            yield pa.record_batch(
                {"stripe": stripe_ids, "examples": pa.array(packed, pa.binary())}
            )


def assign_bins(edges: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the bin index for each row and feature: the number of ``edges`` the value exceeds."""
    return np.column_stack([*map(np.searchsorted, edges, features.T)]).astype(np.uint8)


def fit_grid(examples: DataFrame) -> BinGrid | None:
    """Fit roughly equal-frequency bins to ``(label, features)`` rows, or return None if empty."""
    value = col("value")
    exploded = examples.select(posexplode(array_append("features", col("label"))))
    exploded = exploded.toDF("slot", "value")
    agg_exprs = F.min(value), F.max(value), count("*"), count_if(is_finite(value))
    slot_stats = sorted(exploded.groupBy("slot").agg(*agg_exprs).collect())
    if not slot_stats:
        return None
    _, min_values, max_values, counts, finite_counts = zip(*slot_stats, strict=True)
    if counts != finite_counts:
        raise ValueError(
            "a forest needs finite numbers; drop or fill incomplete rows first"
        )

    band = floor(log2(value / 2 - lit(np.array(min_values) / 2)[col("slot")]) * _BANDS)
    bands = exploded.groupBy("slot", band).agg(
        count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high")
    )
    mid_rank = F.sum("n").over(Window.partitionBy("slot").orderBy("low")) - col("n") / 2
    bins = bands.withColumn("bin", floor(mid_rank * BINS / counts[0])).groupBy(
        "slot", "bin"
    )
    bin_bounds = bins.agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    ).toArrow()
    bin_bounds = bin_bounds.sort_by([("slot", "ascending"), ("bin", "ascending")])
    slots, low, high = (bin_bounds[name].to_numpy() for name in ("slot", "low", "high"))

    # Place each edge midway to the next bin, unless no double is representable between the two.
    inner_idx = np.flatnonzero(slots[:-1] == slots[1:])
    midpoints = high[inner_idx] / 2 + low[inner_idx + 1] / 2
    is_between = (high[inner_idx] <= midpoints) & (midpoints < low[inner_idx + 1])
    edges = np.full((len(slot_stats), BINS), np.inf)
    bin_idx = inner_idx - slots.searchsorted(slots[inner_idx])
    edges[slots[inner_idx], bin_idx] = np.where(is_between, midpoints, high[inner_idx])
    return BinGrid(counts[0], edges[:-1], min_values[-1], max_values[-1])
