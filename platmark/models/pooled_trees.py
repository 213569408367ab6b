"""Shallow trees on few features, trained on pre-aggregated rows instead of individual rows.

Rows with the same bin in every feature share a *cell* and are indistinguishable to any tree. Rows
are therefore aggregated once into a weight and a label sum per cell and tree, stored in groups
called *pools*, and the splits at each level of the forest are computed from those aggregates. The
number of cells is bounded by the bin combinations, so it soon levels off as a table grows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id

from platmark.models import trees
from platmark.models.binning import assign_bins
from platmark.models.blocks import matrix
from platmark.models.sampling import (
    PoissonSampler,
    jump_polynomials,
    compute_split_thresholds,
)
from platmark.runtime import cached

# Within these limits, a task's histograms for one level of 200 trees take at most about 100 MB.
MAX_FEATURES = 8
MAX_DEPTH = 8

# Approximate upper bounds on the cells and input rows per pool.
_POOL_CELLS = 2**14
_POOL_ROWS = 2**24
_TASK_ROWS = 2**21
# Per-task buffer sizes: bootstrap weights (one byte each), rows to aggregate, and rows to score.
_DRAWN_WEIGHTS = 2**26
_PART_ROWS = 2**12
_SCORED_ROWS = 2**20
# Relative tolerance below which a difference between gains is treated as rounding error.
_ROUNDING_TOLERANCE = 1e-11


@dataclass(frozen=True)
class PooledTrees:
    """Complete binary trees that split on bin indices. An unsplit node sends all rows left."""

    thresholds: np.ndarray
    members: np.ndarray

    def transform(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and the trees' mean ``prediction``, scored once per cell."""
        thresholds = self.thresholds
        members = self.members

        def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for buffered in _buffer_batches(batches, _SCORED_ROWS):
                batch_cells = [
                    _encode_cells(thresholds, batch["features"]) for batch in buffered
                ]
                cells, inverse = np.unique(
                    np.concatenate(batch_cells), return_inverse=True
                )
                bins = _decode_cells(thresholds, cells)
                chunks = np.array_split(bins, math.ceil(len(bins) / _POOL_CELLS))
                means = np.concatenate(
                    [_mean_prediction(members, chunk) for chunk in chunks]
                )[inverse]
                for batch, predictions in zip(
                    buffered, np.split(means, np.cumsum([*map(len, batch_cells)]))
                ):
                    passthrough = {name: batch[name] for name in keep}
                    yield pa.record_batch(passthrough | {"prediction": predictions})

        return rows.mapInArrow(
            predict, rows.select(*keep, lit(0.0).alias("prediction")).schema
        )


def fit_pooled_trees(
    examples: DataFrame, rows: int, count: int, depth: int, seed: int
) -> PooledTrees:
    """Fit ``count`` bootstrap trees on all ``rows`` of ``(label, features)``, in a fixed order."""
    thresholds = compute_split_thresholds(examples, rows, seed)
    num_features, num_bins = thresholds.shape
    num_tasks = max(
        examples.sparkSession.sparkContext.defaultParallelism, rows // _TASK_ROWS
    )
    # Salting spreads a skewed cell across several pools.
    num_salts = math.ceil(rows / _POOL_ROWS)
    num_buckets = max(
        math.ceil(num_tasks / num_salts),
        min(rows // num_salts, num_bins**num_features) // _POOL_CELLS,
    )
    bootstrap = partial(
        _bootstrap_partition, thresholds, jump_polynomials(), seed, count, num_buckets
    )
    pools_df = (
        examples.withColumn("source", spark_partition_id())
        .mapInArrow(bootstrap, "source int, home int, part binary")
        .select(
            (col("source") % num_salts * num_buckets + col("home")).alias("pool"),
            "part",
        )
        .withColumn("task", col("pool") % num_tasks)
        .repartitionById(num_tasks, "task")
        .groupBy("task", "pool")
        .applyInArrow(_aggregate_by_cell, "pool binary")
    )
    members = np.tile(
        np.array([(1, trees.LEAF, 0, 0, 0)], trees.NODE_DTYPE), (count, 1)
    )
    with cached(pools_df):
        for _ in range(depth):
            tree_rows = sorted(_grow_level(pools_df, thresholds, members).collect())
            members = np.stack(
                [np.frombuffer(nodes, trees.NODE_DTYPE) for _, nodes in tree_rows]
            )
    return PooledTrees(thresholds, members)


def _bootstrap_partition(
    thresholds: np.ndarray,
    jumps: Sequence[int],
    seed: int,
    count: int,
    homes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sample per-tree weights for a partition and pack rows into ``homes`` buckets by cell hash."""
    sampler = None
    for buffered in _buffer_batches(batches, _DRAWN_WEIGHTS // count):
        partition_id = buffered[0]["source"][:1]
        sampler = sampler or PoissonSampler(seed + partition_id[0].as_py() + 1, jumps)
        table = pa.Table.from_batches(buffered)
        cells = _encode_cells(thresholds, table["features"])
        labels = table["label"].to_numpy()
        weights = sampler.take(len(table) * count).reshape(-1, count)
        bucket_ids = (trees.hash_to_uniform(cells, 0) * homes).astype(np.int32)
        order = np.lexsort((cells, bucket_ids))
        for bucket_rows in np.split(
            order, np.flatnonzero(np.diff(bucket_ids[order])) + 1
        ):
            for idx in np.array_split(
                bucket_rows, math.ceil(len(bucket_rows) / _PART_ROWS)
            ):
                payload = _pack(cells[idx], weights[idx], labels[idx])
                yield pa.record_batch(
                    {
                        "source": partition_id,
                        "home": bucket_ids[idx[:1]],
                        "part": [payload],
                    }
                )


def _aggregate_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the weights and weighted labels for each cell and tree."""
    cell_to_idx, sums = {}, None
    for payload in (payload for batch in batches for payload in batch["part"]):
        cells, weights, labels = _unpack(payload)
        idx = np.array(
            [
                cell_to_idx.setdefault(cell, len(cell_to_idx))
                for cell in cells.ravel().tolist()
            ]
        )
        if sums is None:
            sums = np.zeros((0, weights.shape[1]), complex)
        if len(cell_to_idx) > len(sums):
            sums = np.pad(sums, ((0, len(cell_to_idx)), (0, 0)))
        flat_idx = idx[:, None] * sums.shape[1] + np.arange(sums.shape[1])
        np.add.at(sums.ravel(), flat_idx.ravel(), (weights * (labels + 1j)).ravel())
    sums = sums[: len(cell_to_idx)]
    yield pa.record_batch(
        {"pool": [_pack(np.array([*cell_to_idx]), sums.imag, sums.real)]}
    )


def _grow_level(
    pools_df: DataFrame, thresholds: np.ndarray, members: np.ndarray
) -> DataFrame:
    """Grow each tree by one level from the pools' bin histograms, returning ``(tree, nodes)``."""
    num_leaves = (members.shape[1] + 1) // 2
    num_features = len(thresholds)

    def build_histograms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histograms = np.zeros(
            (len(members), num_features, num_leaves * thresholds.shape[1]), complex
        )
        for pool in (pool for batch in batches for pool in batch["pool"]):
            cells, weights, label_sums = _unpack(pool)
            bins = _decode_cells(thresholds, cells.ravel())
            sums = (label_sums + 1j * weights).T.copy()
            for tree, tree_sums, histogram in zip(members, sums, histograms):
                leaf_offsets = (
                    trees.route(tree, bins) + 1 - num_leaves
                ) * thresholds.shape[1]
                for feature in range(num_features):
                    np.add.at(
                        histogram[feature], leaf_offsets + bins[:, feature], tree_sums
                    )
        payloads = pa.array(
            [histogram.tobytes() for histogram in histograms], pa.binary()
        )
        yield pa.record_batch(
            {"tree": np.arange(len(members), dtype=np.int32), "part": payloads}
        )

    def merge_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histograms = 0
        for batch in batches:
            histograms += sum(
                np.frombuffer(payload.as_buffer(), complex) for payload in batch["part"]
            )
        leaf_histograms = histograms.reshape(num_features, num_leaves, -1).swapaxes(
            0, 1
        )
        nodes = _split_leaves(members[batch["tree"][0].as_py()], leaf_histograms)
        yield pa.record_batch({"tree": batch["tree"][:1], "nodes": [nodes.tobytes()]})

    histograms_df = pools_df.mapInArrow(build_histograms, "tree int, part binary")
    return histograms_df.groupBy("tree").applyInArrow(
        merge_and_split, "tree int, nodes binary"
    )


def _split_leaves(tree: np.ndarray, histograms: np.ndarray) -> np.ndarray:
    """Split each leaf to minimize squared error, breaking ties by the first feature and bin.

    ``histograms[leaf, feature, bin]`` holds the label sum (real part) and weight (imaginary part).
    """
    left_sums = histograms.cumsum(axis=2)
    num_bins = histograms.shape[2]
    child_sums = np.stack(
        [left_sums, left_sums[..., -1:] - left_sums], axis=-1
    ).reshape(len(histograms), -1, 2)
    means = child_sums.real / np.maximum(child_sums.imag, 1)
    gains = (means[..., 0] - means[..., 1]) ** 2 * child_sums.imag.prod(axis=-1)
    max_gain = gains.max(axis=1)
    best_split = np.where(
        max_gain > 0,
        (gains >= max_gain[:, None] * (1 - _ROUNDING_TOLERANCE)).argmax(axis=1),
        num_bins - 1,
    )

    new_tree = np.concatenate([tree, np.zeros(2 * len(histograms), trees.NODE_DTYPE)])
    new_tree["place"] = np.arange(len(new_tree)) + 1
    parents = new_tree[len(tree) - len(histograms) : len(tree)]
    children = new_tree[len(tree) :]
    parents["feature"], parents["threshold"] = np.divmod(best_split, num_bins)
    parents["left"] = 2 * parents["place"] - 1
    children["feature"], children["value"] = (
        trees.LEAF,
        means[np.arange(len(best_split)), best_split].ravel(),
    )
    return new_tree


def _mean_prediction(members: np.ndarray, bins: np.ndarray) -> np.ndarray:
    return sum(tree["value"][trees.route(tree, bins)] for tree in members) / len(
        members
    )


def _encode_cells(thresholds: np.ndarray, features: pa.Array) -> np.ndarray:
    """Encode each row's bin indices as an integer cell ID, with one digit per feature."""
    num_features, num_bins = thresholds.shape
    return assign_bins(thresholds, matrix(features)) @ num_bins ** np.arange(
        num_features
    )


def _decode_cells(thresholds: np.ndarray, cells: np.ndarray) -> np.ndarray:
    num_features, num_bins = thresholds.shape
    return (cells[:, None] // num_bins ** np.arange(num_features) % num_bins).astype(
        np.uint8
    )


def _buffer_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[list[pa.RecordBatch]]:
    buffered, row_count = [], 0
    for batch in batches:
        buffered.append(batch)
        row_count += len(batch)
        if row_count > rows:
            yield buffered
            buffered, row_count = [], 0
    if row_count:
        yield buffered


def _pack(*arrays: np.ndarray) -> bytes:
    """Serialize equal-length arrays as compressed Arrow IPC. A weight takes about two bits."""
    columns = [
        pa.FixedSizeListArray.from_arrays(a.ravel(), a.size // len(a)) for a in arrays
    ]
    batch = pa.record_batch(columns, names=[*map(str, range(len(columns)))])
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack(value: pa.Scalar) -> list[np.ndarray]:
    """Deserialize the arrays written by ``_pack``, returning each as a 2D array."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    batch = pa.ipc.open_stream(value.as_buffer(), options=options).read_next_batch()
    return [
        column.flatten().to_numpy().reshape(len(batch), -1) for column in batch.columns
    ]
