"""Distributed training of all trees in a forest at once, based on PLANET (Panda et al., VLDB 2009).

Roots and nodes too large for one task are split without shuffling their rows: each stripe (a
horizontal partition of the table) builds partial histograms, which Spark merges. One pass handles
a whole level of every tree. Smaller nodes have their subtrees grown locally from their rows. Nodes
from different trees overlap heavily, so they are grouped, and a row is shuffled once per group
instead of once per tree. Both paths apply the same ``SplitRule`` to the same bins, so neither the
grouping nor the threshold for switching to local training affects the trees.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, xxhash64

from platmark.models import trees
from platmark.models.binning import BINS, BinGrid
from platmark.models.blocks import example_dtype, unpack_records
from platmark.models.cuts import GROWN_NODE_DTYPE, SplitRule, bin_totals, row_sums
from platmark.runtime import cached

# Maps a tree ID to either the heap indices of selected leaves or the nodes grown so far.
ByTree = Mapping[int, np.ndarray]

_NODES_SCHEMA = "tree int, nodes binary"
_MIN_STRIPES = 2
# Grow a node locally once it fits in this fraction of a task, leaving room for overlapping nodes.
_NODE_SHARE = 2 / 3
# Rows sampled per stripe to estimate node overlap. Training still uses every row.
_PROBES_PER_STRIPE = 512
_PART_BYTES = 2**20


@dataclass
class LeafGroup:
    """One task's leaves: heap indices by tree, total weight, and a bitmap of their sample rows."""

    leaves: dict[int, list[int]] = field(default_factory=dict)
    weight: float = 0
    probes: int = 0


def grow_trees(
    examples_df: DataFrame,
    grid: BinGrid,
    rule: SplitRule,
    num_trees: int,
    rows_per_task: int,
) -> ByTree:
    """Train trees on ``(draw, label, features)``, omitting any with an empty bootstrap sample."""
    dtype = example_dtype(len(grid.edges))
    num_stripes = max(math.ceil(grid.rows / rows_per_task), _MIN_STRIPES)
    parallelism = examples_df.sparkSession.sparkContext.defaultParallelism
    # With fewer stripes than cores, replicate each stripe and divide the trees among its copies.
    num_copies = max(parallelism // num_stripes, 1)
    forest = dict.fromkeys(
        range(num_trees), np.array([(1, trees.LEAF, 0, 0, 0)], GROWN_NODE_DTYPE)
    )

    def build_routing_trees(leaves: ByTree) -> ByTree:
        return {tree: link_nodes(forest[tree], forest[tree]["bin"]) for tree in leaves}

    def merge_nodes(nodes_df: DataFrame) -> ByTree:
        """Collect one pass's nodes, upsert them into the trees by ``place``, and return them."""
        parts_by_tree = defaultdict(list)
        for tree, nodes in nodes_df.collect():
            parts_by_tree[tree].append(np.frombuffer(nodes, GROWN_NODE_DTYPE))
        new_nodes = {
            tree: np.concatenate(parts) for tree, parts in parts_by_tree.items()
        }
        for tree, nodes in new_nodes.items():
            combined = np.concatenate([nodes, forest[tree]])
            forest[tree] = combined[np.unique(combined["place"], return_index=True)[1]]
        return new_nodes

    def bin_into_stripes(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            partial(grid.place, num_stripes), "stripe long, examples binary"
        )

    replicated_df = (
        bin_into_stripes(examples_df)
        .withColumn("copy", explode(sequence(lit(0), lit(num_copies - 1))))
        .repartitionById(
            num_stripes * num_copies,
            (col("stripe") * num_copies + col("copy")).cast("int"),
        )
    )
    with cached(replicated_df) as binned_df:
        frontier, small_nodes = dict.fromkeys(
            range(num_trees), np.array([1])
        ), defaultdict(list)
        while frontier:
            split_nodes = merge_nodes(
                _split_leaves(
                    binned_df,
                    dtype,
                    num_copies,
                    rule,
                    build_routing_trees(frontier),
                    frontier,
                )
            )
            parents, frontier = frontier, {}
            for tree, nodes in split_nodes.items():
                children = nodes[nodes["place"] > parents[tree][-1]]
                splittable = children[rule.may_split(children["place"])]
                is_large = splittable["weight"] > rows_per_task * _NODE_SHARE
                small_nodes[tree].extend(splittable[~is_large])
                if is_large.any():
                    frontier[tree] = np.sort(splittable["place"][is_large])
        leaves = {
            tree: np.array(nodes, GROWN_NODE_DTYPE)
            for tree, nodes in small_nodes.items()
            if nodes
        }
        if leaves:
            sample_interval = math.ceil(grid.rows / (num_stripes * _PROBES_PER_STRIPE))
            sample_table = bin_into_stripes(
                examples_df.where(xxhash64("draw") % sample_interval == 0)
            ).toArrow()
            sample = unpack_records(sample_table["examples"], dtype)
            routing_trees = build_routing_trees(leaves)
            groups = group_leaves(
                routing_trees,
                leaves,
                sample["bins"],
                rows_per_task / sample_interval,
                parallelism,
            )
            merge_nodes(
                _grow_subtrees(
                    binned_df, dtype, num_copies, rule, routing_trees, groups
                )
            )

    return {
        tree: link_nodes(
            nodes,
            grid.edges[nodes["feature"], nodes["bin"]],
            grid.labels(nodes["total"] / nodes["weight"]),
        )
        for tree, nodes in forest.items()
        if nodes["weight"][0]
    }


def link_nodes(
    nodes: np.ndarray, thresholds: np.ndarray, values: np.ndarray | int = 0
) -> np.ndarray:
    """Build a traversable tree from nodes sorted by ``place``."""
    tree = np.zeros(len(nodes), trees.NODE_DTYPE)
    is_internal = nodes["feature"] != trees.LEAF
    tree["place"], tree["feature"], tree["value"] = (
        nodes["place"],
        nodes["feature"],
        values,
    )
    tree["left"][is_internal] = nodes["place"].searchsorted(
        2 * nodes["place"][is_internal]
    )
    tree["threshold"][is_internal] = thresholds[is_internal]
    return tree


def group_leaves(
    routing_trees: ByTree,
    leaves: ByTree,
    sample_bins: np.ndarray,
    room: float,
    tasks: int,
) -> list[LeafGroup]:
    """Greedily group ``leaves`` by row overlap and return the groups by descending weight.

    A multi-leaf group covers at most ``room`` rows of ``sample_bins``. A group stops accepting
    leaves once it reaches one task's share of the total weight.
    """
    entries = []
    sample_bins = np.ascontiguousarray(sample_bins)
    for tree, nodes in leaves.items():
        leaf_ids = routing_trees[tree]["place"][
            trees.route(routing_trees[tree], sample_bins)
        ]
        for place, weight in nodes[["place", "weight"]].tolist():
            entries.append(
                (weight, tree, place, int.from_bytes(np.packbits(leaf_ids == place)))
            )
    groups = []
    target_weight = sum(weight for weight, *_ in entries) / tasks
    for weight, tree, place, bitmap in sorted(entries, reverse=True):
        candidates = (
            g
            for g in groups
            if g.weight < target_weight and (g.probes & bitmap or not bitmap)
        )
        feasible = [g for g in candidates if (g.probes | bitmap).bit_count() <= room]
        if feasible:
            group = min(feasible, key=lambda g: (g.probes ^ bitmap).bit_count())
        else:
            groups.append(group := LeafGroup())
        group.leaves.setdefault(tree, []).append(place)
        group.weight += weight
        group.probes |= bitmap
    return sorted(groups, key=lambda group: -group.weight)


def _read_stripe(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype
) -> tuple[int | None, np.ndarray]:
    """Return a partition's copy ID (None if the partition is empty) and its examples."""
    parts = [
        part for batch in batches for part in zip(batch["copy"], batch["examples"])
    ]
    return parts[0][0].as_py() if parts else None, unpack_records(
        (rows for _, rows in parts), dtype
    )


def _iter_leaf_samples(
    examples: np.ndarray, routing_trees: ByTree, leaves: ByTree
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(tree, place, in-bag row indices, weights of all rows)`` for each non-empty leaf."""
    bins = np.ascontiguousarray(examples["bins"])
    for tree, places in leaves.items():
        weights = trees.bootstrap_weights(examples["draw"], tree)
        leaf_ids = routing_trees[tree]["place"][
            trees.route(routing_trees[tree], bins)
        ] * (weights > 0)
        for place in places:
            rows = np.flatnonzero(leaf_ids == place)
            if len(rows):
                yield tree, int(place), rows, weights


def _single_row_batch(**row: int | bytes) -> pa.RecordBatch:
    types = {
        name: pa.binary() if isinstance(v, bytes) else pa.int32()
        for name, v in row.items()
    }
    return pa.RecordBatch.from_pylist([row], pa.schema(types))


def _split_leaves(
    binned_df: DataFrame,
    dtype: np.dtype,
    num_copies: int,
    rule: SplitRule,
    routing_trees: ByTree,
    leaves: ByTree,
) -> DataFrame:
    """Build partial histograms per partition, then merge them and split each leaf once."""

    def build_histograms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        copy_id, examples = _read_stripe(batches, dtype)
        assigned = {
            tree: places
            for tree, places in leaves.items()
            if tree % num_copies == copy_id
        }
        for tree, place, rows, weights in _iter_leaf_samples(
            examples, routing_trees, assigned
        ):
            hist = bin_totals(examples["bins"], row_sums(examples, weights), rows)
            # Most bytes of these integers are 0, so grouping by byte position improves compression.
            byte_planes = hist.view(float).astype("<i8").view(np.uint8).reshape(-1, 8).T
            yield _single_row_batch(tree=tree, place=place, part=byte_planes.tobytes())

    def merge_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hist = 0
        for batch in batches:
            for part in batch["part"]:
                byte_planes = np.frombuffer(part.as_buffer(), np.uint8).reshape(8, -1)
                hist = hist + byte_planes.T.copy().view("<i8")
        hist = hist.astype(float).reshape(-1, BINS, 2)
        tree = batch["tree"][0].as_py()
        place = batch["place"][0].as_py()
        yield _single_row_batch(
            tree=tree, nodes=rule.cut(tree, place, hist[..., 1], hist[..., 0]).tobytes()
        )

    num_tasks = binned_df.sparkSession.sparkContext.defaultParallelism
    histograms_df = binned_df.mapInArrow(
        build_histograms, "tree int, place int, part binary"
    )
    keyed_df = histograms_df.withColumn(
        "task", (col("tree") + col("place")) % num_tasks
    )
    groups = keyed_df.repartitionById(num_tasks, "task").groupBy(
        "task", "tree", "place"
    )
    return groups.applyInArrow(merge_and_split, _NODES_SCHEMA)


def _grow_subtrees(
    binned_df: DataFrame,
    dtype: np.dtype,
    num_copies: int,
    rule: SplitRule,
    routing_trees: ByTree,
    groups: Sequence[LeafGroup],
) -> DataFrame:
    """Shuffle each leaf group's rows to one task and grow its subtrees locally."""
    leaves = [group.leaves for group in groups]
    chunk_size = max(_PART_BYTES // dtype.itemsize, 1)

    def emit_group_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        copy_id, examples = _read_stripe(batches, dtype)
        group_by_leaf = defaultdict(dict)
        masks = defaultdict(lambda: np.zeros(len(examples), bool))
        for group in (
            group for group in range(len(leaves)) if group % num_copies == copy_id
        ):
            for tree, places in leaves[group].items():
                group_by_leaf[tree] |= dict.fromkeys(places, group)
        for tree, place, rows, _ in _iter_leaf_samples(
            examples, routing_trees, group_by_leaf
        ):
            masks[group_by_leaf[tree][place]][rows] = True
        for group, mask in masks.items():
            rows = np.flatnonzero(mask)
            for start in range(0, len(rows), chunk_size):
                yield _single_row_batch(
                    group=group,
                    part=examples.take(rows[start : start + chunk_size]).tobytes(),
                )

    def grow_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = bytearray()
        for batch in batches:
            for part in batch["part"]:
                buffer += part.as_buffer()
        examples = np.frombuffer(buffer, dtype)
        assigned = leaves[batch["group"][0].as_py()]
        for tree, place, rows, weights in _iter_leaf_samples(
            examples, routing_trees, assigned
        ):
            nodes = rule.finish(tree, place, examples.take(rows), weights[rows])
            yield _single_row_batch(tree=tree, nodes=nodes.tobytes())

    chunks_df = binned_df.mapInArrow(emit_group_rows, "group int, part binary")
    partitioned_df = chunks_df.repartitionById(len(leaves), "group")
    return partitioned_df.groupBy("group").applyInArrow(grow_group, _NODES_SCHEMA)
