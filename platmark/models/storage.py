"""Persist fitted models as tables so that later runs can score without refitting."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from platmark.models.forest import Forest
from platmark.models.linear import LinearModel
from platmark.models.trees import NODE_DTYPE
from platmark.runtime import create_local_dataframe
from platmark.sources.store import StoredTable


def save_linear(model: LinearModel, table: StoredTable) -> None:
    """Write one row per feature and store the intercept in the table's report."""
    rows = zip(
        range(len(model.features)), model.features, model.coefficients, strict=True
    )
    model_df = create_local_dataframe(
        table.spark, rows, "slot int, feature string, coefficient double"
    )
    table.replace(
        model_df.coalesce(1), {"rows": model.rows, "intercept": model.intercept}
    )


def load_linear(table: StoredTable) -> LinearModel:
    """Load a model written by ``save_linear``."""
    rows = sorted(table.read().collect())
    report = table.report
    features, coefficients = (
        tuple(row[name] for row in rows) for name in ("feature", "coefficient")
    )
    return LinearModel(features, report["rows"], report["intercept"], coefficients)


def save_forest(forest: Forest, table: StoredTable) -> None:
    """Write one row per node and store the feature names in the table's report."""
    nodes = np.concatenate([np.zeros(0, NODE_DTYPE), *forest.members.values()])
    tree_ids = np.array(list(forest.members), np.int32).repeat(
        [*map(len, forest.members.values())]
    )
    rows = pa.table(
        {"tree": tree_ids} | {name: nodes[name].copy() for name in NODE_DTYPE.names}
    )
    report = {"features": forest.features, "key": forest.key, "seed": forest.seed}
    table.replace(table.spark.createDataFrame(rows), report)


def load_forest(table: StoredTable) -> Forest:
    """Load a forest written by ``save_forest``. The depth limit bounds the data collected."""
    rows = (
        table.read().toArrow().sort_by([("tree", "ascending"), ("place", "ascending")])
    )
    nodes = np.zeros(len(rows), NODE_DTYPE)
    report = table.report
    for name in NODE_DTYPE.names:
        nodes[name] = rows[name].to_numpy()
    tree_ids, offsets = np.unique(rows["tree"].to_numpy(), return_index=True)
    members = dict(zip(tree_ids.tolist(), np.split(nodes, offsets)[1:], strict=True))
    return Forest(tuple(report["features"]), report["key"], report["seed"], members)
