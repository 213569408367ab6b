"""Join helpers for skewed data.

Place tables and lookups grow with the data, so none is broadcast without a size check. Spark
broadcasts a side that it estimates to be small, and otherwise splits the skewed partitions of a
shuffle join at run time. These helpers cover the cases where it would choose the wrong plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, struct, to_csv

MAX_BROADCAST_BYTES = 16 * 2**20

_SHUFFLE_PARTITIONS_UPPER_BOUND = 2**20


def allow_skew_join(aggregated: DataFrame) -> DataFrame:
    """Let AQE split skewed partitions when joining to a DataFrame grouped by the join keys.

    Spark would reuse the aggregation's partitioning, but it only handles skew if both sides come
    directly from a shuffle. This coalesce merges no partitions; it only hides the partitioning.
    """
    return aggregated.coalesce(_SHUFFLE_PARTITIONS_UPPER_BOUND)


def measured(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES, shuffled: str = "merge"
) -> DataFrame:
    """Broadcast ``lookup`` if its measured size is within ``max_bytes``, else hint a shuffle join.

    Use this where a wrong size estimate is costly. Spark assumes an array has one element, so it
    may broadcast a side hundreds of times larger than estimated. It also shuffles an entire fact
    table to join a catalog table that merely lacks statistics. ``shuffled`` is the join hint used
    when ``lookup`` is too large to broadcast.
    """
    # Append a constant because to_csv fails on a row that contains only a single null.
    size = (
        lookup.select(F.sum(octet_length(to_csv(struct("*", lit(0)))))).first()[0] or 0
    )
    return (
        broadcast(lookup)
        if size <= max_bytes
        else allow_skew_join(lookup).hint(shuffled)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so null keys match as they do in ``groupBy``."""
    right_keys = {key: f"_other_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
