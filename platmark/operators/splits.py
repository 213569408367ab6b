"""Deterministic train/test splits that depend only on keys, not on partitioning or row order."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    md5,
    pmod,
    substring,
    when,
    xxhash64,
)

from platmark.rules import DEFAULT_RULES, Rules

log = logging.getLogger(__name__)

TRAIN, TEST = "train", "test"

# Hex digits added to the hash prefix per counting pass, which limits each pass to 4,096 buckets.
_DIGITS_PER_PASS = 3


@dataclass(frozen=True)
class Split:
    """A train/test split by seeded key hash; hashes up to ``last_test_draw`` form the test set."""

    key: str
    seed: int
    last_test_draw: str
    train_rows: int
    test_rows: int

    def side(self) -> Column:
        """Return an expression that assigns ``train`` or ``test`` from the key, without a join."""
        return when(_draw(self.key, self.seed) <= self.last_test_draw, TEST).otherwise(
            TRAIN
        )

    def mark(self, df: DataFrame) -> DataFrame:
        """Add a ``split`` column with each row's train/test assignment."""
        return df.select("*", self.side().alias("split"))

    def train(self, df: DataFrame) -> DataFrame:
        """Return the rows in the training set."""
        return df.where(self.side() == TRAIN)


def compute_test_size(row_count: int, rules: Rules = DEFAULT_RULES) -> int:
    """Return the test set size for ``row_count`` rows, rounded up without floating-point error."""
    return math.ceil(row_count * Fraction(str(rules.test_share)))


def exact_split(df: DataFrame, key: str, rules: Rules = DEFAULT_RULES) -> Split:
    """Hold out exactly ``compute_test_size`` rows: those with the smallest seeded MD5 key hash.

    Avoids a sort by counting rows per hash prefix. Each pass narrows the search for the cutoff by
    a factor of 4,096.
    """
    hashes = df.select(_draw(key, rules.seed).alias("draw"))
    buckets = _count_hash_buckets(hashes, "")
    row_count = sum(bucket.rows for bucket in buckets)
    remaining = test_size = compute_test_size(row_count, rules)
    cutoff = ""
    while remaining > 0:
        bucket = buckets.pop()
        if bucket.rows <= remaining or bucket.first == bucket.last:
            remaining = remaining - bucket.rows
            cutoff = bucket.last
        else:
            buckets = _count_hash_buckets(hashes, bucket.prefix)
    log.info(
        "split by %s: %d train rows, %d test rows",
        key,
        row_count - test_size,
        test_size,
    )
    return Split(key, rules.seed, cutoff, row_count - test_size, test_size)


def assign_stable_split(key: str, rules: Rules = DEFAULT_RULES) -> Column:
    """Assign each key to train or test independently, unaffected by adding or removing rows."""
    num_buckets = 2**32
    bucket = pmod(xxhash64(lit(rules.seed), key), lit(num_buckets))
    return when(bucket < round(rules.test_share * num_buckets), TEST).otherwise(TRAIN)


def _draw(key: str, seed: int) -> Column:
    """Build a sort key from the seeded hash, with the key itself appended as a tiebreaker."""
    key_str = col(key).cast("string")
    return concat(md5(concat(lit(f"{seed}:"), key_str)), key_str)


def _count_hash_buckets(hashes: DataFrame, prefix: str) -> list[Row]:
    """Count hashes starting with ``prefix``, bucketed by the next digits in descending order."""
    counts = (
        hashes.where(col("draw").startswith(prefix))
        .groupBy(substring("draw", 1, len(prefix) + _DIGITS_PER_PASS).alias("prefix"))
        .agg(
            count("*").alias("rows"),
            F.min("draw").alias("first"),
            F.max("draw").alias("last"),
        )
    )
    return sorted(counts.collect(), reverse=True)
