"""A numeric per-city feature table that supports more features than can be stored as columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    lit,
    map_filter,
    map_from_entries,
    map_zip_with,
    pmod,
    posexplode_outer,
    struct,
    xxhash64,
)

from platmark.functions.columns import SHARES_COLUMN, assemble_features, text_array
from platmark.functions.text import sql_name
from platmark.operators.joins import measured
from platmark.operators.training import KEY, get_feature_names
from platmark.runtime import materialize, create_local_dataframe

_NAMES_PER_ROW = 2_048


@dataclass(frozen=True)
class FeatureTable:
    """One row per geoid, with a column for each fixed feature.

    Category shares are data-dependent, and one free-text attribute can produce millions, so they
    are stored sparsely in the ``SHARES_COLUMN`` map. ``vocabulary`` lists the ``attribute`` and
    ``feature`` name of every share. A share missing from a city's map is 0.
    """

    rows: DataFrame
    vocabulary: DataFrame | None = None

    @property
    def fixed(self) -> list[str]:
        """The names of the features stored as columns."""
        return [name for name in get_feature_names(self.rows) if name != SHARES_COLUMN]

    def names(self) -> DataFrame:
        """Return one row per ``feature`` name."""
        fixed = create_local_dataframe(
            self.rows.sparkSession, zip(self.fixed), "feature string"
        )
        return (
            fixed
            if self.vocabulary is None
            else fixed.union(self.vocabulary.select("feature"))
        )

    def share_names(self, condition: Column | str = "true") -> list[str]:
        """Collect the share names matching ``condition``, in order, for a model or a header."""
        if self.vocabulary is None:
            return []
        return [
            feature for _, feature in sorted(self.vocabulary.where(condition).collect())
        ]

    def few_share_names(self) -> list[str] | None:
        """Return all share names, or None if there are too many for a dense row."""
        entries = (
            [] if self.vocabulary is None else self.vocabulary.take(_NAMES_PER_ROW + 1)
        )
        return (
            [row.feature for row in entries] if len(entries) <= _NAMES_PER_ROW else None
        )

    def require(self, features: Sequence[str]) -> None:
        """Raise ``ValueError`` if any of ``features`` is missing from the table."""
        missing = set(features) - set(self.fixed)
        if missing:
            missing -= set(
                self.share_names(array_contains(text_array(missing), col("feature")))
            )
        if missing:
            raise ValueError(
                f"the table has no column named {', '.join(map(repr, sorted(missing)))}"
            )

    def cells(self, keep: Sequence[str] = (KEY,)) -> DataFrame:
        """Unpivot to rows of the ``keep`` columns, ``feature`` and ``value``, including zeros.

        The label is also unpivoted unless it is listed in ``keep``.
        """
        value_cols = [
            name
            for name in self.rows.columns
            if name not in (KEY, SHARES_COLUMN, *keep)
        ]
        fixed = _unpivot_features(self.rows, value_cols, keep)
        shares = self.few_share_names()
        if shares == []:
            return fixed
        if shares is not None:
            return fixed.union(
                _unpivot_features(self.rows.select(*keep, SHARES_COLUMN), shares, keep)
            )

        # Hash a large vocabulary into buckets to bound row size; join each city to every bucket.
        n_buckets = math.ceil(self.vocabulary.count() / _NAMES_PER_ROW)

        def get_bucket(name: Column) -> Column:
            return pmod(xxhash64(name), lit(n_buckets))

        zeros = map_from_entries(collect_list(struct("feature", lit(0.0)))).alias(
            "zeros"
        )
        buckets = self.vocabulary.groupBy(get_bucket(col("feature")).alias("page")).agg(
            zeros
        )
        replicated = self.rows.withColumn(
            "page", explode(expr(f"sequence(0L, {n_buckets - 1}L)"))
        )
        bucket_shares = map_filter(
            SHARES_COLUMN, lambda name, _: get_bucket(name) == col("page")
        )
        joined = replicated.select(
            *keep, "page", bucket_shares.alias(SHARES_COLUMN)
        ).join(measured(buckets), "page")
        filled = map_zip_with(
            "zeros", SHARES_COLUMN, lambda _, zero, share: coalesce(share, zero)
        )
        return fixed.union(joined.select(*keep, explode_outer(filled)))

    def wide(self) -> DataFrame:
        """Return the table in wide format, one column per feature, for spreadsheets and CSV."""
        if self.vocabulary is None:
            return self.rows
        shares = self.share_names()
        base_cols = self.rows.drop(SHARES_COLUMN).columns
        # Planning hundreds of columns is slow, and Spark replans after each query stage.
        packed = materialize(assemble_features(self.rows, shares, base_cols))
        share_exprs = (f"get(features, {index})" for index in range(len(shares)))
        return packed.selectExpr(*map(sql_name, base_cols), *share_exprs).toDF(
            *base_cols, *shares
        )


def _unpivot_features(
    rows: DataFrame, features: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    exploded = posexplode_outer("features").alias("at", "value")
    long_df = (
        assemble_features(rows, features, keep)
        .select(*keep, exploded)
        .where("at IS NOT NULL")
    )
    return long_df.select(
        *keep, text_array(features)[col("at")].alias("feature"), "value"
    )
