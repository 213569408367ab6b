"""Recursive feature elimination for random forests, based on permutation importance."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from platmark.functions.statistics import r2
from platmark.models.forest import (
    DEFAULT_FOREST,
    Forest,
    ForestSettings,
    fit_forest,
    oob_r2,
)
from platmark.models.importance import (
    REPEATS,
    RankedFeature,
    permutation_importance,
    rank_features,
)
from platmark.runtime import run_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EliminationTrial:
    """Feature importance ranking and R2 scores from one elimination round."""

    ranking: list[RankedFeature]
    train_r2: float | None
    oob_r2: float | None


def eliminate_features(
    train_df: DataFrame,
    features: Sequence[str],
    key: str,
    label: str,
    settings: ForestSettings = DEFAULT_FOREST,
    repeats: int = REPEATS,
) -> Iterator[EliminationTrial]:
    """Repeatedly fit a forest and drop every feature whose importance is not positive.

    Stops at the first trial that would drop no features or all of them; that trial holds the
    selected features. Trials run lazily, so consume only the first few to limit the cost.
    """
    while True:
        forest = fit_forest(train_df, features, key, label, settings)
        trial = _evaluate_forest(forest, train_df, label, repeats)
        selected = {name: score for name, score, _ in trial.ranking if score > 0}
        log.info(
            "%d of %d features help; OOB R2 %s",
            len(selected),
            len(features),
            trial.oob_r2,
        )
        yield trial
        if len(selected) in (0, len(features)):
            return
        if (
            settings.split_features == "all"
            and forest.used_features() <= selected.keys()
        ):
            # No tree splits on a dropped feature, so refitting would produce the same trees.
            yield replace(trial, ranking=rank_features(selected))
            return
        features = [name for name in features if name in selected]


def _evaluate_forest(
    forest: Forest, train_df: DataFrame, label: str, repeats: int
) -> EliminationTrial:
    actual = col(label)
    metrics_df = forest.score(train_df, [label]).agg(
        r2(actual, col("predicted")), oob_r2(actual)
    )
    ranking, scores = run_concurrently(
        train_df.sparkSession,
        lambda: permutation_importance(
            forest, train_df, forest.key, label, forest.seed, repeats
        ),
        metrics_df.first,
    )
    return EliminationTrial(ranking, *scores)
