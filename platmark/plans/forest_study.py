"""Validation, feature selection and evaluation of the random forest sales model on the enriched table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from platmark.functions.statistics import r2
from platmark.models.classifier import fit_classifier
from platmark.models.forest import (
    SPLIT_FEATURES,
    Forest,
    ForestSettings,
    fit_forest,
    oob_r2,
)
from platmark.models.importance import RANKING_SCHEMA
from platmark.models.selection import eliminate_features
from platmark.operators.sales import with_performer_label
from platmark.operators.training import KEY, LABEL
from platmark.plans.dataset import Dataset, load_feature_list
from platmark.rules import DEFAULT_RULES, Rules
from platmark.runtime import create_local_dataframe, run_concurrently

# Default features: these columns plus all share columns of the attributes below.
FOREST_COLUMNS = (
    "builderfootprint",
    "percimprovedlot",
    "percsublot",
    "totalmarketvalue",
    "marketlandvalue",
    "totalpermits",
    "percprodbuilder",
    "popgrowth2010",
    "pop5yrproj",
    "medfamincome",
    "householdsize",
    "networth",
    "unsecuredcreditcapacity",
    "discincome",
    "donorcapacity",
)
FOREST_ATTRIBUTES = (
    "apparelmensbigtall",
    "businessowner",
    "valuehunter",
    "homeimprovementdiy",
    "buyerchildrensbabycare",
    "recenthomebuyer",
    "grandchildren",
    "educationonline",
    "homevaluerange",
)

_TUNING_SCHEMA = (
    "max_depth int, split_features string, train_r2 double, oob_r2 double, chosen boolean, "
    "test_mae double, test_r2 double"
)


def get_default_features(
    dataset: Dataset,
    columns: Sequence[str] = FOREST_COLUMNS,
    attributes: Sequence[str] = FOREST_ATTRIBUTES,
) -> list[str]:
    """Return ``columns`` plus the table's share columns for ``attributes``."""
    share_columns = dataset.train_table.share_names(col("attribute").isin(*attributes))
    missing = [
        name
        for name in attributes
        if not any(c.startswith(f"{name}_") for c in share_columns)
    ]
    if missing and not dataset.table.isEmpty():
        raise ValueError(f"the table has no shares of {', '.join(missing)}")
    return [*columns, *share_columns]


def forest_features(
    dataset: Dataset, features: Sequence[str] | None = None
) -> Sequence[str]:
    """Return ``features``, falling back to the dataset's configured list and then the defaults.

    Raises an error if a feature is missing from the table.
    """
    features = dataset.models.forest_features if features is None else features
    if features is None:
        return get_default_features(dataset)
    dataset.train_table.require(features)
    return features


def fit_sales_forest(
    dataset: Dataset,
    features: Sequence[str] | None = None,
    settings: ForestSettings | None = None,
) -> Forest:
    """Fit the random forest sales model on the training set using ``forest_features``."""
    features = forest_features(dataset, features)
    return fit_forest(
        dataset.train, features, KEY, LABEL, settings or dataset.forest_settings
    )


def evaluate_forest(
    dataset: Dataset, features: Sequence[str] | None = None
) -> DataFrame:
    """Fit the random forest and return its test set metrics."""
    return dataset.exam("forest", fit_sales_forest(dataset, features))


def tune_hyperparameters(
    dataset: Dataset,
    depths: Sequence[int] = (4, 8, 12),
    split_features: Sequence[str] = tuple(SPLIT_FEATURES),
) -> DataFrame:
    """Run a grid search and return each candidate's training and out-of-bag R2.

    Only the candidate with the best out-of-bag R2 is evaluated on the test set. Shallower forests
    can be obtained by pruning, so only the deepest is fitted per feature subset strategy. Results
    are written to ``forest_tuning``, and ``load_tuned_settings`` returns the selected settings.
    """
    spark = dataset.workspace.spark
    features = forest_features(dataset)
    actual = col(LABEL)

    def evaluate_strategy(strategy: str) -> list[tuple]:
        settings = replace(
            dataset.forest_settings, max_depth=max(depths), split_features=strategy
        )
        deepest_forest = fit_forest(dataset.train, features, KEY, LABEL, settings)
        forests = [deepest_forest.pruned(depth) for depth in depths]
        scored_dfs = (forest.score(dataset.train, [LABEL]) for forest in forests)
        metric_jobs = (
            df.agg(r2(actual, col("predicted")), oob_r2(actual)).first
            for df in scored_dfs
        )
        return list(
            zip(
                depths,
                [strategy] * len(depths),
                run_concurrently(spark, *metric_jobs),
                forests,
            )
        )

    def sort_key(candidate: tuple) -> tuple:
        depth, strategy, (_, out_of_bag_r2), _ = candidate
        return (
            out_of_bag_r2 is None,
            -(out_of_bag_r2 or 0),
            depth,
            SPLIT_FEATURES[strategy],
        )

    results = run_concurrently(
        spark, *(partial(evaluate_strategy, strategy) for strategy in split_features)
    )
    best, *others = sorted(
        (candidate for candidates in results for candidate in candidates), key=sort_key
    )
    depth, strategy, train_metrics, forest = best
    test_metrics = dataset.exam("forest_tuned", forest).first()
    rows = [(depth, strategy, *train_metrics, True, test_metrics.mae, test_metrics.r2)]
    rows += [(*candidate[:2], *candidate[2], False, None, None) for candidate in others]
    best_settings = replace(
        dataset.forest_settings, max_depth=depth, split_features=strategy
    )
    return dataset.workspace["forest_tuning"].replace(
        create_local_dataframe(spark, rows, _TUNING_SCHEMA), asdict(best_settings)
    )


def load_tuned_settings(dataset: Dataset) -> ForestSettings:
    """Load the settings selected by the latest ``tune_hyperparameters`` run in this workspace."""
    return ForestSettings(**dataset.workspace["forest_tuning"].report)


def predict_out_of_bag(dataset: Dataset, forest: Forest) -> DataFrame:
    """Write out-of-bag predictions for the training cities and return them with the overall R2."""
    scored_df = dataset.workspace["forest_out_of_bag"].replace(
        forest.score(dataset.train, [KEY, LABEL]).select(
            KEY, col(LABEL).alias("actual"), "oob_trees", "oob_predicted"
        )
    )
    return scored_df.withColumn(
        "oob_r2", scored_df.select(oob_r2(col("actual"))).scalar()
    )


def select_features(dataset: Dataset) -> DataFrame:
    """Run recursive feature elimination on the training set and return each round's importances.

    Starts from all features and writes those of the final round to ``selected_features``.
    """
    spark = dataset.workspace.spark
    trials = list(
        eliminate_features(
            dataset.train, dataset.features, KEY, LABEL, dataset.forest_settings
        )
    )
    selected_df = create_local_dataframe(spark, trials[-1].ranking, RANKING_SCHEMA)
    dataset.workspace["selected_features"].replace(selected_df)
    rows = [
        (round_number, *entry, entry.importance <= 0, trial.train_r2, trial.oob_r2)
        for round_number, trial in enumerate(trials, start=1)
        for entry in trial.ranking
    ]
    schema = (
        f"round int, {RANKING_SCHEMA}, dropped boolean, train_r2 double, oob_r2 double"
    )
    return create_local_dataframe(spark, rows, schema)


def evaluate_selected_features(dataset: Dataset) -> DataFrame:
    """Return test set metrics for a forest fitted on the stored ``selected_features``."""
    selected_features = load_feature_list(dataset.workspace, "selected_features")
    return dataset.exam("forest_selected", fit_sales_forest(dataset, selected_features))


def classify_performers(dataset: Dataset, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Fit a classifier on the training set; predict each city's probability of being a strong market."""
    labelled_df = with_performer_label(dataset.table, rules)
    settings = dataset.forest_settings
    classifier = fit_classifier(
        dataset.split.train(labelled_df), dataset.features, "performer", settings
    )
    scored_df = classifier.predict(labelled_df, [KEY, "performer"])
    return dataset.split.mark(scored_df).select(
        KEY, "split", "performer", "probability", "predicted"
    )
