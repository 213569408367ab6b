"""Compare the linear and random forest models."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from platmark.functions.columns import text_array
from platmark.models.evaluation import exam
from platmark.models.forest import fit_forest
from platmark.models.linear import fit_linear
from platmark.operators.splits import TEST, TRAIN
from platmark.operators.training import KEY, LABEL
from platmark.plans.dataset import Dataset, load_feature_list
from platmark.plans.forest_study import evaluate_forest, forest_features
from platmark.plans.linear_study import evaluate_linear_model
from platmark.runtime import run_concurrently


def compare_models(dataset: Dataset) -> DataFrame:
    """Return test metrics for the linear and random forest models, using the same split."""
    linear_metrics, forest_metrics = run_concurrently(
        dataset.workspace.spark,
        lambda: evaluate_linear_model(dataset),
        lambda: evaluate_forest(dataset.enriched()),
    )
    return linear_metrics.union(forest_metrics)


def compare_feature_selections(dataset: Dataset) -> DataFrame:
    """Run ``compare_models`` with each model's saved feature selection, listed in ``features``."""
    linear_selection = load_feature_list(dataset.workspace, "independent_features")
    forest_selection = load_feature_list(dataset.workspace, "selected_features")
    model_config = replace(
        dataset.models,
        linear_features=linear_selection,
        forest_features=forest_selection,
    )
    feature_names = when(
        col("model") == "linear", text_array(linear_selection)
    ).otherwise(text_array(forest_selection))
    metrics = compare_models(replace(dataset, models=model_config))
    return metrics.withColumn("n_features", feature_names).withColumnRenamed(
        "n_features", "features"
    )


def exam_optimism(dataset: Dataset) -> DataFrame:
    """Return both models' test metrics when fitted on the training set and on the test set.

    Fitting a model on its evaluation data greatly overstates its performance. The rows fitted on
    the test set reproduce that leakage deliberately, for comparison with the true holdout metrics.
    """
    enriched = dataset.enriched()
    settings = dataset.forest_settings
    model_specs = {
        "linear": (
            dataset,
            partial(fit_linear, features=dataset.models.linear_features, label=LABEL),
        ),
        "forest": (
            enriched,
            lambda df: fit_forest(df, forest_features(enriched), KEY, LABEL, settings),
        ),
    }

    def fit_and_evaluate(model_name: str, fit_split: str) -> DataFrame:
        model_dataset, fit = model_specs[model_name]
        model = fit(model_dataset.table.where(model_dataset.split.side() == fit_split))
        id_cols = lit(model_name).alias("model"), lit(fit_split).alias("fitted_on")
        return exam(model_dataset.predictions(model)).select(*id_cols, "*")

    jobs = [
        partial(fit_and_evaluate, model_name, fit_split)
        for model_name in model_specs
        for fit_split in (TRAIN, TEST)
    ]
    return reduce(DataFrame.union, run_concurrently(dataset.workspace.spark, *jobs))
