"""Model persistence and batch scoring of cities for the two sales models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from platmark.models import storage
from platmark.operators import market, training
from platmark.operators.cities import with_presence
from platmark.operators.households import get_categorical_attributes
from platmark.operators.training import KEY
from platmark.plans import forest_study, linear_study
from platmark.plans.dataset import Dataset
from platmark.plans.features import profile_households
from platmark.rules import DEFAULT_RULES, Rules
from platmark.runtime import materialize, run_concurrently
from platmark.sources.store import Workspace
from platmark.sources.tables import MARKET_TABLES, Sources


def save_models(base_dataset: Dataset, enriched_dataset: Dataset) -> None:
    """Fit both models on the training set and save them as ``linear_model`` and ``forest_model``."""
    workspace = base_dataset.workspace
    run_concurrently(
        workspace.spark,
        lambda: storage.save_linear(
            linear_study.fit_sales_regression(base_dataset), workspace["linear_model"]
        ),
        lambda: storage.save_forest(
            forest_study.fit_sales_forest(enriched_dataset), workspace["forest_model"]
        ),
    )


def score_cities(
    sources: Sources, workspace: Workspace, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score every city with complete features using both saved models and write ``city_scores``.

    Does not read sales or refit the models. Missing category shares default to 0, and cities with
    no complete household record get a null forest prediction.
    """
    sources.check(*MARKET_TABLES, "presence", "households")
    linear = storage.load_linear(workspace["linear_model"])
    forest = storage.load_forest(workspace["forest_model"])
    available_attributes = (
        attr.name for attr in get_categorical_attributes(sources["households"].columns)
    )
    required_attributes = [
        name
        for name in available_attributes
        if any(f.startswith(f"{name}_") for f in forest.features)
    ]

    def build_city_features() -> DataFrame:
        summary_df = market.build_market_summary(
            market.build_city_supply(sources, rules), sources, rules
        )
        return materialize(
            training.select_feature_rows(
                with_presence(summary_df, sources["presence"], rules)
            )
        )

    cities_df, profile = run_concurrently(
        sources.spark,
        build_city_features,
        lambda: profile_households(sources, rules, required_attributes),
    )
    enriched_df = profile.enrich(cities_df)
    linear_scores_df = linear.predict(cities_df, [KEY]).toDF(KEY, "linear_predicted")
    forest_scores_df = forest.predict(enriched_df, [KEY]).toDF(KEY, "forest_predicted")
    return workspace["city_scores"].replace(
        linear_scores_df.join(forest_scores_df, KEY, "left")
    )
