"""A persisted feature table and the train/test split shared by all models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from platmark.models import evaluation, importance
from platmark.models.forest import DEFAULT_FOREST, ForestSettings
from platmark.operators.feature_table import FeatureTable
from platmark.operators.splits import TEST, Split, exact_split
from platmark.operators.training import KEY, LABEL
from platmark.plans.features import ENRICHED, load_features, load_feature_table
from platmark.rules import DEFAULT_RULES, Rules
from platmark.runtime import create_local_dataframe
from platmark.sources.store import Workspace

# Manually selected: land supply, competition, demand, buying power and two for local reputation.
LINEAR_FEATURES = (
    "percsublot",
    "percprodbuilder",
    "popgrowth2010",
    "medfamincome",
    "builderfootprint",
    "homecity",
)


@dataclass(frozen=True)
class ModelConfig:
    """Features and hyperparameters for the two sales models.

    If ``forest_features`` is not set, the random forest uses its default feature list.
    """

    linear_features: Sequence[str] = LINEAR_FEATURES
    forest_features: Sequence[str] | None = None
    forest: ForestSettings = DEFAULT_FOREST


DEFAULT_MODEL_CONFIG = ModelConfig()


@dataclass(frozen=True)
class Dataset:
    """Training and evaluation data, plus the workspace where model outputs are written."""

    workspace: Workspace
    table: DataFrame
    split: Split
    models: ModelConfig = DEFAULT_MODEL_CONFIG
    vocabulary: DataFrame | None = None

    @classmethod
    def load(
        cls,
        workspace: Workspace,
        rules: Rules = DEFAULT_RULES,
        models: ModelConfig = DEFAULT_MODEL_CONFIG,
    ) -> Dataset:
        """Load the training table and split it before any model is fitted."""
        table = load_features(workspace)
        return cls(workspace, table, exact_split(table, KEY, rules), models)

    @classmethod
    def reopen(
        cls, workspace: Workspace, models: ModelConfig = DEFAULT_MODEL_CONFIG
    ) -> Dataset:
        """Load the training table and saved split of a completed study."""
        split_metadata = workspace["train_test_split"].report
        if (
            split_metadata.pop("table_version")
            != workspace["training_table"].latest().number
        ):
            raise ValueError(
                f"the training table in {workspace.path} is newer than its split"
            )
        return cls(workspace, load_features(workspace), Split(**split_metadata), models)

    def store_split(self) -> DataFrame:
        """Save each city's assignment to ``train_test_split`` so later runs can ``reopen`` it."""
        version = {"table_version": self.workspace["training_table"].latest().number}
        assignments = self.split.mark(self.table.select(KEY))
        return self.workspace["train_test_split"].replace(
            assignments, asdict(self.split) | version
        )

    def enriched(self, table_name: str = ENRICHED) -> Dataset:
        """Load an enriched table as a dataset with the same train/test split."""
        feature_table = load_feature_table(self.workspace, table_name)
        return replace(
            self, table=feature_table.rows, vocabulary=feature_table.vocabulary
        )

    @property
    def features(self) -> list[str]:
        """All feature names, including share features."""
        return [*self.train_table.fixed, *self.train_table.share_names()]

    @property
    def train(self) -> DataFrame:
        """The rows in the training set."""
        return self.split.train(self.table)

    @property
    def train_table(self) -> FeatureTable:
        """The training set with its share feature vocabulary."""
        return FeatureTable(self.train, self.vocabulary)

    @property
    def forest_settings(self) -> ForestSettings:
        """The random forest settings, using the same seed as the split."""
        return replace(self.models.forest, seed=self.split.seed)

    def predictions(self, model: evaluation.Predictor) -> DataFrame:
        """Return actual and predicted sales for every city, with its train/test assignment."""
        return evaluation.predictions(model, self.table, KEY, LABEL, self.split.side())

    def exam(
        self, model_name: str, model: evaluation.Predictor, split_name: str = TEST
    ) -> DataFrame:
        """Save predictions to ``<model_name>_predictions`` and return one row of metrics."""
        predictions = self.workspace[f"{model_name}_predictions"].replace(
            self.predictions(model)
        )
        return evaluation.exam(predictions, split_name).select(
            lit(model_name).alias("model"),
            lit(len(model.features)).alias("n_features"),
            "*",
        )

    def importances(self, model: importance.SupportsPermutationImportance) -> DataFrame:
        """Rank the model's features by permutation importance on the training set."""
        ranking = importance.permutation_importance(
            model, self.train, KEY, LABEL, self.split.seed
        )
        return create_local_dataframe(
            self.workspace.spark, ranking, importance.RANKING_SCHEMA
        )


def load_feature_list(workspace: Workspace, table_name: str) -> list[str]:
    """Load a saved feature selection as a sorted list of names."""
    return sorted(row.feature for row in workspace[table_name].read().collect())
