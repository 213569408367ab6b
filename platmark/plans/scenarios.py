"""Sensitivity analysis that reruns the linear study under different rule sets."""

from __future__ import annotations

import re
import tomllib
from collections.abc import Mapping
from functools import partial, reduce
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from platmark.operators.market import build_city_supply
from platmark.plans import linear_study
from platmark.plans.dataset import DEFAULT_MODEL_CONFIG, Dataset, ModelConfig
from platmark.plans.features import build_training_table
from platmark.rules import DEFAULT_RULES, Rules
from platmark.runtime import materialize, run_concurrently
from platmark.sources.store import Workspace
from platmark.sources.tables import TRAINING_TABLES, Sources

DEFAULT_SCENARIOS_PATH = Path(__file__).with_name("scenarios.toml")


def read_scenarios(
    path: str | Path, base_rules: Rules = DEFAULT_RULES
) -> dict[str, Rules]:
    """Read scenarios from a TOML file, applying each table as overrides to ``base_rules``."""
    configs = tomllib.loads(Path(path).read_text("utf-8"))
    if not configs or not all(re.fullmatch(r"\w[\w-]*", name) for name in configs):
        raise ValueError(f"{path} needs scenarios whose names can be those of folders")
    return {name: base_rules.changed(overrides) for name, overrides in configs.items()}


def run_scenarios(
    sources: Sources,
    output: str,
    scenarios: Mapping[str, Rules],
    models: ModelConfig = DEFAULT_MODEL_CONFIG,
) -> DataFrame:
    """Return each scenario's coefficients, test metrics and new-market predictions.

    The output columns are ``(scenario, section, name, value)``. Scenarios run concurrently, each
    in a workspace named after it under ``output``.
    """
    sources.check(*TRAINING_TABLES)

    def run_scenario(name: str, rules: Rules) -> DataFrame:
        workspace = Workspace(sources.spark, f"{output}/{name}")
        supply_df = materialize(build_city_supply(sources, rules))
        build_training_table(sources, workspace, rules, supply_df)
        dataset = Dataset.load(workspace, rules, models)
        target_df = workspace["sales_target"].read()
        model = linear_study.fit_sales_regression(dataset)
        metrics_df = dataset.exam("linear", model).drop("model", "n_features")
        markets_df = linear_study.predict_new_markets(
            model, supply_df, target_df, sources, rules
        )
        sections = {
            "coefficient": linear_study.build_coefficient_table(dataset, model),
            "exam": metrics_df.unpivot([], None, "name", "value"),
            "market": markets_df.select("geoid", "predicted"),
        }
        section_dfs = (
            df.select(lit(name), lit(section), "*") for section, df in sections.items()
        )
        return reduce(DataFrame.union, section_dfs).toDF(
            "scenario", "section", "name", "value"
        )

    jobs = (partial(run_scenario, name, rules) for name, rules in scenarios.items())
    return reduce(DataFrame.union, run_concurrently(sources.spark, *jobs))
