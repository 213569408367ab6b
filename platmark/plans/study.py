"""End-to-end study pipeline from raw tables to model metrics. Restarts skip completed stages."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from platmark.plans import features
from platmark.plans.comparison import compare_models
from platmark.plans.dataset import DEFAULT_MODEL_CONFIG, Dataset, ModelConfig
from platmark.plans.linear_study import linear_report
from platmark.rules import DEFAULT_RULES, Rules
from platmark.runtime import create_local_dataframe
from platmark.sources.store import Workspace, compute_fingerprint
from platmark.sources.tables import STUDY_TABLES, Sources

log = logging.getLogger(__name__)

STAGES = (
    "sales_target",
    "market_features",
    "training_table",
    "household_records",
    "enriched_table",
    "linear_report",
    "compare_models",
)


def run_study(
    sources: Sources,
    output: str,
    rules: Rules = DEFAULT_RULES,
    models: ModelConfig = DEFAULT_MODEL_CONFIG,
    stop_after: str = STAGES[-1],
    edition: str = "",
) -> DataFrame:
    """Run the stages, writing to ``output``; return each stage's row count and whether it was reused.

    A stage is reused if it completed with the same sources, ``edition``, rules and models. Pass a
    new ``edition``, such as the extract date, when the sources have been modified in place.
    """
    stages = STAGES[: STAGES.index(stop_after) + 1]
    sources.check(*STUDY_TABLES)
    fingerprint = compute_fingerprint(sources.origin, edition, rules, models)
    workspace = Workspace(sources.spark, output, fingerprint)
    jobs = _create_stage_jobs(sources, workspace, rules, models)
    results = []
    for stage in stages:
        latest_version = workspace[stage].latest()
        reused = latest_version is not None and latest_version.stamp == fingerprint
        log.info("%s %s", "reusing" if reused else "building", stage)
        stage_df = workspace[stage].read() if reused else jobs[stage]()
        results.append((stage, stage_df.count(), reused))
    return create_local_dataframe(
        sources.spark, results, "stage string, row_count long, reused boolean"
    )


def _create_stage_jobs(
    sources: Sources, workspace: Workspace, rules: Rules, models: ModelConfig
) -> dict[str, Callable[[], DataFrame]]:
    """Map each stage to the job that builds it. Each job writes the stage's own table last."""

    def run_target_stage() -> DataFrame:
        features.run_sales_quality_checks(sources, workspace, rules)
        return features.store_sales_target(sources, workspace, rules)

    def run_report_stage() -> DataFrame:
        dataset = Dataset.load(workspace, rules, models)
        dataset.store_split()
        return workspace["linear_report"].replace(linear_report(dataset))

    def run_comparison_stage() -> DataFrame:
        metrics_df = compare_models(Dataset.reopen(workspace, models))
        return workspace["compare_models"].replace(metrics_df)

    return {
        "sales_target": run_target_stage,
        "market_features": lambda: features.store_market_features(
            sources, workspace, rules
        ),
        "training_table": lambda: features.store_training_table(
            sources, workspace, rules
        ),
        "household_records": lambda: features.store_household_records(
            sources, workspace, rules
        ),
        "enriched_table": lambda: features.store_enriched_table(workspace).rows,
        "linear_report": run_report_stage,
        "compare_models": run_comparison_stage,
    }
