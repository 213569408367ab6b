"""End-to-end study tests: reloading saved results and running with custom rules and scenarios."""

from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from platmark import Rules, Sources, Workspace, cli
from platmark.models.forest import ForestSettings
from platmark.plans import scoring
from platmark.plans.dataset import ModelConfig, load_feature_list
from platmark.plans.study import STAGES
from platmark.queries import cross_checks, forest, linear, training
from platmark.queries.inputs import QueryConfig
from tests.helpers import assert_rows_equal, run_duckdb_query

SMALL_FOREST_MODELS = ModelConfig(forest=ForestSettings(trees=8))


@pytest.fixture(scope="module")
def study(spark, data_dir, tmp_path_factory):
    """Run the built-in market study and persist it to a directory the tests can reload."""
    study_dir = str(tmp_path_factory.mktemp("finished") / "study")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(training, "scratch_path", lambda _: study_dir)
        stages = training.market_study_run(
            spark, data_dir, QueryConfig(models=SMALL_FOREST_MODELS)
        )
    return Workspace(spark, study_dir), stages


def test_study_run_reuses_only_the_first_three_stages(study, data_dir):
    workspace, stages = study
    counts = [workspace[stage].read().count() for stage in STAGES]
    assert_rows_equal(stages, zip(STAGES, counts, [True] * 3 + [False] * 4))
    assert (
        counts[2]
        == run_duckdb_query(
            data_dir, cross_checks.build_statement("training_table")
        ).num_rows
    )


def test_models_are_compared_on_selected_features_without_raw_tables(
    spark, study, workspace
):
    saved_study, _ = study
    comparison = training.stored_study_comparison(
        spark, "", QueryConfig(models=SMALL_FOREST_MODELS, study=saved_study.path)
    )
    feature_lists = [
        load_feature_list(saved_study, name)
        for name in ("independent_features", "selected_features")
    ]
    assert_rows_equal(
        comparison.select("model", "features"), zip(["linear", "forest"], feature_lists)
    )
    size_columns = ["model", "n_train", "n_test"]
    assert_rows_equal(
        comparison.select(size_columns),
        saved_study["compare_models"].read().select(size_columns),
    )

    feature_args = [
        "--linear-features",
        "@independent_features",
        "--forest-features",
        "@selected_features",
    ]
    path_args = ["--study", saved_study.path, "--output", workspace.path]
    cli.main(["query", "compare_models", *path_args, *feature_args, "--trees", "8"])
    assert_rows_equal(
        workspace["compare_models"].read().drop("n_features"),
        comparison.drop("features"),
    )


def test_saved_models_score_cities_without_reading_sales(
    spark, study, data_dir, small_dir
):
    saved_study, _ = study
    config = QueryConfig(models=SMALL_FOREST_MODELS, study=saved_study.path)
    scores = training.saved_model_scoring(spark, data_dir, config)
    for name, query in (
        ("linear", linear.linear_predictions),
        ("forest", forest.forest_predictions),
    ):
        expected = query(spark, "", config).select("geoid", "predicted")
        labelled = scores.join(expected, "geoid", "left_semi")
        assert_rows_equal(labelled.select("geoid", f"{name}_predicted"), expected)
    assert scores.count() > saved_study["training_table"].read().count()

    sources_without_sales = Sources.from_folder(spark, data_dir).replacing(
        home_sales=spark.range(0)
    )
    assert_rows_equal(scoring.score_cities(sources_without_sales, saved_study), scores)
    cli.main(["score", "--input", small_dir, "--output", saved_study.path])
    assert 0 < saved_study["city_scores"].read().dropna().count() < scores.count()


def test_cli_screens_features_with_custom_rules(small_dir, tmp_path, workspace):
    rules_path = tmp_path / "rules.toml"
    rules_path.write_text("min_sales = 12\ntest_share = 0")
    path_args = ["--input", small_dir, "--output", workspace.path]
    cli.main(["query", "feature_screening", *path_args, "--rules", str(rules_path)])
    enriched_sql = cross_checks.build_statement("enriched_table")
    count_sql = (
        f"SELECT count(*) FROM ({enriched_sql}) WHERE feature = 'sales' AND value >= 12"
    )
    sample_sizes = workspace["feature_screening"].read().select("n").distinct()
    assert_rows_equal(sample_sizes, run_duckdb_query(small_dir, count_sql))


def test_each_scenario_matches_a_standalone_study(spark, small_dir):
    def get_section(scenario, name):
        mask = (results.scenario == scenario) & (results.section == name)
        return results.loc[mask, ["name", "value"]].to_numpy()

    results = training.study_scenarios(spark, small_dir).toPandas()
    coast_rules = Rules(("OR", "WA"), test_share=0.25).changed(
        {"permits_from": date(2021, 8, 1), "permits_to": date(2024, 8, 1)}
    )
    assert_rows_equal(
        get_section("coast", "coefficient"),
        linear.linear_coefficients(spark, small_dir, QueryConfig(coast_rules)),
    )
    markets = linear.score_new_markets(spark, small_dir).select("geoid", "predicted")
    assert_rows_equal(get_section("default", "market"), markets)
    recent_config = QueryConfig(Rules(sales_from=date(2015, 1, 1), min_sales=3))
    holdout_metrics = (
        linear.linear_final_exam(spark, small_dir, recent_config)
        .drop("model")
        .first()
        .asDict()
    )
    assert dict(get_section("recent", "exam")) == pytest.approx(holdout_metrics)


def test_cli_writes_each_scenario_to_a_separate_workspace(
    spark, small_dir, tmp_path, workspace
):
    config_path = tmp_path / "scenarios.toml"
    config_path.write_text("[loose]\nmin_sales = 1\n[strict]\nmin_sales = 20")
    cli.main(
        [
            "scenarios",
            str(config_path),
            "--input",
            small_dir,
            "--output",
            workspace.path,
        ]
    )
    scenario_workspaces = (
        Workspace(spark, f"{workspace.path}/scenarios/{name}")
        for name in ("loose", "strict")
    )
    loose_min, strict_min = (
        ws["training_table"].read().agg(F.min("sales")).first()[0]
        for ws in scenario_workspaces
    )
    assert loose_min < 6 and strict_min >= 20
    assert (
        workspace["study_scenarios"].read().select("scenario").distinct().count() == 2
    )
