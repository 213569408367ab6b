"""Tests for the staged study pipeline, the CLI, and every query on empty input tables."""

from datetime import date
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from platmark import Rules, Sources, Workspace, cli
from platmark.models.forest import ForestSettings
from platmark.plans import features
from platmark.plans.dataset import ModelConfig
from platmark.plans.study import STAGES, run_study
from platmark.queries import cross_checks
from platmark.queries.catalog import discover_queries
from platmark.sources.schemas import SchemaError
from tests.helpers import assert_rows_equal, run_duckdb_query

SMALL_FOREST_MODELS = ModelConfig(forest=ForestSettings(trees=8))

# Expected row counts for queries that return rows even when their inputs are empty.
EMPTY_INPUT_ROW_COUNTS = {
    "sales_coverage": 1,
    "training_row_audit": 3,
    "compare_models": 2,
    "exam_optimism": 4,
    "market_study_run": 7,
    "feature_skewness": 25,
    "feature_screening": 33,
    "feature_correlations": 33 * 32 // 2,
    "feature_vif": 25,
    "vif_elimination": 25,
    "parcel_measure_screening": 7,
    "parcel_correlations": 64,
    "linear_coefficients": 7,
    "linear_report": 51,
    "linear_final_exam": 1,
    "linear_permutation_importance": 6,
    "linear_price_growth_variant": 2,
    "parcel_value_regression": 9,
    "forest_final_exam": 1,
    "forest_permutation_importance": 15,
    "forest_feature_elimination": 33,
    "forest_selected_exam": 1,
    "forest_tuning": 6,
    "stored_study_comparison": 2,
    "study_scenarios": 3 * 13,
}


def test_stage_is_rebuilt_when_rules_or_inputs_change(
    spark, small_dir, empty_dir, workspace
):
    def run_and_check_reuse(input_dir=small_dir, **options):
        sources = Sources.from_folder(spark, input_dir)
        return (
            run_study(sources, workspace.path, stop_after=STAGES[0], **options)
            .first()
            .reused
        )

    strict_rules = Rules(min_sales=30)
    assert [
        run_and_check_reuse(),
        run_and_check_reuse(),
        run_and_check_reuse(rules=strict_rules),
    ] == [False, True, False]
    assert not run_and_check_reuse(rules=strict_rules, edition="next")
    assert not run_and_check_reuse(empty_dir, rules=strict_rules, edition="next")


def test_invalid_input_schema_fails_study_before_any_write(spark, small_dir, workspace):
    sources = Sources.from_folder(spark, small_dir)
    with pytest.raises(SchemaError, match="households: state is missing"):
        run_study(
            sources.replacing(households=sources["households"].drop("state")),
            workspace.path,
        )
    assert not Path(workspace.path).exists()


@pytest.mark.parametrize("name", discover_queries())
def test_query_runs_on_empty_tables(spark, shared_builds, empty_dir, name):
    rows = discover_queries()[name](spark, empty_dir).collect()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    assert not any(value for row in rows for value in row if isinstance(value, float))


def test_cli_runs_study_on_sales_export(spark, small_dir, tmp_path, capsys):
    export_path = tmp_path / "sales.csv"
    output_dir = str(tmp_path / "output")
    sales_pdf = pd.read_parquet(f"{small_dir}/home_sales.parquet").drop(
        columns="sale_id"
    )
    sales_pdf.rename(columns={"closed_date": "Closed Date"}).to_csv(
        export_path, index=False
    )
    options = ["--sales-csv", str(export_path), "--single-line", "--min-sales", "20"]
    options += ["--stop-after", "sales_target"]
    cli.main(["study", "--input", small_dir, "--output", output_dir, *options])

    statement = (
        f"FROM ({cross_checks.build_statement('sales_target')}) WHERE sales >= 20"
    )
    stored_df = Workspace(spark, output_dir)["sales_target"].read()
    assert_rows_equal(stored_df, run_duckdb_query(small_dir, statement))
    cli.main(["show", "sales_target", "--output", output_dir])
    assert "aliased_sales: " in capsys.readouterr().out


def test_rules_file_overrides_only_specified_keys():
    toml_text = 'states = ["NV"]\nprice_now = 2024-01-31\ncounty_overrides.NV."Oak Hill" = "Ash"'
    overrides = {("oak hill", "NV"): "Ash"}
    expected = Rules(
        states=("NV",), price_now=date(2024, 1, 31), county_overrides=overrides
    )
    assert Rules.from_toml(toml_text) == expected
    with pytest.raises(TypeError, match="minimum"):
        Rules.from_toml("minimum = 3")


def test_cli_stream_processes_available_files(spark, small_dir, tmp_path, workspace):
    landing_dir = str(tmp_path / "landing")
    rules_path = tmp_path / "rules.toml"
    spark.read.parquet(f"{small_dir}/permits.parquet").write.parquet(landing_dir)
    rules_path.write_text("permits_from = 2000-01-01\npermits_to = 2100-01-01")
    path_args = [
        "--landing",
        landing_dir,
        "--input",
        small_dir,
        "--output",
        workspace.path,
    ]
    cli.main(["stream", "permit_profile", *path_args, "--rules", str(rules_path)])
    count_sql = f"SELECT count(permitdate) FROM ({cross_checks.build_statement('new_home_permits')})"
    total_df = workspace["permit_counts"].read().select(F.sum("totalpermits"))
    assert_rows_equal(total_df, run_duckdb_query(small_dir, count_sql))


def test_cli_lists_queries_and_stores_results(spark, small_dir, workspace, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
    path_args = ["--input", small_dir, "--output", workspace.path]
    cli.main(["query", "city_dimension", *path_args, "--format", "csv"])
    expected = run_duckdb_query(
        small_dir, cross_checks.build_statement("city_dimension")
    )
    assert_rows_equal(workspace["city_dimension"].read(), expected)
