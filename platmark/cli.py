"""Command-line interface to run the study, a query or a streaming job, and inspect the results."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from platmark.models.forest import DEFAULT_FOREST, SPLIT_FEATURES, ForestSettings
from platmark.plans import imports, scenarios, scoring, upkeep
from platmark.plans.dataset import ModelConfig, load_feature_list
from platmark.plans.study import STAGES, run_study
from platmark.queries.catalog import discover_queries
from platmark.queries.inputs import QueryConfig
from platmark.rules import DEFAULT_RULES, Rules
from platmark.runtime import session_builder
from platmark.sources import csv_files
from platmark.sources.store import Workspace
from platmark.sources.tables import Sources
from platmark.streaming.jobs import FEEDS, create_landing_job

_INPUT_HELP = "folder with a <table>.parquet for each input table"
_OUTPUT_HELP = "folder of stored tables"
_RULES_HELP = "TOML file with the rules that differ from the defaults"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("platmark").setLevel(logging.INFO)
    options.run(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("platmark", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    study_parser = subparsers.add_parser(
        "study", help="run the whole study, or resume it"
    )
    study_parser.set_defaults(run=_handle_study)
    input_group = study_parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--input", help=_INPUT_HELP)
    input_group.add_argument(
        "--namespace", help="schema or catalog.schema with the input tables"
    )
    study_parser.add_argument("--output", required=True, help=_OUTPUT_HELP)
    for table in ("sales", "aliases", "presence"):
        study_parser.add_argument(
            f"--{table}-csv", help=f"CSV file to use in place of the {table} table"
        )
    study_parser.add_argument(
        "--single-line",
        dest="multiline",
        action="store_false",
        default=None,
        help="no field of the sales CSV holds a line break, so it can be split without looking",
    )
    study_parser.add_argument("--rules", type=Path, help=_RULES_HELP)
    study_parser.add_argument(
        "--sales-from", type=date.fromisoformat, help="earliest closing date"
    )
    study_parser.add_argument(
        "--min-sales", type=int, help="fewest sales of a modelled city"
    )
    _add_model_options(study_parser)
    study_parser.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])
    study_parser.add_argument(
        "--edition", default="", help="name of the inputs; a new one rebuilds all"
    )

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_handle_list
    )

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query and store its result"
    )
    query_parser.set_defaults(run=_handle_query)
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument("--input", help=_INPUT_HELP)
    query_parser.add_argument(
        "--study", help="folder of a finished study, whose tables and split to use"
    )
    query_parser.add_argument("--output", required=True, help=_OUTPUT_HELP)
    query_parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    query_parser.add_argument("--rules", type=Path, help=_RULES_HELP)
    _add_model_options(query_parser)

    scenarios_parser = subparsers.add_parser(
        "scenarios", help="run the linear study under several rules"
    )
    scenarios_parser.set_defaults(run=_handle_scenarios)
    scenarios_parser.add_argument(
        "settings", type=Path, help="TOML file with a table of rules per scenario"
    )
    scenarios_parser.add_argument("--input", required=True, help=_INPUT_HELP)
    scenarios_parser.add_argument("--output", required=True, help=_OUTPUT_HELP)

    score_parser = subparsers.add_parser(
        "score", help="score all cities with the models saved in a study"
    )
    score_parser.set_defaults(run=_score)
    score_parser.add_argument("--input", required=True, help=_INPUT_HELP)
    score_parser.add_argument("--output", required=True, help=_OUTPUT_HELP)
    score_parser.add_argument("--rules", type=Path, help=_RULES_HELP)

    stream_parser = subparsers.add_parser(
        "stream", help="keep a table current from a landing folder"
    )
    stream_parser.set_defaults(run=_handle_stream)
    stream_parser.add_argument("name", choices=FEEDS)
    stream_parser.add_argument(
        "--landing", required=True, help="folder in which Parquet files arrive"
    )
    stream_parser.add_argument("--input", required=True, help=_INPUT_HELP)
    stream_parser.add_argument("--output", required=True, help=_OUTPUT_HELP)
    stream_parser.add_argument("--rules", type=Path, help=_RULES_HELP)
    stream_parser.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )
    stream_parser.add_argument(
        "--state-partitions", type=int, help="of price_growth; its first run decides"
    )

    fold_parser = subparsers.add_parser(
        "fold", help="rewrite the stored sales with their deliveries in them"
    )
    fold_parser.set_defaults(run=_handle_fold)
    fold_parser.add_argument("--output", required=True, help=_OUTPUT_HELP)

    show_parser = subparsers.add_parser(
        "show", help="print the first rows and the report of a stored table"
    )
    show_parser.set_defaults(run=_handle_show)
    show_parser.add_argument("name")
    show_parser.add_argument("--output", required=True, help=_OUTPUT_HELP)
    show_parser.add_argument("--rows", type=int, default=20)
    return parser


def _add_model_options(parser: argparse.ArgumentParser) -> None:
    for model in ("linear", "forest"):
        parser.add_argument(
            f"--{model}-features",
            nargs="+",
            metavar="NAME",
            help="features of this model, or @table for a list that the study has stored",
        )
    parser.add_argument("--trees", type=int, default=DEFAULT_FOREST.trees)
    parser.add_argument("--max-depth", type=int, default=DEFAULT_FOREST.max_depth)
    parser.add_argument("--split-features", choices=SPLIT_FEATURES, default="all")


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _load_rules(options: argparse.Namespace) -> Rules:
    return (
        Rules.from_toml(options.rules.read_text("utf-8"))
        if options.rules
        else DEFAULT_RULES
    )


def _build_models(options: argparse.Namespace, study_dir: str) -> ModelConfig:
    def resolve_features(names: list[str]) -> list[str]:
        is_table_ref = names[0].startswith("@")
        return (
            load_feature_list(Workspace(_get_spark_session(), study_dir), names[0][1:])
            if is_table_ref
            else names
        )

    feature_lists = {
        name: getattr(options, name) for name in ("linear_features", "forest_features")
    }
    forest = ForestSettings(
        options.trees,
        max_depth=options.max_depth,
        split_features=options.split_features,
    )
    return ModelConfig(
        forest=forest,
        **{
            name: resolve_features(names)
            for name, names in feature_lists.items()
            if names
        },
    )


def _handle_study(options: argparse.Namespace) -> None:
    spark = _get_spark_session()
    if options.input:
        sources = Sources.from_folder(spark, options.input)
    else:
        sources = Sources.from_catalog(spark, options.namespace)
    csv_inputs = {
        "city_aliases": (csv_files.read_aliases, options.aliases_csv),
        "presence": (csv_files.read_presence, options.presence_csv),
    }
    source_overrides = {
        name: reader(spark, path) for name, (reader, path) in csv_inputs.items() if path
    }
    if options.sales_csv:
        workspace = Workspace(spark, options.output)
        source_overrides["home_sales"] = imports.import_sales_export(
            options.sales_csv, workspace, options.multiline, options.edition
        )
    rule_overrides = {"sales_from": options.sales_from, "min_sales": options.min_sales}
    rules = replace(
        _load_rules(options),
        **{name: value for name, value in rule_overrides.items() if value is not None},
    )
    run_study(
        sources.replacing(**source_overrides),
        options.output,
        rules,
        _build_models(options, options.output),
        options.stop_after,
        options.edition,
    ).show(truncate=False)


def _handle_list(_: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


def _handle_query(options: argparse.Namespace) -> None:
    if not (options.input or options.study):
        raise SystemExit("platmark query: give --input, --study or both")
    spark = _get_spark_session()
    config = QueryConfig(
        _load_rules(options),
        _build_models(options, options.study or options.output),
        options.study,
    )
    result_df = discover_queries()[options.name](
        spark, options.input or options.study, config
    )
    Workspace(spark, options.output)[options.name].replace(
        result_df, format=options.format
    ).show()


def _handle_scenarios(options: argparse.Namespace) -> None:
    spark = _get_spark_session()
    sources = Sources.from_folder(spark, options.input)
    scenario_rules = scenarios.read_scenarios(options.settings)
    result_df = scenarios.run_scenarios(
        sources, f"{options.output}/scenarios", scenario_rules
    )
    Workspace(spark, options.output)["study_scenarios"].replace(result_df).show()


def _score(options: argparse.Namespace) -> None:
    spark = _get_spark_session()
    sources = Sources.from_folder(spark, options.input)
    workspace = Workspace(spark, options.output)
    scoring.score_cities(sources, workspace, _load_rules(options)).show()


def _handle_fold(options: argparse.Namespace) -> None:
    upkeep.compact_deliveries(Workspace(_get_spark_session(), options.output))


def _handle_stream(options: argparse.Namespace) -> None:
    spark = _get_spark_session()
    sources = Sources.from_folder(spark, options.input)
    workspace = Workspace(spark, options.output)
    job_args = options.name, options.landing, sources, workspace
    job = create_landing_job(
        *job_args, _load_rules(options), state_partitions=options.state_partitions
    )
    if options.every:
        job.start(options.every).awaitTermination()
    else:
        job.catch_up()
        job.read().show()


def _handle_show(options: argparse.Namespace) -> None:
    table = Workspace(_get_spark_session(), options.output)[options.name]
    table.read().show(options.rows, truncate=False)
    for metric, value in table.report.items():
        print(f"{metric}: {value}")
