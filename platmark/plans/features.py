"""Jobs that build the training and enriched tables from the raw source tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, lit, struct

from platmark.functions.numbers import safe_ratio
from platmark.functions.statistics import total
from platmark.operators import aliases, market, sales, training
from platmark.operators.cities import city_dimension
from platmark.operators.encoding import HouseholdProfile, build_household_profile
from platmark.operators.feature_table import FeatureTable
from platmark.operators.households import (
    Households,
    completeness_metrics,
    household_records,
    is_complete,
    match_households,
)
from platmark.operators.splits import compute_test_size
from platmark.rules import DEFAULT_RULES, Rules
from platmark.runtime import alongside, create_local_dataframe, run_concurrently
from platmark.sources.csv_files import read_feature_csv
from platmark.sources.store import Workspace
from platmark.sources.tables import STUDY_TABLES, TRAINING_TABLES, Sources

ENRICHED = "enriched_table"
PARTLY_ENRICHED = "partly_enriched_table"

_VOCABULARY_VERSION_KEY = "vocabulary_version"


def quarantine_sales(
    sources: Sources, workspace: Workspace, rules: Rules = DEFAULT_RULES
) -> None:
    """Write sales with an unparseable closing date to ``unreadable_sales``, unchanged.

    The export's date range and row counts are collected in the same pass for the table's report.
    """
    raw_df = sources["home_sales"]
    observation = Observation()
    flagged_df = sales.flag_sales_validity(
        raw_df.withColumn("record", struct(*raw_df.columns)), rules
    ).observe(
        observation,
        lit(rules.sales_from).alias("sales_from"),
        *sales.coverage_metrics(),
    )
    workspace["unreadable_sales"].replace(
        flagged_df.where("unreadable").select("record.*"), observation
    )


def report_alias_conflicts(sources: Sources, workspace: Workspace) -> None:
    """Write lookup keys with conflicting mappings to ``alias_conflicts``."""
    observation = Observation()
    conflicts_df = aliases.find_conflicting_aliases(sources["city_aliases"])
    workspace["alias_conflicts"].replace(
        conflicts_df.observe(observation, count("*").alias("keys")), observation
    )


def run_sales_quality_checks(
    sources: Sources, workspace: Workspace, rules: Rules = DEFAULT_RULES
) -> None:
    """Write the records ignored by the sales counts: unparseable dates and conflicting aliases."""
    sources.check("home_sales", "city_aliases")
    run_concurrently(
        sources.spark,
        lambda: quarantine_sales(sources, workspace, rules),
        lambda: report_alias_conflicts(sources, workspace),
    )


def store_sales_target(
    sources: Sources, workspace: Workspace, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write ``sales_target`` and report the counts of valid and aliased sales."""
    observation = Observation()
    counts_df = sales.count_sales_by_city(
        sources["home_sales"], sources["city_aliases"], rules
    ).observe(
        observation,
        total("sales").alias("valid_sales"),
        total("aliased_sales").alias("aliased_sales"),
    )
    return workspace["sales_target"].replace(
        sales.filter_by_min_sales(counts_df, rules), observation
    )


def store_market_features(
    sources: Sources, workspace: Workspace, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build and write ``market_features``."""
    return workspace["market_features"].replace(market.market_features(sources, rules))


def store_training_table(
    sources: Sources, workspace: Workspace, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write ``training_table`` from the stored ``market_features`` and ``sales_target``."""
    summary_df = market.summarize_market_features(workspace["market_features"].read())
    target_df = workspace["sales_target"].read()
    return _store_training_rows(summary_df, target_df, sources, workspace, rules)


def build_training_table(
    sources: Sources,
    workspace: Workspace,
    rules: Rules = DEFAULT_RULES,
    supply_df: DataFrame | None = None,
) -> DataFrame:
    """Write ``sales_target`` and ``training_table`` from the sources; quarantine unparseable sales.

    Pass an existing ``build_city_supply`` result as ``supply_df`` to skip the largest scans.
    """
    sources.check(*TRAINING_TABLES)

    def build_summary() -> DataFrame:
        city_supply_df = (
            market.build_city_supply(sources, rules) if supply_df is None else supply_df
        )
        return market.build_market_summary(city_supply_df, sources, rules)

    summary_df, target_df, _ = run_concurrently(
        sources.spark,
        build_summary,
        lambda: store_sales_target(sources, workspace, rules),
        lambda: quarantine_sales(sources, workspace, rules),
    )
    return _store_training_rows(summary_df, target_df, sources, workspace, rules)


def store_household_records(
    sources: Sources, workspace: Workspace, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write ``household_records`` and report the fraction of incomplete households."""
    cities_df = city_dimension(sources["geo"], rules)
    records_df = household_records(cities_df, sources["households"], rules)
    observation = Observation()
    metrics = completeness_metrics(is_complete())
    return workspace["household_records"].replace(
        records_df.observe(observation, *metrics), observation
    )


def store_enriched_table(workspace: Workspace) -> FeatureTable:
    """Write ``enriched_table`` from the stored ``training_table`` and ``household_records``."""
    profile = build_household_profile(
        Households.from_records(workspace["household_records"].read())
    )
    return _store_enriched_rows(profile, load_features(workspace), workspace, ENRICHED)


def profile_households(
    sources: Sources,
    rules: Rules = DEFAULT_RULES,
    attributes: Collection[str] | None = None,
) -> HouseholdProfile:
    """Compute per-city household means and category shares for ``attributes`` (default: all).

    When a model needs only a few attributes, most other columns are pruned from the scan.
    """
    cities_df = city_dimension(sources["geo"], rules)
    households = match_households(cities_df, sources["households"], rules)
    return build_household_profile(
        households if attributes is None else households.only(attributes)
    )


def build_enriched_table(
    sources: Sources,
    workspace: Workspace,
    rules: Rules = DEFAULT_RULES,
    attributes: Collection[str] | None = None,
) -> FeatureTable:
    """Write ``training_table`` and ``enriched_table`` without writing the household records.

    If ``attributes`` is given, only their shares are included and ``PARTLY_ENRICHED`` is written instead.
    """
    sources.check(*STUDY_TABLES)
    profile, base_df = run_concurrently(
        sources.spark,
        lambda: profile_households(sources, rules, attributes),
        lambda: build_training_table(sources, workspace, rules),
    )
    table_name = ENRICHED if attributes is None else PARTLY_ENRICHED
    return _store_enriched_rows(profile, base_df, workspace, table_name)


def load_feature_table(workspace: Workspace, table_name: str) -> FeatureTable:
    """Load a feature table stored as Parquet or CSV."""
    table = workspace[table_name]
    if table.format == "csv":
        return FeatureTable(
            read_feature_csv(workspace.spark, table.folders(), training.KEY)
        )
    version = table.report.get(_VOCABULARY_VERSION_KEY)
    vocabulary_df = (
        None
        if version is None
        else workspace[f"{table_name}_vocabulary"].read(number=version)
    )
    return FeatureTable(table.read(), vocabulary_df)


def load_features(workspace: Workspace, enriched: bool = False) -> DataFrame:
    """Load the training or enriched table in wide format, with one column per feature."""
    return load_feature_table(workspace, _table_name(enriched)).wide()


def export_features(
    workspace: Workspace, export_workspace: Workspace, enriched: bool = False
) -> None:
    """Export the training or enriched table as CSV, overwriting any previous export."""
    export_workspace[_table_name(enriched)].replace(
        load_features(workspace, enriched), format="csv"
    )


def preview_features(
    workspace: Workspace, num_rows: int = 50, enriched: bool = False
) -> DataFrame:
    """Return the first ``num_rows`` cities of a stored feature table, ordered by geoid."""
    return load_features(workspace, enriched).orderBy(training.KEY).limit(num_rows)


def audit_row_counts(workspace: Workspace, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Report the rows dropped at each step up to the training split, using build-time metrics."""
    counts = workspace["training_table"].report
    num_cities = counts["cities"]
    steps = [
        ("drop_incomplete", counts["merged_rows"], counts["complete_rows"]),
        ("dedupe", counts["complete_rows"], num_cities),
        ("split", num_cities, num_cities - compute_test_size(num_cities, rules)),
    ]
    audit_df = create_local_dataframe(
        workspace.spark, steps, "step string, rows_before long, rows_after long"
    )
    rows_before = col("rows_before")
    rows_after = col("rows_after")
    return audit_df.withColumn(
        "share_dropped", safe_ratio(rows_before - rows_after, rows_before)
    )


def _table_name(enriched: bool) -> str:
    return ENRICHED if enriched else "training_table"


def _store_enriched_rows(
    profile: HouseholdProfile, base_df: DataFrame, workspace: Workspace, table_name: str
) -> FeatureTable:
    """Write the enriched rows and their vocabulary.

    The rows are committed last and reference the vocabulary version, so the two stay consistent.
    """

    def store_vocabulary() -> dict[str, float]:
        vocabulary_table = workspace[f"{table_name}_vocabulary"]
        vocabulary_table.replace(profile.names)
        return profile.completeness | {
            _VOCABULARY_VERSION_KEY: vocabulary_table.latest().number
        }

    with alongside(workspace.spark, store_vocabulary) as report:
        workspace[table_name].replace(profile.enrich(base_df), report)
    return load_feature_table(workspace, table_name)


def _store_training_rows(
    summary_df: DataFrame,
    target_df: DataFrame,
    sources: Sources,
    workspace: Workspace,
    rules: Rules,
) -> DataFrame:
    cities_df = city_dimension(sources["geo"], rules)
    candidates_df = training.build_training_candidates(
        summary_df, cities_df, target_df, sources["presence"], rules
    )
    observation = Observation()
    training_df = training.select_training_rows(
        candidates_df.observe(observation, *training.row_loss_metrics())
    )
    return workspace["training_table"].replace(training_df, observation)
