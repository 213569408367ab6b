"""Streaming job definitions. Each applies the corresponding batch operator to a stream.

No job sets a watermark: permits, sales and prices arrive months or years late and must still be
counted. Results are therefore independent of arrival order and micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from platmark.operators import categories, households, permits, prices, sales
from platmark.operators.aliases import CITY_KEY
from platmark.operators.cities import city_dimension
from platmark.plans import upkeep
from platmark.rules import DEFAULT_RULES, Rules
from platmark.runtime import create_local_dataframe
from platmark.sources.schemas import SCHEMAS, household_schema
from platmark.sources.store import Workspace
from platmark.sources.tables import Sources
from platmark.streaming.feeds import (
    FILES_PER_BATCH,
    StreamJob,
    create_checkpointed_writer,
    read_feed,
)
from platmark.streaming.tally import IncrementalCountTable

Transform = Callable[[DataFrame], DataFrame]

# The input table whose new rows each job consumes.
FEEDS = {
    "sales_target": "home_sales",
    "sales_upsert": "sale_files",
    "permit_profile": "permits",
    "price_growth": "home_prices",
    "household_shares": "households",
}

_NUM_SALT_BUCKETS = 64


def create_landing_job(
    job_name: str,
    landing_dir: str,
    sources: Sources,
    workspace: Workspace,
    rules: Rules = DEFAULT_RULES,
    files_per_batch: int = FILES_PER_BATCH,
    state_partitions: int | None = None,
) -> StreamJob:
    """Create the named job, streaming from ``landing_dir`` with lookup tables from ``sources``."""
    table_name = FEEDS[job_name]
    schema = (
        household_schema(sources[table_name].columns)
        if table_name == "households"
        else SCHEMAS[table_name]
    )
    stream_df = read_feed(sources.spark, landing_dir, schema, files_per_batch)
    if job_name == "sales_target":
        return sales_target(stream_df, sources["city_aliases"], workspace, rules)
    if job_name == "sales_upsert":
        return build_sales_upsert_job(stream_df, sources["home_sales"], workspace)
    if job_name == "price_growth":
        return build_price_growth_job(stream_df, workspace, rules, state_partitions)
    cities_df = city_dimension(sources["geo"], rules)
    if job_name == "permit_profile":
        return permit_profile(
            stream_df, cities_df, sources["large_builders"], workspace, rules
        )
    return build_household_shares_job(stream_df, cities_df, workspace, rules)


def sales_target(
    stream_df: DataFrame,
    aliases_df: DataFrame,
    workspace: Workspace,
    rules: Rules = DEFAULT_RULES,
) -> StreamJob:
    """Maintain ``sales_counts`` for all cities, since any may reach the sales minimum in a later batch."""
    return _build_count_job(
        stream_df,
        IncrementalCountTable(workspace["sales_counts"], CITY_KEY),
        lambda batch_df: sales.count_sales_by_city(batch_df, aliases_df, rules),
        lambda totals_df: sales.filter_by_min_sales(totals_df, rules),
    )


def permit_profile(
    stream_df: DataFrame,
    cities_df: DataFrame,
    large_builders_df: DataFrame,
    workspace: Workspace,
    rules: Rules = DEFAULT_RULES,
) -> StreamJob:
    """Maintain ``permit_counts`` and derive each city's large-builder share on read."""

    def count_batch(batch_df: DataFrame) -> DataFrame:
        profile_df = permits.permit_profile(
            cities_df, batch_df, large_builders_df, rules
        )
        return profile_df.select("geoid", *permits.PERMIT_COUNTS)

    def finalize(totals_df: DataFrame) -> DataFrame:
        return permits.with_builder_share(totals_df).select(
            "geoid", *permits.PERMIT_FEATURES
        )

    return _build_count_job(
        stream_df,
        IncrementalCountTable(workspace["permit_counts"], ["geoid"]),
        count_batch,
        finalize,
    )


def build_household_shares_job(
    stream_df: DataFrame,
    cities_df: DataFrame,
    workspace: Workspace,
    rules: Rules = DEFAULT_RULES,
) -> StreamJob:
    """Maintain ``household_counts`` as per-city arrays, so a new category value only adds an entry."""
    matched = households.match_households(cities_df, stream_df, rules)
    return _build_count_job(
        categories.build_answer_lists(matched),
        IncrementalCountTable(
            workspace["household_counts"], ["geoid"], add_up=categories.add_answers
        ),
        lambda batch_df: matched.locate(categories.add_answers(batch_df, matched.key)),
        lambda totals_df: categories.compute_value_shares(
            totals_df, matched.categories
        ),
    )


def build_price_growth_job(
    stream_df: DataFrame,
    workspace: Workspace,
    rules: Rules = DEFAULT_RULES,
    state_partitions: int | None = None,
) -> StreamJob:
    """Append to the Parquet directory ``price_growth/rows`` whenever a place has a new price pair.

    The state store holds only the distinct prices for the two study dates. Every micro-batch commits
    each state partition, so the default is one per core. Only the first run can override this.
    """
    # Streaming deduplication happens only after the shuffle, so salt first to limit skew from hot keys.
    salted_df = (
        stream_df.where(col("reportdate").isin(rules.price_past, rules.price_now))
        .withColumn("salt", spark_partition_id() % _NUM_SALT_BUCKETS)
        .dropDuplicates(["geoid_sk", "reportdate", "median_price", "salt"])
    )
    spark = workspace.spark
    table_path = workspace["price_growth"].path
    growth_df = prices.compute_price_growth(salted_df, rules)
    num_partitions = state_partitions or spark.sparkContext.defaultParallelism
    return StreamJob(
        spark,
        create_checkpointed_writer(growth_df, table_path)
        .format("parquet")
        .option("path", f"{table_path}/rows"),
        lambda: spark.read.schema(growth_df.schema).parquet(f"{table_path}/rows"),
        {"spark.sql.shuffle.partitions": str(num_partitions)},
    )


def build_sales_upsert_job(
    stream_df: DataFrame, export_df: DataFrame, workspace: Workspace
) -> StreamJob:
    """Upsert each delivered file into ``sales``, initializing it from ``export_df`` on the first run."""
    sales_table = workspace["sales"]
    if not sales_table.latest():
        upkeep.initialize_sales_table(export_df, workspace)
    writer = create_checkpointed_writer(stream_df, sales_table.path).foreachBatch(
        lambda files_df, _: upkeep.merge_deliveries(files_df, workspace)
    )
    return StreamJob(
        stream_df.sparkSession, writer, lambda: upkeep.load_current_sales(workspace)
    )


def _build_count_job(
    stream_df: DataFrame,
    counts: IncrementalCountTable,
    count_batch: Transform,
    finalize: Transform,
) -> StreamJob:
    def read_result() -> DataFrame:
        if counts.table.latest():
            return finalize(counts.read())
        return finalize(
            count_batch(
                create_local_dataframe(stream_df.sparkSession, [], stream_df.schema)
            )
        )

    writer = create_checkpointed_writer(stream_df, counts.table.path).foreachBatch(
        lambda batch_df, batch_id: counts.add(count_batch(batch_df), batch_id)
    )
    return StreamJob(stream_df.sparkSession, writer, read_result)
