"""Build the training label: the count of the builder's valid sales per city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, year

from platmark.functions.columns import all_not_null
from platmark.functions.statistics import total
from platmark.functions.text import contains_any, parse_date, strip
from platmark.operators.aliases import CITY_KEY, apply_aliases
from platmark.rules import DEFAULT_RULES, Rules


def flag_sales_validity(sales: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Trim ``city``, parse the closing date into ``closed_on`` and add three validation flags.

    ``kept`` marks home sales that were not cancelled, including those with a null status. Of
    those, ``valid`` marks sales that closed within the study period, and ``unreadable`` marks
    sales whose closing date cannot be parsed.
    """
    not_cancelled = ~col("status").eqNullSafe(rules.cancelled_status)
    cleaned = sales.withColumns(
        {
            "city": strip(col("city")),
            "closed_on": parse_date(col("closed_date")),
            "kept": not_cancelled & contains_any(col("type"), rules.sale_types),
        }
    )
    is_eligible = col("kept")
    closed_on = col("closed_on")
    return cleaned.withColumns(
        {
            "valid": is_eligible & (closed_on >= rules.sales_from),
            "unreadable": is_eligible
            & col("closed_date").isNotNull()
            & closed_on.isNull(),
        }
    )


def valid_sales(
    sales: DataFrame, aliases: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per valid sale, with city aliases resolved."""
    aliased = apply_aliases(flag_sales_validity(sales, rules).where("valid"), aliases)
    return aliased.select(
        "sale_id", "closed_on", "source_city", "city", "state", "aliased"
    )


def count_sales_by_city(
    sales: DataFrame,
    aliases: DataFrame,
    rules: Rules = DEFAULT_RULES,
    yearly: bool = False,
) -> DataFrame:
    """Count valid ``sales`` and ``aliased_sales`` by resolved city, state and optionally year.

    Sales are pre-aggregated by raw city name, so the alias lookup is joined to counts rather than
    to individual records.
    """
    return sum_counts_by_alias(spelling_counts(sales, rules, yearly), aliases)


def spelling_counts(
    sales: DataFrame, rules: Rules = DEFAULT_RULES, yearly: bool = False
) -> DataFrame:
    """Count valid ``sales`` by raw city name, state and optionally year."""
    valid_sales = flag_sales_validity(sales.where(all_not_null(CITY_KEY)), rules).where(
        "valid"
    )
    keys = [*CITY_KEY, year("closed_on").alias("year")] if yearly else CITY_KEY
    return valid_sales.groupBy(*keys).agg(count("*").alias("sales"))


def sum_counts_by_alias(raw_counts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Resolve city aliases and sum the counts from any number of ``spelling_counts`` results."""
    return (
        apply_aliases(raw_counts, aliases)
        .groupBy(raw_counts.drop("sales").columns)
        .agg(
            F.sum("sales").alias("sales"),
            total("sales", "aliased").alias("aliased_sales"),
        )
    )


def filter_by_min_sales(counts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep cities with at least ``rules.min_sales`` sales after alias resolution."""
    return counts.where(col("sales") >= rules.min_sales).select(*CITY_KEY, "sales")


def sales_target(
    sales: DataFrame, aliases: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return ``(city, state, sales)`` for each city with enough valid sales."""
    return filter_by_min_sales(count_sales_by_city(sales, aliases, rules), rules)


def with_performer_label(
    labelled: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``performer``: 1 if sales are at least ``rules.performer_sales``, otherwise 0."""
    return labelled.withColumn(
        "performer", (col("sales") >= rules.performer_sales).cast("int")
    )


def coverage_metrics() -> list[Column]:
    """Return date coverage and data quality aggregates for ``flag_sales_validity`` output."""
    is_eligible = col("kept")
    return [
        count("*").alias("rows_read"),
        count_if(is_eligible).alias("kept_rows"),
        count_if(is_eligible & col("closed_date").isNull()).alias("missing_dates"),
        count_if("unreadable").alias("bad_dates"),
        F.max(when(is_eligible, col("closed_on"))).alias("last_closed"),
        count_if("valid").alias("valid_rows"),
    ]


def sales_coverage(
    sales: DataFrame, aliases: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row with the ``coverage_metrics`` and the number of aliased valid sales."""
    city_metrics = (
        flag_sales_validity(sales, rules).groupBy(*CITY_KEY).agg(*coverage_metrics())
    )
    overall_aggs = [
        (F.max(name) if name == "last_closed" else total(name)).alias(name)
        for name in city_metrics.drop(*CITY_KEY).columns
    ]
    aliased_count = total("valid_rows", "aliased").alias("aliased_rows")
    return apply_aliases(city_metrics, aliases).agg(*overall_aggs, aliased_count)
