"""Home prices: growth between two report dates, conflicts and revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from platmark.functions.numbers import finite, growth_rate
from platmark.functions.text import remove
from platmark.rules import DEFAULT_RULES, Rules

PRICE_FEATURES = ("pricegrowth", "pricepast", "pricenow")

# Prefix that the price vendor adds to each geoid.
_KEY_PREFIX = "geoId/"


def clean_price_reports(prices: DataFrame) -> DataFrame:
    """Drop reports missing a geoid or date, strip the geoid prefix and null non-finite prices."""
    return prices.where(
        col("geoid_sk").isNotNull() & col("reportdate").isNotNull()
    ).select(
        remove(col("geoid_sk"), _KEY_PREFIX).alias("geoid"),
        "reportdate",
        finite(col("median_price")).alias("median_price"),
        "loaded_at",
    )


def find_invalid_reports(prices: DataFrame) -> DataFrame:
    """Return the raw rows that ``clean_price_reports`` drops."""
    return prices.where(col("geoid_sk").isNull() | col("reportdate").isNull())


def compute_price_growth(prices: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each geoid's prices on the two exact study dates and the growth between them.

    Reports are deduplicated before the two dates are joined. A geoid with conflicting prices gets
    one row per combination, which keeps the conflict visible. Supports streaming input.
    """
    # Adding zero normalizes -0.0 to 0.0; streaming deduplication would treat them as distinct.
    past_prices, current_prices = (
        clean_price_reports(prices)
        .where(col("reportdate") == report_date)
        .select("geoid", (col("median_price") + 0.0).alias(name))
        .distinct()
        for name, report_date in (
            ("pricepast", rules.price_past),
            ("pricenow", rules.price_now),
        )
    )
    return _with_growth(past_prices.join(current_prices, "geoid")).select(
        "geoid", *PRICE_FEATURES
    )


def compute_lowest_price_growth(
    prices: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute growth from each geoid's lowest prices, without generating every price combination.

    ``variants`` is the number of rows that ``compute_price_growth`` would return for the geoid,
    and ``complete_variants`` is the number of those without nulls.
    """
    is_past, is_current = (
        col("reportdate") == report_date
        for report_date in (rules.price_past, rules.price_now)
    )
    past_price, current_price = (
        when(condition, col("median_price")) for condition in (is_past, is_current)
    )
    min_prices = (
        clean_price_reports(prices)
        .where(is_past | is_current)
        .drop("loaded_at")
        .distinct()
        .groupBy("geoid")
        .agg(
            F.min(past_price).alias("pricepast"),
            F.min(current_price).alias("pricenow"),
            (count_if(is_past) * count_if(is_current)).alias("variants"),
            (count(past_price) * count(current_price)).alias("complete_variants"),
        )
    )
    return _with_growth(min_prices.where(col("variants") > 0))


def find_price_conflicts(prices: DataFrame) -> DataFrame:
    """Find geoid and date pairs with multiple distinct prices, treating null as a value."""
    return (
        clean_price_reports(prices)
        .groupBy("geoid", "reportdate", "median_price")
        .agg(count("*").alias("copies"))
        .groupBy("geoid", "reportdate")
        .agg(
            F.sum("copies").alias("reports"),
            count("*").alias("prices"),
            F.min("median_price").alias("min_price"),
            F.max("median_price").alias("max_price"),
        )
        .where(col("prices") > 1)
    )


def get_latest_prices(reports: DataFrame) -> DataFrame:
    """Return the most recently loaded report per geoid and date, breaking ties by highest price.

    The output has the same columns as the input, so it can be merged with later reports and
    deduplicated again.
    """
    latest = F.max(struct("loaded_at", "median_price")).alias("latest")
    latest_reports = reports.groupBy("geoid", "reportdate").agg(latest)
    return latest_reports.select(
        "geoid", "reportdate", "latest.median_price", "latest.loaded_at"
    )


def _with_growth(price_pairs: DataFrame) -> DataFrame:
    return price_pairs.withColumn(
        "pricegrowth", growth_rate(col("pricepast"), col("pricenow"))
    )
