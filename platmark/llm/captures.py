"""Assemble individual WARC records into one nested row per capture.

Records from the same fetch may not be adjacent, or even in the same file. They are linked by
``WARC-Concurrent-To``, which crawlers write in either direction, so they are grouped by joining on
those identifiers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    min_by,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from platmark.runtime import materialize

ANSWER_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")


def assemble_captures(records_df: DataFrame, keep_bodies: bool = True) -> DataFrame:
    """Group ``read_warc`` records into ``(capture_id, response, requests, metadata)`` rows.

    ``response`` is a response, revisit or resource record with all its columns. The two arrays hold
    the records linked to it, directly or through its request, sorted by record id. If
    ``keep_bodies`` is false, the response payload is set to null and is never shuffled.

    A request or metadata record with no linked response becomes its own capture, with a null
    ``response``. Records are deduplicated by id. Other record types, malformed records and records
    without an id are dropped.
    """
    is_response = col("record_type").isin(*ANSWER_TYPES)
    valid_df = records_df.where("error IS NULL AND record_id IS NOT NULL")
    valid_df = valid_df.where(is_response | col("record_type").isin(*COMPANION_TYPES))
    if not keep_bodies:
        valid_df = valid_df.withColumn("payload", when(~is_response, col("payload")))
    valid_df = materialize(valid_df)

    def deduplicate_and_nest(df: DataFrame) -> DataFrame:
        return df.groupBy("record_id").agg(min_by(struct("*"), "file").alias("record"))

    responses_df = deduplicate_and_nest(valid_df.where(is_response)).toDF(
        "capture_id", "response"
    )
    related_df = (
        deduplicate_and_nest(valid_df.where(~is_response))
        .join(_map_records_to_captures(valid_df), "record_id", "left")
        .groupBy(coalesce("capture_id", "record_id").alias("capture_id"))
        .agg(
            _collect_records_of_type("request").alias("requests"),
            _collect_records_of_type("metadata").alias("metadata"),
        )
    )
    return responses_df.join(related_df, "capture_id", "full").withColumns(
        {name: coalesce(name, array()) for name in ("requests", "metadata")}
    )


def resolve_revisits(captures_df: DataFrame) -> DataFrame:
    """Add ``original``: the capture that a revisit refers to, or null if it is not in the input.

    Many revisits may refer to the same capture; Spark handles the skewed join key by splitting it.
    """
    materialized_df = materialize(captures_df)
    originals_df = materialized_df.where("response.record_type != 'revisit'").select(
        struct("*").alias("original")
    )
    revisits_df = materialized_df.where("response.record_type = 'revisit'")
    resolved_df = revisits_df.join(
        originals_df, expr("response.refers_to = original.capture_id"), "left"
    )
    non_revisits_df = materialized_df.where(
        "response.record_type IS DISTINCT FROM 'revisit'"
    )
    return non_revisits_df.unionByName(resolved_df, allowMissingColumns=True)


def metadata_field(metadata: Column | str, name: str) -> Column:
    """Extract the value of the first ``name: value`` line in a capture's metadata, or null."""
    payloads = transform(metadata, lambda record: record.payload.cast("string"))
    pattern = rf"(?im)^\Q{name}\E:[ \t]*(.*)$"
    return get(regexp_extract_all(array_join(payloads, "\n"), lit(pattern), 1), 0)


def _map_records_to_captures(records_df: DataFrame) -> DataFrame:
    """Return ``(record_id, capture_id)`` for records linked to a response, shuffling only ids."""
    links_df = records_df.select("record_id", explode("concurrent_to").alias("other"))
    bidirectional_df = links_df.union(links_df.select("other", "record_id"))
    responses_df = records_df.where(col("record_type").isin(*ANSWER_TYPES))
    direct_df = bidirectional_df.join(
        responses_df.selectExpr("record_id AS other"), "other", "left_semi"
    )
    direct_df = direct_df.selectExpr("record_id", "other AS capture_id")
    metadata_df = records_df.where("record_type = 'metadata'")
    indirect_df = metadata_df.select(
        "record_id", explode("concurrent_to").alias("via")
    ).join(direct_df.toDF("via", "capture_id"), "via")
    return direct_df.union(indirect_df.select("record_id", "capture_id")).distinct()


def _collect_records_of_type(record_type: str) -> Column:
    matching_record = when(col("record.record_type") == record_type, col("record"))
    return array_sort(
        collect_list(matching_record),
        lambda left, right: when(left.record_id < right.record_id, -1).otherwise(1),
    )
