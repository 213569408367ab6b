"""Parse and audit sales CSV deliveries, given as one row per file with raw bytes in ``content``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    from_csv,
    is_valid_utf8,
    lit,
    regexp_extract_all,
    regexp_replace,
    sha2,
    when,
)

from platmark.functions.text import drop_undecodable
from platmark.sources.csv_files import CSV_OPTIONS
from platmark.sources.schemas import SCHEMAS, to_ddl

SALE_COLUMNS = tuple(SCHEMAS["home_sales"])

# Spark stores records with too few or too many fields in the corrupt record column, ``malformed``.
_RECORD_SCHEMA = to_ddl(dict.fromkeys((*SALE_COLUMNS, "notes", "malformed"), "string"))
_RECORD_OPTIONS = {
    **CSV_OPTIONS,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "malformed",
}

# A record ends at the next unquoted LF or CRLF. Quoting can only begin at the start of a field,
# so a stray quote does not consume later records. Possessive quantifiers avoid stack overflows.
_RECORD_PATTERN = r'(?:[^"\r\n]++|(?<![^,\n])(?:"[^"]*+")++|"|\r(?!\n))++'
_SALE_ID_PATTERN = r"\A[0-9]{1,18}\z"


def parse_deliveries(files_df: DataFrame) -> DataFrame:
    """Return one row per record, with parsed ``fields`` and any rejection reason in ``problem``."""
    records_df = files_df.select(
        "file_id", "delivered_at", explode(_extract_records()).alias("record")
    )
    return _parse_fields(records_df)


def good_records(parsed_df: DataFrame) -> DataFrame:
    """Return well-formed sales records with their source file ID and delivery time."""
    return parsed_df.where(col("problem").isNull()).select(
        "file_id",
        "delivered_at",
        col("fields.sale_id").try_cast("bigint").alias("sale_id"),
        *(f"fields.{column}" for column in SALE_COLUMNS[1:]),
    )


def rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the raw rejected records with their source file ID and rejection reason."""
    return parsed_df.where(col("problem").isNotNull()).select(
        "file_id", "problem", "record"
    )


def audit_deliveries(files_df: DataFrame) -> DataFrame:
    """Return record counts per file, flagging invalid UTF-8 and duplicates of earlier files."""
    has_invalid_utf8 = ~is_valid_utf8(col("content").cast("string"))
    records_df = files_df.withColumn("bad_encoding", has_invalid_utf8).select(
        "file_id", "bad_encoding", explode_outer(_extract_records()).alias("record")
    )
    counts_df = (
        _parse_fields(records_df)
        .groupBy("file_id", "bad_encoding")
        .agg(
            count("record").alias("records"), count("problem").alias("rejected_records")
        )
    )
    originals_df = files_df.groupBy(sha2("content", 256)).agg(
        F.min("file_id").alias("original")
    )
    return counts_df.join(
        originals_df, col("file_id") == col("original"), "left"
    ).select(
        "file_id",
        "records",
        (col("records") - col("rejected_records")).alias("good_records"),
        "rejected_records",
        "bad_encoding",
        col("original").isNull().alias("resent"),
    )


def _extract_records() -> Column:
    """Split file content into records, dropping the byte-order mark, header and empty lines."""
    text = regexp_replace(drop_undecodable(col("content")), "^\N{BYTE ORDER MARK}", "")
    records = regexp_extract_all(text, lit(_RECORD_PATTERN), 0)
    return F.filter(records, lambda _, index: index > 0)


def _parse_fields(records_df: DataFrame) -> DataFrame:
    fields = from_csv("record", _RECORD_SCHEMA, _RECORD_OPTIONS)
    passes_id_check = coalesce(
        col("fields.sale_id").rlike(_SALE_ID_PATTERN), col("record").isNull()
    )
    rejection_reason = when(col("fields.malformed").isNotNull(), "field count").when(
        ~passes_id_check, "sale id"
    )
    # Exploding a one-element array blocks predicate pushdown, so filters don't re-parse records.
    parsed_df = records_df.withColumn("fields", explode(array(fields)))
    return parsed_df.withColumn("problem", rejection_reason)
