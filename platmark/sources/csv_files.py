"""CSV I/O with standard quoting for exports, manually maintained lookups and feature tables.

Loaders accept a file, a directory or a list of either, and parse each file using its own header.
Large exports are split across tasks unless a field contains a line break. Detecting multiline
fields requires a parallel scan, which callers can skip by passing ``multiline`` explicitly.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, nanvl, nullif, when
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from platmark.functions.columns import deduplicate_names
from platmark.functions.text import drop_undecodable, sql_name
from platmark.sources.headers import Header, Paths, group_files_by_header
from platmark.sources.household_layout import resolve_attributes
from platmark.sources.schemas import SCHEMAS, Schema, SchemaError

# Escape quotes by doubling them and preserve whitespace. Spark's defaults differ on both.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_SPARK_TYPES = {"string": StringType(), "double": DoubleType(), "bigint": LongType()}
_DEFAULT_MAX_COLUMNS = 20_480
_EXTRACT_KEYS = dict.fromkeys(("geoid", "city", "county", "state"), "string") | {
    "household_id": "bigint"
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of CSV files, each with a header."""
    df.write.options(**CSV_OPTIONS).csv(path, header=True)


def read_csv(
    spark: SparkSession, path: Paths, schema: StructType, multiline: bool = True
) -> DataFrame:
    """Read columns by position, skipping the header and failing on malformed records.

    Empty fields become null. ``multiline`` allows line breaks in quoted fields but limits
    parallelism to one task per file.
    """
    reader = spark.read.options(
        **CSV_OPTIONS, header=True, mode="FAILFAST", multiLine=multiline
    )
    return reader.csv(
        path, schema, maxColumns=max(2 * len(schema), _DEFAULT_MAX_COLUMNS)
    )


def read_presence(spark: SparkSession, path: Paths) -> DataFrame:
    """Read the builder presence list by column position, since header names vary by maintainer."""
    schema, dfs = SCHEMAS["presence"], []
    for header, files in group_files_by_header(spark, path).items():
        if len(header) != len(schema):
            raise SchemaError(
                f"presence: expected {len(schema)} columns, found {list(header)}"
            )
        dfs.append(
            read_csv(
                spark, files, _build_schema_from_header(header, schema.values())
            ).toDF(*schema)
        )
    df = reduce(DataFrame.union, dfs)
    return df.withColumn("builderfootprint", nanvl("builderfootprint", lit(None)))


def read_aliases(spark: SparkSession, path: Paths) -> DataFrame:
    """Read the alias lookup table of alternate city spellings and satellite towns."""
    return _read_as_strings(spark, path, "city_aliases", multiline=True)


def read_sales_export(
    spark: SparkSession, path: Paths, multiline: bool | None = None
) -> DataFrame:
    """Read a sales export, stripping undecodable bytes without dropping rows.

    ``sale_id`` is optional. Non-integer IDs become null, with the raw value in an extra
    ``bad_id`` column.
    """
    df = _read_as_strings(spark, path, "home_sales", multiline, optional=("sale_id",))
    parsed_id = col("sale_id").try_cast("bigint")
    return df.withColumns(
        {"sale_id": parsed_id, "bad_id": when(parsed_id.isNull(), col("sale_id"))}
    )


def read_household_extract(
    spark: SparkSession,
    path: Paths,
    interests: Iterable[str] | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Read the ``household_records`` extract, failing on missing columns or non-numeric amounts.

    Every file must contain the ``interests`` columns, which default to the union across all files.
    String values are preserved verbatim, even if they look like numbers or booleans.
    """
    files_by_header = group_files_by_header(spark, path)
    if interests is None:
        interests = dict.fromkeys(
            _normalize_column_name(name)
            for header in files_by_header
            for name in header
        )
    attributes = resolve_attributes(
        name for name in interests if name not in _EXTRACT_KEYS
    )
    types = {
        attr.name: "string" if attr.type == "string" else "bigint"
        for attr in attributes
    }
    return _read_columns_by_name(
        spark, files_by_header, "households", _EXTRACT_KEYS | types, multiline
    )


def read_feature_csv(spark: SparkSession, path: Paths, key: str = "geoid") -> DataFrame:
    """Read a feature table as doubles, keeping the key as a string to preserve leading zeros."""
    files_by_header = group_files_by_header(spark, path)
    dfs = []
    first_header = next(iter(files_by_header))
    for header, files in files_by_header.items():
        if key not in header:
            raise SchemaError(f"feature table: {key} is missing")
        if sorted(header) != sorted(first_header):
            raise SchemaError(
                f"feature table: only some files have {set(header) ^ set(first_header)}"
            )
        schema = _build_schema_from_header(
            header, ("string" if name == key else "double" for name in header)
        )
        df = read_csv(
            spark, files, schema, any("\n" in name or "\r" in name for name in header)
        )
        if header != first_header:
            column_mapping = dict(zip(header, schema.names, strict=True))
            df = df.selectExpr(
                *(sql_name(column_mapping[name]) for name in first_header)
            )
        dfs.append(df)
    return reduce(DataFrame.union, dfs).toDF(*first_header)


def _build_schema_from_header(
    header: Sequence[str], types: Iterable[str]
) -> StructType:
    fields = zip(deduplicate_names(header), types)
    return StructType(
        [StructField(name, _SPARK_TYPES[type_name]) for name, type_name in fields]
    )


def _normalize_column_name(name: str) -> str:
    """Normalize a header name, for example ``Closed Date`` to ``closed_date``."""
    return name.strip().lower().replace(" ", "_")


def _has_multiline_fields(spark: SparkSession, files: Paths) -> bool:
    """Detect multiline quoted fields by checking for lines with an odd number of quotes."""
    quote_count = expr("""octet_length(value) - octet_length(replace(value, '"'))""")
    return spark.read.text(files).where(quote_count % 2 == 1).count() > 0


def _read_columns_by_name(
    spark: SparkSession,
    files_by_header: dict[Header, Paths],
    table_name: str,
    schema: Schema,
    multiline: bool | None,
    optional: Collection[str] = (),
) -> DataFrame:
    """Select the ``schema`` columns by header name from each file group and union the results."""
    dfs = []
    for header, files in files_by_header.items():
        names = list(map(_normalize_column_name, header))
        missing = [column for column in schema if column not in (*names, *optional)]
        if missing:
            raise SchemaError(
                f"{table_name}: {', '.join(missing)} missing from the header {header}"
            )
        file_schema = _build_schema_from_header(
            header, (schema.get(name, "string") for name in names)
        )
        use_multiline = (
            _has_multiline_fields(spark, files) if multiline is None else multiline
        )
        df = read_csv(spark, files, file_schema, use_multiline).toDF(
            *deduplicate_names(names)
        )
        select_exprs = (
            sql_name(c) if c in names else f"CAST(NULL AS {schema[c]}) AS {c}"
            for c in schema
        )
        dfs.append(df.selectExpr(*select_exprs))
    return reduce(DataFrame.union, dfs)


def _read_as_strings(
    spark: SparkSession,
    path: Paths,
    table_name: str,
    multiline: bool | None,
    optional: Collection[str] = (),
) -> DataFrame:
    """Read columns as strings, strip undecodable bytes, then convert empty strings to null."""
    string_schema = dict.fromkeys(SCHEMAS[table_name], "string")
    df = _read_columns_by_name(
        spark,
        group_files_by_header(spark, path),
        table_name,
        string_schema,
        multiline,
        optional,
    )
    return df.withColumns(
        {c: nullif(drop_undecodable(col(c)), lit("")) for c in string_schema}
    )
