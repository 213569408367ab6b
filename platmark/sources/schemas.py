"""Input table schemas and schema validation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from platmark.functions.text import sql_name
from platmark.sources import household_layout

Schema = Mapping[str, str]

PARCEL_MEASURES = (
    "assessedlandvalue",
    "marketvalueland",
    "totalmarketvalue",
    "taxamount",
    "assessedimprovementvalue",
    "marketvalueimprovement",
    "lotsizeacres",
    "lotsizesquarefeet",
)

SCHEMAS: dict[str, Schema] = {
    "geo": dict.fromkeys(
        ("geoid", "geoname", "countyname", "state", "geolevel"), "string"
    ),
    "parcels": {
        "parcel_id": "bigint",
        "city": "string",
        "stateorprovince": "string",
        "standardizedlandusecode": "string",
        "zoning": "string",
        **dict.fromkeys(PARCEL_MEASURES, "double"),
    },
    "permits": {
        "permit_id": "bigint",
        "city_geoid": "string",
        "state": "string",
        "builder": "string",
        "permitdate": "date",
        "permitstatus": "string",
        "class": "string",
        "type": "string",
        "loaded_at": "timestamp",
    },
    "large_builders": {"builder": "string"},
    "home_prices": {
        "geoid_sk": "string",
        "reportdate": "date",
        "median_price": "double",
        "loaded_at": "timestamp",
    },
    "demographics": {
        "geoid": "string",
        "geolevel": "string",
        "state": "string",
        "householdsize": "double",
        "housingunits": "bigint",
        "housingunits_occupied": "bigint",
        "population": "bigint",
        "population2010": "bigint",
        "population_5yrprojected": "bigint",
        "mfi": "double",
    },
    "home_sales": {
        "sale_id": "bigint",
        **dict.fromkeys(("status", "type", "closed_date", "city", "state"), "string"),
    },
    "sale_files": {
        "file_id": "bigint",
        "file_name": "string",
        "delivered_at": "timestamp",
        "content": "binary",
    },
    "city_aliases": dict.fromkeys(("city", "state", "city_alt"), "string"),
    "presence": {
        **dict.fromkeys(("state", "county", "city"), "string"),
        "builderfootprint": "double",
    },
}

# Warehouse exports often use these numeric types in place of the declared ones.
_ALLOWED_UPCASTS = {
    "bigint": {"byte", "short", "integer"},
    "double": {"float", "decimal"},
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


def household_schema(interest_columns: Iterable[str]) -> Schema:
    """Build the schema for household records with the given interest flags."""
    attributes = household_layout.resolve_attributes(interest_columns)
    return {
        **household_layout.IDENTITY_COLUMNS,
        **{attr.source: attr.type for attr in attributes},
    }


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(
        f"{sql_name(column)} {data_type}" for column, data_type in schema.items()
    )


def enforce_schema(table_name: str, df: DataFrame) -> DataFrame:
    """Select and cast the table's declared columns, or raise SchemaError listing every mismatch.

    Passing the schema to the reader is not enough: Parquet fills a missing column with nulls.
    """
    schema = (
        household_schema(df.columns)
        if table_name == "households"
        else SCHEMAS[table_name]
    )
    if df.dtypes == list(schema.items()):
        return df
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for column, expected_type in schema.items():
        actual_type = actual_types.get(column)
        if actual_type is None:
            errors.append(f"{column} is missing")
        elif actual_type.simpleString() != expected_type:
            if actual_type.typeName() not in _ALLOWED_UPCASTS.get(expected_type, ()):
                errors.append(
                    f"{column} is {actual_type.simpleString()}, not {expected_type}"
                )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    casts = (
        f"CAST({sql_name(column)} AS {expected_type})"
        for column, expected_type in schema.items()
    )
    return df.selectExpr(*casts).toDF(*schema)
