"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from platmark.runtime import create_local_dataframe
from platmark.sources.schemas import SCHEMAS, Schema, to_ddl

TABLES = (*SCHEMAS, "households")

Rows = DataFrame | pa.Table | Iterable[Sequence]


def table(
    spark: SparkSession, schema: str | Schema, *rows: Mapping, **defaults
) -> DataFrame:
    """Build an input table from partial rows, filling missing columns from ``defaults`` or with null."""
    columns = SCHEMAS[schema] if isinstance(schema, str) else schema
    filled_rows = [defaults | dict(row) for row in rows]
    assert all(row.keys() <= columns.keys() for row in filled_rows)
    return create_local_dataframe(
        spark,
        [[row.get(name) for name in columns] for row in filled_rows],
        to_ddl(columns),
    )


def make_numeric_df(
    spark: SparkSession, **columns: Sequence[float | None]
) -> DataFrame:
    """Build a DataFrame of double columns, with the row index as its ``geoid``."""
    rows = [(f"{index:07d}", *row) for index, row in enumerate(zip(*columns.values()))]
    return create_local_dataframe(
        spark, rows, to_ddl({"geoid": "string", **dict.fromkeys(columns, "double")})
    )


def places(spark: SparkSession, *city_names: str | None) -> DataFrame:
    """Build a city dimension of Oregon cities with sequential geoids starting at 1."""
    rows = [
        (str(geoid), name, "Ash", "OR")
        for geoid, name in enumerate(city_names, start=1)
    ]
    return create_local_dataframe(
        spark, rows, "geoid string, city string, county string, state string"
    )


def to_sorted_tuples(rows: Rows) -> list[tuple]:
    """Return the rows as plain tuples in a deterministic order."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return sorted(map(tuple, rows), key=_row_sort_key)


def assert_rows_equal(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, including duplicates, with floats within ``tolerance``."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}: {actual_rows[:10]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            value_pairs = zip(actual_row, expected_row, strict=True)
            assert all(
                _is_close(a, b, tolerance) for a, b in value_pairs
            ), f"{actual_row} != {expected_row}"


def run_duckdb_query(input_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the tables in ``input_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(input_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).to_view(name)
        return pa.table(connection.sql(statement))


def get_physical_plan(rows: DataFrame) -> str:
    """Return the formatted physical plan or, after ``collect``, the final executed plan."""
    with redirect_stdout(io.StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def _row_sort_key(row: tuple) -> tuple:
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0:.6g}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
