"""Run analysts' parameterized queries from SQL files."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from platmark.functions.columns import lowercase_columns

_IN_LIST_PATTERN = re.compile(r"\bIN\s*\(\s*:(\w+)\s*\)", re.IGNORECASE)


def run_sql_file(
    spark: SparkSession,
    path: str | Path,
    parameters: Mapping[str, Any] | None = None,
    tables: Mapping[str, str | DataFrame] | None = None,
) -> DataFrame:
    """Run the Spark SQL statement in a file and lowercase the result's column names.

    The statement refers to a parameter as ``:name``. Dicts are bound as maps and lists as arrays,
    except in ``IN (:name)``, which expands to one marker per value to allow predicate pushdown.
    Tables can be referenced directly, or as ``IDENTIFIER(:name)`` for an entry of ``tables``: a
    plain or qualified table name or a DataFrame. Spark binds the values, so no escaping is needed.
    """
    parameters = parameters or {}
    sql_args = {name: _to_sql_argument(value) for name, value in parameters.items()}

    def expand_in_list(match: re.Match) -> str:
        values = parameters.get(match[1])
        if not isinstance(values, list | tuple):
            return match[0]
        expanded_args = {
            f"{match[1]}__{index}": value for index, value in enumerate(values)
        }
        sql_args.update(expanded_args)
        in_list = (
            ", ".join(f":{name}" for name in expanded_args) or "SELECT NULL WHERE false"
        )
        return f"IN ({in_list})"

    statement = _IN_LIST_PATTERN.sub(
        expand_in_list, Path(path).read_text(encoding="utf-8-sig")
    )
    with ExitStack() as stack:
        for name, table in (tables or {}).items():
            sql_args[name] = (
                table
                if isinstance(table, str)
                else stack.enter_context(_temp_view(table))
            )
        return lowercase_columns(spark.sql(statement, args=sql_args))


def _to_sql_argument(value: Any) -> Any:
    if isinstance(value, Mapping):
        return create_map(*(lit(part) for entry in value.items() for part in entry))
    return lit(list(value)) if isinstance(value, list | tuple) else value


@contextmanager
def _temp_view(table: DataFrame) -> Iterator[str]:
    """Register a temporary view for statement resolution, yield its name and drop it on exit."""
    view_name = f"input_{uuid.uuid4().hex}"
    # Dropping a view also uncaches its plan, so add a no-op filter to give the view a distinct plan.
    table.where("true").createTempView(view_name)
    try:
        yield view_name
    finally:
        table.sparkSession.catalog.dropTempView(view_name)
