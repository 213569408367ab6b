"""The ready-made queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from platmark.queries import (
    forest,
    households,
    linear,
    market,
    sales,
    screening,
    training,
)

# A function of a session, a folder of input tables and, optionally, a ``Setup``.
Query = Callable[..., DataFrame]


def discover_queries() -> dict[str, Query]:
    """The public functions of the query modules, in the order of a study."""
    return {
        name: member
        for module in (market, sales, households, training, screening, linear, forest)
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
