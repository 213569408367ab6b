"""Load a study's raw tables from a directory of Parquet files or from a catalog."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from platmark.runtime import run_concurrently
from platmark.sources.schemas import enforce_schema

MARKET_TABLES = (
    "geo",
    "parcels",
    "permits",
    "large_builders",
    "home_prices",
    "demographics",
)
TRAINING_TABLES = (*MARKET_TABLES, "home_sales", "city_aliases", "presence")
STUDY_TABLES = (*TRAINING_TABLES, "households")


class Sources:
    """Schema-validated input tables, accessed by name as in ``sources["parcels"]``.

    ``origin`` identifies the source location, so that a study can detect different inputs.
    """

    def __init__(
        self, spark: SparkSession, load: Callable[[str], DataFrame], origin: str = ""
    ):
        self.spark = spark
        self.origin = origin
        self._load = load
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Sources:
        """Read tables from ``<folder>/<name>.parquet``, which may be a file or a directory."""
        folder = str(folder).rstrip("/")
        return cls(
            spark, lambda name: spark.read.parquet(f"{folder}/{name}.parquet"), folder
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str | None = None) -> Sources:
        """Read tables or views from ``schema`` or ``catalog.schema``, by default the current one."""
        prefix = f"{namespace}." if namespace else ""
        return cls(spark, lambda name: spark.table(prefix + name), prefix)

    def replacing(self, **tables: DataFrame) -> Sources:
        """Return a copy with the given tables overridden, for example with data from a CSV file."""
        override_origins = (
            f" {name}={sorted(tables[name].inputFiles())}" for name in sorted(tables)
        )

        def load(name: str) -> DataFrame:
            return tables[name] if name in tables else self[name]

        return Sources(self.spark, load, self.origin + "".join(override_origins))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = enforce_schema(name, self._load(name))
        return self._tables[name]

    def check(self, *names: str) -> None:
        """Validate the named tables eagerly, so that a bad input fails a job before it writes anything."""
        unloaded_names = [name for name in names if name not in self._tables]
        run_concurrently(
            self.spark, *(partial(self.__getitem__, name) for name in unloaded_names)
        )
