"""Versioned output tables with atomic commits.

Spark's overwrite mode deletes a table before its replacement exists, so a job that is interrupted,
or that reads the table it overwrites, loses data. Here each write goes to a new directory and is
then committed by a small version file listing the table's directories. Nothing is ever deleted.
Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from platmark.functions.columns import deduplicate_names
from platmark.runtime import scratch_path, create_local_dataframe
from platmark.sources.csv_files import read_csv, write_csv
from platmark.sources.files import Folder

log = logging.getLogger(__name__)

# Metrics from an Observation or another job's Future are awaited before the write is committed.
Report = Mapping[str, Any] | Observation | Future | None

MAX_PARTS = 32


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one committed version of a table."""

    number: int
    format: str
    columns: list[str]
    # Physical schema, in which column names that differ only in case have been made unique.
    schema: dict
    # Directories relative to the table root, keyed by partition or, if unpartitioned, by their name.
    parts: dict[str, str]
    report: dict[str, Any]
    stamp: str | None


class StoredTable:
    """A versioned table in a directory. Each write accepts a ``report`` of metrics to log and store."""

    def __init__(self, spark: SparkSession, path: str, stamp: str | None = None):
        self.spark = spark
        self.path = path
        self._stamp = stamp
        self._folder = Folder(spark, path)

    def latest(self) -> TableVersion | None:
        """Return the latest committed version, or None if there is none."""
        name = self._folder.last_name("version-*.json")
        return self._version(name) if name else None

    @property
    def report(self) -> dict[str, Any]:
        """The metrics recorded by the latest write."""
        return self._current().report

    @property
    def format(self) -> str:
        """The storage format: ``parquet`` or ``csv``."""
        return self._current().format

    def folders(self) -> list[str]:
        """Return the current version's data directories, for external Parquet or CSV readers."""
        return [f"{self.path}/{part}" for part in self._current().parts.values()]

    def unused_folders(self) -> list[str]:
        """List directories of superseded or uncommitted writes, safe to delete while no job is running."""
        active_dirs = {part.split("/")[0] for part in self._current().parts.values()}
        unused_dirs = (
            name for name in self._folder.names("data-*") if name not in active_dirs
        )
        return [f"{self.path}/{name}" for name in unused_dirs]

    def read(
        self, partitions: Iterable[int] | None = None, number: int | None = None
    ) -> DataFrame:
        """Read version ``number`` (the latest by default), optionally limited to ``partitions``.

        The result is a snapshot that later writes do not affect.
        """
        version = (
            self._current()
            if number is None
            else self._version(_version_file_name(number))
        )
        part_keys = (
            version.parts
            if partitions is None
            else [f"part={key}" for key in partitions]
        )
        paths = [
            f"{self.path}/{version.parts[key]}"
            for key in part_keys
            if key in version.parts
        ]
        schema = StructType.fromJson(version.schema)
        if not paths:
            df = create_local_dataframe(self.spark, [], schema)
        elif version.format == "csv":
            df = read_csv(self.spark, paths, schema)
        else:
            df = self.spark.read.schema(schema).parquet(*paths)
        return df if schema.names == version.columns else df.toDF(*version.columns)

    def replace(
        self, rows: DataFrame, report: Report = None, format: str = "parquet"
    ) -> DataFrame:
        """Overwrite the table with ``rows``, as Parquet or CSV, and read back the new version."""
        self._write(rows, report, keep=False, format=format)
        return self.read()

    def append(
        self,
        rows: DataFrame,
        report: Report = None,
        max_parts: int = MAX_PARTS,
        compact: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Append ``rows``, rewriting the table with ``compact`` once it has ``max_parts`` directories."""
        latest_version = self.latest()
        if latest_version and len(latest_version.parts) >= max_parts:
            self.replace(compact(self.read().unionByName(rows)), report)
        else:
            self._write(rows, report, keep=True)

    def replace_partitions(
        self,
        rows: DataFrame,
        partition: Column,
        report: Report = None,
        keep_others: bool = True,
    ) -> None:
        """Overwrite the partitions present in ``rows``, keyed by the integer expression ``partition``."""
        self._write(rows, report, keep=keep_others, partition=partition)

    def _version(self, name: str) -> TableVersion:
        return TableVersion(**json.loads(self._folder.read_text(name)))

    def _current(self) -> TableVersion:
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"no finished table in {self.path}")
        return version

    def _write(
        self,
        rows: DataFrame,
        report: Report,
        keep: bool,
        format: str = "parquet",
        partition: Column | None = None,
    ) -> None:
        previous = self.latest()
        retained_parts = previous.parts if keep and previous else {}
        if retained_parts and (previous.columns, previous.format) != (
            rows.columns,
            format,
        ):
            raise ValueError(
                f"{self.path} holds {previous.columns} as {previous.format}"
            )
        version_number = previous.number + 1 if previous else 1
        unique_names = deduplicate_names(rows.columns)
        renamed_df = rows if unique_names == rows.columns else rows.toDF(*unique_names)
        data_dir = f"data-{version_number:08d}-{uuid.uuid4().hex[:8]}"
        # A CSV header, unlike a Parquet schema, does not need deduplicated column names.
        parts = retained_parts | self._save(
            rows if format == "csv" else renamed_df, data_dir, format, partition
        )

        report = report.result() if isinstance(report, Future) else report
        metrics = dict(report.get if isinstance(report, Observation) else report or {})
        schema = renamed_df.schema.jsonValue()
        version = TableVersion(
            version_number, format, rows.columns, schema, parts, metrics, self._stamp
        )
        version_json = json.dumps(asdict(version), default=str)
        self._folder.publish_text(_version_file_name(version_number), version_json)
        log.info(
            "stored %s %s",
            self.path,
            json.dumps(metrics, default=str) if metrics else "",
        )

    def _save(
        self, rows: DataFrame, data_dir: str, format: str, partition: Column | None
    ) -> dict[str, str]:
        path = f"{self.path}/{data_dir}"
        if partition is not None:
            rebalanced_df = rows.withColumn("part", partition).hint("rebalance", "part")
            rebalanced_df.write.partitionBy("part").parquet(path)
            return {
                name: f"{data_dir}/{name}"
                for name in self._folder.names(f"{data_dir}/part=*")
            }
        if format == "csv":
            write_csv(rows, path)
        elif format == "parquet":
            rows.write.parquet(path)
        else:
            raise ValueError(f"tables are stored as parquet or csv, not {format}")
        return {data_dir: data_dir}


def compute_fingerprint(*inputs: object) -> str:
    """Hash everything an output depends on, to determine whether the output can be reused."""
    return hashlib.sha256(repr(inputs).encode()).hexdigest()


def _version_file_name(version: int) -> str:
    return f"version-{version:08d}.json"


@dataclass(frozen=True)
class Workspace:
    """An output directory of stored tables, accessed by name as in ``workspace["training_table"]``.

    ``stamp`` is recorded with every write, so that a run can identify its own earlier outputs.
    """

    spark: SparkSession
    path: str
    stamp: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> Workspace:
        """Create an empty workspace in the session's shared checkpoint directory."""
        return cls(spark, scratch_path(spark))

    def __getitem__(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/{name}", self.stamp)
