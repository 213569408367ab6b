"""Shared fixtures for the Spark session and input directories."""

from __future__ import annotations

import os
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from platmark import Sources, Workspace
from platmark.plans.dataset import Dataset
from platmark.plans.features import build_enriched_table
from platmark.queries import inputs, training
from platmark.runtime import session_builder
from tests.helpers import TABLES
from tests.spoiling import write_corrupted_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session that retries a failed task once, to mimic retries on a cluster."""
    session = (
        session_builder()
        .master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def spoilt_dir(small_dir, tmp_path_factory):
    """A copy of the small dataset with nulls, duplicates, a skewed city key and edge-case values."""
    output_dir = tmp_path_factory.mktemp("spoilt")
    write_corrupted_copy(Path(small_dir), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory):
    """An input directory in which every table has its schema but no rows."""
    output_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        schema = pq.read_schema(Path(small_dir, f"{name}.parquet"))
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def built(spark):
    """A factory that builds a workspace with both feature tables, cached per input directory."""

    @cache
    def build_workspace(input_dir):
        workspace = Workspace.scratch(spark)
        build_enriched_table(Sources.from_folder(spark, input_dir), workspace)
        return workspace

    return build_workspace


@pytest.fixture
def shared_builds(built, monkeypatch):
    """Patch queries to reuse the cached feature tables instead of rebuilding them."""
    for module in (inputs, training):
        monkeypatch.setattr(
            module, "built_workspace", lambda _, input_dir, *__, **___: built(input_dir)
        )


@pytest.fixture(scope="session")
def cities(built, data_dir):
    """The training table as a pandas DataFrame, with each city's train/test split assignment."""
    dataset = Dataset.load(built(data_dir))
    return dataset.split.mark(dataset.table).toPandas()
