"""Tests that streaming jobs match batch results across micro-batches, restarts and replays."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from platmark import Sources
from platmark.queries import cross_checks
from platmark.runtime import create_local_dataframe
from platmark.sources.schemas import SCHEMAS
from platmark.streaming.feeds import read_feed
from platmark.streaming.jobs import FEEDS, create_landing_job, build_price_growth_job
from platmark.streaming.tally import IncrementalCountTable
from tests.helpers import assert_rows_equal, run_duckdb_query, table

NUM_FILES = 3


def write_landing_file(source_path: Path, landing_dir: Path, file_index: int) -> None:
    arrow_table = pq.read_table(source_path)
    pq.write_table(
        arrow_table.take([*range(file_index, len(arrow_table), NUM_FILES)]),
        landing_dir / f"{file_index}.parquet",
    )


def simulate_crash_before_commit(workspace) -> None:
    """Delete the latest checkpoint commit to simulate a crash between sink write and commit."""
    (commits_dir,) = Path(workspace.path).glob("*/checkpoint/commits")
    last_batch_id = max(commits_dir.glob("[0-9]*"), key=lambda path: path.name[0]).name[
        0
    ]
    for path in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}*"),
    ]:
        path.unlink()


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


@pytest.mark.parametrize("name", FEEDS)
def test_stream_matches_batch_result_after_crash_recovery(
    spark, spoilt_dir, workspace, landing, name
):
    def run_stream():
        sources = Sources.from_folder(spark, spoilt_dir)
        job = create_landing_job(
            name, str(landing), sources, workspace, files_per_batch=1
        )
        job.catch_up()
        return job.read()

    source_path = Path(spoilt_dir, f"{FEEDS[name]}.parquet")
    write_landing_file(source_path, landing, 2)
    write_landing_file(source_path, landing, 1)
    run_stream()
    simulate_crash_before_commit(workspace)
    write_landing_file(source_path, landing, 0)
    result_df = run_stream()
    expected = run_duckdb_query(spoilt_dir, cross_checks.build_statement(name))
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("name", FEEDS)
def test_stream_output_is_readable_before_data_arrives(
    spark, empty_dir, workspace, landing, name
):
    job = create_landing_job(
        name, str(landing), Sources.from_folder(spark, empty_dir), workspace
    )
    job.catch_up()
    assert job.read().collect() == []


def test_running_stream_processes_new_files(spark, small_dir, workspace, landing):
    sources = Sources.from_folder(spark, small_dir)
    job = create_landing_job("sales_target", str(landing), sources, workspace)
    query = job.start("100 milliseconds")
    try:
        spark.read.parquet(f"{small_dir}/home_sales.parquet").write.parquet(
            f"{landing}/today"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        job.read(),
        run_duckdb_query(small_dir, cross_checks.build_statement("sales_target")),
    )


def test_price_growth_waits_for_both_dates_and_emits_no_duplicates(
    spark, workspace, landing
):
    def ingest_price(name, year, price):
        record = {
            "geoid_sk": "geoId/01",
            "reportdate": date(year, 7, 31),
            "median_price": price,
        }
        table(spark, "home_prices", record).write.parquet(f"{landing}/{name}")
        stream_df = read_feed(spark, str(landing), SCHEMAS["home_prices"])
        job = build_price_growth_job(stream_df, workspace, state_partitions=2)
        job.catch_up()
        return job.read().select("pricepast", "pricenow")

    assert_rows_equal(ingest_price("present", 2025, 3), [])
    assert_rows_equal(ingest_price("past", 2019, 0.0), [(0.0, 3.0)])
    assert_rows_equal(ingest_price("repeat", 2019, -0.0), [(0.0, 3.0)])
    assert_rows_equal(ingest_price("revision", 2019, 2), [(0.0, 3.0), (2.0, 3.0)])
    assert (
        len(list(Path(workspace.path).glob("price_growth/checkpoint/state/0/[0-9]*")))
        == 2
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_incremental_counts_are_idempotent_and_compacted(spark, workspace):
    count_table = IncrementalCountTable(workspace["counts"], ["key"], max_parts=2)
    for batch_id in (0, 1, 1, 2, 2, 3):
        counts_df = create_local_dataframe(
            spark, [(1, "all"), (1, f"only {batch_id}")], "n long, key string"
        )
        count_table.add(counts_df, batch_id)
        assert len(count_table.table.folders()) <= 2
    assert_rows_equal(
        count_table.read(),
        [(4, "all"), *((1, f"only {batch_id}") for batch_id in range(4))],
    )
