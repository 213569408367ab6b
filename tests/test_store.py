"""Tests for workspace tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, expr, raise_error, when

from platmark.runtime import (
    alongside,
    materialize,
    scratch_path,
    create_local_dataframe,
    run_concurrently,
)
from platmark.sources.files import Folder
from tests.helpers import assert_rows_equal


def make_failing_df(spark):
    return spark.range(4).select(
        when(col("id") < 3, 1).otherwise(raise_error("stopped"))
    )


def test_table_can_overwrite_itself_without_breaking_existing_readers(spark, workspace):
    old_df = workspace["t"].replace(spark.range(2))
    new_df = workspace["t"].replace(old_df.select((col("id") + 5).alias("id")))
    assert_rows_equal(old_df, [(0,), (1,)])
    assert_rows_equal(new_df, [(5,), (6,)])
    assert_rows_equal(spark.read.parquet(*workspace["t"].folders()), new_df)


def test_failed_write_leaves_table_unchanged(spark, workspace):
    with pytest.raises(Exception, match="stopped"):
        workspace["t"].replace(make_failing_df(spark))
    with pytest.raises(FileNotFoundError):
        workspace["t"].read()

    workspace["t"].replace(spark.range(1))
    with pytest.raises(Exception, match="stopped"):
        workspace["t"].replace(make_failing_df(spark))
    assert_rows_equal(workspace["t"].read(), [(0,)])


def test_replace_preserves_unrelated_files(spark, workspace):
    notes_path = Path(workspace["t"].path, "notes.txt")
    notes_path.parent.mkdir(parents=True)
    notes_path.write_text("mine")
    for _ in range(2):
        workspace["t"].replace(spark.range(1))
    assert notes_path.read_text() == "mine"
    assert_rows_equal(workspace["t"].read(), [(0,)])


@pytest.mark.parametrize("format", ["parquet", "csv"])
def test_column_names_and_values_round_trip(spark, workspace, format):
    columns = ["geoid", "x_a", "x_A", ' $1,0.0/"`']
    values = ("0000042", 0.1 + 0.2, -1e-300, None)
    df = create_local_dataframe(
        spark, [values], "k string, a double, b double, c double"
    ).toDF(*columns)
    stored_df = workspace["t"].replace(df, format=format)
    assert stored_df.columns == columns
    assert [tuple(row) for row in stored_df.collect()] == [values]


def test_append_adds_rows_and_rejects_schema_mismatch(spark, workspace):
    for _ in range(4):
        workspace["t"].append(spark.range(1), max_parts=2)
    assert_rows_equal(workspace["t"].read(), [(0,)] * 4)
    assert len(workspace["t"].folders()) == 2
    with pytest.raises(ValueError, match="holds"):
        workspace["t"].append(spark.range(1).toDF("other"))


def test_only_affected_partitions_are_overwritten(spark, workspace):
    table = workspace["t"]
    partition_expr = expr("id DIV 10")
    table.replace_partitions(spark.range(0), partition_expr)
    assert table.read().dtypes == [("id", "bigint")]

    table.replace_partitions(spark.range(30), partition_expr)
    folders_before = set(table.folders())
    table.replace_partitions(spark.range(15, 17), partition_expr)
    assert len(folders_before & set(table.folders())) == 2
    assert table.read().count() == 22
    assert_rows_equal(table.read([1, 9]), [(15,), (16,)])
    (unused_folder,) = table.unused_folders()
    assert not any(folder.startswith(unused_folder) for folder in table.folders())


def test_observed_metrics_are_stored_with_table(spark, workspace):
    observation = Observation()
    workspace["t"].replace(
        spark.range(3).observe(observation, count("*").alias("rows")), observation
    )
    assert workspace["t"].report == {"rows": 3}


def test_published_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("a.json", "ñ")
    with pytest.raises(FileExistsError):
        folder.publish_text("a.json", "other")
    assert (folder.names("*.json"), folder.read_text("a.json")) == (["a.json"], "ñ")


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: "quick") == [
        3,
        "quick",
    ]
    with pytest.raises(Exception, match="stopped"):
        run_concurrently(spark, spark.range(3).count, make_failing_df(spark).collect)


def test_write_commits_only_if_report_job_succeeds(spark, workspace):
    with alongside(spark, lambda: {"rows": 2}) as report:
        workspace["numbers"].replace(spark.range(2), report)
    with alongside(spark, lambda: 1 / 0) as report, pytest.raises(ZeroDivisionError):
        workspace["numbers"].replace(spark.range(5), report)
    assert (
        workspace["numbers"].report == {"rows": 2}
        and workspace["numbers"].read().count() == 2
    )
