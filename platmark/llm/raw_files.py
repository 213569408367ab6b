"""Read and write raw binary files through Spark, so a failed task leaves no partial files."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col

from platmark.sources.files import Folder

_MAX_CONCURRENT_RENAMES = 32
_UNSPLIT_PARTITION_BYTES = 2**38


def unsplit_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that assigns each file to a single task, for non-splittable formats.

    Input splits follow the config of the session that created the scan, so this uses a new session.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"):
        session.conf.set(key, _UNSPLIT_PARTITION_BYTES)
    return session.read


def write_null_terminated(df: DataFrame, output_dir: str, suffix: str) -> None:
    """Write each binary ``value``, null-terminated, to a new directory with one file per task.

    Spark's text writer leaves bytes unchanged but requires a separator after each row. Use this
    for formats whose records end in a null byte; the caller must omit that byte from ``value``.
    """
    df.select(col("value").cast("string")).write.text(output_dir, "none", lineSep="\0")
    folder = Folder(df.sparkSession, output_dir)
    part_files = folder.names("part-*.txt")
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                folder.rename,
                part_files,
                (name.removesuffix(".txt") + suffix for name in part_files),
            )
        )
