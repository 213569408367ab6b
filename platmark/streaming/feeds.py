"""Streaming sources for landing directories, and a handle to run a job and read its output."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from platmark.runtime import configured
from platmark.sources.schemas import Schema, to_ddl

FILES_PER_BATCH = 1_000


def read_feed(
    spark: SparkSession,
    landing_dir: str,
    schema: Schema,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that arrive anywhere under ``landing_dir``, using the given schema."""
    options = {"maxFilesPerTrigger": files_per_batch, "recursiveFileLookup": True}
    return (
        spark.readStream.schema(to_ddl(schema)).options(**options).parquet(landing_dir)
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that resumes from its checkpoint. ``read`` returns its current output."""

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    # Session config overrides for this job only; a streaming query clones the session on start.
    settings: Mapping[str, str] = field(default_factory=dict)

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self._start(availableNow=True).awaitTermination()

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a long-running query that polls for new files at the given trigger interval."""
        return self._start(processingTime=interval)

    def _start(self, **trigger_options: str | bool) -> StreamingQuery:
        with configured(self.spark, self.settings):
            return self.writer.trigger(**trigger_options).start()


def create_checkpointed_writer(
    stream_df: DataFrame, table_path: str
) -> DataStreamWriter:
    """Create a writer that checkpoints inside the table directory, keeping progress and data together."""
    return stream_df.writeStream.option(
        "checkpointLocation", f"{table_path}/checkpoint"
    )
