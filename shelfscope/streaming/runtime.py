"""Shared streaming utilities for reading landing files and merging micro-batches exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfscope.sources.tables import SCHEMAS
from shelfscope.storage.files import join_path, require_path
from shelfscope.storage.merge_table import MergeTable

# Load name under which a table tracks the number of committed micro-batches.
STREAM_LOAD = "stream"
FILES_PER_BATCH = 1_000


@dataclass(frozen=True)
class StreamConfig:
    """Input, output and trigger settings for a streaming job.

    If `interval` (e.g. `"1 minute"`) is not set, the job processes all available files and stops.
    """

    landing_dir: str
    output_dir: str
    files_per_batch: int = FILES_PER_BATCH
    interval: str | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read the landing directory as a stream, using the declared schema of `table_name`."""
        require_path(spark, self.landing_dir, f"landing folder of {table_name}")
        reader = spark.readStream.schema(SCHEMAS[table_name])
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.landing_dir
        )

    def start(
        self,
        stream: DataFrame,
        table: MergeTable,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls `process_batch` with each micro-batch and its ID.

        The last batch may be replayed after a restart. `table` detects replays by batch ID, and
        IDs are only valid for the checkpoint that issued them. The checkpoint is therefore stored
        in the table's directory and must exist if the table already has committed batches.
        """
        checkpoint = join_path(table.path, "checkpoint")
        if STREAM_LOAD in table.positions:
            require_path(
                stream.sparkSession, checkpoint, "the checkpoint of the stored batches"
            )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.foreachBatch(process_batch)
            .outputMode(mode)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )

    def batch_folder(self, table_name: str, batch_id: int) -> str:
        """Return the batch's partition path in `table_name`, which is overwritten on replay."""
        return join_path(self.output_dir, table_name, f"batch_no={batch_id}")
