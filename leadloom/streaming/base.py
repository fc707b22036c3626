"""Shared components for streaming jobs: file sources, checkpointing and latest-record tables."""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from leadloom.sinks.files import input_files
from leadloom.sinks.stored_table import StoredTable, latest_versions
from leadloom.sources.locations import ParquetTable
from leadloom.sources.schemas import SCHEMAS
from leadloom.sources.tables import Sources
from leadloom.workspace import new_scratch_path


def read_file_stream(
    spark: SparkSession, table: str, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in `input_dir`, using the schema of `table`."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


class TableReplay:
    """Replays an existing input table as a stream to backfill a job in a few bounded batches.

    A Parquet directory with enough files is streamed in place. Any other table is first staged
    in the shared directory, split into enough files for the requested batches.
    """

    def __init__(self, sources: Sources, table: str, batches: int = 3):
        self._spark, self._table = sources.spark, table
        df = sources.read_once(table)
        location = sources.locate(table)
        if isinstance(location, ParquetTable) and len(input_files(df)) >= batches:
            self._inbox = location.path
        else:
            self._inbox = new_scratch_path(self._spark, f"{table}-replay")
            rows_per_file = math.ceil(df.count() / batches)
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(self._inbox)
        files = input_files(ParquetTable(self._inbox).read(self._spark, SCHEMAS[table]))
        self._files_per_batch = max(1, round(len(files) / batches))

    def stream(self) -> DataFrame:
        """Return a new stream of all rows in the table."""
        return read_file_stream(
            self._spark, self._table, self._inbox, self._files_per_batch
        )


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint and tables under `path`.

    Restarting with the same path resumes from the checkpoint. The checkpoint records which rows
    belong to each batch and table writes are idempotent per batch, giving exactly-once output.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as `1 minute`, or `availableNow` if unset."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.path}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.read()

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output of all completed batches. Safe to call while the job is running."""


def batch_name(batch_id: int) -> str:
    """Return the load name that identifies a batch in stored tables."""
    return f"batch {batch_id}"


class LatestRecordsTable:
    """A merge-on-read table of the latest record per key, built from each batch's updates.

    Writes are append-only, so the cost of a batch does not grow with the table.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        deduplicate = partial(latest_versions, keys=keys, version="batch_id")
        self._table = StoredTable(spark, path, combine=deduplicate)

    def update(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch with at most one row per key, unless it is already committed."""
        load_name = batch_name(batch_id)
        if load_name in self._table.loads():
            # Spark only advances the aggregation state if the replayed batch is evaluated.
            updates_df.write.format("noop").mode("append").save()
        else:
            self._table.append(
                updates_df.withColumn("batch_id", F.lit(batch_id)), load_name
            )

    def read(self) -> DataFrame:
        """Return the latest record for each key."""
        return self._table.read().drop("batch_id")
