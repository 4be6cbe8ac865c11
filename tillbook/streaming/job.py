"""Shared streaming sources, sinks and the base class that starts, checkpoints and resumes jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_dt_interval, unix_seconds
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillbook.functions.dates import timestamp_ntz_literal
from tillbook.model import RAW_SCHEMAS
from tillbook.session import session_settings
from tillbook.sources.versioned import VersionedTable

# Late data is never dropped, so watermarks cannot evict state. RocksDB keeps the state on disk instead of the heap.
_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def read_raw_stream(
    spark: SparkSession, directory: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a raw table as a stream from the Parquet files in ``directory`` and its subdirectories."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table_name])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(directory)


def with_arrival_time(arrivals: DataFrame) -> DataFrame:
    """Add ``arrived_at``, the source file's modification time in UTC, to a stream from ``read_raw_stream``."""
    since_epoch = make_dt_interval(
        secs=unix_seconds("_metadata.file_modification_time")
    )
    return arrivals.withColumn(
        "arrived_at", timestamp_ntz_literal(date(1970, 1, 1)) + since_epoch
    )


def deduplicate_stream(arrivals: DataFrame, key: str) -> DataFrame:
    """Deduplicate the stream by ``key``, regardless of how late a duplicate arrives.

    Streaming ``dropDuplicates`` has no map-side aggregation, so all duplicates of a row would be shuffled to one task.
    To limit skew, each Arrow batch is deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), value_set=batch[key]))

    return arrivals.mapInArrow(deduplicate_batches, arrivals.schema).dropDuplicates(
        [key]
    )


def build_upsert_writer(
    table: VersionedTable, aggregate: DataFrame
) -> DataStreamWriter:
    """Build a writer that upserts the aggregate rows updated by each micro-batch. The rows hold totals rather than
    increments, so replaying a batch after a failure is idempotent."""
    return aggregate.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: table.upsert(batch)
    )


class StreamJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoint under ``root``. When restarted with the
    same root, the job resumes with exactly-once semantics."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    @abstractmethod
    def writer(self, *inputs: DataFrame) -> DataStreamWriter:
        """Build the stream writer that transforms the inputs and writes the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self,
        *inputs: DataFrame,
        every: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query, passing ``inputs`` to ``writer``.

        ``every`` is the trigger interval (such as ``"1 minute"``); if omitted, the job processes all available data
        and stops. ``partitions`` is the number of state partitions and defaults to the session's shuffle partitions.
        It cannot be changed after the first start.
        """
        writer = self.writer(*inputs).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        settings = _STREAM_SETTINGS | (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )
        with session_settings(self.spark, settings):
            return (
                writer.trigger(processingTime=every)
                if every
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self, *inputs: DataFrame, partitions: int | None = None) -> None:
        """Process all data that has arrived since the last run, blocking until the query terminates."""
        self.start(*inputs, partitions=partitions).awaitTermination()
