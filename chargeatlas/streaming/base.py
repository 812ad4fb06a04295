"""Base classes for streaming jobs: checkpointing, state management and exactly-once writes.

Changes can arrive months late and must all be processed, so no job sets a watermark. The ``change_id``
deduplication state therefore grows with the feed and is kept on disk in RocksDB.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chargeatlas.operators.frames import literal_table
from chargeatlas.operators.joins import get_shuffle_partitions
from chargeatlas.plans.graph import Models
from chargeatlas.session import default_settings
from chargeatlas.sources.keyed import KeyedTable
from chargeatlas.sources.store import TableStore, Version
from chargeatlas.sources.tables import declared_schema

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A job that streams the source table ``feed`` and stores its result and checkpoint under ``name``.

    Other inputs, such as boundaries or assumptions, come from ``models`` and are treated as static.
    """

    name: str
    feed: str

    def __init__(self, store: TableStore, models: Models) -> None:
        self.store = store
        self.models = models

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the output sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result of all batches processed so far."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without a trigger interval such as ``"1 minute"``, it stops once caught up."""
        writer = self.transform(stream_df).writeStream.option(
            "checkpointLocation", f"{self.store.root}/_streams/{self.name}"
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        writer = self.sink(writer)
        spark = self.store.spark
        with default_settings(
            spark,
            {
                **_ROCKSDB_STATE_SETTINGS,
                "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark)),
            },
        ):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()


class AppendingJob(StreamJob):
    """An append-only job that relies on Spark's file sink for exactly-once writes."""

    partition_by: tuple[str, ...] = ()

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return (
            writer.format("parquet")
            .partitionBy(*self.partition_by)
            .option("path", f"{self.store.root}/{self.name}")
        )

    def result(self) -> DataFrame:
        schema = self.transform(
            literal_table(self.store.spark, [], declared_schema(self.feed))
        ).schema
        return self.store.spark.read.schema(schema).parquet(
            f"{self.store.root}/{self.name}"
        )


class UpdatingJob(StreamJob):
    """A job that updates stored tables after each micro-batch. Files are sorted by the lookup column ``sorted_by``."""

    output_mode = "append"
    sorted_by: str | None = None

    @property
    def batch_table(self) -> str:
        return f"{self.name}_batches"

    @abstractmethod
    def apply(self, batch: Version, batch_id: int) -> None:
        """Process a micro-batch staged as a draft. Must be idempotent, as a restart may replay the batch."""

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        # Stage the batch so that its stateful operators run exactly once, however many times it is read.
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df = (
                batch_df.sortWithinPartitions(self.sorted_by)
                if self.sorted_by
                else batch_df
            )
            with self.store.passing_draft(self.batch_table, batch_df) as batch:
                self.apply(batch, batch_id)

        return writer.outputMode(self.output_mode).foreachBatch(process_batch)


class UpsertingJob(UpdatingJob):
    """A job that upserts each micro-batch into a keyed table, committing the batch ID with the data."""

    keys: tuple[str, ...]

    @abstractmethod
    def first_rows(self, batch_df: DataFrame) -> DataFrame:
        """Build the table's initial rows from the first batch."""

    @abstractmethod
    def revise(self, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the stored rows superseded by a subsequent batch, and their replacements."""

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(self.store, self.name, self.keys, sorted_by=self.sorted_by)

    def apply(self, batch: Version, batch_id: int) -> None:
        batch_df = self.store.rows(batch)
        if not self.table.exists:
            self.table.create(self.first_rows(batch_df), batch=batch_id)
        elif self.table.notes["batch"] < batch_id:
            superseded_df, replacements_df = self.revise(batch_df)
            self.table.replace(
                superseded_df.select(*self.keys), replacements_df, batch=batch_id
            )

    def result(self) -> DataFrame:
        return self.table.read()
