"""Base class and state store settings for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from votegaps.session import default_settings

_STATE_SETTINGS = {
    # Deduplication state covers every line seen, so it must be kept off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint each batch's changes instead of a full state snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingJob(ABC):
    """A streaming job that stores its checkpoint and tables under one root directory.

    Restarting with the same root resumes from the checkpoint without losing or duplicating
    data.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def start(self, source_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query; ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.transform(source_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        )
        writer = writer.option("checkpointLocation", f"{self.root}/checkpoint")
        if trigger:
            writer = writer.trigger(**trigger)
        # The query captures its configuration at startup, so the settings can be restored after.
        with default_settings(source_df.sparkSession, _STATE_SETTINGS):
            return writer.start()

    def catch_up(self, source_df: DataFrame) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        self.start(source_df, availableNow=True).awaitTermination()
        return self.result()

    def transform(self, source_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return source_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a transformed micro-batch. Must be idempotent, as batches can be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last committed batch."""
