"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from namesake.plans.staging import materialize, scratch_scope


class StreamJob(ABC):
    """A job that reads Parquet files as they land in `inbox` and writes its tables to `output_dir`.

    The checkpoint is also stored in `output_dir`. After a failure Spark replays the last
    micro-batch with the same batch ID, so `process` must be idempotent.
    """

    # Split a backlog into several micro-batches so that a failure reprocesses only one of them.
    max_files_per_batch = 10_000

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str):
        self.spark = spark
        self.inbox = inbox
        self.folder = output_dir

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame that feeds `process`."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval`, or with `availableNow` if it is omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.source()
            .writeStream.foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def run(self, interval: str | None = None) -> None:
        """Start the query and block until it terminates."""
        self.start(interval).awaitTermination()

    def _arrivals(self, schema: str, subfolder: str = "") -> DataFrame:
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", self.max_files_per_batch
        )
        return reader.schema(schema).parquet(f"{self.inbox}/{subfolder}")

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so stateful operators run exactly once, however often it is read.
        with scratch_scope(self.spark):
            self.process(materialize(batch_df, reader=self.spark), batch_id)
