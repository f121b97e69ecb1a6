"""Streaming job that applies edits to the manual mapping table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesake import schemas
from namesake.jobs.manual import ManualMappings
from namesake.streaming.base import StreamJob


class ManualEditJob(StreamJob):
    """Writes the rows changed by each batch. Handles late, duplicate and out-of-order edits."""

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output_dir: str,
        initial: DataFrame | None = None,
    ):
        super().__init__(spark, inbox, output_dir)
        self.mappings = ManualMappings(spark, output_dir, initial)

    def source(self) -> DataFrame:
        return self._arrivals(schemas.MANUAL_EDITS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.mappings.apply(batch_df)

    def result(self) -> DataFrame:
        return self.mappings.read()
