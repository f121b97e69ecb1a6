"""Streaming jobs that process carrier records."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, unix_micros
from pyspark.sql.streaming import StreamingQuery

from namesake import schemas
from namesake.functions.dates import utc_date
from namesake.operators.keys import DEFAULT_STOPWORDS
from namesake.operators.two_pass import TwoPassMatcher, with_addresses
from namesake.plans.layout import register_module_by_value
from namesake.session import defaults
from namesake.sources.stores import BatchTable, UpsertTable
from namesake.streaming.base import StreamJob

register_module_by_value(__name__)

# A record that arrives more than this long after it was reported counts as late.
LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_NAME_STATS_SCHEMA = (
    "source_name string, source_key string, n_records bigint, "
    "first_received timestamp, last_reported timestamp"
)
_ENRICHED_SCHEMA = (
    "record_id bigint, source_name string, matched boolean, "
    f"{schemas.string_columns_ddl(schemas.MAPPED_FIELDS)}"
)
_DAILY_COUNTS_SCHEMA = (
    "report_dt date, office string, n_records bigint, n_matched bigint, n_late bigint"
)


class _DistinctRecordsJob(StreamJob):
    """Base class for jobs that deduplicate their input by `record_id`.

    There is no watermark, because a record or its duplicate may arrive arbitrarily late. The state
    therefore retains every ID, on disk in RocksDB unless the session sets another state store.
    """

    def source(self) -> DataFrame:
        # Stateful deduplication does no map-side combine, so deduplicate each Arrow batch first
        # to avoid shuffling every copy of a heavily duplicated record.
        records = self._arrivals(schemas.CARRIER_RECORDS)
        return records.mapInArrow(
            _deduplicate_within_batches, records.schema
        ).dropDuplicates(["record_id"])

    def start(self, interval: str | None = None) -> StreamingQuery:
        # A streaming query copies the session config when it starts.
        with defaults(self.spark, _ROCKSDB_STATE_SETTINGS):
            return super().start(interval)


class NameTracker(_DistinctRecordsJob):
    """Tracks each carrier name's key, record count, and first received and last reported times."""

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str):
        super().__init__(spark, inbox, output_dir)
        self._names = UpsertTable(
            spark, f"{output_dir}/names", _NAME_STATS_SCHEMA, _merge_name_stats
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        name_stats = (
            batch_df.dropna(subset="source_name")
            .groupBy("source_name")
            .agg(
                expr("count(*) AS n_records"),
                expr("min(received_at) AS first_received"),
                expr("max(reported_at) AS last_reported"),
            )
        )
        self._names.upsert(
            batch_id,
            DEFAULT_STOPWORDS.with_key(name_stats, "source_name", "source_key"),
        )

    def result(self) -> DataFrame:
        return self._names.read()


class RecordEnricher(_DistinctRecordsJob):
    """Appends each record to a table, enriched with an address if its name is matched."""

    def __init__(
        self, spark: SparkSession, inbox: str, output_dir: str, matcher: TwoPassMatcher
    ):
        super().__init__(spark, inbox, output_dir)
        self._matcher = matcher
        self._records = BatchTable(spark, f"{output_dir}/records", _ENRICHED_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._records.append(batch_id, with_addresses(batch_df, self._matcher))

    def result(self) -> DataFrame:
        return self._records.read()


class MatchRateMonitor(_DistinctRecordsJob):
    """Tracks the address match rate per office and report date."""

    def __init__(
        self, spark: SparkSession, inbox: str, output_dir: str, matcher: TwoPassMatcher
    ):
        super().__init__(spark, inbox, output_dir)
        self._matcher = matcher
        self._counts = UpsertTable(
            spark,
            f"{output_dir}/daily_counts",
            _DAILY_COUNTS_SCHEMA,
            _merge_daily_counts,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        reported_df = batch_df.dropna(subset="reported_at")
        delay_micros = unix_micros("received_at") - unix_micros("reported_at")
        counts = with_addresses(reported_df, self._matcher).select(
            utc_date("reported_at").alias("report_dt"),
            "office",
            expr("1 AS n_records"),
            expr("int(matched) AS n_matched"),
            (delay_micros > LATE_ARRIVAL_THRESHOLD // timedelta.resolution)
            .cast("int")
            .alias("n_late"),
        )
        self._counts.upsert(batch_id, counts)

    def result(self) -> DataFrame:
        return self._counts.read().selectExpr(
            "*", "n_matched / n_records AS match_rate"
        )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(pc.index_in(pc.unique(batch["record_id"]), batch["record_id"]))


def _merge_name_stats(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("source_name", "source_key").agg(
        expr("sum(n_records) AS n_records"),
        expr("min(first_received) AS first_received"),
        expr("max(last_reported) AS last_reported"),
    )


def _merge_daily_counts(counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_records", "n_matched", "n_late"))
    return counts.groupBy("report_dt", "office").agg(*sums)
