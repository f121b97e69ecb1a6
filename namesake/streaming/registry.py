"""Streaming jobs that process workbooks and registry rows."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by, struct, unix_date

from namesake import schemas
from namesake.functions.dates import DateReader, parse_date
from namesake.operators.registry import clean_registry
from namesake.plans.layout import run_concurrently, repartition_scan_if_needed
from namesake.sources.stores import BatchTable, UpsertTable
from namesake.streaming.base import StreamJob

_LATEST_LISTINGS_SCHEMA = (
    f"naic string, {schemas.string_columns_ddl(schemas.COMPANY_FIELDS)}, "
    "first_listed date, last_listed date, file_id bigint, row_idx bigint"
)


class LatestListingsJob(StreamJob):
    """Maintains each insurer's latest name and address, even when loads arrive out of order."""

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str):
        super().__init__(spark, inbox, output_dir)
        self._listings = UpsertTable(
            spark,
            f"{output_dir}/listings",
            _LATEST_LISTINGS_SCHEMA,
            _merge_latest_listings,
        )

    def source(self) -> DataFrame:
        return clean_registry(self._arrivals(schemas.REGISTRY_ROWS))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        listings = batch_df.dropna(subset="naic").selectExpr(
            "*", "snapshot_dt AS first_listed", "snapshot_dt AS last_listed"
        )
        self._listings.upsert(batch_id, listings)

    def result(self) -> DataFrame:
        return self._listings.read().drop(*schemas.SHEET_ORDER)


def _merge_latest_listings(listings: DataFrame) -> DataFrame:
    listing = struct(*schemas.COMPANY_FIELDS, "last_listed", *schemas.SHEET_ORDER)
    newest_first = struct(-unix_date("last_listed"), *schemas.SHEET_ORDER)
    return (
        listings.groupBy("naic")
        .agg(
            min_by(listing, newest_first).alias("latest"),
            F.min("first_listed").alias("first"),
        )
        .selectExpr("naic", "first AS first_listed", "latest.*")
    )
