"""Streaming job that detects listing pages whose workbook was not downloaded."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, when

from namesake import schemas
from namesake.operators.downloads import DOWNLOAD_WINDOW
from namesake.operators.links import first_matching_link
from namesake.plans.joins import balanced_join
from namesake.plans.staging import stage
from namesake.sources.stores import UpsertTable, VersionedTable
from namesake.streaming.base import StreamJob

# Times are in microseconds. A `slot` is a time bucket as long as the download window.
_WINDOW_MICROS = DOWNLOAD_WINDOW // timedelta.resolution
_FETCHED_MICROS_SQL = "unix_micros(fetched_at)"
_TIME_BUCKET_SQL = f"floor({_FETCHED_MICROS_SQL} / {_WINDOW_MICROS})"

_TIME_BUCKETS_SCHEMA = "link string, slot bigint, earliest bigint, latest bigint"
_PAGE_COLUMNS = ("page_id", "url", "fetched_at", "link")
_PENDING_PAGES_SCHEMA = (
    "page_id bigint, url string, fetched_at timestamp, link string, answered boolean"
)


class MissingDownloadMonitor(StreamJob):
    """Maintains a table of `no_link` and `no_download` alerts. No notifications are sent.

    The inbox has the subfolders `pages` and `downloads`. A page is pending until any event later
    than its download window arrives, which raises an alert. A watermarked join would drop rows
    from the lagging stream; here a late download retracts the alert, so arrival order is irrelevant.

    The table stores the pages without a download, and an event-time clock determines which are
    overdue. A batch therefore writes only its own pending pages, plus a tombstone for each earlier
    page that it resolves.
    """

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str):
        super().__init__(spark, inbox, output_dir)
        self._slots = UpsertTable(
            spark,
            f"{output_dir}/download_slots",
            _TIME_BUCKETS_SCHEMA,
            _merge_time_buckets,
        )
        self._unanswered = UpsertTable(
            spark, f"{output_dir}/alerts", _PENDING_PAGES_SCHEMA, _filter_pending_pages
        )
        self._clock = VersionedTable(spark, f"{output_dir}/clock", "now bigint")

    def source(self) -> DataFrame:
        downloads = self._arrivals(schemas.DOWNLOADS, "downloads").select(
            "url", "fetched_at"
        )
        pages = self._arrivals(schemas.LISTING_PAGES, "pages")
        return pages.unionByName(downloads, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        min_ts, max_ts = batch_df.selectExpr(
            f"min({_FETCHED_MICROS_SQL})", f"max({_FETCHED_MICROS_SQL})"
        ).first()
        if min_ts is None:
            return
        downloads = batch_df.filter("page_id IS NULL").selectExpr(
            "url AS link",
            f"{_TIME_BUCKET_SQL} AS slot",
            f"{_FETCHED_MICROS_SQL} AS earliest",
            f"{_FETCHED_MICROS_SQL} AS latest",
        )
        self._slots.upsert(batch_id, downloads)
        # These buckets cover this batch's downloads and any stored ones that could match its pages.
        in_bucket_range = col("slot").between(
            min_ts // _WINDOW_MICROS, max_ts // _WINDOW_MICROS + 1
        )

        new_pages = first_matching_link(batch_df.dropna(subset="page_id")).drop("pos")
        links = stage(downloads.select("link").distinct())
        pending_pages = self._unanswered.read(
            lambda df: balanced_join(df, links, "link", "semi")
        )
        pages = pending_pages.unionByName(new_pages, allowMissingColumns=True)
        self._unanswered.append(
            batch_id, _changes(pages, self._slots.read().filter(in_bucket_range))
        )
        self._set_clock(max(max_ts, self._now() or max_ts))

    def finish(self) -> DataFrame:
        """Mark all pending pages overdue and return all alerts. Call after both streams end."""
        if (now := self._now()) is not None:
            self._set_clock(now + _WINDOW_MICROS + 1)
        return self.result()

    def result(self) -> DataFrame:
        is_overdue = expr(_FETCHED_MICROS_SQL) + _WINDOW_MICROS < lit(self._now())
        alert = when(isnull("link"), "no_link").when(is_overdue, "no_download")
        return (
            self._unanswered.read()
            .select(*_PAGE_COLUMNS, alert.alias("alert"))
            .dropna(subset="alert")
        )

    def _now(self) -> int | None:
        return self._clock.read().agg(F.max("now")).first()[0]

    def _set_clock(self, now: int) -> None:
        self._clock.replace(self.spark.range(now, now + 1, numPartitions=1).toDF("now"))


def _merge_time_buckets(slots: DataFrame) -> DataFrame:
    return slots.groupBy("link", "slot").agg(
        expr("min(earliest) AS earliest"), expr("max(latest) AS latest")
    )


def _filter_pending_pages(pages: DataFrame) -> DataFrame:
    return (
        pages.groupBy(*_PAGE_COLUMNS)
        .agg(expr("bool_or(answered) AS answered"))
        .filter("NOT answered")
    )


def _changes(pages: DataFrame, slots: DataFrame) -> DataFrame:
    """Return new pages without a download and stored pages that now have one.

    A download window spans the end of one time bucket and the start of the next, so each bucket's
    min and max timestamps are enough to detect a match.
    """
    page_buckets = pages.selectExpr(
        "*", f"explode(array({_TIME_BUCKET_SQL}, {_TIME_BUCKET_SQL} + 1)) AS slot"
    )
    in_window = f"latest >= {_FETCHED_MICROS_SQL} AND earliest <= {_FETCHED_MICROS_SQL} + {_WINDOW_MICROS}"
    return (
        balanced_join(page_buckets, slots, ["link", "slot"], "left")
        .groupBy(*_PAGE_COLUMNS)
        .agg(
            expr(f"count_if({in_window}) > 0 AS found"),
            expr("count(answered) > 0 AS stored"),
        )
        .filter("found = stored")
        .withColumnRenamed("found", "answered")
    )
