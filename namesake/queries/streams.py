"""Replay stored tables through the streaming jobs in batches, restarting after each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesake.inputs import Inputs
from namesake.jobs import rules
from namesake.operators.cascade import Cascade
from namesake.plans.staging import materialize, new_scratch_path
from namesake.queries import RUN_TIME
from namesake.sources.stores import VersionedTable
from namesake.streaming.downloads import MissingDownloadMonitor
from namesake.streaming.manual import ManualEditJob
from namesake.streaming.records import MatchRateMonitor, NameTracker, RecordEnricher
from namesake.streaming.registry import LatestListingsJob, WorkbookLoader
from namesake.streaming.replay import replay
from namesake.streaming.review import ReviewFeeder


def stream_registry_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest workbooks as they arrive and return the cleaned registry."""
    job = WorkbookLoader(spark, *_make_job_dirs(spark))
    return replay(job, Inputs(spark, data_dir).table("workbook_files"), "fetched_at")


def stream_registry_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each insurer's latest known address as registry rows arrive."""
    job = LatestListingsJob(spark, *_make_job_dirs(spark))
    return replay(job, Inputs(spark, data_dir).raw_registry, "snapshot_dt")


def stream_new_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track distinct carrier names with their keys, counts and timestamps as records arrive."""
    job = NameTracker(spark, *_make_job_dirs(spark))
    return replay(job, Inputs(spark, data_dir).records, "received_at")


def stream_record_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming carrier record with its address."""
    inputs = Inputs(spark, data_dir)
    job = RecordEnricher(spark, *_make_job_dirs(spark), inputs.two_pass)
    return replay(job, inputs.records, "received_at")


def stream_daily_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the address match rate per day and office, including late-arriving records."""
    inputs = Inputs(spark, data_dir)
    job = MatchRateMonitor(spark, *_make_job_dirs(spark), inputs.two_pass)
    return replay(job, inputs.records, "received_at")


def stream_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the review queue by running the cascade on each name when it is first seen."""
    inputs = Inputs(spark, data_dir)
    job, _ = _build_review_job(inputs)
    return replay(job, inputs.records, "received_at")


def stream_review_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each name's match or review status, with requests and verdicts applied mid-stream."""
    inputs = Inputs(spark, data_dir)
    job, overrides = _build_review_job(inputs)

    def update_overrides() -> None:
        requests_df = inputs.table("override_requests")
        quarantine_path = new_scratch_path(spark, "rejected")
        rules.load_override_requests(requests_df, overrides, quarantine_path, RUN_TIME)
        rules.upsert_verdicts(
            inputs.table("review_labels"), overrides, inputs.stopwords
        )

    replay(job, inputs.records, "received_at", midway=update_overrides)
    return job.statuses()


def stream_manual_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply streamed edits to the manual mapping table, handling late and duplicate edits."""
    inputs = Inputs(spark, data_dir)
    job = ManualEditJob(spark, *_make_job_dirs(spark), inputs.table("manual_mappings"))
    return replay(job, inputs.table("manual_edits"), "received_at")


def stream_missing_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for pages with no workbook link or no download within an hour."""
    inputs = Inputs(spark, data_dir)
    job = MissingDownloadMonitor(spark, *_make_job_dirs(spark))
    streams = {
        "pages": inputs.table("listing_pages"),
        "downloads": inputs.table("workbook_files"),
    }
    replay(job, streams, "fetched_at")
    return job.finish()


def _build_review_job(inputs: Inputs) -> tuple[ReviewFeeder, VersionedTable]:
    spark = inputs.spark
    cascade = Cascade(materialize(inputs.companies))
    overrides = rules.override_table(spark, new_scratch_path(spark, "rules"))
    overrides.ensure(inputs.overrides)
    return (
        ReviewFeeder(
            spark, *_make_job_dirs(spark), cascade, inputs.stopwords, overrides
        ),
        overrides,
    )


def _make_job_dirs(spark: SparkSession) -> tuple[str, str]:
    return new_scratch_path(spark, "inbox"), new_scratch_path(spark, "stream")
