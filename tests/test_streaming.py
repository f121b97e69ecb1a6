"""Streaming results match batch results despite out-of-order rows and mid-batch failures."""

import random
from datetime import timedelta
from pathlib import Path

import pytest
from namesake.jobs.rules import override_table
from namesake.queries import streams
from namesake.sources import stores
from namesake.streaming.downloads import MissingDownloadMonitor
from tests.support import brute_force
from tests.support.compare import assert_same_rows, read_table_rows
from tests.support.odd_tables import START, write_table


@pytest.fixture(autouse=True)
def frequent_compaction(monkeypatch):
    monkeypatch.setattr(stores, "COMPACT_EVERY", 2)


@pytest.fixture
def place(spark, tmp_path):
    """Return the common job arguments: Spark session, input directory and job directory."""
    return spark, str(tmp_path / "inbox"), str(tmp_path / "job")


def expected_alerts(data_dir):
    downloads = read_table_rows(data_dir, "workbook_files")
    alerts = []
    for page in read_table_rows(data_dir, "listing_pages"):
        if brute_force.find_page_download(page, downloads) is None:
            _, link = brute_force.find_workbook_link(page)
            alert = "no_link" if link is None else "no_download"
            alerts.append(
                (page["page_id"], page["url"], page["fetched_at"], link, alert)
            )
    return alerts


def deliver_and_run(job, batch_name, pages=(), downloads=()):
    write_table(
        Path(job.inbox, "pages", f"{batch_name}.parquet"), "listing_pages", pages
    )
    write_table(
        Path(job.inbox, "downloads", f"{batch_name}.parquet"),
        "workbook_files",
        downloads,
    )
    job.run()


def test_missing_download_alerts_match_brute_force(spark, medium_dir):
    alerts_df = streams.stream_missing_downloads(spark, medium_dir)
    assert_same_rows(alerts_df, expected_alerts(medium_dir))


def test_alert_fires_after_one_hour_and_is_retracted_by_late_download(place):
    job = MissingDownloadMonitor(*place)
    link = "Licensed Or Approved Companies.xls"
    deliver_and_run(job, "page", pages=[(1, "page", START, f"<a href='{link}'>")])
    assert job.result().isEmpty()
    deliver_and_run(
        job, "later", downloads=[(1, "other", START + timedelta(minutes=61), None)]
    )
    assert [row.alert for row in job.result().collect()] == ["no_download"]
    deliver_and_run(
        job, "delayed", downloads=[(2, link, START + timedelta(hours=1), None)]
    )
    assert job.finish().isEmpty()


def test_batch_writes_only_changed_alerts(spark, place):
    job = MissingDownloadMonitor(*place)
    deliver_and_run(job, "many", pages=[(n, "page", START, "") for n in range(50)])
    deliver_and_run(job, "one", pages=[(50, "page", START + timedelta(days=1), "")])
    (partition_dir,) = Path(job.folder, "alerts/changes").glob("part=00000001_*")
    assert (
        spark.read.parquet(str(partition_dir)).count() == 1
        and job.result().count() == 51
    )
