"""Jobs that load the date-partitioned registry table and maintain its history and audit trail."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, explode, isnotnull, lit

from namesake import schemas
from namesake.functions.dates import DateReader, date_array, parse_date, utc_date
from namesake.operators.history import (
    merge_into_history,
    get_insurer_entries,
    expand_periods,
    build_periods,
)
from namesake.operators.keys import source_names
from namesake.operators.registry import (
    CATEGORY,
    clean_registry,
    filter_by_snapshot_date,
    snapshot_dates,
)
from namesake.operators.registry_reports import audit_loads
from namesake.plans.joins import balanced_join
from namesake.plans.layout import run_concurrently, repartition_scan_if_needed
from namesake.plans.staging import stage
from namesake.sources.stores import DatePartitionedTable, VersionedTable

log = logging.getLogger(__name__)

_FAILED_STATUSES = ("no_link", "no_download", "unreadable")
_HISTORY_SCHEMA = (
    f"naic string, valid_from date, valid_to date, {schemas.string_columns_ddl(schemas.COMPANY_FIELDS)}, "
    "merged_dt date"
)
_AUDIT_SCHEMA = (
    "publisher string, snapshot_dt date, n_rows bigint, n_kept bigint, n_matched bigint, "
    "match_rate double, list_dt date, alert string"
)


def registry_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the table written by `ingest_workbooks` and `daily_load`."""
    return DatePartitionedTable(spark, path, schemas.INGESTED_REGISTRY)


def snapshot_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the table written by `backfill_snapshots`."""
    return DatePartitionedTable(spark, path, schemas.REGISTRY_ROWS)


def _write_findings(
    findings: DataFrame, path: str, schema: str, dates: Iterable[date]
) -> None:
    """Write a run's findings, replacing existing rows for the same snapshot dates."""
    table = VersionedTable(findings.sparkSession, path, schema)
    is_rerun = array_contains(date_array(dates), col("snapshot_dt"))
    table.replace(table.read().filter(~is_rerun).unionByName(findings))


def _build_page_report(visits: DataFrame, sheets: DataFrame) -> DataFrame:
    return balanced_join(
        visits, sheets.drop("snapshot_dt"), "file_id", "left"
    ).selectExpr(
        "page_id",
        "snapshot_dt",
        "link",
        "file_id",
        "CASE WHEN link IS NULL THEN 'no_link' WHEN file_id IS NULL THEN 'no_download'"
        " WHEN n_rows IS NULL THEN 'unreadable' ELSE 'loaded' END AS status",
        "coalesce(n_rows, 0) AS n_rows",
        "IF(n_rows > 0, update_dt, NULL) AS update_dt",
    )


def backfill_snapshots(
    raw_rows: DataFrame,
    path: str,
    max_dates: int | None = None,
    reload: Iterable[date] = (),
    dates_per_write: int = 30,
) -> list[date]:
    """Clean and write the snapshots not yet completed, oldest first, and return their dates.

    A restart reprocesses at most one batch of `dates_per_write` snapshots. `max_dates` limits the
    number of snapshots per run, and dates in `reload` are rewritten even if already completed.
    """
    table = snapshot_table(raw_rows.sparkSession, path)
    completed = table.folders().keys() - set(reload)
    pending = [day for day in snapshot_dates(raw_rows) if day not in completed][
        :max_dates
    ]
    for start in range(0, len(pending), dates_per_write):
        dates = pending[start : start + dates_per_write]
        table.replace(clean_registry(raw_rows.filter(col("snapshot_dt").isin(dates))))
        log.info("Stored %d loads, from %s to %s.", len(dates), dates[0], dates[-1])
    return pending


def update_history(
    raw_rows: DataFrame, path: str, reload: Iterable[date] = ()
) -> DataFrame:
    """Merge snapshots into the SCD Type 2 insurer history and return the updated history.

    Snapshots may arrive out of order. A snapshot newer than all merged ones is applied
    incrementally, writing only open and newly closed periods. A late-arriving snapshot triggers a
    full rewrite, with the other snapshots reconstructed from the stored periods. An already merged
    snapshot is reprocessed only if it is the latest or its date is in `reload`, e.g. after a
    correction.
    """
    spark = raw_rows.sparkSession
    table = _history_table(spark, path)
    merged_dates = get_merged_load_dates(spark, path)
    completed = set(merged_dates[:-1]) - set(reload)
    pending = [day for day in snapshot_dates(raw_rows) if day not in completed]
    entries = get_insurer_entries(
        clean_registry(raw_rows.filter(col("snapshot_dt").isin(pending)))
    )

    def write_history(
        history: DataFrame, dates: list[date], replaced_dates: Iterable[date]
    ) -> None:
        # Metadata rows (null `naic`) track the merged dates, in the same write as their periods.
        metadata = spark.range(1, numPartitions=1).select(explode(date_array(dates)))
        rows = history.unionByName(
            metadata.toDF("valid_from"), allowMissingColumns=True
        )
        table.replace(
            rows.withColumn("merged_dt", lit(dates[-1])), covering=replaced_dates
        )

    if pending and (not merged_dates or pending[0] < merged_dates[-1]):
        existing = expand_periods(
            read_history(spark, path), sorted({*merged_dates} - {*pending})
        )
        dates = sorted({*merged_dates, *pending})
        write_history(
            build_periods(entries.unionByName(existing), "naic", dates),
            dates,
            table.folders(),
        )
    else:
        for day in pending:
            last_merge = (
                table.read(merged_dates[-1:]).dropna(subset="naic").drop("merged_dt")
            )
            base = (
                last_merge
                if day == merged_dates[-1]
                else last_merge.filter("valid_to IS NULL")
            )
            merged_dates = sorted({*merged_dates, day})
            write_history(
                merge_into_history(
                    base, filter_by_snapshot_date(entries, day), "naic", day
                ),
                merged_dates,
                [day],
            )
    return read_history(spark, path)


def get_merged_load_dates(spark: SparkSession, path: str) -> list[date]:
    """Return the sorted dates of the snapshots already merged into the history."""
    table = _history_table(spark, path)
    if not (partitions := table.folders()):
        return []
    metadata = table.read([max(partitions)]).filter("naic IS NULL").select("valid_from")
    return sorted({*partitions, *(row.valid_from for row in metadata.collect())})


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read all closed validity periods, plus the open periods from the latest merge."""
    table = _history_table(spark, path)
    is_last_merge = col("merged_dt") == max(table.folders(), default=None)
    history = table.read().filter(isnotnull("valid_to") | is_last_merge)
    return history.dropna(subset="naic").drop("merged_dt")


def _history_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    return DatePartitionedTable(spark, path, _HISTORY_SCHEMA, dated_by="merged_dt")


def audit_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the table written by `record_load_audit`."""
    return DatePartitionedTable(spark, path, _AUDIT_SCHEMA)


def record_load_audit(
    raw_rows: DataFrame, records: DataFrame, path: str, category: str = CATEGORY
) -> DataFrame:
    """Write one audit row per publisher and snapshot, overwriting audits for the same dates."""
    dates = snapshot_dates(raw_rows)
    table = audit_table(raw_rows.sparkSession, path)
    table.replace(
        audit_loads(clean_registry(raw_rows), source_names(records), dates, category)
    )
    return table.read(dates)
