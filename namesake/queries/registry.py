"""Queries for registry cleaning, storage, auditing and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from namesake.inputs import Inputs
from namesake.jobs.registry import (
    backfill_snapshots,
    record_load_audit,
    snapshot_table,
    update_history,
)
from namesake.operators import history, registry_reports
from namesake.operators.keys import source_names
from namesake.operators.registry import clean_registry, fill_if_all_null
from namesake.plans.staging import new_scratch_path
from namesake.queries import RUN_DATE
from namesake.schemas import REGISTRY_FIELDS, SHEET_ORDER


def registry_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace, codes, field widths and null placeholders in all registry rows."""
    return clean_registry(Inputs(spark, data_dir).raw_registry)


def update_date_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return publication dates, using the load date for files whose dates are all null."""
    raw_df = Inputs(spark, data_dir).raw_registry
    filled_df = fill_if_all_null(
        raw_df, "update_dt", col("snapshot_dt"), per=["file_id"]
    )
    return filled_df.select(*SHEET_ORDER, "update_dt", "filled")


def registry_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest load's property and casualty companies, used as match candidates."""
    return Inputs(spark, data_dir).eligible.select(
        *SHEET_ORDER, *REGISTRY_FIELDS, "is_exact"
    )


def snapshot_backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all snapshots in two runs, reload the latest, and summarize each stored snapshot."""
    inputs = Inputs(spark, data_dir)
    output_path = new_scratch_path(spark, "snapshots")
    backfill_snapshots(
        inputs.raw_registry, output_path, max_dates=len(inputs.load_dates) // 2
    )
    backfill_snapshots(inputs.raw_registry, output_path)
    backfill_snapshots(inputs.raw_registry, output_path, reload=inputs.load_dates[-1:])
    snapshots_df = snapshot_table(spark, output_path).read()
    return snapshots_df.groupBy("snapshot_dt").agg(
        expr("count(*) AS n_rows"),
        expr("count(DISTINCT file_id) AS n_files"),
        expr("count(DISTINCT company) AS n_companies"),
        expr("max(update_dt) AS latest_update"),
    )


def registry_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and values changed or nulled by cleaning, per load and column."""
    return registry_reports.profile_data_quality(
        Inputs(spark, data_dir).spread_table("registry_rows")
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an audit row per publisher and load, flagging missing lists and row count drops."""
    inputs = Inputs(spark, data_dir)
    output_path = new_scratch_path(spark, "audit")
    return record_load_audit(
        inputs.spread_table("registry_rows"), inputs.records, output_path
    )


def registry_golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a golden record per company code by majority vote over the publishers' current rows."""
    return registry_reports.build_golden_records(Inputs(spark, data_dir).latest_load)


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find match keys shared by different companies, which may resolve to the wrong address."""
    inputs = Inputs(spark, data_dir)
    return registry_reports.find_key_collisions(
        inputs.eligible, source_names(inputs.records)
    )


def registry_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the insurers added, removed or changed in each load."""
    inputs = Inputs(spark, data_dir)
    return history.diff_snapshots(inputs.all_loads, inputs.load_dates)


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each insurer's SCD Type 2 history from older loads, then merge in the latest load."""
    inputs = Inputs(spark, data_dir)
    output_path = new_scratch_path(spark, "history")
    is_older = col("snapshot_dt") < max(inputs.load_dates, default=None)
    update_history(inputs.spread_table("registry_rows").filter(is_older), output_path)
    return update_history(inputs.raw_registry.filter(~is_older), output_path)


def company_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find former company names as alias candidates and count the source names still using them."""
    inputs = Inputs(spark, data_dir)
    latest_date = max(inputs.load_dates, default=None)
    return history.find_former_names(
        inputs.all_loads, latest_date, source_names(inputs.records)
    )
