"""Readers for the input tables, using explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesake import schemas

INPUT_SCHEMAS = {
    "listing_pages": schemas.LISTING_PAGES,
    "workbook_files": schemas.DOWNLOADS,
    "sheet_rows": schemas.SHEET_ROWS,
    "registry_rows": schemas.REGISTRY_ROWS,
    "carrier_records": schemas.CARRIER_RECORDS,
    "stop_terms": schemas.STOP_TERMS,
    "alias_rules": schemas.ALIAS_RULES,
    "name_overrides": schemas.OVERRIDES,
    "override_requests": schemas.OVERRIDE_REQUESTS,
    "manual_mappings": schemas.MANUAL_MAPPINGS,
    "manual_edits": schemas.MANUAL_EDITS,
    "review_labels": schemas.REVIEW_LABELS,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table. Predicate pushdown and column pruning apply to the scan."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
