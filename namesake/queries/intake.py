"""Ingestion queries for listing pages, downloads and sheets."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from namesake import schemas
from namesake.inputs import Inputs
from namesake.jobs.archive import archive_downloads
from namesake.jobs.registry import daily_load, ingest_workbooks, quarantine_downloads
from namesake.operators import downloads, links, sheets
from namesake.operators.ingest import decode_workbooks, parse_workbooks
from namesake.plans.staging import new_scratch_path
from namesake.queries import RUN_DATE
from namesake.sources.files import land_downloads, read_landed_downloads
from namesake.sources.tables import read_table
from namesake.sources.workbooks import ALL_FORMATS, XLS_ONLY, XLSX_ONLY


def link_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every link from the listing pages, with its position and text."""
    return links.extract_links(Inputs(spark, data_dir).spread_table("listing_pages"))


def link_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute URL of the registry workbook on each listing page, or null."""
    pages = Inputs(spark, data_dir).spread_table("listing_pages")
    return links.first_matching_link(pages).select("page_id", "pos", "link")


def format_sniff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each download's format from its magic bytes and flag non-workbook files."""
    return downloads.sniff_formats(read_table(spark, data_dir, "workbook_files"))


def download_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect content changes so that unchanged downloads can be skipped."""
    return downloads.content_changes(read_table(spark, data_dir, "workbook_files"))


def workbook_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the latest download per URL and day; return the stored file names and checksums."""
    latest_downloads = downloads.latest_per_day(
        read_table(spark, data_dir, "workbook_files")
    )
    archived = archive_downloads(
        latest_downloads, new_scratch_path(spark, "archive")
    ).read()
    return archived.selectExpr(
        "url",
        "as_of",
        "file_id",
        "archive_name",
        "plain_name",
        "sha2(content, 256) AS sha256",
    )


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first sheet of every XLSX download as rows of string cells."""
    return _scan(Inputs(spark, data_dir), XLSX_ONLY)


def legacy_workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first sheet of every legacy XLS download as rows of string cells."""
    return _scan(Inputs(spark, data_dir), XLS_ONLY)


def workbook_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return downloads that cannot be read as XLSX or XLS, with the failure reason."""
    files = Inputs(spark, data_dir).spread_table("workbook_files")
    return decode_workbooks(files, ALL_FORMATS).unreadable


def workbook_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header row, publication date and row count of each readable download."""
    files = Inputs(spark, data_dir).spread_table("workbook_files")
    return parse_workbooks(files, ALL_FORMATS).sheets


def header_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the index of the header row below each sheet's title block."""
    return _load_sheet_summaries(spark, data_dir).select(
        "sheet_id", "header_idx", "detected", "n_hits"
    )


def header_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header cell to a column name and flag whether the column is kept."""
    return sheets.header_columns(_load_sheet_summaries(spark, data_dir))


def header_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all sheet rows to the eight-column registry schema, regardless of sheet layout."""
    layouts = sheets.sheet_layouts(_load_sheet_summaries(spark, data_dir))
    rows = sheets.promote_headers(
        read_table(spark, data_dir, "sheet_rows"),
        layouts.select("sheet_id", "header_idx", "positions"),
    )
    return rows.select("sheet_id", "row_idx", *schemas.REGISTRY_FIELDS)


def cell_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sheet's publication date from cell B4 when it contains only a date."""
    return sheets.publication_dates(_load_sheet_summaries(spark, data_dir))


def free_text_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each sheet's publication date and its precision from free text in cell B4."""
    return sheets.worded_publication_dates(
        _load_sheet_summaries(spark, data_dir), RUN_DATE
    )


def registry_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land downloads as files and ingest the XLSX files into a cleaned, dated registry table."""
    base_dir = new_scratch_path(spark, "ingest")
    land_downloads(read_table(spark, data_dir, "workbook_files"), f"{base_dir}/landing")
    landed_files = read_landed_downloads(spark, f"{base_dir}/landing")
    return ingest_workbooks(
        landed_files, f"{base_dir}/registry", f"{base_dir}/quarantine"
    ).read()


def registry_ingest_all_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both XLSX and legacy XLS downloads into a cleaned, dated registry table."""
    files = Inputs(spark, data_dir).spread_table("workbook_files")
    base_dir = new_scratch_path(spark, "ingest")
    return ingest_workbooks(
        files, f"{base_dir}/registry", f"{base_dir}/quarantine", ALL_FORMATS
    ).read()


def registry_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and ingest the workbooks linked from listing pages; return each page's status."""
    return daily_load(
        read_table(spark, data_dir, "listing_pages"),
        read_table(spark, data_dir, "workbook_files"),
        archive_folder=new_scratch_path(spark, "archive"),
        target=new_scratch_path(spark, "registry"),
    )


def _scan(inputs: Inputs, formats: Collection[str]) -> DataFrame:
    decoded = decode_workbooks(inputs.spread_table("workbook_files"), formats)
    quarantine_downloads(decoded, new_scratch_path(inputs.spark, "quarantine"))
    return decoded.grid.dropna(subset="row_idx").select("file_id", "row_idx", "cells")


def _load_sheet_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.summarize_sheets(read_table(spark, data_dir, "sheet_rows"))
