"""Spark DDL schemas for the tables that the jobs read and write."""

from __future__ import annotations

from collections.abc import Iterable


def string_columns_ddl(names: Iterable[str]) -> str:
    """Return DDL that declares each name as a string column."""
    return ", ".join(f"{name} string" for name in names)


# The registry's text columns, in table order, with their widths in characters.
REGISTRY_WIDTHS = {
    "company_type": 150,
    "naic": 20,
    "company": 255,
    "address": 255,
    "city": 120,
    "state": 10,
    "zip": 20,
    "phone": 40,
}
REGISTRY_FIELDS = tuple(REGISTRY_WIDTHS)
ADDRESS_FIELDS = ("address", "city", "state", "zip")
CONTACT_FIELDS = (*ADDRESS_FIELDS, "phone")
COMPANY_FIELDS = ("company", *CONTACT_FIELDS)
MAPPED_FIELDS = ("registry_name", *CONTACT_FIELDS)
# Tie-breaker: when several registry rows qualify, the first in this sort order is selected.
SHEET_ORDER = ("file_id", "row_idx")

LISTING_PAGES = "page_id bigint, url string, fetched_at timestamp, html string"
DOWNLOADS = "file_id bigint, url string, fetched_at timestamp, content binary"
SHEET_ROWS = "sheet_id bigint, row_idx bigint, cells array<string>"
REGISTRY_ROWS = (
    "file_id bigint, row_idx bigint, snapshot_dt date, publisher string, "
    f"{string_columns_ddl(REGISTRY_FIELDS)}, update_dt date"
)
CARRIER_RECORDS = (
    "record_id bigint, source_name string, office string, "
    "reported_at timestamp, received_at timestamp"
)
STOP_TERMS = "term string"
ALIAS_RULES = "rule_id bigint, kind string, pattern string, target string"
OVERRIDES = (
    "source_key string, source_name string, registry_id string, registry_name string, "
    "note string, locked boolean, updated_at timestamp"
)
OVERRIDE_REQUESTS = f"request_id bigint, {OVERRIDES}"
MANUAL_MAPPINGS = (
    f"source_name string, {string_columns_ddl(MAPPED_FIELDS)}, add_dt timestamp"
)
MANUAL_EDITS = (
    f"edit_id bigint, edit_kind string, source_name string, {string_columns_ddl(MAPPED_FIELDS)}, "
    "edited_at timestamp, received_at timestamp"
)
REVIEW_LABELS = (
    "label_id bigint, source_name string, registry_name string, is_match boolean, "
    "reviewed_at timestamp"
)

INGESTED_REGISTRY = (
    "file_id bigint, row_idx bigint, snapshot_dt date, "
    f"{string_columns_ddl(REGISTRY_FIELDS)}, update_dt date"
)
MAPPING = f"source_name string, {string_columns_ddl(MAPPED_FIELDS)}, update_dt date"
MATCHES = "source_name string, registry_name string, score double, method string"
QUARANTINE = "file_id bigint, snapshot_dt date, problem string, detail string"
SHEETS = (
    "file_id bigint, snapshot_dt date, header_idx bigint, detected boolean, update_dt date, "
    "n_rows bigint"
)
