"""Tests for registry cleaning, snapshot storage and history."""

import pytest
from pyspark.sql.functions import lit

from namesake import schemas
from namesake.inputs import Inputs
from namesake.jobs.registry import (
    backfill_snapshots,
    record_load_audit,
    snapshot_table,
    update_history,
)
from namesake.operators.registry import (
    clean_registry,
    fill_if_all_null,
    filter_by_snapshot_date,
)
from namesake.queries.registry_sql import REGISTRY_HISTORY
from tests.support.compare import assert_same_rows, connect_duckdb, frame
from tests.support.odd_tables import LOADS

CLEANING_CASES = [
    ("state", "ma", "MA"),
    ("state", "New York", "NE"),
    ("state", " N.Y. ", "N.Y."),
    ("state", "nan", None),
    ("zip", "02169-1234", "02169-1234"),
    ("zip", "021691234", "02169"),
    ("zip", "10001.0", "10001"),
    ("zip", "2169", None),
    ("naic", "12345.0", "12345"),
    ("naic", "#012-34", "012"),
    ("naic", "pending", None),
    ("city", " <NA>", None),
    ("city", "none", "none"),
    ("city", "\t\u00a0", ""),
    ("company", "\tAlder  Co\u2003", "Alder  Co"),
    ("company", "é" * 254 + " Co", "é" * 254 + " "),
]


def test_clean_registry_normalizes_known_values(spark):
    fields = schemas.REGISTRY_FIELDS
    input_rows = [[value] * len(fields) for _, value, _ in CLEANING_CASES]
    raw_df = frame(spark, input_rows, schemas.string_columns_ddl(fields))
    rows = clean_registry(raw_df).collect()
    assert [
        (f, value, row[f]) for (f, value, _), row in zip(CLEANING_CASES, rows)
    ] == CLEANING_CASES


def test_only_all_null_groups_are_filled(spark):
    df = frame(spark, [(1, None), (1, None), (2, None), (2, 5)], "file int, n int")
    expected = [(1, 9, True), (1, 9, True), (2, None, False), (2, 5, False)]
    assert_same_rows(fill_if_all_null(df, "n", lit(9), ["file"]), expected)
