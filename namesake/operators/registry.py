"""Registry cleaning and selection of the rows eligible for name matching."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, when

from namesake.functions.fields import (
    clean_digits,
    clean_state,
    clean_zip,
    nullify_tokens,
    truncate,
)
from namesake.functions.text import contains_text, equals_text, strip
from namesake.plans.joins import balanced_join
from namesake.schemas import REGISTRY_WIDTHS

# The line of business whose companies are matched.
CATEGORY = "Property & Casualty"

_FIELD_NORMALIZERS = {"state": clean_state, "zip": clean_zip, "naic": clean_digits}


def clean_registry(df: DataFrame) -> DataFrame:
    """Trim text fields, normalize codes, truncate to width and convert null tokens to nulls."""
    cleaned = {}
    for field, width in REGISTRY_WIDTHS.items():
        value = strip(field)
        if field in _FIELD_NORMALIZERS:
            value = _FIELD_NORMALIZERS[field](value)
        cleaned[field] = truncate(value, width)
    return df.withColumns(cleaned).withColumns(
        {field: nullify_tokens(col(field)) for field in cleaned}
    )


def fill_if_all_null(
    df: DataFrame, column: str, fallback: Column, per: Sequence[str]
) -> DataFrame:
    """Set `column` to `fallback` in groups where it is entirely null, and flag them as `filled`."""
    group_flags = df.groupBy(*per).agg((count(column) == 0).alias("filled"))
    return balanced_join(df, group_flags, per, "left").withColumn(
        column, when(col("filled"), fallback).otherwise(col(column))
    )


def snapshot_dates(df: DataFrame) -> list[date]:
    """Return the sorted snapshot dates. There is at most one snapshot per calendar day."""
    return sorted(df.agg(collect_set("snapshot_dt")).first()[0])


def filter_by_snapshot_date(df: DataFrame, snapshot_date: date | None) -> DataFrame:
    """Return one snapshot. Filtering on a literal date lets the scan prune the others."""
    return df.filter(col("snapshot_dt") == snapshot_date)


def latest_snapshot(df: DataFrame) -> DataFrame:
    """Return the rows of the latest snapshot."""
    return filter_by_snapshot_date(df, df.agg(F.max("snapshot_dt")).first()[0])


def in_category(category: str = CATEGORY) -> Column:
    """Return whether a cleaned row's `company_type` contains the category."""
    return contains_text("company_type", category)


def eligible(clean_df: DataFrame, category: str = CATEGORY) -> DataFrame:
    """Return rows whose `company_type` contains the category; `is_exact` flags exact matches."""
    return clean_df.filter(in_category(category)).withColumn(
        "is_exact", equals_text("company_type", category)
    )
