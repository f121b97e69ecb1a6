"""The manually maintained name-to-address mapping and its edit log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    unix_micros,
    when,
)

from namesake.functions.dates import utc_date
from namesake.functions.text import normalize_for_comparison, extract_digits
from namesake.operators.keys import DEFAULT_STOPWORDS, distinct_names
from namesake.operators.maintenance import delete_rows, insert_rows, update_rows
from namesake.plans.joins import balanced_join
from namesake.plans.ranking import keep_first
from namesake.plans.staging import StagedTable, materialize
from namesake.schemas import MAPPED_FIELDS, SHEET_ORDER

EDIT_KINDS = ("insert", "update", "delete")


def is_valid_edit() -> Column:
    """Return a predicate that checks `edit_kind` is one of `EDIT_KINDS`; never null."""
    return col("edit_kind").isin(*EDIT_KINDS).eqNullSafe(True)


def apply_edits(manual_mapping: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply each valid edit to the mapping exactly once, ordered by timestamp and edit ID.

    Edits are aggregated per name rather than replayed row by row, however many there are. A row
    is retained unless a later delete targets its name, and each field takes the name's latest
    update to that field if the update came after the row.
    """
    edits = edits.withColumn("step", struct("edited_at", "edit_id"))
    inserts, updates, deletes = (
        edits.filter(col("edit_kind") == kind).select(
            "source_name", *MAPPED_FIELDS, "step"
        )
        for kind in EDIT_KINDS
    )
    edited = insert_rows(
        manual_mapping, inserts.distinct(), add_dt=col("step.edited_at")
    )
    edited = delete_rows(edited, deletes, "source_name", order="step")
    return update_rows(edited, updates, "source_name", order="step").drop("step")


def edit_join_key() -> Column:
    """Return the null-safe key that joins an edit to the rows it affects."""
    # Arrays compare equal even if they hold null, so inserts without a name form a group too.
    return array(normalize_for_comparison("source_name")).alias("_name")


def filter_by_names(df: DataFrame, name_keys: StagedTable) -> DataFrame:
    """Keep the rows or edits whose `edit_join_key` is among the distinct `name_keys`."""
    return balanced_join(
        df.select("*", edit_join_key()), name_keys, "_name", "semi"
    ).drop("_name")


def effective_edits(edits: DataFrame) -> DataFrame:
    """Compact the log to the edits that can affect the mapping, whichever edits arrive later.

    Keeps all inserts and, for each name, the latest delete and the latest update to each field.
    """
    updated_fields = array_compact(
        array(*(when(isnotnull(field), field) for field in MAPPED_FIELDS))
    )
    compaction_keys = (
        when(col("edit_kind") == "update", updated_fields)
        .when(col("edit_kind") == "delete", array("edit_kind"))
        .otherwise(array(col("edit_id").cast("string")))
    )
    return (
        edits.select(
            struct("*").alias("edit"), edit_join_key(), explode(compaction_keys)
        )
        .toDF("edit", "_name", "effect")
        .groupBy("_name", "effect")
        .agg(expr("max_by(edit, struct(edit.edited_at, edit.edit_id)) AS edit"))
        .select("edit.*")
        .distinct()
    )


def overlay_manual_mapping(
    names: DataFrame, published: DataFrame, manual_mapping: DataFrame
) -> DataFrame:
    """Overlay manual rows on the published mapping, giving one form-filling row per mapped name.

    The latest manual row takes precedence, ignoring case and trailing spaces in the name, with ties
    broken by the lowest values. This covers variants of the name in `names` too. The fallback is
    the published row with exactly that name. `origin` records which was used, and `overrules`
    flags a manual row that replaced a published one.
    """
    latest_first = (-unix_micros("add_dt"), *map(col, MAPPED_FIELDS))
    nulls_last_order = [
        sort_key for value in latest_first for sort_key in (value.isNull(), value)
    ]
    manual_rows = manual_mapping.dropna(subset="source_name").select(
        edit_join_key(), *MAPPED_FIELDS, "add_dt"
    )
    latest_manual_rows = keep_first(manual_rows, ["_name"], nulls_last_order).select(
        "_name",
        struct(*MAPPED_FIELDS, utc_date("add_dt").alias("update_dt")).alias("manual"),
    )
    all_names = distinct_names(
        names.select("source_name").union(manual_mapping.select("source_name"))
    )
    published_rows = published.select(
        "source_name", struct(*MAPPED_FIELDS, "update_dt").alias("mapped")
    )
    candidates = all_names.join(published_rows, "source_name", "full").select(
        "*", edit_join_key()
    )
    return (
        balanced_join(candidates, latest_manual_rows, "_name", "left")
        .withColumn("winner", coalesce("manual", "mapped"))
        .filter("winner IS NOT NULL")
        .selectExpr(
            "source_name",
            "winner.*",
            "IF(manual IS NULL, 'published', 'manual') AS origin",
            "manual IS NOT NULL AND mapped IS NOT NULL AS overrules",
        )
    )


def detect_drift(manual_mapping: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Compare each manual row with the rows of a cleaned snapshot that share its company key.

    `status` is `not_listed`, `address_differs`, `phone_differs` or `current`.
    """
    listings = materialize(
        DEFAULT_STOPWORDS.with_key(snapshot, "company", "key")
        .dropna(subset="key")
        .select("key", "address", "phone", *SHEET_ORDER)
    )
    first_listings = keep_first(listings, ["key"], SHEET_ORDER).selectExpr(
        "key", "true AS listed", "address AS listed_address", "phone AS listed_phone"
    )
    manual_cols = ("source_name", "registry_name", "address", "phone")
    comparison = DEFAULT_STOPWORDS.with_key(
        manual_mapping.select(*manual_cols), "registry_name", "key"
    )
    comparison = balanced_join(comparison, first_listings, "key", "left")

    # Wrap the join keys in arrays to make the joins null-safe.
    join_keys_by_flag = {
        "same_address": array("key", lower("address")),
        "same_phone": array("key", lower("address"), extract_digits("phone")),
    }
    for flag, join_key in join_keys_by_flag.items():
        listed_values = listings.select(
            join_key.alias("values"), lit(True).alias(flag)
        ).distinct()
        comparison = balanced_join(
            comparison.withColumn("values", join_key), listed_values, "values", "left"
        )

    status = (
        when(isnull("listed"), "not_listed")
        .when(isnull("same_address"), "address_differs")
        .when(isnull("same_phone"), "phone_differs")
        .otherwise("current")
    )
    return comparison.select(
        *manual_cols, status.alias("status"), "listed_address", "listed_phone"
    )
