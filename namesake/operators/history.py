"""Change tracking for the registry and the mapping across snapshots.

`dates` is always the sorted list of all snapshot dates. An insurer is identified by its company
code, `naic`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    expr,
    get,
    isnull,
    lag,
    lit,
    max_by,
    nullif,
    sequence,
    stack,
    struct,
    when,
)

from namesake.functions.dates import date_array, utc_date
from namesake.operators.keys import (
    DEFAULT_STOPWORDS,
    distinct_names,
    count_names_per_key,
    registry_names,
)
from namesake.operators.registry import filter_by_snapshot_date
from namesake.operators.two_pass import TwoPassMatcher
from namesake.plans.joins import balanced_join
from namesake.plans.ranking import keep_first
from namesake.plans.staging import materialize
from namesake.schemas import COMPANY_FIELDS, MAPPED_FIELDS, SHEET_ORDER

_COMPARED_FIELDS = ("company_type", *COMPANY_FIELDS)


def get_insurer_entries(
    clean_rows: DataFrame, fields: Sequence[str] = COMPANY_FIELDS
) -> DataFrame:
    """Return the first row per insurer and snapshot, with `naic`, `snapshot_dt` and `fields`."""
    insurer_rows = clean_rows.dropna(subset="naic").select(
        "naic", "snapshot_dt", *SHEET_ORDER, *fields
    )
    return keep_first(insurer_rows, ["naic", "snapshot_dt"], SHEET_ORDER).drop(
        *SHEET_ORDER
    )


def diff_snapshots(clean_rows: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the insurers `added`, `removed` or `changed` per snapshot, and the changed columns."""
    entry = struct(*_COMPARED_FIELDS)
    # Emit each entry twice: as the new state of its own snapshot and the old state of the next.
    stacked_dates = stack(
        lit(2), "snapshot_dt", lit(True), _next_snapshot_date(dates), lit(False)
    )
    changed_columns_sql = ", ".join(
        f"IF(old.{f} <=> new.{f}, NULL, '{f}')" for f in _COMPARED_FIELDS
    )
    return (
        get_insurer_entries(clean_rows, _COMPARED_FIELDS)
        .select(
            "naic", entry.alias("entry"), stacked_dates.alias("snapshot_dt", "is_new")
        )
        .filter(col("snapshot_dt") > min(dates, default=None))
        .groupBy("snapshot_dt", "naic")
        .agg(
            expr("max(entry) FILTER (WHERE NOT is_new) AS old"),
            expr("max(entry) FILTER (WHERE is_new) AS new"),
        )
        .filter("NOT old <=> new")
        .selectExpr(
            "snapshot_dt",
            "naic",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'"
            " ELSE 'changed' END AS change_kind",
            f"IF(old != new, concat_ws(',', {changed_columns_sql}), NULL) AS changed_columns",
            "old.company AS old_company",
            "new.company AS new_company",
        )
    )


def build_periods(entries: DataFrame, key_col: str, dates: Sequence[date]) -> DataFrame:
    """Collapse unchanged entries in consecutive snapshots into SCD Type 2 validity periods.

    `entries` has one row per `key_col` and `snapshot_dt`, so a window partition has at most one
    row per snapshot. `valid_from` is inclusive; `valid_to` is exclusive, and null if current.
    """
    fields = entries.drop(key_col, "snapshot_dt").columns
    window = Window.partitionBy(key_col).orderBy("snapshot_dt")
    expected = lag(struct(col("next_dt").alias("snapshot_dt"), *fields)).over(window)
    period_start = when(
        ~expected.eqNullSafe(struct("snapshot_dt", *fields)), col("snapshot_dt")
    )
    return (
        entries.withColumn("next_dt", _next_snapshot_date(dates))
        .withColumn("start", period_start)
        .withColumn("valid_from", F.max("start").over(window))
        .groupBy(key_col, "valid_from", *fields)
        .agg(max_by("next_dt", "snapshot_dt").alias("valid_to"))
        .select(key_col, "valid_from", "valid_to", *fields)
    )


def expand_periods(history: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Invert `build_periods`, returning the entries for any subset of the snapshot dates."""
    covered_dates = F.filter(
        date_array(dates),
        lambda day: (day >= col("valid_from"))
        & coalesce(day < col("valid_to"), lit(True)),
    )
    return history.withColumn("snapshot_dt", explode(covered_dates)).drop(
        "valid_from", "valid_to"
    )


def merge_into_history(
    history: DataFrame, entries: DataFrame, key_col: str, snapshot_date: date
) -> DataFrame:
    """Merge the latest snapshot's entries into an SCD Type 2 history from `build_periods`.

    Any earlier merge for `snapshot_date` is rolled back first, so the merge is idempotent and a
    corrected snapshot fully replaces the original.
    """
    fields = entries.drop(key_col, "snapshot_dt").columns
    effective_date = lit(snapshot_date)
    prior_history = history.filter(col("valid_from") < effective_date).withColumn(
        "valid_to", nullif("valid_to", effective_date)
    )
    current = prior_history.filter("valid_to IS NULL").select(
        key_col, "valid_from", struct(*fields).alias("old")
    )
    has_changed = expr("NOT old <=> new")
    existing_period = col("valid_from"), when(has_changed, effective_date), col("old")
    new_period = effective_date, lit(None), when(has_changed, col("new"))
    stacked_periods = stack(lit(2), *existing_period, *new_period)
    merged = (
        current.join(
            entries.select(key_col, struct(*fields).alias("new")), key_col, "full"
        )
        .select(key_col, stacked_periods.alias("valid_from", "valid_to", "entry"))
        .dropna(subset="entry")
        .select(key_col, "valid_from", "valid_to", "entry.*")
    )
    return prior_history.dropna(subset="valid_to").unionByName(merged)


def find_former_names(
    clean_rows: DataFrame, latest_date: date | None, source: DataFrame
) -> DataFrame:
    """Find insurers' former keys that no company has now, and count the source names using them."""
    entries = get_insurer_entries(clean_rows, ["company"])
    names = entries.groupBy("naic", "company").agg(
        F.max("snapshot_dt").alias("snapshot_dt")
    )
    last_seen = materialize(
        DEFAULT_STOPWORDS.with_key(names, "company", "former_key").dropna()
    )
    current_names = filter_by_snapshot_date(last_seen, latest_date).selectExpr(
        "naic", "company AS current_name"
    )
    active_keys = distinct_names(
        registry_names(filter_by_snapshot_date(clean_rows, latest_date)), "registry_key"
    )
    former_names = (
        balanced_join(last_seen, active_keys.toDF("former_key"), "former_key", "anti")
        .groupBy("naic", "former_key")
        .agg(
            max_by("company", "snapshot_dt").alias("former_name"),
            F.max("snapshot_dt").alias("last_listed"),
        )
        .join(current_names, "naic")
    )
    source_counts = count_names_per_key(
        source, "source_key", "former_key", "n_source_names"
    )
    with_counts = balanced_join(
        former_names, source_counts, "former_key", "left"
    ).fillna(0, "n_source_names")
    return with_counts.select(
        "naic",
        "former_key",
        "former_name",
        "current_name",
        "last_listed",
        "n_source_names",
    )


def join_addresses_as_of(
    records: DataFrame, matcher: TwoPassMatcher, dates: Sequence[date]
) -> DataFrame:
    """Join each record to its address in the snapshot that was current on its report date.

    `matcher` must match per `snapshot_dt`. A daily calendar turns the as-of join into an equi-join,
    and each name is matched only against the snapshots that its records fall into.
    """
    last_day = coalesce(date_sub(_next_snapshot_date(dates), 1), "snapshot_dt")
    calendar = (
        records.sparkSession.range(1, numPartitions=1)
        .select(explode(date_array(dates)).alias("snapshot_dt"))
        .withColumn(
            "offset", explode(sequence(lit(0), datediff(last_day, "snapshot_dt")))
        )
        .selectExpr("snapshot_dt", "date_add(snapshot_dt, offset) AS day")
    )
    report_date = utc_date("reported_at")
    latest_date = lit(max(dates, default=None))
    lookup_date = when(report_date > latest_date, latest_date).otherwise(report_date)
    with_snapshot = balanced_join(
        records.select("record_id", "source_name", lookup_date.alias("day")),
        calendar,
        "day",
        "left",
    ).drop("day")
    join_keys = ["source_name", "snapshot_dt"]
    mapping = matcher.mapping(with_snapshot.select(*join_keys).dropna().distinct())
    return balanced_join(
        with_snapshot.distinct(), mapping, join_keys, "left", left_like=with_snapshot
    ).select("record_id", "snapshot_dt", *MAPPED_FIELDS)


def diff_mappings(
    old_mapping: DataFrame, new_mapping: DataFrame, run_date: date
) -> DataFrame:
    """Return the changes from `old_mapping` to `new_mapping`, with the change type in `outcome`.

    `inserted` and `updated` rows have the new values and the run date as `update_dt`; `deleted`
    rows have the old values and date.
    """
    values = struct(*MAPPED_FIELDS)
    is_deleted = isnull("new")
    outcome = (
        when(is_deleted, "deleted").when(isnull("old"), "inserted").otherwise("updated")
    )
    return (
        old_mapping.select("source_name", values.alias("old"), "update_dt")
        .join(
            new_mapping.select("source_name", values.alias("new")),
            "source_name",
            "full",
        )
        .filter("NOT old <=> new")
        .withColumn("values", coalesce("new", "old"))
        .select(
            "source_name",
            "values.*",
            when(is_deleted, col("update_dt")).otherwise(run_date).alias("update_dt"),
            outcome.alias("outcome"),
        )
    )


def _next_snapshot_date(dates: Sequence[date]) -> Column:
    """Return the snapshot date following a row's `snapshot_dt`, or null if there is none."""
    all_dates = date_array(dates)
    return get(all_dates, array_position(all_dates, col("snapshot_dt")).cast("int"))
