"""Data quality reports for the registry and its loads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    lag,
    length,
    lit,
    min_by,
    struct,
    when,
)

from namesake.functions.dates import date_array
from namesake.functions.names import name_key
from namesake.functions.text import strip
from namesake.operators.keys import (
    DEFAULT_STOPWORDS,
    distinct_keys,
    count_names_per_key,
)
from namesake.operators.registry import CATEGORY, clean_registry, in_category
from namesake.plans.joins import balanced_join
from namesake.plans.layout import evaluate_once
from namesake.plans.staging import materialize
from namesake.schemas import ADDRESS_FIELDS, REGISTRY_WIDTHS, SHEET_ORDER


def profile_data_quality(raw_df: DataFrame) -> DataFrame:
    """Count missing, nullified, changed, truncated and distinct values per snapshot and column."""
    raw_columns = {f"raw_{field}": col(field) for field in REGISTRY_WIDTHS}
    stack_args = ", ".join(
        f"'{f}', {width}, raw_{f}, {f}" for f, width in REGISTRY_WIDTHS.items()
    )
    width = col("width")
    is_too_long = (length("raw") > width) & (length(strip("raw")) > width)
    return (
        clean_registry(raw_df.withColumns(raw_columns))
        .selectExpr(
            "snapshot_dt",
            f"stack({len(REGISTRY_WIDTHS)}, {stack_args}) AS (column_name, width, raw, clean)",
        )
        .groupBy("snapshot_dt", "column_name")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(raw IS NULL) AS n_missing"),
            expr("count_if(raw IS NOT NULL AND clean IS NULL) AS n_nulled"),
            expr("count_if(raw != clean) AS n_changed"),
            count_if(is_too_long).alias("n_too_long"),
            expr("count(DISTINCT clean) AS n_distinct"),
        )
    )


def audit_loads(
    clean_df: DataFrame,
    source: DataFrame,
    dates: Sequence[date],
    category: str = CATEGORY,
) -> DataFrame:
    """Return counts and an `alert` per publisher and snapshot, including missing loads.

    The alert is `missing`, `no_category`, `no_matches`, `shrunk` (fewer than half the rows of the
    previous load), or null.
    """
    is_eligible = in_category(category)
    keyed = clean_df.select(
        "publisher",
        "snapshot_dt",
        "update_dt",
        is_eligible.alias("kept"),
        evaluate_once(when(is_eligible, name_key("company"))).alias("key"),
    )
    source_keys = distinct_keys(source, "source_key").withColumn("wanted", lit(True))
    load_stats = materialize(
        balanced_join(keyed, source_keys, "key", "left")
        .groupBy("publisher", "snapshot_dt")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(kept) AS n_kept"),
            expr("count(wanted) AS n_matched"),
            expr("try_divide(count(wanted), count_if(kept)) AS match_rate"),
            expr("max(update_dt) AS list_dt"),
        )
    )
    publishers = load_stats.select("publisher").distinct()
    previous_count = lag("n_rows").over(
        Window.partitionBy("publisher").orderBy("snapshot_dt")
    )
    alert = (
        when(expr("n_rows = 0"), "missing")
        .when(expr("n_kept = 0"), "no_category")
        .when(expr("n_matched = 0"), "no_matches")
        .when(expr("2 * n_rows") < previous_count, "shrunk")
    )
    return (
        publishers.withColumn("snapshot_dt", explode(date_array(dates)))
        .join(load_stats, ["publisher", "snapshot_dt"], "left")
        .fillna(0, ["n_rows", "n_kept", "n_matched"])
        .withColumn("alert", alert)
    )


def find_key_collisions(registry: DataFrame, source: DataFrame) -> DataFrame:
    """Find keys shared by multiple company codes, where a key match may pick the wrong address."""
    collisions = (
        DEFAULT_STOPWORDS.with_key(registry, "company", "match_key")
        .dropna(subset="match_key")
        .groupBy("match_key")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(DISTINCT naic) AS n_codes"),
            expr("count(DISTINCT company) AS n_companies"),
            expr("count(DISTINCT address) AS n_addresses"),
            min_by("company", struct(*SHEET_ORDER)).alias("first_company"),
        )
        .filter("n_codes > 1")
    )
    name_counts = count_names_per_key(
        source, "source_key", "match_key", "n_source_names"
    )
    return collisions.join(name_counts, "match_key", "left").fillna(0, "n_source_names")


def build_golden_records(snapshot: DataFrame) -> DataFrame:
    """Build one record per company code from its most frequent values.

    Name and phone are chosen independently, and the address fields as a unit. Ties are broken by
    the earliest row.
    """
    attribute_exprs = {
        "company": "IF(company != '', array(company), NULL)",
        "phone": "IF(phone != '', array(phone), NULL)",
        "address": f"IF(address != '', array({', '.join(ADDRESS_FIELDS)}), NULL)",
        "publisher": "array(publisher)",
    }
    stack_args = ", ".join(
        f"'{attribute}', {sql}" for attribute, sql in attribute_exprs.items()
    )
    mode_exprs = (
        f"min_by(choice, struct(-votes, earliest)) FILTER (WHERE subject = '{name}') AS {name}"
        for name in ("company", "address", "phone")
    )
    return (
        snapshot.dropna(subset="naic")
        .selectExpr(
            "naic",
            *SHEET_ORDER,
            f"stack({len(attribute_exprs)}, {stack_args}) AS (subject, choice)",
        )
        .dropna(subset="choice")
        .groupBy("naic", "subject", "choice")
        .agg(expr("count(*) AS votes"), F.min(struct(*SHEET_ORDER)).alias("earliest"))
        .groupBy("naic")
        .agg(
            *map(expr, mode_exprs),
            expr("sum(votes) FILTER (WHERE subject = 'publisher') AS n_rows"),
            expr("count_if(subject = 'publisher') AS n_publishers"),
        )
        .selectExpr(
            "naic",
            "company[0] AS company",
            *(f"address[{i}] AS {field}" for i, field in enumerate(ADDRESS_FIELDS)),
            "phone[0] AS phone",
            "n_rows",
            "n_publishers",
        )
    )
