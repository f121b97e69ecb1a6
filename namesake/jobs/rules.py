"""Jobs that maintain the stopword and override tables."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count_if, explode, from_json, lit

from namesake import schemas
from namesake.functions.names import BUILT_IN_STOPWORDS
from namesake.operators.keys import Stopwords
from namesake.operators.maintenance import (
    edit_terms,
    insert_rows,
    merge_missing,
    with_defaults,
    with_violations,
)
from namesake.operators.overrides import (
    OVERRIDE_CONSTRAINTS,
    overrides_from_verdicts,
    with_fresh_keys,
)
from namesake.plans.staging import materialize, stage
from namesake.sources.stores import VersionedTable

log = logging.getLogger(__name__)

_REJECTED_REQUESTS_SCHEMA = f"{schemas.OVERRIDE_REQUESTS}, violations array<string>"
_STORED_OVERRIDES_SCHEMA = f"{schemas.OVERRIDES}, request_id bigint"


def stopword_table(spark: SparkSession, rules_folder: str) -> VersionedTable:
    return VersionedTable(spark, f"{rules_folder}/stopwords", schemas.STOP_TERMS)


def override_table(spark: SparkSession, rules_folder: str) -> VersionedTable:
    """Return the override table. Each row includes its originating `request_id`, if any."""
    return VersionedTable(spark, f"{rules_folder}/overrides", _STORED_OVERRIDES_SCHEMA)


def retired_override_table(spark: SparkSession, rules_folder: str) -> VersionedTable:
    """Return the table of overrides removed by `rekey_overrides`, each with its `outcome`."""
    schema = f"{_STORED_OVERRIDES_SCHEMA}, outcome string"
    return VersionedTable(spark, f"{rules_folder}/retired_overrides", schema)


def seed_stopwords(
    table: VersionedTable, initial: DataFrame | None = None
) -> DataFrame:
    """Insert any missing built-in stopwords and return the table contents.

    If the table does not exist yet, it is first seeded with the `initial` terms, if provided.
    """
    exists = table.exists()
    current = table.read() if exists or initial is None else initial
    merged = merge_missing(
        current, _create_terms_df(table.spark, BUILT_IN_STOPWORDS), "term"
    )
    return (
        current
        if exists and merged.count() == current.count()
        else table.replace(merged)
    )


def load_stopwords(
    spark: SparkSession, rules_folder: str, initial: DataFrame | None = None
) -> Stopwords:
    """Load the current stopwords.

    `initial` only seeds a new table; use `edit_stopwords` to modify an existing one.
    """
    return Stopwords(seed_stopwords(stopword_table(spark, rules_folder), initial))


def edit_stopwords(
    table: VersionedTable, add: Iterable[str] = (), remove: Iterable[str] = ()
) -> DataFrame:
    """Add and remove terms, ignoring case and trailing spaces, then write and return the table.

    Edits are idempotent. Removed built-in terms are restored by the next matching run.
    """
    added = _create_terms_df(table.spark, add)
    removed = _create_terms_df(table.spark, remove)
    return table.replace(edit_terms(table.read(), added, removed, "term"))


def rekey_overrides(
    spark: SparkSession, rules_folder: str, stopwords: Stopwords
) -> DataFrame:
    """Recompute the match keys of the stored overrides, e.g. after a stopword edit.

    Returns the original rows with `new_key` and `outcome` added. Dropped overrides are archived in
    `retired_override_table` before the table is overwritten, so an interrupted run loses no data.
    """
    table = override_table(spark, rules_folder)
    retired = retired_override_table(spark, rules_folder)
    outcomes = materialize(with_fresh_keys(table.read(), stopwords))
    is_active = col("outcome").isin("kept", "rekeyed")
    retired.replace(
        retired.read()
        .unionByName(outcomes.filter(~is_active).drop("new_key"))
        .distinct()
    )
    table.replace(outcomes.filter(is_active).withColumn("source_key", col("new_key")))
    return outcomes


def load_override_requests(
    requests: DataFrame, table: VersionedTable, quarantine_path: str, now: datetime
) -> DataFrame:
    """Insert valid requests, quarantine invalid ones with their violations, and return the table.

    Requests inserted by an earlier run are skipped, so a rerun neither duplicates nor rejects them.
    """
    current = table.ensure()
    new_requests = requests.join(current, ["request_id", "source_key"], "anti")
    is_valid = array_size("violations") == 0
    validated = with_violations(new_requests, current, OVERRIDE_CONSTRAINTS)
    staged = stage(validated, n_valid=count_if(is_valid))
    n_valid = staged.measures["n_valid"]
    log.info(
        "Override requests: %d valid, %d rejected.", n_valid, staged.n_rows - n_valid
    )

    quarantine_table = VersionedTable(
        table.spark, quarantine_path, _REJECTED_REQUESTS_SCHEMA
    )
    quarantine_table.replace(staged.frame.filter(~is_valid))
    if not n_valid:
        return current
    valid = with_defaults(
        staged.frame.filter(is_valid), locked=lit(True), updated_at=lit(now)
    )
    return table.replace(insert_rows(current, valid))


def upsert_verdicts(
    labels: DataFrame, table: VersionedTable, stopwords: Stopwords
) -> DataFrame:
    """Upsert confirmed matches as overrides; return the table with this run's `outcome` per row."""
    current = table.ensure()
    changes = stage(overrides_from_verdicts(labels, current, stopwords))
    if changes.n_rows:
        unchanged = current.join(changes.frame, "source_key", "anti")
        current = table.replace(insert_rows(unchanged, changes.frame))
    outcomes = changes.frame.select("source_key", "outcome")
    return current.join(outcomes, "source_key", "left").fillna("kept", "outcome")


def _create_terms_df(spark: SparkSession, terms: Iterable[str]) -> DataFrame:
    terms_array = from_json(lit(json.dumps(list(terms))), "array<string>")
    return spark.range(1, numPartitions=1).select(explode(terms_array).alias("term"))
