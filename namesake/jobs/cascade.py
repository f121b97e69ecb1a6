"""Job that runs the scored matching cascade and writes the matches and the review queue."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from namesake import schemas
from namesake.functions.scores import DEFAULT_SCORING, Scoring
from namesake.jobs.rules import override_table, load_stopwords
from namesake.operators.cascade import Cascade, listings_by_key, with_listings
from namesake.operators.keys import (
    Stopwords,
    union_sides,
    select_side,
    registry_names,
    source_names,
)
from namesake.plans.joins import balanced_join
from namesake.plans.layout import run_concurrently
from namesake.plans.staging import materialize
from namesake.sources.stores import VersionedTable

log = logging.getLogger(__name__)

_STAGED_NAMES_SCHEMA = "side string, name string, match_key string"
_ENRICHED_MATCHES_SCHEMA = (
    "source_name string, file_id bigint, row_idx bigint, company string, address string, "
    "phone string, state string, score double, method string"
)


@dataclass(frozen=True)
class CascadeResult:
    """The output tables of a cascade run, read back from storage."""

    matches: DataFrame
    review_queue: DataFrame


def match_table(spark: SparkSession, output_folder: str) -> VersionedTable:
    """Return the table of accepted matches enriched with their registry rows."""
    return VersionedTable(spark, f"{output_folder}/matches", _ENRICHED_MATCHES_SCHEMA)


def review_table(spark: SparkSession, output_folder: str) -> VersionedTable:
    """Return the table of low-confidence matches, sorted by `source_name` across its files."""
    return VersionedTable(spark, f"{output_folder}/review_queue", schemas.MATCHES)


def stage_names(
    records: DataFrame, registry: DataFrame, stopwords: Stopwords, path: str
) -> DataFrame:
    """Overwrite the staging table with the distinct source and registry names and their keys."""
    names = union_sides(
        source_names(records, stopwords), registry_names(registry, stopwords)
    )
    return VersionedTable(records.sparkSession, path, _STAGED_NAMES_SCHEMA).replace(
        names
    )


def compute_final_matches(
    records: DataFrame,
    registry: DataFrame,
    rules_folder: str,
    scoring: Scoring = DEFAULT_SCORING,
) -> DataFrame:
    """Return each distinct name with its key and accepted match under the current stored rules.

    The match columns are null for unmatched names.
    """
    spark = records.sparkSession
    stopwords = load_stopwords(spark, rules_folder)
    all_names = union_sides(
        source_names(records, stopwords), registry_names(registry, stopwords)
    )
    names = materialize(all_names)
    source = select_side(names, "source")
    cascade = Cascade(select_side(names, "registry"), scoring)
    overrides = override_table(spark, rules_folder).read()
    accepted = cascade.best_by_key(source, overrides, keep_weak=False)
    return balanced_join(source, accepted, "source_key", "left").select(
        "source_name", "source_key", "registry_name", "score", "method"
    )


def run_cascade(
    records: DataFrame,
    registry: DataFrame,
    *,
    rules_folder: str,
    output_folder: str,
    scoring: Scoring = DEFAULT_SCORING,
    initial_stop_terms: DataFrame | None = None,
    initial_overrides: DataFrame | None = None,
) -> CascadeResult:
    """Match source names to cleaned registry rows and write `names`, `matches` and `review_queue`.

    Missing rule tables are created and seeded with the initial rows, if provided. Accepted matches
    are written before the much more expensive search for low-confidence matches starts.
    """
    spark = records.sparkSession
    stopwords = load_stopwords(spark, rules_folder, initial_stop_terms)
    overrides, names, listings = run_concurrently(
        spark,
        lambda: override_table(spark, rules_folder).ensure(initial_overrides),
        lambda: stage_names(records, registry, stopwords, f"{output_folder}/names"),
        lambda: listings_by_key(registry, stopwords),
    )
    cascade = Cascade(select_side(names, "registry"), scoring)
    source = select_side(names, "source")
    accepted = cascade.best_by_key(source, overrides, keep_weak=False)
    enriched = with_listings(
        balanced_join(source, accepted, "source_key"), listings, stopwords
    )
    matches = match_table(spark, output_folder).replace(enriched)

    weak_matches = cascade.weak(source, accepted).orderBy("source_name")
    queue = review_table(spark, output_folder).replace(weak_matches)
    if log.isEnabledFor(logging.INFO):
        log.info(
            "Stored %d matched rows and %d names to review.",
            matches.count(),
            queue.count(),
        )
    return CascadeResult(matches, queue.orderBy("source_name"))
