"""Queries on the manually maintained tables: stopwords, aliases, overrides and manual mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesake.inputs import Inputs
from namesake.jobs import rules as jobs
from namesake.jobs.cascade import compute_final_matches
from namesake.jobs.manual import ManualMappings
from namesake.operators import manual, overrides, rule_reports
from namesake.operators.keys import registry_names, source_names
from namesake.plans.staging import materialize, new_scratch_path
from namesake.queries import RUN_TIME
from namesake.sources.stores import VersionedTable

# Sample stopword changes applied by `stopword_edit_rematch`.
ADDED_TERMS = ("Underwriters", "RECIPROCAL", "Life Insurance", "inc")
REMOVED_TERMS = ("EXCHANGE", "cas", "FIRE")


def stopword_seed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge missing built-in terms into the stopword table and flag the inserted rows."""
    existing_df = Inputs(spark, data_dir).table("stop_terms")
    merged_df = jobs.seed_stopwords(
        jobs.stopword_table(spark, new_scratch_path(spark, "rules")), existing_df
    )
    return merged_df.join(
        existing_df.selectExpr("term", "false AS inserted"), "term", "left"
    ).fillna(True)


def stopword_edit_rematch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier name's match before and after editing the stopword table."""
    inputs = Inputs(spark, data_dir)
    rules_dir = new_scratch_path(spark, "rules")
    table = jobs.stopword_table(spark, rules_dir)
    jobs.seed_stopwords(table, inputs.table("stop_terms"))
    jobs.override_table(spark, rules_dir).ensure(inputs.overrides)
    names_df = materialize(inputs.names)

    before_df = compute_final_matches(names_df, inputs.strictly_eligible, rules_dir)
    jobs.edit_stopwords(table, ADDED_TERMS, REMOVED_TERMS)
    after_df = compute_final_matches(names_df, inputs.strictly_eligible, rules_dir)
    old_matches_df = before_df.selectExpr(
        "source_name", "registry_name AS old_name", "method AS old_method"
    )
    return after_df.join(old_matches_df, "source_name")


def stopword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trailing tokens that could be stopwords and count the matches each would add."""
    inputs = Inputs(spark, data_dir)
    return rule_reports.find_stopword_candidates(
        inputs.source, inputs.cascade, inputs.stopwords
    )


def stopword_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names that match differently with the custom stopwords than with the built-in ones."""
    inputs = Inputs(spark, data_dir)
    source_df = source_names(inputs.records, inputs.stopwords)
    return rule_reports.measure_stopword_impact(
        source_df, materialize(inputs.companies)
    )


def alias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each alias rule's usage, whether its target exists, and how many matches it masks."""
    inputs = Inputs(spark, data_dir)
    companies_df = materialize(registry_names(inputs.eligible))
    return rule_reports.audit_aliases(
        materialize(inputs.names), companies_df, inputs.aliases
    )


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find override requests that violate unique key, not-null or length constraints."""
    inputs = Inputs(spark, data_dir)
    return overrides.find_constraint_violations(
        inputs.table("override_requests"), inputs.overrides
    )


def override_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert valid override requests with defaults applied and return the override table."""
    inputs = Inputs(spark, data_dir)
    quarantine_path = new_scratch_path(spark, "rejected")
    requests_df = inputs.table("override_requests")
    return jobs.load_override_requests(
        requests_df, _create_overrides_table(inputs), quarantine_path, RUN_TIME
    )


def override_upsert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert confirmed matches, preserving locked rows, and return the override table."""
    inputs = Inputs(spark, data_dir)
    labels_df = inputs.table("review_labels")
    table = _create_overrides_table(inputs)
    return jobs.upsert_verdicts(labels_df, table, inputs.stopwords).drop("request_id")


def override_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each stored override's key with the current stopwords and report the outcome."""
    inputs = Inputs(spark, data_dir)
    rules_dir = new_scratch_path(spark, "rules")
    jobs.override_table(spark, rules_dir).ensure(inputs.overrides)
    return jobs.rekey_overrides(spark, rules_dir, inputs.stopwords).selectExpr(
        "source_key AS old_key",
        "new_key",
        "source_name",
        "registry_name",
        "locked",
        "outcome",
    )


def override_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag overrides that are stale, unused, missing a target or contradict the automatic match."""
    inputs = Inputs(spark, data_dir)
    return rule_reports.audit_overrides(
        inputs.overrides, inputs.source, inputs.cascade, inputs.stopwords
    )


def override_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each locked override to its final company after all mergers, flagging cycles."""
    inputs = Inputs(spark, data_dir)
    return overrides.resolve_override_chains(inputs.overrides, inputs.stopwords)


def manual_mapping_maintain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log of inserts, updates and deletes and return the manual mapping table."""
    inputs = Inputs(spark, data_dir)
    table = ManualMappings(
        spark, new_scratch_path(spark, "manual"), inputs.table("manual_mappings")
    )
    table.apply(inputs.table("manual_edits"))
    return table.read()


def manual_mapping_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each manual mapping for a changed address, changed phone or delisted company."""
    inputs = Inputs(spark, data_dir)
    return manual.detect_drift(inputs.table("manual_mappings"), inputs.latest_load)


def _create_overrides_table(inputs: Inputs) -> VersionedTable:
    table = jobs.override_table(inputs.spark, new_scratch_path(inputs.spark, "rules"))
    table.ensure(inputs.overrides)
    return table
