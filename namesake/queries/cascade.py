"""Queries for the scored matching cascade: individual passes, results and unmatched names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesake.inputs import Inputs
from namesake.jobs.cascade import run_cascade
from namesake.operators import match_reports
from namesake.operators.cascade import (
    MATCH_COLUMNS,
    match_overrides,
    exclude_overridden,
)
from namesake.operators.extra_passes import match_by_token_set
from namesake.operators.keys import record_counts, registry_names, source_names
from namesake.plans.layout import run_concurrently
from namesake.plans.staging import new_scratch_path


def match_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join carrier names to all registry names with the same normalized key."""
    inputs = Inputs(spark, data_dir)
    return inputs.cascade.equal_pairs(inputs.source)


def match_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join unmatched names to registry names where either key is a prefix of the other."""
    inputs = Inputs(spark, data_dir)
    return inputs.cascade.prefix_pairs(inputs.source)


def block_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidates per unmatched name after blocking on first character and key length."""
    inputs = Inputs(spark, data_dir)
    return inputs.cascade.candidate_counts(inputs.source)


def candidate_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five candidate pairs before fuzzy scoring."""
    inputs = Inputs(spark, data_dir)
    return inputs.cascade.candidate_preview(inputs.source)


def match_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all candidate pairs that share a token, using token overlap and edit distance."""
    inputs = Inputs(spark, data_dir)
    return inputs.cascade.fuzzy_pairs(inputs.source)


def top_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100,000 fuzzy pairs by score."""
    inputs = Inputs(spark, data_dir)
    return inputs.cascade.top_fuzzy_pairs(inputs.source)


def match_token_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best fuzzy candidate by token set similarity, ignoring order and extra tokens."""
    inputs = Inputs(spark, data_dir)
    return match_by_token_set(
        inputs.cascade.open_names(inputs.source), inputs.cascade.registry
    )


def best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier name's best match across the exact-key, prefix and fuzzy passes."""
    inputs = Inputs(spark, data_dir)
    return inputs.cascade.best(inputs.source).select(*MATCH_COLUMNS)


def match_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return carrier names matched by a locked manual override."""
    inputs = Inputs(spark, data_dir)
    return match_overrides(
        source_names(inputs.records, inputs.stopwords), inputs.overrides
    )


def mapping_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match carrier names by override, key, prefix or fuzzy score and join their addresses."""
    inputs = Inputs(spark, data_dir)
    return run_cascade(
        inputs.records,
        inputs.strictly_eligible,
        rules_folder=new_scratch_path(spark, "rules"),
        output_folder=new_scratch_path(spark, "cascade"),
        initial_stop_terms=inputs.table("stop_terms"),
        initial_overrides=inputs.overrides,
    ).matches


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return best matches below the acceptance threshold, sorted by carrier name."""
    inputs = Inputs(spark, data_dir)
    best_matches = inputs.cascade.best(inputs.source, inputs.overrides)
    return (
        best_matches.filter(~inputs.cascade.is_accepted())
        .select(*MATCH_COLUMNS)
        .orderBy("source_name")
    )


def review_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three candidates per queued name, with addresses and record counts."""
    inputs = Inputs(spark, data_dir)
    names_without_override = exclude_overridden(inputs.source, inputs.overrides)
    suggestions = match_reports.build_review_suggestions(
        names_without_override, inputs.cascade, inputs.strictly_eligible
    )
    return suggestions.join(record_counts(inputs.records), "source_name")


def unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names neither matched nor queued for review, with the reason and record count."""
    inputs = Inputs(spark, data_dir)
    unmatched = match_reports.find_unmatched_names(
        exclude_overridden(inputs.source, inputs.overrides),
        inputs.cascade,
        registry_names(inputs.latest_load, inputs.stopwords),
    )
    with_counts = unmatched.join(record_counts(inputs.records), "source_name")
    return with_counts.select("source_name", "reason", "n_records", "other_category")


def mapping_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two-pass mapping with the cascade result for each carrier name."""
    inputs = Inputs(spark, data_dir)
    matcher, cascade_matches = run_concurrently(
        spark, lambda: inputs.two_pass, lambda: _get_final_matches(inputs)
    )
    two_pass_matches = matcher.match(
        inputs.source.select("source_name"), keep_unmatched=True
    )
    return match_reports.compare_mappings(
        two_pass_matches, cascade_matches, inputs.stopwords
    )


def match_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 50 accepted matches per method for spot checks."""
    return match_reports.sample_for_audit(_get_final_matches(Inputs(spark, data_dir)))


def match_verdict_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join accepted matches to reviewer verdicts and affected record counts."""
    inputs = Inputs(spark, data_dir)
    labels = inputs.table("review_labels")
    return (
        match_reports.with_verdicts(
            _get_final_matches(inputs), labels, inputs.stopwords
        )
        .select("source_name", "registry_name", "method", "verdict", "confirmed_name")
        .join(record_counts(inputs.records), "source_name")
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the best fuzzy scores over names and over records."""
    inputs = Inputs(spark, data_dir)
    return match_reports.score_quantiles(
        inputs.cascade.best(inputs.source), inputs.records
    )


def _get_final_matches(inputs: Inputs) -> DataFrame:
    return inputs.cascade.best(inputs.source, inputs.overrides, keep_weak=False)
