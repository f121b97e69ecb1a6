"""Reports for reviewing and improving match quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    dayofmonth,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sha2,
    xxhash64,
)

from namesake.functions.dates import utc_date
from namesake.functions.names import canonicalize_name
from namesake.functions.scores import round_score
from namesake.operators.cascade import FUZZY, Cascade
from namesake.operators.keys import DEFAULT_STOPWORDS, Stopwords, distinct_names
from namesake.plans.joins import balanced_join, prefilter_by_key, stage_for_join
from namesake.plans.layout import run_concurrently
from namesake.plans.ranking import keep_first, top_n_per_key
from namesake.plans.staging import materialize, stage
from namesake.schemas import SHEET_ORDER

# 2^14 registers give a standard error of about 0.8%, in 8 KiB per sketch.
_SKETCH_BITS = 14
# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# Aggregation levels of the cube over office and month, indexed by grouping ID.
_GRAINS = ["office_month", "office", "month", "total"]


def find_unmatched_names(
    source: DataFrame, cascade: Cascade, all_companies: DataFrame
) -> DataFrame:
    """Return the source rows that have no match in any pass, with the `reason`.

    `other_category` flags keys that appear as a `registry_key` in `all_companies`.
    """
    company_keys = distinct_names(all_companies, "registry_key").selectExpr(
        "registry_key AS source_key", "true AS other_category"
    )
    candidate_counts, index, staged_company_keys = run_concurrently(
        source.sparkSession,
        lambda: materialize(cascade.candidate_counts(source)),
        cascade.prepare,
        lambda: stage(company_keys),
    )
    keys_with_candidates = index.keys_with_candidates(candidate_counts)
    unpaired_names = balanced_join(
        candidate_counts, keys_with_candidates, "source_key", "anti"
    ).selectExpr(
        *source.columns,
        "IF(n_candidates = 0, 'no_candidate', 'no_shared_token') AS reason",
    )
    null_key_names = source.filter("source_key IS NULL").withColumn(
        "reason", lit("no_key")
    )
    unmatched = unpaired_names.unionByName(null_key_names)
    return balanced_join(unmatched, staged_company_keys, "source_key", "left").fillna(
        False, "other_category"
    )


def build_review_suggestions(
    source: DataFrame, cascade: Cascade, registry_rows: DataFrame, n: int = 3
) -> DataFrame:
    """Return the top `n` candidates, with addresses, for each name scoring below the threshold."""
    best_score = F.max(round_score("score")).over(Window.partitionBy("source_key"))
    weak_candidates = (
        cascade.leading_fuzzy_pairs(source, n, settled_from=cascade.scoring.threshold)
        .withColumn("best_score", best_score)
        .filter(col("best_score") < cascade.scoring.threshold)
        .select("source_key", "place", "registry_name", "score")
    )
    display_cols = ("naic", "address", "city", "state")
    listings = registry_rows.dropna(subset="company").selectExpr(
        "company AS registry_name", *display_cols, *SHEET_ORDER
    )
    first_listings = keep_first(listings, ["registry_name"], SHEET_ORDER).drop(
        *SHEET_ORDER
    )
    suggestions = balanced_join(source, weak_candidates, "source_key")
    return balanced_join(suggestions, first_listings, "registry_name").select(
        "source_name", "place", "registry_name", "score", *display_cols
    )


def compare_mappings(
    two_pass_matches: DataFrame, cascade_matches: DataFrame, stopwords: Stopwords
) -> DataFrame:
    """Compare each name's two-pass match with its final cascade match and assign a `verdict`.

    `two_pass_matches` is the result of `TwoPassMatcher.match`, including unmatched names.
    """
    joined = two_pass_matches.selectExpr(
        "source_name", "company AS two_pass_name"
    ).join(
        cascade_matches.selectExpr(
            "source_name", "registry_name AS cascade_name", "method"
        ),
        "source_name",
        "left",
    )
    keyed = stopwords.with_key(joined, "two_pass_name", "two_pass_key")
    keyed = stopwords.with_key(keyed, "cascade_name", "cascade_key")
    verdict_sql = """
        CASE WHEN two_pass_name IS NULL AND cascade_name IS NULL THEN 'neither'
             WHEN cascade_name IS NULL THEN 'two_pass_only'
             WHEN two_pass_name IS NULL THEN 'cascade_only'
             WHEN two_pass_name = cascade_name THEN 'same_name'
             WHEN two_pass_key = cascade_key THEN 'same_key'
             ELSE 'differ' END AS verdict"""
    return keyed.selectExpr(*joined.columns, verdict_sql)


def with_verdicts(
    matches: DataFrame, labels: DataFrame, stopwords: Stopwords
) -> DataFrame:
    """Add `verdict` and `confirmed_name` from reviewer labels to matches with a `source_key`.

    Only the latest label per key and canonicalized company name is used. The verdict is
    `confirmed` or `rejected` if the matched company has a label, `other_confirmed` if instead
    another company was confirmed, and `undecided` otherwise. Unless the match is confirmed,
    `confirmed_name` is the most recently confirmed company.
    """
    company = canonicalize_name("registry_name").alias("company")
    complete_labels = labels.dropna(subset=["is_match", "registry_name"])
    latest_labels = stage(
        stopwords.with_key(complete_labels, "source_name", "source_key")
        .groupBy("source_key", company)
        .agg(
            expr("max(struct(reviewed_at, label_id, is_match, registry_name)) AS label")
        )
    )
    latest_confirmed = (
        latest_labels.frame.filter("label.is_match")
        .groupBy("source_key")
        .agg(expr("max(label).registry_name AS confirmed"))
    )
    join_keys = ["source_key", "company"]
    matches = stage_for_join(matches, latest_labels)
    labelled = balanced_join(
        matches.select("*", company), latest_labels, join_keys, "left"
    )
    with_confirmed = balanced_join(
        labelled, latest_confirmed, "source_key", "left", left_like=matches
    )
    return with_confirmed.selectExpr(
        *matches.columns,
        "CASE WHEN label.is_match THEN 'confirmed' WHEN NOT label.is_match THEN 'rejected'"
        " WHEN confirmed IS NOT NULL THEN 'other_confirmed' ELSE 'undecided' END AS verdict",
        "IF(label.is_match, NULL, confirmed) AS confirmed_name",
    )


def sample_for_audit(matches: DataFrame, n_per_method: int = 50) -> DataFrame:
    """Return a sample stratified by method; `weight` is the number of matches a row represents.

    Names are sampled by hash, so the result is deterministic and independent of row order.
    """
    matches = materialize(
        matches.select("source_name", "method", "registry_name", "score")
    )
    sample = top_n_per_key(
        matches, ["method"], [sha2("source_name", 256)], n_per_method
    )
    weights = matches.groupBy("method").agg(
        expr(f"count(*) / least(count(*), {n_per_method}) AS weight")
    )
    return sample.join(weights, "method").select(*matches.columns, "weight")


def score_quantiles(
    best_matches: DataFrame,
    records: DataFrame,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 90, 95, 99),
) -> DataFrame:
    """Compute approximate quantiles of the best fuzzy scores, `per_name` and `per_record`."""
    scores = stage(
        best_matches.filter(col("method") == FUZZY).select("source_name", "score")
    )
    filtered_records = prefilter_by_key(
        records.select("record_id", "source_name"), scores, "source_name"
    )
    record_scores = (
        balanced_join(filtered_records, scores, "source_name")
        .select("record_id", "score")
        .distinct()
    )
    quantiles = percentile_approx(
        "score", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return (
        scores.frame.selectExpr("'per_name' AS population", "score")
        .union(record_scores.selectExpr("'per_record'", "score"))
        .groupBy("population")
        .agg(expr("count(*) AS n_scores"), quantiles.alias("score"))
        .withColumn("pct", lit(list(percentiles)))
        .selectExpr("population", "n_scores", "inline(arrays_zip(pct, score))")
        .select("population", "pct", "n_scores", "score")
    )


def find_frequent_names(name_counts: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the names that account for at least `min_share` of the total `n_records`."""
    staged_counts = stage(name_counts, total=F.sum("n_records"))
    return staged_counts.frame.filter(
        col("n_records") >= min_share * (staged_counts.measures["total"] or 0)
    )


def estimate_name_cardinality(records: DataFrame) -> DataFrame:
    """Estimate distinct names and keys per office and month, per office, per month and overall.

    Records are read once, into HyperLogLog sketches that are merged for the coarser grains.
    """
    keyed = DEFAULT_STOPWORDS.with_key(
        records.dropna(subset="source_name"), "source_name", "key"
    )
    month_start = date_sub("day", dayofmonth("day") - 1)
    # Hash names first because sketches skip empty strings, which must count as a name.
    sketches = (
        keyed.withColumn("day", utc_date("received_at"))
        .groupBy("office", month_start.alias("received_month"))
        .agg(
            hll_sketch_agg(xxhash64("source_name"), _SKETCH_BITS).alias("names"),
            hll_sketch_agg("key", _SKETCH_BITS).alias("keys"),
        )
    )
    return (
        sketches.cube("office", "received_month")
        .agg(
            get(lit(_GRAINS), grouping_id().cast("int")).alias("grain"),
            hll_sketch_estimate(hll_union_agg("names")).alias("n_names"),
            hll_sketch_estimate(hll_union_agg("keys")).alias("n_keys"),
        )
        .select("grain", "office", "received_month", "n_names", "n_keys")
    )
