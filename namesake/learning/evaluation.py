"""Evaluate the fuzzy score against human labels to tune its threshold and weights.

Labels have a `source_name`, a `registry_name` and `is_match`, which is null if undecided.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    length,
    levenshtein,
    lit,
    struct,
    try_divide,
    when,
)

from namesake.functions.names import token_set
from namesake.functions.scores import (
    DEFAULT_SCORING,
    SCORE_DECIMALS,
    Scoring,
    blend_score,
    round_score,
    edit_similarity_from_distance,
    either_is_prefix,
    jaccard_from_sizes,
)
from namesake.operators.keys import DEFAULT_STOPWORDS
from namesake.plans.layout import evaluate_once


def with_pair_keys(pairs: DataFrame) -> DataFrame:
    """Add `source_key` and `registry_key` columns derived from each pair's names."""
    keyed = DEFAULT_STOPWORDS.with_key(pairs, "source_name", "source_key")
    return DEFAULT_STOPWORDS.with_key(keyed, "registry_name", "registry_key")


def with_pair_scores(pairs: DataFrame, scoring: Scoring = DEFAULT_SCORING) -> DataFrame:
    """Add the fuzzy `score` and its components. They are null if either name has no key."""
    has_both_keys = expr("source_key IS NOT NULL AND registry_key IS NOT NULL")
    lengths = length("source_key"), length("registry_key")
    count_cols = ("shared_tokens", "source_tokens", "registry_tokens")
    return (
        with_pair_keys(pairs)
        .withColumns(
            {
                "source_tokens": when(has_both_keys, token_set("source_key")),
                "registry_tokens": when(has_both_keys, token_set("registry_key")),
                "distance": levenshtein("source_key", "registry_key"),
            }
        )
        .withColumn(
            "shared_tokens", array_intersect("source_tokens", "registry_tokens")
        )
        .withColumns({name: array_size(name) for name in count_cols})
        .withColumn("jaccard", jaccard_from_sizes(*map(col, count_cols)))
        .withColumn(
            "edit_similarity", edit_similarity_from_distance(col("distance"), *lengths)
        )
        .withColumn("score", scoring.blend(col("jaccard"), col("edit_similarity")))
    )


def threshold_sweep(
    labels: DataFrame, scoring: Scoring = DEFAULT_SCORING, min_threshold_pct: int = 50
) -> DataFrame:
    """Compute precision and recall at each integer threshold from `min_threshold_pct` to 100."""
    scored = with_pair_scores(labels.dropna(subset="is_match"), scoring)
    binned_scores = scored.select("is_match", _floor_percent("score").alias("reached"))
    return (
        _count_by_threshold(binned_scores, min_threshold_pct)
        .groupBy("threshold_pct")
        .agg(
            _sum_counts_where("accepted AND is_match").alias("true_pos"),
            _sum_counts_where("accepted AND NOT is_match").alias("false_pos"),
            _sum_counts_where("NOT accepted AND is_match").alias("false_neg"),
        )
        .selectExpr(
            "*",
            "try_divide(true_pos, true_pos + false_pos) AS match_precision",
            "try_divide(true_pos, true_pos + false_neg) AS match_recall",
        )
    )


def tune_blend(labels: DataFrame, test_start: datetime) -> DataFrame:
    """Find the threshold with the best training F1 for each Jaccard weight in the score.

    Labels from `test_start` onward are held out for `test_f1`. `chosen` marks the best weight.
    """
    weights = explode(expr("sequence(0, 100, 10)")).alias("weight_pct")
    weight = col("weight_pct") / 100
    score = weight * col("parts.jaccard") + (1 - weight) * col("parts.edit_similarity")
    binned_scores = (
        with_pair_scores(labels.dropna(subset="is_match"))
        .select(
            "is_match",
            (col("reviewed_at") < test_start).alias("trains"),
            evaluate_once(struct("jaccard", "edit_similarity")).alias("parts"),
        )
        .select("*", weights)
        .select(
            "is_match", "trains", "weight_pct", _floor_percent(score).alias("reached")
        )
    )

    def f1_score(subset: str) -> Column:
        denominator = _sum_counts_where(f"{subset} AND accepted") + _sum_counts_where(
            f"{subset} AND is_match"
        )
        true_positives = _sum_counts_where(f"{subset} AND accepted AND is_match")
        return coalesce(try_divide(2 * true_positives, denominator), lit(0.0))

    candidate = struct(
        round_score("train_f1").alias("rank"), "threshold_pct", "train_f1", "test_f1"
    )
    rank_key = struct("best.rank", "weight_pct")
    return (
        _count_by_threshold(binned_scores, 0, weights)
        .groupBy("weight_pct", "threshold_pct")
        .agg(
            f1_score("trains").alias("train_f1"),
            f1_score("NOT trains").alias("test_f1"),
        )
        .groupBy("weight_pct")
        .agg(F.max(candidate).alias("best"))
        # The unpartitioned window covers only the 11 weights, regardless of the label count.
        .withColumn("chosen", rank_key == F.max(rank_key).over(Window.partitionBy()))
        .select(
            "weight_pct",
            "best.threshold_pct",
            "best.train_f1",
            "best.test_f1",
            "chosen",
        )
    )


def blocking_recall(labels: DataFrame, scoring: Scoring = DEFAULT_SCORING) -> DataFrame:
    """Return the count and `fraction` of pairs ending at each cascade `stage`, per `is_match`."""
    keys = ("source_key", "registry_key")
    length_gap = expr("abs(length(source_key) - length(registry_key))")
    stage = (
        when(expr("source_key IS NULL OR registry_key IS NULL"), "no_key")
        .when(expr("source_key = registry_key"), "equal")
        .when(either_is_prefix(*keys), "prefix")
        .when(expr("left(source_key, 1) != left(registry_key, 1)"), "first_character")
        .when(length_gap > scoring.max_length_gap, "length_gap")
        .when(~arrays_overlap(*map(token_set, keys)), "no_shared_token")
        .when(
            round_score(blend_score(*keys, scoring)) < scoring.threshold,
            "below_threshold",
        )
        .otherwise("fuzzy_accepted")
    )
    class_total = F.sum("n_labels").over(Window.partitionBy("is_match"))
    return (
        with_pair_keys(labels.dropna(subset="is_match"))
        .groupBy("is_match", stage.alias("stage"))
        .agg(expr("count(*) AS n_labels"))
        .withColumn("fraction", col("n_labels") / class_total)
    )


def _floor_percent(score: Column | str) -> Column:
    """Floor a score to an integer percentage using exact decimals, or return -1 if it is null."""
    decimal_score = round_score(score).cast(f"decimal(18, {SCORE_DECIMALS})")
    return greatest(floor(decimal_score * 100).cast("int"), lit(-1))


def _count_by_threshold(
    binned_scores: DataFrame, min_threshold_pct: int, *group_cols: Column
) -> DataFrame:
    """Aggregate rows into a histogram, then explode it by threshold and add an `accepted` flag.

    A placeholder row with a null count is added for each value of `group_cols`, so every group is
    reported even if there are no labels.
    """
    histogram = binned_scores.groupBy(*binned_scores.columns).count()
    placeholders = binned_scores.sparkSession.range(1, numPartitions=1).select(
        *group_cols
    )
    return (
        histogram.unionByName(placeholders, allowMissingColumns=True)
        .selectExpr(
            "*", f"explode(sequence({min_threshold_pct}, 100)) AS threshold_pct"
        )
        .selectExpr("*", "reached >= threshold_pct AS accepted")
    )


def _sum_counts_where(condition: str) -> Column:
    return expr(f"coalesce(sum(count) FILTER (WHERE {condition}), 0)")
