"""Mine data-entry abbreviations from confirmed name matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, substring

from namesake.functions.names import canonicalize_name, tokenize
from namesake.functions.scores import is_subsequence
from namesake.plans.joins import balanced_join
from namesake.plans.layout import evaluate_once
from namesake.plans.staging import materialize


def mine_abbreviations(labels: DataFrame, min_pairs: int = 2) -> DataFrame:
    """Find source tokens that abbreviate the corresponding registry token in confirmed matches.

    `n_pairs` is the number of distinct name pairs supporting the abbreviation, and `confidence` is
    the long token's share of all expansions of the short token. A single missing letter is treated
    as a typo rather than an abbreviation.
    """
    short_token = col("short_token")
    long_token = col("long_token")
    is_abbreviation = (
        (length(short_token) + 2 <= length(long_token))
        & (substring(short_token, 1, 1) == substring(long_token, 1, 1))
        & is_subsequence(short_token, long_token)
    )
    support = materialize(
        labels.filter("is_match")
        .withColumn("typed", evaluate_once(tokenize(canonicalize_name("source_name"))))
        .withColumn(
            "listed", evaluate_once(tokenize(canonicalize_name("registry_name")))
        )
        .filter("array_size(typed) = array_size(listed) AND typed != listed")
        .select("typed", "listed")
        .distinct()
        .selectExpr("inline(array_distinct(arrays_zip(typed, listed)))")
        .toDF("short_token", "long_token")
        .filter(is_abbreviation)
        .groupBy(short_token, long_token)
        .agg(expr("count(*) AS n_pairs"))
    )
    totals = support.groupBy(short_token).agg(F.sum("n_pairs").alias("n_expansions"))
    frequent_pairs = support.filter(col("n_pairs") >= min_pairs)
    return balanced_join(frequent_pairs, totals, "short_token").selectExpr(
        "short_token", "long_token", "n_pairs", "n_pairs / n_expansions AS confidence"
    )
