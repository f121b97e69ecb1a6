"""The token-set ratio, a similarity measure that tolerates reordered and extra tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    array_prepend,
    col,
    expr,
    greatest,
    least,
    length,
    sort_array,
    when,
)

from namesake.functions.bit_vectors import lcs_length
from namesake.functions.bounds import (
    char_count_bitmap,
    min_missing_chars,
    min_missing_words,
    word_bitmap,
)
from namesake.functions.names import token_set
from namesake.functions.scores import TOLERANCE, round_score
from namesake.plans.layout import evaluate_once, repartition_across_cores


def with_token_set_features(keys: DataFrame, side: str, threshold: float) -> DataFrame:
    """Add the columns that `may_match` and `filter_token_set_matches` need for one side.

    These are the length of the joined tokens and bitmaps of the characters, tokens and required
    tokens. A token is required if dropping it takes similarity to the full set below `threshold`.
    """
    text_sql = "array_join(words, ' ')"
    max_removable_sql = f"length({text_sql}) * {_max_removable_fraction(threshold)}D"
    features = {
        f"{side}_size": expr(f"length({text_sql})"),
        f"{side}_bits": char_count_bitmap(text_sql),
        f"{side}_held": word_bitmap("words"),
        f"{side}_vital": word_bitmap(
            f"filter(words, word -> length(word) > {max_removable_sql})"
        ),
    }
    tokenized = repartition_across_cores(keys, f"{side}_key").withColumn(
        "words", evaluate_once(token_set(f"{side}_key"))
    )
    return tokenized.withColumns(features).drop("words")


def may_match(threshold: float) -> Column:
    """Build a prefilter that rejects only pairs provably below `threshold`. It reads no strings."""

    def may_be_contained(side: str, other_side: str) -> Column:
        has_required_tokens = (
            min_missing_words(f"{side}_vital", f"{other_side}_held") == 0
        )
        max_removable = col(f"{side}_size") * _max_removable_fraction(threshold)
        return has_required_tokens & (
            _count_unshared_letters(side, other_side) <= max_removable
        )

    return (
        may_be_contained("source", "registry")
        | may_be_contained("registry", "source")
        | (_similarity_upper_bound() >= threshold - TOLERANCE)
    )


def filter_token_set_matches(pairs: DataFrame, threshold: float) -> DataFrame:
    """Keep the pairs whose `ratio` is at least `threshold`. Each input pair must share a token.

    The ratio is the highest pairwise similarity among three strings: the shared tokens alone, and
    followed by each side's remaining tokens, with each group sorted. Similarity is twice the
    longest common subsequence length over the summed lengths. Two of the comparisons need only
    lengths. The third runs in Python, and only where its upper bound exceeds the other two.
    """
    shared_tokens = array_intersect("source_tokens", "registry_tokens")
    shared_size = col("shared_size")
    total_size = col("source_size") + col("registry_size")
    shared_ratio = (
        2 * shared_size / (shared_size + least("source_size", "registry_size"))
    )
    upper_bound = _similarity_upper_bound()

    def concat_unshared_tokens(side: str, other_side: str) -> Column:
        tokens = sort_array(array_except(f"{side}_tokens", f"{other_side}_tokens"))
        return when(
            shared_ratio < upper_bound, array_join(array_prepend(tokens, ""), " ")
        )

    unshared_lcs = lcs_length(
        concat_unshared_tokens("source", "registry"),
        concat_unshared_tokens("registry", "source"),
    )
    return (
        pairs.withColumn(
            "shared_size", evaluate_once(length(array_join(shared_tokens, " ")))
        )
        .filter(greatest(shared_ratio, upper_bound) >= threshold - TOLERANCE)
        .withColumn(
            "ratio",
            evaluate_once(
                greatest(shared_ratio, 2 * (shared_size + unshared_lcs) / total_size)
            ),
        )
        .filter(round_score("ratio") >= threshold)
    )


def _max_removable_fraction(threshold: float) -> float:
    """Return the fraction of a string removable without similarity falling below `threshold`."""
    return 1 - threshold / (2 - min(threshold, 1)) + TOLERANCE


def _count_unshared_letters(side: str, other_side: str) -> Column:
    return min_missing_chars(
        f"{side}_bits", f"{other_side}_bits", expr(f"{side}_size - {other_side}_size")
    )


def _similarity_upper_bound() -> Column:
    """Bound the similarity by assuming that all shared characters appear in the same order."""
    max_shared_chars = col("source_size") - _count_unshared_letters(
        "source", "registry"
    )
    return 2 * max_shared_chars / expr("source_size + registry_size")
