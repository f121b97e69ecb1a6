"""Similarity metrics for pairs of match keys."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_size,
    call_function,
    col,
    expr,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    pmod,
    sequence,
    split,
    startswith,
    struct,
    substr,
    transform,
    try_divide,
    when,
)

from namesake.functions.names import token_set
from namesake.plans.layout import bind

SCORE_DECIMALS = 9
# Margin added to search bounds so that floating-point error cannot prune a valid pair.
TOLERANCE = 1e-8
# Large sets can saturate a 128-bit fingerprint, so sets of at least this size get extra longs.
_WIDE_FROM_SIZE, _WIDE_LONGS = 96, 16


@dataclass(frozen=True)
class Scoring:
    """Weights and thresholds for scored matching."""

    # Weights of token overlap and edit similarity in the fuzzy score.
    token_weight: float = 0.7
    edit_weight: float = 0.3
    # Minimum score for a match to be accepted without review.
    threshold: float = 0.78
    # Fixed score assigned when one key is a prefix of the other.
    prefix_score: float = 0.85
    # Maximum difference in key length for a fuzzy candidate pair.
    max_length_gap: int = 10

    def __post_init__(self) -> None:
        if min(self.token_weight, self.edit_weight, self.max_length_gap) < 0:
            raise ValueError("Weights and the length gap cannot be negative.")

    @property
    def min_jaccard(self) -> float:
        """The minimum token Jaccard index to reach the threshold, given zero edit distance."""
        if not self.token_weight:
            return 0.0
        return (self.threshold - self.edit_weight) / self.token_weight

    def blend(self, token_score: Column, edit_score: Column) -> Column:
        """Compute the fuzzy score as the weighted sum of token and edit similarity."""
        return self.token_weight * token_score + self.edit_weight * edit_score

    def edits_within_reach(
        self, one: str, other: str, token_score: Column, min_score: Column
    ) -> Column:
        """Return the edit distance of two keys, or -1 if it is too large to reach `min_score`.

        The bound lets Spark compute only a band of the Levenshtein matrix. A null `min_score`
        allows any distance.
        """
        max_distance = self.most_edits(
            length(one), length(other), token_score, min_score
        )
        return call_function("levenshtein", col(one), col(other), max_distance)

    def most_edits(
        self,
        one_length: Column,
        other_length: Column,
        token_score: Column,
        min_score: Column,
    ) -> Column:
        """Return the edit distance above which keys of these lengths score below `min_score`."""
        lengths = one_length, other_length
        score_gap = min_score - TOLERANCE - self.token_weight * token_score
        min_edit_score = try_divide(score_gap, lit(self.edit_weight))
        bound = least(
            (1 - min_edit_score) * (lengths[0] + lengths[1]) / 2, greatest(*lengths)
        )
        return greatest(bound, lit(0)).cast("int")


DEFAULT_SCORING = Scoring()


def round_score(score: Column | str) -> Column:
    """Round a score to remove floating-point noise before ranking or threshold comparisons."""
    return F.round(score, SCORE_DECIMALS)


def jaccard_from_sizes(
    intersection_size: Column, one_size: Column, other_size: Column
) -> Column:
    """Compute the Jaccard index from the sizes of two sets and of their intersection."""
    return try_divide(intersection_size, one_size + other_size - intersection_size)


def jaccard(one: Column, other: Column) -> Column:
    """Compute the Jaccard index of two arrays. Neither array may contain duplicates."""
    intersection_size = array_size(array_intersect(one, other))
    return jaccard_from_sizes(intersection_size, array_size(one), array_size(other))


def token_jaccard(one: Column | str, other: Column | str) -> Column:
    """Compute the Jaccard index of two keys' token sets."""
    return jaccard(token_set(one), token_set(other))


def edit_similarity_from_distance(
    distance: Column, one_length: Column, other_length: Column
) -> Column:
    """Return 1 - edit distance / mean length, which can be negative for very dissimilar keys."""
    return 1 - try_divide(distance, (one_length + other_length) / 2)


def edit_similarity(one: Column | str, other: Column | str) -> Column:
    """Compute the Levenshtein similarity of two keys. See `edit_similarity_from_distance`."""
    return edit_similarity_from_distance(
        levenshtein(one, other), length(one), length(other)
    )


def blend_score(
    one: Column | str, other: Column | str, scoring: Scoring = DEFAULT_SCORING
) -> Column:
    """Compute the fuzzy score of two keys. The score is symmetric, and null if either key is."""
    return scoring.blend(token_jaccard(one, other), edit_similarity(one, other))


def either_is_prefix(one: Column | str, other: Column | str) -> Column:
    """Check whether either key is a character-level prefix of the other."""
    return startswith(one, other) | startswith(other, one)


def is_subsequence(candidate: Column, text: Column) -> Column:
    """Check whether `text` contains all characters of `candidate` in order."""
    one = lit(1)
    n_matched = aggregate(
        split(text, ""),
        lit(0),
        lambda acc, char: acc + (char == substr(candidate, acc + 1, one)).cast("int"),
    )
    return n_matched >= length(candidate)


def set_fingerprint(elements: Column | str) -> Column:
    """Hash a set into a 128-bit XOR bitmap (a struct of two longs); each element flips one bit.

    Shared elements cancel out when two fingerprints are XORed, so even a large overlap cannot mask
    the differences. Large sets also populate `wide`, a larger bitmap stored as an array of longs.
    """

    def build_bitmap(hashes: Column, predicate: Callable[[Column], Column]) -> Column:
        # The predicate selects the hashes for this long (by sign for `low` and `high`).
        # The lowest six bits of each hash give its bit position.
        return aggregate(
            hashes,
            expr("0L"),
            lambda acc, h: acc.bitwiseXOR(
                call_function("shiftleft", predicate(h).cast("long"), h)
            ),
        )

    def build_wide_bitmap(hashes: Column) -> Column:
        buckets = sequence(lit(0), lit(_WIDE_LONGS - 1))
        longs = transform(
            buckets,
            lambda i: build_bitmap(hashes, lambda h: pmod(F.hash(h), _WIDE_LONGS) == i),
        )
        return when(array_size(hashes) >= _WIDE_FROM_SIZE, longs)

    def build_fingerprint(hashes: Column) -> Column:
        low = build_bitmap(hashes, lambda h: h < 0)
        high = build_bitmap(hashes, lambda h: h >= 0)
        return struct(
            low.alias("low"),
            high.alias("high"),
            build_wide_bitmap(hashes).alias("wide"),
        )

    return bind(transform(elements, lambda element: F.hash(element)), build_fingerprint)


def min_symmetric_difference(one: str, other: str) -> Column:
    """Return a lower bound on the symmetric difference size, given two fingerprint columns."""
    return expr(
        f"bit_count({one}.low ^ {other}.low) + bit_count({one}.high ^ {other}.high)"
    )


def min_wide_difference(one: str, other: str) -> Column:
    """Return a tighter but more expensive bound than `min_symmetric_difference` for large sets.

    The result is 0 unless both fingerprints have a `wide` bitmap.
    """
    buckets = range(_WIDE_LONGS)
    bit_counts = (
        f"bit_count(get({one}.wide, {i}) ^ get({other}.wide, {i}))" for i in buckets
    )
    return expr(f"coalesce({' + '.join(bit_counts)}, 0)")
