"""Tests for key similarity metrics."""

import itertools
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from namesake.functions.bit_vectors import common_subsequence_lengths
from namesake.functions.scores import Scoring, blend_score, is_subsequence
from tests.support import brute_force
from tests.support.compare import evaluate

PAIR_SCHEMA = "a string, b string"
EXPECTED_SCORES = {
    ("NEW NEW HAVEN", "NEW HAVEN"): 0.890909,
    ("ALDER BAY STATE", "ALDER STATE BAY"): 0.84,
    ("NORTH RIVER VALLEY FARM", "NORTH RIVER OAK VALLEY FARM"): 0.812,
    (
        "OLD NORTH RIVER VALLEY FARM BUREAU",
        "OLD NORTH RIVER VALEY FARM BUREAU",
    ): 0.791045,
    ("OLD NORTH RIVER VALLEY FARM", "OLD NORTH RIVER VALEY FARM"): 0.755346,
    ("HARBOR POINT", "HARBOUR POINT"): 0.509333,
    ("A B", "A CDEFGHIJKLM"): 0.120833,
    ("GRANITE", "GRANIET"): 0.214286,
    ("GRANITE", None): None,
}

# Lengths on both sides of the 64-bit word boundaries.
TEXTS = st.sampled_from([0, 1, 7, 63, 64, 65, 128, 130]).flatmap(
    lambda n: st.text("ABÉ🚗", min_size=n, max_size=n)
)
BATCHES = st.lists(st.tuples(TEXTS, TEXTS), min_size=1, max_size=5)


@pytest.mark.parametrize("order", ["ab", "ba"])
def test_blend_score_matches_known_values_in_either_order(spark, order):
    actual = evaluate(spark, blend_score(*order), EXPECTED_SCORES, PAIR_SCHEMA)
    assert actual == pytest.approx(list(EXPECTED_SCORES.values()), abs=1e-6)


@given(BATCHES)
@settings(max_examples=40, deadline=None, database=None)
def test_lcs_lengths_match_reference_implementation(pairs):
    left, right = (pa.array(side) for side in zip(*pairs))
    expected = [
        (len(a + b) - brute_force.edit_distance(a, b, 2)) // 2 for a, b in pairs
    ]
    assert common_subsequence_lengths(left, right).to_pylist() == expected


@pytest.mark.parametrize("floor", [None, 0.45, 0.55, 0.65])
def test_bounded_edit_distance_prunes_only_pairs_below_min_score(spark, floor):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ABÉ🚗", k=rng.randrange(1, 12))) for _ in range(30)]
    pairs = list(itertools.product(texts, repeat=2))

    def get_expected(left, right):
        distance = brute_force.edit_distance(left, right)
        score = 0.7 * 0.5 + 0.3 * (1 - 2 * distance / len(left + right))
        return distance if floor is None or round(score, 9) >= floor else -1

    edits = Scoring().edits_within_reach("a", "b", lit(0.5), lit(floor).cast("double"))
    assert evaluate(spark, edits, pairs, PAIR_SCHEMA) == [
        get_expected(*pair) for pair in pairs
    ]


def test_is_subsequence(spark):
    pairs = [("NATL", "NATIONAL"), ("NLT", "NATIONAL"), ("A%", "ABC"), ("🚗B", "🚗AB")]
    actual = evaluate(spark, is_subsequence(col("a"), col("b")), pairs, PAIR_SCHEMA)
    assert actual == [True, False, False, True]


def test_scoring_config_rejects_negative_weights():
    with pytest.raises(ValueError):
        Scoring(edit_weight=-0.1)
