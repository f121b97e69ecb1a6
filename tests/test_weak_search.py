"""Tests for the top-k search over a key's weak matches. All keys are synthetic."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, udf

from namesake.functions import bounds
from namesake.functions.scores import Scoring
from namesake.similarity import tokens
from namesake.similarity.tokens import TokenIndex
from tests.support import brute_force
from tests.support.compare import assert_same_rows, frame


def test_anagram_keys_are_pruned_before_computing_edit_distance(spark, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)
    original = Scoring.edits_within_reach
    spy_udf = udf(lambda edits: call_count.add(1) or edits, "int")
    monkeypatch.setattr(
        Scoring, "edits_within_reach", lambda *args: spy_udf(original(*args))
    )
    rng = random.Random(1)
    words = ["".join(rng.sample(string.ascii_uppercase, 26)) for _ in range(340)]
    sources = [f"A{w} RE BAY" for w in words[:40]]
    candidates = [f"A{w} ER BAY" for w in words[40:]]
    best = "AABCDEFGH IJKLMNOP QRSTUVWXYZ RE BAY"

    index = TokenIndex(frame(spark, zip([*candidates, best]), "registry_key string"))
    top_df = index.leading(frame(spark, zip(sources), "source_key string"), 1)
    assert_same_rows(
        top_df, [(key, best, brute_force.fuzzy_score(key, best)) for key in sources]
    )
    assert call_count.value <= 2 * len(sources)


def test_bit_parallel_bound_has_no_false_negatives_and_is_exact_for_lossless_encodings(
    spark,
):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ("AB ", string.ascii_uppercase, "AQ1É🚗\n ")
        for length in (0, 1, 7, 30, 61, 62, 63, 70, 140)
    ]
    texts += [text[3:] for text in texts if len(text) > 60]
    expected = [(a, b, brute_force.edit_distance(a, b)) for a in texts for b in texts]
    df = frame(spark, expected, "a string, b string, edits int").withColumns(
        {
            "places": bounds.char_position_masks("a"),
            "kinds": bounds.encode_char_classes("b"),
            "plain": bounds.has_lossless_encoding("a")
            & bounds.has_lossless_encoding("b"),
        }
    )
    length_diff = F.length("a") - F.length("b")
    rows = bounds.filter_by_edit_bound(
        df, "places", "kinds", length_diff, col("edits")
    ).collect()
    assert_same_rows([row[:3] for row in rows], expected)
    lossless_rows = [row for row in rows if row.plain]
    assert max(len(row.a) for row in lossless_rows) == 62
    assert all(row.fewest_edits == row.edits for row in lossless_rows)


def test_finds_top_k_without_scoring_every_candidate_as_a_seed(spark, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)
    original = tokens._likely_edits
    spy_udf = udf(lambda edits: call_count.add(1) or edits, "double")
    monkeypatch.setattr(tokens, "_likely_edits", lambda: spy_udf(original()))
    rng = random.Random(3)
    texts = [
        f"A{''.join(rng.sample(string.ascii_uppercase, 12))} BAY" for _ in range(1_505)
    ]
    sources, candidates = texts[:5], texts[5:]

    index = TokenIndex(frame(spark, zip(candidates), "registry_key string"))
    rows = index.leading(frame(spark, zip(sources), "source_key string"), 3).collect()
    for key in sources:
        expected = sorted(
            brute_force.fuzzy_score(key, candidate) for candidate in candidates
        )[-3:]
        scores = sorted(row.score for row in rows if row.source_key == key)
        assert scores[-3:] == pytest.approx(expected)
    assert call_count.value < len(sources) * len(candidates) / 5


def test_top_k_search_skips_keys_with_a_strong_match(spark):
    candidates = [f"A{n} BAY" for n in range(300)] + ["ALDER OAK ELM BAY"]
    strong_key = "ALDER ELM OAK BAY"
    weak_key = "ASH FIR BAY"
    index = TokenIndex(frame(spark, zip(candidates), "registry_key string"))
    source_df = frame(spark, zip([strong_key, weak_key]), "source_key string")
    rows = index.leading(source_df, 3, settled_from=0.78).collect()
    assert {row.source_key for row in rows} == {weak_key}
    expected = sorted(
        brute_force.fuzzy_score(weak_key, candidate) for candidate in candidates
    )[-3:]
    assert sorted(row.score for row in rows)[-3:] == pytest.approx(expected)


def test_key_with_rare_length_gets_a_pruning_threshold(spark):
    rng = random.Random(6)

    def generate_keys(n, length):
        return [
            f"A{''.join(rng.choices(string.ascii_uppercase, k=length))} BAY"
            for _ in range(n)
        ]

    rare = generate_keys(20, 45)
    common = generate_keys(30_000, 8)
    index = TokenIndex(frame(spark, zip(common + rare), "registry_key string"))
    top_df = index.leading(
        frame(spark, [(f"{rare[0][:-5]}É BAY",)], "source_key string"), 1
    )
    assert [row.registry_key for row in top_df.collect()] == [rare[0]]


def test_keys_longer_than_alignment_window_avoid_full_string_comparison(
    spark, monkeypatch
):
    inexact_counts = []
    original = TokenIndex._reaching_floor

    def spy_reaching_floor(index, candidates_df, columns, min_edits, is_exact):
        inexact_counts.append(candidates_df.filter(~is_exact).count())
        return original(index, candidates_df, columns, min_edits, is_exact)

    monkeypatch.setattr(TokenIndex, "_reaching_floor", spy_reaching_floor)
    rng, letters = random.Random(4), 18 * "AEIO"
    texts = [f"A BAY {''.join(rng.sample(letters, 72))}" for _ in range(301)]
    key, candidates = texts[0], texts[1:]

    index = TokenIndex(frame(spark, zip(candidates), "registry_key string"))
    rows = index.leading(frame(spark, [(key,)], "source_key string"), 1).collect()
    expected = max(brute_force.fuzzy_score(key, candidate) for candidate in candidates)
    assert max(row.score for row in rows) == pytest.approx(expected)
    assert inexact_counts == [0]


def test_alignment_outside_window_yields_lower_bound_marked_inexact(spark):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ("AB ", string.ascii_uppercase)
        for length in (55, 62, 63, 71, 80, 81, 95)
    ]
    rotated = [(a, a[n:] + a[:n]) for a in texts for n in range(0, 40, 3)]
    trimmed = [(a, b[offset:]) for a, b in rotated for offset in (0, 9, 24)]
    expected = [
        (*p, brute_force.edit_distance(*p))
        for a, b in trimmed
        for p in ((a, b), (b, a))
    ]
    length_diff = F.length("a") - F.length("b")
    df = frame(spark, expected, "a string, b string, edits int").withColumns(
        {
            "places": bounds.char_position_masks("a"),
            "kinds": bounds.encode_char_classes("b"),
            "one": bounds.char_histogram("a"),
            "other": bounds.char_histogram("b"),
        }
    )
    df = df.withColumn(
        "by_letters", bounds.edit_distance_lower_bound("one", "other", length_diff)
    )
    filtered_df = bounds.filter_by_edit_bound(
        df, "places", "kinds", length_diff, col("edits")
    )
    rows = filtered_df.withColumn(
        "exact", bounds.is_edit_bound_exact("a", "b")
    ).collect()
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(row.by_letters <= row.edits for row in rows)
    assert all(row.fewest_edits == row.edits for row in rows if row.exact)
    assert {row.exact for row in rows if len(row.a) == len(row.b) == 80} == {
        True,
        False,
    }
