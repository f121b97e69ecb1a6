"""Tests for prefix search on key sets too large to broadcast. All keys are synthetic."""

import random

import pytest

from namesake.similarity import prefixes
from tests.support.compare import assert_same_rows, frame
from tests.support.settings import session_settings


def assert_finds_all_pairs(spark, source, registry):
    source, registry = list(enumerate(source)), list(enumerate(registry))
    expected = [
        (i, a, j, b)
        for i, a in source
        for j, b in registry
        if a and b and (a.startswith(b) or b.startswith(a))
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual_df = prefixes.prefix_pairs(
            frame(spark, source, "record int, source_key string"),
            frame(spark, registry, "listing int, registry_key string"),
        )
        assert_same_rows(actual_df, expected)


def test_each_key_is_shuffled_once_regardless_of_length(spark, monkeypatch):
    shuffled_row_counts = []
    dataframe_cls = type(spark.range(0))
    original_repartition = dataframe_cls.repartition

    def count_and_repartition(df, *args):
        shuffled_row_counts.append(df.count())
        return original_repartition(df, *args)

    monkeypatch.setattr(dataframe_cls, "repartition", count_and_repartition)
    registry = [f"FIRST NATIONAL {n} TITLE AND ESCROW" for n in range(1_500)]
    assert_finds_all_pairs(spark, [f"{key} OF THE BAY" for key in registry], registry)
    assert max(shuffled_row_counts) <= len(registry)


@pytest.mark.parametrize("max_crowds", [5, 1_000])
def test_each_pair_is_emitted_exactly_once_with_skewed_prefixes(
    spark, monkeypatch, max_crowds
):
    monkeypatch.setattr(prefixes, "CROWDED_PREFIX", 4)
    monkeypatch.setattr(prefixes, "_MAX_CROWDS", max_crowds)
    rng = random.Random(1)

    def generate_keys():
        short_keys = [
            "".join(rng.choices("A🚗 ", k=rng.randrange(1, 8))) for _ in range(120)
        ]
        return [None, *short_keys, *("B" * 254 + key for key in short_keys[:20])]

    assert_finds_all_pairs(spark, generate_keys(), generate_keys())
