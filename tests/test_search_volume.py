"""Tests for shuffle, write and comparison volume in similarity searches. All keys are synthetic."""

import math
import random
import string
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from namesake.functions.bounds import char_count_bitmap, min_missing_chars
from namesake.functions.scores import set_fingerprint, min_symmetric_difference
from namesake.operators.cascade import Cascade
from namesake.plans import graph, joins
from namesake.plans.staging import stage
from namesake.similarity import minhash
from namesake.similarity.tokens import TokenIndex
from tests.support import brute_force
from tests.support.compare import assert_same_rows, frame
from tests.support.settings import session_settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def keys(spark, values, column="key"):
    return frame(spark, zip(values), f"{column} string")


def generate_random_words(n, seed, alphabet=string.ascii_uppercase, length=12):
    rng = random.Random(seed)
    return sorted({"".join(rng.choices(alphabet, k=length)) for _ in range(n)})


@pytest.fixture
def moved(spark, monkeypatch):
    """Record the row count of every DataFrame that is repartitioned or written to Parquet."""
    row_counts = []
    dataframe_cls = type(spark.range(0))
    original_repartition = dataframe_cls.repartition
    original_write = DataFrameWriter.parquet

    def count_and_repartition(df, *args):
        row_counts.append(df.count())
        return original_repartition(df, *args)

    def write_and_count(writer, path):
        original_write(writer, path)
        row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(dataframe_cls, "repartition", count_and_repartition)
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return row_counts


def test_sparsify_edges_preserves_components_under_low_memory_limit(spark, monkeypatch):
    monkeypatch.setattr(graph, "THINNING_BYTES", 1_000)
    edges_df = spark.range(0, 25_000, 1, 1).selectExpr(
        "string(id) AS a", "string(id + 5) AS b"
    )
    components_df = graph.with_component(
        edges_df.select("a"), "a", graph.sparsify_edges(edges_df)
    )
    actual = (
        components_df.groupBy("component")
        .agg(expr("collect_set(int(a) % 5)"))
        .collect()
    )
    assert sorted(row[1] for row in actual) == [[n] for n in range(5)]


def generate_varied_keys(n, seed, suffix):
    """Generate keys of varying length and word count that share a first letter and suffix."""
    rng = random.Random(seed)

    def make_word():
        return "".join(rng.choices(string.ascii_uppercase, k=rng.randrange(4, 12)))

    return sorted(
        {
            f"A{' '.join(make_word() for _ in range(1 + k % 4))} {suffix}"
            for k in range(n)
        }
    )


def test_finds_best_weak_pairs_without_exploding_keys_by_shape(spark, moved):
    source = generate_varied_keys(80, 1, "BAY")
    registry = generate_varied_keys(300, 2, "BAY")
    with session_settings(spark, NO_BROADCAST):
        index = TokenIndex(keys(spark, registry, "registry_key"))
        moved.clear()
        actual = index.leading(keys(spark, source, "source_key"), 1).collect()
    for key in source[::8]:
        candidates = [
            other for other in registry if brute_force.is_fuzzy_pair(key, other)
        ]
        max_score = max(brute_force.fuzzy_score(key, other) for other in candidates)
        assert max(
            row.score for row in actual if row.source_key == key
        ) == pytest.approx(max_score)
    assert max(moved) <= sum(len(key.split()) for key in registry)


def test_min_missing_chars_never_overestimates(spark):
    texts = ["A", "AB", "BANANA", "A" * 9, "AB" * 6, "É🚗 1", "Q_ 🚗🚗", "ZZZZZ Y"]
    df = frame(spark, [(a, b) for a in texts for b in texts], "a string, b string")
    df = df.withColumns(
        {"one": char_count_bitmap("a"), "other": char_count_bitmap("b")}
    )
    lower_bound = min_missing_chars("one", "other", F.length("a") - F.length("b"))
    actual = {(a, b): n for a, b, n in df.select("a", "b", lower_bound).collect()}
    assert all(n <= (Counter(a) - Counter(b)).total() for (a, b), n in actual.items())
    assert (actual["AB" * 6, "BANANA"], actual["ZZZZZ Y", "AB" * 6]) == (8, 7)


def test_min_symmetric_difference_is_unaffected_by_shared_elements(spark):
    left = generate_random_words(12, 1)
    right = generate_random_words(12, 2)
    shared = generate_random_words(300, 3)
    set_pairs = [(left, right), (left + shared, right + shared)]
    df = frame(spark, set_pairs, "a array<string>, b array<string>")
    fingerprints_df = df.withColumns(
        {"a": set_fingerprint("a"), "b": set_fingerprint("b")}
    )
    disjoint_bound, overlap_bound = (
        row[0]
        for row in fingerprints_df.select(min_symmetric_difference("a", "b")).collect()
    )
    assert 12 < disjoint_bound == overlap_bound <= 24


def make_names_df(spark, values, side):
    return frame(spark, zip(values, values), f"{side}_name string, {side}_key string")


def test_minhash_does_not_replicate_keys_per_band(spark, monkeypatch):
    join_input_bytes = []

    def measure_and_join(left_df, staged_right, on):
        join_input_bytes.extend([stage(left_df).n_bytes, staged_right.n_bytes])
        return joins.balanced_join(left_df, staged_right, on)

    monkeypatch.setattr(minhash, "balanced_join", measure_and_join)
    texts = generate_random_words(10, 1, length=5_000)
    actual_df = minhash.find_similar_keys_lsh(
        keys(spark, texts), keys(spark, texts), 0.6
    )
    assert_same_rows(actual_df, [(text, text, 1.0) for text in texts])
    assert max(join_input_bytes) < 5 * sum(map(len, texts))


def test_top_k_search_does_not_materialize_lower_scoring_pairs(spark, moved):
    texts = [
        f"A{word} TITLE AND ESCROW" for word in generate_random_words(300, 1, length=6)
    ]
    index = TokenIndex(keys(spark, texts, "registry_key"))
    actual_df = index.strongest(keys(spark, texts, "source_key"), 300)
    assert_same_rows(actual_df, [(text, text, 1.0) for text in texts])
    assert max(moved) <= 4 * 300


def test_fuzzy_pairs_attaches_names_without_repartitioning_or_writing_pairs(
    spark, moved
):
    source = [(key.lower(), key) for key in generate_varied_keys(30, 1, "BAY")]
    source += [(f"spelling {n}", "AÉ1 BAY") for n in range(100)]
    registry = [(key.lower(), key) for key in generate_varied_keys(300, 2, "BAY")]
    registry += [(f"{name} co", key) for name, key in registry[::10]]
    with session_settings(spark, NO_BROADCAST):
        cascade = Cascade(
            frame(spark, registry, "registry_name string, registry_key string")
        )
        actual_df = cascade.fuzzy_pairs(
            frame(spark, source, "source_name string, source_key string")
        )
        assert_same_rows(
            actual_df,
            [
                (
                    name,
                    registry_name,
                    brute_force.fuzzy_score(key, registry_key),
                    "FUZZY",
                )
                for name, key in source
                for registry_name, registry_key in registry
                if brute_force.is_fuzzy_pair(key, registry_key)
            ],
        )
    assert max(moved) <= sum(len(key.split()) for _, key in source + registry)
