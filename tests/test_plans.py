"""Tests for staging, joins, ranking and graph algorithms."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, repeat

from namesake.plans import graph, joins, staging
from namesake.plans.ranking import with_previous_non_null
from tests.support.compare import assert_same_rows, frame, get_physical_plan
from tests.support.settings import session_settings


def test_balanced_join_broadcasts_only_below_size_threshold(spark, monkeypatch):
    left_df = spark.range(10)
    wide_df = spark.range(10).withColumn("texts", array(repeat(lit("x"), 1000)))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 5_000)
    assert "Broadcast" in get_physical_plan(
        joins.balanced_join(left_df, wide_df.select("id"), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        joins.balanced_join(left_df, wide_df, "id")
    )


def test_staging_uses_checkpoint_dir_and_cleans_up_on_scope_exit(spark, tmp_path):
    (tmp_path / "not ours").touch()
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            with staging.scratch_scope(spark):
                staged = staging.stage(spark.range(5), total=F.sum("id"))
                files = [
                    Path(uri.removeprefix("file:")) for uri in staged.frame.inputFiles()
                ]
                assert files and all(file.is_relative_to(tmp_path) for file in files)
    assert (staged.n_rows, staged.measures) == (5, {"total": 10})
    assert [path.name for path in tmp_path.iterdir()] == ["not ours"]


def test_previous_non_null_propagates_across_range_partitions(spark):
    rows = [("hot", n, n if n % 70 == 5 else None) for n in range(200)] + [
        ("other", 0, None)
    ]
    expected = [
        (
            key,
            n,
            value,
            max((v for k, m, v in rows if k == key and m < n and v), default=None),
        )
        for key, n, value in rows
    ]
    df = frame(spark, rows, "key string, n int, value int")
    assert_same_rows(
        with_previous_non_null(df, "key", ["n"], "value", "before"), expected
    )


@pytest.mark.parametrize("edges_per_task", [1000, 5], ids=["within_tasks", "by_layers"])
def test_find_nearest_seeds_returns_min_and_max_seed_on_ties(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(graph, "EDGES_PER_TASK", edges_per_task)
    edges_df = frame(
        spark, ["ab", "cb", "cd", "de", "cf", "xy", "ab"], "one string, other string"
    )
    seeds_df = frame(spark, "aez", "node string")
    actual_df = graph.find_nearest_seeds(seeds_df, edges_df)
    expected_hops = {
        "aaa": 0,
        "eee": 0,
        "zzz": 0,
        "baa": 1,
        "dee": 1,
        "cae": 2,
        "fae": 3,
    }
    assert_same_rows(actual_df, [(*nodes, n) for nodes, n in expected_hops.items()])


def test_find_chain_ends_resolves_chains_and_returns_null_for_cycles(spark):
    chain = [(n, n + 1) for n in range(100)] + [(100, None)]
    cycles = [(200, 201), (201, 202), (202, 203), (203, 201), (300, 301), (301, 300)]
    actual_df = graph.find_chain_ends(
        frame(spark, chain + cycles, "node int, successor int")
    )
    expected = [(n, 100, 100 - n) for n, _ in chain] + [
        (n, None, None) for n, _ in cycles
    ]
    assert_same_rows(actual_df, expected)
