"""Equi-joins that keep tasks balanced when join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    xxhash64,
)

from namesake.plans.layout import repartition_across_cores, task_count
from namesake.plans.staging import StagedTable, materialize, stage

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
# A key that would produce more row pairs than this is split into tiles of about this size.
PAIRS_PER_TILE = 1_000_000
# Per-key tile limit. More tiles would only replicate more rows without improving task balance.
_TILES_PER_TASK = 8
# Tile limit across all hot keys, so replication scales with input rows rather than output pairs.
_ALL_TILES_PER_TASK = 32
# Caps the broadcast list of hot keys. Only the heaviest are salted; the rest are joined as is.
MAX_TILED_KEYS = 500_000
# The sampling rate is set to draw this many rows per side of a square tile.
_SAMPLES_PER_TILE_SIDE = 10
_HASH_ROW_BYTES = 16


def balanced_join(
    left: DataFrame,
    right: DataFrame | StagedTable,
    on: str | Sequence[str],
    how: str = "inner",
    left_like: DataFrame | None = None,
) -> DataFrame:
    """Run a skew-safe equivalent of `left.join(right, on, how)`.

    `right` is measured first. If it is small it is broadcast, and `left` is not shuffled. Otherwise
    both sides are shuffled, and hot keys found by sampling are salted into tiles. Sampling costs a
    pass over `left`, or over `left_like`, a cheaper table with a similar key distribution.

    `how` is `inner`, `left`, `semi` or `anti`; for the last two, keys must be unique in `right`.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    staged_right = right if isinstance(right, StagedTable) else stage(right)
    if fits_broadcast(staged_right):
        return left.join(broadcast(staged_right.frame), join_keys, how)
    non_null_right = staged_right.frame.dropna(subset=join_keys)
    grids = stage(
        _plan_hot_key_grids(
            left if left_like is None else left_like, non_null_right, join_keys
        )
    )
    if not grids.n_rows:
        return shuffle_join(left, non_null_right, join_keys, how)
    return _tiled_join(left, non_null_right, grids.frame, join_keys, how)


def stage_for_join(left: DataFrame, right: StagedTable) -> DataFrame:
    """Materialize an expensive `left` if its `balanced_join` to `right` would compute it twice."""
    return left if fits_broadcast(right) else materialize(left)


def prefilter_by_key(left: DataFrame, right: StagedTable, key: str) -> DataFrame:
    """Drop most rows of `left` whose `key` is not in `right`, without a shuffle.

    Key hashes can often be broadcast when `right` cannot. If not, `left` is returned unchanged.
    """
    hashes = right.select(xxhash64(key).alias("_key_hash"))
    if not fits_broadcast(replace(hashes, n_bytes=_HASH_ROW_BYTES * right.n_rows)):
        return left
    return left.join(broadcast(hashes.frame), xxhash64(key) == col("_key_hash"), "semi")


def fits_broadcast(table: StagedTable) -> bool:
    """Return whether the table is small enough to broadcast and broadcast joins are enabled."""
    threshold = table.frame.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    )
    return table.n_bytes <= MAX_BROADCAST_BYTES and not threshold.startswith("-")


def shuffle_join(
    left: DataFrame, right: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join across all cores, for inputs with unreliable size estimates."""
    return repartition_across_cores(left, *on).join(
        repartition_across_cores(right, *on).hint("merge"), on, how
    )


def estimate_block_sizes(
    left: DataFrame, right: DataFrame, block_key: Column, sample_interval: int
) -> DataFrame:
    """Estimate the row counts `n_left` and `n_right` for each value of `block_key`.

    Rows are sampled at a rate of `1 / sample_interval`.
    """
    block_key = block_key.alias("block")
    combined = left.select(block_key, expr("true AS is_left")).union(
        right.select(block_key, lit(False))
    )
    return (
        combined.sample(1 / sample_interval, seed=0)
        .groupBy("block")
        .agg(
            expr(f"{sample_interval} * count_if(is_left) AS n_left"),
            expr(f"{sample_interval} * count_if(NOT is_left) AS n_right"),
        )
    )


def _tiled_join(
    left: DataFrame, right: DataFrame, grids: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Join with each hot key salted over a grid: `left` by grid row, `right` by grid column.

    Each side is replicated along the other dimension, so every pair is joined in exactly one tile.
    """
    salted_left = _salt_and_replicate(left, grids, on, own="_row", other="_column")
    salted_right = _salt_and_replicate(right, grids, on, own="_column", other="_row")
    salted_right = salted_right.drop("_rows", "_columns").withColumn("_met", lit(True))
    joined = shuffle_join(salted_left, salted_right, [*on, "_row", "_column"], how)
    if how == "left":
        # A key with multiple grid columns has matches, even if one of its tiles has no right rows.
        joined = joined.filter("_met OR _columns = 1")
    return joined.drop("_row", "_column", "_rows", "_columns", "_met")


def _plan_hot_key_grids(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Compute the grid dimensions, `_rows` and `_columns`, for each hot `_key_hash`."""
    sample_interval = math.ceil(math.sqrt(PAIRS_PER_TILE) / _SAMPLES_PER_TILE_SIDE)
    # A key that the sample missed on one side may still have a few rows there.
    n_left, n_right = (
        greatest(n, lit(math.sqrt(sample_interval))) for n in ("n_left", "n_right")
    )
    n_pairs = n_left * n_right
    # This unpartitioned window only processes the `MAX_TILED_KEYS` heaviest keys.
    total_pairs = F.sum(n_pairs).over(Window.partitionBy())
    pairs_per_wave = greatest(
        n_pairs / _TILES_PER_TASK, total_pairs / _ALL_TILES_PER_TASK
    )
    tile_size = greatest(
        lit(PAIRS_PER_TILE), pairs_per_wave / task_count(left.sparkSession)
    )

    def count_tiles(own: Column, other: Column) -> Column:
        """Count the tiles along one side. Tiles are square unless the other side is too small."""
        return ceil(own / greatest(sqrt(tile_size), tile_size / other))

    return (
        estimate_block_sizes(left, right, xxhash64(*on), sample_interval)
        .filter(n_pairs > PAIRS_PER_TILE)
        .orderBy(n_pairs.desc(), "block")
        .limit(MAX_TILED_KEYS)
        .select(
            col("block").alias("_key_hash"),
            count_tiles(n_left, n_right).alias("_rows"),
            count_tiles(n_right, n_left).alias("_columns"),
        )
    )


def _salt_and_replicate(
    df: DataFrame, grids: DataFrame, on: list[str], own: str, other: str
) -> DataFrame:
    # The salt is deterministic across task retries. The partition id spreads out duplicate rows.
    salt = xxhash64(spark_partition_id(), *df.columns)
    return (
        df.withColumns({"_key_hash": xxhash64(*on), own: salt})
        .join(broadcast(grids), "_key_hash", "left")
        .fillna(1, ["_rows", "_columns"])
        .withColumn(own, pmod(own, f"{own}s") + 1)
        .withColumn(other, explode(sequence(lit(1), f"{other}s")))
        .drop("_key_hash")
    )
