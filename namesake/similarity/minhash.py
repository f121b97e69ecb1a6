"""Approximate search for keys with similar trigrams, using MinHash LSH (Broder, 1997)."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    explode,
    monotonically_increasing_id,
    transform,
    xxhash64,
)

from namesake.functions.names import trigram_set
from namesake.functions.scores import min_wide_difference
from namesake.plans.joins import balanced_join, stage_for_join
from namesake.plans.layout import register_module_by_value, repartition_across_cores
from namesake.plans.staging import StagedTable, stage
from namesake.similarity.sets import (
    as_side,
    describe_sets,
    may_be_similar,
    verify_candidates,
)

register_module_by_value(__name__)


def find_similar_keys_lsh(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    recall: float = 0.97,
    hashes_per_band: int = 5,
) -> DataFrame:
    """Find pairs of distinct `key` values with a trigram similarity of at least `threshold`.

    Returns `left_key`, `right_key` and the exact `similarity`, so there are no false positives. A
    pair at the threshold is found with probability `recall`, and more similar pairs with higher
    probability. The hash functions are fixed, so results are deterministic. More hashes per band
    give fewer false candidates but require more bands, which pays off on larger inputs.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("The threshold and the recall must lie between 0 and 1.")
    n_bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**hashes_per_band))

    @arrow_udf("array<bigint>")
    def hash_bands(hashed_sets: pa.Array) -> pa.Array:
        return _compute_band_hashes(hashed_sets, n_bands, hashes_per_band)

    def assign_buckets(keys: DataFrame, side: str) -> DataFrame:
        hashes = transform("elements", lambda trigram: xxhash64(trigram))
        return (
            describe_sets(keys, trigram_set)
            .withColumn("size", array_size("elements"))
            .select(
                *as_side(side, "id", "bits", "size"),
                explode(hash_bands(hashes)).alias("bucket"),
            )
        )

    # Each key has one row per band, and similar keys collide in most bands. Carry numeric IDs
    # instead of the key strings until the pairs are deduplicated.
    sides = {"left": _assign_key_ids(left), "right": _assign_key_ids(right)}
    index = stage(assign_buckets(sides["right"].frame, "right"))
    pairs = (
        balanced_join(assign_buckets(sides["left"].frame, "left"), index, "bucket")
        .filter(
            may_be_similar(threshold) & may_be_similar(threshold, min_wide_difference)
        )
        .select("left_id", "right_id", "left_size", "right_size")
        .distinct()
    )
    for side, keys in sides.items():
        key_lookup = keys.select(*as_side(side, "id", "key"))
        pairs = balanced_join(
            stage_for_join(pairs, key_lookup), key_lookup, f"{side}_id"
        )
    return verify_candidates(
        repartition_across_cores(pairs, "left_id", "right_id"), trigram_set, threshold
    )


def _assign_key_ids(keys: DataFrame) -> StagedTable:
    return stage(keys.select("key", monotonically_increasing_id().alias("id")))


def _compute_band_hashes(
    hashed_sets: pa.ListArray, n_bands: int, hashes_per_band: int
) -> pa.ListArray:
    """Compute one hash per band for each non-empty set of 64-bit hashes."""
    values = hashed_sets.flatten().to_numpy()
    offsets = hashed_sets.offsets.to_numpy()
    starts = offsets[:-1] - offsets[0]
    multipliers = (
        np.random.RandomState(0).randint(2**63, size=(n_bands, hashes_per_band)) | 1
    )
    band_hashes = np.zeros((len(starts), n_bands), dtype=np.int64)
    for band, factors in enumerate(multipliers):
        band_hashes[:, band] = sum(
            np.minimum.reduceat(values * factor, starts) for factor in factors
        )
    return pa.ListArray.from_arrays(
        np.arange(0, band_hashes.size + 1, n_bands), band_hashes.ravel()
    )
