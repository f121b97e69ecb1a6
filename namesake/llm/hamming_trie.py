"""Hamming-distance self-join of 64-bit fingerprints using binary tries.

Trie nodes are traversed in pairs. A pair is pruned as soon as the Hamming distance between its
prefixes exceeds `max_distance`; the remaining leaf pairs become edges.

Nothing can be pruned near the root, so the top levels are skipped. The bits are split into
`max_distance + k` blocks, of which matching fingerprints share at least `k`. One trie is built for
each combination of `k` blocks, using those blocks as an exact-match prefix. Spark distributes the
subtries across tasks and splits any node pairs that are too large for a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, expr, greatest, least, struct

from namesake.plans.graph import label_local_components
from namesake.plans.joins import balanced_join
from namesake.plans.layout import repartition_across_cores
from namesake.plans.staging import StagedTable, materialize, stage

BITS = 64
MAX_DISTANCE = 15
# Node pairs with more fingerprints than this are split across the cluster.
FINGERPRINTS_PER_PAIR = 16_384
# Prefix blocks are added until the expected number of fingerprints per subtrie is at most this.
EXPECTED_SUBTRIE = 256

_MAX_LEADING_BLOCKS = 4
_BITS_PER_DESCENT = 4
_PAIRS_PER_STEP = 1 << 17


def find_hamming_edges(fingerprints: StagedTable, max_distance: int) -> DataFrame:
    """Return edges (`one`, `other`) with the same connectivity as all pairs within `max_distance`.

    `fingerprints` must have a distinct `fingerprint` per row. Each task returns a spanning forest
    of its matches, so a cluster of near-duplicates produces roughly one edge per member.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"The distance lies between 0 and {MAX_DISTANCE}: {max_distance}"
        )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_node_pair(batches):
            yield _find_batch_edges(batch, max_distance)

    members = _split_large_node_pairs(
        _subtrie_members(fingerprints, max_distance), max_distance
    )
    return (
        repartition_across_cores(
            members.select(_node_pair(), "key", "fingerprint"), "pair"
        )
        .sortWithinPartitions("pair", col("key") < 0, "key")
        .mapInArrow(find_partition_edges, "one bigint, other bigint")
    )


def _subtrie_members(fingerprints: StagedTable, max_distance: int) -> DataFrame:
    """Return one row per trie and fingerprint, pairing its node at `depth` with itself.

    `key` is the fingerprint's path in that trie.
    """
    n_prefix_blocks = next(
        (
            k
            for k in range(1, _MAX_LEADING_BLOCKS)
            if fingerprints.n_rows
            <= EXPECTED_SUBTRIE << (BITS * k // (max_distance + k))
        ),
        _MAX_LEADING_BLOCKS,
    )
    n_blocks = max_distance + n_prefix_blocks
    blocks = list(pairwise(BITS * i // n_blocks for i in range(n_blocks + 1)))
    trie_exprs = []
    for trie_id, prefix in enumerate(combinations(blocks, n_prefix_blocks)):
        key_sql = _permute_blocks_sql(
            [*prefix, *(block for block in blocks if block not in prefix)]
        )
        depth = sum(end - start for start, end in prefix)
        trie_exprs.append(
            f"named_struct('trie', {trie_id}, 'depth', {depth}, 'key', {key_sql})"
        )
    return fingerprints.frame.selectExpr(
        "fingerprint", f"inline(array({', '.join(trie_exprs)}))"
    ).withColumn("partner", _node_prefix())


def _permute_blocks_sql(blocks: list[tuple[int, int]]) -> str:
    """Build SQL that reorders the fingerprint's bit blocks. Bit 0 is the most significant."""
    parts, bit_offset = [], 0
    for start, end in blocks:
        bit_offset += end - start
        block = f"shiftrightunsigned(shiftleft(fingerprint, {start}), {BITS - (end - start)})"
        parts.append(f"shiftleft({block}, {BITS - bit_offset})")
    return " | ".join(parts)


def _node_prefix() -> Column:
    return expr(f"shiftrightunsigned(key, {BITS} - depth)")


def _node_pair() -> Column:
    low = least(_node_prefix(), "partner")
    high = greatest(_node_prefix(), "partner")
    return struct("trie", "depth", low.alias("low"), high.alias("high")).alias("pair")


def _split_large_node_pairs(members: DataFrame, max_distance: int) -> DataFrame:
    """Split oversized node pairs into descendant pairs until all are within the size limit.

    Each row is a fingerprint under one node of a pair; `partner` is the other node's prefix.
    """
    small_pair_dfs = []
    while True:
        paired = members.select("*", _node_pair())
        pair_stats = paired.groupBy("pair").agg(
            count("*").alias("size"),
            F.min(_node_prefix()).alias("low"),
            F.max(_node_prefix()).alias("high"),
        )
        large_pairs = stage(
            pair_stats.filter(col("size") > FINGERPRINTS_PER_PAIR).selectExpr(
                "pair", "low = pair.low AND high = pair.high AS both_exist"
            )
        )
        if not large_pairs.n_rows:
            return reduce(DataFrame.unionByName, small_pair_dfs, members)
        small_pair_dfs.append(
            balanced_join(paired, large_pairs.select("pair"), "pair", "anti").drop(
                "pair"
            )
        )
        members_to_split = balanced_join(
            paired, large_pairs.frame.filter("both_exist"), "pair", "semi"
        )
        members = materialize(_descend(members_to_split, max_distance))


def _descend(members: DataFrame, max_distance: int) -> DataFrame:
    step = f"least({_BITS_PER_DESCENT}, {BITS} - depth)"
    paths = f"sequence(0, shiftleft(1, {step}) - 1)"
    children = f"transform({paths}, path -> shiftleft(partner, {step}) | path)"
    return members.selectExpr(
        "fingerprint",
        "trie",
        f"depth + {step} AS depth",
        "key",
        f"explode({children}) AS partner",
    ).filter(bit_count(_node_prefix().bitwiseXOR(col("partner"))) <= max_distance)


def _rebatch_by_node_pair(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no node pair crosses a batch boundary."""
    buffered = []
    for batch in batches:
        combined = pa.concat_batches([*buffered, batch])
        last_pair_start = np.flatnonzero(_pair_start_mask(combined))[-1]
        if last_pair_start:
            yield combined[:last_pair_start]
        buffered = [combined[last_pair_start:]]
    yield from buffered


def _pair_start_mask(batch: pa.RecordBatch) -> np.ndarray:
    fields = np.stack([field.to_numpy() for field in batch["pair"].flatten()])
    return np.append(True, (fields[:, 1:] != fields[:, :-1]).any(axis=0))


def _find_batch_edges(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    keys = batch["key"].to_numpy().view(np.uint64)
    _, depth, low, high = (field.to_numpy() for field in batch["pair"].flatten())
    prefixes = keys >> (BITS - depth).astype(np.uint64)
    is_pair_start = _pair_start_mask(batch)
    starts = np.flatnonzero(
        is_pair_start | np.append(True, prefixes[1:] != prefixes[:-1])
    )

    # Pair each root with itself, or with the previous root if that is the other node of its pair.
    self_paired = np.flatnonzero((low == high)[starts])
    right_roots = np.flatnonzero(~is_pair_start[starts])
    root_pairs = np.stack(
        [np.append(self_paired, right_roots - 1), np.append(self_paired, right_roots)]
    )
    components = _TrieForest.of(keys, starts).connect(root_pairs, max_distance)
    source_indices = np.flatnonzero(components != np.arange(len(keys)))
    fingerprints = batch["fingerprint"]
    return pa.record_batch(
        {
            "one": fingerprints.take(source_indices),
            "other": fingerprints.take(components[source_indices]),
        }
    )


@dataclass(frozen=True)
class _TrieForest:
    """Path-compressed binary tries over sorted keys, stored as arrays with one element per node."""

    keys: np.ndarray
    # A node covers the keys from `first` to `last`, which differ only in the lowest `height` bits.
    first: np.ndarray
    last: np.ndarray
    height: np.ndarray
    # Index of the left (0-bit) child. The right (1-bit) child is at the next index.
    child: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, starts: np.ndarray) -> _TrieForest:
        """Build one trie per run of keys. The roots are stored first, in run order."""
        # A node splits at the only pair of adjacent keys that differ in its highest varying bit.
        branches = np.sort(
            _bit_length(keys[:-1] ^ keys[1:]) * len(keys) + np.arange(len(keys) - 1)
        )
        first = starts
        last = np.append(starts[1:], len(keys)) - 1
        levels, n_nodes = [], 0
        while len(first):
            height = _bit_length(keys[first] ^ keys[last])
            is_internal = height > 0
            n_nodes += len(first)
            levels.append(
                (first, last, height, n_nodes + 2 * (np.cumsum(is_internal) - 1))
            )
            search_keys = (height * len(keys) + first)[is_internal]
            splits = branches[np.searchsorted(branches, search_keys)] % len(keys)
            first = np.column_stack([first[is_internal], splits + 1]).ravel()
            last = np.column_stack([splits, last[is_internal]]).ravel()
        return cls(keys, *map(np.concatenate, zip(*levels)))

    def connect(self, root_pairs: np.ndarray, max_distance: int) -> np.ndarray:
        """Traverse root pairs and label each key with the lowest index in its connected component.

        The traversal is depth-first, in bounded batches. It also prunes pairs whose keys are all in
        the same component already, so it visits only a few of the pairs in a dense cluster.
        """
        components = run_ids = np.arange(len(self.keys))
        stack = [root_pairs]
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > _PAIRS_PER_STEP:
                stack.extend(np.array_split(pairs, 2, axis=1))
                continue
            suffix_bits = self.height[pairs].max(axis=0)
            one, other = self.keys[self.first[pairs]]
            is_candidate = (
                np.bitwise_count((one ^ other) >> suffix_bits.astype(np.uint64))
                <= max_distance
            )

            edges = self.first[pairs[:, is_candidate & (suffix_bits == 0)]]
            if (components[edges[0]] != components[edges[1]]).any():
                components = label_local_components(len(components), components[edges])[
                    components
                ]
                run_ids = np.cumsum(np.append(0, components[1:] != components[:-1]))

            pairs = pairs[:, is_candidate & (suffix_bits > 0)]
            first, last = self.first[pairs], self.last[pairs]
            is_connected = (run_ids[first] == run_ids[last]).all(axis=0) & np.equal(
                *components[first]
            )
            if not is_connected.all():
                stack.append(self._children(*pairs[:, ~is_connected]))
        return components

    def _children(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Return child pairs by expanding the taller node, or both sides of a self-pair."""
        left = self.child[one[one == other]]
        self_pair_children = [(left, left), (left, left + 1), (left + 1, left + 1)]
        one, other = one[one != other], other[one != other]
        taller = np.where(self.height[one] >= self.height[other], one, other)
        shorter = one + other - taller
        left = self.child[taller]
        return np.concatenate(
            [*self_pair_children, (left, shorter), (left + 1, shorter)], axis=1
        )


def _bit_length(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | (values >> shift)
    return np.bitwise_count(values).astype(np.int64)
