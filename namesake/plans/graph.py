"""Graph algorithms on DataFrames. Every iteration is staged, so results survive executor loss."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, sha2, substring, unhex

from namesake.plans.joins import balanced_join, stage_for_join
from namesake.plans.layout import register_module_by_value
from namesake.plans.staging import StagedTable, materialize, stage

register_module_by_value(__name__)

# The number of edges that one task holds in memory.
EDGES_PER_TASK = 1_000_000
# The number of bytes of edges that a task buffers before sparsifying them.
THINNING_BYTES = 64 * 1024 * 1024

_NEAREST_SEEDS_SCHEMA = "node string, lowest_seed string, highest_seed string, hops int"


@dataclass(frozen=True)
class DenseGroups:
    """Dense subgraphs with too many edges to materialize."""

    # One column of distinct nodes.
    nodes: DataFrame
    # Returns the (source, target) edges from one set of distinct nodes to another.
    links: Callable[[DataFrame, DataFrame], DataFrame]


def with_component(df: DataFrame, node: Column | str, edges: DataFrame) -> DataFrame:
    """Add `component`, an opaque id for each node's connected component.

    `edges` is undirected and has two string columns. Each iteration contracts every partition's
    local components to single nodes, then connects those that share a node. Ids are hashes, so
    their order is random and the number of iterations is logarithmic in the number of nodes,
    regardless of graph diameter.
    """
    src, dst = edges.columns
    staged_edges = stage(_symmetrize_edges(edges.select(_node_id(src), _node_id(dst))))
    n_tasks = _task_count(staged_edges, all_cores=True)
    labelled = df.withColumn("component", _node_id(node))
    while staged_edges.n_rows:
        # Range partitioning on both endpoints colocates a node's edges but splits those of a hub.
        local_components = materialize(
            staged_edges.frame.repartitionByRange(
                n_tasks, "node", "neighbour"
            ).mapInArrow(_contract_partition, "component binary, piece binary")
        )
        parents = stage(
            local_components.groupBy("component").agg(F.min("piece").alias("parent"))
        )
        labelled = (
            balanced_join(
                stage_for_join(labelled, parents), parents, "component", "left"
            )
            .withColumn("component", coalesce("parent", "component"))
            .drop("parent")
        )
        if n_tasks == 1:
            break
        overlaps = balanced_join(local_components, parents, "component").filter(
            "piece != parent"
        )
        staged_edges = stage(
            _symmetrize_edges(overlaps.select("piece", "parent")).distinct()
        )
        n_tasks = _task_count(staged_edges, all_cores=False)
    return labelled


def sparsify_edges(edges: DataFrame) -> DataFrame:
    """Reduce edges to about one per node in each partition while preserving connectivity.

    `edges` has two string columns. This runs map-side, without a shuffle.
    """
    return edges.mapInArrow(_sparsify_partition, edges.schema)


def find_nearest_seeds(
    seeds: DataFrame, edges: DataFrame, dense_groups: DenseGroups | None = None
) -> DataFrame:
    """Run a multi-source breadth-first search from `seeds` over undirected edges.

    Returns `node`, `lowest_seed`, `highest_seed` and `hops` for every reachable node. The two seeds
    are the minimum and maximum of those at the shortest distance. `seeds` has one string column of
    distinct nodes.

    Components that fit in a task are searched locally, regardless of depth. Larger ones, and those
    that overlap `dense_groups`, use a distributed search that takes one iteration per hop. Within
    dense groups, each iteration generates only the edges from the frontier to unvisited nodes.
    """
    edges = materialize(edges)
    # Seeds are encoded as rows with a null neighbour.
    edges_and_seeds = _symmetrize_edges(edges).unionByName(
        seeds.toDF("node"), allowMissingColumns=True
    )
    labelled = stage(with_component(edges_and_seeds, "node", edges))
    component_sizes = labelled.frame.groupBy("component").count()
    large_ids = component_sizes.filter(F.col("count") > EDGES_PER_TASK).select(
        "component"
    )
    if dense_groups:
        dense_rows = balanced_join(
            labelled.frame, dense_groups.nodes.toDF("node"), "node", "semi"
        )
        large_ids = large_ids.union(dense_rows.select("component")).distinct()
    large_components = stage(large_ids)

    local_rows = balanced_join(labelled.frame, large_components, "component", "anti")
    local_results = (
        local_rows.repartition(_task_count(labelled, all_cores=True), "component")
        .select("node", "neighbour")
        .mapInArrow(_search_partition, _NEAREST_SEEDS_SCHEMA)
    )
    if not large_components.n_rows:
        return local_results
    distributed_rows = materialize(
        balanced_join(labelled.frame, large_components, "component", "semi")
    )
    return local_results.unionByName(
        _breadth_first_search(distributed_rows, dense_groups)
    )


def find_chain_ends(successors: DataFrame) -> DataFrame:
    """Find the end of each node's successor chain by pointer jumping.

    `successors` has a distinct `node` and its `successor`, which is another node or null. Returns
    `node`, `last` and `hops`; the last two are null for nodes in a cycle or leading into one.
    """
    n_open = expr("count_if(NOT ended)")
    state = stage(
        successors.selectExpr(
            "node",
            "coalesce(successor, node) AS last",
            "int(successor IS NOT NULL) AS hops",
            "successor IS NULL AS ended",
        ),
        n_open=n_open,
    )
    previous_n_open = None
    # Each iteration resolves at least one node as long as any acyclic chain is unresolved.
    while state.measures["n_open"] not in (0, previous_n_open):
        previous_n_open = state.measures["n_open"]
        pointers = state.select(
            expr("node AS last"), expr("struct(last, hops, ended) AS ahead")
        )
        state = stage(
            balanced_join(state.frame, pointers, "last").selectExpr(
                "node", "ahead.last", "hops + ahead.hops AS hops", "ahead.ended"
            ),
            n_open=n_open,
        )
    return state.frame.selectExpr(
        "node", "IF(ended, last, NULL) AS last", "IF(ended, hops, NULL) AS hops"
    )


def label_local_components(n_nodes: int, endpoints: np.ndarray) -> np.ndarray:
    """Label each node of an in-memory graph with the lowest index in its connected component.

    `endpoints` has shape (2, n_edges).
    """
    labels = np.arange(n_nodes)
    while endpoints.size:
        np.minimum.at(labels, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
        endpoints = labels[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return labels


def _node_id(node: Column | str) -> Column:
    return unhex(substring(sha2(node, 256), 1, 32))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("a", "b").selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")


def _task_count(edges: StagedTable, all_cores: bool) -> int:
    n_cores = edges.frame.sparkSession.sparkContext.defaultParallelism
    return max(n_cores if all_cores else 1, math.ceil(edges.n_rows / EDGES_PER_TASK))


def _breadth_first_search(
    edges_and_seeds: DataFrame, dense_groups: DenseGroups | None
) -> DataFrame:
    seeds = edges_and_seeds.filter("neighbour IS NULL").selectExpr(
        "node", "node AS lowest_seed", "node AS highest_seed", "0 AS hops"
    )
    layers = [stage(seeds)]
    unvisited = dense_groups.nodes.toDF("node") if dense_groups else None
    while layers[-1].n_rows:
        edges = edges_and_seeds.select("node", "neighbour").dropna()
        frontier = layers[-1].frame.select("node")
        if unvisited is not None:
            unvisited = materialize(unvisited.join(frontier, "node", "anti"))
            edges = edges.union(
                stage_for_join(dense_groups.links(frontier, unvisited), layers[-1])
            )
        neighbours = balanced_join(edges, layers[-1], "node").selectExpr(
            "neighbour AS node", "lowest_seed", "highest_seed", "hops + 1 AS hops"
        )
        # Edges are undirected, so a frontier neighbour is unvisited or in the last two layers.
        merged = (
            reduce(
                DataFrame.unionByName,
                [layer.frame for layer in layers[-2:]],
                neighbours,
            )
            .groupBy("node")
            .agg(
                expr("min(lowest_seed) AS lowest_seed"),
                expr("max(highest_seed) AS highest_seed"),
                expr("min(hops) AS hops"),
            )
        )
        layers.append(stage(merged.filter(F.col("hops") == len(layers))))
    return reduce(DataFrame.unionByName, [layer.frame for layer in layers])


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the lowest node of its local connected component."""
    if not (buffered := list(batches)):
        return
    nodes, endpoints = _index_nodes(buffered)
    labels = label_local_components(len(nodes), endpoints)
    yield pa.record_batch({"component": nodes, "piece": nodes.take(labels)})


def _sparsify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Incrementally compact edges into star graphs, flushing once they exceed half the buffer."""
    buffered, n_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        n_bytes += batch.nbytes
        if n_bytes > THINNING_BYTES:
            buffered = [_build_star_edges(buffered)]
            if buffered[0].nbytes > THINNING_BYTES / 2:
                yield buffered.pop()
            n_bytes = sum(star_edges.nbytes for star_edges in buffered)
    if buffered:
        yield _build_star_edges(buffered)


def _build_star_edges(edges: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Build edges from the lowest node of each connected component to its other nodes."""
    nodes, endpoints = _index_nodes(edges)
    labels = label_local_components(len(nodes), endpoints)
    leaves = np.flatnonzero(labels != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(labels[leaves]), nodes.take(leaves)], edges[0].schema
    )


def _search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run the `find_nearest_seeds` search in memory on a partition of complete components."""
    if not (buffered := list(batches)):
        return
    nodes, (sources, targets) = _index_nodes(buffered)
    lowest_seed, highest_seed, hops = (
        np.full(len(nodes), initial) for initial in (len(nodes), -1, -1)
    )
    seeds = sources[targets < 0]
    lowest_seed[seeds], highest_seed[seeds], hops[seeds] = seeds, seeds, 0
    while (
        frontier_mask := (hops[sources] >= 0) & (targets >= 0) & (hops[targets] < 0)
    ).any():
        frontier = sources[frontier_mask]
        discovered = targets[frontier_mask]
        np.minimum.at(lowest_seed, discovered, lowest_seed[frontier])
        np.maximum.at(highest_seed, discovered, highest_seed[frontier])
        hops[discovered] = hops[frontier] + 1
    visited = np.flatnonzero(hops >= 0)
    yield pa.record_batch(
        {
            "node": nodes.take(visited),
            "lowest_seed": nodes.take(lowest_seed[visited]),
            "highest_seed": nodes.take(highest_seed[visited]),
            "hops": pa.array(hops[visited], pa.int32()),
        }
    )


def _index_nodes(edges: list[pa.RecordBatch]) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted nodes and each edge's endpoints as indices into them (-1 for null)."""
    columns = pa.Table.from_batches(edges).columns
    nodes = (
        pc.unique(pa.chunked_array(columns[0].chunks + columns[1].chunks))
        .drop_null()
        .sort()
    )
    return nodes, np.stack(
        [pc.index_in(col, nodes).fill_null(-1).to_numpy() for col in columns]
    )
