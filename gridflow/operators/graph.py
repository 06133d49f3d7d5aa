"""Connected components and multi-source shortest paths for graphs that are too large for one task.

Running one Spark job per hop would take thousands of jobs on a large-diameter graph, so nodes are partitioned into
*blocks* of bounded size. A task traverses paths of any length within its block, and only cross-block edges need
another job. Results are correct for any partitioning; co-locating neighbours only improves performance.

Edges are `node, block, other, other_block` rows and must be listed in both directions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count, cycle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gridflow.operators.columns import union_by_name
from gridflow.session import (
    keeps_only_result,
    materialize,
    materialize_as_table,
    create_scratch_folder,
)

# Maximum number of edges per task when the input is no longer bounded by block size.
TASK_EDGES = 1_000_000

_PATH_SCHEMA = "block long, node long, steps int, source long, is_new boolean"


@keeps_only_result
def connected_components(
    edges: DataFrame, keys: Sequence[str] = (), task_edges: int = TASK_EDGES
) -> DataFrame:
    """Return `keys, node, component` for every node with an edge, treating each value of `keys` as a separate graph.

    A component is identified by one of its node IDs. Each block is first contracted to its local components. While
    more than `task_edges` edges remain between them, a random half merge into a neighbour from the other half,
    which shrinks the graph by a constant factor per iteration.
    """
    is_internal = F.col("block") == F.col("other_block")
    # Replace a node's cross-block edges with one self-loop, so it is labelled even if it has no other edge.
    loops = (
        edges.where(~is_internal)
        .select(*keys, "block", "node")
        .distinct()
        .withColumn("other", F.col("node"))
    )
    labels = materialize(
        _label_in_tasks(
            union_by_name([edges.where(is_internal), loops]), keys, ["block"]
        )
    )
    contracted_edges = materialize(
        _contract_edges(edges.where(~is_internal), labels, keys)
    )
    merges = []
    for iteration in count():
        num_edges = contracted_edges.count()
        if num_edges <= task_edges:
            break
        merges.append(
            materialize_as_table(_random_merges(contracted_edges, keys, iteration))
        )
        contracted_edges = materialize_as_table(
            _contract_edges(contracted_edges, merges[-1], keys)
        )
    if num_edges:
        merges.append(_label_in_tasks(contracted_edges, keys, []))
    for merge in merges:
        labels = _relabel(labels, "component", merge, keys)
    return labels.select(*keys, "node", "component")


def _label_in_tasks(
    edges: DataFrame, keys: Sequence[str], partition_cols: Sequence[str]
) -> DataFrame:
    def label(group: pd.DataFrame) -> pd.DataFrame:
        nodes, (left, right) = _factorize(group[["node", "other"]].to_numpy().T)
        labels = pd.DataFrame(
            {
                "node": nodes,
                "component": nodes[_label_local_components(len(nodes), left, right)],
            }
        )
        return labels.assign(**{key: group[key].iloc[0] for key in keys})

    schema = edges.select(*keys, "node", F.col("node").alias("component")).schema
    return (
        edges.select(*keys, *partition_cols, "node", "other")
        .groupBy(*keys, *partition_cols)
        .applyInPandas(label, schema)
    )


def _factorize(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique IDs, and `ids` encoded as indices into them."""
    unique_ids, codes = np.unique(ids, return_inverse=True)
    return unique_ids, codes.reshape(ids.shape)


def _label_local_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the minimum node index in its component, using union-find with path compression."""
    root = np.arange(num_nodes)
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _random_merges(edges: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    should_merge = (F.xxhash64("node", F.lit(seed)) < 0) & (
        F.xxhash64("other", F.lit(seed)) >= 0
    )
    return (
        edges.where(should_merge)
        .groupBy(*keys, "node")
        .agg(F.min("other").alias("component"))
    )


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, keys: Sequence[str]
) -> DataFrame:
    mapping = labels.select(
        *keys, F.col("node").alias(column), F.col("component").alias("_label")
    )
    return (
        df.join(mapping, [*keys, column], "left")
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )


def _contract_edges(
    edges: DataFrame, labels: DataFrame, keys: Sequence[str]
) -> DataFrame:
    relabelled = _relabel(_relabel(edges, "node", labels, keys), "other", labels, keys)
    return (
        relabelled.where(F.col("node") != F.col("other"))
        .select(*keys, "node", "other")
        .distinct()
    )


@keeps_only_result
def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return `node, steps, source` for every node reachable from `sources`, which has columns `node, block, source`.

    Ties are broken by the smallest `source`. Edges are stored as one row per block. A single table tracks the shortest
    known path to each source and boundary node, and each iteration processes only the blocks that received a better
    path in the previous one. Paths to interior nodes are computed once, at the end.
    """
    edge = F.struct("node", "other", "other_block")
    blocks = materialize_as_table(
        edges.groupBy("block").agg(F.collect_list(edge).alias("edges"))
    )

    def propagate(seeds: DataFrame, boundary_only: bool) -> DataFrame:
        active = blocks.join(
            seeds.select("block").distinct(), "block", "left_semi"
        ).select("block", F.inline("edges"))
        cogrouped = active.groupBy("block").cogroup(
            seeds.toDF(*seeds.columns).groupBy("block")
        )
        return cogrouped.applyInPandas(
            lambda key, left, right: _propagate_paths(
                key[0], left, right, boundary_only
            ),
            _PATH_SCHEMA,
        )

    best = sources.select(
        "block", "node", F.lit(0).alias("steps"), "source", F.lit(True).alias("is_new")
    )
    scratch_folders = cycle(
        [
            create_scratch_folder(edges.sparkSession),
            create_scratch_folder(edges.sparkSession),
        ]
    )
    improved = not best.isEmpty()
    while improved:
        paths = best.withColumn("is_new", F.lit(False)).unionByName(
            propagate(best.where("is_new"), boundary_only=True)
        )
        shortest = paths.groupBy("block", "node").agg(
            F.min(F.struct("steps", "source", "is_new")).alias("best")
        )
        metrics = Observation()
        observed = shortest.select("block", "node", "best.*").observe(
            metrics, F.count_if("is_new").alias("improved")
        )
        best = materialize_as_table(observed, next(scratch_folders))
        improved = metrics.get["improved"]
    return propagate(best, boundary_only=False).select("node", "steps", "source")


def _propagate_paths(
    block: int, edges: pd.DataFrame, seeds: pd.DataFrame, boundary_only: bool
) -> pd.DataFrame:
    """Extend the `seeds` paths through a block. With `boundary_only`, return only endpoints of cross-block edges."""
    is_internal = edges["other_block"] == block
    paths = _find_shortest_paths(edges[is_internal], seeds).assign(
        block=block, is_new=False
    )
    if not boundary_only:
        return paths
    boundary = paths.merge(edges[~is_internal], on=["block", "node"])
    neighbours = boundary.assign(
        block=boundary["other_block"],
        node=boundary["other"],
        steps=boundary["steps"] + 1,
    )
    return pd.concat([boundary, neighbours.assign(is_new=True)])[paths.columns]


def _find_shortest_paths(edges: pd.DataFrame, seeds: pd.DataFrame) -> pd.DataFrame:
    """Run a breadth-first search within one block. Each label encodes the hop count and source as one integer."""
    nodes = np.union1d(
        edges["node"].to_numpy(np.int64), seeds["node"].to_numpy(np.int64)
    )
    start = np.searchsorted(nodes, edges["node"])
    end = np.searchsorted(nodes, edges["other"])
    sources, source_idx = _factorize(seeds["source"].to_numpy(np.int64))
    stride = len(sources)
    unreached = np.iinfo(np.int64).max
    labels = np.full(len(nodes), unreached)
    np.minimum.at(
        labels,
        np.searchsorted(nodes, seeds["node"]),
        seeds["steps"].to_numpy(np.int64) * stride + source_idx,
    )
    frontier = labels < unreached
    while frontier.any():
        prev_labels = labels.copy()
        active_edges = frontier[start]
        np.minimum.at(
            labels, end[active_edges], prev_labels[start[active_edges]] + stride
        )
        frontier = labels < prev_labels
    is_reached = labels < unreached
    steps, source_idx = np.divmod(labels[is_reached], stride)
    return pd.DataFrame(
        {"node": nodes[is_reached], "steps": steps, "source": sources[source_idx]}
    )
