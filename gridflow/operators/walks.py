"""Absorption probabilities for random walks of unbounded length on a spatial graph.

Step-by-step propagation would never terminate on cycles. Instead, nodes are eliminated one at a time: each link into
a node is replaced by links to that node's successors. This is subtraction-free Gaussian elimination (Grassmann, Taksar
and Heyman, 1985), so it is numerically stable even for cycles with a very small exit probability.

Each task eliminates a tile's interior nodes, those with no incoming links from other tiles. Each subsequent pass
doubles the tile size and shifts the boundaries, so the number of passes is at most logarithmic in the map's width.

To keep the graph sparse, links of negligible probability are redirected to a dedicated sink node. The probability of
reaching that sink bounds the error of every other result.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from itertools import accumulate
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.operators.joins import lookup
from gridflow.session import keeps_only_result, materialize_as_table

TOLERANCE = 5e-5

# Sink node ids for walks that never reach an absorbing node, and for walks that follow a pruned link.
_LOST, _NEGLECTED = -1, -2

_LINK_COLUMNS = ["node", "other", "chance"]


@keeps_only_result
def walk_ends(
    links: DataFrame, waypoints: DataFrame, tile: float, negligible: float = 1e-11
) -> DataFrame:
    """Return `node, other, chance`: the probability that a walk from `node` is absorbed at `other`.

    Probabilities are underestimated by at most `TOLERANCE`.

    `links` has rows of `node, other, weight`, with non-negative node ids and positive weights. Transition
    probabilities are proportional to the weights. `waypoints` lists the transient nodes as `node, x, y`; all other
    nodes are absorbing. Walks that hit a dead end or cycle forever are excluded from the result.

    `tile` is the initial tile side length and `negligible` is the pruning threshold, which is lowered until the
    tolerance is met. Both affect only performance. Both input DataFrames should be materialized.
    """
    totals = links.groupBy("node").agg(F.sum("weight").alias("total"))
    transitions = (
        lookup(links, totals, "node")
        .withColumn("chance", F.col("weight") / F.col("total"))
        .select(*_LINK_COLUMNS)
    )
    while True:
        absorption = _eliminate_waypoints(transitions, waypoints, tile, negligible)
        if (
            not negligible
            or absorption.where(
                (F.col("other") == _NEGLECTED) & (F.col("chance") > TOLERANCE)
            ).isEmpty()
        ):
            return absorption.where(F.col("other") >= 0)
        negligible *= min(negligible, TOLERANCE)


def _eliminate_waypoints(
    links: DataFrame, waypoints: DataFrame, tile_size: float, negligible: float
) -> DataFrame:
    def reduce_tile(tile_links: pd.DataFrame, interior: pd.DataFrame) -> pd.DataFrame:
        return _eliminate_tile_nodes(tile_links, interior["node"].to_list(), negligible)

    while True:
        tile = F.xxhash64(
            *(F.floor(F.col(axis) / tile_size + 1 / 3) for axis in ("x", "y"))
        )
        node_tiles = waypoints.select("node", tile.alias("tile"))
        tiled = materialize_as_table(
            links.join(node_tiles, "node", "left")
            .join(node_tiles.toDF("other", "other_tile"), "other", "left")
            .withColumn("tile", F.coalesce("tile", "other_tile"))
        )
        boundary = tiled.where(F.col("tile") != F.col("other_tile")).select(
            F.col("other").alias("node")
        )
        interior = node_tiles.join(boundary, "node", "left_anti")
        by_tile = (
            tiled.where(F.col("tile").isNotNull())
            .select("tile", *_LINK_COLUMNS)
            .groupBy("tile")
        )
        reduced = by_tile.cogroup(interior.groupBy("tile")).applyInPandas(
            reduce_tile, tiled.select(*_LINK_COLUMNS).schema
        )
        resolved = tiled.where(F.col("tile").isNull()).select(*_LINK_COLUMNS)
        links = materialize_as_table(
            reduced.union(resolved)
            .groupBy("node", "other")
            .agg(F.sum("chance").alias("chance"))
        )
        if boundary.isEmpty():
            return links
        waypoints, tile_size = (
            materialize_as_table(waypoints.join(boundary, "node", "left_semi")),
            2 * tile_size,
        )


def _eliminate_tile_nodes(
    links: pd.DataFrame, interior_nodes: list[int], negligible: float
) -> pd.DataFrame:
    """Eliminate `interior_nodes`, lowest fill-in first, and return the remaining links."""
    successors = defaultdict(lambda: defaultdict(float))
    predecessors = defaultdict(set)

    def add_link(src: int, dst: int, prob: float) -> None:
        successors[src][dst] += prob
        predecessors[dst].add(src)

    def estimate_fill_in(node: int) -> int:
        return len(predecessors[node]) * len(successors[node])

    for row in links[_LINK_COLUMNS].itertuples(index=False):
        add_link(*row)
    queue = sorted((estimate_fill_in(node), node) for node in interior_nodes)
    while queue:
        queued_fill_in, node = heapq.heappop(queue)
        if estimate_fill_in(node) > queued_fill_in:
            heapq.heappush(queue, (estimate_fill_in(node), node))
            continue
        for dst in successors[node]:
            predecessors[dst].remove(node)
        exit_probs = _exit_probabilities(node, successors.pop(node))
        for src in predecessors.pop(node):
            entry_prob = successors[src].pop(node)
            for dst, prob, tail_prob in exit_probs:
                if entry_prob * prob < negligible:
                    add_link(src, _NEGLECTED, entry_prob * tail_prob)
                    break
                add_link(src, dst, entry_prob * prob)
    remaining_links = [
        (src, dst, prob) for src, row in successors.items() for dst, prob in row.items()
    ]
    return pd.DataFrame(remaining_links, columns=_LINK_COLUMNS)


def _exit_probabilities(
    node: int, successors: dict[int, float]
) -> list[tuple[int, float, float]]:
    """Return `(destination, probability, tail probability)` for each exit from `node`, most likely first.

    Probabilities are renormalized without the self-loop. The tail probability sums the current and all later entries.
    """
    destinations = [
        (dst, prob) for dst, prob in successors.items() if dst != node and prob > 0
    ]
    destinations, probs = zip(
        *sorted(destinations or [(_LOST, 1.0)], key=itemgetter(1))
    )
    total = sum(probs)
    probs = [prob / total for prob in probs]
    return list(zip(destinations, probs, accumulate(probs)))[::-1]
