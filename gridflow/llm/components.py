"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018), using only joins and aggregates."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.session import keeps_only_result, materialize_as_table


@keeps_only_result
def connected_groups(links: DataFrame) -> DataFrame:
    """Return `node, group` for each node in the edge list `node, other`, where `group` is a node in its component.

    Each iteration assigns random priorities and merges nodes that share the same top-priority node within two hops.
    Cliques and stars collapse in one iteration, and any other graph shrinks by a constant factor. No task needs to
    hold an entire component in memory.
    """
    links = materialize_as_table(links.select("node", "other"))
    components = None
    for iteration in count():
        if links.isEmpty():
            break
        adjacency = links.selectExpr(
            "stack(4, node, other, other, node, node, node, other, other) AS (node, other)"
        )
        best_node = F.min_by("best", F.xxhash64(F.lit(iteration), "best")).alias("best")
        one_hop_best = materialize_as_table(
            adjacency.toDF("other", "best").groupBy("other").agg(best_node)
        )
        merges = materialize_as_table(
            adjacency.join(one_hop_best, "other").groupBy("node").agg(best_node)
        )
        components = (
            merges.toDF("node", "group")
            if components is None
            else _apply_merges(components, "group", merges)
        )
        contracted = _apply_merges(
            _apply_merges(links, "node", merges), "other", merges
        ).filter(F.col("node") != F.col("other"))
        links = materialize_as_table(contracted.select("node", "other").distinct())
    return (
        links.toDF("node", "group")
        if components is None
        else components.select("node", "group")
    )


def _apply_merges(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined_df = df.join(merges.toDF(column, "best"), column, "left")
    return joined_df.withColumn(column, F.coalesce("best", column)).drop("best")
