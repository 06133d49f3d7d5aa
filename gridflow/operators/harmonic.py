"""Harmonic interpolation: impute unknown graph nodes so that each equals the weighted mean of its neighbours.

The constraints form one sparse, symmetric, positive definite system per connected component of unknown nodes (a
*patch*). It is solved by conjugate gradients with a block Jacobi preconditioner, which solves each partition (*part*)
exactly within a task. A patch that fits in a task stays in one partition and converges in one iteration. Larger
patches are partitioned by block, and each iteration propagates values across a whole block. Iterations are arranged
so that each is a single Spark job (Chronopoulos and Gear, 1989).

The stopping criterion is a proven error bound. No entry of the system's inverse exceeds its node count `n`, so the
error in any value is at most `n` times the L1 norm of the residual. Each patch is scaled so that its smallest known
neighbour is 1, which makes this a bound on the relative error.
"""

from __future__ import annotations

from itertools import cycle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gridflow.operators.graph import TASK_EDGES, connected_components
from gridflow.operators.joins import lookup
from gridflow.session import (
    keeps_only_result,
    materialize_as_table,
    create_scratch_folder,
    get_shuffle_partitions,
)

TOLERANCE = 1e-4

# Solver state vectors. With system matrix A, `change` is A @ `direction` and `effect` is A @ `proposal`.
_VECTORS = ("estimate", "residual", "direction", "change", "proposal", "effect")


@keeps_only_result
def harmonic_fill(edges: DataFrame, task_edges: int = TASK_EDGES) -> DataFrame:
    """Return `node, value` for each unknown node connected to a known one, with relative error within `TOLERANCE`.

    `edges` holds the outgoing edges of unknown nodes in the `operators.graph` schema, plus a symmetric `weight` of at
    least 1 and `known`: the other node's positive value, or null if it is also unknown. It should be materialized.
    """
    labels = connected_components(
        edges.where(F.col("known").isNull()), task_edges=task_edges
    )
    patch = F.coalesce("component", "node")
    labelled = materialize_as_table(
        edges.join(labels, "node", "left").withColumn("patch", patch)
    )
    patch_stats = materialize_as_table(
        labelled.groupBy("patch")
        .agg(
            F.count("*").alias("size"),
            F.min("known").alias("low"),
            F.max("known").alias("high"),
        )
        .where(F.col("low").isNotNull())
    )
    (num_edges,) = patch_stats.agg(F.sum("size")).first()
    if not num_edges:
        return labelled.select("node", F.col("known").alias("value")).limit(0)

    # Most patches have only one or two cells, so hash-bucket them into shared partitions.
    bucket = F.pmod(
        F.hash("patch"),
        F.lit(
            max(num_edges // task_edges + 1, get_shuffle_partitions(edges.sparkSession))
        ),
    )
    partition_id = F.when(F.col("size") <= task_edges, bucket).otherwise(
        F.xxhash64("block")
    )
    partitioned = lookup(labelled, patch_stats, "patch", "inner").withColumn(
        "part", partition_id
    )
    nodes = materialize_as_table(
        partitioned.groupBy("node", "part", "low", "high").agg(
            F.zeroifnull(F.sum(F.col("known") / F.col("low") * F.col("weight"))).alias(
                "residual"
            )
        )
    )
    weighted_edges = partitioned.select(
        "part", "node", "other", "weight", F.isnull("known").alias("unknown")
    )
    solved = _solve(
        materialize_as_table(weighted_edges), nodes.drop("low", "high")
    ).join(nodes, "node")
    return solved.select(
        "node",
        F.least(F.greatest(F.col("estimate") * F.col("low"), "low"), "high").alias(
            "value"
        ),
    )


def _solve(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Solve the system and return `node, estimate`. Only a few scalar aggregates per iteration reach the driver."""
    estimate, residual, direction, a_direction, correction, a_correction = map(
        F.col, _VECTORS
    )
    schema = ", ".join(
        ["node long", "part long", *(f"{name} double" for name in _VECTORS)]
    )
    state = nodes.withColumns(
        {name: F.lit(0.0) for name in _VECTORS if name != "residual"}
    )
    node_aggs = [
        F.max("part").alias("part"),
        *(F.sum(name).alias(name) for name in _VECTORS),
    ]
    abs_residual = F.abs(residual - a_correction)
    sums = F.array(
        F.sum(residual * correction),
        F.sum(a_correction * correction),
        F.count("*") * F.sum(abs_residual),
    )
    prev_rho, alpha = np.inf, 1.0
    for folder in cycle(
        [
            create_scratch_folder(nodes.sparkSession),
            create_scratch_folder(nodes.sparkSession),
        ]
    ):
        updates = (
            edges.groupBy("part")
            .cogroup(state.groupBy("part"))
            .applyInPandas(_apply_preconditioner, schema)
        )
        metrics = Observation()
        observed = (
            updates.groupBy("node")
            .agg(*node_aggs)
            .observe(metrics, sums.alias("steering"))
        )
        state = materialize_as_table(observed, folder)
        rho, curvature, error_bound = metrics.get["steering"]
        if not error_bound > TOLERANCE:
            break
        beta = rho / prev_rho
        prev_rho = rho
        alpha = rho / (curvature - beta * rho / alpha)
        state = state.withColumns(
            {
                "direction": correction + beta * direction,
                "change": a_correction + beta * a_direction,
            }
        )
        state = state.withColumns(
            {
                "estimate": estimate + alpha * direction,
                "residual": residual - alpha * a_direction,
            }
        )
    return state.select("node", (estimate + correction).alias("estimate"))


def _apply_preconditioner(edges: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
    """Solve for the correction (`proposal`) that zeroes a partition's residual with all other partitions held fixed.

    `effect` is the system matrix times that correction. Its entries for other partitions are returned as extra rows.
    """
    nodes = pd.Index(state["node"])
    row = nodes.get_indexer(edges["node"])
    col = nodes.get_indexer(edges["other"])
    weight = edges["weight"].to_numpy(float)
    is_unknown = edges["unknown"].to_numpy()
    is_local = is_unknown & (col >= 0)
    is_remote = is_unknown & (col < 0)
    degree = np.bincount(row, weight)
    local_row = row[is_local]
    local_col = col[is_local]
    local_weight = weight[is_local]

    def matvec(vector: np.ndarray) -> np.ndarray:
        return degree * vector - np.bincount(
            local_row, local_weight * vector[local_col], len(nodes)
        )

    correction = np.zeros(len(nodes))
    residual = direction = state["residual"].to_numpy()
    threshold = 1e-28 * (residual @ residual)
    while (squared_norm := residual @ residual) > threshold:
        a_direction = matvec(direction)
        alpha = squared_norm / (direction @ a_direction)
        correction = correction + alpha * direction
        residual = residual - alpha * a_direction
        direction = residual + residual @ residual / squared_norm * direction
    local = state.astype({"part": "Int64"}).assign(
        proposal=correction, effect=matvec(correction)
    )
    remote = pd.DataFrame(
        {
            "node": edges["other"][is_remote],
            "effect": -weight[is_remote] * correction[row[is_remote]],
        }
    )
    return pd.concat([local, remote]) if is_remote.any() else local
