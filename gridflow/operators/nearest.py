"""Approximate nearest neighbour search on sparse vectors by cosine similarity, using an inverted file (IVF) index.

A sample of the vectors serves as pivots. Each vector is indexed under its nearest pivot, and each query probes the
inverted lists of its nearest few pivots. The number of probes is calibrated to the target accuracy by running an exact
search for a sample of queries. Only neighbour selection is approximate; every returned similarity is exact.

Vectors are rows of `id, terms, weights` and must be L2-normalized.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from gridflow.operators.dedupe import top_per_group
from gridflow.session import materialize

# The calibration sample is sized so that this many of its queries are expected to miss at the target accuracy.
_EXPECTED_MISSES = 6
_CHUNK_SIZE = 1_024
_MATCH_SCHEMA = "id long, other long, similarity double, home int"


def nearest_by_cosine(
    vectors: DataFrame,
    k: int,
    tolerance: float = 0.01,
    accuracy: float = 0.98,
    task_rows: int = 8_192,
    pivot_entries: int = 4_000_000,
) -> DataFrame:
    """Return `id, rank, other, similarity` for each vector's `k` nearest neighbours, breaking ties by lowest id.

    `accuracy` is the approximate fraction of rows within `tolerance` of the true similarity at their rank. About
    sqrt(n) vectors are sampled as pivots, with the broadcast capped at roughly `pivot_entries` terms. Using fewer
    pivots slows the search but does not reduce accuracy.
    """
    vectors = materialize(vectors)
    # Among identical vectors only the lowest ids can be selected as neighbours, so drop the remaining duplicates.
    candidates = materialize(
        top_per_group(vectors, ["terms", "weights"], ["id"], k + 1).drop("rank")
    )
    num_candidates = candidates.count()
    if num_candidates < 2:
        return _top_matches(vectors.sparkSession.createDataFrame([], _MATCH_SCHEMA), k)
    pivots = _sample_vectors(
        candidates, math.isqrt(num_candidates), pivot_entries, seed=1
    )
    pivots_bc = vectors.sparkSession.sparkContext.broadcast(pivots)
    indexed = materialize(
        candidates.withColumn("home", _nearest_pivots(pivots_bc, 1)[0])
    )
    list_sizes = dict(indexed.groupBy("home").count().collect())

    sample = _sample_vectors(
        vectors, round(_EXPECTED_MISSES / (1 - accuracy)), pivot_entries, seed=2
    )
    num_probes = int(
        np.quantile(
            _probes_needed(sample, indexed, pivots, k, tolerance),
            accuracy,
            method="higher",
        )
    )
    size_constraint = (
        np.array([list_sizes.get(pivot, 0) for pivot in range(len(pivots))]),
        k + 1,
    )
    queries = materialize(
        vectors.withColumn(
            "homes", _nearest_pivots(pivots_bc, num_probes, size_constraint)
        )
    )
    return _top_matches(
        _search(
            queries.withColumn("home", F.explode("homes")).drop("homes"),
            indexed,
            k,
            task_rows,
        ),
        k,
    )


def _sample_vectors(
    vectors: DataFrame, sample_size: int, max_entries: int, seed: int
) -> pd.DataFrame:
    """Sample up to `sample_size` random vectors, stopping once their total term count reaches `max_entries`."""
    sort_key = F.xxhash64("id", F.lit(seed))
    prior_entries = F.sum(F.size("terms")).over(
        Window.partitionBy(F.lit(0)).orderBy(sort_key)
    ) - F.size("terms")
    sampled = (
        vectors.orderBy(sort_key)
        .limit(sample_size)
        .withColumn("earlier", prior_entries)
    )
    return sampled.where(F.col("earlier") < max_entries).toPandas()


def _top_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_per_group(matches, ["id"], [F.desc("similarity"), "other"], k).select(
        "id", "rank", "other", "similarity"
    )


def _as_matrix(vectors: pd.DataFrame, terms: pd.Index) -> np.ndarray:
    """Convert sparse vectors to a dense matrix with one column per entry of `terms`, dropping all other terms."""
    matrix = np.zeros((len(vectors), len(terms) + 1))
    matrix[
        _entry_row_indices(vectors), terms.get_indexer(_flatten(vectors["terms"]))
    ] = _flatten(vectors["weights"])
    return matrix[:, :-1]


def _flatten(lists: pd.Series) -> np.ndarray:
    return np.concatenate(lists.to_list())


def _entry_row_indices(vectors: pd.DataFrame) -> np.ndarray:
    return np.repeat(np.arange(len(vectors)), vectors["terms"].map(len))


def _pivot_orders(vectors: pd.DataFrame, pivots: pd.DataFrame) -> Iterator[np.ndarray]:
    for start in range(0, len(vectors), _CHUNK_SIZE):
        scores = _cosine_similarities(
            vectors.iloc[start : start + _CHUNK_SIZE], pivots
        ).round(12)
        yield from np.argsort(-scores, axis=1, kind="stable")


def _nearest_pivots(
    pivots: Broadcast,
    min_probes: int,
    size_constraint: tuple[np.ndarray, int] | None = None,
) -> Column:
    """Return the indices of each vector's `min_probes` nearest pivots.

    If `size_constraint` is given as `(list_sizes, min_candidates)`, add further pivots until their inverted lists
    contain at least `min_candidates` vectors in total.
    """

    @F.pandas_udf("array<int>")
    def select_pivots(vectors: pd.DataFrame) -> pd.Series:
        selected = []
        for order in _pivot_orders(vectors, pivots.value):
            required = (
                np.searchsorted(
                    np.cumsum(size_constraint[0][order]), size_constraint[1]
                )
                + 1
                if size_constraint
                else 0
            )
            selected.append(order[: max(min_probes, required)].astype(np.int32))
        return pd.Series(selected)

    return select_pivots(F.struct("terms", "weights"))


def _cosine_similarities(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    """Compute pairwise dot products, processing terms in chunks to bound memory use on large vocabularies."""
    terms = pd.Index(_flatten(left["terms"])).unique()
    term_chunks = (
        terms[start : start + _CHUNK_SIZE]
        for start in range(0, len(terms), _CHUNK_SIZE)
    )
    return sum(
        _as_matrix(left, chunk) @ _as_matrix(right, chunk).T for chunk in term_chunks
    )


def _find_local_neighbours(
    queries: pd.DataFrame, indexed: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Find each query's `k` nearest neighbours in `indexed` by brute force, excluding self-matches."""
    if queries.empty or indexed.empty:
        return pd.DataFrame()
    indexed = indexed.sort_values("id")
    other_ids = indexed["id"].to_numpy()
    pivot_ids = indexed["home"].to_numpy()
    results = []
    for start in range(0, len(queries), _CHUNK_SIZE):
        chunk = queries.iloc[start : start + _CHUNK_SIZE]
        ids = chunk["id"].to_numpy()
        # Round to 12 decimals so that identical vectors tie exactly, regardless of floating-point summation order.
        scores = np.where(
            ids[:, None] == other_ids,
            -np.inf,
            _cosine_similarities(chunk, indexed).round(12),
        )
        rows = np.arange(len(ids))
        for _ in range(k):
            best = scores.argmax(axis=1)
            results.append(
                pd.DataFrame(
                    {
                        "id": ids,
                        "other": other_ids[best],
                        "similarity": scores[rows, best],
                        "home": pivot_ids[best],
                    }
                )
            )
            scores[rows, best] = -np.inf
    matches = pd.concat(results)
    return matches[np.isfinite(matches["similarity"])]


def _probes_needed(
    queries: pd.DataFrame,
    indexed: DataFrame,
    pivots: pd.DataFrame,
    k: int,
    tolerance: float,
) -> list[int]:
    """Return the number of probes needed to meet `tolerance` for each sample query and rank.

    The first pass over the index computes the ground-truth similarity at each rank. The second finds how many probes
    it takes to retrieve `rank` vectors scoring at least that similarity minus `tolerance`.
    """
    exact = indexed.mapInPandas(
        lambda batches: (
            _find_local_neighbours(queries, batch, k) for batch in batches
        ),
        _MATCH_SCHEMA,
    )
    top_k = _top_matches(exact, k).toPandas()
    targets = list(
        zip(
            pd.Index(queries["id"]).get_indexer(top_k["id"]),
            top_k["rank"],
            top_k["similarity"] - tolerance,
        )
    )

    def find_earliest_probes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pivot_ranks = np.argsort(list(_pivot_orders(queries, pivots)), axis=1) + 1
        for batch in batches:
            scores = np.where(
                queries[["id"]].to_numpy() == batch["id"].to_numpy(),
                -np.inf,
                _cosine_similarities(queries, batch),
            )
            batch_probes = pivot_ranks[:, batch["home"]]
            yield pd.DataFrame(
                (query_idx, rank, probe)
                for query_idx, rank, min_similarity in targets
                for probe in np.sort(
                    batch_probes[query_idx, scores[query_idx] >= min_similarity]
                )[:rank]
            )

    probes = indexed.mapInPandas(
        find_earliest_probes, "test long, wanted long, turn long"
    )
    earliest = top_per_group(probes, ["test", "wanted"], ["turn"], k)
    return [
        probe
        for (probe,) in earliest.where(F.col("rank") == F.col("wanted"))
        .select("turn")
        .collect()
    ]


def _search(
    queries: DataFrame, indexed: DataFrame, k: int, task_rows: int
) -> DataFrame:
    """Match queries against the inverted lists they probe, sharding both sides of hot pivots to limit skew."""

    def count_shards(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("home").agg(
            F.ceil(F.count("*") / task_rows).cast("int").alias(f"{side}_shards")
        )

    # Small enough to broadcast: one row per pivot.
    shard_counts = F.broadcast(
        count_shards(queries, "seeking").join(count_shards(indexed, "filed"), "home")
    )

    def group_by_shard(df: DataFrame, side: str, other_side: str) -> GroupedData:
        sharded = (
            df.join(shard_counts, "home")
            .withColumn(f"{side}_shard", F.pmod(F.hash("id"), F.col(f"{side}_shards")))
            .withColumn(
                f"{other_side}_shard",
                F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_shards") - 1)),
            )
        )
        # Both sides share lineage, so re-alias the columns to avoid ambiguous references in the cogroup.
        return sharded.toDF(*sharded.columns).groupBy(
            "home", "seeking_shard", "filed_shard"
        )

    cogrouped = group_by_shard(queries, "seeking", "filed").cogroup(
        group_by_shard(indexed, "filed", "seeking")
    )
    return cogrouped.applyInPandas(
        lambda left, right: _find_local_neighbours(left, right, k), _MATCH_SCHEMA
    )
