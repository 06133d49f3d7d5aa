"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing.

Rows are hash-partitioned into shards by id so that identical vectors do not cause skew, and every query block is
searched against every shard. Within a shard, the multi-index retrieves all codes within a Hamming radius, the
candidates are reranked by exact cosine similarity, and each task emits only the top k per query. The radius is
calibrated to the target recall by a brute-force search on a sample of queries.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflow.llm.binary_codes import (
    CODE_BITS,
    SUBSTRING_BITS,
    SUBSTRINGS,
    BinaryEncoder,
    MultiIndex,
    hamming_distance,
    fit_encoder,
)
from gridflow.llm.texts import as_lists, flag_run_starts
from gridflow.session import materialize_as_table, get_shuffle_partitions

# Approximate upper limit on the number of vector components in one index shard or query block.
_COMPONENTS_PER_TASK = 1 << 22
_QUERIES_PER_STEP = 32
_MATCH_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "distance": pa.int32(),
    }
)


class VectorIndex(NamedTuple):
    """Materialized `vec_id, embedding, code` rows, their count, and the encoder to use for new vectors."""

    rows: DataFrame
    size: int
    coder: BinaryEncoder


class _Block(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray


# Takes a shard and returns a function that maps a query batch to the query and row indices of candidate pairs.
_Retriever = Callable[[_Block], Callable[[_Block], tuple[np.ndarray, np.ndarray]]]


def build_index(embeddings: DataFrame, sample_rows: int = 8192) -> VectorIndex:
    """Index all valid `vec_id, embedding` rows, using an encoder fitted on at most `sample_rows` of them.

    A row is skipped if its id is null, or if its vector is null, zero, or has a null or non-finite component. Shorter
    vectors are treated as zero-padded. Other columns are ignored.
    """
    valid_df = _filter_valid_embeddings(embeddings)
    row_count, dim = valid_df.agg(F.count("*"), F.max(F.size("embedding"))).first()
    sample_key = F.xxhash64("vec_id") / 2.0**64 + 0.5
    sample = (
        valid_df.filter(sample_key * row_count < 2 * sample_rows)
        .orderBy(sample_key)
        .limit(sample_rows)
        .toArrow()
    )
    encoder = fit_encoder(
        _to_scaled_matrix(sample["embedding"], dim)
        if len(sample)
        else np.ones((1, dim or 1))
    )
    return VectorIndex(_encode_embeddings(valid_df, encoder), row_count, encoder)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.98,
    calibration_size: int = 64,
) -> DataFrame:
    """Return `query_id, rank, vec_id, score` for the `k` approximate nearest neighbours of each valid query.

    The score is the exact cosine similarity in double precision, with ties broken by the smaller id. A query never
    matches its own id. Duplicate ids, in the index or the queries, count once with their best score. If either input
    is empty, the result is empty.

    The search starts with the smallest Hamming radius that covers `recall` of the true neighbours of
    `calibration_size` random queries. Queries with fewer than `k` results are retried with an increasing radius, so
    they return all available neighbours if fewer than `k` exist.
    """
    pending = _encode_embeddings(
        _filter_valid_embeddings(queries).distinct(), index.coder
    )
    sample = pending.orderBy(F.xxhash64("vec_id")).limit(calibration_size)
    ground_truth = _search(
        index, materialize_as_table(sample), k, partial(_brute_force_retriever, k=k)
    )
    min_radius = ground_truth.selectExpr(
        f"percentile_disc({recall}) WITHIN GROUP (ORDER BY distance)"
    ).first()[0]
    radius = int(CODE_BITS if min_radius is None else min_radius)
    step = SUBSTRINGS // 2
    results = None
    while True:
        matches = materialize_as_table(
            _search(index, pending, k, partial(_multi_index_retriever, radius=radius))
        )
        complete = matches.filter(
            (F.col("neighbours") == k) | F.lit(radius == CODE_BITS)
        )
        results = complete if results is None else results.unionByName(complete)
        pending = materialize_as_table(
            pending.join(
                complete.select(F.col("query_id").alias("vec_id")), "vec_id", "anti"
            )
        )
        if radius == CODE_BITS or pending.isEmpty():
            return results.select("query_id", "rank", "vec_id", "score")
        radius = min(radius + step, CODE_BITS)
        step = 2 * step


def exact_neighbours(index: VectorIndex, queries: DataFrame, k: int = 5) -> DataFrame:
    """Run a brute-force version of `nearest_neighbours`, giving the ground truth for measuring its recall."""
    encoded = _encode_embeddings(
        _filter_valid_embeddings(queries).distinct(), index.coder
    )
    return _search(index, encoded, k, partial(_brute_force_retriever, k=k)).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return embeddings.filter(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def _to_scaled_matrix(
    embeddings: pa.Array | pa.ChunkedArray, min_dim: int
) -> np.ndarray:
    """Convert embeddings to a zero-padded float64 matrix with at least `min_dim` columns.

    Each row is scaled by a power of two, which is exact and prevents overflow.
    """
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _encode_embeddings(valid_df: DataFrame, encoder: BinaryEncoder) -> DataFrame:
    def encode(embeddings: pa.Array) -> pa.Array:
        dim = len(encoder.centre)
        codes = encoder.encode(_to_scaled_matrix(embeddings, dim)[:, :dim])
        return as_lists(codes.ravel(), np.arange(len(codes) + 1) * SUBSTRINGS)

    return materialize_as_table(
        valid_df.withColumn("code", F.arrow_udf(encode, "array<short>")("embedding"))
    )


def _search(
    index: VectorIndex, queries: DataFrame, k: int, retriever: _Retriever
) -> DataFrame:
    """Return each query's top `k` candidates from `retriever`, with their `rank` and their count as `neighbours`."""
    dim = len(index.coder.centre)
    n_shards, n_blocks = (
        n_rows * dim // _COMPONENTS_PER_TASK + 1
        for n_rows in (index.size, queries.count())
    )
    # Use all shuffle partitions, unless a shard would then have fewer rows than a hash table has buckets.
    n_shards = max(
        n_shards,
        min(get_shuffle_partitions(queries.sparkSession), index.size >> SUBSTRING_BITS),
    )

    def partition_and_replicate(
        df: DataFrame, part_col: str, n_parts: int, replica_col: str, n_replicas: int
    ) -> DataFrame:
        part_id = F.pmod(F.xxhash64("vec_id"), F.lit(n_parts)).cast("int")
        return df.withColumn(part_col, part_id).withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )

    def search_shard(index_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        if not (len(index_rows) and len(query_rows)):
            return _MATCH_SCHEMA.empty_table()
        shard = _block(index_rows, dim)
        retrieve = retriever(shard)
        batches = (
            _block(batch, dim) for batch in query_rows.to_batches(_QUERIES_PER_STEP)
        )
        top_k = pa.concat_tables(
            _rerank(batch, shard, *retrieve(batch), k) for batch in batches
        )
        # Index rows and queries are both partitioned by id, so all duplicates of a pair are in this task.
        pairs = top_k.group_by(["query_id", "vec_id"], use_threads=False)
        deduplicated = pairs.aggregate([("score", "max"), ("distance", "min")])
        return deduplicated.rename_columns(
            {"score_max": "score", "distance_min": "distance"}
        )

    matches = (
        partition_and_replicate(index.rows, "shard", n_shards, "block", n_blocks)
        .groupBy("shard", "block")
        .cogroup(
            partition_and_replicate(
                queries, "block", n_blocks, "shard", n_shards
            ).groupBy("shard", "block")
        )
        .applyInArrow(
            search_shard, "query_id long, vec_id long, score double, distance int"
        )
    )
    query_window = Window.partitionBy("query_id")
    ranked = matches.withColumn(
        "rank", F.row_number().over(query_window.orderBy(F.desc("score"), "vec_id"))
    )
    return ranked.filter(F.col("rank") <= k).withColumn(
        "neighbours", F.count("*").over(query_window)
    )


def _block(rows: pa.Table | pa.RecordBatch, dim: int) -> _Block:
    vectors = _to_scaled_matrix(rows["embedding"], dim)
    codes = pc.list_flatten(rows["code"]).to_numpy().reshape(-1, SUBSTRINGS)
    return _Block(
        rows["vec_id"].to_numpy(),
        vectors[:, :dim],
        np.sqrt((vectors * vectors).sum(axis=1)),
        codes,
    )


def _multi_index_retriever(
    shard: _Block, radius: int
) -> Callable[[_Block], tuple[np.ndarray, np.ndarray]]:
    multi_index = MultiIndex(shard.codes)
    return lambda queries: multi_index.within(queries.codes, radius)


def _brute_force_retriever(
    shard: _Block, k: int
) -> Callable[[_Block], tuple[np.ndarray, np.ndarray]]:
    """Build a retriever that keeps enough top-scoring rows to cover `k` distinct ids other than the query's own.

    Rows within rounding error of the cutoff score are also kept.
    """
    n_candidates = min(
        k + 1 + len(shard.ids) - len(np.unique(shard.ids)), len(shard.ids)
    )

    def retrieve(queries: _Block) -> tuple[np.ndarray, np.ndarray]:
        scores = (
            queries.vectors @ shard.vectors.T / queries.norms[:, None] / shard.norms
        )
        return np.nonzero(
            scores >= np.partition(scores, -n_candidates)[:, -n_candidates, None] - 1e-9
        )

    return retrieve


def _rerank(
    queries: _Block, shard: _Block, query_idx: np.ndarray, row_idx: np.ndarray, k: int
) -> pa.Table:
    """Return the top `k` distinct ids for each query by exact cosine similarity, excluding the query's own id.

    Dot products are summed row by row so that identical vectors get exactly the same score.
    """
    results = []
    for i, rows in enumerate(
        np.split(row_idx, np.searchsorted(query_idx, np.arange(1, len(queries.ids))))
    ):
        rows = rows[shard.ids[rows] != queries.ids[i]]
        dot_products = (shard.vectors[rows] * queries.vectors[i]).sum(axis=1)
        scores = dot_products / (shard.norms[rows] * queries.norms[i])
        ids = shard.ids[rows]
        id_order = np.lexsort((-scores, ids))
        best_per_id = id_order[flag_run_starts(ids[id_order])]
        top_k = best_per_id[np.argsort(-scores[best_per_id], kind="stable")[:k]]
        distances = hamming_distance(shard.codes[rows[top_k]], queries.codes[i])
        results.append(
            (np.full(len(top_k), queries.ids[i]), ids[top_k], scores[top_k], distances)
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_MATCH_SCHEMA
    )
