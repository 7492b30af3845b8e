"""Exact top-k search by integer inner product, with MaxScore pruning (Turtle and Flood).

Each vector dimension is treated as a term. Candidates are hash-partitioned into shards and queries
into batches. Every batch is searched against every shard, and the per-shard top-k results are
merged. No vectors are broadcast or collected.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from farelake.llm.arrays import lengths_to_offsets
from farelake.llm.columns import column, map_groups
from farelake.sources.scratch import materialize

# Score bounds are recomputed for each block of rows. The first blocks are smaller because nothing
# can be pruned until k scores have established a threshold.
_FIRST_BLOCK_ROWS = 32
_BLOCK_ROWS = 1024
_QUERY_BATCH_SIZE = 256

_EXACT_DOUBLE_LIMIT = 1 << 52
_SCORE_LIMIT = 1 << 61
_NO_SCORE = -2 * _SCORE_LIMIT


def quantize(vector: Column, scale: float = 256) -> Column:
    """Quantize each component x to floor(scale * x); return null if any is null or non-finite."""
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_values: int = 1 << 19,
) -> DataFrame:
    """Return up to `k` top matches per query as query_id, rank (1-based), vec_id and score.

    Both inputs must have integer ids and vectors. Ties are broken by ascending id. `skip_own_id`
    excludes candidates with the same id as the query. Each shard or batch holds about
    `shard_values` vector components. Raises if a score could exceed 2**61.

    Rows with a null id, vector or component are dropped, and shorter vectors are zero-padded.
    Duplicate candidates each get their own rank. Queries are deduplicated, but those with the same
    id and different vectors are ranked separately. Other columns are ignored. The result is empty
    if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    query_vectors, n_batches = _partition_vectors(
        queries, id_col, vector_col, shard_values
    )
    candidate_vectors, n_shards = _partition_vectors(
        candidates, id_col, vector_col, shard_values
    )
    query_vectors = query_vectors.selectExpr(
        "id", "vector", "key", "part AS batch", _explode_range_sql(n_shards, "shard")
    )
    candidate_vectors = candidate_vectors.selectExpr(
        "id", "vector", "count", _explode_range_sql(n_batches, "batch"), "part AS shard"
    )
    shard_top_k = map_groups(
        _MaxScore(k, skip_own_id).search,
        "query_id long, key long, vec_id long, score long, count long",
        query_vectors.groupBy("batch", "shard"),
        candidate_vectors.groupBy("batch", "shard"),
    )
    exploded = shard_top_k.withColumn(
        "copy", explode(sequence(lit(1), least("count", lit(k))))
    )
    rank_window = Window.partitionBy("query_id", "key").orderBy(desc("score"), "vec_id")
    ranked = exploded.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _partition_vectors(
    df: DataFrame, id_col: str, vector_col: str, values_per_partition: int
) -> tuple[DataFrame, int]:
    """Return the distinct valid rows with `count`, `key` and `part`, plus the partition count."""
    valid_vectors = df.select(
        column(id_col).cast("long").alias("id"),
        column(vector_col).cast("array<long>").alias("vector"),
    ).filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    deduped = materialize(valid_vectors.groupBy("id", "vector").count())
    n_vectors, max_dim = deduped.agg(F.count("*"), F.max(size("vector"))).first()
    n_partitions = max(ceil(n_vectors * (max_dim or 1) / values_per_partition), 1)
    key = xxhash64("id", "vector")
    return (
        deduped.withColumns({"key": key, "part": pmod(key, lit(n_partitions))}),
        n_partitions,
    )


def _explode_range_sql(count: int, alias: str) -> str:
    return f"explode(sequence(0L, {count - 1}L)) AS {alias}"


@dataclass(frozen=True)
class _MaxScore:
    k: int
    skip_own_id: bool

    def search(self, queries: pa.Table, shard: pa.Table) -> pa.Table:
        """Return the shard's top-k rows for each query in the batch."""
        shard = shard.sort_by("id")
        weights, vectors = _to_padded_matrices(queries["vector"], shard["vector"])
        query_ids = queries["id"].to_numpy()
        candidate_ids = shard["id"].to_numpy()
        top_rows = np.zeros((len(queries), self.k), np.int64)
        top_scores = np.full((len(queries), self.k), _NO_SCORE)

        start = 0
        while start < len(shard):
            end = start + min(max(start, _FIRST_BLOCK_ROWS), _BLOCK_ROWS)
            postings = np.ascontiguousarray(vectors[start:end].T)
            for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
                batch = slice(batch_start, batch_start + _QUERY_BATCH_SIZE)
                # Rows are sorted by id, so later rows lose ties and must exceed the k-th score.
                query_idx, row_idx, scores = _find_pairs_above_threshold(
                    weights[batch], postings, top_scores[batch, -1]
                )
                row_idx += start
                if self.skip_own_id:
                    ids_differ = query_ids[batch][query_idx] != candidate_ids[row_idx]
                    query_idx = query_idx[ids_differ]
                    row_idx = row_idx[ids_differ]
                    scores = scores[ids_differ]
                top_rows[batch], top_scores[batch] = _merge_top_k(
                    top_rows[batch], top_scores[batch], query_idx, row_idx, scores
                )
            start = end

        query_idx, rank_idx = np.nonzero(top_scores > _NO_SCORE)
        query_keys = queries.select(["id", "key"]).take(query_idx)
        matched_rows = top_rows[query_idx, rank_idx]
        columns = [
            *query_keys.columns,
            candidate_ids[matched_rows],
            top_scores[query_idx, rank_idx],
            shard["count"].take(matched_rows),
        ]
        return pa.table(columns, ["query_id", "key", "vec_id", "score", "count"])


def _find_pairs_above_threshold(
    weights: np.ndarray, postings: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, row index and score of each pair above its query's threshold.

    A term's upper bound is its maximum contribution to the score. A query's lowest-bound terms are
    non-essential as long as their cumulative bound does not exceed the threshold. Only essential
    terms' postings are fully scanned. The rest are probed in descending order of bound, and only
    for rows that can still exceed the threshold.
    """
    upper_bounds = np.maximum(
        weights * postings.max(axis=1), weights * postings.min(axis=1)
    ).clip(0)
    term_order = np.argsort(upper_bounds, axis=1)
    cumulative_bounds = np.zeros((len(weights), weights.shape[1] + 1), np.int64)
    np.cumsum(
        np.take_along_axis(upper_bounds, term_order, axis=1),
        axis=1,
        out=cumulative_bounds[:, 1:],
    )
    n_nonessential = np.count_nonzero(
        cumulative_bounds[:, 1:] <= thresholds[:, None], axis=1
    )
    partial_thresholds = thresholds[:, None] - cumulative_bounds

    is_essential = np.argsort(term_order, axis=1) >= n_nonessential[:, None]
    partial_scores = _exact_matmul(weights * is_essential, postings)
    all_queries = np.arange(len(weights))
    query_idx, row_idx = np.nonzero(
        partial_scores > partial_thresholds[all_queries, n_nonessential][:, None]
    )
    scores = partial_scores[query_idx, row_idx]
    while len(query_idx) and n_nonessential.any():
        term_idx = term_order[all_queries, n_nonessential - 1]
        term_weights = np.where(n_nonessential > 0, weights[all_queries, term_idx], 0)
        n_nonessential = np.maximum(n_nonessential - 1, 0)
        scores += term_weights[query_idx] * postings[term_idx[query_idx], row_idx]
        competitive = np.flatnonzero(
            scores > partial_thresholds[all_queries, n_nonessential][query_idx]
        )
        query_idx = query_idx[competitive]
        row_idx = row_idx[competitive]
        scores = scores[competitive]
    return query_idx, row_idx, scores


def _exact_matmul(weights: np.ndarray, postings: np.ndarray) -> np.ndarray:
    """Compute the exact matrix product, using much faster float64 when no rounding can occur."""
    left = weights.astype(float)
    right = postings.astype(float)
    if np.abs(left).max(axis=0) @ np.abs(right).max(axis=1) < _EXACT_DOUBLE_LIMIT:
        return (left @ right).astype(np.int64)
    return weights @ postings


def _merge_top_k(
    top_rows: np.ndarray,
    top_scores: np.ndarray,
    query_idx: np.ndarray,
    row_idx: np.ndarray,
    scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge newly scored pairs into each query's current top-k rows and scores."""
    n_queries, k = top_rows.shape
    query_idx = np.concatenate([np.repeat(np.arange(n_queries), k), query_idx])
    row_idx = np.concatenate([top_rows.ravel(), row_idx])
    scores = np.concatenate([top_scores.ravel(), scores])
    order = np.lexsort((row_idx, -scores, query_idx))
    top_idx = order[
        lengths_to_offsets(np.bincount(query_idx))[:-1, None] + np.arange(k)
    ]
    return row_idx[top_idx], scores[top_idx]


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert query and candidate vectors to zero-padded matrices of equal width."""
    lengths = [pc.list_value_length(vectors).to_numpy() for vectors in columns]
    width = max(sizes.max(initial=1) for sizes in lengths)
    matrices = [np.zeros((len(sizes), width), np.int64) for sizes in lengths]
    for matrix, sizes, vectors in zip(matrices, lengths, columns):
        matrix[np.arange(width) < sizes[:, None]] = pc.list_flatten(vectors).to_numpy()
    query_max_abs, candidate_max_abs = (
        np.abs(matrix, dtype=float).max(axis=0, initial=0) for matrix in matrices
    )
    if query_max_abs @ candidate_max_abs > _SCORE_LIMIT:
        raise OverflowError(
            "The inner products may not fit 64 bits; quantize on a smaller scale"
        )
    return matrices
