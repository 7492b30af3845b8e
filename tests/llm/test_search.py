import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from farelake.llm import queries
from farelake.llm.search import (
    _find_pairs_above_threshold,
    quantize,
    top_inner_products,
)
from tests.comparison import assert_matches_sql
from tests.llm.texts import with_colliding_columns


def make_vectors_df(spark, rows, element_type=pa.int64()):
    ids, vectors = zip(*rows) if rows else ([], [])
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(element_type)),
    }
    return spark.createDataFrame(pa.table(columns))


def brute_force_top_k(query_rows, corpus_rows, k):
    for query_id, query in query_rows:
        scored = [
            (-int(np.dot(query, vector)), vec_id)
            for vec_id, vector in corpus_rows
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


def test_nearest_embeddings_matches_reference_sql(spark, ordinary_folder):
    result = queries.nearest_embeddings(spark, ordinary_folder)
    assert_matches_sql(result, ordinary_folder, queries.NEAREST_EMBEDDINGS_SQL)


@pytest.mark.parametrize(("spread", "shard_values"), [(1, 600), (100, 1 << 19)])
def test_top_k_matches_brute_force_with_ties_duplicates_and_sharding(
    spark, spread, shard_values
):
    vectors = np.random.default_rng(0).integers(-spread, spread + 1, (3000, 8))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist(), start=-50))
    query_df = make_vectors_df(spark, rows[::20])
    corpus_df = with_colliding_columns(make_vectors_df(spark, rows))
    result = top_inner_products(query_df, corpus_df, 7, shard_values=shard_values)
    assert sorted(result.collect()) == sorted(brute_force_top_k(rows[::20], rows, 7))


@pytest.mark.parametrize("threshold", [-(10**6), -50, 0, 150, 10**6])
def test_pruning_keeps_all_pairs_above_threshold(threshold):
    rng = np.random.default_rng(1)
    weights = rng.integers(-9, 10, (40, 12))
    postings = rng.integers(-9, 10, (12, 200))
    postings[:3] = -np.abs(postings[:3]) - 1
    query_indices, row_indices, pair_scores = _find_pairs_above_threshold(
        weights, postings, np.full(40, threshold)
    )
    all_scores = weights @ postings
    assert np.array_equal(
        [query_indices, row_indices], np.nonzero(all_scores > threshold)
    )
    assert np.array_equal(pair_scores, all_scores[query_indices, row_indices])


@pytest.mark.parametrize("size", [2**25, 2**30])
def test_scores_are_exact_beyond_double_precision(size):
    weights = np.array([[size, 1]])
    postings = np.array([[size, size], [1, 2]])
    assert _find_pairs_above_threshold(weights, postings, np.array([-1]))[
        2
    ].tolist() == [size**2 + 1, size**2 + 2]


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    edge_case_vectors = [
        [0.5, -0.001],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
    ]
    vectors_df = make_vectors_df(
        spark, list(enumerate(edge_case_vectors)), pa.float32()
    )
    quantized_df = vectors_df.select(quantize(col("embedding")))
    assert [vector for (vector,) in quantized_df.collect()] == [
        [128, -1],
        [],
        None,
        None,
        None,
        None,
    ]


def test_handles_nulls_duplicates_and_mismatched_dimensions(spark):
    rows = [
        (1, [2, 1]),
        (1, [2, 1]),
        (2, [-3]),
        (3, []),
        (4, [1, 1, 9]),
        (4, [1, 1, 9]),
    ]
    corpus_df = make_vectors_df(
        spark, [*rows, (None, [9, 9]), (5, None), (6, [9, None])]
    )
    result = top_inner_products(
        corpus_df.filter("vec_id IN (1, 5, 6) OR vec_id IS NULL"), corpus_df, 9
    )
    assert sorted(result.collect()) == [
        (1, 1, 4, 3),
        (1, 2, 4, 3),
        (1, 3, 3, 0),
        (1, 4, 2, -6),
    ]
    self_match_df = top_inner_products(
        corpus_df.filter("vec_id = 1"), corpus_df, 1, skip_own_id=False
    )
    assert self_match_df.collect() == [(1, 1, 1, 5)]


def test_empty_input_returns_no_rows_and_overflow_raises(spark):
    empty_df = make_vectors_df(spark, [])
    overflow_df = make_vectors_df(spark, [(1, [2**40]), (2, [2**40])])
    assert top_inner_products(empty_df, overflow_df, 1).collect() == []
    assert top_inner_products(overflow_df, empty_df, 1).collect() == []
    with pytest.raises(PythonException, match="64 bits"):
        top_inner_products(overflow_df, overflow_df, 1).collect()
