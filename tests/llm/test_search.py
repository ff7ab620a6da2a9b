"""Tests for exact and approximate vector search against a brute-force baseline."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallybox.llm.collision_search import CollisionIndex, LshConfig, nearest_neighbours
from tallybox.llm.exact_search import BucketSearch, top_inner_products
from tallybox.llm.vectors import Vectors, recall

SCHEMA = "vec_id bigint, embedding array<double>"
UNUSABLE = [
    (900, None),
    (910, [None] * 4),
    (920, [math.nan] * 4),
    (930, [1.0, 2.0, -math.inf, 0.0]),
    (None, [9.0] * 4),
]


def matrix(kind, n_vectors, dimension):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(n_vectors, dimension))
    if kind == "clustered":
        values = (
            0.1 * values + rng.normal(size=(20, dimension))[np.arange(n_vectors) % 20]
        )
    if kind == "copies":
        values[::3] = values[0]
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    return values * rng.lognormal(0, 1, (n_vectors, 1)) if kind == "uneven" else values


def brute_force_search(vectors, query_ids, k):
    results = []
    for query_id in query_ids:
        candidates = [
            (vec_id, v)
            for vec_id, v in vectors.items()
            if vec_id != query_id and len(v) == len(vectors[query_id])
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in candidates
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def quantize_vectors(vectors):
    return {vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in vectors}


@pytest.mark.parametrize(
    "kind, most_verified",
    [("even", 1), ("uneven", 0.3), ("clustered", 0.3), ("copies", 1)],
)
def test_pruning_skips_inner_products_without_changing_results(kind, most_verified):
    vectors = Vectors(np.arange(2000), matrix(kind, 2000, 16))
    queries = Vectors(vectors.ids[::50], vectors.matrix[::50])
    search = BucketSearch(queries, vectors, 5, 256)
    hits = search.run()
    expected = brute_force_search(
        quantize_vectors(enumerate(vectors.matrix)), queries.ids, 5
    )
    assert list(zip(queries.ids[hits.queries], hits.rows, hits.scores)) == [
        (q, n, s) for q, _, n, s in expected
    ]
    assert search.n_verified <= most_verified * 40 * 2000


@pytest.mark.parametrize(
    "kind, most_verified",
    [("even", 0.25), ("uneven", 1), ("clustered", 0.1), ("copies", 0.4)],
)
def test_collision_counting_has_high_recall_with_few_candidates(kind, most_verified):
    vectors = Vectors(np.arange(4000), matrix(kind, 4000, 64))
    queries = Vectors(vectors.ids[::50], vectors.matrix[::50])
    index = CollisionIndex(vectors, LshConfig())
    hits = index.search(queries, 20)
    scores = queries.matrix @ vectors.matrix.T
    scores[np.arange(80), queries.ids] = -np.inf
    assert np.bincount(hits.queries).tolist() == [20] * 80
    assert (hits.scores >= np.sort(scores)[hits.queries, -20] - 1e-12).mean() >= 0.97
    assert index.n_verified <= most_verified * scores.size


def make_edge_case_vectors():
    rows = [
        (n, [float(x) for x in row])
        for n, row in enumerate(np.random.default_rng(0).integers(-2, 3, (200, 4)))
    ]
    return rows + [
        (200, [0.0] * 4),
        (210, [1.0, 2.0]),
        (211, [0.5, -1.0]),
        (220, [3.0]),
        (230, []),
        (231, []),
    ]


def test_exact_search_across_blocks_with_ties_and_edge_cases(spark):
    rows = [*make_edge_case_vectors(), (241, [1e12 + 1, -0.001, 0.0, 3.0])]
    vectors_df = spark.createDataFrame(
        [*rows, *rows[:20], *UNUSABLE], SCHEMA
    ).withColumn("score", F.lit("stale"))
    actual_df = top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        5,
        rows_per_block=40,
        queries_per_block=8,
    )
    assert sorted(map(tuple, actual_df.collect())) == brute_force_search(
        quantize_vectors(rows), range(0, 240, 10), 5
    )


def test_overflowing_scores_are_clamped_to_int64_range(spark):
    vectors_df = spark.createDataFrame(
        [(0, [1e300]), (1, [-1e30]), (2, [1e30]), (3, [0.0])], SCHEMA
    )
    actual_rows = (
        top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df, 5)
        .orderBy("rank")
        .collect()
    )
    assert [(row.vec_id, row.score) for row in actual_rows] == [
        (2, 2**63 - 1),
        (3, 0),
        (1, -(2**63)),
    ]


def test_approximate_search_across_blocks_with_ties_and_edge_cases(spark):
    rows = make_edge_case_vectors()
    vectors_df = spark.createDataFrame(
        [*rows, *rows[:20], *UNUSABLE], SCHEMA
    ).withColumn("rank", F.lit("stale"))
    actual_df = nearest_neighbours(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        5,
        rows_per_block=40,
        queries_per_block=8,
    )
    nonzero_vectors = {vec_id: vector for vec_id, vector in rows if any(vector)}
    expected = brute_force_search(
        nonzero_vectors, [vec_id for vec_id in nonzero_vectors if vec_id % 10 == 0], 5
    )
    actual = sorted(map(tuple, actual_df.collect()))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == np.dot(nonzero_vectors[query_id], nonzero_vectors[vec_id])
        for query_id, _, vec_id, score in actual
    )
    assert recall(actual_df, spark.createDataFrame(expected, actual_df.schema)) >= 0.95


@pytest.mark.parametrize("search", [top_inner_products, nearest_neighbours])
def test_search_returns_no_rows_without_queries_or_candidates(spark, search):
    single_df = spark.createDataFrame([(0, [1.0])], SCHEMA)
    empty_df = spark.createDataFrame([], SCHEMA)
    assert [
        search(*inputs, 3).count()
        for inputs in (
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        )
    ] == [0, 0, 0]
