"""Tests for k-means tree nearest neighbor search against brute force."""

import math
from itertools import islice

import numpy as np
import pytest

from tests.llm.corpus import connect_corpus_db, table
from tests.support import assert_rows, collect_sorted_rows
from tritally.llm import jobs
from tritally.llm.kmeans_tree import KMeansTree
from tritally.llm.nearest_neighbors import VectorIndex, calibrated_search

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def cosine_similarity(a, b) -> float:
    return math.fsum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)


def brute_force(vectors: dict, query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        candidates = sorted(
            (-cosine_similarity(vectors[query_id], v), n)
            for n, v in vectors.items()
            if n != query_id
        )
        results += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(candidates[:k], start=1)
        ]
    return results


def recall(actual, expected) -> float:
    actual, expected = (
        {(row[0], row[2]) for row in rows} for rows in (actual, expected)
    )
    return len(actual & expected) / len(expected)


def generate_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 12))[np.arange(count) % 30] + rng.normal(
        0, 0.4, (count, 12)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_query_visits_assigned_leaf_first_and_each_leaf_once():
    vectors = generate_clustered_vectors(500)
    tree = KMeansTree.fit(vectors, branching=3, leaf_rows=10, seed=0)
    for vector, leaf in zip(vectors[:50], tree.leaves_of(vectors)):
        order = list(tree.best_bins(vector))
        assert order[0] == leaf and sorted(order) == list(range(tree.leaf_count()))


def test_calibration_generalizes_to_held_out_queries_and_unsampled_rows(spark):
    vectors = dict(enumerate(generate_clustered_vectors(3000).tolist()))
    df = table(spark, vectors.items(), EMBEDDING_SCHEMA)
    index = VectorIndex(df, branching=4, leaf_rows=10, sample_rows=800, shelf_rows=200)
    leaf_visits, achieved_recall = index.calibrate(
        df.filter("vec_id % 29 != 0"), 5, 0.9, sample_queries=80
    )
    assert achieved_recall >= 0.9 and 1 < leaf_visits < index.tree.leaf_count() / 5
    result = collect_sorted_rows(
        index.search(df.filter("vec_id % 29 = 0"), 5, leaf_visits)
    )
    assert recall(result, brute_force(vectors, range(0, 3000, 29), 5)) >= 0.9


def test_duplicate_vectors_across_shards_break_ties_by_id(spark):
    vectors = {
        n: [1.0] * 12 if n % 3 == 0 else v
        for n, v in enumerate(generate_clustered_vectors(600).tolist())
    }
    df = table(spark, vectors.items(), EMBEDDING_SCHEMA)
    index = VectorIndex(df, leaf_rows=20, shelf_rows=30)
    result = index.search(df.filter("vec_id % 20 = 0"), 5, index.tree.leaf_count())
    assert_rows(result, brute_force(vectors, range(0, 600, 20), 5))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = {0: [1.0, 0.0], 1: [1e-150, 1e-150], 2: [-1e150, 0.0]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid.items(),
        (0, valid[0]),
        (None, valid[0]),
        *enumerate(invalid, start=10),
    ]
    df = table(spark, rows, EMBEDDING_SCHEMA)
    result = VectorIndex(df, leaf_rows=1).search(df, 5, leaf_visits=1)
    assert_rows(result, brute_force(valid, valid, 5))


def test_searches_each_dimensionality_separately(spark):
    vectors_2d = {0: [1.0, 0.0], 1: [1.0, 1.0], 2: [0.0, 1.0], 3: [-1.0, 0.5]}
    vectors_3d = {50: [1.0, 2.0, 3.0], 51: [3.0, 2.0, 1.0]}
    df = table(
        spark,
        [*vectors_2d.items(), *vectors_3d.items(), (100, [1.0])],
        EMBEDDING_SCHEMA,
    )
    result = calibrated_search(df, df.filter("vec_id % 50 = 0"), 5)
    assert_rows(
        result[result.columns[:4]],
        brute_force(vectors_2d, [0], 5) + brute_force(vectors_3d, [50], 5),
    )


def test_candidate_count_scales_sublinearly(spark):
    def candidates_per_query(count: int) -> float:
        rng = np.random.default_rng(count)
        vectors = rng.normal(
            rng.normal(size=(count // 100, 16)).repeat(100, axis=0), 0.1
        )
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        df = table(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
        step = count // 200
        index = VectorIndex(df, sample_rows=2000)
        queries = df.filter(f"vec_id % {step} = 0")
        leaf_visits, _ = index.calibrate(queries, 5, 0.9)
        nearest = np.argsort(-vectors[::step] @ vectors.T)[:, 1:6]
        expected = [
            (n * step, 0, neighbor)
            for n, neighbors in enumerate(nearest)
            for neighbor in neighbors
        ]
        assert (
            recall(collect_sorted_rows(index.search(queries, 5, leaf_visits)), expected)
            >= 0.9
        )
        assert index.leaf_sizes.max() <= 96
        visited = (
            list(islice(index.tree.best_bins(vector), leaf_visits))
            for vector in vectors[::step]
        )
        return np.mean([index.leaf_sizes[leaves].sum() for leaves in visited])

    assert candidates_per_query(100_000) < 2 * candidates_per_query(10_000)


@pytest.mark.parametrize("rows", [[], [(0, [1.0] * 5000)]])
def test_returns_no_rows_without_candidates(spark, rows):
    df = table(spark, rows, EMBEDDING_SCHEMA)
    assert_rows(calibrated_search(df, df, 5), [])


def test_job_meets_recall_target_with_exact_scores(spark, medium_dir):
    rows = (
        connect_corpus_db(medium_dir)
        .sql("SELECT vec_id, embedding FROM embeddings")
        .fetchall()
    )
    vectors = dict(rows)
    result = collect_sorted_rows(jobs.nearest_neighbors(spark, medium_dir))
    expected = brute_force(vectors, sorted(n for n in vectors if n % 50 == 0), 5)
    assert [row[:2] for row in result] == [row[:2] for row in expected] and recall(
        result, expected
    ) >= 0.9
    for query_id, _, neighbor_id, score, *_ in result:
        assert score == pytest.approx(
            cosine_similarity(vectors[query_id], vectors[neighbor_id]), abs=1e-14
        )
