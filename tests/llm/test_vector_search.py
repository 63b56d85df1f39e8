"""Tests for ANN and exact search against brute force, Hilbert keys and early termination."""

from itertools import product

import duckdb
import numpy as np
import pytest

from orderlens.llm import queries
from orderlens.llm.curve_search import CurveSettings, nearest_neighbours
from orderlens.llm.hilbert import hilbert_keys
from orderlens.llm.queries_sql import TOP_INNER_PRODUCTS
from orderlens.llm.threshold_search import SortedLists, exact_top_k
from orderlens.llm.vectors import Vectors
from tests.llm.corpora import embeddings, read_column_mapping
from tests.support import collect_sorted_rows

INVALID_VECTORS = [
    (None, [1.0]),
    (900, None),
    (901, [1.0, None]),
    (902, [np.nan]),
    (903, [np.inf, 1.0]),
]


def brute_force(vectors: dict, query_ids, k: int) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rows = []
    for query_id in sorted(query_ids):
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        top_indices = [
            i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id
        ][:k]
        rows += [
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_indices, 1)
        ]
    return rows


def quantise(vectors: dict) -> dict:
    return {
        n: np.floor(256 * np.array(vector)).astype(int) for n, vector in vectors.items()
    }


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Return the fraction of expected hits retrieved with an exactly matching score."""
    hits = {(query_id, vec_id, score) for query_id, _, vec_id, score in actual}
    return np.mean(
        [(query_id, vec_id, score) in hits for query_id, _, vec_id, score in expected]
    )


def to_float32_vectors(matrix: np.ndarray) -> dict:
    return dict(enumerate(matrix.astype(np.float32).tolist()))


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_narrow_windows_find_clustered_neighbours_with_varying_norms(
    spark, large_data_paths
):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(100, 24))[rng.integers(100, size=4000)]
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = to_float32_vectors(5 * centroids + rng.normal(0, 0.1, centroids.shape))
    vectors_df = embeddings(spark, vectors.items())
    settings = CurveSettings(curves=8, block_rows=32, block_queries=4)
    result = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 5 = 0"), 10, settings=settings
    )
    assert result.sample_recall >= 0.95 and result.reach < 100
    assert (
        recall(
            collect_sorted_rows(result.neighbours),
            brute_force(vectors, range(0, 4000, 5), 10),
        )
        >= 0.9
    )


def test_nearest_neighbours_handles_ties_and_edge_cases(spark):
    valid = {n: [1.0, 0.5] for n in range(6)} | {6: [2.0, 0.0], 7: [-1.0, 3.0]}
    edge_cases = [
        (6, [2.0]),
        (7, [-1.0, 3.0]),
        (7, [-2.0, 9.0]),
        (904, [0.0, 0.0]),
        (905, []),
        *INVALID_VECTORS,
    ]
    vectors_df = embeddings(spark, [*valid.items(), *edge_cases])
    assert collect_sorted_rows(
        nearest_neighbours(vectors_df, vectors_df, 20).neighbours
    ) == brute_force(valid, valid, 20)


def test_nearest_neighbours_recall_on_sample_embeddings(spark, sample_dir):
    vectors = read_column_mapping(sample_dir, "embeddings", "vec_id", "embedding")
    expected = brute_force(vectors, [n for n in vectors if n % 20 == 0], 20)
    actual = collect_sorted_rows(queries.embedding_neighbours(spark, sample_dir))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9


def test_threshold_search_terminates_early():
    rng = np.random.default_rng(1)
    matrix = (rng.pareto(1.5, (5000, 4)) * rng.choice([-100, 100], (5000, 4))).astype(
        int
    )
    shard = Vectors(np.arange(5000), matrix)
    hits, num_scored = SortedLists(shard).top(shard.take(slice(3)), 5)
    assert num_scored < 500
    assert list(zip(hits.queries, hits.ranks(), hits.ids, hits.scores)) == brute_force(
        dict(enumerate(matrix)), range(3), 5
    )


@pytest.mark.parametrize("k", [5, 500])
def test_top_k_handles_ties_and_edge_cases_across_shards(spark, k):
    vectors = to_float32_vectors(
        np.random.default_rng(2).integers(-2, 3, (200, 3)) / 300
    )
    edge_cases = [
        (200, []),
        (201, [0.5]),
        (0, vectors[0]),
        (904, [1e30]),
        *INVALID_VECTORS,
    ]
    vectors_df = embeddings(spark, [*vectors.items(), *edge_cases])
    top_k_df = exact_top_k(
        vectors_df, vectors_df.where("vec_id >= 180"), k, shard_rows=30, block_queries=8
    )
    vectors |= {200: [0.0, 0.0, 0.0], 201: [0.5, 0.0, 0.0]}
    assert collect_sorted_rows(top_k_df) == brute_force(
        quantise(vectors), range(180, 202), k
    )


def test_top_k_on_sample_embeddings_matches_brute_force(spark, sample_dir):
    vectors = quantise(
        read_column_mapping(sample_dir, "embeddings", "vec_id", "embedding")
    )
    expected = brute_force(vectors, [n for n in vectors if n % 50 == 0], 5)
    assert (
        collect_sorted_rows(queries.top_inner_products(spark, sample_dir)) == expected
    )
    conn = duckdb.connect()
    conn.sql(f"CREATE VIEW embeddings AS FROM '{sample_dir}/embeddings.parquet'")
    assert sorted(conn.sql(TOP_INNER_PRODUCTS).fetchall()) == expected


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_empty_or_single_row_table_returns_no_neighbours(spark, rows):
    rows = embeddings(spark, rows)
    assert exact_top_k(rows, rows, 5).collect() == []
    assert nearest_neighbours(rows, rows, 5).neighbours.collect() == []
