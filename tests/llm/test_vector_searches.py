"""Test HNSW and pivot-based vector search against brute-force results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, size

from tests.llm.support import collect_sorted_tuples, with_conflicting_columns
from tests.support import assert_matches_sql
from tripgauge.llm import nearest, pivots, queries, queries_sql, vectors
from tripgauge.llm.small_world import HNSWGraph
from tripgauge.sources.tables import create_small_dataframe

EDGE_CASE_VECTORS = [
    (1, [1.0, 0.0]),
    (2, [0.0, 1.0]),
    (3, [0.0, 1.0]),
    (3, [0.0, 1.0]),
    (4, [0.0, -1.0]),
    (5, [2.0]),
    (6, [0.0, 0.0]),
    (7, []),
    (8, None),
    (9, [1.0, None]),
    (10, [math.nan, 1.0]),
    (11, [1.0, -math.inf]),
    (None, [1.0, 0.0]),
]
CONFLICTING_COLUMNS = (
    "shard",
    "block",
    "score",
    "rank",
    "query_id",
    "pivot",
    "distance",
    "key",
)


def table(spark, rows, element_type="double"):
    return create_small_dataframe(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    ).repartition(3)


def brute_force_top_k(costs, query_id, k):
    return [
        vec_id
        for vec_id in np.lexsort([np.arange(len(costs)), costs]).tolist()
        if vec_id != query_id
    ][:k]


def compute_recall(results, matrix, query_ids):
    """Return recall@10, after asserting that every score matches the Euclidean distance."""
    assert [row.score for row in results] == pytest.approx(
        [np.linalg.norm(matrix[row.query_id] - matrix[row.vec_id]) for row in results],
        rel=1e-12,
    )
    ground_truth = {
        (q, vec_id)
        for q in query_ids
        for vec_id in brute_force_top_k(
            np.linalg.norm(matrix - matrix[q], axis=1), q, 10
        )
    }
    assert len(results) == len(ground_truth)
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


@pytest.mark.parametrize(
    "shape", ["uniform", "clusters", "a third are copies", "a third are near copies"]
)
def test_hnsw_search_has_high_recall(spark, monkeypatch, shape):
    monkeypatch.setattr(vectors, "BLOCK_QUERIES", 50)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 48))
    if shape == "clusters":
        matrix += 30 * matrix[np.arange(3000) % 37]
    elif shape != "uniform":
        matrix[::3] = matrix[0] + ("near" in shape) * 1e-5 * matrix[::3]
    vectors_df = table(spark, enumerate(matrix.tolist()))
    index_df = nearest.build_hnsw_index(vectors_df, shard_rows=1200)
    assert sorted(
        row[0] for row in index_df.select(explode("members")).collect()
    ) == list(range(3000))
    results = nearest.find_nearest_neighbours(
        index_df, vectors_df.filter("vec_id % 20 = 0")
    ).collect()
    assert compute_recall(results, matrix, range(0, 3000, 20)) >= 0.97


def test_hnsw_layers_shrink_and_have_bounded_degree():
    graph = HNSWGraph.build(
        np.random.default_rng(2).normal(size=(700, 8)), degree=8, beam=32
    )
    assert [layer.shape for layer in graph.layers] == [
        (700, 16),
        (87, 8),
        (10, 8),
        (1, 8),
    ]
    for layer in graph.layers[:-1]:
        for node, row in enumerate(layer.tolist()):
            neighbours = [neighbour for neighbour in row if neighbour >= 0]
            assert (
                neighbours
                and node not in neighbours
                and len(set(neighbours)) == len(neighbours)
                and max(neighbours) < len(layer)
            )


def test_saved_hnsw_index_handles_edge_case_vectors(spark, tmp_path):
    vectors_df = with_conflicting_columns(
        table(spark, EDGE_CASE_VECTORS), *CONFLICTING_COLUMNS
    )
    nearest.build_hnsw_index(vectors_df, shard_rows=5).write.parquet(
        str(tmp_path / "index")
    )
    results = nearest.find_nearest_neighbours(
        spark.read.parquet(str(tmp_path / "index")), vectors_df
    ).collect()
    assert {row.query_id for row in results} == {1, 2, 3, 4, 5}
    diagonal = math.sqrt(2)
    assert collect_sorted_tuples(row[1:] for row in results if row.query_id == 1) == [
        (1, 5, 1.0),
        (2, 2, diagonal),
        (3, 3, diagonal),
        (4, 3, diagonal),
        (5, 4, diagonal),
    ]


def test_approximate_neighbours_job_has_high_recall(spark, corpus):
    embedding_rows = (
        queries.read_corpus_table(spark, corpus, "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    matrix = np.array([row.embedding for row in embedding_rows])
    assert (
        compute_recall(
            queries.approximate_neighbours(spark, corpus).collect(),
            matrix,
            range(0, len(matrix), 100),
        )
        >= 0.9
    )


@pytest.mark.parametrize("spread", [2, 1000, 10**9])
def test_pivot_search_is_exact_with_ties_duplicates_and_large_inner_products(
    spark, monkeypatch, spread
):
    monkeypatch.setattr(vectors, "BLOCK_QUERIES", 40)
    monkeypatch.setattr(pivots, "RING_ROWS", 16)
    matrix = np.random.default_rng(3).integers(-spread, spread + 1, size=(1500, 4))
    matrix[::3], matrix[20] = matrix[0], 0
    vectors_df = table(spark, enumerate(matrix.tolist()), "long")
    index = pivots.build_pivot_index(
        vectors_df, n_pivots=12, annulus_rows=70, sample_rows=300
    )
    assert index.annuli.agg(F.max(size("ids")), F.sum(size("ids"))).first() == (
        70,
        1500,
    )
    expected = [
        (query_id, rank, vec_id, int(matrix[vec_id] @ matrix[query_id]))
        for query_id in range(0, 1500, 10)
        for rank, vec_id in enumerate(
            brute_force_top_k(-(matrix @ matrix[query_id]), query_id, 10), 1
        )
    ]
    assert collect_sorted_tuples(
        pivots.find_top_inner_products(index, vectors_df.filter("vec_id % 10 = 0"))
    ) == collect_sorted_tuples(expected)


def test_pivot_bounds_prune_distant_annuli(spark, monkeypatch):
    rng = np.random.default_rng(4)
    matrix = 1000 * np.eye(8, dtype=int)[np.arange(800) % 8] + rng.integers(
        -9, 10, size=(800, 8)
    )
    vectors_df = table(spark, enumerate(matrix.tolist()), "long")
    visit_counts = []
    original_search = pivots._search_annuli

    def search_spy(index, visits_df, k):
        visit_counts.append(visits_df.count())
        return original_search(index, visits_df, k)

    monkeypatch.setattr(pivots, "_search_annuli", search_spy)
    index = pivots.build_pivot_index(vectors_df, n_pivots=32, annulus_rows=50)
    assert (
        pivots.find_top_inner_products(
            index, vectors_df.filter("vec_id < 40"), k=1
        ).count()
        == 40
    )
    assert sum(visit_counts) < 0.25 * 40 * index.annuli.count()


def test_pivot_search_handles_edge_case_vectors(spark):
    vectors_df = pivots.quantize(
        with_conflicting_columns(
            table(spark, [*EDGE_CASE_VECTORS, (12, [1e30, 0.0])]), *CONFLICTING_COLUMNS
        ),
        steps=2,
    )
    results = pivots.find_top_inner_products(
        pivots.build_pivot_index(
            with_conflicting_columns(vectors_df, *CONFLICTING_COLUMNS)
        ),
        vectors_df,
    ).collect()
    assert {row.query_id for row in results} == {1, 2, 3, 4, 5, 6, 7}
    ranked = sorted(row[1:] for row in results if row.query_id == 2)
    assert ranked == [
        (1, 3, 4),
        (2, 3, 4),
        (3, 1, 0),
        (4, 5, 0),
        (5, 6, 0),
        (6, 7, 0),
        (7, 4, -4),
    ]


@pytest.mark.parametrize(
    "indexed, asked", [([], []), ([], EDGE_CASE_VECTORS), (EDGE_CASE_VECTORS, [])]
)
def test_empty_index_or_queries_return_no_results(spark, indexed, asked):
    vectors_df = table(spark, indexed)
    queries_df = table(spark, asked)
    assert (
        nearest.find_nearest_neighbours(
            nearest.build_hnsw_index(vectors_df), queries_df
        ).count()
        == 0
    )
    index = pivots.build_pivot_index(pivots.quantize(vectors_df))
    assert (
        pivots.find_top_inner_products(index, pivots.quantize(queries_df)).count() == 0
    )


def test_exact_top_products_match_reference_sql(spark, corpus):
    assert_matches_sql(
        queries.exact_top_products(spark, corpus),
        queries_sql.TOP_INNER_PRODUCTS,
        corpus,
    )
