import math

import duckdb
import numpy as np
import pytest

from meterlake.llm import queries
from meterlake.llm.mtree import MTree
from meterlake.llm.vector_search import Tile, build_index, quantize, top_k
from tests.llm.corpora import with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def make_clustered_vectors(count, spread):
    rng = np.random.default_rng(0)
    return rng.integers(-60, 60, (20, 6))[rng.integers(0, 20, count)] + rng.integers(
        -spread, spread + 1, (count, 6)
    )


def exact_nearest_neighbors(vectors, query_id, k):
    scores = (vectors @ vectors[query_id]).tolist()
    ranked_ids = sorted(
        set(range(len(vectors))) - {query_id},
        key=lambda vec_id: (-scores[vec_id], vec_id),
    )
    return [(vec_id, scores[vec_id]) for vec_id in ranked_ids[:k]]


@pytest.mark.parametrize("spread", [0, 2, 100])
@pytest.mark.parametrize("page_size", [2, 7, 96])
def test_mtree_search_matches_brute_force(spread, page_size):
    vectors = make_clustered_vectors(400, spread)
    ids = np.arange(400)
    hits = MTree.build(ids, vectors, page_size).search(ids[:30], vectors[:30], 10)
    assert [list(zip(*hit)) for hit in zip(hits.ids, hits.scores)] == [
        exact_nearest_neighbors(vectors, q, 10) for q in range(30)
    ]


@pytest.mark.parametrize("spread", [0, 2, 100])
@pytest.mark.parametrize("page_size", [2, 7, 200])
def test_incremental_search_is_exact_across_trees_with_different_vector_norms(
    spread, page_size
):
    vectors, ids, hits = make_clustered_vectors(400, spread), np.arange(400), None
    vectors[1::3] *= 3
    for shard in range(3):
        hits = MTree.build(ids[shard::3], vectors[shard::3], page_size).search(
            ids[:30], vectors[:30], 10, hits
        )
    assert [list(zip(*hit)) for hit in zip(hits.ids, hits.scores)] == [
        exact_nearest_neighbors(vectors, q, 10) for q in range(30)
    ]


def test_pruning_skips_most_dot_products_on_clustered_vectors():
    vectors = make_clustered_vectors(4000, 2)
    ids = np.arange(4000)
    assert (
        MTree.build(ids, vectors, 16).search(ids[:20], vectors[:20], 5).products
        < 20 * 4000 / 3
    )


def test_top_k_is_exact_across_multiple_trees_and_query_blocks(spark):
    vectors = make_clustered_vectors(300, 1)
    vectors[::3] = vectors[0]
    vectors_df = spark.createDataFrame(
        enumerate(vectors.tolist()), "vec_id long, vector array<long>"
    )
    index = build_index(vectors_df, tree_size=50, page_size=4)
    tile = Tile(block_size=8, blocks=2, trees=2)
    result_df = top_k(index, vectors_df.filter("vec_id < 25"), k=6, tile=tile)
    expected = [
        (q, rank, *hit)
        for q in range(25)
        for rank, hit in enumerate(exact_nearest_neighbors(vectors, q, 6), 1)
    ]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_nearest_vectors_query_matches_reference_sql(spark, medium_tables):
    conn = duckdb.connect()
    conn.register(
        "embeddings",
        queries.read_corpus_table(spark, medium_tables, "embeddings").toArrow(),
    )
    expected = conn.sql(queries.NEAREST_VECTORS_SQL).fetchall()
    assert sorted(
        map(tuple, queries.nearest_vectors(spark, medium_tables).collect())
    ) == sorted(expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    def run_search(rows):
        vectors_df = quantize(
            with_conflicting_columns(spark.createDataFrame(rows, EMBEDDING_SCHEMA)),
            scale=2,
        )
        return sorted(
            map(
                tuple,
                top_k(
                    build_index(vectors_df), vectors_df.filter("vec_id = 0"), k=20
                ).collect(),
            )
        )

    valid_rows = [
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (1, [-0.1, 0.0]),
        (2, [1.0]),
        (3, []),
        (4, [0.0, 0.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan, 1.0]),
        (8, [math.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    assert run_search(valid_rows + invalid_rows) == [
        (0, 1, 2, 4),
        (0, 2, 3, 0),
        (0, 3, 4, 0),
        (0, 4, 1, -2),
    ]
    assert run_search(valid_rows[:1]) == run_search([]) == []
