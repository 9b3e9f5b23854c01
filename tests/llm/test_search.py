from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from quayside.llm.mtree import NO_CHILD, MTree
from quayside.llm.search import build_index, top_k
from quayside.llm.vectors import quantise
from tests.helpers import bag, make_df
from tests.llm.samples import EMBEDDING_SCHEMA, add_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"
TRIPLES = st.tuples(*[st.integers(-3, 3) | st.integers(-(10**9), 10**9)] * 3)


def brute_force_top_k(ids, vectors, query, k, skip_id) -> list[tuple]:
    scored = zip((vectors @ query).tolist(), ids.tolist(), strict=True)
    candidates = (hit for hit in scored if hit[1] != skip_id)
    return sorted(candidates, key=lambda hit: (-hit[0], hit[1]))[:k]


def search_one(tree, query, k, skip_id) -> tuple[list[tuple], int]:
    hits, n_computations = tree.search(query[None], k, np.array([skip_id]))
    return (
        list(zip(hits.score.tolist(), hits.vec_id.tolist(), strict=True)),
        n_computations,
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(TRIPLES, min_size=1, max_size=60),
    TRIPLES,
    st.integers(1, 6),
    st.integers(2, 5),
)
def test_mtree_search_matches_brute_force(rows, query, k, page_size):
    ids = np.arange(len(rows))[::-1]
    vectors = np.array(rows)
    query = np.array(query)
    hits, _ = search_one(MTree.build(ids, vectors, page_size), query, k, skip_id=0)
    assert hits == brute_force_top_k(ids, vectors, query, k, skip_id=0)


def test_pruning_skips_most_computations_on_clustered_vectors():
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, 32))
    centroids *= 256 / np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = (centroids[np.arange(4000) % 40] + rng.normal(size=(4000, 32))).astype(
        np.int64
    )
    tree = MTree.build(np.arange(4000), vectors, page_size=32)
    results = [search_one(tree, vectors[i], 5, i) for i in range(40)]
    assert [hits for hits, _ in results] == [
        brute_force_top_k(np.arange(4000), vectors, vectors[i], 5, i) for i in range(40)
    ]
    assert np.mean([n_computations for _, n_computations in results]) < 4000 / 5
    _, n_batch_computations = tree.search(vectors, 5, np.arange(4000))
    assert n_batch_computations / 4000 < 4000 / 5


@pytest.mark.parametrize("largest", [2, 300, 2**25, 10**9])
def test_batch_search_matches_per_query_brute_force(largest, monkeypatch):
    monkeypatch.setattr("quayside.llm.mtree._CELLS_PER_GROUP", 5000)
    rng = np.random.default_rng(3)
    ids = rng.permutation(400)
    vectors = rng.integers(-largest, largest, (400, 6))
    vectors[::3] = vectors[0] + rng.integers(0, 2, (134, 6))
    hits, _ = MTree.build(ids, vectors, page_size=8).search(vectors, 5, ids)
    assert list(zip(*(column.tolist() for column in hits), strict=True)) == [
        (row, vec_id, score)
        for row in range(400)
        for score, vec_id in brute_force_top_k(ids, vectors, vectors[row], 5, ids[row])
    ]


def test_duplicate_vectors_all_reach_leaves_with_bounded_depth_and_page_size():
    tree = MTree.build(np.arange(3000), np.ones((3000, 4), np.int64), page_size=8)
    assert sorted(tree.vec_id[tree.child == NO_CHILD]) == list(range(3000))
    assert np.bincount(tree.page).max() <= 8
    depths = {0: 0}
    for page, child in zip(tree.page, tree.child, strict=True):
        depths[child] = depths[page] + 1
    assert max(depths.values()) <= 6


def test_top_k_is_exact_across_shards_and_blocks_and_breaks_ties_by_lowest_id():
    rng = np.random.default_rng(2)
    ids = np.arange(900) - 100
    vectors = rng.integers(-3, 4, (900, 5))
    vectors[::3], vectors[50] = vectors[0], 0
    vectors_df = make_df(
        VECTOR_SCHEMA, zip(ids.tolist(), vectors.tolist(), strict=True)
    )
    vectors_df = add_conflicting_columns(
        vectors_df, "shard", "block", "score"
    ).repartition(3)
    index = build_index(vectors_df, shard_rows=200, page_size=8)
    expected = [
        (query_id, rank, vec_id, score)
        for query_id, query in zip(ids[::25].tolist(), vectors[::25], strict=True)
        for rank, (score, vec_id) in enumerate(
            brute_force_top_k(ids, vectors, query, 5, query_id), 1
        )
    ]
    queries_df = vectors_df.filter("vec_id % 25 = 0")
    assert bag(top_k(index, queries_df, 5, block_rows=10)) == bag(expected)
    assert bag(top_k(index, queries_df, 5, block_rows=2, copies_at_once=7)) == bag(
        expected
    )


def test_handles_edge_case_vectors():
    invalid_embeddings = [None, [1.0, None], [float("nan")], [float("-inf")], [1e30]]
    rows = [
        (0, [0.5, -0.001]),
        (0, [0.5, -0.001]),
        (1, [1.0]),
        (2, []),
        (3, [0.0, 1.0, 9.0]),
    ]
    embeddings_df = make_df(
        EMBEDDING_SCHEMA,
        [*rows, (None, [1.0]), *enumerate(invalid_embeddings, start=10)],
    )
    vectors_df = embeddings_df.select(
        "vec_id", quantise(col("embedding"), 256).alias("vector")
    )
    hits_df = top_k(
        build_index(vectors_df), vectors_df.filter("vec_id = 0 OR vec_id >= 10"), 5
    )
    assert bag(hits_df) == bag([(0, 1, 1, 128 * 256), (0, 2, 2, 0), (0, 3, 3, -256)])


def test_returns_no_rows_without_candidates_or_queries():
    empty_df = make_df(VECTOR_SCHEMA, [])
    single_row_df = make_df(VECTOR_SCHEMA, [(1, [2])])
    index = build_index(single_row_df)
    assert top_k(build_index(empty_df), single_row_df, 5).collect() == []
    assert (
        top_k(index, empty_df, 5).collect()
        == top_k(index, single_row_df, 5).collect()
        == []
    )
    assert bag(top_k(index, single_row_df, 5, skip_own=False)) == bag([(1, 1, 1, 4)])


def test_duplicate_ids_do_not_skew_shards(spark):
    vectors_df = spark.range(900).selectExpr(
        "if(id % 3 = 0, 0, id) AS vec_id", "array(id, 1) AS vector"
    )
    leaves_df = build_index(vectors_df, shard_rows=100).entries.filter("child < 0")
    shard_sizes = [count for _, count in leaves_df.groupBy("shard").count().collect()]
    assert sum(shard_sizes) == 900 and max(shard_sizes) < 150
