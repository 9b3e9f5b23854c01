from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.cosine_tiles import TiledVectors, normalize_rows
from quayside.llm.embedding_dedup import cluster_embeddings
from quayside.llm.scratch import store
from quayside.llm.vectors import rows_per_block
from tests.helpers import bag, counting_records, make_df
from tests.llm.samples import (
    EMBEDDING_SCHEMA,
    find_connected_components,
    add_conflicting_columns,
)

NAN, INFINITY = float("nan"), float("inf")


def find_similar_pairs(vectors: np.ndarray, threshold: float) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= threshold, 1))


def generate_clustered_vectors(seed: int, count: int, dim: int) -> np.ndarray:
    """Generate vectors with a third in one cluster, many near-threshold pairs and some duplicates."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(count // 6, dim)) * np.linspace(2, 0.5, dim)
    cluster_ids = np.where(
        rng.random(count) < 1 / 3, 0, rng.integers(len(centroids), size=count)
    )
    vectors = (
        centroids[cluster_ids]
        + rng.normal(size=(count, dim)) * rng.random((count, 1)) * 0.7
    )
    vectors[::9] = vectors[0]
    return vectors * 2.0 ** rng.integers(-2, 2, (count, 1))


@pytest.mark.parametrize("copies_at_once", [4, 32])
def test_degrees_and_components_match_brute_force(any_size, copies_at_once):
    vectors = generate_clustered_vectors(1, 700, 16)
    ids = np.random.default_rng(1).permutation(700) - 50
    pairs = find_similar_pairs(vectors, 0.9)
    component_ids = find_connected_components(ids.tolist(), ids[pairs].tolist())
    degrees = np.bincount(pairs.ravel(), minlength=700).tolist()
    expected = [
        (i, n, component_ids[i], component_ids[i] == i)
        for i, n in zip(ids.tolist(), degrees, strict=True)
    ]

    df = make_df(
        EMBEDDING_SCHEMA, zip(ids.tolist(), vectors.tolist(), strict=True)
    ).repartition(3)
    clustered_df = cluster_embeddings(
        df, 0.9, block_rows=90, copies_at_once=copies_at_once
    )
    assert bag(clustered_df.drop("embedding")) == bag(expected)


def test_shuffle_replication_is_bounded_per_batch(monkeypatch):
    shuffle_counts = []

    def store_with_metrics(df):
        with counting_records() as counts:
            stored_df = store(df)
        shuffle_counts.append(counts["shuffled"])
        return stored_df

    monkeypatch.setattr("quayside.llm.scratch.store", store_with_metrics)
    vectors = np.random.default_rng(4).normal(size=(400, 48))
    df = make_df(EMBEDDING_SCHEMA, enumerate(vectors.tolist()))
    clustered_rows = cluster_embeddings(
        df, 0.4, block_rows=40, copies_at_once=4
    ).collect()
    assert sum(row.n_links for row in clustered_rows) == 2 * len(
        find_similar_pairs(vectors, 0.4)
    )
    assert max(shuffle_counts) <= 4 * 400 < sum(shuffle_counts)


def test_block_size_grows_with_row_count_up_to_memory_limit(spark):
    sizes = [
        rows_per_block(spark, row_count, 64) for row_count in (0, 10**5, 10**7, 10**11)
    ]
    assert sizes[0] < sizes[1] < sizes[2] == sizes[3]
    assert rows_per_block(spark, 10**11, 4096) * 4096 == sizes[3] * 64


@settings(deadline=None, max_examples=60)
@given(st.integers(0, 10**6), st.integers(2, 300), st.floats(0.05, 0.999))
def test_float32_bounds_preserve_pairs_at_threshold(seed, dim, threshold):
    rng = np.random.default_rng(seed)
    left = normalize_rows(rng.normal(size=(20, dim)))
    orthogonal = rng.normal(size=(20, dim))
    orthogonal = normalize_rows(
        orthogonal - left * (orthogonal * left).sum(axis=1, keepdims=True)
    )
    cosine = threshold + 1e-10
    right = cosine * left + (1 - cosine**2) ** 0.5 * orthogonal
    vectors = TiledVectors(np.vstack([left, right]), np.eye(dim), threshold)
    for i in range(20):
        (tile,) = vectors.links(np.array([i]), np.array([20 + i]))
        assert tile.linked.all()


@pytest.mark.parametrize(
    "width, threshold", [(1, 0.9), (3, 0.99), (64, 0.9), (64, 0.3)]
)
def test_early_termination_preserves_all_similar_pairs(width, threshold):
    vectors = generate_clustered_vectors(2, 900, width)
    principal_axes = np.linalg.eigh(vectors.T @ vectors)[1][:, ::-1]
    tiles = TiledVectors(vectors, principal_axes, threshold).links(
        np.arange(900), np.arange(900)
    )
    actual = np.concatenate([np.column_stack(tile.pairs()) for tile in tiles])
    assert sorted(actual.tolist()) == find_similar_pairs(vectors, threshold).tolist()


def test_dissimilar_tiles_are_pruned_before_exact_comparison():
    vectors = np.random.default_rng(3).normal(size=(1000, 64))
    assert not list(
        TiledVectors(vectors, np.eye(64), 0.9).links(
            np.arange(500), np.arange(500, 1000)
        )
    )


def test_handles_edge_case_vectors():
    def make_unit_vector(cosine, sign):
        return [cosine, sign * (1 - cosine**2) ** 0.5]

    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [INFINITY, 0.0]]
    rows = [
        (1, [1.0, 0.0]),
        (2, make_unit_vector(0.9 + 1e-12, 1)),
        (3, make_unit_vector(0.9 - 1e-12, -1)),
    ]
    rows += [(4, [-1e300]), (5, [-1e-300, 0.0, 0.0]), (6, [0.0, 1.0]), (6, [0.0, 1.0])]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors * 2, start=10)]
    clustered_df = cluster_embeddings(
        add_conflicting_columns(make_df(EMBEDDING_SCHEMA, rows), "kept", "node")
    )
    expected = [
        (1, 1, 1),
        (2, 1, 1),
        (3, 0, 3),
        (4, 1, 4),
        (5, 1, 4),
        (6, 1, 6),
        (6, 1, 6),
    ]
    expected += [(vec_id, 0, vec_id) for vec_id in (None, *range(10, 22))]
    actual_df = clustered_df.select("vec_id", "n_links", "component_id", "kept", "node")
    assert bag(actual_df) == bag((*row, row[0] == row[2], "mine") for row in expected)


def test_empty_input_returns_no_rows():
    assert cluster_embeddings(make_df(EMBEDDING_SCHEMA, [])).collect() == []
