from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from quayside.llm import arrays
from quayside.llm.components import connected_components, merge_labels
from quayside.llm.prefix_sums import with_prefix_sum
from quayside.llm.scratch import store
from quayside.llm.words import Words
from quayside.runtime import CHECKPOINT_DIR
from tests.helpers import bag, make_df
from tests.llm.samples import find_connected_components, split_words


def test_connected_components_on_path_star_and_random_graphs(any_size):
    rng = random.Random(1)
    path = rng.sample(range(40), 40)
    edges = [
        *pairwise(path),
        *((399, leaf) for leaf in range(100, 399)),
        (7, 7),
        (None, 3),
    ]
    edges += [(rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(40)]
    component_ids = find_connected_components(
        range(600), [edge for edge in edges if None not in edge]
    )
    actual_df = connected_components(make_df("a bigint, b bigint", edges * 2))
    assert bag(actual_df) == bag(
        (node, root) for node, root in component_ids.items() if node != root
    )


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
def test_merge_labels_assigns_minimum_node_id(edges):
    labels = np.arange(20)
    for batch in np.array_split(np.array(edges), 3):
        merge_labels(labels, *batch.T)
    assert dict(enumerate(labels.tolist())) == find_connected_components(
        range(20), edges
    )


def test_prefix_sum_accumulates_across_slices():
    rng = random.Random(2)
    rows = [
        (rng.choice("aab"), i // 50, i // 7, i, rng.randrange(9)) for i in range(300)
    ]
    running_totals, expected = Counter(), []
    for group, _, _, i, value in rows:
        expected.append((i, running_totals[group]))
        running_totals[group] += value
    df = make_df(
        "g string, coarse int, fine int, at int, value bigint", rows
    ).repartition(3)
    actual_df = with_prefix_sum(df, "value", ["g"], ["coarse", "fine"], ["at"])
    assert bag(actual_df.select("at", "sum_before")) == bag(expected)


@given(
    st.lists(
        st.text("ab é\t\n\x0b\x0c\r\x1c\xa0\x00", max_size=12), min_size=2, max_size=6
    )
)
def test_words_split_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(texts)[1:])
    expected = [split_words(text) for text in texts[1:]]
    assert words.vocabulary.take(words.entries).to_pylist() == sum(expected, [])
    assert words.counts.tolist() == [len(tokens) for tokens in expected]


def test_chunks_cover_all_values_without_splitting_any(monkeypatch):
    monkeypatch.setattr(arrays, "PORTION_BYTES", 10)
    values = pa.array(["", "a" * 4, "b" * 35, "c" * 6, "", "d"])
    chunks = [
        values[chunk_slice].to_pylist()
        for chunk_slice in arrays.iter_chunk_slices(values)
    ]
    assert sum(chunks, []) == values.to_pylist()
    assert len(chunks) == 3
    assert not list(arrays.iter_chunk_slices(values[:0]))


def test_store_writes_to_checkpoint_dir_and_restores_conf(spark):
    original_conf = spark.conf.getAll
    stored_df = store(spark.range(3).repartition(2))
    assert all(
        spark.conf.get(CHECKPOINT_DIR) in file for file in stored_df.inputFiles()
    )
    assert stored_df.count() == 3
    assert all(
        original_conf.get(name, "false") == value
        for name, value in spark.conf.getAll.items()
    )
