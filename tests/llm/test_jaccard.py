from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.divide_skip import InvertedIndex
from quayside.llm.jaccard import jaccard_components, keep_one_per_group
from quayside.llm.shingles import compute_shingle_sets, prefilter_shingle_sets
from tests.helpers import bag, make_df
from tests.llm.samples import (
    ascii_lower,
    make_documents,
    mutate_text,
    generate_prose,
    find_connected_components,
    add_conflicting_columns,
    split_words,
)

TEXT_SCHEMA = "doc_id bigint, text string"


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
    } - {()}


def brute_force_jaccard(rows: list[tuple], width: int, threshold: float) -> list[tuple]:
    shingle_sets = [(doc_id, get_shingles(text, width)) for doc_id, text in rows]
    sets_with_id = [
        (doc_id, shingles) for doc_id, shingles in shingle_sets if doc_id is not None
    ]
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(sets_with_id, 2)
        if a and 100 * len(a & b) >= round(100 * threshold) * len(a | b)
    ]
    component_ids = find_connected_components(dict(sets_with_id), edges)
    return [
        (doc_id, len(shingles), component_ids.get(doc_id))
        for doc_id, shingles in shingle_sets
    ]


def generate_near_duplicate_corpus(seed: int) -> list[tuple]:
    """Generate (doc_id, text) rows with near-duplicates above and below the threshold.

    Also includes a chain of successive edits, exact duplicates and texts sharing a passage.
    """
    rng = random.Random(seed)
    original = generate_prose(rng, 120)
    passage = generate_prose(rng, 50)
    chain = [generate_prose(rng, 90)]
    for _ in range(25):
        chain.append(mutate_text(rng, chain[-1], 2))
    texts = [
        *chain,
        *[original] * 40,
        *(mutate_text(rng, original, i % 7) for i in range(120)),
    ]
    texts += [f"{generate_prose(rng, i % 25)} {passage}" for i in range(60)]
    texts += [" ".join(original.split()[: 120 - i * 9]) for i in range(14)]
    texts += [generate_prose(rng, 40) for _ in range(30)]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-5))


def test_components_match_brute_force_across_shards(any_size):
    rows = generate_near_duplicate_corpus(1)
    components_df = jaccard_components(
        make_df(TEXT_SCHEMA, rows).repartition(3), shard_shingles=1200
    )
    assert bag(components_df) == bag(brute_force_jaccard(rows, 5, 0.75))


def test_supports_custom_width_and_threshold():
    rows = generate_near_duplicate_corpus(2)
    components_df = jaccard_components(
        make_df(TEXT_SCHEMA, rows), width=2, threshold=0.9, shard_shingles=2500
    )
    assert bag(components_df) == bag(brute_force_jaccard(rows, 2, 0.9))


def test_handles_edge_case_rows():
    rng = random.Random(3)
    long_text = generate_prose(rng, 60_000)
    text_a = generate_prose(rng, 60)
    text_b = generate_prose(rng, 60)
    texts = [
        None,
        "",
        " \n",
        None,
        "Few words",
        "few\tWORDS ",
        "few words more",
        "Ö",
        "ö",
    ]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "p q r s t u",
        "p q r s t u v",
        "x " * 5,
        "x " * 50,
    ]
    texts += [
        long_text,
        mutate_text(rng, long_text, 1000),
        long_text[: len(long_text) // 2],
    ]
    rows = [
        *enumerate(texts),
        (4, "Few words"),
        (None, "few words"),
        (30, text_a),
        (30, text_b),
    ]
    rows += [(31, mutate_text(rng, text_a, 1)), (29, mutate_text(rng, text_b, 1))]
    docs = add_conflicting_columns(
        make_df(TEXT_SCHEMA, rows), "row", "shingles", "component_id"
    )
    expected = brute_force_jaccard(rows, 5, 0.75)
    assert {(10, 4, 9), (12, 3, 12), (31, 56, 29)} <= set(expected)
    assert bag(jaccard_components(docs)) == bag(expected)


def test_keeps_one_document_per_group():
    docs = add_conflicting_columns(
        make_documents(["a b", "A B", "c", None, None, "a  b"]), "component_id"
    )
    deduplicated_df = keep_one_per_group(docs)
    assert deduplicated_df.columns == docs.columns
    assert bag(deduplicated_df.select("doc_id")) == bag([(0,), (2,), (3,), (4,)])


def test_empty_input_returns_no_rows():
    assert jaccard_components(make_documents([])).collect() == []


@pytest.mark.parametrize("threshold", [0.05, 0.5, 0.75, 1.0])
def test_prefilter_keeps_all_near_duplicates_and_prunes_unrelated_texts(threshold):
    rows = generate_near_duplicate_corpus(4)
    prefiltered_df = prefilter_shingle_sets(
        make_df(TEXT_SCHEMA, rows), 5, Fraction(str(threshold))
    )
    candidate_ids = {
        row.doc_id for row in prefiltered_df.filter("fingerprint IS NOT NULL").collect()
    }
    components = brute_force_jaccard(rows, 5, threshold)
    assert {
        node
        for doc_id, _, root in components
        if doc_id != root
        for node in (doc_id, root)
    } <= candidate_ids
    assert len(candidate_ids) <= len(rows) - 30


@given(
    st.lists(st.text("aAbÉé \n", max_size=25), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_hashing_preserves_shingle_intersection_sizes(texts, width):
    hashes, sizes = compute_shingle_sets(pa.array(texts), width)
    hash_sets = [set(part) for part in np.split(hashes, np.cumsum(sizes)[:-1])]
    shingle_sets = [get_shingles(text, width) for text in texts]
    assert [len(a & b) for a in hash_sets for b in hash_sets] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


@settings(deadline=None, max_examples=300)
@given(st.integers(0, 10**6))
def test_divide_skip_finds_same_first_match_as_brute_force(seed):
    rng = np.random.default_rng(seed)
    membership = rng.random((30, 200)) < rng.random(200) ** rng.choice([0.2, 1, 3])
    query = np.flatnonzero(membership[rng.integers(30)] ^ (rng.random(200) < 0.1))
    overlaps = membership[:, query].sum(axis=1)
    min_overlaps = np.maximum(
        1, np.sort(overlaps)[-rng.integers(1, 6)] + rng.integers(0, 3, 30)
    )
    candidates = np.flatnonzero(rng.random(30) < 0.7)
    index = InvertedIndex(np.nonzero(membership)[1], membership.sum(axis=1))
    expected = next((i for i in candidates if overlaps[i] >= min_overlaps[i]), None)
    assert (
        index.first_reaching(index.lists_of(query), candidates, min_overlaps)
        == expected
    )
