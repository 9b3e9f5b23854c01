from __future__ import annotations

import random
from collections import Counter, defaultdict
from math import ceil, floor

import pytest

from quayside.llm.mixing import (
    cyclic_weights,
    mix,
    named_weights,
    with_copy_counts,
    with_target_sizes,
)
from tests.helpers import bag, make_df, session_settings
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    make_documents,
    add_conflicting_columns,
    split_words,
)

WEIGH = cyclic_weights([1, 2, 3])


def reference_reallocation(sizes: dict, weights: dict) -> dict:
    capped_targets: dict = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped_targets.values())
        uncapped = {
            source: weights[source] for source in sizes if source not in capped_targets
        }
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    sources = rng.choices(["Z", "a", "", "é", "😀", None], [60, 20, 9, 1, 4, 6], k=900)
    rows = [
        (i, "w\t" * rng.randint(1, 80), "en", source, 0)
        for i, source in enumerate(sources)
    ]
    edge_cases = [
        (900, None, None, "a", None),
        (901, " \n", "en", "blank", 2),
        (None, "x y", "en", "a", 3),
    ]
    return [*rows, *edge_cases, (902, "long " * 3000, "en", "Z", 0), rows[5], rows[5]]


def test_each_source_is_within_one_document_of_target_size(rows, any_size):
    sizes = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_reallocation(
        sizes, {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    )

    docs_by_source = defaultdict(list)
    for doc in with_copy_counts(make_df(DOCUMENT_SCHEMA, rows), WEIGH).collect():
        docs_by_source[doc.source].append(doc)
        assert (doc.size, doc.source_size) == (
            len(split_words(doc.text)),
            sizes[doc.source],
        )
        assert doc.target == pytest.approx(targets[doc.source])
        sampling_rate = doc.size and doc.target / doc.source_size
        assert floor(sampling_rate) <= doc.copies <= min(3, ceil(sampling_rate))
    assert sum(map(len, docs_by_source.values())) == len(rows)
    for source, docs in docs_by_source.items():
        sampled_size = sum(doc.size * doc.copies for doc in docs)
        assert abs(sampled_size - targets[source]) <= max(doc.size for doc in docs)


def test_mix_depends_on_seed_but_not_partitioning(rows):
    docs = add_conflicting_columns(
        make_df(DOCUMENT_SCHEMA, rows), "size", "copies", "key", "expected"
    )
    counts_df = with_copy_counts(docs.coalesce(1), WEIGH)
    assert counts_df.columns == [*docs.columns, "source_size", "target"]
    expected = [
        (*doc[:5], *["mine"] * 6)
        for doc in counts_df.collect()
        for _ in range(doc.copies)
    ]
    assert bag(mix(docs.repartition(7), WEIGH)) == bag(expected)
    assert bag(mix(docs, WEIGH, seed=1)) != bag(expected)


def test_copy_counts_are_independent_of_shuffle_partitions(rows):
    docs = make_df(DOCUMENT_SCHEMA, rows)
    with session_settings({"spark.sql.shuffle.partitions": "37"}):
        many_partitions_result = bag(with_copy_counts(docs, WEIGH))
    assert many_partitions_result == bag(with_copy_counts(docs, WEIGH))


def test_cyclic_weights_follow_global_source_order_across_partitions():
    names = [*sorted(f"{'Zaé😀'[i % 4]}{i}" for i in range(2000)), None]
    sources_df = make_df(
        "source string, source_size bigint", [(name, 1) for name in names]
    )
    with session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        weights = dict(
            WEIGH(sources_df.repartition(5)).select("source", "weight").collect()
        )
    assert weights == {name: i % 3 + 1 for i, name in enumerate(names)}


@pytest.mark.parametrize("cycle", [[], [1, -1]])
def test_cyclic_weights_rejects_invalid_cycle(cycle):
    with pytest.raises(ValueError, match="cycle"):
        cyclic_weights(cycle)


def test_dropping_text_column_preserves_copy_counts(rows):
    docs = make_df(DOCUMENT_SCHEMA, rows)
    expected_df = with_copy_counts(docs, WEIGH).drop("text")
    assert bag(with_copy_counts(docs, WEIGH, keep_text=False)) == bag(expected_df)


def test_mix_excludes_unlisted_sources_even_if_under_budget():
    docs = make_documents(["one two"] * 8, ["kept", "x", "y", "z"])
    assert bag(mix(docs, named_weights({"kept": 1})).select("doc_id")) == bag(
        [(0,), (4,)] * 3
    )


def test_reallocates_excess_until_no_source_exceeds_max_repeats():
    sizes = {"a": 10, "b": 100, "c": 1000, "d": 0}
    weights = {"a": 3.0, "b": 2.0, "c": 1.0, "d": 3.0}
    rows = [(source, sizes[source], weights[source]) for source in sizes]
    sources_df = make_df("source string, source_size bigint, weight double", rows)
    targets_df = with_target_sizes(sources_df, share=1.0, max_repeats=3).select(
        "source", "target"
    )
    assert (
        dict(targets_df.collect())
        == reference_reallocation(sizes, weights)
        == {"a": 30, "b": 300, "c": 780, "d": 0}
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_has_zero_counts(texts):
    counts_df = with_copy_counts(make_documents(texts), WEIGH).select(
        "size", "source_size", "target", "copies"
    )
    assert bag(counts_df) == bag([(0, 0, 0.0, 0)] * len(texts))
