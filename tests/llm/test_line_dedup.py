from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from quayside.llm.line_dedup import deduplicate_lines_with_stats, deduplicate_lines
from tests.helpers import bag, make_df, get_query_plan
from tests.llm.samples import ascii_lower, make_documents, add_conflicting_columns

LINES = [
    *("Accept all cookies", " accept ALL cookies\r", "\x0baccept all cookies\xa0"),
    *("Ärger im Büro, Teil A", "ärger im büro, teil a", "Ärger im Büro, TEIL a"),
    *("nine long", "ten   long", "😀" * 9, "😀" * 10, "", " " * 12),
]


def reference_line_dedup(
    rows: list[tuple], min_documents: int, keep_first: bool
) -> list[tuple]:
    def normalize_line(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_key = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_key[normalize_line(line)].add(doc_id)

    def should_keep(doc_id, key):
        is_first = doc_id == min(doc_ids_by_key[key] - {None}, default=None)
        return (
            len(key) < 10
            or len(doc_ids_by_key[key]) < min_documents
            or (keep_first and is_first)
        )

    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line for line in lines if should_keep(doc_id, normalize_line(line))
        ]
        results.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return results


@pytest.mark.parametrize("min_documents, keep_first", [(2, True), (4, False)])
def test_line_deduplication_matches_reference(any_size, min_documents, keep_first):
    rng = random.Random(1)
    line_pool = LINES + [f"a rarer line, number {i}" for i in range(150)]
    texts = [
        "\n".join(rng.choices(LINES, k=2) + rng.choices(line_pool, k=3))
        for _ in range(150)
    ]
    long_text = "\n".join(
        f"only here {i}" if i % 2 else LINES[0] for i in range(20_000)
    )
    texts += [None, "", "\n\n", LINES[0], "twice, but only here\n" * 2, long_text]
    rows = list(enumerate(texts, start=-3))
    rows += [
        rows[9],
        (9, "same id, other text\n" + LINES[0]),
        (None, LINES[0] + "\nhas no id at all"),
    ]
    docs = make_df("doc_id bigint, text string", rows).repartition(3)
    deduplicated_df = deduplicate_lines_with_stats(
        docs, min_documents, keep_first=keep_first
    )
    assert bag(deduplicated_df) == bag(
        reference_line_dedup(rows, min_documents, keep_first)
    )
    assert not re.search("Python|Pandas|MapInArrow", get_query_plan(deduplicated_df))


def test_preserves_extra_columns():
    docs = add_conflicting_columns(
        make_documents([LINES[0], f"x\n{LINES[0]}"]), "lines", "key", "n_dropped"
    )
    stats_df = deduplicate_lines_with_stats(docs).select(
        "text", "lines", "key", "n_dropped"
    )
    assert bag(stats_df) == bag(
        [(LINES[0], "mine", "mine", 0), ("x", "mine", "mine", 1)]
    )
    deduplicated_df = deduplicate_lines(docs)
    assert deduplicated_df.columns == docs.columns
    assert bag(deduplicated_df.select("text", "n_dropped")) == bag(
        [(LINES[0], "mine"), ("x", "mine")]
    )


def test_empty_input_returns_no_rows():
    assert deduplicate_lines_with_stats(make_documents([])).collect() == []
