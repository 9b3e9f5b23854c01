from __future__ import annotations

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quayside.llm import queries
from quayside.llm.license_expressions import (
    evaluate,
    tokenize_expression,
    get_restriction_score,
    to_postfix,
)
from quayside.llm.license_scan import scan_licenses
from tests.helpers import bag, get_query_plan
from tests.llm.samples import ascii_lower, make_documents, add_conflicting_columns

BASE_LICENSES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
IDENTIFIERS = st.sampled_from(
    ["mit", "gpl-3.0+", "cc-by-nc-4.0", "cc0-1.0", "licenseref-x"]
)
EXPRESSION_TREES = st.recursive(
    IDENTIFIERS,
    lambda subtree: st.tuples(subtree, st.sampled_from(["and", "or"]), subtree),
)


def written(tree, parent_operator: str = "or") -> str:
    """Format an expression tree as infix, adding parentheses only where precedence requires."""
    if isinstance(tree, str):
        return tree
    left, operator, right = tree
    text = f"{written(left, operator)} {operator} {written(right, operator)}"
    return f"({text})" if (parent_operator, operator) == ("and", "or") else text


def value_of(tree) -> float:
    if isinstance(tree, str):
        return get_restriction_score(tree)
    return (max if tree[1] == "and" else min)(value_of(tree[0]), value_of(tree[2]))


@given(EXPRESSION_TREES)
def test_restriction_score_matches_tree_evaluation(tree):
    assert evaluate(tokenize_expression(written(tree))).restriction == value_of(tree)


def test_with_has_highest_precedence_and_exceptions_are_not_licenses():
    assert to_postfix("a or b and c with d".split()) == "a b c d with and or".split()
    terms = evaluate(
        tokenize_expression("gpl-2.0 with classpath-exception-2.0 and mit")
    )
    assert (terms.licenses, terms.restriction) == (
        {"gpl-2.0", "mit"},
        pytest.approx(0.45),
    )
    assert evaluate(["("] * 50_000 + ["mit"] + [")"] * 50_000).licenses == {"mit"}


@pytest.mark.parametrize(
    "text", ["", "or a", "a or", "a b", "( a", "a )", "( )", "( a or b ) with c"]
)
def test_rejects_malformed_expressions(text):
    with pytest.raises(ValueError):
        evaluate(text.split())


def test_detects_and_scores_license_notices_and_spdx_tags():
    expected = {
        None: ([], None, 0.0),
        "": ([], None, 0.0),
        "submit license, mit licenses, émit license": ([], None, 0.0),
        "Licensed under CC BY-NC 4.0.": (["cc-by", "cc-by-nc"], "cc-by-nc", 0.9),
        "MIT\n * License. All rights reserved.": (
            ["all-rights-reserved", "mit"],
            "mit and all-rights-reserved",
            1.0,
        ),
        "GNU General Public License or, as you like, the MIT License": (
            ["gpl", "mit"],
            "gpl or mit",
            0.2,
        ),
        "é /* SPDX-License-Identifier: (ISC OR GPL-3.0+) AND MPL-2.0 */ or so": (
            ["gpl-3.0+", "isc", "mpl-2.0"],
            "( ( isc or gpl-3.0+ ) and mpl-2.0 )",
            0.4,
        ),
        "(SPDX-License-Identifier: CC-BY-NC-4.0 OR 0BSD) and more": (
            ["0bsd", "cc-by", "cc-by-nc", "cc-by-nc-4.0"],
            "( cc-by-nc-4.0 or 0bsd )",
            0.0,
        ),
        "SPDX-License-Identifier: MIT AND\nISC": (
            ["unreadable-tag"],
            "unreadable-tag",
            0.8,
        ),
        "word " * 400_000 + "SPDX-License-Identifier: Zlib.": (["zlib"], "zlib", 0.2),
    }
    scanned_df = scan_licenses(
        add_conflicting_columns(make_documents(list(expected) * 2), "found", "labels")
    )
    actual_df = scanned_df.select(
        "text", "labels", "expression", "restriction", "found"
    )
    assert bag(actual_df) == bag(
        [(text, *values, "mine") for text, values in expected.items()] * 2
    )
    assert "Exchange" not in get_query_plan(scanned_df)
    assert scan_licenses(make_documents([])).collect() == []


def test_license_findings_match_brute_force_search(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *BASE_LICENSES,
        "MIT",
        "License",
        "cc",
        "by",
        "nc",
        "gnu general",
        "É",
        "4",
    ]
    texts = [
        "".join(
            fragment + rng.choice([" ", "-", "\n\n", "_", "", "\xa0"])
            for fragment in sample
        )
        for sample in (rng.choices(fragments, k=i % 12) for i in range(400))
    ]
    make_documents([*texts, None]).write.parquet(str(tmp_path / "documents.parquet"))
    for doc in queries.license_findings(spark, str(tmp_path)).collect():
        text = ascii_lower([*texts, None][doc.doc_id])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        matches = [
            (i, label)
            for i in range(len(words))
            for phrase, label in BASE_LICENSES.items()
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        first_last_positions = (
            (matches[0][0], matches[-1][0]) if matches else (None, None)
        )
        labels = sorted({label for _, label in matches})
        assert doc[1:6] == (
            len(words),
            len(matches),
            *first_last_positions,
            ",".join(labels),
        )
        assert set(labels) <= set(doc.labels.split(",")) and 0 <= doc.score <= 1
