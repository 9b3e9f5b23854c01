from __future__ import annotations

import random
import re

import pytest

from quayside.llm.queries import URL_RULES
from quayside.llm.url_filter import Rule, classify_urls
from tests.helpers import bag, make_df, get_query_plan
from tests.llm.samples import add_conflicting_columns


def make_pages(urls):
    return make_df("page_id bigint, url string", list(enumerate(urls)))


def test_blocks_urls_by_term_strictness_count_and_weight():
    # These URLs are fictitious.
    expected = {
        "http://casino777.example/": "block",
        "http://a.example/x?q=%50orn": "block",
        "http://CHEAP-pills.example/": "block",
        "no-scheme.example/viagra": "block",
        "http://sussex.example/specialist/essex": "allow",
        "http://a.example/adult-education": "allow",
        "http://a.example/poker/poker/poker": "allow",
        "http://a.example/free-online-course": "allow",
        "http://a.example/" + "x/" * 200_000 + "warez": "block",
        "": "allow",
        None: "allow",
    }
    classified_df = classify_urls(make_pages(list(expected) * 2))
    assert bag(classified_df.select("url", "verdict")) == bag(
        list(expected.items()) * 2
    )
    assert "Exchange" not in get_query_plan(classified_df)


def test_term_hits_match_regex_reference():
    rng = random.Random(1)
    strict_terms = ["ab", "a-b"]
    soft_terms = {"abc": 1.0, "b": 0.5, "ca": 2.0}
    urls = ["".join(rng.choices("abc-/1é", k=12)) for _ in range(600)]

    def count_matches(term, url):
        return len(re.findall(rf"(?<![abcé])(?={term}(?![abcé]))", url))

    for page in classify_urls(
        make_pages(urls), strict=strict_terms, soft=soft_terms
    ).collect():
        weights = [
            weight
            for term, weight in soft_terms.items()
            if count_matches(term, page.url)
        ]
        assert page.strict_hits == sum(
            count_matches(term, page.url) for term in strict_terms
        )
        assert (page.soft_hits, page.soft_weight) == (len(weights), sum(weights))
        is_blocked = page.strict_hits > 0 or (len(weights) >= 2 and sum(weights) >= 2)
        assert page.verdict == ("block" if is_blocked else "allow")


def test_longest_matching_rule_takes_precedence():
    expected = [
        ("https://Casino.ORG/a?b#c", "casino.org", "/a", "org/", "allow"),
        ("https://casino.org?x=/", "casino.org", "", None, "block"),
        (
            "http://m.example.org/es/2",
            "m.example.org",
            "/es/2",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://É.com/DE/", "É.com", "/DE/", None, "allow"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("x://com/de/\n://org/", "com", "/de/\n://org/", "com/de/", "block"),
        ("example.org/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    classified_df = classify_urls(make_pages([row[0] for row in expected]), URL_RULES)
    assert bag(classified_df.select("url", "host", "path", "rule", "verdict")) == bag(
        expected
    )


def test_block_rule_wins_ties_and_terms_are_optional():
    rules = [Rule("allow", "a.example", "/"), Rule("block", "example", "/bc")]
    classified_df = classify_urls(
        make_pages(["http://a.example/bc", "http://casino.test"]), rules, (), {}
    )
    assert bag(classified_df.select("page_id", "verdict")) == bag(
        [(0, "block"), (1, "allow")]
    )
    with pytest.raises(ValueError):
        Rule("ignore", "example")


def test_preserves_extra_columns_and_handles_empty_input():
    page = classify_urls(
        add_conflicting_columns(make_pages(["http://a.example"]), "hits", "Host")
    ).first()
    assert (page.hits, page.carried, page["a.b"], page.host) == ("mine",) * 3 + (
        "a.example",
    )
    assert "Host" not in page.asDict()
    assert classify_urls(make_pages([]), URL_RULES).collect() == []
