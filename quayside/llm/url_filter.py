"""Filter pages by URL alone, before reading their content."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    struct,
    when,
)

from quayside.llm.columns import ascii_lower, carried, text_or_empty, unpack_carried

# Terms found almost exclusively in the URLs of adult, gambling, pharma spam and piracy sites.
STRICT_TERMS = (
    "camgirl camgirls casino casinos cialis hentai keygen milf porn porno sportsbook viagra warez"
    " xxx"
).split()

# Terms common on those sites and link farms, but also used by legitimate sites. Each is weighted
# by signal strength.
SOFT_TERMS = {
    **dict.fromkeys(
        "bets betting erotic escort escorts gambling jackpot nude nudes".split(), 1.5
    ),
    **dict.fromkeys(
        "payday pills poker roulette sexy slots torrent torrents".split(), 1.5
    ),
    **dict.fromkeys(
        "ads adult backlinks bet bonus cheap crack dating loans lottery".split(), 1.0
    ),
    **dict.fromkeys(
        "naked pharmacy replica sex spam track tracker webcam".split(), 1.0
    ),
    **dict.fromkeys("buy click download free girls hot live online win".split(), 0.5),
}

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_HITS_SCHEMA = (
    "strict_hits long, soft_hits long, soft_weight double, terms array<string>"
)
_HITS_ARROW_TYPE = pa.struct(
    {
        "strict_hits": pa.int64(),
        "soft_hits": pa.int64(),
        "soft_weight": pa.float64(),
        "terms": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A rule cannot {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        host_suffix = ascii_lower(lit(f".{self.host}"))
        return concat(lit("."), host).endswith(host_suffix) & path.startswith(self.path)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    strict: Collection[str] = STRICT_TERMS,
    soft: Mapping[str, float] = SOFT_TERMS,
    min_soft_hits: int = 2,
    min_soft_weight: float = 2.0,
) -> DataFrame:
    """Add a ``verdict`` (``allow`` or ``block``) for each ``url``, with the matches behind it.

    One Aho-Corasick pass over the percent-decoded, lowercased URL finds all ``terms``. A term only
    matches when not adjacent to a letter, so ``sussex`` has no match. A URL is blocked if it has
    any strict term (``strict_hits`` counts occurrences), or at least ``min_soft_hits`` distinct
    soft terms (``soft_hits``) with a total ``soft_weight`` of at least ``min_soft_weight``.

    ``rules`` is a short list of overrides. The longest match is returned as ``rule`` and sets the
    verdict, with ``block`` winning ties. ``host`` runs from the first ``://`` to the next ``/``,
    ``?`` or ``#``, with ASCII letters lowercased; ``path`` continues up to ``?`` or ``#``.

    - Every row is returned and classified independently, without a shuffle or a URL length limit.
    - Null and empty URLs are allowed. Without ``://``, host and path are empty, no rule matches,
      and the terms determine the verdict.
    - Other columns pass through, unless an output column has the same name.
    """
    url = text_or_empty("url")
    parsed = pages.select(
        carried(),
        ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        _term_hits(url, strict, soft).alias("hits"),
    )
    rule = _match_longest_rule(rules)
    hits = col("hits")
    soft_limit_met = (hits.soft_hits >= min_soft_hits) & (
        hits.soft_weight >= min_soft_weight
    )
    term_verdict = when((hits.strict_hits > 0) | soft_limit_met, "block").otherwise(
        "allow"
    )
    return unpack_carried(
        parsed,
        host=col("host"),
        path=col("path"),
        rule=rule["rule"],
        verdict=coalesce(rule["verdict"], term_verdict),
        **{field.name: hits[field.name] for field in _HITS_ARROW_TYPE},
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict == "allow", rule.name)
    )
    matches = (
        when(
            rule.fits(col("host"), col("path")),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in ranked
    )
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _term_hits(
    url: Column, strict: Collection[str], soft: Mapping[str, float]
) -> Column:
    strict = {term.lower() for term in strict}
    weights = {
        term.lower(): weight
        for term, weight in soft.items()
        if term.lower() not in strict
    }

    def summarize_hits(hits: list[str]) -> tuple:
        terms = sorted(set(hits))
        soft_weights = [weights[term] for term in terms if term in weights]
        return (
            sum(term in strict for term in hits),
            len(soft_weights),
            sum(soft_weights),
            terms,
        )

    @arrow_udf(_HITS_SCHEMA)
    def find_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in (*strict, *weights):
            automaton.add_word(term, term)
        automaton.make_automaton()
        for urls in batches:
            hits = (
                _find_whole_terms(automaton, unquote(url).lower())
                for url in urls.to_pylist()
            )
            yield pa.array(map(summarize_hits, hits), _HITS_ARROW_TYPE)

    return find_terms(url)


def _find_whole_terms(automaton: ahocorasick.Automaton, url: str) -> list[str]:
    """Return every term occurrence in ``url`` that is not adjacent to a letter."""
    padded = f" {url} "
    matches = automaton.iter(padded) if len(automaton) else ()
    return [
        term
        for end_idx, term in matches
        if not padded[end_idx - len(term)].isalpha()
        and not padded[end_idx + 1].isalpha()
    ]
