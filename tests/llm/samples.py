"""Text and vector samples for the corpus tests. All data is synthetic, including bad records."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.helpers import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ön é".split()
_STOP_WORDS = "the of and to in is that for".split()


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random pseudo-words mixed with stop words."""
    words = []
    for i in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_STOP_WORDS) if rng.random() < 0.3 else word
        word = word.capitalize() if i % 10 == 0 else word
        words.append(f"{word}." if i % 10 == 9 else word)
    return " ".join(words)


def generate_low_quality_text(rng: random.Random, variant: int) -> str:
    words = generate_prose(rng, rng.randint(60, 200)).split()
    return [
        " ".join(word for word in words[:6] for _ in range(25)),
        " ".join(f"{word.upper()}!!!" for word in words[:20] * 5),
        " ".join(word + rng.choice("#$%@") * 4 for word in words),
        " > ".join(word for word in words if len(word) > 4),
    ][variant % 4]


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(_STOP_WORDS + _SYLLABLES)
    return " ".join(words)


def make_documents(
    texts: Iterable[str | None], sources: Sequence[str | None] = ("web",)
) -> DataFrame:
    """Create one document per text, with IDs starting at 0 and ``sources`` assigned round-robin."""
    rows = [
        (doc_id, text, "en", sources[doc_id % len(sources)], text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    return make_df(DOCUMENT_SCHEMA, rows)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns for ``names`` and for names that may collide with operator internals."""
    return df.select(
        "*", *(lit("mine").alias(name) for name in ("carried", "a.b", *names))
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_ids: dict = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids
