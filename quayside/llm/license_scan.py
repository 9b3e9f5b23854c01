"""Detect license notices and SPDX tags in document text."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from quayside.llm.columns import carried, text_or_empty, unpack_carried
from quayside.llm.license_expressions import evaluate, tokenize_expression

# Maps common license notice phrases to license identifiers.
NOTICES = {
    "all rights reserved": "all-rights-reserved",
    "apache license": "apache",
    "apache license 2.0": "apache-2.0",
    "apache license, version 2.0": "apache-2.0",
    "bsd license": "bsd",
    "cc by": "cc-by",
    "cc by-nc": "cc-by-nc",
    "cc by-nc-nd": "cc-by-nc-nd",
    "cc by-nc-sa": "cc-by-nc-sa",
    "cc by-nd": "cc-by-nd",
    "cc by-sa": "cc-by-sa",
    "cc0 1.0": "cc0-1.0",
    "creative commons attribution": "cc-by",
    "creative commons attribution-noderivatives": "cc-by-nd",
    "creative commons attribution-noncommercial": "cc-by-nc",
    "creative commons attribution-sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "gnu general public license": "gpl",
    "gnu general public license, version 2": "gpl-2.0",
    "gnu general public license, version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted, free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
}
TAG = "spdx-license-identifier"
UNREADABLE_TAG = "unreadable-tag"

# Two notices are alternatives if they are at most this many words apart with an "or" between them.
_MAX_WORDS_IN_CHOICE = 8
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_AFTER_TAG = re.compile(r"[ \t]*:?")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(bytes([byte])) else ord(" ")
    for byte in bytes(range(256)).lower()
)

_FINDINGS_SCHEMA = (
    "n_words long, notices array<struct<word: long, phrase: string>>, labels array<string>,"
    " expression string, restriction double"
)
_FINDINGS_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "notices": pa.list_(pa.struct({"word": pa.int64(), "phrase": pa.string()})),
        "labels": pa.list_(pa.string()),
        "expression": pa.string(),
        "restriction": pa.float64(),
    }
)


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Scan the full ``text`` of each document and add license detection columns.

    A word is a run of digits, letters and non-ASCII characters; ASCII letters are lowercased. A
    single Aho-Corasick pass matches the phrases in ``notices`` and ``SPDX-License-Identifier``
    tags as consecutive words, ignoring any punctuation or line breaks between them.

    - ``n_words``: the word count.
    - ``notices``: each matched ``phrase`` and its 0-based start ``word``. Matches may overlap.
    - ``labels``: the sorted, distinct licenses from all phrases and tags.
    - ``expression``: the combined license expression, or null if nothing matched. Notices are
      joined with "and" unless a nearby "or" makes them alternatives. The longest of any
      overlapping phrases is used.
    - ``restriction``: the expression's score, from 0 (free or no match) to 1 (no permission).

    All rows are preserved and scanned independently, without a shuffle. Null text is treated as
    empty. A tag without a valid expression is reported as the unknown license ``unreadable-tag``.
    Other columns pass through unless an output column has the same name.
    """
    notices = dict(notices)

    @arrow_udf(_FINDINGS_SCHEMA)
    def find_licenses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _LicenseScanner(notices)
        for texts in batches:
            findings = [
                scanner.scan(text.as_py()) for text in texts.cast(pa.large_binary())
            ]
            yield pa.array(findings, _FINDINGS_ARROW_TYPE)

    scanned = docs.select(carried(), find_licenses(text_or_empty()).alias("found"))
    output_columns = {
        field.name: col("found")[field.name] for field in _FINDINGS_ARROW_TYPE
    }
    return unpack_carried(scanned, **output_columns)


class _NoticeMatch(NamedTuple):
    word: int
    end_word: int
    phrase: str


class _LicenseScanner:
    """Aho-Corasick scanner over UTF-8 bytes. The automaton treats each byte as one character."""

    def __init__(self, notices: Mapping[str, str]):
        self._labels = notices
        self._automaton = ahocorasick.Automaton()
        for phrase in (*notices, TAG):
            words = _split_words(phrase.encode())
            self._automaton.add_word(_join_and_pad(words), (len(words), phrase))
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> tuple:
        words = _split_words(text)
        matches = sorted(
            self._mentions(_join_and_pad(words)), key=lambda m: (m.word, -m.end_word)
        )
        if not matches:
            return len(words), [], [], None, 0.0
        tokens = self._expression(text, words, matches)
        terms = evaluate(tokens)
        labels = terms.licenses.union(
            self._labels[m.phrase] for m in matches if m.phrase != TAG
        )
        occurrences = [(match.word, match.phrase) for match in matches]
        return (
            len(words),
            occurrences,
            sorted(labels),
            " ".join(tokens),
            terms.restriction,
        )

    def _mentions(self, padded_text: str) -> Iterator[_NoticeMatch]:
        word_count = prev_end_index = 0
        for end_index, (length, phrase) in self._automaton.iter(padded_text):
            word_count += padded_text.count(" ", prev_end_index, end_index)
            prev_end_index = end_index
            yield _NoticeMatch(word_count - length, word_count, phrase)

    def _expression(
        self, text: bytes, words: list[bytes], matches: list[_NoticeMatch]
    ) -> list[str]:
        tag_expressions = _extract_tag_expressions(
            text, [m.end_word for m in matches if m.phrase == TAG]
        )
        tokens: list[str] = []
        cursor = 0
        for start, end, phrase in matches:
            if start < cursor:
                continue
            if tokens:
                is_choice = (
                    start - cursor <= _MAX_WORDS_IN_CHOICE
                    and b"or" in words[cursor:start]
                )
                tokens.append(
                    "or" if is_choice and b"later" not in words[cursor:start] else "and"
                )
            if phrase != TAG:
                tokens.append(self._labels[phrase])
            elif tag_tokens := tag_expressions[end]:
                tokens += ["(", *tag_tokens, ")"] if len(tag_tokens) > 1 else tag_tokens
                end += len(_split_words(" ".join(tag_tokens).encode()))
            else:
                tokens.append(UNREADABLE_TAG)
            cursor = end
        return tokens


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _join_and_pad(words: list[bytes]) -> str:
    """Join words with single spaces and pad both ends so that only whole words can match."""
    return f" {b' '.join(words).decode('latin-1')} "


def _extract_tag_expressions(text: bytes, end_words: list[int]) -> dict[int, list[str]]:
    """Tokenize the expression after each tag in the raw text; invalid ones map to an empty list."""
    if not end_words:
        return {}
    lowercased = text.lower()
    word_ends = [word.end() for word in _WORD.finditer(lowercased)]
    decoded = lowercased.decode("latin-1")
    expressions = {}
    for end_word in end_words:
        start = _AFTER_TAG.match(decoded, word_ends[end_word - 1]).end()
        expressions[end_word] = tokenize_expression(decoded, start)
        try:
            evaluate(expressions[end_word])
        except ValueError:
            expressions[end_word] = []
    return expressions
