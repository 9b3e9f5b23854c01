"""Heuristic labelling functions for text quality, and word shape features.

No heuristic is reliable on its own. They overlap deliberately, because the label model estimates
their accuracy from how they agree.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.arrays import flatten_bytes, is_run_start
from quayside.llm.words import Words

GOOD, ABSTAIN, BAD = 1, 0, -1
# Below this word count the ratios are mostly noise, so every labeller abstains.
MIN_WORDS = 20

# Stop words in English, German, French and Spanish.
FUNCTION_WORDS = (
    "a and are as at be by for from in is it of on that the this to was with"
    " auf das dem den der des die ein eine für im ist mit nicht sich und von zu"
    " au avec dans de du en est et la le les par pas pour que qui sur un une"
    " con del el las los no para por se su una y"
).split()

# Byte class flags. Non-ASCII bytes count as lowercase, since most are part of lowercase letters.
_SMALL = 1
_CAPITAL = 2
_DIGIT = 4
_PUNCTUATION = 8
_SYMBOL = 16
_CLASS_OF_BYTE = np.full(256, _SYMBOL, np.uint8)
_CLASS_OF_BYTE[[*ascii_lowercase.encode(), *range(128, 256)]] = _SMALL
_CLASS_OF_BYTE[[*ascii_uppercase.encode()]] = _CAPITAL
_CLASS_OF_BYTE[[*digits.encode()]] = _DIGIT
_CLASS_OF_BYTE[[*b""".,:;?'"()-"""]] = _PUNCTUATION
_LETTER = _SMALL | _CAPITAL


class Labeller(NamedTuple):
    """Votes when a metric is at or beyond the ``good`` or ``bad`` threshold, otherwise abstains."""

    measure: str
    good: float
    bad: float

    def vote(self, values: np.ndarray) -> np.ndarray:
        scaled = (values - self.good) / (self.bad - self.good)
        return np.select([scaled <= 0, scaled >= 1], [GOOD, BAD], ABSTAIN)


LABELLERS = (
    Labeller("symbol_share", good=0.03, bad=0.10),
    Labeller("letter_share", good=0.90, bad=0.75),
    Labeller("capital_share", good=0.20, bad=0.50),
    Labeller("plain_word_share", good=0.80, bad=0.60),
    Labeller("function_word_share", good=0.10, bad=0.02),
    Labeller("full_stop_share", good=0.02, bad=0.002),
    Labeller("stutter_share", good=0.10, bad=0.25),
    Labeller("top_word_share", good=0.15, bad=0.30),
    Labeller("distinct_pair_share", good=0.75, bad=0.45),
    Labeller("richness", good=3.5, bad=2.0),
)


@dataclass(frozen=True)
class TextMetrics:
    """Document-level quality metrics for a batch of texts."""

    words: Words

    def votes(self) -> np.ndarray:
        """Return the vote matrix, with one row per text and one column per ``LABELLERS`` entry."""
        votes = np.column_stack(
            [rule.vote(getattr(self, rule.measure)()) for rule in LABELLERS]
        )
        return np.where(self.words.counts[:, None] >= MIN_WORDS, votes, ABSTAIN).astype(
            np.int8
        )

    def shapes(self) -> np.ndarray:
        """Encode each vocabulary word's character classes and ending as a word shape code."""
        ending = np.where(
            _CLASS_OF_BYTE[self._last_bytes] >= _PUNCTUATION, self._last_bytes, 0
        )
        classes, offsets = self._classes
        parts = (self._mixes, classes[offsets[:-1]], ending, np.diff(offsets) == 1)
        return sum(
            part.astype(np.uint64) << np.uint64(8 * i) for i, part in enumerate(parts)
        )

    def stutters(self) -> np.ndarray:
        """Flag each word that repeats one of the previous two words in the same text."""
        word_keys = self._word_in_text
        is_repeat = np.zeros(len(self.words.entries), bool)
        for lag in (1, 2):
            is_repeat[lag:] |= word_keys[lag:] == word_keys[:-lag]
        return is_repeat

    def symbol_share(self) -> np.ndarray:
        return self._bytes_of(_SYMBOL) / self._all_bytes

    def letter_share(self) -> np.ndarray:
        return self._bytes_of(_LETTER) / self._all_bytes

    def capital_share(self) -> np.ndarray:
        return self._bytes_of(_CAPITAL) / self._all_bytes

    def plain_word_share(self) -> np.ndarray:
        return self._share_of(self._mixes & (_SMALL | _DIGIT | _SYMBOL) == _SMALL)

    def function_word_share(self) -> np.ndarray:
        is_function_word = pc.is_in(self.words.vocabulary, pa.array(FUNCTION_WORDS))
        return self._share_of(is_function_word.to_numpy(zero_copy_only=False))

    def full_stop_share(self) -> np.ndarray:
        return self._share_of(self._last_bytes == ord("."))

    def stutter_share(self) -> np.ndarray:
        return self.words.total(self.stutters()) / self._all_words

    def top_word_share(self) -> np.ndarray:
        max_counts = np.zeros(len(self.words.counts), np.int64)
        np.maximum.at(max_counts, *self._distinct_words)
        return max_counts / self._all_words

    def distinct_pair_share(self) -> np.ndarray:
        word_ids = self.words.entries
        radix = len(self.words.vocabulary) + 1
        is_last = np.roll(is_run_start(self.words.texts), -1)
        bigrams = self._word_in_text * radix + np.where(
            is_last, 0, np.roll(word_ids, -1) + 1
        )
        return self.words.total(is_run_start(np.sort(bigrams))) / self._all_words

    def richness(self) -> np.ndarray:
        """Return Guiraud's index, distinct words / sqrt(total), which varies little with length."""
        n_distinct = np.bincount(
            self._distinct_words[0], minlength=len(self.words.counts)
        )
        return n_distinct / np.sqrt(self._all_words)

    def _share_of(self, vocabulary_mask: np.ndarray) -> np.ndarray:
        return self.words.total(vocabulary_mask[self.words.entries]) / self._all_words

    def _bytes_of(self, class_mask: int) -> np.ndarray:
        classes, offsets = self._classes
        byte_counts = np.add.reduceat(
            classes & class_mask > 0, offsets[:-1], dtype=np.float64
        )
        return self.words.total(byte_counts[self.words.entries])

    @cached_property
    def _all_bytes(self) -> np.ndarray:
        return np.maximum(self._bytes_of(0xFF), 1)

    @cached_property
    def _all_words(self) -> np.ndarray:
        return np.maximum(self.words.counts, 1)

    @cached_property
    def _classes(self) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(self.words.vocabulary)
        return _CLASS_OF_BYTE[data], offsets

    @cached_property
    def _last_bytes(self) -> np.ndarray:
        data, offsets = flatten_bytes(self.words.vocabulary)
        return data[offsets[1:] - 1]

    @cached_property
    def _mixes(self) -> np.ndarray:
        classes, offsets = self._classes
        return np.bitwise_or.reduceat(classes, offsets[:-1])

    @cached_property
    def _word_in_text(self) -> np.ndarray:
        """Composite (text, word) key per word. Sorting keeps each text's words within its span."""
        return self.words.texts * len(self.words.vocabulary) + self.words.entries

    @cached_property
    def _distinct_words(self) -> tuple[np.ndarray, np.ndarray]:
        """The text index and term frequency of each distinct (text, word) pair."""
        run_starts = np.flatnonzero(is_run_start(np.sort(self._word_in_text)))
        return self.words.texts[run_starts], np.diff(
            run_starts, append=len(self.words.entries)
        )
