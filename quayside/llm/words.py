"""Vectorized word splitting and hashing for batches of text, avoiding per-word Python code."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# An odd constant with well-distributed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words, split on ASCII whitespace and kept in their original order."""

    vocabulary: pa.Array
    """The distinct words."""
    entries: np.ndarray
    """Vocabulary index of each word."""
    texts: np.ndarray
    """Index of the text that each word belongs to."""
    counts: np.ndarray
    """Word count of each text."""

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        word_lists = pc.ascii_split_whitespace(texts)
        words = pc.list_flatten(word_lists)
        is_word = pc.not_equal(words, "")
        encoded = words.filter(is_word).dictionary_encode()
        text_idx = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
        counts = np.bincount(text_idx, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), text_idx, counts)

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.texts, word_values, len(self.counts))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the updated hashes after appending one value to each sequence."""
    mixed = (hashes ^ values) * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed
