"""Encode text as token ids with a pretrained tokenizer."""

from __future__ import annotations

import json
import os
import pickle
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"

# Byte-level BPE pre-tokenization pattern: contractions, letters, digits, symbols, whitespace.
_BYTE_LEVEL_SPLIT = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s"
)
# tiktoken's regex engine overflows its stack on about a million consecutive spaces.
_MAX_CHARACTERS_FOR_TIKTOKEN = 500_000
# Safe split point: a byte-level token never spans a word and the whitespace after it.
_END_OF_WORD = re.compile(r"\S(?=[ \t\r\n])")
# Tokenizing takes up to 170 bytes of memory per character, so long texts are encoded in chunks.
_STRETCH_CHARACTERS = 100_000


class Vocabulary:
    """A lazily loaded tokenizer, defined by a ``tokenizers`` JSON file.

    Plain byte-level BPE uses ``tiktoken``, which produces the same ids five times as fast.
    """

    def __init__(self, definition: str):
        self._definition = definition

    @classmethod
    def from_file(cls, path: str | None = None) -> Vocabulary:
        """Load from ``path``, defaulting to the byte-level BPE file in ``$TOKENIZER_DIR``."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        return cls(file.read_text(encoding="utf-8"))

    def __getstate__(self) -> dict:
        return {"_definition": self._definition}

    def id_type(self, eos_id: int) -> np.dtype:
        """Return the narrowest little-endian dtype that fits every token id."""
        max_id = max(eos_id, *self._tokenizer.get_vocab().values())
        return np.dtype("<u2" if max_id < 2**16 else "<u4")

    def encode(self, text: str) -> np.ndarray:
        """Return the tokenizer's ids for the full text, without adding special tokens."""
        if len(text) <= _STRETCH_CHARACTERS or not self._keeps_words_apart:
            return self._encode_at_once(text)
        return np.concatenate(
            [self._encode_at_once(chunk) for chunk in _iter_text_chunks(text)]
        )

    def _encode_at_once(self, text: str) -> np.ndarray:
        if self._fast_encode and len(text) <= _MAX_CHARACTERS_FOR_TIKTOKEN:
            if not any(token["content"] in text for token in self._added_tokens):
                return self._fast_encode(text)
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _added_tokens(self) -> list[dict]:
        return json.loads(self._definition)["added_tokens"]

    @cached_property
    def _keeps_words_apart(self) -> bool:
        """Whether text can be split at the end of a word without changing its token ids."""
        spans_space = (
            t["rstrip"] or re.search(r"\s", t["content"]) for t in self._added_tokens
        )
        return self._fast_encode is not None and not any(spans_space)

    @cached_property
    def _fast_encode(self) -> Callable[[str], np.ndarray] | None:
        ranks = _byte_level_ranks(json.loads(self._definition))
        if ranks is None:
            return None
        encoding = tiktoken.Encoding(
            "corpus",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return lambda text: encoding.encode_to_numpy(text, disallowed_special=())


def token_ids(
    spark: SparkSession, text: Column, vocabulary: Vocabulary, eos_id: int
) -> Column:
    """Tokenize ``text``, append ``eos_id`` and pack as ``vocabulary.id_type(eos_id)`` bytes."""
    dtype = vocabulary.id_type(eos_id)
    eos_bytes = np.array(eos_id, dtype).tobytes()
    # The vocabulary is as large as its file, so broadcast it for workers to reuse across tasks.
    broadcast_vocab = spark.sparkContext.broadcast(_PickleByValue(vocabulary))

    @arrow_udf("binary")
    def tokenize(texts: pa.Array) -> pa.Array:
        encoded = (broadcast_vocab.value.encode(text.as_py()) for text in texts)
        return pa.array(
            [ids.astype(dtype).tobytes() + eos_bytes for ids in encoded], pa.binary()
        )

    return tokenize(text)


class _PickleByValue:
    """Wrapper that unpickles as ``value`` even if its class is not importable, like a closure."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def _iter_text_chunks(text: str) -> Iterator[str]:
    start = 0
    while boundary := _END_OF_WORD.search(text, start + _STRETCH_CHARACTERS):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


def _byte_level_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order, else return None."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        model.get("type") != "BPE"
        or definition["normalizer"]
        or any(map(model.get, unsupported))
    ):
        return None
    required = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if any(pre_tokenizer.get(name) != value for name, value in required.items()):
        return None

    # The file encodes printable bytes as themselves and the rest as code points from 256 upward.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    unprintable = sorted(set(range(256)) - set(printable))
    byte_decoder = {byte: byte for byte in printable} | dict(
        enumerate(unprintable, start=256)
    )
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    vocab = model["vocab"]
    tokens = [*map(chr, byte_decoder), *merged]
    if not vocab.keys() >= set(tokens) or merged != sorted(set(merged), key=vocab.get):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in tokens
    }
