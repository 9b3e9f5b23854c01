"""Word shingle sets and a prefix filter for near-duplicate candidates, with no false negatives."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64
from xxhash import xxh3_128_digest

from quayside.llm.arrays import (
    to_list_array,
    enumerate_runs,
    lengths_to_offsets,
    iter_chunk_slices,
    is_run_start,
)
from quayside.llm.scratch import store
from quayside.llm.words import Words, extend_hashes, hash_words

# Extra fraction of each set that the prefix covers, beyond the 1 - threshold a match may lack.
_MARGIN = Fraction(1, 12)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, concatenated, and per-text counts.

    ASCII letters are lowercased. A text with fewer than ``width`` words forms a single shingle.
    """
    words = Words.of(pc.ascii_lower(texts))
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.zeros(len(words.entries) + width * len(texts), np.uint64)
    positions = np.arange(len(words.entries)) + width * words.texts
    padded[positions] = hash_words(words.vocabulary)[words.entries]
    hashes = np.zeros(max(0, len(padded) - width), np.uint64)
    for offset in range(width):
        hashes = extend_hashes(hashes, padded[offset : offset + len(hashes)])

    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    text_idx, offset = enumerate_runs(counts)
    shingles = hashes[lengths_to_offsets(words.counts + width)[text_idx] + offset].view(
        np.int64
    )
    for start, end in pairwise(lengths_to_offsets(counts).tolist()):
        shingles[start:end].sort()
    is_first = is_run_start(text_idx, shingles)
    return shingles[is_first], np.bincount(text_idx[is_first], minlength=len(texts))


def prefilter_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return ``doc_id`` and ``n_shingles`` per row, plus the set for near-duplicate candidates.

    Candidates get ``shingles`` and a ``fingerprint``. Other rows have a null ``fingerprint``.

    A set's prefix is the fraction 1 - threshold + margin with the smallest hashes. Given two
    similar sets, take the prefix that ends at the smaller hash. Any of its shingles that occur in
    the other set must be in that set's prefix too, and this overlap is at least the margin of
    either set. A document whose prefix shares less than the margin with all other prefixes combined
    therefore has no near-duplicate. This prunes most documents while shuffling only a third of
    their shingles.
    """
    prefix_ratio = min(1 - threshold + _MARGIN, Fraction(1))
    margin = prefix_ratio + threshold - 1

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, shingles, sizes in _iter_shingled_batches(batches, width):
            text_idx, positions = enumerate_runs(_share_of(sizes, prefix_ratio))
            prefix_hashes = shingles[lengths_to_offsets(sizes)[text_idx] + positions]
            yield pa.record_batch(
                {"row": batch["row"].take(text_idx), "shingle": prefix_hashes}
            )

    def build_candidate_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, shingles, sizes in _iter_shingled_batches(batches, width):
            overlap = (
                _share_of(sizes, prefix_ratio)
                - batch["unshared"].fill_null(0).to_numpy()
            )
            has_id = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
            is_candidate = has_id & (sizes > 0) & (overlap >= _share_of(sizes, margin))
            spans = zip(
                pairwise(lengths_to_offsets(sizes).tolist()), is_candidate, strict=True
            )
            digests = [
                xxh3_128_digest(shingles[a:b]) if keep else None
                for (a, b), keep in spans
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "fingerprint": pa.array(digests, pa.binary()),
                    "shingles": to_list_array(
                        shingles[np.repeat(is_candidate, sizes)], sizes * is_candidate
                    ),
                }
            )

    keyed = docs.select("doc_id", "text", xxhash64("doc_id", "text").alias("row"))
    prefixes = keyed.select("row", "text").mapInArrow(
        extract_prefixes, "row long, shingle long"
    )
    doc_freqs = prefixes.groupBy("shingle").agg(
        count("*").alias("rows"), F.min("row").alias("row")
    )
    unshared = (
        doc_freqs.filter("rows = 1").groupBy("row").agg(count("*").alias("unshared"))
    )
    schema = "doc_id long, n_shingles long, fingerprint binary, shingles array<long>"
    return keyed.join(store(unshared), "row", "left").mapInArrow(
        build_candidate_sets, schema
    )


def _iter_shingled_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            yield batch[chunk], *compute_shingle_sets(batch["text"][chunk], width)


def _share_of(sizes: np.ndarray, ratio: Fraction) -> np.ndarray:
    """Return ``ceil(sizes * ratio)`` using integer arithmetic."""
    return -(-sizes * ratio.numerator // ratio.denominator)
