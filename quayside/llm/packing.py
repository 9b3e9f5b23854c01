"""Pack documents into fixed-length training sequences that mix sources in target proportions."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_sort,
    call_function,
    col,
    collect_list,
    concat,
    desc,
    lit,
    struct,
    xxhash64,
)

from quayside.llm.arrays import (
    to_binary_array,
    enumerate_runs,
    flatten_bytes,
    iter_chunk_slices,
    is_run_start,
)
from quayside.llm.columns import encode_source_key, source_key, text_or_empty
from quayside.llm.prefix_sums import hash_slice, with_prefix_sum
from quayside.llm.scratch import store
from quayside.llm.tokens import Vocabulary, token_ids

PIECES_SCHEMA = (
    "doc_id long, source string, queue_start long, doc_tokens long, start long, length long,"
    " sequence_id long, offset long, ids binary"
)
CREDIT_PER_TOKEN = 2**16


@dataclass(frozen=True)
class DeficitRoundRobin:
    """Deficit round-robin scheduler (Shreedhar and Varghese, 1995) over token queues.

    Each round visits the queues in order. A queue receives its quantum of credit, emits as many
    blocks of ``grain`` tokens as the credit covers, and carries the remainder (its deficit) into
    the next round. Empty queues are skipped. Because all blocks cost the same, the deficit can be
    computed from the round number. A task can therefore resume the schedule at any point, with the
    same deficits as a sequential pass over all earlier windows and partitions.
    """

    quanta: tuple[int, ...]
    """Credit per round for each queue."""
    tokens: tuple[int, ...]
    """Number of tokens in each queue."""
    grain: int

    def round_of(self, queues: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the 1-based round in which the token at each queue offset is emitted."""
        required_credit = (offsets // self.grain + 1) * (self.grain * CREDIT_PER_TOKEN)
        return -(-required_credit // np.array(self.quanta)[queues])

    def sent(self, queue: int, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens ``queue`` has emitted after each number of ``rounds``."""
        last_round = self.round_of(queue, self.tokens[queue] - 1)
        credit = np.minimum(rounds, last_round) * self.quanta[queue]
        deficit = credit % (self.grain * CREDIT_PER_TOKEN)
        return np.minimum((credit - deficit) // CREDIT_PER_TOKEN, self.tokens[queue])

    def position_of(self, queues: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the 0-based global output position of the token at each queue offset."""
        rounds = self.round_of(queues, offsets)
        positions = offsets.copy()
        for other_queue in range(len(self.quanta)):
            completed_rounds = np.where(other_queue < queues, rounds, rounds - 1)
            positions += np.where(
                other_queue == queues, 0, self.sent(other_queue, completed_rounds)
            )
        return positions


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    window: int = 2048,
    shares: Mapping[str | None, float] | None = None,
    grain: int = 16,
    max_queues: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Split ``docs`` into pieces that fill sequences of ``window`` tokens, one row per piece.

    Each document is encoded as its token ids followed by ``eos_id``. A piece holds ``length`` of
    the document's ``doc_tokens`` tokens from ``start``, as little-endian 32-bit ``ids``, and is
    placed at ``offset`` in ``sequence_id``. Every token belongs to exactly one piece, and only the
    last sequence can be incomplete.

    Each source is a queue of documents in seeded random order. A :class:`DeficitRoundRobin`
    allocates one window of credit per round, so every window matches the target proportions to
    within a small multiple of ``grain`` tokens, and later windows correct the difference.
    ``shares`` maps sources to proportions that sum to at most 1. Unlisted sources split the
    remainder by size, so by default every window follows the corpus distribution. When a source is
    exhausted, the others keep their relative proportions. Unlisted sources beyond the
    ``max_queues`` largest share one overflow queue.

    Text is tokenized once, without a shuffle. Token ids are shuffled once, to compute their queue
    offsets with a per-slice prefix sum. Only the queue lengths are collected to the driver.

    - Null or empty text is encoded as ``eos_id`` alone. Long texts span multiple sequences.
    - Null is treated as a regular source, and a null ``doc_id`` is passed through.
    - Duplicate rows are packed separately and can be distinguished by ``queue_start``.
    - The result is independent of partitioning. Other columns are ignored, and empty input
      produces empty output.
    """
    shares_by_key = {
        encode_source_key(source): share for source, share in (shares or {}).items()
    }
    if min([0, *shares_by_key.values()]) < 0 or sum(shares_by_key.values()) > 1 + 1e-9:
        raise ValueError("Shares must not be negative, or sum to more than 1")
    spark = docs.sparkSession
    id_type = vocabulary.id_type(eos_id)
    tokenized = store(
        docs.select(
            col("doc_id").cast("long"),
            col("source").cast("string"),
            xxhash64(lit(seed), "doc_id", "text").alias("lot"),
            token_ids(spark, text_or_empty(), vocabulary, eos_id).alias("ids"),
        ).withColumn("tokens", (F.length("ids") / id_type.itemsize).cast("long"))
    )

    keys, lengths = _plan_queues(tokenized, list(shares_by_key), max_queues)
    proportions = _compute_queue_weights([None, *keys], lengths, shares_by_key)
    quanta = (max(1, round(share * window * CREDIT_PER_TOKEN)) for share in proportions)
    scheduler = DeficitRoundRobin(tuple(quanta), tuple(lengths), grain)

    queue = array_position(lit(keys).cast("array<string>"), source_key())
    queued = tokenized.withColumns({"queue": queue, "slice": hash_slice(spark, "lot")})
    with_offsets = with_prefix_sum(
        queued, "tokens", group=["queue"], slices=["slice"], order=["lot"]
    )
    return with_offsets.mapInArrow(
        partial(_split_batches, scheduler, window, id_type), PIECES_SCHEMA
    )


def build_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id``, with ``ids`` padded to ``window`` and piece ``lengths``.

    The trainer needs the lengths to mask attention across document boundaries.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    concatenated = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece)
    )
    padded = call_function(
        "rpad", concatenated, lit(4 * window), lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id", padded.alias("ids"), col("pieces.length").alias("lengths")
    )


def _plan_queues(
    tokenized: DataFrame, listed_keys: list[str], max_queues: int
) -> tuple[list[str], list[int]]:
    """Return the source keys for queues 1 and up, and the token counts of all queues.

    Queue 0 is the overflow queue for the remaining sources.
    """
    sources = tokenized.withColumn("key", source_key()).rollup("key")
    sources = sources.agg(F.sum("tokens").alias("tokens"))
    order = [
        col("key").isNotNull(),
        ~col("key").isin(listed_keys),
        desc("tokens"),
        "key",
    ]
    token_counts = dict(
        sources.orderBy(*order).limit(1 + len(listed_keys) + max_queues).collect()
    )
    total_tokens = token_counts.pop(None, 0)
    return list(token_counts), [
        total_tokens - sum(token_counts.values()),
        *token_counts.values(),
    ]


def _compute_queue_weights(
    keys: list, lengths: list[int], shares_by_key: Mapping[str, float]
) -> list[float]:
    token_counts = dict(zip(keys, lengths, strict=True))
    unlisted_tokens = sum(
        length for key, length in token_counts.items() if key not in shares_by_key
    )
    share_per_token = max(0, 1 - sum(shares_by_key.values())) / max(1, unlisted_tokens)
    return [
        shares_by_key.get(key, length * share_per_token)
        for key, length in token_counts.items()
    ]


def _split_batches(
    rotation: DeficitRoundRobin,
    window: int,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["ids"]):
            yield _split_into_pieces(rotation, window, id_type, batch[chunk])


def _split_into_pieces(
    rotation: DeficitRoundRobin, window: int, id_type: np.dtype, docs: pa.RecordBatch
) -> pa.RecordBatch:
    """Split a batch of documents into pieces, preserving token order."""
    doc_idx, start, position, length = _compute_contiguous_spans(rotation, docs)
    first_window = position // window
    span_idx, window_idx = enumerate_runs(
        (position + length - 1) // window - first_window + 1
    )
    sequence_id = first_window[span_idx] + window_idx
    piece_start = np.maximum(position[span_idx], sequence_id * window)
    piece_end = np.minimum((position + length)[span_idx], (sequence_id + 1) * window)

    metadata = docs.select(["doc_id", "source", "sum_before", "tokens"]).take(
        doc_idx[span_idx]
    )
    ids = flatten_bytes(docs["ids"])[0].view(id_type).astype("<u4")
    return pa.record_batch(
        {
            "doc_id": metadata["doc_id"],
            "source": metadata["source"],
            "queue_start": metadata["sum_before"],
            "doc_tokens": metadata["tokens"],
            "start": (start - position)[span_idx] + piece_start,
            "length": piece_end - piece_start,
            "sequence_id": sequence_id,
            "offset": piece_start % window,
            "ids": to_binary_array(ids, piece_end - piece_start),
        }
    )


def _compute_contiguous_spans(
    rotation: DeficitRoundRobin, docs: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    """Return each contiguous span's row index, document offset, output position and length."""
    queue, queue_start, token_counts = (
        docs[name].to_numpy() for name in ("queue", "sum_before", "tokens")
    )
    grain = rotation.grain
    doc_idx, block_idx = enumerate_runs(
        (queue_start + token_counts - 1) // grain - queue_start // grain + 1
    )
    offset = np.maximum(
        (queue_start[doc_idx] // grain + block_idx) * grain, queue_start[doc_idx]
    )

    is_round_start = is_run_start(doc_idx, rotation.round_of(queue[doc_idx], offset))
    doc_idx, offset = doc_idx[is_round_start], offset[is_round_start]
    position = rotation.position_of(queue[doc_idx], offset)

    # Merge rounds that are adjacent in the output, e.g. when the other queues are empty.
    is_span_start = is_run_start(doc_idx, position - offset)
    doc_idx, position, start = (
        array[is_span_start]
        for array in (doc_idx, position, offset - queue_start[doc_idx])
    )
    has_next_span = np.append(doc_idx[1:] == doc_idx[:-1], False)
    return (
        doc_idx,
        start,
        position,
        np.where(has_next_span, np.roll(start, -1), token_counts[doc_idx]) - start,
    )
