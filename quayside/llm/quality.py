"""Score text quality with a weakly supervised classifier that needs no manual labels."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from quayside.llm.arrays import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    iter_chunk_slices,
    is_run_start,
)
from quayside.llm.columns import carried, text_or_empty, unpack_carried
from quayside.llm.label_model import LabelModel, logistic
from quayside.llm.labellers import LABELLERS, MIN_WORDS, TextMetrics
from quayside.llm.words import Words, extend_hashes, hash_words

FEATURE_BITS = 12
_NUM_UPDATES = 40_000
_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier over hashed features, and the label model used to train it."""

    labels: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is prose. ``text`` must not be null."""

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            scores = [
                self._scores(TextMetrics(Words.of(texts[chunk])))
                for chunk in iter_chunk_slices(texts)
            ]
            return pa.array(np.concatenate([[], *scores]))

        return score_texts(text)

    def _scores(self, metrics: TextMetrics) -> np.ndarray:
        text_idx, features, values = _extract_hashed_features(metrics)
        weighted_sums = np.bincount(
            text_idx, self.weights[features] * values, len(metrics.words.counts)
        )
        return np.where(
            metrics.words.counts > 0, logistic(self.bias + weighted_sums), 0.0
        )


def fit_quality_model(
    docs: DataFrame, sample_rows: int = 10_000, seed: int = 0
) -> QualityModel:
    """Train a quality classifier using only the ``text`` column of ``docs``.

    Ten heuristic labelling functions vote on every document. Spark counts the distinct vote
    patterns (at most 3^10), and expectation-maximisation estimates each function's accuracy from
    those counts. The posterior labels are used to train a logistic regression over hashed words
    and word shapes, which can also score texts where the labelling functions abstain or disagree.

    Only the last step uses a sample: the ``sample_rows`` distinct texts with the smallest seeded
    hash. Each is collected to the driver as at most 4096 features. The model is independent of ids
    and partitioning. A model fitted on empty input keeps every text with at least one word.
    """
    texts = docs.select(text_or_empty().alias("text"))
    pattern_counts = (
        texts.mapInArrow(_iter_vote_batches, "votes array<tinyint>")
        .groupBy("votes")
        .count()
        .toArrow()
    )
    votes = _to_vote_matrix(pattern_counts["votes"])
    order = np.lexsort(votes.T)
    label_model = LabelModel.fit(
        votes[order], pattern_counts["count"].to_numpy()[order]
    )

    hashed_texts = texts.withColumn("lot", xxhash64(lit(seed), "text"))
    sampled_hashes = (
        hashed_texts.select("lot").distinct().orderBy("lot").limit(sample_rows)
    )
    sample = hashed_texts.filter(
        col("lot") <= sampled_hashes.agg(F.max("lot")).first()[0]
    ).dropDuplicates(["lot"])
    schema = (
        "lot long, votes array<tinyint>, features array<smallint>, values array<float>"
    )
    examples = sample.mapInArrow(_iter_example_batches, schema).toArrow().sort_by("lot")
    return _train(label_model, examples, seed)


def with_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``quality_score`` in [0, 1] and a ``keep`` flag for scores of at least ``threshold``.

    All rows are preserved and scored on their full ``text``, without a shuffle. Identical texts
    get identical scores, and null or blank text scores 0. Shorter texts score closer to the prior,
    the fraction of good texts in the corpus. Other columns pass through unless an output column
    has the same name.
    """
    scored = docs.select(carried(), model.score(text_or_empty()).alias("score"))
    return unpack_carried(
        scored, quality_score=col("score"), keep=col("score") >= threshold
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`with_quality_score` would flag as ``keep``, unchanged."""
    return docs.filter(model.score(text_or_empty()) >= threshold)


def _extract_hashed_features(
    metrics: TextMetrics,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse feature vectors as (text index, feature, value) arrays, sorted by text index.

    Each word contributes a token feature, a shape feature and, if it is a repetition, a repetition
    feature. Values are square roots of relative frequencies, so a vector's L2 norm is about 1, or
    less for short texts.
    """
    words = metrics.words
    word_hashes = hash_words(words.vocabulary)[words.entries]
    shape_seed, repetition_hash = hash_words(pa.array([" shape", " stutter"]))
    shape_hashes = extend_hashes(shape_seed, metrics.shapes())[words.entries]
    repetition_text_idx = words.texts[metrics.stutters()]
    hashes = np.concatenate(
        [word_hashes, shape_hashes, np.full(len(repetition_text_idx), repetition_hash)]
    )
    features = (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
    text_idx = np.concatenate([words.texts, words.texts, repetition_text_idx])
    packed_keys = np.sort(text_idx << FEATURE_BITS | features)
    run_starts = np.flatnonzero(is_run_start(packed_keys))
    text_idx, features = np.divmod(packed_keys[run_starts], 2**FEATURE_BITS)
    frequencies = np.diff(run_starts, append=len(packed_keys)) / (
        2 * (words.counts[text_idx] + MIN_WORDS)
    )
    return text_idx, features, np.sqrt(frequencies)


def _iter_vote_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            yield pa.record_batch(
                {
                    "votes": _compute_vote_lists(
                        TextMetrics(Words.of(batch["text"][chunk]))
                    )
                }
            )


def _iter_example_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            metrics = TextMetrics(Words.of(batch["text"][chunk]))
            text_idx, features, values = _extract_hashed_features(metrics)
            lengths = np.bincount(text_idx, minlength=len(metrics.words.counts))
            yield pa.record_batch(
                {
                    "lot": batch["lot"][chunk],
                    "votes": _compute_vote_lists(metrics),
                    "features": to_list_array(features.astype(np.int16), lengths),
                    "values": to_list_array(values.astype(np.float32), lengths),
                }
            )


def _compute_vote_lists(metrics: TextMetrics) -> pa.Array:
    votes = metrics.votes()
    return to_list_array(votes.ravel(), np.full(len(votes), len(LABELLERS)))


def _to_vote_matrix(vote_lists: pa.ChunkedArray) -> np.ndarray:
    return flatten_lists(vote_lists)[0].reshape(-1, len(LABELLERS))


def _train(label_model: LabelModel, examples: pa.Table, seed: int) -> QualityModel:
    """Fit logistic regression to posterior labels with AdaGrad (Duchi, Hazan and Singer, 2011)."""
    targets = label_model.posterior(_to_vote_matrix(examples["votes"]))
    features, lengths = flatten_lists(examples["features"])
    values = flatten_lists(examples["values"])[0]
    offsets = lengths_to_offsets(lengths)
    bias = float(np.log(label_model.good_share / (1 - label_model.good_share)))
    # A positive initial accumulator keeps rare features from overfitting to a single text.
    weights = np.zeros(2**FEATURE_BITS)
    squared_grad_sums = np.full(2**FEATURE_BITS, 0.1)
    update_order = np.random.default_rng(seed).permutation(
        _NUM_UPDATES if len(targets) else 0
    )
    for example_idx in update_order % max(1, len(targets)):
        span = slice(offsets[example_idx], offsets[example_idx + 1])
        feature_idx, x = features[span], values[span]
        gradient = (
            logistic(bias + weights[feature_idx] @ x) - targets[example_idx]
        ) * x
        squared_grad_sums[feature_idx] += gradient**2
        weights[feature_idx] -= (
            _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[feature_idx])
        )
    return QualityModel(label_model, weights, bias)
