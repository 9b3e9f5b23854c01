from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from quayside.llm.label_model import LabelModel
from quayside.llm.labellers import ABSTAIN, BAD, GOOD, TextMetrics
from quayside.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    with_quality_score,
)
from quayside.llm.queries import read_table
from quayside.llm.words import Words
from tests.helpers import bag
from tests.llm.samples import (
    make_documents,
    generate_low_quality_text,
    generate_prose,
    add_conflicting_columns,
)


def corpus(seed: int, size: int) -> list[str]:
    """Generate a prose corpus in which every fifth text is low quality."""
    rng = random.Random(seed)
    return [
        (
            generate_prose(rng, rng.randint(5, 300))
            if i % 5
            else generate_low_quality_text(rng, i)
        )
        for i in range(size)
    ]


@pytest.fixture(scope="module")
def model():
    return fit_quality_model(
        make_documents([None, "", *corpus(1, 400)]), sample_rows=250
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracy_on_good = np.linspace(0.97, 0.8, 7)
    accuracy_on_bad = np.linspace(0.6, 0.9, 7)
    true_labels = np.where(rng.random((50_000, 1)) < 0.75, GOOD, BAD)
    is_correct = rng.random((50_000, 7)) < np.where(
        true_labels == GOOD, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(
        rng.random((50_000, 7)) < 0.2,
        ABSTAIN,
        np.where(is_correct, true_labels, -true_labels),
    )
    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.good_share == pytest.approx(0.75, abs=0.02)
    assert label_model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert label_model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)
    assert label_model.posterior(np.full((1, 7), ABSTAIN)) == pytest.approx(
        [label_model.good_share]
    )


def test_text_metrics_respect_document_boundaries():
    metrics = TextMetrics(
        Words.of(pa.array(["go go GO! the end. go", "", "go | go |"]))
    )
    assert metrics.stutter_share() == pytest.approx([1 / 6, 0, 2 / 4])
    assert metrics.top_word_share() == pytest.approx([3 / 6, 0, 2 / 4])
    assert metrics.distinct_pair_share() == pytest.approx([1, 0, 3 / 4])
    assert metrics.symbol_share() == pytest.approx([1 / 16, 0, 2 / 6])
    assert metrics.capital_share() == pytest.approx([2 / 16, 0, 0])
    assert metrics.plain_word_share() == pytest.approx([5 / 6, 0, 2 / 4])
    assert metrics.function_word_share() == pytest.approx([1 / 6, 0, 0])
    assert metrics.richness() == pytest.approx([4 / 6**0.5, 0, 1])
    assert not metrics.votes().any()


def test_quality_filter_generalizes_to_unseen_documents(model):
    filtered_df = filter_by_quality(make_documents(corpus(2, 200)), model)
    assert bag(filtered_df.select("doc_id")) == bag((i,) for i in range(200) if i % 5)


def test_held_out_accuracy_against_ground_truth(spark, large_folder):
    docs, labels_df = (
        read_table(spark, large_folder, name) for name in ("documents", "labels")
    )
    unlabelled_df = docs.join(labels_df, "doc_id", "left_anti")
    scored_df = with_quality_score(
        docs.join(labels_df, "doc_id"), fit_quality_model(unlabelled_df)
    )
    keep_rate_by_label = dict(
        scored_df.groupBy("quality").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] >= 0.99
    assert keep_rate_by_label[0] <= 0.05


def test_handles_edge_case_texts_and_conflicting_columns(model):
    rng = random.Random(3)
    good_text = generate_prose(rng, 300)
    texts = [
        None,
        "",
        " \n",
        generate_prose(rng, 100_000),
        good_text + " BUY!!!" * 100_000,
    ]
    docs = add_conflicting_columns(
        make_documents([*texts, good_text, good_text]), "score", "keep"
    )
    scored_rows = with_quality_score(docs, model).orderBy("doc_id").collect()
    assert [doc.keep for doc in scored_rows] == [
        False,
        False,
        False,
        True,
        False,
        True,
        True,
    ]
    assert [doc.quality_score for doc in scored_rows[:3]] == [0, 0, 0]
    assert scored_rows[5].quality_score == scored_rows[6].quality_score
    assert {doc.score for doc in scored_rows} == {"mine"}


def test_model_is_independent_of_ids_and_partitioning(model):
    docs = make_documents([*corpus(1, 400)[::-1], None, ""]).repartition(5)
    assert np.array_equal(
        fit_quality_model(docs, sample_rows=250).weights, model.weights
    )


@pytest.mark.parametrize("size", [0, 1, 60])
def test_keeps_all_documents_in_clean_corpus(size):
    rng = random.Random(4)
    texts = [generate_prose(rng, rng.randint(1, 200)) for _ in range(60)]
    quality_model = fit_quality_model(make_documents(texts[:size]))
    assert filter_by_quality(make_documents(texts), quality_model).count() == 60
    assert with_quality_score(make_documents([]), quality_model).collect() == []
