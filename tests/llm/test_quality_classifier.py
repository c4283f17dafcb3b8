import random

import numpy as np
import pyarrow as pa
import pytest

from steplens.llm import queries
from steplens.llm.quality_classifier import (
    GatedAttention,
    extract_passage_features,
    fit_quality_model,
    score_quality,
)
from steplens.llm.tables import read_corpus_table
from steplens.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    random_prose,
    table,
    tokenize,
    write_dataset,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_passage_bag(rng, num_passages, spoiled=None):
    """Generate a text of 64-word passages, corrupting the passage at index ``spoiled`` if given."""
    words = tokenize(random_prose(rng, 16 * num_passages))[: 64 * num_passages]
    return " ".join(
        f"{word.upper()}$$$" if i // 64 == spoiled else word
        for i, word in enumerate(words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    sizes = [rng.randint(1, 12) for _ in range(200)]
    texts = [
        make_passage_bag(rng, size, None if doc_id % 2 else rng.randrange(size))
        for doc_id, size in enumerate(sizes)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(205)] + [
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (999, 0),
    ]
    return fit_quality_model(
        documents(spark, [*texts, *EDGE_CASE_TEXTS]),
        table(spark, LABELS_SCHEMA, labels),
        150,
        800,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = GatedAttention(5, dtype=np.float64)
    network.head += rng.standard_normal(network.head.shape)
    features = rng.standard_normal((9, 5))
    sizes = np.array([1, 5, 3])
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss():
        probabilities, _ = network.predict(features, sizes)
        return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()

    for parameter, gradient in zip(
        network.parameters(), network.gradients(features, sizes, labels)
    ):
        perturbation = 1e-7 * rng.standard_normal(parameter.shape)
        loss_before = compute_loss()
        parameter += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_passages_are_evenly_sized_and_independent_of_other_documents():
    texts = ["a b c d " * 40, "", "d a b c d"]
    features, passage_counts = extract_passage_features(
        Words.split(pa.array(texts)), 64
    )
    assert passage_counts.tolist() == [3, 0, 1]
    assert (features[:, -1] * 64).tolist() == [54, 53, 53, 5]
    np.testing.assert_array_equal(
        features[3:], extract_passage_features(Words.split(pa.array(texts[2:])), 64)[0]
    )


def test_corrupted_passage_gets_highest_attention(spark, model):
    rng = random.Random(1)
    texts = [make_passage_bag(rng, 10, corrupt_idx) for corrupt_idx in range(10)] + [
        make_passage_bag(rng, 10) for _ in range(10)
    ]
    scored = collect_sorted(score_quality(documents(spark, texts), model))
    assert [row.predicted for row in scored] == [0] * 10 + [1] * 10
    assert [np.argmax(row.attention) for row in scored[:10]] == list(range(10))


def test_attention_covers_last_passage_of_long_text(spark, model):
    (row,) = score_quality(
        documents(spark, [make_passage_bag(random.Random(2), 3000, spoiled=2999)]),
        model,
    ).collect()
    assert (len(row.attention), np.argmax(row.attention), sum(row.attention)) == (
        3000,
        2999,
        pytest.approx(1),
    )


def test_untrained_model_rejects_only_texts_without_words(spark):
    docs = documents(spark, [None, "", " \n", "word"])
    scored = collect_sorted(
        score_quality(docs, fit_quality_model(docs, table(spark, LABELS_SCHEMA, [])))
    )
    assert [(row.score, row.predicted) for row in scored] == [(0.0, 0)] * 3 + [(0.5, 1)]


def test_query_is_accurate_on_held_out_rows_without_label_leakage(
    spark, sample_dir, tmp_path
):
    predictions = {
        row.doc_id: row
        for row in queries.quality_classifier(spark, sample_dir).collect()
    }
    labels = read_corpus_table(spark, sample_dir, "labels").collect()
    is_correct = [
        predictions[label.doc_id].predicted == label.quality
        for label in labels
        if predictions[label.doc_id].held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0

    flipped_labels = [
        (label.doc_id, label.quality ^ predictions[label.doc_id].held_out)
        for label in labels
    ]
    docs = read_corpus_table(spark, sample_dir, "documents").collect()
    rerun_predictions = queries.quality_classifier(
        spark, write_dataset(spark, tmp_path, documents=docs, labels=flipped_labels)
    )
    assert all(
        row.score == pytest.approx(predictions[row.doc_id].score, abs=1e-8)
        for row in rerun_predictions.collect()
    )
