import random
import re

import numpy as np
import pyarrow as pa
import pytest

from steplens.llm import queries
from steplens.llm.language_id import Landmarks, fit_language_model, identify_languages
from steplens.llm.tables import read_corpus_table
from tests.llm.corpus import (
    collect_sorted,
    documents,
    random_prose,
    table,
    write_dataset,
)

ALPHABETS = {"aa": "aeioubdklm", "bb": "aeiouklnrst", "ru": "аеиоклмнрс"}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (random_prose(rng, rng.randint(1, 9), ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for _ in range(150)
    ]
    rows += [rows[0]] * 500 + [("no label", None), (None, "aa"), ("123", "zz")]
    return fit_language_model(
        table(spark, LABELLED_SCHEMA, rows),
        texts_per_language=100,
        landmarks_per_language=20,
    )


def test_kernel_is_cosine_similarity_of_distinct_ngrams():
    def extract_ngrams(text):
        normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        return {
            normalized[i : i + n]
            for n in (1, 2, 3)
            for i in range(len(normalized) - n + 1)
        }

    rng = random.Random(1)
    cjk_alphabet = "".join(map(chr, range(0x4E00, 0x4E60)))
    landmarks = [random_prose(rng, 4) for _ in range(10)] + [
        random_prose(rng, 400, cjk_alphabet)
    ]
    texts = [random_prose(rng, 3) for _ in range(600)] + [
        "",
        "Ünseen, 12 ÿ!",
        landmarks[-1],
        "ab " * 400_000 + landmarks[0],
    ]
    landmark_ngrams = list(map(extract_ngrams, landmarks))
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in landmark_ngrams]
        for a in map(extract_ngrams, texts)
    ]
    np.testing.assert_allclose(
        Landmarks(landmarks, 3).kernel(pa.array(texts)), expected
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rng = random.Random(2)
    rows = [
        (random_prose(rng, 2, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for _ in range(8)
    ]
    fitted = fit_language_model(table(spark, LABELLED_SCHEMA, rows), ridge=0.01)
    texts = pa.array([text for text, _ in rows])
    kernel = Landmarks(texts.to_pylist(), 4).kernel(texts)
    targets = np.array(
        [[lang == label for label in fitted.languages] for _, lang in rows], float
    )
    expected = kernel @ np.linalg.solve(
        kernel + 0.01 * len(rows) * np.eye(len(rows)), targets
    )
    np.testing.assert_allclose(
        fitted.landmarks.kernel(texts) @ fitted.coefficients, expected, atol=1e-4
    )


def test_classifies_unseen_documents_using_full_text(spark, model):
    rng = random.Random(3)
    langs = list(ALPHABETS) * 30
    texts = [random_prose(rng, 2, ALPHABETS[lang]) for lang in langs] + [
        "1 " * 600_000 + random_prose(rng, 3, ALPHABETS["ru"])
    ]
    predictions = collect_sorted(identify_languages(documents(spark, texts), model))
    assert model.languages == tuple(ALPHABETS)
    assert [row.lang_pred for row in predictions] == [*langs, "ru"]
    assert all(0.4 < row.score <= 1 for row in predictions)


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_sorted(
        identify_languages(
            documents(spark, [None, "", "12 !? 😀", "\u0301", "日本語", "x"]), model
        )
    )
    assert [(row.lang_pred, row.score) for row in predictions[:4]] == [("und", 0.0)] * 4
    assert all(
        row.lang_pred in ALPHABETS and 0 <= row.score < 0.4 for row in predictions[4:]
    )


def test_untrained_model_predicts_undetermined(spark):
    untrained = fit_language_model(table(spark, LABELLED_SCHEMA, [("text", None)]))
    assert tuple(identify_languages(documents(spark, ["text"]), untrained).first()) == (
        0,
        "text",
        "und",
        0.0,
    )


def test_query_is_accurate_on_held_out_rows_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = collect_sorted(read_corpus_table(spark, sample_dir, "documents"))
    predictions = collect_sorted(queries.language_id(spark, sample_dir))
    is_correct = [
        row.lang_pred == doc.lang for row, doc in zip(predictions, docs) if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0

    relabelled = [
        (doc.doc_id, doc.text, "wrong" if row.held_out else doc.lang)
        for row, doc in zip(predictions, docs)
    ]
    rerun_predictions = collect_sorted(
        queries.language_id(spark, write_dataset(spark, tmp_path, documents=relabelled))
    )
    assert [row.lang_pred for row in rerun_predictions] == [
        row.lang_pred for row in predictions
    ]
    assert [row.score for row in rerun_predictions] == pytest.approx(
        [row.score for row in predictions], abs=2e-6
    )
