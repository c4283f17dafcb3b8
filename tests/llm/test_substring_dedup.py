import random
from collections import Counter

import pytest

from steplens.llm import queries, queries_sql
from steplens.llm.substring_dedup import DifferenceCover, remove_repeated_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_sorted,
    documents,
    random_words,
    table,
    tokenize,
    write_dataset,
)
from tests.support import assert_rows


def deduplicate_substrings_brute_force(texts, window):
    tokenized = [tokenize(text) for text in texts]
    ngrams_by_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    removed_by_doc = [
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(window)
        }
        for ngrams in ngrams_by_doc
    ]
    return [
        [word for pos, word in enumerate(words) if pos not in removed]
        for words, removed in zip(tokenized, removed_by_doc)
    ]


def test_removes_only_full_window_matches_at_every_alignment(spark):
    rng, texts, expected = random.Random(0), [], []
    for first_offset in range(21):
        for second_offset in range(21):
            for length in (34, 35):
                shared = random_words(rng, length)
                for offset in (first_offset, second_offset):
                    texts.append(
                        " ".join([f"w{len(texts)}.{n}" for n in range(offset)] + shared)
                    )
                    expected.append([(offset, offset + 35)] if length == 35 else [])
    assert [
        row.removed
        for row in collect_sorted(
            remove_repeated_substrings(documents(spark, texts, 7))
        )
    ] == expected


@pytest.mark.parametrize(
    ("window", "cover"),
    [
        (9, DifferenceCover(7, (0, 1, 3))),
        (7, DifferenceCover(7, (1, 2, 4))),
        (35, DifferenceCover()),
    ],
)
def test_matches_brute_force(spark, as_if_large, window, cover):
    rng = random.Random(window)
    word_pool = rng.choices("abcA", k=400)
    texts = [*EDGE_CASE_TEXTS, "z " * window, "y " * (window + 1)]
    for _ in range(80):
        start = rng.randrange(400)
        words = (
            rng.choices("abcA", k=rng.randint(0, 30))
            + word_pool[start : start + rng.randint(0, 60)]
        )
        texts.append(
            "".join(
                word + rng.choice([" ", "\n", "\t "])
                for word in words + ["a"] * rng.randint(0, 2)
            )
        )
    deduped_df = remove_repeated_substrings(documents(spark, texts), window, cover)
    assert [
        tokenize(row.text) for row in collect_sorted(deduped_df)
    ] == deduplicate_substrings_brute_force(texts, window)


def test_preserves_whitespace_in_remaining_text(spark):
    shared = " ".join(map(str, range(40)))
    texts = [f"  one\ttwo\n{shared}\nthree  four\n", shared.replace(" ", "\n"), None]
    assert [
        row.text
        for row in collect_sorted(remove_repeated_substrings(documents(spark, texts)))
    ] == [
        "  one\ttwo\nthree  four\n",
        "",
        None,
    ]


def test_removes_suffix_shared_by_long_text_and_many_documents(spark):
    shared = " ".join(f"s{n}" for n in range(50))
    texts = [
        " ".join(map(str, range(300_000))) + " " + shared,
        *(f"own{n} {shared}" for n in range(3000)),
    ]
    assert {
        row.n_removed
        for row in remove_repeated_substrings(documents(spark, texts)).collect()
    } == {50}


def test_handles_null_and_duplicate_ids(spark):
    text_a, text_b = (" ".join(f"{letter}{n}" for n in range(40)) for letter in "ab")
    rows = [
        (1, text_a),
        (1, text_a),
        (1, "short"),
        (None, text_b + " x"),
        (None, text_b),
        (None, None),
    ]
    deduped_df = remove_repeated_substrings(
        table(spark, "doc_id bigint, text string", rows)
    ).select("doc_id", "text")
    assert_rows(
        deduped_df,
        [(1, ""), (1, ""), (1, "short"), (None, "x"), (None, ""), (None, None)],
    )


def test_rejects_incomplete_difference_cover():
    with pytest.raises(ValueError, match="not a difference cover"):
        DifferenceCover(7, (0, 1, 2))


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    for data_dir in (
        sample_dir,
        write_dataset(spark, tmp_path, documents=enumerate(EDGE_CASE_TEXTS)),
    ):
        assert_matches_sql(
            queries.substring_dedup(spark, data_dir),
            queries_sql.SUBSTRING_DEDUP,
            data_dir,
        )
