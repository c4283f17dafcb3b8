import random
from collections import Counter

import pytest

from steplens.llm import queries
from steplens.llm.quality_rules import (
    apply_quality_rules,
    clean_lines,
    add_text_metrics,
)
from steplens.llm.tables import read_corpus_table
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, documents, tokenize


def brute_force_metrics(text):
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(8)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_repeat_words": num_repeated_words,
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "base_failed": len(words) < 20 or 100 * num_repeated_words > 30 * len(words),
    }


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "😀# ", "a\n", " \n"], k=rng.randint(0, 90)))
        for _ in range(200)
    ]
    phrase = " ".join("abcdefghijklmno")
    text_at_threshold = f"{phrase} {' '.join(map(str, range(70)))} {phrase}"
    texts += [
        *EDGE_CASE_TEXTS,
        phrase,
        phrase,
        text_at_threshold,
        text_at_threshold.replace(" 69", ""),
        "x y\n" * 100_000,
    ]
    actual = [
        row.asDict()
        for row in collect_sorted(add_text_metrics(documents(spark, texts)))
    ]
    assert actual == [
        {"doc_id": doc_id, "text": text, **brute_force_metrics(text)}
        for doc_id, text in enumerate(texts)
    ]
    assert [row["base_failed"] for row in actual[-3:-1]] == [False, True]


LINE_CASES = {
    "A whole sentence, as prose has them.": None,
    'She asked: "Is it over?"  ': None,
    "これは文です。": None,
    "The office is open on weekdays. Call 555-0100": None,
    "What a day!!": None,
    "Either a | b will do, and the remainder of this sentence is long enough to be prose.": None,
    "The privacy policy was debated at length. " * 10: None,
    "Home | News | Sport | About us.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "  » Read more...": "navigation",
    "Copyright 2020 Example. All Rights Reserved.": "boilerplate",
    "cheap deals best offers top prices": "punctuation",
    "v1.2 notes and more": "punctuation",
    "BUY!! NOW!! CHEAP!! TODAY!!": "punctuation",
    "word " * 200_000: "punctuation",
}


def test_each_line_is_counted_under_first_failed_rule(spark):
    rules = "navigation", "boilerplate", "punctuation"
    actual = collect_sorted(clean_lines(documents(spark, LINE_CASES)))
    assert [
        next((rule for rule in rules if row[f"n_{rule}_lines"]), None) for row in actual
    ] == list(LINE_CASES.values())


def test_rejects_document_when_too_much_text_is_removed(spark):
    texts = ["Menu\n\nTwo words. ", "Menu\nWords.", "Menu\nWord.", "Menu", " \n", None]
    assert [
        (row.text, row.lost_share, row.kept)
        for row in collect_sorted(clean_lines(documents(spark, texts)))
    ] == [
        ("\nTwo words. ", pytest.approx(4 / 14), True),
        ("Words.", 0.4, True),
        ("Word.", pytest.approx(4 / 9), False),
        ("", 1.0, False),
        (" \n", 0.0, False),
        (None, 0.0, False),
    ]


def test_rejects_short_text_even_when_line_rules_pass(spark):
    texts = [" ".join(f"w{n}" for n in range(count)) + "." for count in (19, 20)]
    assert [
        row.kept for row in collect_sorted(apply_quality_rules(documents(spark, texts)))
    ] == [False, True]


def test_query_agrees_with_labels(spark, sample_dir):
    labelled_results = queries.quality_rules(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    rows = labelled_results.filter("n_words >= 20").collect()
    assert sum(row.kept == bool(row.quality) for row in rows) >= 0.98 * len(rows) > 0
