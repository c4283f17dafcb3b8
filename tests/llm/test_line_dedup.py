import random

import pytest

from steplens.llm import queries, queries_sql
from steplens.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_sorted,
    documents,
    table,
)
from tests.support import assert_rows


def brute_force_dedup(texts, window):
    seen, cleaned = set(), []
    for text in texts:
        lines, removed_indices = (text or "").split("\n"), set()
        non_blank_lines = [
            (i, stripped)
            for i, line in enumerate(lines)
            if (stripped := line.strip(" \t\x0b\x0c\r"))
        ]
        for start in range(len(non_blank_lines) - window + 1):
            indices, window_lines = zip(*non_blank_lines[start : start + window])
            if window_lines in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(window_lines)
        cleaned.append(
            text
            and "\n".join(
                line for i, line in enumerate(lines) if i not in removed_indices
            )
        )
    return cleaned


def test_removes_later_duplicate_windows_and_merges_overlaps(spark):
    texts = [
        "a\nb\nc\nd",
        "x\na\nb\nc\nd\ny",
        "a\nb\nz\nc\nd",
        " a\r\n\nb\nc",
        "a\nb",
        None,
    ]
    assert [
        tuple(row)
        for row in collect_sorted(remove_repeated_lines(documents(spark, texts)))
    ] == [
        (0, "a\nb\nc\nd", 4, 0),
        (1, "x\ny", 6, 4),
        (2, "a\nb\nz\nc\nd", 5, 0),
        (3, "", 4, 4),
        (4, "a\nb", 2, 0),
        (5, None, 0, 0),
    ]


@pytest.mark.parametrize("window", [1, 3])
def test_matches_brute_force_with_hot_key(spark, as_if_large, window):
    rng = random.Random(window)
    texts = [
        "\n".join(rng.choices(["a", "b", "c ", "ab", "", "é"], k=rng.randint(0, 14)))
        for _ in range(120)
    ]
    texts += [*EDGE_CASE_TEXTS, *(f"own {i}\nhead\nmenu\nfoot" for i in range(60))]
    cleaned = remove_repeated_lines(documents(spark, texts), window)
    assert [row.text for row in collect_sorted(cleaned)] == brute_force_dedup(
        texts, window
    )


def test_deduplicates_lines_within_long_document(spark):
    block = "\n".join(f"line {i}" for i in range(40_000))
    (row,) = remove_repeated_lines(
        documents(spark, [f"{block}\n{block}\nend"])
    ).collect()
    assert (row.text, row.n_removed_lines) == (f"{block}\nend", 40_000)


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a\nb\nc\nlate"),
        (7, "a\nb\nc"),
        (7, "a\nb\nc"),
        (9, "a\nb\nc\nd"),
        (9, "p\nq\nr\ns"),
    ]
    cleaned = remove_repeated_lines(
        table(spark, "doc_id bigint, text string", rows)
    ).select("doc_id", "text")
    assert_rows(
        cleaned,
        [(None, "late"), (7, "a\nb\nc"), (7, "a\nb\nc"), (9, "d"), (9, "p\nq\nr\ns")],
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.line_dedup(spark, sample_dir), queries_sql.LINE_DEDUP, sample_dir
    )
