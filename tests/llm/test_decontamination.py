import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from steplens.llm import queries
from steplens.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    shingle_hashes,
    window_fingerprints,
    with_distinctive_lines,
)
from steplens.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    get_executed_plan,
    random_words,
    table,
)
from tests.support import assert_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def simhash(hashes):
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def shingles(text):
    return shingle_hashes(pa.array([text]), 5)[0].tolist()


def brute_force_matches(texts, items, radius):
    """Yield reference matches by comparing every text window with every benchmark item, without an index."""
    item_shingles = [shingles(item) for item in items]
    item_freq = Counter(
        shingle for item in set(map(tuple, item_shingles)) for shingle in set(item)
    )
    for doc_id, text in enumerate(map(shingles, texts)):
        for item_id, item in enumerate(item_shingles):
            weights, similarities = {
                shingle: 1 / (1 + math.log(item_freq[shingle])) for shingle in item
            }, []
            for start in range(max(len(text) - len(item), 0) + 1):
                window = text[start : start + len(item)]
                a, b = Counter(item), Counter(window)
                intersection, union = (
                    sum(weights.get(key, 1) * n for key, n in bag.items())
                    for bag in (a & b, a | b)
                )
                if (
                    intersection / union >= 0.8
                    and (simhash(item) ^ simhash(window)).bit_count() <= radius
                ):
                    similarities.append(intersection / union)
            if similarities:
                yield doc_id, item_id, max(similarities)


def leaks(spark, texts, items, **options):
    return [
        row.leaks
        for row in collect_sorted(
            find_leaks(
                documents(spark, texts), table(spark, ITEMS_SCHEMA, items), **options
            )
        )
    ]


@pytest.mark.parametrize(
    "sizes", [[1], [2], [1, 2, 3, 6, 7], [14, 15, 16, 17], [3, 62, 130], range(1, 131)]
)
def test_bit_sliced_fingerprints_match_reference_simhash(sizes):
    hashes = np.random.default_rng(0).integers(0, 2**64, 140, np.uint64) | np.uint64(1)
    hashes &= ~np.uint64(2)
    actual = dict(window_fingerprints(hashes, sizes))
    for size in sizes:
        assert actual[size].tolist() == [
            simhash(hashes[i : i + size].tolist()) for i in range(141 - max(sizes))
        ]


@pytest.mark.parametrize(
    ("radius", "shard_bytes"), [(13, 2**26), (11, 40_000), (6, 2**26), (2, 2**26)]
)
def test_finds_all_windows_within_hamming_radius(spark, radius, shard_bytes):
    rng = random.Random(radius)
    prefix = random_words(rng, 12)
    items = [
        prefix * (i % 2) + random_words(rng, rng.randint(30, 70)) for i in range(8)
    ]
    texts = []
    for _ in range(60):
        copy = list(rng.choice(items))
        for _ in range(rng.randint(0, 2)):
            copy[rng.choice([0, 1, -1, rng.randrange(len(copy))])] = "changed"
        texts.append(
            " ".join(random_words(rng, rng.randint(0, 9)) + copy + random_words(rng, 3))
        )
    texts += [" ".join(item[offset:]) for item in items for offset in (1, 4, 20)]
    items = list(map(" ".join, items))

    actual = leaks(
        spark, texts, enumerate(items), radius=radius, shard_bytes=shard_bytes
    )
    expected = list(brute_force_matches(texts, items, radius))
    assert_rows(
        [
            (doc_id, *leak[:2])
            for doc_id, doc_leaks in enumerate(actual)
            for leak in doc_leaks
        ],
        expected,
    )
    assert 0 < len(expected) < len(texts)


def test_default_radius_has_high_recall_on_edited_copies(spark):
    rng = random.Random(0)
    items = [random_words(rng, rng.randint(50, 60)) for _ in range(4)]
    texts = [
        " ".join([*item[:i], "edited", *item[i + 1 :]])
        for item in items
        for i in range(len(item))
    ]
    items = list(map(" ".join, items))
    similar_ids = {
        doc_id for doc_id, _, _ in brute_force_matches(texts, items, radius=64)
    }
    flagged_ids = {
        doc_id
        for doc_id, doc_leaks in enumerate(leaks(spark, texts, enumerate(items)))
        if doc_leaks
    }
    assert (
        flagged_ids <= similar_ids and len(flagged_ids) >= 0.9 * len(similar_ids) > 100
    )


def test_matching_normalizes_text_and_respects_document_boundaries(spark):
    item = "Which große river runs through the old town of Basel?"
    texts = [
        "Quiz -- WHICH GROSSE RIVER,\nruns | through the old town of **Basel**!! Answer",
        "Which große river runs through the",
        "old town of Basel? Which town is old?",
    ]
    docs = documents(spark, texts, partitions=1)
    items = table(spark, ITEMS_SCHEMA, [(4, item)])
    assert [row.leaks for row in collect_sorted(find_leaks(docs, items))] == [
        [(4, 1.0, 1, 11)],
        [],
        [],
    ]
    clean_docs = drop_contaminated(docs, items)
    assert get_executed_plan(clean_docs).count("ArrowEvalPython") == 1
    assert_rows(clean_docs, list(enumerate(texts))[1:])


def test_finds_items_at_any_offset_in_long_text(spark):
    rng = random.Random(0)
    words = random_words(rng, 120_000)
    starts = [0, 2**14 - 7, 2**15 - 7, 2**15, 2**16 - 7, 2**16, 119_980]
    items = [(start, " ".join(words[start : start + 20])) for start in starts]
    assert leaks(spark, [" ".join(words)], items) == [
        [(start, 1.0, start, start + 20) for start in starts]
    ]


def test_finds_long_item_with_one_edit(spark):
    words = [f"w{i}" for i in range(150_000)]
    item = " ".join([*words[40_000:70_000], "edited", *words[70_001:100_004]])
    assert leaks(spark, [" ".join(words), "short"], [(1, item)]) == [
        [(1, 59_995 / 60_005, 40_000, 100_004)],
        [],
    ]


@pytest.mark.parametrize("shard_bytes", [2**26, 2**22])
def test_handles_skewed_item_lengths(spark, shard_bytes):
    rng = random.Random(0)
    items = [
        random_words(rng, num_words) for num_words in [30] * 3_000 + [*range(10, 50)]
    ]
    leaked_ids = [*range(0, 3_000, 50), *range(3_000, 3_040)]
    texts = [
        " ".join(random_words(rng, 200) + items[item_id] + random_words(rng, 9))
        for item_id in leaked_ids
    ]
    actual = leaks(
        spark,
        [*texts, "No item is in this."],
        enumerate(map(" ".join, items)),
        shard_bytes=shard_bytes,
    )
    assert actual == [
        *([(item_id, 1.0, 200, 200 + len(items[item_id]))] for item_id in leaked_ids),
        [],
    ]


def test_handles_edge_case_items_and_texts(spark):
    item = "one two three four five"
    items = [
        (1, item),
        (1, item),
        (2, item),
        (None, item),
        (3, None),
        (4, ""),
        (5, "x"),
        (6, "? ! ? ! ? !"),
    ]
    *edge_case_leaks, repeated_item_leaks = leaks(
        spark, [*EDGE_CASE_TEXTS, f"x {item} {item}"], items
    )
    assert edge_case_leaks == [[]] * len(EDGE_CASE_TEXTS)
    assert repeated_item_leaks == [(None, 1.0, 1, 6), (1, 1.0, 1, 6), (2, 1.0, 1, 6)]
    assert leaks(spark, [item], []) == [[]]


def test_distinctive_lines_are_long_and_unique_to_one_item(spark):
    rng = random.Random(0)
    instruction, question, other, short = (
        " ".join(random_words(rng, count)) for count in (15, 13, 20, 12)
    )
    first = f"{instruction}\n{question}\n- {short} ?"
    second = f"{instruction.upper()}:\n\n{other}"
    items = [(1, first), (None, first), (2, second), (3, f"{short} {short}\n"), (4, "")]
    benchmark = table(spark, ITEMS_SCHEMA, [*items, (5, None)]).withColumns(
        {"line": F.lit(0), "content": F.lit(0)}
    )
    assert_rows(
        with_distinctive_lines(benchmark),
        [*items, (5, ""), (1, question), (None, question), (2, other)],
    )
    assert with_distinctive_lines(table(spark, ITEMS_SCHEMA, [])).collect() == []


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        row.text.casefold()
        for row in read_corpus_table(spark, sample_dir, "benchmark").collect()
    ]
    docs = collect_sorted(read_corpus_table(spark, sample_dir, "documents"))
    expected = [sum(item in row.text.casefold() for item in items) for row in docs]
    assert any(expected)
    actual = collect_sorted(queries.decontamination(spark, sample_dir))
    assert [(row.contaminated, row.n_items) for row in actual] == [
        (count > 0, count) for count in expected
    ]
