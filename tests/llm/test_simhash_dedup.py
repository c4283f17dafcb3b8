import random

import numpy as np
import pytest
import xxhash

from steplens.llm import queries
from steplens.llm.hamming import plan_segments
from steplens.llm.simhash_dedup import (
    add_fingerprints,
    drop_near_duplicates,
    build_hamming_edges,
    near_duplicate_groups,
)
from steplens.llm.tables import read_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    random_words,
    table,
    tokenize,
)
from tests.support import assert_rows


def fingerprint(text):
    words = [word.encode().lower() for word in tokenize(text)]
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes)
    )


def find_pairs_within_hamming_distance(fingerprints, max_distance):
    unsigned = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance, 1)
    ).tolist()


def find_connected_components(num_nodes, edges):
    parent = list(range(num_nodes))

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return [find_root(node) for node in range(num_nodes)]


def signed(value):
    return value - 2**64 * (value >= 2**63)


def flip_random_bits(rng, value, num_bits, positions=range(64)):
    return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "One two THREE",
        "a b c d e",
        "É É É É é",
        " ".join(random_words(random.Random(0), 200_000)),
    ]
    actual = collect_sorted(add_fingerprints(documents(spark, texts)))
    assert [row.fingerprint for row in actual] == [
        signed(fingerprint(text)) for text in texts
    ]


@pytest.mark.parametrize("count", [2, 3, 4])
@pytest.mark.parametrize("radius", range(13))
def test_segments_are_disjoint_and_cover_search_radius(count, radius):
    segments = plan_segments(count, radius)
    assert sum(segment.radius + 1 for segment in segments) == radius + 1
    bits = [
        bit
        for segment in segments
        for bit in range(segment.shift, segment.shift + segment.width)
    ]
    assert len(set(bits)) == len(bits) and max(bits) < 64


@pytest.mark.parametrize(
    ("distance", "segment_count", "tile_rows"),
    [(4, 3, 50_000), (4, 3, 40), (4, 2, 200), (1, 3, 40)],
)
def test_connected_components_match_brute_force(
    spark, distance, segment_count, tile_rows
):
    rng, values = random.Random(tile_rows), set()
    for _ in range(400):
        value = rng.getrandbits(64)
        values |= {value, flip_random_bits(rng, value, distance + rng.randint(0, 1))}
    centre = rng.getrandbits(64)
    values = sorted(
        map(
            signed,
            values
            | {flip_random_bits(rng, centre, rng.randint(1, 5)) for _ in range(300)},
        )
    )

    fingerprints_df = table(spark, "fingerprint bigint", zip(values))
    edges = [
        map(values.index, edge)
        for edge in build_hamming_edges(
            fingerprints_df, distance, segment_count, tile_rows
        ).collect()
    ]
    expected = find_connected_components(
        len(values), find_pairs_within_hamming_distance(values, distance)
    )
    assert find_connected_components(len(values), edges) == expected


def test_dense_cluster_yields_few_edges(spark):
    rng = random.Random(1)
    centre = rng.getrandbits(63)
    variable_bits = rng.sample(range(63), 14)
    values = list(
        {
            flip_random_bits(rng, centre, rng.randint(0, 6), variable_bits)
            for _ in range(6000)
        }
    )
    edge_count = build_hamming_edges(
        table(spark, "fingerprint bigint", zip(values)), 4
    ).count()
    assert (
        len(values) - 1
        <= edge_count
        < 10 * len(values)
        < len(find_pairs_within_hamming_distance(values, 4)) / 10
    )


def test_skewed_bucket_of_mostly_distant_fingerprints_preserves_components(spark):
    rng = random.Random(3)
    values = sorted(
        {
            signed(rng.getrandbits(13) << 51 | rng.getrandbits(13) << 25)
            for _ in range(3000)
        }
    )
    index_by_value = {value: index for index, value in enumerate(values)}
    edges = build_hamming_edges(
        table(spark, "fingerprint bigint", zip(values)), 4
    ).collect()
    expected = find_connected_components(
        len(values), find_pairs_within_hamming_distance(values, 4)
    )
    assert 500 < len(set(expected)) < 2500
    assert (
        find_connected_components(
            len(values), [(index_by_value[a], index_by_value[b]) for a, b in edges]
        )
        == expected
    )


def test_handles_null_and_duplicate_ids_and_blank_texts(spark, as_if_large):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (8, "A  B"),
        (None, "a b"),
        (None, "alone"),
        (3, None),
        (2, " "),
        (5, "another"),
    ]
    docs_df = table(spark, "doc_id bigint, text string", rows)
    assert_rows(
        near_duplicate_groups(docs_df).select("doc_id", "component_id"),
        [(5, 5), (5, 5), (8, 5), (None, 5), (None, None), (3, 2), (2, 2), (5, 5)],
    )
    assert_rows(
        drop_near_duplicates(docs_df),
        [(5, "a b"), (None, "alone"), (2, " "), (5, "another")],
    )


def test_groups_incremental_edits_transitively(spark):
    rng = random.Random(2)
    words, texts = random_words(rng, 1500), []
    for step in range(150):
        words[step * 10] = "edited"
        texts.append(" ".join(words))
    rng.shuffle(texts)
    expected = find_connected_components(
        len(texts), find_pairs_within_hamming_distance(map(fingerprint, texts), 4)
    )
    assert len(set(expected)) < 10
    assert [
        row.component_id
        for row in collect_sorted(near_duplicate_groups(documents(spark, texts)))
    ] == expected


def test_query_matches_brute_force(spark, sample_dir):
    docs = collect_sorted(read_documents(spark, sample_dir))
    fingerprints = [fingerprint(row.text) for row in docs]
    roots = find_connected_components(
        len(docs), find_pairs_within_hamming_distance(fingerprints, 4)
    )
    expected = [
        (row.doc_id, f"{value:016x}", docs[root].doc_id)
        for row, value, root in zip(docs, fingerprints, roots)
    ]
    assert_rows(queries.simhash_dedup(spark, sample_dir), expected)
