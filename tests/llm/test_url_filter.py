import random

import pytest
from pyspark.sql import functions as F

from steplens.llm import queries, queries_sql
from steplens.llm.url_filter import build_url_index, classify_urls
from steplens.sources import workspace
from tests.llm.corpus import assert_matches_sql, collect_sorted, table, write_dataset

RULES_SCHEMA = "verdict string, host string, path string"
PAGES_SCHEMA = "page_id bigint, url string"
LONG_HOST = "a." * 50_000 + "net"
LONG_PATH = "/es/" + "b" * 100_000

URL_CASES = {
    "https://WWW.Example.com/en/a?x=/y#z": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://www.blog.example.com/en/1": (
        "www.blog.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "http://example.com?to=/en/": ("example.com", "", None, "allow"),
    "ftp://net/fr/\nx": ("net", "/fr/\nx", "net/fr/", "block"),
    "x://É.net/es/y://b.com/": ("É.net", "/es/y://b.com/", "net/es/", "block"),
    "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
    "file:///es/": ("", "/es/", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    f"http://{LONG_HOST}{LONG_PATH}": (LONG_HOST, LONG_PATH, "net/es/", "block"),
}


def test_parses_and_classifies_known_urls(spark, tmp_path):
    data_dir = write_dataset(spark, tmp_path, pages=enumerate(URL_CASES))
    assert [
        tuple(row)[1:]
        for row in collect_sorted(queries.url_filter(spark, data_dir), "page_id")
    ] == list(URL_CASES.values())


@pytest.mark.parametrize(
    "digest", [F.xxhash64, lambda key: F.xxhash64(key) % 3], ids=["full", "colliding"]
)
def test_sharded_index_matches_brute_force_despite_hash_collisions(spark, digest):
    rng = random.Random(0)

    def make_host_and_path(max_labels, max_path_chars):
        host = ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, max_labels))
        )
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_path_chars)))

    def classify_brute_force(host, path):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        return (
            ("".join(longest_match), rules[longest_match])
            if longest_match
            else (None, "block")
        )

    rules = {
        make_host_and_path(3, 4): rng.choice(["allow", "block"]) for _ in range(150)
    }
    urls = [make_host_and_path(4, 6) for _ in range(500)]
    index = build_url_index(
        table(
            spark, RULES_SCHEMA, [(verdict, *rule) for rule, verdict in rules.items()]
        ),
        600,
        digest,
    )
    assert len(index.files) > 1
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(urls)
        ],
    )
    classified = collect_sorted(
        classify_urls(pages_df, index, default="block"), "page_id"
    )
    assert [(row.rule, row.verdict) for row in classified] == [
        classify_brute_force(*url) for url in urls
    ]


def test_handles_edge_case_rules_and_space_in_shared_folder_path(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        workspace, "shared_folder", lambda _: str(tmp_path / "shared folder")
    )
    rules = [
        ("block", "Whole.org", None),
        ("allow", "both.org", "/"),
        ("block", "both.org", "/"),
        ("block", "bare.org", "ads"),
        ("block", None, "/"),
        ("block", "", ""),
        (None, "other.org", "/"),
    ]
    urls = [
        "http://whole.org",
        "http://both.org/",
        "http://bare.org/ads2",
        "http://other.org/",
        None,
    ]
    pages_df = table(spark, PAGES_SCHEMA, enumerate(urls))
    classified = collect_sorted(
        classify_urls(pages_df, build_url_index(table(spark, RULES_SCHEMA, rules))),
        "page_id",
    )
    assert [row.rule for row in classified] == [
        "whole.org",
        "both.org/",
        "bare.org/ads",
        None,
        None,
    ]
    assert [row.verdict for row in classified] == [
        "block",
        "block",
        "block",
        "allow",
        "allow",
    ]
    assert {
        row.verdict
        for row in classify_urls(
            pages_df, build_url_index(table(spark, RULES_SCHEMA, []))
        ).collect()
    } == {"allow"}


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.url_filter(spark, sample_dir), queries_sql.URL_FILTER, sample_dir
    )
