"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import itertools
import random
import string

import numpy as np
import pytest

from steplens.llm import queries
from steplens.llm.crf import INSIDE, OUTSIDE, ChainCrf
from steplens.llm.secret_examples import inject_snippet
from steplens.llm.secret_scan import find_secrets, fit_secret_tagger
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    random_prose,
    write_dataset,
)

HEX = "0123456789abcdef" * 2


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(0)
    return fit_secret_tagger(
        documents(
            spark, [*EDGE_CASE_TEXTS, *(random_prose(rng, 6) for _ in range(300))]
        )
    )


def score_tag_sequences(crf, features):
    """Yield every valid tag sequence for one chain, together with its score."""
    emissions = crf.emissions(features)
    for tags in itertools.product(range(3), repeat=len(emissions)):
        transitions = list(zip((OUTSIDE, *tags), tags))
        if (OUTSIDE, INSIDE) not in transitions:
            yield tags, emissions[range(len(tags)), tags].sum() + sum(
                crf.transitions[pair] for pair in transitions
            )


def make_random_crf_batch(seed, outside_bias=0.0):
    rng = np.random.default_rng(seed)
    crf = ChainCrf(
        rng.standard_normal((12, 3)) + [outside_bias, 0, 0], rng.standard_normal((3, 3))
    )
    lengths = rng.integers(1, 6, 30)
    features = rng.integers(0, 12, (2, lengths.sum()))
    return crf, features, lengths, np.hsplit(features, np.cumsum(lengths)[:-1])


@pytest.mark.parametrize("outside_bias", [0.0, 1.0, 2.5])
@pytest.mark.parametrize("seed", range(3))
def test_viterbi_finds_highest_scoring_path(seed, outside_bias):
    crf, features, lengths, chains = make_random_crf_batch(seed, outside_bias)
    expected = [
        tag
        for chain in chains
        for tag in max(score_tag_sequences(crf, chain), key=lambda path: path[1])[0]
    ]
    assert crf.decode(features, lengths).tolist() == expected


def test_gradients_match_finite_differences():
    crf, features, lengths, chains = make_random_crf_batch(0)
    rng = random.Random(0)
    gold_tags = [
        rng.choice(list(score_tag_sequences(crf, chain)))[0] for chain in chains
    ]

    def compute_loss():
        chain_scores = [dict(score_tag_sequences(crf, chain)) for chain in chains]
        return sum(
            np.logaddexp.reduce(list(scores.values())) - scores[tags]
            for scores, tags in zip(chain_scores, gold_tags)
        )

    gradients = crf.gradients(features, lengths, np.concatenate(gold_tags))
    for parameter, gradient in zip((crf.weights, crf.transitions), gradients):
        perturbation = 1e-7 * np.random.default_rng(1).standard_normal(parameter.shape)
        loss_before = compute_loss()
        parameter += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


PATTERN_CASES = {
    f'😀 Token = "{HEX}"': "assign:2:43,hex:11:43",
    "'API_KEY' :'AKIA0123456789ABC": "assign:1:29,access:12:29",
    "passwd=1234567 apikey=12345678": "assign:15:30",
    "token=secret = abcdefghij": "",
    "password\t= abcdefghij to\u212aen=abcdefghij": "",
    "AKIA0123456789A akia0123456789ab xAKIA0123456789AB": "access:34:50",
    f"{HEX[1:]} {HEX.upper()} g{HEX}0g": "hex:66:99",
    "é " * 700_000 + HEX: "hex:1400000:1400032",
    "": "",
    None: "",
}


def test_patterns_match_expected_spans(spark, tmp_path):
    actual = collect_sorted(
        queries.secret_scan(
            spark, write_dataset(spark, tmp_path, documents=enumerate(PATTERN_CASES))
        )
    )
    for row, spans in zip(actual, PATTERN_CASES.values(), strict=True):
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("tagged")
            )
            == spans
        )
        assert row.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [
            spans.count(kind) for kind in ("assign", "access", "hex")
        ]


def test_query_assignment_spans_start_at_key_name(spark, tmp_path):
    text = f"{HEX}api_key: '{HEX}' secret=x-AKIA0123456789AB"
    (row,) = queries.secret_scan(
        spark, write_dataset(spark, tmp_path, documents=[(0, text)])
    ).collect()
    spans = "hex:0:33,assign:32:74,hex:42:74,assign:76:101,access:85:101"
    assert row[1:5] == (2, 1, 2, hashlib.sha256(spans.encode()).hexdigest())
    starts = [int(span.split(":")[1]) for span in row.spans.split(",")]
    assert starts == sorted(starts) and set(spans.split(",")) <= set(
        row.spans.split(",")
    )


def test_separates_secret_value_from_key_name(spark, tagger):
    (row,) = find_secrets(documents(spark, [f'é token = "{HEX}"']), tagger).collect()
    actual = [
        (s.kind, row.text[s.match_start : s.start], row.text[s.start : s.end])
        for s in row.secrets
    ]
    assert actual == [("assign", 'token = "', HEX), ("hex", "", HEX)]


def test_tagger_detects_secrets_missed_by_patterns_without_false_positives(
    spark, tagger
):
    random_chars = "".join(
        random.Random(1).choices(string.ascii_letters + string.digits, k=200)
    )
    cases = {
        f"Délo mira ghp_{random_chars[:36]} sota kelim.": [f"ghp_{random_chars[:36]}"],
        f"Use npm_{random_chars[40:76]}, then rest.": [f"npm_{random_chars[40:76]}"],
        f"Authorization: Bearer eyJ{random_chars[:20]}.eyJ{random_chars[20:60]}.{random_chars[60:103]}": [
            f"eyJ{random_chars[:20]}.eyJ{random_chars[20:60]}.{random_chars[60:103]}"
        ],
        "host=db.example.com\nuser=report\nsmtp_pwd=Winter2031\nport=5432": [
            "Winter2031"
        ],
        "The request 6f1c2a9e-77b0-4c3d-9a51-0e8d2b7c4f10 came from 10.2.33.4 and ann.12@mail3.example.com.": [],
        "Your passphrase: required. The token expired, see https://example.org/help/reset-2.html for more.": [],
    }
    actual = collect_sorted(find_secrets(documents(spark, cases), tagger))
    assert [
        [row.text[span.start : span.end] for span in row.secrets] for row in actual
    ] == list(cases.values())


def test_tagger_scans_long_line_without_truncation(spark, tagger):
    rng = random.Random(3)
    secrets = [
        "ghp_" + "".join(rng.choices(string.ascii_letters + string.digits, k=36))
        for _ in range(60)
    ]
    text = "".join(
        f"{random_prose(rng, 400, 'aéiobdklm')} Use {secret} now. "
        for secret in secrets
    ).replace("\n", " ")
    (row,) = find_secrets(documents(spark, [text]), tagger).collect()
    assert (
        len(text) > 2**20
        and [text[span.start : span.end] for span in row.secrets] == secrets
    )


def test_held_out_precision_and_recall(spark, tagger):
    rng = random.Random(2)
    examples = [
        inject_snippet(random_prose(rng, 5), [], seed)
        for seed in range(10**6, 10**6 + 400)
    ]
    rows = collect_sorted(
        find_secrets(documents(spark, [text for text, _ in examples]), tagger)
    )
    injected = {
        (doc_id, *span) for doc_id, (_, spans) in enumerate(examples) for span in spans
    }
    detected = {
        (row.doc_id, span.start, span.end): span.kind
        for row in rows
        for span in row.secrets
    }
    tagged = {span for span, kind in detected.items() if kind == "tagged"}
    assert len(injected & detected.keys()) >= 0.95 * len(injected)
    assert len(tagged & injected) >= 0.95 * len(tagged) > 100


def test_query_does_not_flag_clean_documents(spark, sample_dir):
    rows = queries.secret_scan(spark, sample_dir).collect()
    assert any(row.n_assign for row in rows)
    assert not [
        row for row in rows if row.spans and not row.n_assign + row.n_access + row.n_hex
    ]
