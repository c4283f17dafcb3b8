"""Test JSON document validation, parsing and profiling. All malformed inputs are synthetic."""

import json
import random

from pyspark.sql import functions as F

from steplens.analysis.files import profile_fields
from steplens.sources.json_documents import (
    EMPTY_FILE,
    MALFORMED,
    MISSING_FIELD,
    validate_files,
    parse_readable_documents,
)
from tests.samples import document, make_file_rows, make_df
from tests.support import assert_rows

VALID_DOCUMENT = '{"id":"a","stats":[{"id":"a","state":"NEW","utcTimeStamp":1}]}'


def make_document_with_timestamp(timestamp: str) -> str:
    return VALID_DOCUMENT.replace(":1}", f":{timestamp}}}")


REJECTION_REASON_CASES = {
    VALID_DOCUMENT: None,
    f"\r\n\t {VALID_DOCUMENT} \n": None,
    '{"stats":[],"id":17,"seal":{"a":[1]},"corrupt":true,"items":3}': None,
    '{"id":"","stats":[{"state":"","utcTimeStamp":-9223372036854775808}]}': None,
    '{"id":null,"id":"last one counts","stats":[]}': None,
    "": EMPTY_FILE,
    " \n": MALFORMED,
    "null": MALFORMED,
    "not json": MALFORMED,
    VALID_DOCUMENT[:-1]: MALFORMED,
    f"[{VALID_DOCUMENT}]": MALFORMED,
    f"{VALID_DOCUMENT}\n{VALID_DOCUMENT}": MALFORMED,
    f"{VALID_DOCUMENT},{VALID_DOCUMENT}": MALFORMED,
    f"{VALID_DOCUMENT} trailing": MALFORMED,
    f"{VALID_DOCUMENT}]}}": MALFORMED,
    f'{VALID_DOCUMENT},{{"seal":"0"}}]}}': MALFORMED,
    f'{VALID_DOCUMENT}],"items":[{{}},{VALID_DOCUMENT}': MALFORMED,
    f"\ufeff{VALID_DOCUMENT}": MALFORMED,
    VALID_DOCUMENT.replace('"', "'"): MALFORMED,
    VALID_DOCUMENT.replace("}]", "},]"): MALFORMED,
    VALID_DOCUMENT.replace("NEW", "N\tW"): MALFORMED,
    '{"id":"a","stats":[],"load":NaN}': MALFORMED,
    '{"id":"a","stats":{}}': MALFORMED,
    '{"id":"a","stats":""}': MALFORMED,
    '{"id":"a","stats":[7]}': MALFORMED,
    '{"stats":[{"utcTimeStamp":"1"}]}': MALFORMED,
    make_document_with_timestamp("1.0"): MALFORMED,
    make_document_with_timestamp("1e3"): MALFORMED,
    make_document_with_timestamp("01"): MALFORMED,
    make_document_with_timestamp("true"): MALFORMED,
    make_document_with_timestamp("9223372036854775808"): MALFORMED,
    make_document_with_timestamp("null"): MISSING_FIELD,
    "{}": MISSING_FIELD,
    '{"id":"a","stats":null}': MISSING_FIELD,
    '{"id":"a","stats":[null]}': MISSING_FIELD,
    '{"ID":"a","stats":[]}': MISSING_FIELD,
    VALID_DOCUMENT.replace("utcTimeStamp", "utctimestamp"): MISSING_FIELD,
}


def make_run_files_df(spark, texts):
    return make_df(
        spark,
        "run_files",
        make_file_rows({f"{i}.json": text for i, text in enumerate(texts)}),
    )


def get_expected_rejection_reason(text: str) -> str | None:
    try:
        parsed = json.loads(text)
    except ValueError:
        return MALFORMED
    stats = parsed.get("stats") if isinstance(parsed, dict) else "no object"
    if not isinstance(stats, list | None) or not all(
        isinstance(event, dict | None) for event in stats or []
    ):
        return MALFORMED
    events = [event or {} for event in stats or []]
    if any(
        type(event.get("utcTimeStamp")) not in (int, type(None)) for event in events
    ):
        return MALFORMED
    required = [
        parsed.get("id"),
        stats,
        *(event.get(name) for event in events for name in ("state", "utcTimeStamp")),
    ]
    return MISSING_FIELD if None in required else None


def test_validation_assigns_expected_rejection_reasons(spark):
    validated_rows = validate_files(
        make_run_files_df(spark, REJECTION_REASON_CASES)
    ).collect()
    assert {row.content: row.reason for row in validated_rows} == REJECTION_REASON_CASES
    assert all(
        row.status == ("rejected" if row.reason else "accepted")
        for row in validated_rows
    )
    assert all(
        row.id is None and row.stats is None for row in validated_rows if row.reason
    )


def test_validation_matches_strict_parser_on_fuzzed_input(spark):
    rng, texts = random.Random(3), set()
    replacements = ["", *'{}[]",:\\ 0.-e', "null", "[]", "{}"]
    while len(texts) < 4_000:
        characters = list(document("r", [("NEW", 10), ("FAILED", 20)]))
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(characters) + 1)
            characters[start : start + rng.choice([0, 1, 1, 4])] = rng.choice(
                replacements
            )
        texts.add("".join(characters))
    actual_reasons = dict(
        validate_files(make_run_files_df(spark, sorted(texts)))
        .select("content", "reason")
        .collect()
    )
    assert actual_reasons == {
        text: get_expected_rejection_reason(text) for text in texts
    }
    assert set(actual_reasons.values()) == {None, MALFORMED, MISSING_FIELD}


def test_invalid_utf8_is_malformed(spark):
    latin1_content = F.lit(
        VALID_DOCUMENT.replace("NEW", "PRÜFUNG").encode("latin-1")
    ).cast("string")
    files_df = make_run_files_df(spark, [VALID_DOCUMENT]).withColumn(
        "content", latin1_content
    )
    assert validate_files(files_df).select("reason").first().reason == MALFORMED
    assert profile_fields(files_df).isEmpty()


def test_validation_skips_hidden_and_non_json_files(spark):
    file_names = [
        "a.json",
        "a b (2).json",
        "a.JSON",
        "a.json.tmp",
        "_a.json",
        ".a.json",
    ]
    validated_df = validate_files(
        make_df(
            spark,
            "run_files",
            make_file_rows(dict.fromkeys(file_names, VALID_DOCUMENT)),
        )
    )
    assert_rows(validated_df.select("source_file"), [("a.json",), ("a b (2).json",)])


def test_lenient_parsing_allows_incomplete_events_but_rejects_invalid_timestamps(spark):
    texts = [
        '{"stats":[null,{"id":5}]}',
        '{"id":"a","stats":[7,"{\\"id\\":1}",[],{"state":"NEW","utcTimeStamp":3}]}',
        '{"id":"a","stats":[7,{"utcTimeStamp":3.0}]}',
        make_document_with_timestamp('"1"'),
        '{"id":"a","stats":{}}',
        '{"id":"a"}',
        f"{VALID_DOCUMENT}{VALID_DOCUMENT}",
    ]
    documents = {
        row.source_file: row.stats
        for row in parse_readable_documents(make_run_files_df(spark, texts)).collect()
    }
    assert documents == {
        "0.json": [None, ("5", None, None)],
        "1.json": [None, None, None, (None, "NEW", 3)],
    }


def test_field_profile_handles_nesting_and_distinguishes_numeric_types(spark):
    texts = [
        '{"a":{"b":[[1,1.0,1e2],null]},"c":"x","c":true}',
        '{"\\u0061":100000000000000000000000}',
        '{"a":NaN}',
        "[1]",
    ]
    assert_rows(
        profile_fields(make_run_files_df(spark, texts)),
        [
            ("a", "object", 1, 1),
            ("a", "integer", 1, 1),
            ("a.b", "array", 1, 1),
            ("a.b[]", "array", 1, 1),
            ("a.b[]", "null", 1, 1),
            ("a.b[][]", "integer", 1, 1),
            ("a.b[][]", "float", 2, 1),
            ("c", "boolean", 1, 1),
        ],
    )
