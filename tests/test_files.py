"""Tests for file diagnostics, event recovery, schema inference and extra fields.

All files are synthetic, and many are deliberately corrupt.
"""

import json
import os
import random
import re
from datetime import date

import pytest

from steplens.analysis.files import profile_fields, salvaged_events, worker_errors
from steplens.jobs import ingest
from steplens.plans import tables
from steplens.sources.dataset import read_table
from steplens.sources.folder import JSON_FILES_GLOB, read_folder
from steplens.sources.json_documents import validate_files, parse_readable_documents
from steplens.sources.json_text import JsonInteger, parse_json_text
from steplens.sources.store import Store
from tests.samples import make_file_rows, make_df, write_files
from tests.support import assert_rows

VALID_EVENT = '{"id": "r", "state": "NEW", "utcTimeStamp": 5}'
VALID_DOCUMENT = f'{{"id": "r", "stats": [{VALID_EVENT}]}}'


def files(spark, contents):
    return make_df(
        spark,
        "run_files",
        make_file_rows(
            {f"{index:02d}.json": text for index, text in enumerate(contents)}
        ),
    )


def make_document_with_events(*events, **fields):
    return json.dumps({"id": "r", "stats": list(events), **fields})


def test_ingest_ignores_subfolders_and_preserves_empty_file_dates(spark, tmp_path):
    folder = tmp_path / "run files"
    write_files(folder, {"a.json": VALID_DOCUMENT, "zero.json": "", "notes.txt": ""})
    write_files(
        folder / "day=1",
        {
            "below.json": VALID_DOCUMENT,
            "zero.json": VALID_DOCUMENT,
            "a.json": "",
            "nothing.json": "",
        },
    )
    for name in ("a.json", "zero.json"):
        os.utime(folder / name, (1e9, 1e9))
    with Store(spark, tmp_path / "store") as store:
        ingest.ingest_files(
            store, read_folder(spark, str(folder), JSON_FILES_GLOB, with_empty=True)
        )
    ingested_df = store.read(ingest.FILES).select("source_file", "reason")
    assert_rows(ingested_df, [("a.json", None), ("zero.json", "empty file")])
    assert_rows(ingest.daily_overview(store), [(date(2001, 9, 9), 2, 1, 1, 1)])


def test_accepts_deeply_nested_or_very_long_extra_fields(spark):
    long_name = "n" * 60_000
    escaped_name = '\\"' * 60_000
    extra_fields = [
        f'"x": {"[" * 20_000}{"]" * 20_000}',
        f'"x": {"9" * 5_000}',
        f'"{long_name}": 1',
        f'"{escaped_name}": 1',
    ]
    contents = [
        VALID_DOCUMENT.replace('"state"', f'{field}, "state"') for field in extra_fields
    ]
    assert [row.stats for row in validate_files(files(spark, contents)).collect()] == [
        [("r", "NEW", 5)]
    ] * 4

    string_event_docs = [
        text.replace('"stats": [', f'"stats": [{json.dumps(VALID_EVENT)}, ')
        for text in contents[1:]
    ]
    parsed_stats = [
        row.stats
        for row in parse_readable_documents(
            files(spark, contents + string_event_docs)
        ).collect()
    ]
    assert parsed_stats == [[("r", "NEW", 5)]] * 4 + [[None, ("r", "NEW", 5)]] * 3
    malformed_docs = [
        contents[2].replace("nnn", "n\\qn", 1),
        contents[0].replace("]]", "]", 1),
    ]
    assert {
        row.reason for row in validate_files(files(spark, malformed_docs)).collect()
    } == {"malformed"}

    profile_df = profile_fields(files(spark, contents[1:])).filter(
        "field_path IN ('id', 'stats[].x')"
    )
    assert_rows(profile_df, [("id", "string", 3, 3), ("stats[].x", "integer", 1, 1)])
    assert (
        parse_json_text(
            contents[0].replace("[[", "[" * 200_000, 1).replace("]]", "]" * 200_000, 1)
        ).document["id"]
        == "r"
    )


def test_incremental_parser_matches_stdlib_on_mutated_json():
    rng = random.Random(0)
    text = '{"a": [1, -2.5e3, {"b": null, "b": []}, "x\\n"], "c": {}, "d": true}'
    for _ in range(3_000):
        pos = rng.randrange(len(text))
        mutated = (
            text[:pos]
            + rng.choice(["", *'{}[],:"0- '])
            + text[pos + rng.randint(0, 2) :]
        )
        # A second top-level value makes the fast path fail, so the incremental parser handles the whole text.
        parsed = parse_json_text(f"0 [{mutated}]")
        try:
            expected = json.loads(f"[{mutated}]", parse_int=JsonInteger)
        except ValueError:
            assert parse_json_text(f"[{mutated}]").error is not None, mutated
        else:
            assert (parsed.values[1:], parsed.unclosed) == ([expected], []), mutated


INVALID_DOCUMENT_CASES = {
    "": ("empty", None, None),
    " \n\n": ("syntax", None, 3),
    '{"id": "r",\n "stats": [\n': ("syntax", None, 3),
    '{"id": "line\nbreak"}': ("syntax", None, 1),
    '{"id": 1,\n\n}\n\n': ("syntax", None, 3),
    f"{VALID_DOCUMENT}\n{VALID_DOCUMENT}\n": ("syntax", None, 2),
    '{"id":\nNaN}': ("syntax", None, 2),
    "null": ("missing", "$", None),
    f"[{VALID_DOCUMENT}]": ("wrong type", "$", None),
    '{"ID": "r", "stats": 1}': ("missing", "$.id", None),
    '{"id": [], "stats": {}}': ("wrong type", "$.stats", None),
    VALID_DOCUMENT.replace("}]", "}, null, 7]"): ("missing", "$.stats[1]", None),
    make_document_with_events({"utcTimeStamp": 2**63}): (
        "wrong type",
        "$.stats[0].utcTimeStamp",
        None,
    ),
    make_document_with_events({"utcTimeStamp": 1.0}): (
        "wrong type",
        "$.stats[0].utcTimeStamp",
        None,
    ),
    make_document_with_events({"utcTimeStamp": -(2**63)}): (
        "missing",
        "$.stats[0].state",
        None,
    ),
}


def test_diagnose_files_locates_and_records_each_error(spark, tmp_path):
    store = Store(spark, tmp_path)
    invalid_rows = sorted(
        ingest.diagnose_files(
            store, files(spark, [*INVALID_DOCUMENT_CASES, VALID_DOCUMENT])
        ).collect()
    )
    assert {
        row.content: (row.fault, row.field_path, row.line_no) for row in invalid_rows
    } == INVALID_DOCUMENT_CASES
    assert "line 3 column 1" in invalid_rows[4].detail and all(
        row.detail for row in invalid_rows
    )
    stored_rows = sorted(store.read(ingest.DIAGNOSED).collect())
    assert [row.detail for row in stored_rows] == [
        *(row.detail for row in invalid_rows),
        None,
    ]


def test_files_with_errors_match_rejected_files(spark, sample_dir):
    invalid_files = (
        tables.file_error_details(spark, sample_dir)
        .filter("fault IS NOT NULL")
        .select("source_file")
        .collect()
    )
    assert invalid_files
    assert_rows(
        tables.ingest_audit(spark, sample_dir)
        .filter("status = 'rejected'")
        .select("source_file"),
        invalid_files,
    )


def test_recovers_only_complete_events_before_first_error(spark):
    edge_case_events = '{"id": 7, "state": "A", "utcTimeStamp": 1, "utcTimeStamp": 2}, {"id": 1.5, "state": "", "utcTimeStamp": 3}'
    contents = [
        f'{{"stats": [null, {VALID_EVENT}, {{"state": 1, "utcTimeStamp": 1}}, {edge_case_events}, {VALID_EVENT[:-1]}',
        f"{{}} 7 [{VALID_DOCUMENT}, [{VALID_DOCUMENT}], {VALID_DOCUMENT}] oops {VALID_DOCUMENT}",
        VALID_DOCUMENT.replace("}]", "}, 7]"),
        VALID_DOCUMENT.replace('"', "'"),
        VALID_DOCUMENT,
    ]
    assert_rows(
        salvaged_events(files(spark, contents)),
        [
            ("00.json", 0, 1, "r", "NEW", 5),
            ("00.json", 0, 3, "7", "A", 2),
            ("00.json", 0, 4, None, "", 3),
            ("01.json", 1, 0, "r", "NEW", 5),
            ("01.json", 2, 0, "r", "NEW", 5),
        ],
    )


def test_aggregates_failures_by_worker_and_error_code(spark):
    def make_event(ts_ms, worker, error=None, state="FAILED"):
        return {"state": state, "utcTimeStamp": ts_ms, "worker": worker, "error": error}

    contents = [
        make_document_with_events(
            make_event(1, 7, {"code": "E", "retry": True}),
            make_event(9, "7", {"code": "E", "retry": "true"}),
        ),
        make_document_with_events(
            make_event(4, "7", {"code": "E"}),
            make_event(2, "7", state="NEW"),
            make_event(3, 7.5, "text"),
            id="other",
        ),
        make_document_with_events(
            make_event(5, None, {"code": 404, "retry": 1}),
            make_event(6, "idle", state="NEW"),
        ),
        make_document_with_events(make_event(0, "7", {"code": "E"}), None),
    ]
    assert_rows(
        worker_errors(files(spark, contents)),
        [
            ("7", "E", 3, 2, 1, 1, 9, 4, 0.75),
            (None, None, 1, 1, 0, 3, 3, 2, 0.5),
            (None, "404", 1, 1, 0, 5, 5, 2, 0.5),
        ],
    )


def test_schema_inference_keeps_rare_fields_and_handles_mixed_types(spark, tmp_path):
    first_event = {
        "id": 7,
        "state": "A",
        "State": "other",
        "utcTimeStamp": "12",
        "error": {"code": 5, "retry": True},
    }
    contents = [
        make_document_with_events(
            first_event, None, meta={"version": "2.5", "tags": ["x", None, 3]}
        ),
        make_document_with_events(
            {"id": "b", "utcTimeStamp": 3.0, "error": "text", "worker": [1]},
            meta={"version": 1, "tags": []},
        ),
        make_document_with_events(
            {"utcTimeStamp": 3.5},
            {"utcTimeStamp": 2**63},
            meta="none",
            only={"here": [{"deep": True}]},
        ),
        make_document_with_events(7, from_a_bad_file=1),
        '{"stats": [], "cut": ',
    ]
    schema, events_df = ingest.load_with_inferred_schema(
        files(spark, contents), str(tmp_path)
    )
    assert schema.names == ["id", "meta", "only", "stats"]
    assert (
        schema["only"].dataType.simpleString()
        == "struct<here:array<struct<deep:boolean>>>"
    )
    assert_rows(
        events_df,
        [
            ("00.json", 0, "r", "7", "A", 12, None, "5", "true", None, 2.5, "x,3"),
            ("00.json", 1, "r", None, None, None, None, None, None, None, 2.5, "x,3"),
            ("01.json", 0, "r", "b", None, 3, "[1]", None, None, None, 1.0, ""),
            ("02.json", 0, "r", *[None] * 9),
            ("02.json", 1, "r", *[None] * 9),
        ],
    )


def test_schema_inference_keeps_documents_exceeding_schema_limits(spark, tmp_path):
    nested_doc = VALID_DOCUMENT.replace(
        '"stats"', f'"deep": {"[" * 2_000}"]"{"]" * 2_000}, "stats"'
    )
    long_key_doc = VALID_DOCUMENT.replace('"stats"', f'"{"n" * 60_000}": 1, "stats"')
    schema, events_df = ingest.load_with_inferred_schema(
        files(spark, [nested_doc, long_key_doc]), str(tmp_path)
    )
    assert (len(schema), events_df.filter("ts_ms = 5").count()) == (4, 2)
    innermost_df = (
        spark.read.parquet(f"{tmp_path}/documents")
        .selectExpr(f"document.deep{'[0]' * 39} AS x")
        .dropna()
    )
    assert_rows(innermost_df, [(f'{"[" * 1_961}"]"{"]" * 1_961}',)])


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_inferred_events_match_stdlib_json_parsing(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    expected = []
    for name, _, content in read_table(spark, data_dir, "run_files").collect():
        try:
            stats = json.loads(content)["stats"]
        except (ValueError, KeyError, TypeError):
            continue
        if (
            name[0] not in "._"
            and isinstance(stats, list)
            and all(isinstance(item, dict | None) for item in stats)
        ):
            for pos, event in enumerate(item or {} for item in stats):
                integer_match = re.fullmatch(
                    r"(-?\d+)(\.0)?", str(event.get("utcTimeStamp"))
                )
                trace = (event.get("error") or {}).get("trace")
                expected.append(
                    (
                        name,
                        pos,
                        event.get("state"),
                        integer_match and int(integer_match[1]),
                        trace,
                    )
                )
    events_df = tables.inferred_schema_ingest(spark, data_dir)
    assert_rows(
        events_df.select("source_file", "pos", "state", "ts_ms", "error_trace"),
        expected,
    )
