"""What the run files hold beyond the declared fields: schema drift, faults, salvageable events and worker errors.

Built-in functions can neither descend to an unknown depth, nor tell ``1`` from ``"1"``, nor say where a text fails. So
each file is read in Python inside its task, and only the few rows that it yields are shuffled.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from steplens.operators.joins import lookup
from steplens.sources import json_text
from steplens.sources.json_documents import (
    MALFORMED,
    validate_files,
    filter_visible_files,
)
from steplens.sources.json_text import (
    JsonInteger,
    ParseResult,
    as_long,
    as_text,
    parse_json_bytes,
)
from steplens.sources.workspace import materialize

# Ship the task functions with the job, so that executors need not have the package installed.
cloudpickle.register_pickle_by_value(json_text)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FAULT_COLUMNS = "fault string, field_path string, line_no bigint, detail string"
SALVAGED_COLUMNS = (
    "doc_no bigint, pos bigint, run_id string, state string, ts_ms bigint"
)

_ROWS_PER_BATCH = 10_000
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    JsonInteger: "integer",
    float: "float",
    type(None): "null",
}


def profile_fields(files: DataFrame) -> DataFrame:
    """Every field path in the files that hold one JSON object, with the JSON types it takes and how often."""
    columns = "field_path string, json_type string, occurrences bigint"
    tallies = _extract_file_rows(
        filter_visible_files(files), "file_name", _count_field_types, columns
    )
    return tallies.groupBy("field_path", "json_type").agg(
        F.expr("sum(occurrences) AS occurrences"), F.expr("count(*) AS files")
    )


def with_error_details(rejected: DataFrame) -> DataFrame:
    """Add the first ``fault`` of each ``content``, its ``field_path`` or ``line_no``, and a ``detail`` in words.

    A fault is ``empty``, ``syntax``, ``missing`` or ``wrong type``. Fields are checked in the order root, ``id``,
    ``stats``, and then for each element itself, its time and its state.
    """
    schema = StructType.fromDDL(FAULT_COLUMNS)
    fault_type = pa.struct(to_arrow_schema(schema))

    def diagnose(contents: pa.Array) -> pa.Array:
        return pa.array(
            [_find_first_error(content.as_py()) for content in contents], fault_type
        )

    return rejected.select(
        "*",
        F.inline(
            F.array(F.arrow_udf(diagnose, schema)(F.col("content").cast("binary")))
        ),
    )


def salvaged_events(files: DataFrame) -> DataFrame:
    """The intact events of the listed files that are not exactly one JSON object. Nothing is repaired or guessed.

    A file is read up to its end or first error. Its documents are the objects, even unfinished, at top level or
    directly inside a top-level array. An event is a finished element of ``stats`` with a textual state and a 64-bit
    integer time.
    """
    malformed = validate_files(files).where(F.col("reason") == MALFORMED)
    return _extract_file_rows(
        malformed, "source_file", _salvage_events, SALVAGED_COLUMNS
    )


def worker_errors(files: DataFrame, failed_state: str = "FAILED") -> DataFrame:
    """Failures in the accepted files per ``worker`` and ``error.code``, and their share of that worker's events.

    A worker or code that is neither a string nor an integer counts as null, which is a value like any other.
    """
    columns = (
        "state string, ts_ms bigint, worker string, error_code string, retry boolean"
    )
    events = _extract_file_rows(
        validate_files(files).where("reason IS NULL"),
        "id",
        _extract_worker_events,
        columns,
    )
    # All other events of a worker merge into one row, and wrapping the worker lets a plain join match null.
    failure = F.when(
        F.col("state") == failed_state, F.struct("error_code", "id")
    ).alias("failure")
    per_run = materialize(
        events.groupBy(F.array("worker").alias("key"), failure).agg(
            F.expr("count(*) AS events"),
            F.expr("count_if(retry) AS retryable"),
            F.expr("min(ts_ms) AS first_ms"),
            F.expr("max(ts_ms) AS last_ms"),
        )
    )
    per_code = per_run.where("failure IS NOT NULL").groupBy("key", "failure.error_code")
    failures = per_code.agg(
        F.expr("sum(events) AS failures"),
        F.expr("count(*) AS runs"),
        F.expr("sum(retryable) AS retryable"),
        F.expr("min(first_ms) AS first_ms"),
        F.expr("max(last_ms) AS last_ms"),
    )
    totals = per_run.groupBy("key").agg(F.expr("sum(events) AS worker_events"))
    return lookup(
        failures, totals, ["key"], spread_by="error_code", how="inner"
    ).selectExpr(
        "key[0] AS worker",
        *failures.columns[1:],
        "worker_events",
        "failures / worker_events AS failure_rate",
    )


def _extract_file_rows(
    files: DataFrame, key: str, extract: Callable[[ParseResult], Iterable], columns: str
) -> DataFrame:
    """The text column ``key`` and the ``columns`` of each row that ``extract`` finds in a file's content."""
    schema = StructType.fromDDL(f"{key} string, {columns}")
    row_type = pa.struct(to_arrow_schema(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (name, *row)
            for batch in batches
            for name, content in zip(batch[0].to_pylist(), batch[1])
            for row in extract(parse_json_bytes(content.as_py()))
        )
        while block := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(block, row_type))

    return files.select(key, F.col("content").cast("binary")).mapInArrow(run, schema)


def _count_field_types(reading: ParseResult) -> Iterator[tuple]:
    pending = list((reading.document or {}).items())
    counts = Counter()
    while pending:
        path, value = pending.pop()
        counts[path, type(value)] += 1
        if isinstance(value, dict):
            pending += [(f"{path}.{name}", member) for name, member in value.items()]
        elif isinstance(value, list):
            pending += [(f"{path}[]", element) for element in value]
    return (
        (as_text(path), _JSON_TYPES[kind], count)
        for (path, kind), count in counts.items()
    )


def _find_first_error(content: bytes) -> tuple:
    if not content:
        return "empty", None, None, "The file has no content"
    values, _, error = parse_json_bytes(content)
    if error:
        return "syntax", None, error.lineno, str(error)
    for path, value, wanted in _required_fields(values[0]):
        found = (
            "64-bit integer" if as_long(value) is not None else _JSON_TYPES[type(value)]
        )
        if value is None:
            return "missing", path, None, f"{path} is absent or null"
        if wanted and found != wanted:
            return (
                "wrong type",
                path,
                None,
                f"{path} is of type {found} instead of {wanted}",
            )
    return (
        None,
        None,
        None,
        "A required field is given twice with different types, or is nested too deeply to keep",
    )


def _required_fields(root: dict) -> Iterator[tuple[str, object, str | None]]:
    """Path, value and wanted type of each. The caller stops at the first fault, so the types can be relied on."""
    yield "$", root, "object"
    yield "$.id", root.get("id"), None
    yield "$.stats", root.get("stats"), "array"
    for pos, element in enumerate(root["stats"]):
        yield f"$.stats[{pos}]", element, "object"
        yield f"$.stats[{pos}].utcTimeStamp", element.get(
            "utcTimeStamp"
        ), "64-bit integer"
        yield f"$.stats[{pos}].state", element.get("state"), None


def _salvage_events(reading: ParseResult) -> Iterator[tuple]:
    if reading.document is not None:
        return
    members = (
        member
        for value in reading.values
        for member in (value if isinstance(value, list) else [value])
    )
    unclosed = set(map(id, reading.unclosed))
    for doc_no, document in enumerate(
        member for member in members if isinstance(member, dict)
    ):
        stats = document.get("stats")
        for pos, event in enumerate(stats if isinstance(stats, list) else []):
            if isinstance(event, dict) and id(event) not in unclosed:
                state = event.get("state")
                time = as_long(event.get("utcTimeStamp"))
                if isinstance(state, str) and time is not None:
                    yield doc_no, pos, as_text(event.get("id")), as_text(state), time


def _extract_worker_events(reading: ParseResult) -> Iterator[tuple]:
    for event in reading.document["stats"]:
        error = event["error"] if isinstance(event.get("error"), dict) else {}
        worker = as_text(event.get("worker"))
        code = as_text(error.get("code"))
        retry = error.get("retry") is True
        yield as_text(event["state"]), as_long(
            event["utcTimeStamp"]
        ), worker, code, retry
