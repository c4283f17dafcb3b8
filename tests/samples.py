"""Test data builders. All runs, employees and corrupt files here are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from steplens.chain import DEFAULT_CHAIN, DEFAULT_STATES, PROCESSING_SPAN
from steplens.functions.clock import DAY_MS, HOUR_MS, epoch_ms

START = PROCESSING_SPAN.start
END = PROCESSING_SPAN.end
MONDAY_MS = epoch_ms(datetime(2025, 3, 3, tzinfo=UTC))

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_INSTANT = pa.timestamp("us", "UTC")
_STATS_TYPE = pa.list_(pa.struct({"id": _TEXT, "state": _TEXT, "utctimestamp": _LONG}))
_EMPLOYEE_FIELDS = {
    "employee_id": _TEXT,
    "employee_name": _TEXT,
    "division_id": _TEXT,
    "manager_id": _TEXT,
    "salary": _INT,
}
_SCHEMAS = {
    "state_events": {
        "seq": _LONG,
        "run_id": _TEXT,
        "state": _TEXT,
        "ts_ms": _LONG,
        "received_at": _INSTANT,
    },
    "run_files": {"file_name": _TEXT, "modified_at": _INSTANT, "content": _TEXT},
    "run_docs": {"source_file": _TEXT, "id": _TEXT, "stats": _STATS_TYPE},
    "declared_steps": {"step_code": _TEXT, "from_state": _TEXT, "to_state": _TEXT},
    "employees": _EMPLOYEE_FIELDS,
    "employee_inserts": {
        "insert_no": _LONG,
        **_EMPLOYEE_FIELDS,
        "employee_id": _LONG,
        "manager_id": _LONG,
    },
    "divisions": {
        "division_id": _TEXT,
        "division_name": _TEXT,
        "division_region": _TEXT,
    },
}

_EMOJI = "\U0001f4c4"
_EDGE_CASE_IDS = [
    None,
    "",
    " r1",
    "R1",
    "\u00e9",
    "e\u0301",
    "\uff33",
    _EMOJI,
    "007",
    "x" * 300,
]
_EDGE_CASE_STATES = [
    None,
    "",
    "new",
    "NEW ",
    "FAILED",
    "CANCELLED",
    "RETRY_SCHEDULED",
    "run_id",
    "it's `odd` -> \\",
]


def epoch_ms_to_datetime(ms: int) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=ms)


def _make_arrow_table(schema: pa.Schema, rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = (
        pa.schema(_SCHEMAS[schema])
        if schema in _SCHEMAS
        else to_arrow_schema(StructType.fromDDL(schema))
    )
    return spark.createDataFrame(_make_arrow_table(arrow_schema, rows))


def write_table(path: Path, table_name: str, rows: Iterable[Sequence]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(pa.schema(_SCHEMAS[table_name]), rows), path)
    return str(path)


def write_dataset(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write a Parquet dataset with the default chain and the given tables; all other tables are empty."""
    tables.setdefault(
        "declared_steps",
        [(step.code, step.from_state, step.to_state) for step in DEFAULT_CHAIN][::-1],
    )
    for name in _SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)


def feed(runs: Mapping[str | None, Sequence[tuple]]) -> list[tuple]:
    """Build event rows from each run's ``(state, ts_ms)`` pairs, assigning sequence numbers in input order."""
    events = [
        (run_id, state, ts_ms)
        for run_id, run_events in runs.items()
        for state, ts_ms in run_events
    ]
    return [
        (seq, run_id, state, ts_ms, epoch_ms_to_datetime(ts_ms or 0))
        for seq, (run_id, state, ts_ms) in enumerate(events)
    ]


def document(run_id: str | int, events: Sequence[tuple], **json_options) -> str:
    stats = [
        {"id": run_id, "state": state, "utcTimeStamp": ts_ms} for state, ts_ms in events
    ]
    return json.dumps({"id": run_id, "stats": stats}, **json_options)


def make_file_rows(
    files: Mapping[str, str], modified_ms: int = MONDAY_MS
) -> list[tuple]:
    return [
        (name, epoch_ms_to_datetime(modified_ms), content)
        for name, content in files.items()
    ]


def make_run_events(
    start_ms: int, durations: Iterable[float], states: Sequence[str] = DEFAULT_STATES
) -> list[tuple]:
    timestamps = [start_ms]
    for duration in durations:
        timestamps.append(timestamps[-1] + int(duration))
    return list(zip(states, timestamps))


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate small tables dense in nulls, ties, duplicates, hot keys, clock skew, cycles and look-alike strings."""
    rng = random.Random(seed)
    return {
        "state_events": make_edge_case_events(rng),
        "run_files": _make_edge_case_files(rng),
        "run_docs": _make_edge_case_documents(rng),
        **_make_edge_case_employee_tables(rng),
    }


def _make_edge_case_visits(rng: random.Random) -> list[tuple]:
    # Start times cluster in a few hours: around midnight, at a DST transition, a week apart, and before 1970.
    hour = rng.choice(
        [
            0,
            0,
            1,
            2,
            23,
            23,
            6 * 24 + 2,
            7 * 24,
            21 * 24 - 1,
            22 * 24,
            -MONDAY_MS // HOUR_MS - 1,
        ]
    )
    ts_ms = MONDAY_MS + hour * HOUR_MS + rng.choice([0, 1_000, HOUR_MS - 9_000])
    duration_scale = 40 if hour in (1, 2) else 1
    events = []
    fixed_durations = rng.choice([[-500, 0], []]) + [1, 1_000, 1_000, 1_024, 2_047]
    for state in DEFAULT_STATES[: rng.choice([1, 3, 9, 12, 12, 12])] + DEFAULT_STATES[
        2:10
    ] * rng.choice([0, 0, 0, 1]):
        ts_ms += duration_scale * rng.choice(
            [*fixed_durations, rng.randrange(9_000), rng.randrange(9_000)]
        )
        if rng.random() < 0.04:
            events.append((rng.choice(_EDGE_CASE_STATES), ts_ms))
        elif rng.random() > 0.03:
            events.append((state, None if rng.random() < 0.02 else ts_ms))
    return events


def _make_edge_case_id(rng: random.Random, id_pool_size: int) -> str | None:
    return rng.choice(
        [
            "probe",
            rng.choice(_EDGE_CASE_IDS),
            *(f"r{rng.randrange(id_pool_size)}" for _ in range(3)),
        ]
    )


def make_edge_case_events(rng: random.Random, runs: int = 150) -> list[tuple]:
    events = []
    for _ in range(runs):
        run_id, start = _make_edge_case_id(rng, 10 * runs), rng.uniform(0, 100)
        events += [
            (start + index + rng.gauss(0, 0.4), run_id, *event)
            for index, event in enumerate(_make_edge_case_visits(rng))
        ]
    # The "probe" hot key emits a burst of events in the first minute of the same hour each week, then stops.
    events += [
        (50, "probe", "NEW", MONDAY_MS + week * 7 * DAY_MS + ms)
        for week in range(4)
        for ms in range(45)
    ]
    rows = []
    for position, (_, run_id, state, ts_ms) in enumerate(
        sorted(events, key=lambda event: event[0])
    ):
        # Sequence numbers start negative and contain one very large gap.
        seq = 7 * position - 500 + (2**60 if position > 0.8 * len(events) else 0)
        delay_ms = rng.choice(
            [5, 5, 5, -60_000, -60_001, HOUR_MS, HOUR_MS + 1, 3 * DAY_MS]
        )
        rows.append(
            (
                seq,
                run_id,
                state,
                ts_ms,
                epoch_ms_to_datetime(
                    (MONDAY_MS if ts_ms is None else ts_ms) + delay_ms
                ),
            )
        )
    rows += (
        rng.sample(rows, len(rows) // 10)
        + [rng.choice([row for row in rows if row[2] == END])] * 200
    )
    rng.shuffle(rows)
    return rows


def _make_edge_case_files(rng: random.Random) -> list[tuple]:
    mutations = [
        lambda text: "",
        lambda text: " \n",
        lambda text: text[: len(text) // 2],
        lambda text: f"[{text}]",
        lambda text: f"{text}\n{text}",
        lambda text: text.replace('"', "'"),
        lambda text: text.replace('"stats": [', '"stats": [null, ', 1),
        lambda text: text.replace('"stats": [', '"stats": [7, "x", [], ', 1),
        lambda text: text.replace('"stats": [', '"stats": [{"utcTimeStamp": 1.0}, ', 1),
        lambda text: text.replace(
            '"stats": [', '"stats": [{"utcTimeStamp": "12"}, ', 1
        ),
        lambda text: text.replace('"stats": [', '"stats": {}, "other": [', 1),
        lambda text: text.replace(
            '"stats": [', '"stats": [], "meta": {"tags": [[true], 1.5]}, "other": [', 1
        ),
        lambda text: text.replace(
            '"stats": [',
            '"stats": [{"state": "FAILED", "utcTimeStamp": 5, "worker": 7}, ',
            1,
        ),
        lambda text: text.replace('"stats"', '"Stats"', 1),
        lambda text: text.replace('"id"', '"name"', 1),
    ]
    rows = []
    for index in range(140):
        run_id = rng.choice([_make_edge_case_id(rng, 60)] * 9 + [rng.randrange(5)])
        events = _make_edge_case_visits(rng) or [(START, MONDAY_MS)]
        text = document(
            run_id,
            events,
            indent=rng.choice([None, 2]),
            ensure_ascii=rng.random() < 0.5,
        )
        name_template = rng.choice(
            ["{}.json"] * 12
            + ["{} (2).json", "{}.JSON", "{}.json.tmp", "_{}.json", ".{}.json"]
        )
        if index < len(mutations):
            name_template, text = "{}.json", mutations[index](text)
        rows.append(
            (
                name_template.format(f"f{index:03d}"),
                epoch_ms_to_datetime(MONDAY_MS + rng.randrange(4 * DAY_MS)),
                text,
            )
        )
    return rows


def _make_edge_case_documents(rng: random.Random) -> list[tuple]:
    documents = []
    for _ in range(120):
        run_id = _make_edge_case_id(rng, 80)
        stats = [
            (
                None
                if rng.random() < 0.005
                else (
                    _make_edge_case_id(rng, 80) if rng.random() < 0.03 else run_id,
                    *event,
                )
            )
            for event in _make_edge_case_visits(rng)
        ]
        documents.append((run_id, rng.choice([stats] * 20 + [None, []])))
        if rng.random() < 0.3:
            documents.append((run_id, stats[: rng.choice([0, 2, len(stats)])]))
    rng.shuffle(documents)
    return [(f"f{index:03d}.json", *fields) for index, fields in enumerate(documents)]


def _make_edge_case_employee_tables(rng: random.Random) -> dict[str, list[tuple]]:
    divisions = [
        ("d1", "Sales", "North"),
        ("d2", "Sales", "North"),
        ("d3", "Far too long", "Southeast  "),
    ]
    divisions += [("d4", "Empty", "West"), ("division5", "", "")]
    names = [
        None,
        "",
        "Ann",
        "Nine_char",
        "Ten_chars_",
        "Padded       ",
        "     Indented",
        "Tab_ended\t",
        _EMOJI * 9,
    ]
    salaries = [None, -1, 0, 50, 50, 50, 70, 2**31 - 1, -(2**31)]

    def pick_name_and_division() -> tuple:
        return rng.choice(names), rng.choice(
            ["d1", "d1", "d1", "d2", "d3", "D1", "division5", "d1       "]
        )

    employee_ids = [f"{i:03d}" if i % 9 == 0 else str(i) for i in range(150)]
    employees = []
    for index, employee_id in enumerate(employee_ids):
        manager_id = rng.choice(
            [employee_ids[index - 1]] * 6
            + [employee_ids[1]] * 3
            + [rng.choice(employee_ids)] * 2
        )
        manager_id = (
            rng.choice([None, "unknown", employee_id])
            if index % 13 == 12
            else manager_id
        )
        manager_id = {
            1: employee_ids[2],
            2: employee_ids[3],
            3: employee_ids[1],
            70: employee_ids[71],
            71: employee_ids[70],
        }.get(index, manager_id)
        employees.append(
            (
                employee_id,
                *pick_name_and_division(),
                manager_id,
                rng.choice(salaries + [rng.randrange(100)] * 4),
            )
        )
    edge_case_ids = [None, 10**9, -5, 7, 7, 7]
    insert_ids = edge_case_ids * 5 + rng.sample(range(300), 60)
    inserts = [
        (
            3 * i,
            rng.choice(insert_ids),
            *pick_name_and_division(),
            rng.choice(edge_case_ids),
            rng.choice(salaries),
        )
        for i in range(120)
    ]
    return {"employees": employees, "employee_inserts": inserts, "divisions": divisions}
