"""Reports, table jobs and named queries over state-transition logs."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from steplens.analysis.files import profile_fields
from steplens.chain import DEFAULT_STATES, PROCESSING_SPAN, Chain, Span
from steplens.jobs import ingest, reports, retention, staff, step_tables, upserts
from steplens.jobs.reports import Section
from steplens.operators.ranking import DIRECTIONS
from steplens.plans.catalog import QUERIES
from steplens.session import get_session
from steplens.sources.dataset import SCHEMAS, read_parquet
from steplens.sources.folder import JSON_FILES_GLOB, read_folder
from steplens.sources.store import Store
from steplens.streaming.alerts import DeadlineAlerts
from steplens.streaming.counts import RunStatus, StateCounts
from steplens.streaming.files import FOLDER_BATCH_BYTES, run_folder_ingest
from steplens.streaming.job import BATCH_BYTES, StreamJob, watch_table
from steplens.streaming.timings import SpanTotals, StepStats, TopRuns

Handler = Callable[[SparkSession, Namespace], None]

# Maps each option name to its flags and argparse settings.
_OPTIONS = {
    "folder": (
        ["-d", "--directory"],
        {"required": True, "help": "folder with one JSON document per run"},
    ),
    "direction": (
        ["-o", "--option"],
        {"required": True, "choices": DIRECTIONS, "help": "which runs to list"},
    ),
    "chain": (
        ["--states"],
        {
            "nargs": "+",
            "default": DEFAULT_STATES,
            "metavar": "STATE",
            "help": "the chain",
        },
    ),
    "span": (
        ["--span"],
        {
            "nargs": 2,
            "default": (PROCESSING_SPAN.start, PROCESSING_SPAN.end),
            "metavar": ("START", "END"),
            "help": "the states between which processing time is measured",
        },
    ),
    "record": (
        ["--record"],
        {
            "metavar": "FOLDER",
            "help": "store for the record of files (default: file-record in Spark's warehouse)",
        },
    ),
    "save": (
        ["--save"],
        {
            "metavar": "FOLDER",
            "help": "write the whole results as Parquet instead of showing them",
        },
    ),
    "store": (
        ["--store"],
        {
            "required": True,
            "metavar": "FOLDER",
            "help": "where the job keeps its tables",
        },
    ),
    "events": (
        ["--events"],
        {"required": True, "metavar": "PATH", "help": "Parquet state events"},
    ),
    "inserts": (
        ["--inserts"],
        {
            "required": True,
            "metavar": "PATH",
            "help": "Parquet rows submitted for the staff",
        },
    ),
    "divisions": (
        ["--divisions"],
        {"required": True, "metavar": "PATH", "help": "Parquet divisions"},
    ),
    "prefix": (
        ["--prefix"],
        {"default": "", "help": "goes before the catalog names, for example 'hr.'"},
    ),
    "start": (
        ["--start-from"],
        {
            "metavar": "PATH",
            "help": "Parquet rows that fill a store that is still empty",
        },
    ),
    "every": (
        ["--every"],
        {"metavar": "INTERVAL", "help": "keep running, for example '30 seconds'"},
    ),
    "batch": (
        ["--batch-bytes"],
        {"type": int, "metavar": "N", "help": "the most input that one batch takes"},
    ),
    "days": (
        ["--keep-days"],
        {
            "type": int,
            "default": retention.KEEP_DAYS,
            "help": "how long a silent run stays",
        },
    ),
    "data": (
        ["--data"],
        {
            "required": True,
            "metavar": "FOLDER",
            "help": "dataset folder of <table>.parquet",
        },
    ),
}

_REPORTS = {
    "step-runtime-report": reports.step_runtime_report,
    "step-top-runs-report": reports.step_top_runs_report,
    "processing-span-report": reports.processing_span_report,
    "top-durations-overall": reports.top_durations_overall,
    "discovered-step-report": reports.discovered_step_report,
    "top-runs-by-span": reports.top_runs_by_span,
    "top-runs-by-elapsed": reports.top_runs_by_elapsed,
    "worker-error-report": reports.worker_error_report,
}

_LIVE_TABLES: dict[str, Callable[[Namespace], StreamJob]] = {
    "state-counts": lambda args: StateCounts(),
    "run-status": lambda args: RunStatus(args.chain.states[-1]),
    "step-figures": lambda args: StepStats(args.chain),
    "span-totals": lambda args: SpanTotals(args.span),
    "deadline-alerts": lambda args: DeadlineAlerts(args.span),
    "top-runs": lambda args: TopRuns(),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "queries":
        for name, query in QUERIES.items():
            print(f"{name:<28}{_docstring_summary(query)}")
        return
    try:
        if "chain" in args:
            args.chain = Chain.of_states(args.chain)
        if "span" in args:
            args.span = Span(*args.span)
    except ValueError as error:
        parser.error(str(error))
    try:
        args.handler(get_session(), args)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        parser.exit(
            1,
            f"{parser.prog}: error: {error.getMessageParameters()['path']} does not exist\n",
        )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="steplens", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, handler: Handler, *options: str) -> ArgumentParser:
        command = commands.add_parser(
            name,
            help=_docstring_summary(handler),
            description=_docstring_summary(handler),
        )
        command.set_defaults(handler=handler)
        for option in options:
            flags, settings = _OPTIONS[option]
            command.add_argument(*flags, dest=option, **settings)
        return command

    for name, report in _REPORTS.items():
        options = list(inspect.signature(report).parameters)[1:]
        add_command(name, _make_report_handler(report, options), *options, "save")
    add_command("profile", _profile, "folder", "save")
    add_command("audit", _audit, "folder", "store")
    add_command("diagnose", _diagnose, "folder", "store")
    add_command("salvage", _salvage, "folder", "store")
    add_command("archive", _archive, "folder", "store")
    add_command("infer", _infer, "folder", "store")
    add_command("ingest", _ingest, "folder", "store")
    add_command("watch", _watch, "folder", "store", "every", "batch")
    add_command("merge-documents", _merge_documents, "folder", "store", "start")
    add_command("merge-matrix", _merge_matrix, "events", "store", "chain")
    add_command("refresh-daily-stats", _refresh_daily_stats, "events", "store", "chain")
    add_command("append-events", _append_events, "events", "store")
    add_command("maintain-events", _maintain_events, "store", "days")
    add_command("load-staff", _load_staff, "inserts", "divisions", "store", "prefix")
    add_command("merge-staff", _merge_staff, "inserts", "store", "start")
    add_command(
        "live", _live, "events", "store", "every", "batch", "chain", "span"
    ).add_argument("table", choices=_LIVE_TABLES)
    add_command("show", _show, "store", "save").add_argument(
        "names", nargs="*", metavar="TABLE"
    )
    add_command("compact", _compact, "store")
    add_command("query", _query, "data", "save").add_argument(
        "name", choices=QUERIES, metavar="NAME"
    )
    commands.add_parser("queries", help="List the named queries.")
    return parser


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _output_sections(sections: Sequence[Section], args: Namespace) -> None:
    if args.save:
        reports.save(sections, args.save)
    else:
        reports.show(sections)


def _make_report_handler(
    report: Callable[..., list[Section]], options: Sequence[str]
) -> Handler:
    def handler(spark: SparkSession, args: Namespace) -> None:
        if "record" in options:
            args.record = (
                args.record
                or f"{spark.conf.get('spark.sql.warehouse.dir')}/file-record"
            )
        _output_sections(
            report(spark, **{option: getattr(args, option) for option in options}), args
        )

    handler.__doc__ = report.__doc__
    return handler


def _profile(spark: SparkSession, args: Namespace) -> None:
    """List every field path in the documents, with its JSON types and their frequencies."""
    fields = profile_fields(read_folder(spark, args.folder)).orderBy(
        "field_path", "json_type"
    )
    _output_sections([Section("fields", "Fields and their types", fields)], args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a dataset folder."""
    query = QUERIES[args.name]
    _output_sections(
        [Section(args.name, _docstring_summary(query), query(spark, args.data))], args
    )


def _open_existing_store(spark: SparkSession, path: str) -> Store:
    store = Store(spark, path)
    if not store.commits:
        raise FileNotFoundError(f"No job has committed tables to {path}")
    return store


def _show(spark: SparkSession, args: Namespace) -> None:
    """Show or export the current rows of a store's tables (all tables by default)."""
    store = _open_existing_store(spark, args.store)
    if unknown := set(args.names) - set(store.tables):
        raise FileNotFoundError(
            f"No table {min(unknown)} in {args.store}, which has: {', '.join(store.tables)}"
        )
    _output_sections(
        [
            Section(name, name, store.read(store.tables[name]))
            for name in args.names or store.tables
        ],
        args,
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact each table in a store into a single folder, and list unused folders."""
    with _open_existing_store(spark, args.store) as store:
        for table in list(store.tables.values()):
            store.compact(table)
    print(*store.unused_folders(), sep="\n")


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Write an audit table with each file's validation status and rejection reason."""
    with Store(spark, args.store) as store:
        ingest.audit_files(
            store, read_folder(spark, args.folder, JSON_FILES_GLOB, with_empty=True)
        )


def _diagnose(spark: SparkSession, args: Namespace) -> None:
    """Report the error and its location for each rejected file, and save those files to a table."""
    with Store(spark, args.store) as store:
        rejected = ingest.diagnose_files(
            store, read_folder(spark, args.folder, JSON_FILES_GLOB, with_empty=True)
        )
    reports.show(
        [
            Section(
                "faults",
                "Faulty files",
                rejected.drop("content", "reason").orderBy("source_file"),
            )
        ]
    )


def _salvage(spark: SparkSession, args: Namespace) -> None:
    """Recover intact events from truncated or multi-document files into a table."""
    with Store(spark, args.store) as store:
        events = ingest.salvage_files(
            store, read_folder(spark, args.folder, JSON_FILES_GLOB)
        )
    print(f"Events recovered: {events.count()}")


def _infer(spark: SparkSession, args: Namespace) -> None:
    """Load the documents with all their fields into a new folder, and print the inferred schema."""
    schema, _ = ingest.load_with_inferred_schema(
        read_folder(spark, args.folder), args.store
    )
    print(schema.treeString())


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Compact the accepted documents into a nested Parquet table."""
    with Store(spark, args.store) as store:
        ingest.archive_files(store, read_folder(spark, args.folder, JSON_FILES_GLOB))


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load unprocessed files into the event table, and quarantine invalid ones."""
    with Store(spark, args.store) as store:
        count = ingest.ingest_files(
            store, read_folder(spark, args.folder, JSON_FILES_GLOB, with_empty=True)
        )
    print(f"New files: {count}")


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that ingests files as they arrive."""
    run_folder_ingest(
        spark, args.folder, args.store, args.every, args.batch or FOLDER_BATCH_BYTES
    )


def _merge_documents(spark: SparkSession, args: Namespace) -> None:
    """Upsert files into the current documents table; the file name that sorts last takes precedence."""
    with Store(spark, args.store) as store:
        if args.start and not store.has(upserts.DOCUMENTS):
            upserts.init_documents_table(
                store, read_parquet(spark, args.start, "run_docs")
            )
        upserts.merge_documents(store, read_folder(spark, args.folder, JSON_FILES_GLOB))


def _merge_matrix(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of events into the state matrix."""
    with Store(spark, args.store) as store:
        step_tables.merge_matrix(
            store, read_parquet(spark, args.events, "state_events"), args.chain
        )


def _refresh_daily_stats(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of events and recompute the affected daily step statistics."""
    with Store(spark, args.store) as store:
        dates = step_tables.refresh_daily_stats(
            store, read_parquet(spark, args.events, "state_events"), args.chain
        )
    print(f"Dates refreshed: {', '.join(map(str, dates)) or 'none'}")


def _append_events(spark: SparkSession, args: Namespace) -> None:
    """Append a batch of events to the event log."""
    with Store(spark, args.store) as store:
        retention.append_events(store, read_parquet(spark, args.events, "state_events"))


def _maintain_events(spark: SparkSession, args: Namespace) -> None:
    """Expire old runs from the event log, deduplicate events, compact small files, and list unused folders."""
    with _open_existing_store(spark, args.store) as store:
        retention.maintain_events(store, args.days)
    print(*store.unused_folders(), sep="\n")


def _load_staff(spark: SparkSession, args: Namespace) -> None:
    """Insert rows into the typed staff and division tables, quarantining those that fail validation."""
    inserts = read_parquet(spark, args.inserts, "employee_inserts")
    staff.load_tables(
        inserts,
        read_parquet(spark, args.divisions, "divisions"),
        args.store,
        args.prefix,
    )


def _merge_staff(spark: SparkSession, args: Namespace) -> None:
    """Upsert new hires and updates into the staff table, keeping one row per employee."""
    with Store(spark, args.store) as store:
        if args.start and not store.has(staff.STAFF):
            staff.init_staff_table(store, read_parquet(spark, args.start, "employees"))
        staff.upsert_staff(store, read_parquet(spark, args.inserts, "employee_inserts"))


def _live(spark: SparkSession, args: Namespace) -> None:
    """Update a live table by streaming Parquet event files from a folder."""
    job = _LIVE_TABLES[args.table](args)
    events = watch_table(
        spark, args.events, SCHEMAS["state_events"], args.batch or BATCH_BYTES
    )
    job.start(events, args.store, args.every).awaitTermination()
    reports.show(
        [
            Section(
                args.table,
                _docstring_summary(type(job)),
                job.result(Store(spark, args.store)),
            )
        ]
    )
