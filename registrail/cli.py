"""Load a business register from JSON files, keep it current, and answer questions about it."""

from __future__ import annotations

import argparse
import inspect
import signal
import sys
import threading
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pkgutil import resolve_name

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from registrail.elt import hops, loads, widening
from registrail.elt.merges import (
    DEFAULT_TRACKING,
    EXACT_TRACKING,
    INGEST_INTERVAL,
    LOOKBACK_DAYS,
)
from registrail.elt.warehouse import Warehouse
from registrail.functions.times import now
from registrail.plans.catalog import all_queries
from registrail.questions.conversations import DEFAULT_LOOKAHEAD
from registrail.questions.execution import DEFAULT_TIMEOUT
from registrail.questions.memory import DEFAULT_MEMORY_SIZE
from registrail.questions.models import ChatModel
from registrail.questions.prompts import DEFAULT_LIMIT
from registrail.questions.service import QuestionService
from registrail.reports.runs import summarize_health, filter_health_runs
from registrail.schemas import FIELDS, QUESTIONS, SESSIONS, Field
from registrail.session import start_session
from registrail.sources.countries import InvalidCountryCode, UnknownTable, resolve_code
from registrail.sources.files import from_rows
from registrail.sources.tables import Commit
from registrail.streaming.refresh import ContinuousRefresh

Options = argparse.Namespace

USER_ERRORS = (
    FileNotFoundError,
    InvalidCountryCode,
    UnknownTable,
    loads.UnreadableDocuments,
)


def first_load(options: Options) -> None:
    """Initialize the warehouse: load all staged files into the raw and curated tables."""
    warehouse = _open_warehouse(options)
    loads.first_load(
        warehouse, options.stage, options.run_time, options.run_time, options.strict
    )
    _print_commit_summary("raw", warehouse.raw.latest())
    _print_commit_summary("curated", warehouse.curated.latest())


def refresh(options: Options) -> None:
    """Run the three incremental hops once, in order."""
    commits = hops.refresh(
        _open_warehouse(options),
        options.stage,
        options.run_time,
        options.lookback_days,
        options.tracking,
        options.strict,
        options.mirror,
    )
    for hop, commit in commits.items():
        _print_commit_summary(hop, commit)


def follow(options: Options) -> None:
    """Run the three hops continuously until interrupted. They resume on restart."""
    warehouse = _open_warehouse(options)
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    settings = (options.interval, options.lookback_days, options.tracking, options.poll)
    with ContinuousRefresh(warehouse, options.stage, *settings) as jobs:
        while not stop_event.wait(1):
            jobs.check()


def load_new_files(options: Options) -> None:
    """Append files missing from the raw table, regardless of age."""
    _print_commit_summary(
        "raw",
        loads.load_new_files(_open_warehouse(options), options.stage, options.run_time),
    )


def seed_analysis(options: Options) -> None:
    """Seed the analysis table with businesses that have never changed."""
    _print_commit_summary("analysis", loads.seed_analysis(_open_warehouse(options)))


def add_columns(options: Options) -> None:
    """Add document fields as curated columns, or recompute previously added columns."""
    commit = widening.add_columns(_open_warehouse(options), options.fields)
    names = ", ".join(field.name for field in options.fields)
    print(f"curated: filled {names}" if commit else "curated: no change")


def status(options: Options) -> None:
    """Show each hop's latest state, and counts of pending changes and quarantined documents."""
    warehouse = _open_warehouse(options)
    summarize_health(filter_health_runs(warehouse.runs.read())).orderBy(
        "task_name"
    ).show(truncate=False)
    print(f"waiting for curated: {warehouse.peek_raw().count()} row images")
    print(f"waiting for analysis: {warehouse.peek_curated().count()} row images")
    print(f"in quarantine: {warehouse.quarantine().count()} documents")


def sql(options: Options) -> None:
    """Run ad hoc SQL on a country's views, such as KE_RAW_JSON, KE_DATA or RUN_HISTORY."""
    warehouse = _open_warehouse(options)
    warehouse.register_country_views(options.country)
    warehouse.runs.read().createOrReplaceTempView("RUN_HISTORY")
    _write_or_show(warehouse.spark.sql(options.statement), options)


def ask(options: Options) -> None:
    """Answer one question as the next turn of a conversation."""
    warehouse = _open_warehouse(options)
    session_id = options.session
    resolve_code(options.country, warehouse.countries.names())
    sessions = from_rows(
        warehouse.spark, [(session_id, None, None, options.memory)], SESSIONS
    )
    service = _create_question_service(warehouse, options, sessions)
    last_turn = (
        service.log.read()
        .filter(col("session_id") == session_id)
        .agg(F.max("turn"))
        .first()[0]
    )
    turn = (last_turn or 0) + 1
    question = (session_id, turn, now(), options.country, options.question)
    result = service.answer(from_rows(warehouse.spark, [question], QUESTIONS)).first()
    print(f"{result.outcome}: {result.sql_text or ''}")
    if result.row_count:
        service.answer_to(session_id, turn).show(options.rows, truncate=False)


def answer(options: Options) -> None:
    """Answer a table of questions, processing each conversation in turn order."""
    warehouse = _open_warehouse(options)
    spark = warehouse.spark
    sessions = (
        spark.read.schema(SESSIONS).parquet(options.sessions)
        if options.sessions
        else None
    )
    questions = spark.read.schema(QUESTIONS).parquet(options.questions)
    service = _create_question_service(warehouse, options, sessions)
    _write_or_show(service.converse(questions, lookahead=options.lookahead), options)


def query(options: Options) -> None:
    """Run a predefined query on a data folder."""
    _write_or_show(all_queries()[options.name](start_session(), options.data), options)


def queries(options: Options) -> None:
    """List the predefined queries."""
    for name, query_fn in all_queries().items():
        print(f"{name:30}{_docstring_summary(query_fn)}")


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _field(text: str) -> Field:
    types = {field.type.simpleString(): field.type for field in FIELDS}
    name, _, spec = text.partition("=")
    path, _, type_name = spec.partition(":")
    if not name or not path or (type_name or "string") not in types:
        raise argparse.ArgumentTypeError(
            f"give name=path, or name=path:{'|'.join(types)}"
        )
    return Field(name, f"$.{path}", types[type_name or "string"])


ARGUMENTS = {
    "--warehouse": dict(required=True, help="the folder that holds the tables"),
    "--analysis": dict(
        help="the folder of the analysis table, if it is kept elsewhere"
    ),
    "--stage": dict(
        required=True, help="the folder of JSON files, one subfolder per country"
    ),
    "--run-time": dict(type=datetime.fromisoformat, help="in UTC; by default, now"),
    "--lookback-days": dict(
        type=int, default=LOOKBACK_DAYS, help="how old a file may be"
    ),
    "--strict": dict(action="store_true", help="fail on an unreadable field"),
    "--exact": dict(
        action="store_const",
        dest="tracking",
        const=EXACT_TRACKING,
        default=DEFAULT_TRACKING,
        help="count every change to or from null, and keep entity_uuid current",
    ),
    "--mirror": dict(
        action="store_true", help="store each changed business once in analysis"
    ),
    "--interval": dict(
        type=_seconds, default=INGEST_INTERVAL, help="seconds between ingest runs"
    ),
    "--poll": dict(
        type=_seconds, default="10", help="seconds between looks at a change feed"
    ),
    "--chat": dict(
        required=True, help="the function that connects to a model, as module:function"
    ),
    "--calls": dict(type=int, help="how many model calls may be under way at once"),
    "--timeout": dict(
        type=_seconds, default=DEFAULT_TIMEOUT, help="seconds a statement may take"
    ),
    "--country": dict(required=True, help="a two-letter code"),
    "--session": dict(type=int, default=1, help="the conversation to continue"),
    "--memory": dict(
        default=str(DEFAULT_MEMORY_SIZE), help="how many results to remember"
    ),
    "--questions": dict(required=True, help="the Parquet table of questions"),
    "--sessions": dict(help="the Parquet table of memory sizes"),
    "--lookahead": dict(
        type=int, default=DEFAULT_LOOKAHEAD, help="turns to ask in one pass"
    ),
    "--data": dict(required=True, help="the folder that holds <table>.parquet"),
    "--out": dict(help="a new folder to write the result to, instead of showing it"),
    "--rows": dict(type=int, default=DEFAULT_LIMIT, help="how many rows to show"),
    "fields": dict(
        type=_field, nargs="+", help="such as town=address.town or staff=staff:bigint"
    ),
    "statement": dict(help="what to run"),
    "question": dict(help="what to ask"),
    "name": dict(
        choices=all_queries(), metavar="name", help="see the command 'queries'"
    ),
}
COMMANDS = {
    first_load: "--warehouse --analysis --stage --run-time --strict",
    refresh: "--warehouse --analysis --stage --run-time --lookback-days --exact --strict --mirror",
    follow: "--warehouse --analysis --stage --interval --poll --lookback-days --exact",
    load_new_files: "--warehouse --stage --run-time",
    seed_analysis: "--warehouse --analysis",
    add_columns: "--warehouse fields",
    status: "--warehouse --analysis",
    sql: "--warehouse --analysis --country --out --rows statement",
    ask: "--warehouse --chat --timeout --country --session --memory --rows question",
    answer: "--warehouse --chat --timeout --calls --questions --sessions --lookahead --out --rows",
    query: "name --data --out --rows",
    queries: "",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = argparse.ArgumentParser(prog="registrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        summary = _docstring_summary(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler, analysis=None, calls=None)
        for argument in arguments.split():
            subparser.add_argument(argument, **ARGUMENTS[argument])
    options = parser.parse_args(argv)
    try:
        options.run(options)
    except USER_ERRORS as error:
        print(f"registrail: {error}", file=sys.stderr)
        return 1
    return 0


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _open_warehouse(options: Options) -> Warehouse:
    return Warehouse(start_session(), options.warehouse, options.analysis)


def _create_question_service(
    warehouse: Warehouse, options: Options, sessions: DataFrame | None
) -> QuestionService:
    model = ChatModel(resolve_name(options.chat), options.calls)
    path = f"{warehouse.root}/questions"
    return QuestionService(
        path, model, warehouse.countries, sessions=sessions, timeout=options.timeout
    )


def _print_commit_summary(name: str, commit: Commit | None) -> None:
    counts = (
        [f"{count} {metric}" for metric, count in commit.counts.items() if count]
        if commit
        else []
    )
    print(f"{name}: {', '.join(counts) or 'no change'}")


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.out:
        df.write.parquet(options.out)
    else:
        df.show(options.rows)
