"""Execute generated SQL statements against the country tables and persist their answers.

Each statement runs as a single Spark query. The executors write its answer (the result set),
preserving column types and row order. Only the row count and a short preview reach the driver.
"""

from __future__ import annotations

import json
import threading
import time
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager, nullcontext
from datetime import timedelta
from itertools import batched
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import ArrayType, AtomicType, DataType, MapType, StructType

from registrail.operators.keyed import absent_from, with_key_in
from registrail.operators.ordered import scan, running_sum
from registrail.questions.guard import (
    STATEMENTS_AT_ONCE,
    ValidationResult,
    StatementValidator,
)
from registrail.questions.memory import PREVIEW_ROWS
from registrail.questions.prompts import DEFAULT_LIMIT
from registrail.schemas import BIGINT, BOOLEAN, INT, TEXT, columns, combine_schemas
from registrail.session import format_error
from registrail.sources.countries import CountryTables
from registrail.sources.files import (
    Location,
    from_rows,
    read_folders,
    write_with_metrics,
)
from registrail.sources.scratch import materialize
from registrail.sources.tables import TableContent, Table

STATEMENT_KEY = ["table_name", "sql_text"]
RESULTS = columns(
    table_name=TEXT,
    sql_text=TEXT,
    outcome=TEXT,
    error_message=TEXT,
    elapsed_ms=BIGINT,
    answer_id=TEXT,
    row_count=BIGINT,
    column_count=INT,
    column_names=ArrayType(TEXT),
    column_types=ArrayType(TEXT),
    stored_layout=TEXT,
    any_limit=BOOLEAN,
    result_rows=ArrayType(TEXT),
    reusable=BOOLEAN,
)
# Columns shared by all stored answers. Each answer also has its own typed columns c0, c1, etc.
ANSWER_ROWS = columns(answer_id=TEXT, place=BIGINT, cells=ArrayType(TEXT))

# Contains one directory per schema, each with one subdirectory per answer.
ANSWERS_FOLDER = "answers-by-layout"
DEFAULT_TIMEOUT = timedelta(minutes=30)
PREVIEW_CELL_LENGTH = 1000
# With this many statements for a country, copying its rows beats rescanning all countries' data.
MIN_STATEMENTS_FOR_COPY = 16
# A scan reads a full row group before emitting rows, so LIMIT needs small groups to stop early.
COPY_OPTIONS = {"parquet.block.size": str(4 * 2**20)}
COPY_BYTES_PER_TASK = 32 * 2**20
# monotonically_increasing_id() starts at a multiple of this value in each partition.
ROW_IDS_PER_PARTITION = 2**33
# SQLSTATE classes for deterministic errors caused by the statement or its data: unsupported
# feature, cardinality, data exception, syntax or access rule, and explicitly raised errors.
STATEMENT_ERROR_CLASSES = ("0A", "21", "22", "42", "P0")
# Fail on invalid casts, disallow querying files by path, and disable "${env:NAME}" substitution.
STATEMENT_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
}


class _Result(NamedTuple):
    table_name: str
    sql_text: str
    outcome: str
    error_message: str | None = None
    elapsed_ms: int | None = None
    answer_id: str | None = None
    row_count: int | None = None
    column_count: int | None = None
    column_names: list[str] | None = None
    column_types: list[str] | None = None
    stored_layout: str | None = None
    any_limit: bool | None = None
    result_rows: list[str] | None = None
    reusable: bool = True


class StatementRunner:
    """Runs each distinct statement once as a Spark query and caches the result under ``path``.

    Cached results are reused until the table data changes. Up to ``workers`` statements run
    concurrently, and any that exceeds ``timeout`` is cancelled and marked as failed. Timeouts and
    cluster failures are not reused. A failing statement does not affect the others.

    Set ``default_limit`` to None to disable truncation. ``lift_arbitrary_limits`` also ignores a
    statement's own LIMIT when it has no ORDER BY, so that answers can be compared.
    """

    def __init__(
        self,
        tables: CountryTables,
        path: str,
        default_limit: int | None = DEFAULT_LIMIT,
        timeout: timedelta | None = DEFAULT_TIMEOUT,
        workers: int = 8,
        lift_arbitrary_limits: bool = False,
    ):
        self.spark = tables.spark
        self.tables = tables
        self.default_limit = default_limit
        self.timeout = timeout
        self.workers = workers
        self.lift_arbitrary_limits = lift_arbitrary_limits
        keys = [*STATEMENT_KEY, "edition"]
        schema = combine_schemas(RESULTS, columns(edition=TEXT), required=keys)
        self._results = Table(self.spark, path, schema, keys)
        self._guard = StatementValidator(self.spark)
        self._sessions: dict[str, tuple[TableContent, SparkSession]] = {}

    def run(self, statements: DataFrame) -> DataFrame:
        """Run each row's ``sql_text`` against its ``table_name`` and add the result columns.

        ``outcome`` is refused, failed or ok, or null if the row has no statement. Each answer is
        computed over the full table, then truncated to the default limit unless the statement has
        its own LIMIT. All statements read the table snapshot taken at the start of this call.
        """
        content = self.tables.content()
        limits = (self.default_limit, self.lift_arbitrary_limits)
        cache_key = (
            f"{content} {self.tables.schema.simpleString()} {limits} {ANSWERS_FOLDER}"
        )
        edition = uuid.uuid5(uuid.NAMESPACE_URL, cache_key).hex
        is_current = col("edition") == edition
        requested = statements.select(*STATEMENT_KEY).dropna().distinct()
        cached = self._results.read().filter(is_current & col("reusable"))
        uncached = absent_from(requested, cached, STATEMENT_KEY)
        for batch in batched(uncached.toLocalIterator(), STATEMENTS_AT_ONCE):
            self._store(self._run_batch(batch, content), edition)
        results = self._results.read().filter(is_current).drop("edition", "reusable")
        return statements.join(results, STATEMENT_KEY, "left")

    def results(self) -> DataFrame:
        """Return all stored statement results across all table snapshots."""
        return self._results.read().drop("edition", "reusable")

    def answers_by_types(self, results: DataFrame) -> Iterator[DataFrame]:
        """Yield the stored rows for ``results``: answer_id, place and typed columns c0, c1, etc.

        Answers with the same schema share a DataFrame, so many statements yield few DataFrames.
        Only schemas reach the driver; each one's directory is read in full and joined to results.
        """
        answer_keys = materialize(
            results.filter("row_count > 0").select("stored_layout", "answer_id")
        )
        for (schema_json,) in (
            answer_keys.select("stored_layout").distinct().toLocalIterator()
        ):
            reader = self.spark.read.schema(
                StructType.fromJson(json.loads(schema_json))
            )
            answers = reader.parquet(
                self._layout_folder(schema_json), recursiveFileLookup=True
            )
            yield with_key_in(answers, answer_keys, ["answer_id"])

    def answer(self, answer_id: str) -> DataFrame:
        """Read a stored answer with its original column names, types and row order."""
        result = self._results.read().filter(col("answer_id") == answer_id).first()
        if result is None:
            raise LookupError(f"There is no answer {answer_id}")
        df = self.spark.read.parquet(self._folder_of(result.stored_layout, answer_id))
        return df.orderBy("place").drop(*ANSWER_ROWS.names).toDF(*result.column_names)

    def answer_rows(self) -> DataFrame:
        """Read all answer rows with ``column_names``, string ``cells`` and 0-based ``position``."""
        answers = self._results.output("answers", ANSWER_ROWS)
        numbered = scan(answers, ["answer_id"], ["place"], number=running_sum(lit(1)))
        return numbered.join(self._results.read(), "answer_id").select(
            "answer_id", "column_names", (col("number") - 1).alias("position"), "cells"
        )

    def _store(self, results: list[_Result], edition: str) -> None:
        table = self._results
        parent = self._results.latest()
        df = from_rows(self.spark, results, RESULTS).withColumn("edition", lit(edition))
        paths = [
            self._folder_of(r.stored_layout, r.answer_id)
            for r in results
            if r.row_count
        ]
        content = table.revised(parent.content, table.write_revision(df))
        table.publish(parent, content, {"answers": paths})

    def _run_batch(self, batch: Sequence[Row], content: TableContent) -> list[_Result]:
        with ExitStack() as exit_stack, ThreadPoolExecutor(self.workers) as pool:
            sessions = {
                table_name: (
                    exit_stack.enter_context(self._session_on_copy(table_name, content))
                    if count >= MIN_STATEMENTS_FOR_COPY
                    else self._session_for(table_name, content)
                )
                for table_name, count in Counter(
                    row.table_name for row in batch
                ).items()
            }
            futures = [
                pool.submit(
                    inheritable_thread_target(self.spark)(self._run_one),
                    sessions[table_name],
                    _Result(table_name, sql_text, "ok"),
                )
                for table_name, sql_text in batch
            ]
            return [future.result() for future in futures]

    def _session_for(self, table_name: str, content: TableContent) -> SparkSession:
        """Get or create a session with a single view that reads the table in place."""
        cached_content, session = self._sessions.get(table_name, (None, None))
        if cached_content != content:
            session = self._new_session()
            self.tables.rows(table_name, session, content).createTempView(
                _quote_identifier(table_name)
            )
            self._sessions[table_name] = content, session
        return session

    @contextmanager
    def _session_on_copy(
        self, table_name: str, content: TableContent
    ) -> Iterator[SparkSession]:
        """Yield a session with a single view over a copy of the table that is deleted on exit."""
        session = self._new_session()
        copy_path = self._results.new_folder()
        df = self.tables.rows(table_name, session, content)
        try:
            df.write.options(**COPY_OPTIONS).parquet(copy_path)
            read_folders(session, [copy_path], df.schema).createTempView(
                _quote_identifier(table_name)
            )
            # Small countries produce many small files; a low open cost packs them into one task.
            session.conf.set("spark.sql.files.openCostInBytes", "1m")
            num_tasks = (
                1 + Location(session, copy_path).size_bytes() // COPY_BYTES_PER_TASK
            )
            num_cores = session.sparkContext.defaultParallelism
            session.conf.set(
                "spark.sql.files.minPartitionNum", min(num_tasks, num_cores)
            )
            yield session
        finally:
            Location(session, copy_path).remove()

    def _new_session(self) -> SparkSession:
        """Create a session that inherits the caller's config but not its views or functions."""
        session = self.spark.newSession()
        for name, value in {**self.spark.conf.getAll, **STATEMENT_SETTINGS}.items():
            if session.conf.isModifiable(name):
                session.conf.set(name, value)
        return session

    def _run_one(self, session: SparkSession, result: _Result) -> _Result:
        validation = self._guard.check(result.sql_text, result.table_name)
        if validation.verdict != "allowed":
            return result._replace(outcome="refused", error_message=validation.reason)
        if self.lift_arbitrary_limits:
            validation = validation._replace(
                query=self._guard.without_arbitrary_limit(validation.query)
            )
        start_time = time.monotonic()
        try:
            with _time_limit(session, self.timeout) if self.timeout else nullcontext():
                result = self._answered(
                    result, session.sql(validation.query), validation
                )
        except (PySparkException, Py4JJavaError) as error:
            result = result._replace(
                outcome="failed",
                error_message=format_error(error),
                reusable=_is_deterministic_error(error),
            )
        return result._replace(elapsed_ms=int((time.monotonic() - start_time) * 1000))

    def _answered(
        self, result: _Result, query: DataFrame, validation: ValidationResult
    ) -> _Result:
        """Write the answer, collecting its row count and preview in the same pass."""
        names, answer_id = query.columns, uuid.uuid4().hex
        # Rename columns by position, since a query can return duplicate column names.
        column_types = {
            f"c{index}": field.dataType for index, field in enumerate(query.schema)
        }
        string_casts = {name: f"CAST({name} AS STRING)" for name in column_types}
        stored_types = {
            name: dtype if _is_parquet_compatible(dtype) else TEXT
            for name, dtype in column_types.items()
        }
        df = self._placed(query.toDF(*column_types), validation).selectExpr(
            f"'{answer_id}' AS answer_id",
            "place",
            f"CAST(array({', '.join(string_casts.values())}) AS ARRAY<STRING>) AS cells",
            *[
                f"{n if stored_types[n] == column_types[n] else string_casts[n]} AS {n}"
                for n in column_types
            ],
        )
        truncated_cells = (
            f"transform(cells, cell -> substr(cell, 1, {PREVIEW_CELL_LENGTH})) AS cells"
        )
        partition_head = f"if(place % {ROW_IDS_PER_PARTITION} < {PREVIEW_ROWS}, (place, {truncated_cells}), NULL)"
        preview_expr = (
            f"slice(sort_array(collect_list({partition_head})), 1, {PREVIEW_ROWS})"
        )
        metric_exprs = {
            "rows": expr("count(*)"),
            "preview": expr(f"to_json({preview_expr}.cells)"),
        }
        schema_json = columns(answer_id=TEXT, place=BIGINT, **stored_types).json()
        metrics = write_with_metrics(
            df, self._folder_of(schema_json, answer_id), metric_exprs
        )
        return result._replace(
            answer_id=answer_id,
            row_count=metrics["rows"],
            column_count=len(names),
            column_names=names,
            column_types=[
                dtype.simpleString().upper() for dtype in column_types.values()
            ],
            stored_layout=schema_json,
            any_limit=validation.any_limit,
            result_rows=[
                _format_row(names, cells) for cells in json.loads(metrics["preview"])
            ],
        )

    def _placed(self, df: DataFrame, validation: ValidationResult) -> DataFrame:
        """Add a ``place`` ID that increases in row order, and apply the default limit if needed."""
        select_exprs = ("*", "monotonically_increasing_id() AS place")
        if validation.has_limit or self.default_limit is None:
            return df.selectExpr(*select_exprs)
        if validation.has_order:
            return df.limit(self.default_limit).selectExpr(*select_exprs)
        # A plain limit lets Spark stop early, so a bad value would fail the statement only if it
        # happened to be read. A top-N on place forces a full scan and preserves any row order.
        return df.selectExpr(*select_exprs).orderBy("place").limit(self.default_limit)

    def _layout_folder(self, schema_json: str) -> str:
        return f"{self._results.path}/{ANSWERS_FOLDER}/{uuid.uuid5(uuid.NAMESPACE_URL, schema_json).hex}"

    def _folder_of(self, schema_json: str, answer_id: str) -> str:
        return f"{self._layout_folder(schema_json)}/{answer_id}"


@contextmanager
def _time_limit(session: SparkSession, timeout: timedelta) -> Iterator[None]:
    """Cancel all Spark jobs that this thread runs inside the block once ``timeout`` elapses."""
    sc = session.sparkContext
    tag = f"timeout-{uuid.uuid4().hex}"
    finished = threading.Event()

    def cancel_on_timeout() -> None:
        wait_seconds = timeout.total_seconds()
        while not finished.wait(wait_seconds):
            sc.cancelJobsWithTag(tag)
            wait_seconds = 1

    sc.addJobTag(tag)
    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    finally:
        finished.set()
        sc.removeJobTag(tag)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _is_deterministic_error(error: Exception) -> bool:
    sql_state = error.getSqlState() if isinstance(error, PySparkException) else None
    return isinstance(error, AnalysisException) or (sql_state or "").startswith(
        STATEMENT_ERROR_CLASSES
    )


def _is_parquet_compatible(kind: DataType) -> bool:
    """Return whether Parquet supports the type. NullType and calendar intervals are unsupported."""
    if isinstance(kind, StructType):
        distinct_names = {name.lower() for name in kind.names}
        return 0 < len(distinct_names) == len(kind) and all(
            _is_parquet_compatible(f.dataType) for f in kind
        )
    if isinstance(kind, ArrayType):
        return _is_parquet_compatible(kind.elementType)
    if isinstance(kind, MapType):
        return _is_parquet_compatible(kind.keyType) and _is_parquet_compatible(
            kind.valueType
        )
    return isinstance(kind, AtomicType)


def _format_row(names: Sequence[str], cells: list[str | None]) -> str:
    """Format a row for the query log as a JSON object keyed by column name."""
    members = (
        json.dumps({name: cell}, ensure_ascii=False) for name, cell in zip(names, cells)
    )
    return "{" + ", ".join(member[1:-1] for member in members) + "}"
