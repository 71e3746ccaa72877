"""Text-to-SQL service: route questions, generate and run SQL, repair once, and log attempts."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    sha2,
    when,
    zeroifnull,
)

from registrail.functions.times import timestamp_ntz_literal, now
from registrail.operators.keyed import absent_from, stack, with_key_in
from registrail.questions import prompts
from registrail.questions.answers import single_values
from registrail.questions.conversations import DEFAULT_LOOKAHEAD, run_conversations
from registrail.questions.execution import DEFAULT_TIMEOUT, StatementRunner
from registrail.questions.memory import (
    extract_entries,
    with_history,
    with_memory,
    with_memory_size,
)
from registrail.questions.models import Model, CachedModel
from registrail.questions.prompts import DEFAULT_LIMIT
from registrail.questions.routing import filter_routed, route
from registrail.schemas import (
    BIGINT,
    QUERY_LOG,
    SESSIONS,
    TEXT,
    TURN_KEY,
    columns,
    combine_schemas,
)
from registrail.sources.countries import CountryTables
from registrail.sources.files import empty
from registrail.sources.scratch import materialize
from registrail.sources.tables import Table

ATTEMPTS = combine_schemas(
    QUERY_LOG, columns(row_count=BIGINT, answer_id=TEXT, history_id=TEXT)
)
NO_STATEMENT_ERROR = "The model gave no statement"

# Request metadata that is known before the model call and carried through every attempt.
_REQUEST_COLUMNS = [
    *TURN_KEY,
    "question",
    "country_code",
    "table_name",
    "schema_text",
    "history_id",
]


class QuestionService:
    """Answers questions about the country tables using a caller-supplied model.

    Model replies, answers and the query log are stored under ``path``. ``catalog`` describes the
    tables, ``sessions`` gives each conversation's memory size, and ``past_log`` holds externally
    logged attempts to include in conversation memory. A statement that exceeds ``timeout`` fails.
    """

    def __init__(
        self,
        path: str,
        model: Model,
        tables: CountryTables,
        catalog: DataFrame | None = None,
        sessions: DataFrame | None = None,
        past_log: DataFrame | None = None,
        default_limit: int = DEFAULT_LIMIT,
        timeout: timedelta | None = DEFAULT_TIMEOUT,
    ):
        self.spark = spark = tables.spark
        self.tables = tables
        self.catalog = catalog
        self.sessions = empty(spark, SESSIONS) if sessions is None else sessions
        self.past_log = empty(spark, QUERY_LOG) if past_log is None else past_log
        self.translator = CachedModel(spark, model, f"{path}/replies")
        self.runner = StatementRunner(
            tables, f"{path}/statements", default_limit, timeout
        )
        self.log = Table(spark, f"{path}/log", ATTEMPTS, TURN_KEY)

    def answer(
        self, questions: DataFrame, run_time: datetime | None = None
    ) -> DataFrame:
        """Answer all questions independently, using only history logged before this call.

        Returns one row per question. ``outcome`` is invalid_code, unknown_table, no_sql, answered,
        repaired or failed; ``attempts`` counts the statements tried, and ``sql_text`` is the last.
        """
        routed = self._route(questions)
        turns = with_history(
            filter_routed(routed), self._remembered(routed), self.sessions
        )
        turns = turns.withColumn("history_id", sha2("history_text", 256))
        return self._finish(routed, self._attempt(turns, run_time or now()))

    def converse(
        self,
        questions: DataFrame,
        run_time: datetime | None = None,
        lookahead: int | None = DEFAULT_LOOKAHEAD,
    ) -> DataFrame:
        """Answer each session's questions in turn order, using earlier answers as context.

        Each pass submits all turns of a session, or up to ``lookahead`` turns if it is set. This
        needs few passes, at the cost of two or at most three model calls per question. With
        ``lookahead=1``, each question is submitted once, with one pass per turn of the longest
        session. The final answers are the same either way.

        Returns the same columns as ``answer``, plus each turn's ``memory_turns`` and ``stored``.
        """
        routed = self._route(questions)
        run_time = run_time or now()
        logged_entries = self._remembered(routed)

        def attach_memory(turns: DataFrame, attempts: DataFrame) -> DataFrame:
            entries = stack([logged_entries, extract_entries(attempts)])
            return with_memory_size(
                with_memory(turns, entries, self.sessions), self.sessions
            )

        run_attempts = partial(self._attempt, run_time=run_time)
        memory_by_turn, attempts = run_conversations(
            routed, attach_memory, run_attempts, ATTEMPTS, lookahead
        )
        is_stored = coalesce(col("row_count") > 0, lit(False))
        return (
            self._finish(routed, attempts)
            .withColumn("stored", is_stored)
            .join(memory_by_turn, TURN_KEY)
        )

    def answer_to(self, session_id: int, turn: int) -> DataFrame:
        """Return one turn's result, preserving its query's column names, types and ordering."""
        matches_turn = (col("session_id") == session_id) & (col("turn") == turn)
        attempt = self.log.read().filter(matches_turn & col("ok")).first()
        if attempt is None:
            raise LookupError(f"Turn {turn} of session {session_id} has no answer")
        return self.runner.answer(attempt.answer_id)

    def answers(self) -> DataFrame:
        """Return all logged answer rows as text, keyed by session, turn and ``position``."""
        answered = self.log.read().filter("ok").select(*TURN_KEY, "answer_id")
        return answered.join(self.runner.answer_rows(), "answer_id").drop("answer_id")

    def single_values(self) -> DataFrame:
        """Return the ``single_value`` of each scalar answer, keyed by session and turn."""
        answered = self.log.read().filter("ok").select(*TURN_KEY, "answer_id")
        results = with_key_in(self.runner.results(), answered, ["answer_id"])
        return answered.join(single_values(self.runner, results), "answer_id").drop(
            "answer_id"
        )

    def _route(self, questions: DataFrame) -> DataFrame:
        catalog = self.tables.catalog() if self.catalog is None else self.catalog
        return materialize(route(questions, catalog))

    def _remembered(self, questions: DataFrame) -> DataFrame:
        """Return existing memory entries, excluding this service's entries for resubmitted turns."""
        retained_log = absent_from(self.log.read(), questions, TURN_KEY)
        return extract_entries(stack([self.past_log, retained_log]))

    def _finish(self, routed: DataFrame, attempts: DataFrame) -> DataFrame:
        """Log the attempts and return each question's outcome."""
        commit = self.log.revise(attempts)
        return _summarize_outcomes(
            routed, self.log.read_revision(*commit.outputs["revision"])
        )

    def _attempt(self, turns: DataFrame, run_time: datetime) -> DataFrame:
        """Attempt each question, try one repair per failure, and return the log rows."""
        attempts = [
            self._try(
                turns, 1, prompts.build_question_messages(self.runner.default_limit)
            )
        ]
        failed = attempts[0].filter(prompts.needs_repair())
        if not failed.isEmpty():
            attempts.append(self._try(failed, 2, prompts.build_repair_messages()))
        return (
            stack(attempts)
            .withColumns(
                {
                    "logged_at": timestamp_ntz_literal(run_time),
                    "country": col("country_code"),
                }
            )
            .select(*ATTEMPTS.names)
        )

    def _try(self, turns: DataFrame, attempt: int, messages: Column) -> DataFrame:
        requests = turns.select(
            *_REQUEST_COLUMNS, lit(attempt).alias("attempt"), messages
        )
        statements = self.translator.translate(requests).drop("outcome", "reply")
        succeeded = col("outcome").eqNullSafe("ok")
        error = when(
            ~succeeded, coalesce("error_message", "call_error", lit(NO_STATEMENT_ERROR))
        )
        results = self.runner.run(statements)
        return results.withColumns({"ok": succeeded, "error_message": error})


def _summarize_outcomes(routed: DataFrame, attempts: DataFrame) -> DataFrame:
    sql_attempts = attempts.filter(isnotnull("sql_text"))
    turn_stats = sql_attempts.groupBy(*TURN_KEY).agg(
        count("*").cast("int").alias("attempts"),
        max_by("sql_text", "attempt").alias("sql_text"),
        F.max("row_count").alias("row_count"),
    )
    outcome = (
        when(col("outcome") != "routed", col("outcome"))
        .when(isnull("attempts"), "no_sql")
        .when(isnull("row_count"), "failed")
        .when(col("attempts") == 1, "answered")
        .otherwise("repaired")
    )
    return routed.join(turn_stats, TURN_KEY, "left").select(
        *TURN_KEY,
        "table_name",
        outcome.alias("outcome"),
        zeroifnull("attempts").alias("attempts"),
        "sql_text",
        "row_count",
    )
