"""Usage reports built from the question service's query log. Duplicate attempts count once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from registrail.functions.statements import (
    country_code,
    normalize_error,
    normalize_question,
    normalize_statement,
)
from registrail.functions.text import null_to_empty
from registrail.operators.keyed import stack
from registrail.operators.ordered import previous_non_null, scan, running_sum
from registrail.questions.prompts import needs_repair
from registrail.schemas import ATTEMPT_KEY, TURN_KEY


def count_daily_outcomes(query_log: DataFrame) -> DataFrame:
    """Count turns per country and day by outcome: answered, no SQL, repaired or failed."""
    attempt = struct(
        "country",
        "logged_at",
        "ok",
        isnull("sql_text").alias("lacks_sql"),
        "elapsed_ms",
    )
    turns = query_log.groupBy(*TURN_KEY).agg(
        F.max(when(col("attempt") == 1, attempt)).alias("first"),
        F.max(when(col("attempt") == 2, attempt)).alias("second"),
    )
    outcome = (
        when(col("first.ok"), "answered")
        .when(col("first.lacks_sql"), "no_sql")
        .when(col("second.ok"), "repaired")
        .otherwise("failed")
    )
    counts = {
        n: count_if(outcome == n) for n in ("answered", "no_sql", "repaired", "failed")
    }
    repair_rate = try_divide(counts["repaired"], counts["repaired"] + counts["failed"])
    elapsed_ms = zeroifnull("first.elapsed_ms") + zeroifnull("second.elapsed_ms")
    return (
        turns.filter(isnotnull("first"))
        .groupBy("first.country", to_date("first.logged_at").alias("asked_day"))
        .agg(
            F.count("*").alias("turns"),
            *[count.alias(name) for name, count in counts.items()],
            repair_rate.alias("repair_rate"),
            F.sum(elapsed_ms).alias("elapsed_ms"),
        )
    )


def summarize_statement_patterns(query_log: DataFrame) -> DataFrame:
    """Aggregate usage and failures per SQL statement pattern, ignoring literals and country."""
    return (
        query_log.filter(isnotnull("sql_text"))
        .select(*ATTEMPT_KEY, "sql_text", "ok", "elapsed_ms")
        .distinct()
        .groupBy(normalize_statement("sql_text").alias("shape"))
        .agg(
            F.count("*").alias("attempts"),
            count_if(~col("ok")).alias("failures"),
            count_distinct("session_id").alias("sessions"),
            avg("elapsed_ms").alias("mean_elapsed_ms"),
        )
    )


def summarize_failure_causes(query_log: DataFrame) -> DataFrame:
    """Count first-attempt failures per normalized error, and how many the single repair fixed."""
    is_repair = col("attempt") == 2
    turns = (
        query_log.filter(needs_repair() | (is_repair & col("ok")))
        .groupBy(*TURN_KEY)
        .agg(
            F.max(when(~is_repair, null_to_empty("error_message"))).alias(
                "error_message"
            ),
            bool_or(is_repair).alias("is_repaired"),
        )
    )
    return (
        turns.filter(isnotnull("error_message"))
        .groupBy(normalize_error("error_message").alias("cause"))
        .agg(
            F.count("*").alias("failures"),
            count_if("is_repaired").alias("repaired"),
            (count_if("is_repaired") / F.count("*")).alias("repair_rate"),
            F.min("error_message").alias("example"),
        )
    )


def find_reusable_statements(questions: DataFrame, query_log: DataFrame) -> DataFrame:
    """For each question, find the latest statement that previously answered it in that country.

    Questions and answers are unioned into one timeline per normalized question, which avoids
    joining a frequently asked question to all of its earlier answers.
    """
    normalized_question = normalize_question("question").alias("wording")
    question_events = questions.select(
        *TURN_KEY,
        country_code("country_input").alias("country"),
        normalized_question,
        col("asked_at").alias("time"),
        lit(False).alias("is_answer"),
    )
    answer_events = query_log.filter("ok").select(
        *ATTEMPT_KEY,
        "country",
        normalized_question,
        col("logged_at").alias("time"),
        lit(True).alias("is_answer"),
        "sql_text",
    )
    events = stack([question_events, answer_events.dropna()])
    timeline = scan(
        events.distinct(),
        ["wording", "country"],
        ["time", "is_answer", *ATTEMPT_KEY],
        like=events,
        candidates=running_sum(col("is_answer").cast("bigint")),
        latest=previous_non_null(when(col("is_answer"), struct("sql_text", "time"))),
    )
    return timeline.filter(~col("is_answer")).select(
        *TURN_KEY,
        "candidates",
        "latest.sql_text",
        col("latest.time").alias("answered_at"),
    )
