"""Group logged questions into topics by intent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    regexp_extract_all,
    struct,
)

from registrail.functions.statements import normalize_question, normalize_statement
from registrail.functions.text import null_to_empty
from registrail.learning.phrases import (
    select_best_rules,
    score_phrase_labels,
    with_label,
)
from registrail.operators.keyed import latest_per_key
from registrail.schemas import CURATED, TURN_KEY
from registrail.sources.scratch import materialize

# Matches an unqualified column name in the SELECT list of a normalized statement.
SELECTED_COLUMN_PATTERN = r"(?:(?<=select )|(?<=, ))[a-z_]\w*(?=,| from )"


def with_topics(query_log: DataFrame) -> DataFrame:
    """Return one row per logged turn that has a question, with its ``wording`` and ``topic``.

    Paraphrases share few words but produce similar SQL. Phrases are therefore mapped to normalized
    statements, and each question is assigned the topic of its most predictive phrase, regardless of
    its own outcome. The normalized statement is the topic name; the empty topic covers messages
    that produce no SQL. The number of topics is determined by the data.
    """
    attempts = query_log.select(
        *TURN_KEY,
        "attempt",
        "ok",
        "sql_text",
        normalize_question("question").alias("wording"),
    ).filter(isnotnull("wording"))
    turns = materialize(
        latest_per_key(attempts, TURN_KEY, ["ok", -col("attempt")]).select(
            *TURN_KEY,
            "wording",
            "ok",
            null_to_empty(normalize_statement("sql_text")).alias("label"),
        )
    )
    rules = materialize(select_best_rules(score_phrase_labels(turns, "wording")))
    return with_label(turns.drop("label"), "wording", rules).withColumnRenamed(
        "label", "topic"
    )


def summarize_topics(query_log: DataFrame) -> DataFrame:
    """Report each topic's question count, unanswered rate and columns not in the curated schema."""
    wording_counts = (
        with_topics(query_log)
        .groupBy("topic", "wording")
        .agg(count("*").alias("asked"), count_if(~col("ok")).alias("unanswered"))
    )
    selected_columns = regexp_extract_all("topic", lit(SELECTED_COLUMN_PATTERN), 0)
    return wording_counts.groupBy("topic").agg(
        F.max(struct("asked", "wording"))["wording"].alias("typical_question"),
        F.sum("asked").alias("questions"),
        count("*").alias("wordings"),
        (F.sum("unanswered") / F.sum("asked")).alias("unanswered_share"),
        array_join(array_except(selected_columns, lit(CURATED.names)), ",").alias(
            "missing_columns"
        ),
    )
