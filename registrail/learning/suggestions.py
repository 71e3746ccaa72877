"""Suggest SQL for a question from previously successful statements, without calling an LLM."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, isnotnull, replace, when, xxhash64
from pyspark.sql.types import DoubleType

from registrail.functions.statements import country_table_name
from registrail.learning.phrases import (
    select_best_rules,
    score_phrase_labels,
    with_label,
)
from registrail.schemas import ATTEMPT_KEY, TEXT, columns
from registrail.sources.scratch import materialize
from registrail.sources.tables import Table


def get_successful_attempts(query_log: DataFrame) -> DataFrame:
    """Return the distinct logged attempts whose statement executed successfully."""
    successful = query_log.filter(col("ok") & isnotnull("sql_text"))
    return successful.select(
        *ATTEMPT_KEY, "logged_at", "country", "question", "sql_text"
    ).distinct()


class StatementSuggester:
    """Map questions to SQL statements using phrase rules stored under ``path``.

    Phrase statistics are shared across countries, but each country is only offered statements that
    succeeded on its own table. Can also be used in place of the model in a ``QuestionService``.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = columns(
            table_name=TEXT, phrase=TEXT, label=TEXT, confidence=DoubleType()
        )
        self.rules = Table(spark, path, schema, ["table_name", "phrase"])

    def train(self, query_log: DataFrame) -> StatementSuggester:
        """Train on the successful attempts in a query log, and save the rules."""
        examples = materialize(
            get_successful_attempts(query_log).select(
                "question",
                "sql_text",
                country_table_name("country").alias("table_name"),
                xxhash64(replace("sql_text", country_table_name("country"))).alias(
                    "label"
                ),
            )
        )
        candidates = examples.select("table_name", "label", "sql_text").distinct()
        scores = (
            score_phrase_labels(examples, "question")
            .join(candidates, "label")
            .select(
                "table_name", "phrase", col("sql_text").alias("label"), "confidence"
            )
        )
        self.rules.replace(select_best_rules(scores, ["table_name"]))
        return self

    def suggest(self, questions: DataFrame) -> DataFrame:
        """Add ``suggested_sql`` to rows with a question and a table; null if the table has no rules."""
        labeled = with_label(questions, "question", self.rules.read(), ["table_name"])
        return labeled.select(*questions.columns, col("label").alias("suggested_sql"))

    def complete(self, requests: DataFrame) -> DataFrame:
        """Answer completion requests. Repairs and questions with no known words get a ``call_error``."""
        question = get(
            F.filter("messages", lambda message: message.role == "user"), 0
        ).content
        labeled = with_label(
            requests.withColumn("_asked", question),
            "_asked",
            self.rules.read(),
            ["table_name"],
        )
        reply = when(col("phrase") != "", col("label"))
        return labeled.select(
            *requests.columns,
            reply.alias("reply"),
            when(reply.isNull(), "Nothing like this was answered before").alias(
                "call_error"
            ),
        )
