"""Analytics and machine learning queries over businesses and user questions.

Queries that train a model save it under ``path``, from which the model class can reload it.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from registrail.functions.statements import country_table_name
from registrail.functions.times import timestamp_ntz_literal
from registrail.learning.business_types import BusinessTypeModel
from registrail.learning.failures import FailureModel, get_first_attempts
from registrail.learning.suggestions import StatementSuggester, get_successful_attempts
from registrail.learning.topics import summarize_topics
from registrail.plans.common import RUN_TIME, create_warehouse
from registrail.questions.prompts import DEFAULT_LIMIT
from registrail.reports import register, usage
from registrail.schemas import ATTEMPT_KEY, BUSINESS_KEY, TURN_KEY
from registrail.sources.datasets import load, get_table_path
from registrail.sources.scratch import new_folder

# Default train/test split timestamps: models train on earlier rows and are evaluated on the rest.
LOG_SPLIT = datetime(2024, 2, 15)
REGISTER_SPLIT = datetime(2024, 1, 11)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full curated table through the qualified name exposed to SQL users."""
    warehouse = create_warehouse(spark)
    warehouse.curated.adopt(get_table_path(data_dir, "businesses"))
    return spark.table(warehouse.register_views()["curated"])


def filter_registered_after(
    spark: SparkSession, data_dir: str, day: date | str = "2020-01-01"
) -> DataFrame:
    """Return businesses registered after ``day``, across all countries."""
    return register.registered_after(load(spark, data_dir, "businesses"), day)


def filter_updated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return businesses that have been updated since they were inserted."""
    return register.updated_rows(load(spark, data_dir, "businesses"))


def newest_registrations(
    spark: SparkSession,
    data_dir: str,
    through: date = RUN_TIME.date(),
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the most recently registered businesses in each country."""
    return register.newest_registrations(
        load(spark, data_dir, "businesses"), through, limit
    )


def registrations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new registrations by country and month."""
    return register.count_registrations_by_month(load(spark, data_dir, "businesses"))


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count businesses by country, legal form and status, with subtotals and verification rate."""
    return register.compute_status_breakdown(load(spark, data_dir, "businesses"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count businesses by status transition and day."""
    return register.count_status_transitions(load(spark, data_dir, "business_changes"))


def field_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-field change rates in the curated table to help choose which fields to track."""
    return register.compute_field_change_rates(
        load(spark, data_dir, "business_changes")
    )


def linked_business_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of businesses connected by shared email addresses or phone numbers."""
    return register.find_linked_groups(load(spark, data_dir, "businesses"))


def turn_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count questions by day, country and outcome: first-attempt success, repaired or failed."""
    return usage.count_daily_outcomes(load(spark, data_dir, "query_log"))


def statement_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often each SQL statement pattern is generated and how often it fails."""
    return usage.summarize_statement_patterns(load(spark, data_dir, "query_log"))


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize generated SQL failures by error type, including how often the repair succeeds."""
    return usage.summarize_failure_causes(load(spark, data_dir, "query_log"))


def reusable_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each pending question to a statement that previously answered the same question."""
    questions_df = load(spark, data_dir, "questions")
    log_df = load(spark, data_dir, "query_log")
    return usage.find_reusable_statements(questions_df, log_df)


def question_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster logged questions by topic and report the missing columns for each topic."""
    return summarize_topics(load(spark, data_dir, "query_log"))


def predict_question_failure(
    spark: SparkSession,
    data_dir: str,
    split: datetime = LOG_SPLIT,
    path: str | None = None,
) -> DataFrame:
    """Train on questions logged before ``split`` and predict the failure risk of the rest."""
    attempts_df = get_first_attempts(load(spark, data_dir, "query_log"))
    is_train = _is_before("logged_at", split)
    model = FailureModel(spark, path or new_folder(spark)).train(
        attempts_df.filter(is_train)
    )
    return model.score(attempts_df.filter(~is_train)).select(
        *TURN_KEY, "failed", "risk"
    )


def suggest_sql_from_history(
    spark: SparkSession,
    data_dir: str,
    split: datetime = LOG_SPLIT,
    path: str | None = None,
) -> DataFrame:
    """Train on successful queries before ``split``; return suggested and actual SQL for the rest."""
    log_df = load(spark, data_dir, "query_log")
    is_train = _is_before("logged_at", split)
    suggester = StatementSuggester(spark, path or new_folder(spark)).train(
        log_df.filter(is_train)
    )
    test_df = get_successful_attempts(log_df.filter(~is_train)).withColumn(
        "table_name", country_table_name("country")
    )
    return suggester.suggest(test_df).select(
        *ATTEMPT_KEY, col("sql_text").alias("actual_sql"), "suggested_sql"
    )


def infer_business_type(
    spark: SparkSession,
    data_dir: str,
    split: datetime = REGISTER_SPLIT,
    path: str | None = None,
) -> DataFrame:
    """Predict the legal form of newer or unlabeled businesses from their names.

    The model is trained on labeled businesses inserted before ``split``.
    """
    named_df = load(spark, data_dir, "businesses").filter(isnotnull("name"))
    is_train = isnotnull("business_type_slug") & _is_before("inserted_at", split)
    model = BusinessTypeModel(spark, path or new_folder(spark)).train(
        named_df.filter(is_train)
    )
    return model.predict(
        named_df.filter(~is_train).select(*BUSINESS_KEY, "name", "business_type_slug")
    )


def _is_before(time_column: str, split: datetime) -> Column:
    return isnotnull(time_column) & (col(time_column) < timestamp_ntz_literal(split))
