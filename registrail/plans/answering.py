"""Queries that run the question service, as individual steps or end to end."""

from __future__ import annotations

from collections.abc import Sequence
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count_distinct, lit, size, to_json

from registrail.elt import hops
from registrail.elt.widening import add_columns
from registrail.functions.statements import (
    country_code,
    extract_statement,
    is_country_table,
    table_name_if_valid,
    country_table_name,
)
from registrail.functions.text import format_template
from registrail.learning.suggestions import StatementSuggester
from registrail.plans.common import (
    RUN_TIME,
    load_exported_warehouse,
    create_warehouse,
    load_stage,
)
from registrail.questions import memory, prompts
from registrail.questions.answers import compare_statements, read_typed_cells
from registrail.questions.execution import StatementRunner
from registrail.questions.guard import validate_logged_statements
from registrail.questions.models import ChatModel, Model, RecordedModel, CachedModel
from registrail.questions.routing import describe_tables, filter_routed, route
from registrail.questions.service import QuestionService
from registrail.reports.usage import find_reusable_statements
from registrail.schemas import ATTEMPT_KEY, BUSINESS_KEY, TEXT, TURN_KEY, Field
from registrail.sources.countries import CountryTables
from registrail.sources.datasets import load, get_table_path
from registrail.sources.scratch import materialize, new_folder
from registrail.sources.tables import Table

# Spark config key for the function that connects to a live model, as "package.module:function".
CHAT_SETTING = "spark.registrail.chat"
EXAMPLE_STATEMENT = (
    "SELECT registration_number, registration_date FROM {table} "
    "WHERE registration_date > '2020-01-01' ORDER BY registration_date, registration_number"
)
ADDITIONAL_FIELDS = (
    Field("town", "$.address.town", TEXT),
    Field("tax_status", "$.tax_status", TEXT),
)


def route_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each question's country code and resolve it to a table."""
    return _load_routed_questions(spark, data_dir).select(
        *TURN_KEY, "country_code", "table_name", "outcome"
    )


def normalize_country_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and validate each distinct user-entered country code, and count its questions."""
    grouped_by_input = load(spark, data_dir, "questions").groupBy("country_input")
    code = country_code("country_input")
    return grouped_by_input.agg(
        code.alias("country_code"),
        table_name_if_valid(code).isNotNull().alias("is_valid"),
        table_name_if_valid(code).alias("table_name"),
        count_distinct(*TURN_KEY).alias("questions"),
    )


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each table's schema as the text used in prompts."""
    return describe_tables(load(spark, data_dir, "table_columns"))


def extract_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the SQL statement from each model reply, stripping code fences and prose."""
    replies_df = load(spark, data_dir, "model_replies")
    return replies_df.select(
        *ATTEMPT_KEY, extract_statement("reply").alias("sql_text")
    ).distinct()


def result_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each result in conversation memory to its first five rows."""
    return memory.build_result_previews(load(spark, data_dir, "query_log"))


def rolling_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the earlier queries held in conversation memory at each logged turn."""
    log_df = load(spark, data_dir, "query_log")
    entries_df = log_df.filter(memory.is_remembered()).select(*ATTEMPT_KEY)
    sessions_df = load(spark, data_dir, "agent_sessions")
    return memory.lookup_turn_memory(
        log_df.select(*TURN_KEY), entries_df, sessions_df
    ).select(
        *TURN_KEY,
        "slot",
        col("entry.turn").alias("remembered_turn"),
        col("entry.attempt").alias("remembered_attempt"),
    )


def memory_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the conversation history text for each pending question's prompt."""
    turns = load(spark, data_dir, "questions").select(*TURN_KEY)
    return _with_history(spark, data_dir, turns).select(
        *TURN_KEY,
        size("memory_turns").alias("entries"),
        col("history_text").alias("context"),
    )


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the system and user messages for each pending question routed to a table."""
    return _with_history(
        spark, data_dir, filter_routed(_load_routed_questions(spark, data_dir))
    ).select(
        *TURN_KEY,
        "table_name",
        "schema_text",
        "history_text",
        prompts.system_message().alias("system_message"),
        prompts.user_message().alias("user_message"),
    )


def repair_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one repair request for each logged statement that failed on its first attempt."""
    log_df = load(spark, data_dir, "query_log")
    catalog_df = load(spark, data_dir, "table_columns")
    return prompts.build_repair_requests(log_df, catalog_df)


def generate_sql_batch(
    spark: SparkSession,
    data_dir: str,
    model: Model | None = None,
    path: str | None = None,
) -> DataFrame:
    """Generate a model reply and SQL statement for each routed question, without executing it.

    Replies are cached under ``path``, so calls with the same path do not repeat model requests.
    """
    requests_df = (
        filter_routed(_load_routed_questions(spark, data_dir))
        .withColumn("history_text", lit(""))
        .select(
            *TURN_KEY,
            lit(1).alias("attempt"),
            "table_name",
            prompts.build_question_messages(),
        )
    )
    cached_model = CachedModel(
        spark, model or _load_recorded_model(spark, data_dir), path or new_folder(spark)
    )
    return cached_model.translate(requests_df).select(
        *TURN_KEY, "table_name", "outcome", "reply", "sql_text", "call_error"
    )


def guard_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each logged statement is a single read-only query on its country's table."""
    return validate_logged_statements(load(spark, data_dir, "query_log"))


def run_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each logged statement against current data and return its result size or error."""
    runner = StatementRunner(_create_country_tables(spark, data_dir), new_folder(spark))
    return runner.run(_load_logged_statements(spark, data_dir)).select(
        "country", "sql_text", "outcome", "row_count", "column_count", "error_message"
    )


def typed_answers(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Run each logged statement and return every result cell with its position, name and type.

    Results are stored under ``path``, where ``StatementRunner.answer`` can read each as a table.
    """
    runner = StatementRunner(
        _create_country_tables(spark, data_dir), path or new_folder(spark)
    )
    results_df = materialize(runner.run(_load_logged_statements(spark, data_dir)))
    statements_df = results_df.select("answer_id", "country", "sql_text")
    return statements_df.join(read_typed_cells(runner, results_df), "answer_id").drop(
        "answer_id"
    )


def add_curated_columns(
    spark: SparkSession, data_dir: str, fields: Sequence[Field] = ADDITIONAL_FIELDS
) -> DataFrame:
    """Add document fields as curated columns and count each country's businesses grouped by them.

    ``schema_text`` is the updated table schema used in subsequent prompts.
    """
    warehouse = create_warehouse(spark)
    warehouse.raw.adopt(get_table_path(data_dir, "raw_documents"))
    warehouse.curated.adopt(get_table_path(data_dir, "businesses"))
    add_columns(warehouse, fields)

    table_name = col("table_name")
    columns_sql = ", ".join(f"`{field.name}`" for field in fields)
    tables_df = describe_tables(
        warehouse.countries.catalog().filter(is_country_table(table_name))
    )
    count_sql = format_template(
        f"SELECT {columns_sql}, COUNT(*) AS n FROM {{table}} GROUP BY {columns_sql}",
        table=table_name,
    )
    runner = StatementRunner(warehouse.countries, new_folder(spark), default_limit=None)
    results_df = runner.run(materialize(tables_df.withColumn("sql_text", count_sql)))
    cells = col("cells")
    return results_df.join(
        runner.answer_rows().select("answer_id", cells), "answer_id"
    ).select(
        "table_name",
        "schema_text",
        *[
            cells[index].cast(field.type).alias(field.name)
            for index, field in enumerate(fields)
        ],
        cells[len(fields)].cast("bigint").alias("n"),
    )


def default_limit(
    spark: SparkSession,
    data_dir: str,
    statement: str = EXAMPLE_STATEMENT,
    limit: int = prompts.DEFAULT_LIMIT,
) -> DataFrame:
    """Run a statement against each country's ``{table}``, applying the default row limit."""
    countries_df = load(spark, data_dir, "businesses").select(
        country_table_name("country").alias("table_name")
    )
    sql_text = format_template(statement, table=col("table_name"))
    runner = StatementRunner(
        _create_country_tables(spark, data_dir), new_folder(spark), limit
    )
    results_df = runner.run(countries_df.distinct().withColumn("sql_text", sql_text))
    return results_df.join(runner.answer_rows(), "answer_id").select(
        "table_name", "position", to_json("cells").alias("cells")
    )


def answer_questions(
    spark: SparkSession,
    data_dir: str,
    model: Model | None = None,
    path: str | None = None,
) -> DataFrame:
    """Answer the pending questions and return the outcome of each.

    Replays recorded replies if no model is given. Replies, results and the log are stored under
    ``path``.
    """
    service = _create_service(
        spark, data_dir, model or _load_recorded_model(spark, data_dir), path
    )
    return service.answer(load(spark, data_dir, "questions"), RUN_TIME)


def answer_after_refresh(
    spark: SparkSession,
    data_dir: str,
    model: Model | None = None,
    path: str | None = None,
) -> DataFrame:
    """Answer the pending questions before (phase 1) and after (phase 2) a warehouse refresh.

    Both phases use the same service, which reads the curated table directly, so nothing is
    republished in between. Scalar results (a count, date or string) appear in ``single_value``.
    """
    warehouse = load_exported_warehouse(spark, data_dir)
    questions_df = load(spark, data_dir, "questions")
    model = model or _load_recorded_model(spark, data_dir)
    service = _create_service(spark, data_dir, model, path, warehouse.countries)

    def run_phase(phase: int) -> DataFrame:
        outcomes_df = service.answer(questions_df, RUN_TIME).drop("attempts")
        results_df = outcomes_df.join(service.single_values(), TURN_KEY, "left")
        return results_df.select(lit(phase).alias("phase"), "*")

    before_df = run_phase(1)
    hops.refresh(warehouse, load_stage(spark, data_dir), RUN_TIME)
    return before_df.unionByName(run_phase(2))


def model_agreement(
    spark: SparkSession,
    data_dir: str,
    model: Model | None = None,
    path: str | None = None,
) -> DataFrame:
    """Compare the results of model-generated and previously successful SQL for the same questions.

    Only questions with a previously successful statement are sent to the model. Full result sets
    are compared: LIMIT is applied only with an ORDER BY, since it is otherwise non-deterministic.
    """
    questions_df = load(spark, data_dir, "questions")
    reusable_df = find_reusable_statements(
        questions_df, load(spark, data_dir, "query_log")
    )
    reference_df = materialize(
        reusable_df.select(*TURN_KEY, col("sql_text").alias("known_sql")).dropna()
    )
    service = _create_service(
        spark, data_dir, model or _load_recorded_model(spark, data_dir), path
    )
    outcomes_df = service.answer(
        questions_df.join(reference_df, TURN_KEY, "left_semi"), RUN_TIME
    )
    generated_df = outcomes_df.filter(
        ~col("outcome").isin("invalid_code", "unknown_table")
    ).select(*TURN_KEY, "table_name", col("sql_text").alias("model_sql"))
    runner = StatementRunner(
        service.tables, new_folder(spark), None, lift_arbitrary_limits=True
    )
    pairs_df = materialize(reference_df.join(generated_df, TURN_KEY))
    return compare_statements(runner, pairs_df).drop("table_name")


def repair_failed_sql(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Return the single repair attempt for each pending question whose first statement fails."""
    service = _create_service(
        spark, data_dir, model or _load_recorded_model(spark, data_dir)
    )
    service.answer(load(spark, data_dir, "questions"), RUN_TIME)
    log_df = service.log.read()
    failed_df = log_df.filter(prompts.needs_repair()).select(
        *TURN_KEY, col("sql_text").alias("failed_sql")
    )
    repairs_df = log_df.filter(col("attempt") == 2).select(
        *TURN_KEY,
        col("sql_text").alias("repair_sql"),
        col("ok").alias("repaired"),
        "row_count",
    )
    return failed_df.join(repairs_df, TURN_KEY)


def follow_up_conversations(
    spark: SparkSession,
    data_dir: str,
    model: Model | None = None,
    path: str | None = None,
) -> DataFrame:
    """Run all conversations to completion and list the turns in memory for each question."""
    service = _create_service(
        spark, data_dir, model or _load_recorded_model(spark, data_dir), path
    )
    turns = service.converse(load(spark, data_dir, "questions"), RUN_TIME)
    memory_turns_csv = array_join(col("memory_turns").cast("array<string>"), ",")
    return turns.select(
        *TURN_KEY, "outcome", "stored", memory_turns_csv.alias("memory_turns")
    )


def answer_questions_live(
    spark: SparkSession,
    data_dir: str,
    model: Model | None = None,
    path: str | None = None,
) -> DataFrame:
    """Answer the pending questions using a live model.

    Returns one row per question and result row, or a single row for a question with no results.

    Uses ``model`` if given, otherwise the model configured in ``spark.registrail.chat``. If neither
    is set, no language model is called and statements are suggested from successful logged queries.
    ``proposed_by`` holds the model's class name: ChatModel, StatementSuggester or a custom class.
    """
    chat_factory_name = spark.conf.get(CHAT_SETTING, None)
    if model is None and chat_factory_name:
        model = ChatModel(resolve_name(chat_factory_name))
    if model is None:
        log_df = load(spark, data_dir, "query_log")
        model = StatementSuggester(spark, new_folder(spark)).train(log_df)
    service = _create_service(spark, data_dir, model, path)
    outcomes_df = service.answer(load(spark, data_dir, "questions"))
    return outcomes_df.join(service.answers(), TURN_KEY, "left").select(
        *outcomes_df.columns,
        lit(type(model).__name__).alias("proposed_by"),
        "position",
        to_json("column_names").alias("column_names"),
        to_json("cells").alias("cells"),
    )


def _load_routed_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return route(
        load(spark, data_dir, "questions"), load(spark, data_dir, "table_columns")
    )


def _load_logged_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    statements_df = (
        load(spark, data_dir, "query_log").select("country", "sql_text").dropna()
    )
    return statements_df.distinct().withColumn(
        "table_name", country_table_name("country")
    )


def _with_history(spark: SparkSession, data_dir: str, turns: DataFrame) -> DataFrame:
    entries_df = memory.extract_entries(load(spark, data_dir, "query_log"))
    return memory.with_history(
        turns, entries_df, load(spark, data_dir, "agent_sessions")
    )


def _load_recorded_model(spark: SparkSession, data_dir: str) -> RecordedModel:
    return RecordedModel(load(spark, data_dir, "model_replies"))


def _create_country_tables(spark: SparkSession, data_dir: str) -> CountryTables:
    """Create per-country views over the businesses dataset in place, using its full schema."""
    path = get_table_path(data_dir, "businesses")
    businesses = Table(
        spark, new_folder(spark), spark.read.parquet(path).schema, BUSINESS_KEY
    )
    businesses.adopt(path)
    return CountryTables(businesses)


def _create_service(
    spark: SparkSession,
    data_dir: str,
    model: Model,
    path: str | None = None,
    tables: CountryTables | None = None,
) -> QuestionService:
    return QuestionService(
        path or new_folder(spark),
        model,
        tables or _create_country_tables(spark, data_dir),
        catalog=load(spark, data_dir, "table_columns"),
        sessions=load(spark, data_dir, "agent_sessions"),
        past_log=load(spark, data_dir, "query_log"),
    )
