"""Test that the question service gives the same outcomes as processing questions sequentially.

All questions and model replies are synthetic.
"""

import re
import uuid
from collections import defaultdict
from itertools import pairwise
from operator import itemgetter
from pathlib import Path

import duckdb
import pytest

from registrail.elt.warehouse import Warehouse
from registrail.plans import answering
from registrail.plans.sql import load_sql
from registrail.questions.conversations import DEFAULT_LOOKAHEAD
from registrail.questions.models import ChatModel
from registrail.questions.service import QuestionService
from registrail.schemas import ATTEMPT_KEY, CURATED, QUESTIONS, SESSIONS, TURN_KEY
from tests.support import (
    assert_same_rows,
    to_multiset,
    connect_duckdb,
    create_df,
    run_sql,
    read_table_rows,
)


def count_result_rows(data_dir, table, sql_text):
    """Return a statement's DuckDB row count (capped at 50 without a LIMIT), or None if it fails."""
    with connect_duckdb(data_dir) as connection:
        connection.execute(
            f"CREATE VIEW {table} AS FROM businesses WHERE country = '{table[:2]}'"
        )
        try:
            count = len(connection.sql(sql_text).fetchall())
        except duckdb.Error:
            return None
    return count if "LIMIT" in sql_text else min(count, 50)


@pytest.fixture(scope="module")
def one_by_one(odd_dir):
    """Compute each question's expected outcome and conversation history sequentially."""
    replies = run_sql(odd_dir, load_sql("extract_sql")).to_pylist()
    statements = {
        itemgetter(*ATTEMPT_KEY)(reply): reply["sql_text"] for reply in replies
    }
    memory_sizes = defaultdict(lambda: 3)
    history = defaultdict(set)
    results = []
    for session in read_table_rows(odd_dir, "agent_sessions"):
        if re.fullmatch(r"[+-]?[0-9]+", (session["memory_size"] or "").strip()):
            memory_sizes[session["session_id"]] = max(int(session["memory_size"]), 0)
    for log_entry in read_table_rows(odd_dir, "query_log"):
        if log_entry["ok"] and log_entry["result_rows"]:
            history[log_entry["session_id"]].add(
                (log_entry["turn"], log_entry["attempt"])
            )
    questions = run_sql(odd_dir, load_sql("route_questions")).to_pylist()
    for question in sorted(questions, key=itemgetter(*TURN_KEY)):
        session, turn = question["session_id"], question["turn"]
        prior_turns = sorted((t for t, _ in history[session] if t < turn), reverse=True)
        is_routed = question["outcome"] == "routed"
        result = {**question, "attempts": 0, "sql_text": None, "row_count": None}
        result["outcome"] = "no_sql" if is_routed else question["outcome"]
        for attempt, success_outcome in ((1, "answered"), (2, "repaired")):
            sql_text = statements.get((session, turn, attempt))
            if not is_routed or sql_text is None or result["row_count"] is not None:
                break
            count = count_result_rows(odd_dir, question["table_name"], sql_text)
            result |= {"attempts": attempt, "sql_text": sql_text, "row_count": count}
            result["outcome"] = "failed" if count is None else success_outcome
        if result["row_count"]:
            history[session].add((turn, result["attempts"]))
        result["memory_turns"] = ",".join(
            map(str, reversed(prior_turns[: memory_sizes[session]]))
        )
        result["failed_sql"], result["repair_sql"] = (
            statements.get((session, turn, n)) for n in (1, 2)
        )
        results.append(result | {"stored": bool(result["row_count"])})
    return results


def test_parallel_answers_match_sequential_results(spark, odd_dir, one_by_one):
    assert len({result["outcome"] for result in one_by_one}) == 6
    assert_same_rows(answering.answer_questions(spark, odd_dir), one_by_one)


def test_conversations_with_lookahead_match_sequential_results(
    spark, odd_dir, one_by_one
):
    assert_same_rows(answering.follow_up_conversations(spark, odd_dir), one_by_one)


def test_only_failed_statements_are_repaired(spark, odd_dir, one_by_one):
    expected = [
        {**result, "repaired": result["outcome"] == "repaired"}
        for result in one_by_one
        if result["outcome"] in ("repaired", "failed")
    ]
    assert_same_rows(answering.repair_failed_sql(spark, odd_dir), expected)


def test_prompts_interpolate_values_verbatim(spark, odd_dir):
    prompts = answering.build_prompts(spark, odd_dir)
    expected = run_sql(odd_dir, load_sql("parts/prompt_values"))
    assert_same_rows(prompts.drop("system_message"), expected)
    value_columns = ("history_text", "schema_text", "table_name")
    assert (
        len(
            {wording(row, "system_message", value_columns) for row in prompts.collect()}
        )
        == 1
    )


def test_repair_prompts_interpolate_values_verbatim(spark, odd_dir):
    prompts = answering.repair_prompts(spark, odd_dir)
    expected = run_sql(odd_dir, load_sql("parts/repair_values"))
    assert_same_rows(prompts.drop("repair_prompt"), expected)
    value_columns = ("sql_text", "error_message", "schema_text", "table_name")
    assert (
        len({wording(row, "repair_prompt", value_columns) for row in prompts.collect()})
        == 1
    )


def wording(row, prompt_column, value_columns):
    """Return the prompt's template text with the interpolated values removed."""
    text = row[prompt_column]
    for name in value_columns:
        assert row[name] in text
        text = text.replace(row[name], "", 1)
    return text


def make_counting_model(calls_dir: Path) -> ChatModel:
    """Build a fake model that increments the last number in its history and logs each call to a file."""

    def chat(messages, temperature):
        assert temperature == 0
        (calls_dir / uuid.uuid4().hex).write_text(
            "\n".join(m["content"] for m in messages)
        )
        if len(messages) == 1:
            return "SELECT 100 AS n"
        if (
            messages[1]["content"] == "time out"
            and not (calls_dir.parent / "recovered").exists()
        ):
            raise TimeoutError("no reply")
        last_number = ["0", *re.findall(r'"n": "(\d+)"', messages[0]["content"])][-1]
        column = "typo" if messages[1]["content"] == "slip" else int(last_number) + 1
        return f"```sql\nSELECT {column} AS n FROM KE_DATA;\n```"

    calls_dir.mkdir()
    return ChatModel(lambda: chat, tasks=2)


@pytest.fixture
def service(spark, tmp_path):
    business_df = create_df(
        spark, [{"country": "KE", "registration_number": "A"}], CURATED
    )
    tables = Warehouse(spark, str(tmp_path / "tables")).countries.publish(business_df)
    no_memory_session_df = create_df(
        spark, [{"session_id": 2, "memory_size": "0"}], SESSIONS
    )
    model = make_counting_model(tmp_path / "calls")
    return QuestionService(
        str(tmp_path / "service"), model, tables, sessions=no_memory_session_df
    )


def create_questions_df(spark, *sessions):
    rows = [
        {
            "session_id": session_id,
            "turn": turn,
            "country_input": "ke",
            "question": question,
        }
        for session_id, questions in enumerate(sessions, start=1)
        for turn, question in enumerate(questions, start=1)
    ]
    return create_df(spark, rows, QUESTIONS)


@pytest.mark.parametrize("lookahead", [1, DEFAULT_LOOKAHEAD])
def test_follow_up_prompts_include_previous_answers(
    spark, service, tmp_path, lookahead
):
    service.converse(
        create_questions_df(spark, ["slip", "more", "more"], ["more"] * 2),
        None,
        lookahead,
    )
    answers = {
        (row.session_id, row.turn): row.cells[0] for row in service.answers().collect()
    }
    assert answers == {
        (1, 1): "100",
        (1, 2): "101",
        (1, 3): "102",
        (2, 1): "1",
        (2, 2): "1",
    }
    assert service.log.read().count() == 6
    prompts = [call_file.read_text() for call_file in (tmp_path / "calls").iterdir()]
    assert any(
        "User Question: slip\nSQL Used: SELECT 100 AS n\n" in prompt
        for prompt in prompts
    )
    assert any(
        "SELECT typo" in prompt and "UNRESOLVED_COLUMN" in prompt for prompt in prompts
    )
    assert len(prompts) == 6


def count_jobs_per_pass(spark, service, questions, lookahead):
    """Return the number of Spark jobs run between the starts of consecutive conversation passes."""
    original_attempt = service._attempt
    job_totals = []

    def attempt_with_job_count(*args, **kwargs):
        job_totals.append(spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs())
        return original_attempt(*args, **kwargs)

    service._attempt = attempt_with_job_count
    service.converse(questions, None, lookahead)
    return [current - previous for previous, current in pairwise(job_totals)]


def test_jobs_per_pass_stay_bounded_as_conversation_grows(spark, service, tmp_path):
    job_counts = count_jobs_per_pass(
        spark, service, create_questions_df(spark, ["more"] * 7), lookahead=3
    )
    assert len(job_counts) == 6 and max(job_counts) <= 45
    assert service.answer_to(1, 7).collect() == [(7,)]
    assert len(list((tmp_path / "calls").iterdir())) <= 3 * 7


def test_long_conversation_of_independent_questions_takes_few_passes(spark, service):
    def chat(messages, temperature):
        return f"SELECT {int(messages[1]['content']) % 3} FROM KE_DATA"

    service.translator.model = ChatModel(lambda: chat, tasks=2)
    questions = create_questions_df(spark, map(str, range(300)))
    assert len(count_jobs_per_pass(spark, service, questions, DEFAULT_LOOKAHEAD)) < 5
    assert service.log.read().filter("ok").count() == 300


def test_pass_count_does_not_grow_with_conversation_length(spark, service):
    service.translator.model = ChatModel(
        lambda: lambda messages, temperature: "SELECT 1", tasks=2
    )
    original_attempt, passes = service._attempt, []

    def attempt_with_pass_limit(*args, **kwargs):
        passes.append(None)
        assert len(passes) <= 2
        return original_attempt(*args, **kwargs)

    service._attempt = attempt_with_pass_limit
    turns = service.converse(
        create_questions_df(spark, map(str, range(1500)))
    ).collect()
    history_by_turn = {row.turn: row.memory_turns for row in turns}
    assert history_by_turn == {
        turn: list(range(max(1, turn - 3), turn)) for turn in range(1, 1501)
    }


def test_batch_rerun_with_same_path_makes_no_model_calls(spark, odd_dir, tmp_path):
    model = make_counting_model(tmp_path / "calls")
    path = str(tmp_path / "replies")
    first_run_df = answering.generate_sql_batch(spark, odd_dir, model, path)
    call_files = set((tmp_path / "calls").iterdir())
    assert_same_rows(
        answering.generate_sql_batch(spark, odd_dir, model, path), first_run_df
    )
    assert call_files and set((tmp_path / "calls").iterdir()) == call_files


def test_live_answers_record_sql_generator(spark, odd_dir):
    chat_model = ChatModel(lambda: lambda messages, temperature: "SELECT 1")
    for model, expected_name in (
        (chat_model, "ChatModel"),
        (None, "StatementSuggester"),
    ):
        answers = answering.answer_questions_live(spark, odd_dir, model)
        assert to_multiset(answers, ["proposed_by"]).keys() == {(expected_name,)}


def test_model_deduplicates_prompts_and_retries_failed_calls(spark, tmp_path):
    def chat(messages, temperature):
        prompt = messages[0]["content"]
        (tmp_path / f"{prompt}-{uuid.uuid4().hex}").touch()
        if prompt == "down" or (
            prompt == "busy" and len(list(tmp_path.glob("busy-*"))) < 3
        ):
            raise ConnectionError(prompt)
        return None if prompt == "silent" else prompt

    requests = spark.range(50).selectExpr(
        "explode(array('fine', 'busy', 'down', 'silent')) AS content",
        "0D AS temperature",
    )
    model = ChatModel(lambda: chat, tasks=1, calls_per_task=4, pauses=[0, 0])
    replies = model.complete(
        requests.selectExpr("*", "array(struct(content)) AS messages")
    )
    assert to_multiset(replies, ["reply", "call_error"]) == {
        ("fine", None): 50,
        ("busy", None): 50,
        (None, "ConnectionError: down"): 50,
        (None, "No text came back"): 50,
    }
    assert len(list(tmp_path.iterdir())) == 1 + 3 + 3 + 1


def test_rerun_repeats_no_model_calls_unless_retry_failed_is_set(
    spark, service, tmp_path
):
    def answer_and_count_calls():
        outcomes = to_multiset(
            service.answer(create_questions_df(spark, ["more"], ["time out"])),
            ["outcome"],
        )
        return {outcome for (outcome,) in outcomes}, len(
            list((tmp_path / "calls").iterdir())
        )

    assert answer_and_count_calls() == ({"answered", "no_sql"}, 2)
    assert (
        service.log.read().filter("NOT ok").first().error_message
        == "TimeoutError: no reply"
    )
    (tmp_path / "recovered").touch()
    assert answer_and_count_calls() == ({"answered", "no_sql"}, 2)
    service.translator.retry_failed = True
    assert answer_and_count_calls() == ({"answered"}, 3)
    assert service.log.read().count() == 2
