"""End-to-end CLI tests using synthetic input files and a stub chat model."""

from datetime import datetime
from os.path import relpath

import pytest

from registrail.cli import main
from registrail.elt.warehouse import Warehouse
from registrail.plans.catalog import all_queries
from registrail.schemas import QUESTIONS
from tests.support import StagedFiles, document, create_df

CHAT_MODEL_ARGS = ["--chat", f"{__name__}:connect"]


def connect():
    return (
        lambda messages, temperature: "Try this: SELECT status FROM KE_DATA ORDER BY 1;"
    )


@pytest.fixture
def drop_views(spark, tmp_path):
    yield
    for name in (
        "RUN_HISTORY",
        *Warehouse(spark, str(tmp_path)).register_country_views("KE"),
    ):
        spark.catalog.dropTempView(name)


def test_ingests_files_and_answers_questions(spark, tmp_path, capsys, drop_views):
    def run_cli(command, *args, exit_code=0):
        assert (
            main([command, "--warehouse", relpath(tmp_path / "tables"), *args])
            == exit_code
        )
        return "".join(capsys.readouterr())

    stage = StagedFiles(tmp_path / "the stage 100%")
    source_args = ["--stage", relpath(stage.path), "--run-time", "2024-03-01"]
    stage.put("KE/a.json", document("A"), datetime(2024, 1, 1))
    assert (
        run_cli("first-load", *source_args) == "raw: 1 inserted\ncurated: 1 inserted\n"
    )
    assert run_cli("load-new-files", *source_args) == "raw: no change\n"
    assert run_cli("seed-analysis") == "analysis: 1 inserted\n"
    assert "active" in run_cli(
        "ask", *CHAT_MODEL_ARGS, "--session", "2", "--country", "ke", "Which states?"
    )
    stage.put("KE/a.json", document("A", status="dormant"), datetime(2024, 2, 28))
    assert "curated_to_analysis: 1 updated" in run_cli("refresh", *source_args)
    assert run_cli("status").count("SUCCEEDED") == 3
    join_sql = (
        "SELECT raw_data:status::string FROM KE_RAW_JSON, KE_ANALYSIS, RUN_HISTORY"
    )
    assert run_cli("sql", "--country", "ke", join_sql).count("dormant") == 3

    assert "dormant" in run_cli(
        "ask", *CHAT_MODEL_ARGS, "--country", "ke", "What states are there?"
    )
    assert "no table UG_DATA" in run_cli(
        "ask", *CHAT_MODEL_ARGS, "--country", "ug", "And here?", exit_code=1
    )
    questions_path = str(tmp_path / "questions")
    output_path = str(tmp_path / "outcomes")
    question = {
        "session_id": 1,
        "turn": 2,
        "country_input": "KE",
        "question": "Once more",
    }
    create_df(spark, [question], QUESTIONS).write.parquet(questions_path)
    run_cli(
        "answer", *CHAT_MODEL_ARGS, "--questions", questions_path, "--out", output_path
    )
    outcome = spark.read.parquet(output_path).first()
    assert (outcome.outcome, outcome.memory_turns) == ("answered", [1])


def test_lists_and_runs_builtin_queries(spark, small_dir, capsys):
    main(["queries"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    main(["query", "describe_table", "--data", small_dir])
    assert "KE_DATA" in capsys.readouterr().out
