"""Tests that evaluate the ML models on held-out rows. The small inline datasets are synthetic."""

from collections import Counter, defaultdict
from statistics import mean

import pandas as pd
import pytest

from registrail.learning.business_types import BusinessTypeModel
from registrail.learning.failures import FailureModel, get_first_attempts
from registrail.learning.suggestions import StatementSuggester
from registrail.learning.topics import summarize_topics, with_topics
from registrail.plans import answering, insights
from registrail.schemas import CURATED, QUERY_LOG, TEXT, TURN_KEY, columns
from registrail.sources.datasets import load
from tests.support import assert_same_rows, to_multiset, create_df, run_sql


def create_query_log_df(spark, *turns):
    rows = [
        dict(
            session_id=1,
            turn=turn,
            attempt=1,
            country="KE",
            question=question,
            sql_text=sql,
            ok=ok,
        )
        for turn, (question, sql, ok) in enumerate(turns)
    ]
    return create_df(spark, rows, QUERY_LOG)


def compute_roc_auc(rows):
    scores = pd.DataFrame([row.asDict() for row in rows])
    failure_count = scores.failed.sum()
    success_count = (~scores.failed).sum()
    return (
        scores.risk.rank()[scores.failed].mean() - (failure_count + 1) / 2
    ) / success_count


@pytest.mark.parametrize(("data", "least"), [("sample_dir", 0.75), ("large_dir", 0.82)])
def test_failure_model_meets_roc_auc_threshold(request, spark, data, least):
    rows = insights.predict_question_failure(
        spark, request.getfixturevalue(data)
    ).collect()
    assert compute_roc_auc(rows) >= least


@pytest.mark.parametrize(("data", "least"), [("sample_dir", 0.45), ("large_dir", 0.65)])
def test_sql_suggestions_meet_accuracy_threshold(request, spark, data, least):
    rows = insights.suggest_sql_from_history(
        spark, request.getfixturevalue(data)
    ).collect()
    assert mean(row.suggested_sql == row.actual_sql for row in rows) >= least


@pytest.mark.parametrize(("data", "least"), [("sample_dir", 0.65), ("large_dir", 0.75)])
def test_business_type_model_meets_accuracy_threshold(request, spark, data, least):
    rows = (
        insights.infer_business_type(spark, request.getfixturevalue(data))
        .dropna()
        .collect()
    )
    assert mean(row.predicted_type == row.business_type_slug for row in rows) >= least


@pytest.mark.parametrize("data", ["odd_dir", "empty_dir"])
def test_every_held_out_row_gets_one_prediction(request, spark, data):
    data_dir = request.getfixturevalue(data)
    holdout_clause = "FROM query_log WHERE logged_at >= '2024-02-15'"

    risks_df = insights.predict_question_failure(spark, data_dir).where(
        "risk BETWEEN 0 AND 1"
    )
    first_attempts_sql = f"SELECT DISTINCT session_id, turn, NOT ok AS failed {holdout_clause} AND attempt = 1"
    assert_same_rows(risks_df.drop("risk"), run_sql(data_dir, first_attempts_sql))

    suggestions_df = insights.suggest_sql_from_history(spark, data_dir).selectExpr(
        *TURN_KEY, "attempt", "suggested_sql IS NOT NULL AS has_suggestion"
    )
    successful_attempts_sql = (
        "SELECT DISTINCT session_id, turn, attempt, true AS has_suggestion "
        f"{holdout_clause} AND ok AND sql_text IS NOT NULL"
    )
    assert_same_rows(suggestions_df, run_sql(data_dir, successful_attempts_sql))

    predictions_df = insights.infer_business_type(spark, data_dir).where(
        "predicted_type IS NOT NULL"
    )
    holdout_businesses_sql = """
        SELECT country, registration_number, name, business_type_slug FROM businesses
        WHERE name IS NOT NULL
          AND (business_type_slug IS NOT NULL AND inserted_at < '2024-01-11') IS NOT true
    """
    assert_same_rows(
        predictions_df.drop("predicted_type"), run_sql(data_dir, holdout_businesses_sql)
    )


@pytest.mark.parametrize(("turns", "risk"), [([], 0.5), ([("a", None, False)], 1.0)])
def test_risk_is_constant_with_fewer_than_two_classes(spark, tmp_path, turns, risk):
    model = FailureModel(spark, str(tmp_path)).train(
        get_first_attempts(create_query_log_df(spark, *turns))
    )
    assert (
        model.score(create_query_log_df(spark, (None, None, True))).first().risk == risk
    )


def test_saved_models_predict_on_new_rows(spark, tmp_path):
    count_sql = "SELECT count(*) FROM KE_DATA"
    names_sql = "SELECT name FROM KE_DATA"
    turns = [
        ("how many", count_sql, True),
        ("list names", names_sql, True),
        ("top revenue", None, False),
    ]
    log_df = create_query_log_df(spark, *turns * 9)
    model_paths = [str(tmp_path / name) for name in "abc"]
    types_by_name = {
        "Acme Ltd": "company",
        "Zeta Ltd": "company",
        "Acme Trust": "charity",
    }
    training_rows = [
        {"name": name, "business_type_slug": label}
        for name, label in types_by_name.items()
    ]
    FailureModel(spark, model_paths[0]).train(get_first_attempts(log_df))
    StatementSuggester(spark, model_paths[1]).train(log_df)
    BusinessTypeModel(spark, model_paths[2]).train(
        create_df(spark, training_rows, CURATED)
    )

    scored_df = FailureModel(spark, model_paths[0]).score(
        create_query_log_df(spark, ("Top revenue?", None, True))
    )
    assert scored_df.first().risk > 0.5
    question_rows = [
        {"table_name": name, "question": "HOW many now?"}
        for name in ("KE_DATA", "UG_DATA")
    ]
    questions_df = create_df(
        spark, question_rows, columns(table_name=TEXT, question=TEXT)
    )
    suggestions_df = (
        StatementSuggester(spark, model_paths[1]).suggest(questions_df).drop("question")
    )
    assert set(to_multiset(suggestions_df)) == {
        ("KE_DATA", count_sql),
        ("UG_DATA", None),
    }
    unseen_df = create_df(spark, [{"name": " HOPE TRUST\t"}], CURATED)
    assert (
        BusinessTypeModel(spark, model_paths[2])
        .predict(unseen_df)
        .first()
        .predicted_type
        == "charity"
    )


def test_topics_cluster_paraphrases_and_report_missing_columns(spark):
    count_template = "SELECT count(*) FROM KE_DATA WHERE status = '{}'"
    revenue_sql = "SELECT name, revenue FROM KE_DATA"
    log_df = create_query_log_df(
        spark,
        ("How many are active?", count_template.format("active"), True),
        ("how many are dormant", count_template.format("dormant"), True),
        ("count of dissolved firms", count_template.format("dissolved"), True),
        ("how many are  ACTIVE", None, False),
        ("top earners", revenue_sql, False),
        ("who makes most money", revenue_sql, False),
        (None, None, False),
    )
    summary = to_multiset(
        summarize_topics(log_df), ["questions", "unanswered_share", "missing_columns"]
    )
    assert set(summary) == {(4, 0.25, ""), (2, 1.0, "revenue")}


def test_topic_count_is_bounded_and_identical_questions_share_a_topic(
    spark, sample_dir
):
    turns = with_topics(load(spark, sample_dir, "query_log")).collect()
    topics_by_question = defaultdict(set)
    for turn in turns:
        topics_by_question[turn.wording].add(turn.topic)
    topic_sizes = Counter(turn.topic for turn in turns)
    assert all(len(topics) == 1 for topics in topics_by_question.values())
    assert (
        len(topic_sizes) < len(topics_by_question) / 5
        and max(topic_sizes.values()) < len(turns) / 4
    )


def test_answering_falls_back_to_query_log_without_model(spark, small_dir):
    rows = answering.answer_questions_live(spark, small_dir).collect()
    pending_turns = run_sql(
        small_dir, "SELECT DISTINCT session_id, turn FROM questions"
    )
    rows_per_turn = Counter((row.session_id, row.turn) for row in rows)
    assert set(rows_per_turn) == set(to_multiset(pending_turns)) and any(
        row.row_count for row in rows
    )
    assert all(
        rows_per_turn[row.session_id, row.turn] == (row.row_count or 1) for row in rows
    )
