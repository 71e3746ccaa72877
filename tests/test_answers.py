"""Tests for reading typed query results and comparing them, using synthetic SQL statements."""

from datetime import date, datetime

import pytest

from registrail.elt.warehouse import Warehouse
from registrail.plans import answering
from registrail.questions.answers import CELL, compare_statements, single_values
from registrail.questions.execution import StatementRunner
from registrail.schemas import CURATED, TEXT, columns
from tests.support import to_multiset, document, create_df, write_tables

ROW_COUNT = 80
BUSINESSES = [
    {
        "country": "KE",
        "registration_number": str(n),
        "business_id": n,
        "status": "active",
    }
    for n in range(ROW_COUNT)
]
IDS_QUERY = "SELECT business_id FROM KE_DATA"
COUNT_QUERY = "SELECT count(*) FROM KE_DATA"
EXPECTED_VERDICTS = {
    (IDS_QUERY, "SELECT business_id * 1.00 AS n FROM KE_DATA ORDER BY 1 DESC"): "same",
    (IDS_QUERY, f"{IDS_QUERY} LIMIT 5;"): "same",
    (
        IDS_QUERY,
        f"{IDS_QUERY} WHERE 'é😀${{x}}' > '' LIMIT(( (2) + 3 /* five */ )) -- LIMIT 7",
    ): "same",
    (
        IDS_QUERY,
        f"WITH ids AS ({IDS_QUERY}) (SELECT * FROM ids SORT BY 1 LIMIT 5 OFFSET 0)",
    ): "same",
    (IDS_QUERY, f"{IDS_QUERY} |> LIMIT 5"): "same",
    (IDS_QUERY, f"{IDS_QUERY} LIMIT CAST('5' AS INT)"): "same",
    (IDS_QUERY, f"{IDS_QUERY} ORDER BY 1 LIMIT 5"): "different",
    (IDS_QUERY, f"{IDS_QUERY} |> ORDER BY business_id |> LIMIT 5"): "different",
    (IDS_QUERY, f"SELECT * FROM ({IDS_QUERY} LIMIT 5)"): "different",
    (
        IDS_QUERY,
        "SELECT if(business_id = 79, 0, business_id) FROM KE_DATA",
    ): "different",
    ("VALUES 1, 1, 2", "VALUES 1, 2, 2"): "different",
    ("SELECT 1, 0.5, 0, NULL", "SELECT 1D, 0.5F, -0D, CAST(NULL AS DATE)"): "same",
    ("SELECT 90071992547409930", "SELECT 90071992547409930.00"): "same",
    ("SELECT 9007199254740993", "SELECT 9007199254740993.00"): "same",
    ("SELECT 9007199254740993", "SELECT 9007199254740992"): "different",
    ("SELECT 1", "SELECT '1'"): "different",
    ("SELECT DATE '2020-01-02'", "SELECT '2020-01-02'"): "different",
    ("SELECT 'a', NULL", "SELECT NULL, 'a'"): "different",
    ("SELECT array('a, b')", "SELECT array('a', 'b')"): "different",
    ("SELECT 1 WHERE false", "SELECT 'a' WHERE false"): "same",
    ("SELECT 1 WHERE false", "SELECT 1, 2 WHERE false"): "different",
    ("SELECT 1 WHERE false", "SELECT 1"): "different",
    ("DROP VIEW KE_DATA", None): "no_baseline",
    (IDS_QUERY, None): "model_failed",
    (IDS_QUERY, "SELECT nothing FROM KE_DATA"): "model_failed",
}


@pytest.fixture
def countries(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    warehouse.curated.replace(create_df(spark, BUSINESSES, CURATED))
    return warehouse.countries


def waiting(*replies):
    """Build input tables with one pending question per reply, using the turn number as its text."""
    base_question = {
        "session_id": 1,
        "country_input": "KE",
        "asked_at": datetime(2024, 3, 1),
    }
    return {
        "businesses": BUSINESSES,
        "table_columns": [
            dict(table_name="KE_DATA", ordinal=1, column_name="n", data_type="INT")
        ],
        "questions": [
            {**base_question, "turn": n, "question": str(n)}
            for n in range(len(replies))
        ],
        "model_replies": [
            dict(session_id=1, turn=n, attempt=1, reply=reply)
            for n, reply in enumerate(replies)
        ],
    }


def test_cells_preserve_positions_names_and_types(spark, tmp_path):
    expected_cells = {
        "9007199254740993": ("BIGINT", {"integer_value": 9007199254740993}),
        "1.50": ("DECIMAL(3,2)", {"fraction_value": 1.5}),
        "true": ("BOOLEAN", {"boolean_value": True}),
        "DATE '2020-01-02'": ("DATE", {"date_value": date(2020, 1, 2)}),
        "TIMESTAMP_NTZ '2024-03-10 02:30:00.000001'": (
            "TIMESTAMP_NTZ",
            {"timestamp_value": datetime(2024, 3, 10, 2, 30, 0, 1)},
        ),
        "repeat('a ', 900)": ("STRING", {"text_value": "a " * 900}),
        "array(1)": ("ARRAY<INT>", {"text_value": "[1]"}),
        "CAST(NULL AS INT)": ("INT", {}),
        "NULL": ("VOID", {}),
    }
    wide_sql = "SELECT " + ", ".join(f"{expr} AS n" for expr in expected_cells)
    long_sql = f"{IDS_QUERY} ORDER BY 1 DESC"
    statements = [
        wide_sql,
        long_sql,
        long_sql,
        f"{IDS_QUERY} WHERE false",
        "SELECT nothing",
        "DROP VIEW KE_DATA",
        None,
    ]
    query_log = [{"country": "KE", "sql_text": sql} for sql in statements]
    data_dir = write_tables(tmp_path, businesses=BUSINESSES, query_log=query_log)
    answers_df = answering.typed_answers(spark, data_dir)
    rows = answers_df.sort("row_position", "column_position").collect()

    assert {row.sql_text for row in rows} == {wide_sql, long_sql}
    assert [
        (
            r.column_position,
            r.column_name,
            r.data_type,
            {n: r[n] for n in CELL.names if r[n]},
        )
        for r in rows
        if r.sql_text == wide_sql
    ] == [
        (position, "n", *cell)
        for position, cell in enumerate(expected_cells.values(), start=1)
    ]
    ordered_values = [
        (row.row_position, row.integer_value)
        for row in rows
        if row.sql_text == long_sql
    ]
    assert ordered_values == [
        (position, ROW_COUNT - position) for position in range(1, 51)
    ]


def test_single_value_requires_scalar_integer_date_or_string_without_limit(
    countries, tmp_path
):
    expected = {
        COUNT_QUERY: "80",
        "SELECT DATE '2020-01-02'": "2020-01-02",
        "SELECT 'LIMIT 1'": "LIMIT 1",
    }
    ineligible_queries = [
        f"{COUNT_QUERY} LIMIT 1",
        f"SELECT ({IDS_QUERY} LIMIT 1)",
        "SELECT 1.5",
        "SELECT array(1)",
        IDS_QUERY,
    ]
    rows = [
        {"table_name": "KE_DATA", "sql_text": sql}
        for sql in (*expected, *ineligible_queries)
    ]
    runner = StatementRunner(countries, str(tmp_path / "results"))
    results_df = runner.run(
        create_df(runner.spark, rows, columns(table_name=TEXT, sql_text=TEXT))
    )
    single_values_df = results_df.join(single_values(runner, results_df), "answer_id")
    assert (
        dict(single_values_df.select("sql_text", "single_value").dropna().collect())
        == expected
    )


def test_full_result_sets_are_compared_by_value(spark, countries, tmp_path):
    schema = columns(table_name=TEXT, known_sql=TEXT, model_sql=TEXT)
    pairs_df = create_df(
        spark,
        [dict(zip(schema.names, ("KE_DATA", *p))) for p in EXPECTED_VERDICTS],
        schema,
    )
    runner = StatementRunner(
        countries, str(tmp_path / "results"), None, lift_arbitrary_limits=True
    )
    comparisons = compare_statements(runner, pairs_df).collect()
    assert {
        (row.known_sql, row.model_sql): row.verdict for row in comparisons
    } == EXPECTED_VERDICTS
    assert {row.known_rows for row in comparisons if row.known_sql == IDS_QUERY} == {
        ROW_COUNT
    }


def test_model_is_evaluated_on_previously_answered_questions(spark, tmp_path):
    base_entry = dict(
        session_id=2, attempt=1, country="KE", ok=True, logged_at=datetime(2024, 1, 1)
    )
    query_log = [
        {**base_entry, "turn": n, "question": f"{n}?", "sql_text": IDS_QUERY}
        for n in range(3)
    ]
    tables = waiting(f"{IDS_QUERY} LIMIT 50", COUNT_QUERY, "No idea", COUNT_QUERY)
    agreement_df = answering.model_agreement(
        spark, write_tables(tmp_path, query_log=query_log, **tables)
    )
    assert sorted(
        to_multiset(
            agreement_df, ["turn", "known_rows", "model_rows", "verdict"]
        ).elements()
    ) == [
        (0, ROW_COUNT, ROW_COUNT, "same"),
        (1, ROW_COUNT, 1, "different"),
        (2, ROW_COUNT, None, "model_failed"),
    ]


def test_answers_are_not_stale_after_refresh(spark, tmp_path):
    timestamps = dict.fromkeys(["landed_at", "last_modified"], datetime(2024, 2, 28))
    upload = dict(
        upload_id=1,
        country="KE",
        file_name="a.json",
        file_text=document("new"),
        **timestamps,
    )
    tables = waiting(
        COUNT_QUERY, "SELECT max(CAST(registration_number AS INT)) FROM KE_DATA"
    )
    data_dir = write_tables(tmp_path, stage_files=[upload], **tables)
    answers_df = answering.answer_after_refresh(spark, data_dir)
    assert sorted(
        to_multiset(answers_df, ["phase", "turn", "outcome", "single_value"]).elements()
    ) == [
        (1, 0, "answered", "80"),
        (1, 1, "answered", "79"),
        (2, 0, "answered", "81"),
        (2, 1, "failed", None),
    ]


@pytest.mark.parametrize(
    "query",
    [
        answering.typed_answers,
        answering.model_agreement,
        answering.answer_after_refresh,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0
