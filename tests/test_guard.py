"""Tests for SQL statement validation. The malicious statements are synthetic and never executed."""

import pytest

from registrail.plans.answering import guard_statements
from registrail.questions.guard import StatementValidator, validate_logged_statements
from registrail.schemas import QUERY_LOG
from tests.support import assert_same_rows, create_df, run_sql

REFLECT_CALL = "reflect('java.lang.Math', 'random')"
STATEMENTS_BY_VERDICT = {
    "allowed": [
        "select * from `ke_data`;",
        "SELECT nothing, CAST('x' AS INT) FROM KE_DATA ; -- done; really",
        "SELECT 'DROP TABLE x; reflect(1)' /* JOIN other */ FROM KE_DATA",
        "SELECT '; --' AS reflect FROM KE_DATA",
        "WITH a AS (FROM KE_DATA SELECT *), B AS (SELECT * FROM A) SELECT (SELECT 1 FROM b) FROM a",
        "WITH RECURSIVE r AS (SELECT 1 AS n UNION ALL SELECT n + 1 FROM r) SELECT * FROM r",
        "SELECT transform(array(1), x -> x) FROM KE_DATA a JOIN KE_DATA b, VALUES (1), range(2)",
        "SELECT 1",
        "SELECT * FROM IDENTIFIER('KE_DATA')",
        "SELECT IDENTIFIER('upper')(IDENTIFIER('reflect')) FROM IDENTIFIER('`ke_data`')",
        "SELECT * FROM KE_DATA, EXPLODE(array(1)) LATERAL VIEW posexplode(array(1)) v",
    ],
    "not_a_query": [
        "",
        ";",
        "SELECT 1;;",
        "SELECT 1; SELECT 2",
        "SELECT name FROM KE_DATA WHERE name LIKE '%;",
        "DROP TABLE KE_DATA",
        "SET spark.sql.ansi.enabled = false",
        "EXPLAIN SELECT 1",
        "SELECT ${system:java.specification.version}",
        "EXECUTE IMMEDIATE 'SELECT 1'",
        "WITH a AS (SELECT 1) INSERT INTO KE_DATA SELECT * FROM a",
        "FROM KE_DATA INSERT OVERWRITE DIRECTORY '/nowhere' USING csv SELECT *",
    ],
    "outside_code": [
        "SELECT TRANSFORM(name) USING 'cat' AS (x) FROM KE_DATA",
        "SELECT `JAVA_METHOD`('java.lang.Math', 'random') FROM other",
        "SELECT IDENTIFIER('ref' || 'lect')('java.lang.Math', 'random')",
        f"SELECT CASE WHEN true THEN try_{REFLECT_CALL} END",
        f"SELECT * FROM VALUES ({REFLECT_CALL})",
        f"SELECT * FROM explode(array({REFLECT_CALL}))",
        f"SELECT 1 FROM KE_DATA LATERAL VIEW explode(array({REFLECT_CALL})) v",
        f"SELECT rank() OVER w FROM KE_DATA WINDOW w AS (ORDER BY {REFLECT_CALL})",
        f"SELECT count(*) FILTER (WHERE {REFLECT_CALL} = '') FROM KE_DATA",
        f"SELECT * FROM KE_DATA PIVOT (max({REFLECT_CALL}) FOR status IN ('a'))",
        f"SELECT transform(array(1), x -> {REFLECT_CALL})",
        f"SELECT /*+ REPARTITION({REFLECT_CALL}) */ 1 FROM KE_DATA",
        f"SELECT mode() WITHIN GROUP (ORDER BY {REFLECT_CALL}) FROM KE_DATA",
        f"SELECT 1 FROM KE_DATA GROUP BY GROUPING SETS (({REFLECT_CALL}))",
        f"SELECT * FROM KE_DATA TABLESAMPLE ({REFLECT_CALL} ROWS)",
        f"SELECT * FROM KE_DATA a JOIN KE_DATA b ON {REFLECT_CALL} = ''",
        f"FROM KE_DATA |> SET name = {REFLECT_CALL}",
        "SELECT 1 FROM KE_DATA LATERAL VIEW java_method('java.lang.Math', 'random') v",
        "SELECT IDENTIFIER('reflect')('java.lang.Math', 'random')",
        f"SELECT IDENTIFIER('upper')({REFLECT_CALL})",
        f"SELECT * FROM {REFLECT_CALL}",
        "FROM KE_DATA MAP name USING 'cat' AS x",
        f"WITH unused AS (SELECT {REFLECT_CALL}) SELECT 1",
        f"SELECT {'1, ' * 40}{REFLECT_CALL}",
    ],
    "other_source": [
        "SELECT * FROM UG_DATA",
        "SELECT * FROM other.KE_DATA",
        "SELECT * FROM parquet.`/nowhere`",
        "SELECT * FROM IDENTIFIER('UG' || '_DATA')",
        "SELECT * FROM IDENTIFIER('other.KE_DATA')",
        "SELECT IDENTIFIER('count')(1) FILTER (WHERE EXISTS (TABLE UG_DATA))",
        "SELECT * FROM python_worker_logs()",
        "SELECT * FROM KE_DATA UNION TABLE UG_DATA",
        "SELECT * FROM KE_DATA WHERE name IN (SELECT name FROM KE_ANALYSIS)",
        "SELECT 1 FROM KE_DATA HAVING EXISTS (SELECT 1 FROM KE_ANALYSIS)",
        "SELECT 1 FROM KE_DATA ORDER BY (SELECT max(name) FROM KE_ANALYSIS)",
        "SELECT * FROM KE_DATA, LATERAL (SELECT * FROM KE_ANALYSIS)",
        "SELECT * FROM explode(TABLE(KE_ANALYSIS))",
        "WITH secret AS (SELECT * FROM secret) SELECT * FROM secret",
        "SELECT * FROM (WITH secret AS (SELECT 1) SELECT * FROM secret), secret",
        "SELECT * FROM STREAM KE_ANALYSIS",
        "FROM KE_DATA |> SET name = (SELECT max(name) FROM KE_ANALYSIS)",
        "FROM KE_DATA |> JOIN KE_ANALYSIS USING (name)",
    ],
}


@pytest.mark.parametrize(
    ("verdict", "text"),
    [
        (verdict, text)
        for verdict in STATEMENTS_BY_VERDICT
        for text in STATEMENTS_BY_VERDICT[verdict]
    ],
)
def test_validator_returns_expected_verdict(spark, verdict, text):
    result = StatementValidator(spark).check(text, "KE_DATA")
    assert result.verdict == verdict
    assert (
        (result.query is None) == (result.reason is not None) == (verdict != "allowed")
    )


def test_batch_validation_matches_per_statement_validation(spark):
    statements = [sql for group in STATEMENTS_BY_VERDICT.values() for sql in group] + [
        f"SELECT {left} {operator} {right} FROM {source}"
        for left in ("name", "'a = '", "DATE '2020-13-01'")
        for operator in ("=", "LIKE")
        for right in (
            "12",
            "1e400",
            "'it''s'",
            "'",
            r"'\' --'",
            f"'', {REFLECT_CALL}",
            "'a' ESCAPE 'ab'",
        )
        for source in ("KE_DATA LIMIT 50", "KE_DATA limit50", "IDENTIFIER('UG_DATA')")
    ]
    attempts = [
        {"session_id": 1, "turn": turn, "attempt": 1, "country": "KE", "sql_text": sql}
        for turn, sql in enumerate(statements)
    ]
    check = StatementValidator(spark).check
    assert_same_rows(
        validate_logged_statements(create_df(spark, attempts, QUERY_LOG)).select(
            "sql_text", "verdict"
        ),
        [
            {"sql_text": sql, "verdict": check(sql, "KE_DATA").verdict}
            for sql in statements
        ],
    )


def test_returns_verdict_and_usage_count_per_distinct_statement(spark, odd_dir):
    expected_sql = """
        SELECT country, sql_text, count(DISTINCT (session_id, turn, attempt)) AS uses,
               CASE WHEN contains(sql_text, 'LIKE') THEN 'not_a_query'
                    WHEN contains(sql_text, 'ANALYSIS') THEN 'other_source'
                    ELSE 'allowed' END AS verdict
        FROM query_log WHERE sql_text IS NOT NULL GROUP BY ALL
    """
    assert_same_rows(guard_statements(spark, odd_dir), run_sql(odd_dir, expected_sql))
