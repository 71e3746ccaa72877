"""Tests for SQL statement execution: row limits, ordering, failures, and result caching."""

import json
from datetime import date, timedelta

import duckdb
import pytest

from registrail.elt.warehouse import Warehouse
from registrail.plans.answering import run_select
from registrail.questions import execution
from registrail.questions.execution import PREVIEW_CELL_LENGTH, StatementRunner
from registrail.schemas import BIGINT, CURATED, TEXT, columns
from registrail.sources.countries import CountryTables
from registrail.sources.files import Location
from tests.support import connect_duckdb, create_df

ROW_COUNT = 300
CAST_FAILING_ON_LAST_ROW = "CAST(registration_number AS INT)"
EXPECTED_ROW_COUNTS = {
    "SELECT * FROM KE_DATA;": 50,
    "SELECT name FROM KE_DATA LIMIT 0": 0,
    "SELECT name FROM KE_DATA LIMIT 70": 70,
    "SELECT name FROM KE_DATA LIMIT 35 * 2": 70,
    "SELECT name FROM KE_DATA LIMIT 1000": ROW_COUNT,
    "SELECT name FROM KE_DATA LIMIT ALL": ROW_COUNT,
    "SELECT name FROM KE_DATA LIMIT 70 OFFSET 240": 60,
    "SELECT name FROM KE_DATA OFFSET 240": 50,
    "(SELECT name FROM KE_DATA LIMIT 200) OFFSET 10": 50,
    "WITH few AS (SELECT * FROM KE_DATA LIMIT 70) SELECT * FROM few": 50,
    "WITH every AS (SELECT * FROM KE_DATA) SELECT * FROM every LIMIT 70": 70,
    "SELECT rank() OVER w FROM KE_DATA WINDOW w AS (ORDER BY name) LIMIT 70": 70,
    "SELECT 'LIMIT 70' FROM KE_DATA -- LIMIT 70": 50,
    "SELECT 1 FROM KE_DATA HAVING count(*) = 300": 1,
    "SELECT map(1, array(name)), NULL, parse_json('{}') FROM KE_DATA": 50,
    "SELECT array(), make_interval(1), (name, name), INTERVAL 1 DAY FROM KE_DATA LIMIT 2": 2,
    "SELECT * FROM KE_DATA WHERE status = 'sold'": 0,
    f"SELECT {CAST_FAILING_ON_LAST_ROW} FROM KE_DATA": "failed",
    f"SELECT {CAST_FAILING_ON_LAST_ROW} FROM KE_DATA ORDER BY business_id": "failed",
    "SELECT country FROM KE_DATA": "failed",
    "SELECT * FROM UG_DATA": "refused",
    "DROP VIEW KE_DATA": "refused",
}


def businesses(spark, count=ROW_COUNT):
    rows = [
        {
            "country": "KE",
            "registration_number": "x" if n == ROW_COUNT - 1 else str(n),
            "business_id": n,
        }
        for n in range(count)
    ]
    return create_df(
        spark, [*rows, {"country": "UG", "registration_number": "0"}], CURATED
    )


@pytest.fixture
def runner(spark, tmp_path, monkeypatch):
    """Return a StatementRunner over a table stored in multiple data files."""
    monkeypatch.setattr(execution, "STATEMENTS_AT_ONCE", 12)
    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    warehouse.curated.replace(businesses(spark))
    assert len(warehouse.curated.read().inputFiles()) > 1
    return StatementRunner(warehouse.countries, str(tmp_path / "results"))


def run(runner, *statements):
    rows = [{"table_name": "KE_DATA", "sql_text": sql} for sql in statements]
    results_df = runner.run(
        create_df(runner.spark, rows, columns(table_name=TEXT, sql_text=TEXT))
    )
    return {result.sql_text: result for result in results_df.collect()}


def test_reports_row_counts_and_failures(runner):
    results = run(runner, *EXPECTED_ROW_COUNTS)
    assert {
        sql: r.row_count if r.outcome == "ok" else r.outcome
        for sql, r in results.items()
    } == EXPECTED_ROW_COUNTS
    assert all(
        (r.error_message is None) == (r.outcome == "ok") for r in results.values()
    )


def test_stored_answers_preserve_sort_order(runner):
    sql = "SELECT business_id AS n, name AS n FROM KE_DATA ORDER BY business_id DESC"
    results = run(runner, sql, f"{sql} LIMIT 250")
    stored_rows = runner.answer_rows().orderBy("position").collect()
    for result, count in ((results[sql], 50), (results[f"{sql} LIMIT 250"], 250)):
        rows = [row for row in stored_rows if row.answer_id == result.answer_id]
        assert [row.cells for row in rows] == [
            [str(ROW_COUNT - 1 - n), None] for n in range(count)
        ]
        assert [row.position for row in rows] == list(range(count))
        assert rows[0].column_names == ["n", "n"]
        assert (
            len(result.result_rows) == 5
            and result.result_rows[0] == '{"n": "299", "n": null}'
        )


def test_nested_order_by_is_preserved(runner):
    ordered_sql = "SELECT * FROM KE_DATA ORDER BY business_id DESC"
    expected_counts = {
        "FROM KE_DATA |> ORDER BY business_id DESC |> SELECT business_id": 50,
        "FROM KE_DATA |> ORDER BY business_id DESC |> SELECT business_id |> LIMIT 7": 7,
        f"SELECT business_id FROM ({ordered_sql} LIMIT 5)": 5,
        f"WITH sorted AS ({ordered_sql}) SELECT business_id + 0 FROM sorted": 50,
        "SELECT business_id FROM KE_DATA ORDER BY 1 DESC LIMIT ALL": ROW_COUNT,
    }
    for sql, result in run(runner, *expected_counts).items():
        expected = list(range(ROW_COUNT))[::-1][: expected_counts[sql]]
        assert [
            value for (value,) in runner.answer(result.answer_id).collect()
        ] == expected, sql
        assert [
            int(*json.loads(row).values()) for row in result.result_rows
        ] == expected[:5], sql


def test_answer_preserves_types_and_only_preview_is_truncated(runner):
    sql = "SELECT count(*), DATE '2020-01-02' AS day, collect_list(business_id) FROM KE_DATA"
    result = run(runner, sql)[sql]
    answer_df = runner.answer(result.answer_id)
    count, day, ids = answer_df.first()
    assert answer_df.columns == ["count(1)", "day", "collect_list(business_id)"]
    assert (count, day, sorted(ids)) == (
        ROW_COUNT,
        date(2020, 1, 2),
        list(range(ROW_COUNT)),
    )
    assert (
        len(json.loads(result.result_rows[0])[answer_df.columns[2]])
        == PREVIEW_CELL_LENGTH
    )


def test_answers_are_read_by_schema_without_collecting_ids(runner, monkeypatch):
    results = run(
        runner,
        "SELECT 1",
        "SELECT 2",
        "SELECT 3",
        "SELECT 'a'",
        "SELECT 1D WHERE false",
    )
    selected_df = runner.results().filter("sql_text != 'SELECT 2'")
    fetched_rows = []
    original_to_local_iterator = type(selected_df).toLocalIterator

    def spy_to_local_iterator(df):
        for row in original_to_local_iterator(df):
            fetched_rows.append(row)
            yield row

    monkeypatch.setattr(type(selected_df), "toLocalIterator", spy_to_local_iterator)
    answer_dfs = runner.answers_by_types(selected_df.union(selected_df))
    assert {tuple(sorted(row.c0 for row in df.collect())) for df in answer_dfs} == {
        (1, 3),
        ("a",),
    }
    assert not [
        result for result in results.values() if result.answer_id in str(fetched_rows)
    ]


def test_result_is_cached_until_table_changes(spark, runner):
    sql = "SELECT name FROM KE_DATA"
    assert run(runner, sql)[sql].answer_id == run(runner, sql)[sql].answer_id
    runner.tables.table.replace(businesses(spark, 3))
    assert run(runner, sql)[sql].row_count == 3
    runner.tables.table.revise(businesses(spark, 4))
    assert run(runner, sql)[sql].row_count == 4


def test_large_statement_batch_shares_temporary_copy_of_country_data(
    runner, monkeypatch
):
    monkeypatch.setattr(execution, "STATEMENTS_AT_ONCE", 100)
    input_files_sql = "SELECT DISTINCT input_file_name() FROM KE_DATA"
    results = run(runner, input_files_sql, *EXPECTED_ROW_COUNTS)
    files = {
        file
        for (file,) in runner.answer(results.pop(input_files_sql).answer_id).collect()
    }
    assert files and not files & set(runner.tables.table.read().inputFiles())
    assert not any(Location(runner.spark, file).exists() for file in files)
    assert {
        sql: r.row_count if r.outcome == "ok" else r.outcome
        for sql, r in results.items()
    } == EXPECTED_ROW_COUNTS


def test_added_column_is_queryable(spark, tmp_path):
    curated = Warehouse(spark, str(tmp_path)).curated.widened(columns(staff=BIGINT))
    curated.replace(businesses(spark).selectExpr("*", "2 AS staff"))
    tables = CountryTables(curated)
    sql = "SELECT sum(staff) AS n FROM KE_DATA"
    assert tables.catalog().filter("column_name = 'staff'").count() == 2
    runner = StatementRunner(tables, str(tmp_path / "results"))
    assert run(runner, sql)[sql].result_rows == ['{"n": "600"}']


def test_timeouts_are_retried_but_statement_errors_are_cached(runner):
    slow_sql = "SELECT max(hash(md5(string(id)))) FROM range(0, 10000000, 1, 1)"
    failing_statements = [
        f"SELECT {CAST_FAILING_ON_LAST_ROW} FROM KE_DATA{suffix}"
        for suffix in ("", " LIMIT ALL")
    ]
    failed_results = run(runner, *failing_statements, "SELECT nothing FROM KE_DATA")
    runner.timeout = timedelta(milliseconds=1)
    assert run(runner, slow_sql)[slow_sql].outcome == "failed"
    assert run(runner, *failed_results) == failed_results
    runner.timeout = None
    assert run(runner, slow_sql)[slow_sql].outcome == "ok"


def test_config_and_environment_variables_are_not_substituted(runner):
    variables = ["${system:java.version}", "${env:PATH}", "${spark.master}"]
    results = run(runner, *[f"SELECT '{variable}' AS t" for variable in variables])
    assert {r.result_rows[0] for r in results.values()} == {
        f'{{"t": "{variable}"}}' for variable in variables
    }


def test_timeout_cancels_only_the_long_running_statement(runner):
    runner.timeout = timedelta(seconds=15)
    slow_sql = "SELECT max(hash(id)) FROM range(0, 1000000000000000, 1, 1)"
    results = run(runner, slow_sql, "SELECT 1")
    assert (results[slow_sql].outcome, results["SELECT 1"].outcome) == ("failed", "ok")
    assert "timeout" in results[slow_sql].error_message


def test_logged_statement_row_and_column_counts_match_duckdb(spark, small_dir):
    results = run_select(spark, small_dir).collect()
    assert {result.outcome for result in results} == {"ok", "failed", "refused"}
    for result in results:
        with connect_duckdb(small_dir) as connection:
            connection.execute(
                f"CREATE VIEW {result.country}_DATA AS SELECT * EXCLUDE (country) "
                f"FROM businesses WHERE country = '{result.country}'"
            )
            try:
                row_count, column_count = connection.sql(result.sql_text).df().shape
                expected = (
                    row_count if "LIMIT" in result.sql_text else min(row_count, 50),
                    column_count,
                )
            except duckdb.Error:
                expected = (None, None)
        assert (result.row_count, result.column_count) == expected, result
