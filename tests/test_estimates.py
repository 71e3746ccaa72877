"""Tests that approximate aggregates are within tolerance of the exact results."""

import math

import pytest

from registrail.plans import inspection, loading, monitoring
from registrail.plans.sql import load_sql
from registrail.schemas import CURATED, TRACKED_COLUMNS
from tests.support import assert_same_rows, run_sql

PLACEHOLDERS_BY_TYPE = {"bigint": "-1", "string": "'X'", "boolean": "false"}


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def pair_rows_by_key(estimates_df, exact_table, *key_columns):
    """Yield (estimated, exact) row pairs matched by key. Fail if either side has unmatched rows."""
    exact_by_key = {
        tuple(row[name] for name in key_columns): row for row in exact_table.to_pylist()
    }
    for row in estimates_df.collect():
        yield row, exact_by_key.pop(tuple(row[name] for name in key_columns))
    assert not exact_by_key


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_active_files(spark, data_dir):
    exact_sql = """
        SELECT days.country, landed_day,
               count(DISTINCT file_name) FILTER (landed_at::DATE = landed_day) AS day_files,
               count(DISTINCT file_name) AS week_files
        FROM (SELECT DISTINCT country, landed_at::DATE AS landed_day FROM stage_files) days
        JOIN stage_files uploads ON uploads.country = days.country
         AND landed_at::DATE BETWEEN landed_day - 6 AND landed_day
        GROUP BY ALL
    """
    estimates_df = inspection.approx_active_files(spark, data_dir)
    for row, expected in pair_rows_by_key(
        estimates_df, run_sql(data_dir, exact_sql), "country", "landed_day"
    ):
        assert row.day_files == approx_count(expected["day_files"])
        assert row.week_files == approx_count(expected["week_files"])


def test_load_lag_quantiles(spark, data_dir):
    exact_sql = """
        SELECT country, load_timestamp::DATE AS load_day,
               list_sort(list(epoch_us(load_timestamp) - epoch_us(s3_last_modified))) AS lags
        FROM raw_documents WHERE s3_last_modified IS NOT NULL GROUP BY ALL
    """
    estimates_df = inspection.approx_load_lag_quantiles(spark, data_dir)
    for row, expected in pair_rows_by_key(
        estimates_df, run_sql(data_dir, exact_sql), "country", "load_day"
    ):
        lags = [lag / 1e6 for lag in expected["lags"]]
        count = row.row_count
        assert (
            count == len(lags) and row.p50_seconds <= row.p90_seconds <= row.p99_seconds
        )
        for percentile in (50, 90, 99):
            min_rank = max(math.floor((percentile - 1) * count / 100), 1)
            max_rank = min(math.ceil((percentile + 1) * count / 100), count)
            assert (
                lags[min_rank - 1]
                <= row[f"p{percentile}_seconds"]
                <= lags[max_rank - 1]
            )


def test_column_profile(spark, data_dir):
    exact_sql = " UNION ALL ".join(
        f"""SELECT country, '{column.name}' AS column_name, count(*) AS row_count,
                   count(*) - count({column.name}) AS null_count,
                   count(*) FILTER ({column.name in TRACKED_COLUMNS} AND {column.name} = {placeholder})
                       AS stand_in_count,
                   count(DISTINCT {column.name}) AS distinct_values
            FROM businesses GROUP BY country"""
        for column in CURATED[1:]
        for placeholder in [
            PLACEHOLDERS_BY_TYPE.get(column.dataType.simpleString(), "'1900-01-01'")
        ]
    )
    estimates_df = monitoring.approx_column_profile(spark, data_dir)
    for row, expected in pair_rows_by_key(
        estimates_df, run_sql(data_dir, exact_sql), "country", "column_name"
    ):
        assert row.asDict() == {
            **expected,
            "distinct_values": approx_count(expected["distinct_values"]),
        }


def test_skipped_lines_are_exact_and_have_a_reason(spark, data_dir):
    skipped_df = loading.skip_bad_records(spark, data_dir)
    assert_same_rows(
        skipped_df.drop("reason"), run_sql(data_dir, load_sql("parts/skipped_lines"))
    )
    assert skipped_df.filter("reason IS NULL").isEmpty()
