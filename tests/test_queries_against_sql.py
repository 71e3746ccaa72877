"""Test that each query with a reference SQL version returns the same rows, columns and types."""

import pytest

from registrail.plans.catalog import all_queries
from registrail.plans.sql import load_sql, list_sql_queries
from tests.support import assert_same_rows, run_sql, side_by_side

pytestmark = pytest.mark.parametrize("name", list_sql_queries())


@pytest.fixture(scope="class")
def matched_rows(request, spark):
    """Yield a future per query that returns its row count, or raises if it differs from its SQL."""
    data_dir = request.getfixturevalue(request.cls.data)

    def compare_with_sql(name):
        expected = run_sql(data_dir, load_sql(name))
        assert_same_rows(all_queries()[name](spark, data_dir), expected)
        return expected.num_rows

    with side_by_side(request, compare_with_sql) as futures:
        yield futures


class TestOnSampleData:
    data = "sample_dir"

    def test_query(self, matched_rows, name):
        assert matched_rows[name].result() > 0


@pytest.mark.usefixtures("many_slices")
class TestOnOddRowsSplitAcrossTasks:
    data = "odd_dir"

    def test_query(self, matched_rows, name):
        assert matched_rows[name].result() > 0


class TestOnEmptyTables:
    data = "empty_dir"

    def test_query(self, matched_rows, name):
        matched_rows[name].result()
