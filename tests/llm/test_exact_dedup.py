"""Test that sort-based deduplication matches the reference SQL regardless of range boundaries."""

import re

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from registrail.llm import exact_dedup
from registrail.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from registrail.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.llm.corpora import (
    DOCUMENTS,
    make_documents,
    generate_text,
    make_documents_df,
)
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    to_multiset,
    get_physical_plan,
    read_table_rows,
)


def run_reference_sql(rows):
    with duckdb.connect() as connection:
        connection.register("documents", create_arrow_table(rows, DOCUMENTS))
        return pa.table(connection.sql(EXACT_DUPLICATES_SQL))


@pytest.fixture(scope="module")
def hot_rows():
    """Skewed data: one text accounts for a third of the rows, and one duplicated row for a sixth."""
    texts = [
        "the  same" if n % 5 < 2 else f"the same start and {generate_text(n, 9)}"
        for n in range(2500)
    ]
    return make_documents(texts)[::-1] + make_documents(["again"], 9000) * 500


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        exact_duplicates(spark, sample_dir),
        run_reference_sql(read_table_rows(sample_dir, "documents")),
    )


@pytest.mark.parametrize("samples_per_range", [4, 1000])
def test_deduplicates_edge_case_documents(
    odd_docs, odd_rows, monkeypatch, samples_per_range
):
    monkeypatch.setattr(exact_dedup, "SAMPLES_PER_RANGE", samples_per_range)
    expected = run_reference_sql(odd_rows)
    deduped_df = drop_exact_duplicates(odd_docs)
    assert_same_rows(find_exact_duplicates(odd_docs), expected)
    assert deduped_df.columns == odd_docs.columns and not to_multiset(
        deduped_df
    ) - to_multiset(odd_docs)
    assert to_multiset(deduped_df, ["doc_id"]) == to_multiset(
        expected.filter(expected["kept"]), ["doc_id"]
    )


def test_skewed_text_spans_partitions_but_forms_one_group(spark, hot_rows):
    docs = make_documents_df(spark, hot_rows)
    assert_same_rows(find_exact_duplicates(docs), run_reference_sql(hot_rows))
    assert drop_exact_duplicates(docs).count() == len({row["text"] for row in hot_rows})
    partition_counts = (
        exact_dedup._sort_and_flag_runs(docs)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert max(partition["count"] for partition in partition_counts) < len(hot_rows) / 4


def test_sort_uses_one_shuffle_and_no_python_udfs(odd_docs):
    plan = get_physical_plan(exact_dedup._sort_and_flag_runs(odd_docs))
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)


def test_empty_input(no_docs):
    assert (
        find_exact_duplicates(no_docs).isEmpty()
        and drop_exact_duplicates(no_docs).isEmpty()
    )
