"""Shared fixtures for the corpus operator tests."""

import pytest

from registrail.sources.scratch import materialize
from tests.llm.corpora import (
    make_edge_case_documents,
    make_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_rows():
    return make_edge_case_documents()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return with_conflicting_columns(materialize(make_documents_df(spark, odd_rows)))


@pytest.fixture(scope="session")
def no_docs(spark):
    return materialize(make_documents_df(spark, []))
