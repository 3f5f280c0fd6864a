"""Fixtures for the corpus operators."""

import pytest

from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge cases: nulls, empty and long texts, duplicate rows and IDs, conflicting column names."""
    return with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENT_SCHEMA).coalesce(3)
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENT_SCHEMA).coalesce(1)
