"""Shared fixtures for the corpus tests."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpora import documents, edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_documents(spark: SparkSession) -> DataFrame:
    """Return edge-case documents with extra columns whose names conflict with operator columns."""
    return with_conflicting_columns(documents(spark, edge_case_rows()))


@pytest.fixture(scope="session")
def no_documents(spark: SparkSession) -> DataFrame:
    """Return an empty documents DataFrame."""
    return documents(spark, [])
