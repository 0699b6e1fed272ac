import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_documents(spark) -> DataFrame:
    """Edge cases: nulls in every column, empty and very long texts, duplicate rows, and conflicting column names."""
    return with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_DOCUMENTS, DOCUMENT_SCHEMA).coalesce(2)
    )


@pytest.fixture(scope="session")
def no_documents(spark) -> DataFrame:
    return spark.createDataFrame([], DOCUMENT_SCHEMA)
