import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    CLASHING_COLUMNS,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    document,
)


@pytest.fixture
def corpus(spark):
    """Return a function that builds a documents DataFrame from texts, with IDs starting at 0."""
    return lambda *texts: spark.createDataFrame(
        [document(*x) for x in enumerate(texts)], DOCUMENTS_SCHEMA
    )


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Return edge-case documents: nulls, empty and long texts, ties, duplicates and clashing column names."""
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    extra_columns = dict.fromkeys(CLASHING_COLUMNS, F.lit("extra"))
    spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENTS_SCHEMA).withColumns(
        extra_columns
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.filter("doc_id = 404")
