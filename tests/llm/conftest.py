import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd() -> list[tuple]:
    return make_edge_case_documents()


@pytest.fixture(scope="session")
def odd_dir(spark, odd, tmp_path_factory) -> str:
    """Write a warehouse of the edge-case documents plus conflicting columns; return its path."""
    data_dir = tmp_path_factory.mktemp("corpus")
    with_conflicting_columns(documents(spark, odd)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_docs(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/documents.parquet")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("doc_id = 100000")
