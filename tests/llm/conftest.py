import pytest

from tests.llm import made_up


@pytest.fixture(scope="session")
def corpus(data_root) -> list[dict]:
    """Return the smallest sample corpus with edge-case rows appended."""
    return (
        made_up.read_table_rows(data_root / "sf0.001") + made_up.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def corpus_dir(spark, corpus, tmp_path_factory) -> str:
    return made_up.write_documents(spark, tmp_path_factory.mktemp("corpus"), corpus)


@pytest.fixture(scope="session")
def no_docs(spark):
    return made_up.make_documents_df(spark, [])
