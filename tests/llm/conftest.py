import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture
def awkward(spark):
    return make_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture
def empty(spark):
    return make_documents_df(spark, [])
