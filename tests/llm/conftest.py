import pytest

from auditloom.session import using_settings
from tests.llm.support import EDGE_CASE_ROWS, make_documents, with_conflicting_columns


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with using_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return make_documents(spark, [])
