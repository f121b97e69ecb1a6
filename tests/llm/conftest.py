"""Fixtures that build small test corpora."""

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def awkward_docs(spark):
    return documents(spark, EDGE_CASE_ROWS)
