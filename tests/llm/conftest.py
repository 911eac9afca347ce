from __future__ import annotations

import pytest

from nightaudit.llm.queries import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, write_documents


@pytest.fixture
def docs(spark):
    return lambda rows: make_documents_df(spark, rows)


@pytest.fixture(scope="session")
def odd_corpus(spark, data_dir, tmp_path_factory):
    """Return a directory containing the smallest document sample plus two copies of each edge-case text."""
    edge_cases_df = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS * 2, start=-100))
    return write_documents(
        read_table(spark, str(data_dir / "sf0.001")).union(edge_cases_df),
        tmp_path_factory.mktemp("corpus"),
    )
