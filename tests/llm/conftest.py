"""Document DataFrame fixtures, read from Parquet as in production."""

import pytest

from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, write_documents
from tradeloom.llm.queries import read_table


@pytest.fixture(scope="session")
def documents(spark, tmp_path_factory):
    """Return a factory that builds a DataFrame from (doc_id, text[, lang[, source]]) rows."""

    def create_df(rows, extra_columns=()):
        return read_table(
            spark,
            write_documents(tmp_path_factory.mktemp("corpus"), rows, extra_columns),
        )

    return create_df


@pytest.fixture(scope="session")
def odd_docs(documents):
    """Documents with nulls, blank and very long texts, duplicates and conflicting column names."""
    return documents(EDGE_CASE_ROWS, CONFLICTING_COLUMNS)


@pytest.fixture(scope="session")
def no_docs(documents):
    return documents([])
