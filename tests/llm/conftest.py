"""Fixtures for the corpus operator tests."""

import os

import pytest

from tests.builders import make_df
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, with_conflicting_columns


@pytest.fixture(scope="session")
def tokenizer_folder():
    """Return the directory of public tokenizer files, or skip if it is not configured."""
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Return documents with edge-case text, duplicate rows, a duplicate ID, null IDs and conflicting column names."""
    extra_rows = [
        (20, "twice the same row"),
        (20, "twice the same row"),
        (20, "the same id again"),
        *[(None, "no id")] * 2,
    ]
    return with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, [*enumerate(EDGE_CASE_TEXTS), *extra_rows])
    )


@pytest.fixture(scope="session")
def no_documents(spark):
    """Return an empty documents DataFrame."""
    return with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, []))
