"""Fixtures for the corpus tests."""

import pytest

from loanlens.llm.jobs import read_corpus_table
from loanlens.sources.frames import create_local_df
from tests.llm.made_up import DOCUMENTS_SCHEMA


@pytest.fixture(scope="session")
def corpus(book) -> str:
    """Path to the corpus tables, which contain 1,000 documents."""
    return book


@pytest.fixture(scope="session")
def table(spark, corpus):
    """Return a function that reads a corpus table by name."""
    return lambda name: read_corpus_table(spark, corpus, name)


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that builds a DataFrame from ``(doc_id, text[, lang[, source]])`` tuples.

    Extra columns named after the operators' internal columns are added to expose name collisions.
    """
    colliding_names = (
        "n size score kept root node row position sketch fingerprint label seed".split()
    )

    def create_documents_df(rows):
        padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
        extra_cols = (f"'mine' AS {name}" for name in colliding_names)
        return (
            create_local_df(spark, padded_rows, DOCUMENTS_SCHEMA)
            .selectExpr("*", *extra_cols)
            .repartition(3)
        )

    return create_documents_df
