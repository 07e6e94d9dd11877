"""Tests for exact deduplication."""

from hashlib import sha256

import pytest

from loanlens.llm import jobs, statements
from loanlens.llm.common import bloom
from loanlens.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from tests.comparing import assert_same_rows
from tests.llm.made_up import make_edge_case_rows, run_statement


@pytest.mark.parametrize("max_cells", [1 << 20, 1])
def test_groups_match_sql_even_with_saturated_bloom_filter(
    spark, corpus, monkeypatch, max_cells
):
    monkeypatch.setattr(bloom, "MAX_CELLS", max_cells)
    expected = run_statement(corpus, statements.EXACT_DUPLICATE_GROUPS)
    assert_same_rows(jobs.exact_duplicate_groups(spark, corpus), expected)


def test_edge_case_rows(documents):
    rows = [
        *make_edge_case_rows(),
        (10, "Same"),
        (11, "same"),
        (12, "same "),
        (13, "same"),
        (None, "same"),
    ]
    actual = find_exact_duplicates(documents(rows)).collect()
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (3, 4, 5, 6, 10, 12, None)]
    empty_text_rows = [(1, 2, 2, False), (2, 2, 2, True)]
    identical_rows = [(7, 7, 2, True)] * 2
    same_text_rows = [(11, 13, 3, False), (13, 13, 3, True), (None, 13, 3, False)]
    expected = [*unique_rows, *empty_text_rows, *identical_rows, *same_text_rows]
    assert sorted((tuple(row[:4]) for row in actual), key=str) == sorted(
        expected, key=str
    )
    assert {row.text_sha256 for row in actual if row.keep_id == 2} == {
        sha256(b"").hexdigest()
    }


@pytest.mark.parametrize("large", [False, True])
def test_keeps_one_row_per_text_and_preserves_columns(documents, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    docs_df = documents(
        [*make_edge_case_rows(), *((i, "hot") for i in range(100, 400)), (None, "hot")]
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == sorted(
        [*"234567", "399", "None"]
    )


def test_empty_input(documents):
    assert find_exact_duplicates(documents([])).isEmpty()
    assert drop_exact_duplicates(documents([])).isEmpty()
