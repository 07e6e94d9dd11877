"""Tests for importance resampling and the quickselect it uses."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from loanlens.llm import importance, jobs
from loanlens.llm.common import selection
from loanlens.llm.statements import IMPORTANCE_SAMPLE
from loanlens.sources.frames import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.made_up import make_edge_case_rows, generate_text, run_statement


def reference_sample(rows, targets, max_words, n_buckets, percent) -> list[tuple]:
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text):
        words = tokenize(text)
        ngram_sizes = range(1, max_words + 1)
        ngrams = (
            words[i : i + n] for n in ngram_sizes for i in range(len(words) - n + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % n_buckets for ngram in ngrams]

    corpus_counts = Counter(bucket for row in rows for bucket in hash_ngrams(row[1]))
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    n_corpus = corpus_counts.total() + n_buckets
    n_target = target_counts.total() + n_buckets
    ratios = (
        (target_counts[x] + 1) * n_corpus / ((corpus_counts[x] + 1) * n_target)
        for x in range(n_buckets)
    )
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    eligible, ineligible = [], []
    for doc_id, text, *_ in rows:
        doc_log_ratios = [log_ratios[bucket] for bucket in hash_ngrams(text)]
        weight = sum(doc_log_ratios) // max(len(doc_log_ratios), 1)
        uniform = (
            int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        score = (
            None
            if doc_id is None
            else weight + math.floor(-1000 * math.log(-math.log(uniform)))
        )
        is_eligible = doc_id is not None and len(tokenize(text)) >= 20
        (eligible if is_eligible else ineligible).append(
            (doc_id, len(doc_log_ratios), weight, score)
        )
    eligible.sort(key=lambda row: (-row[3], row[0]))
    sample_size = percent * len(eligible) // 100
    ranked = enumerate([*eligible, *ineligible], 1)
    return [(*row, rank if rank <= sample_size else None) for rank, row in ranked]


def test_job_matches_sql(spark, small_book):
    expected = run_statement(small_book, IMPORTANCE_SAMPLE)
    assert_same_rows(jobs.importance_sample(spark, small_book), expected)


@pytest.mark.parametrize(
    "max_words, n_buckets, percent", [(2, 10_000, 50), (3, 97, 100)]
)
def test_resample_matches_reference_on_edge_case_rows(
    documents, as_if_large, max_words, n_buckets, percent
):
    rows = [
        *make_edge_case_rows(),
        *((10 + n, generate_text(15 + n, n).title() + " É_x9—y") for n in range(30)),
    ]
    rows += [(99, generate_text(25, 3))] * 40
    targets = [generate_text(40, 3), generate_text(40, 12), None, ""]
    docs_df = documents(rows)
    target_df = documents(list(enumerate(targets)))
    weights = importance.fit_importance_weights(
        docs_df, target_df, importance.HashedNgrams(max_words, n_buckets)
    )
    actual = map(tuple, importance.resample(docs_df, weights, percent).collect())
    assert Counter(actual) == Counter(
        reference_sample(rows, targets, max_words, n_buckets, percent)
    )


def test_samples_documents_similar_to_target_and_preserves_columns(documents):
    target_text = " ".join(["alpha beta gamma"] * 10)
    docs_df = documents(
        [(n, target_text if n < 20 else generate_text(300, n)) for n in range(200)]
    )
    weights = importance.fit_importance_weights(
        docs_df, documents([(n, target_text) for n in range(50_000)])
    )
    sampled_df = importance.select_sampled_documents(
        docs_df, importance.resample(docs_df, weights, percent=10)
    )
    assert sampled_df.columns == docs_df.columns
    ids = [row.doc_id for row in sampled_df.collect()]
    assert len(ids) == 20 and sum(doc_id < 20 for doc_id in ids) >= 18


def test_empty_input(documents):
    weights = importance.fit_importance_weights(documents([]), documents([]))
    assert not weights.values.any()
    assert importance.resample(documents([]), weights).collect() == []


def test_quickselect_matches_sort_with_tied_keys(spark, monkeypatch):
    monkeypatch.setattr(selection, "PIVOTS", 7)
    rng = random.Random(5)
    keys = [(rng.randrange(-3, 3), rng.randrange(60)) for _ in range(400)] + [
        (0, 0)
    ] * 200
    keys += [(-(2**63), 2**63 - 1)]
    df = create_local_df(spark, keys, "a long, b long")
    for k in (1, 150, 350, len(keys)):
        assert selection.kth_smallest(df, ["a", "b"], k) == sorted(keys)[k - 1]
    with pytest.raises(ValueError, match="number of rows"):
        selection.kth_smallest(df, ["a", "b"], len(keys) + 1)
