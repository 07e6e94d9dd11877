"""Tests for license detection, using synthetic notices with wording unseen in training."""

import re
from dataclasses import replace
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from loanlens.llm import jobs, licenses
from loanlens.llm.common.words import Words, window_hashes
from loanlens.llm.learning.linear import SparseRows, fit_softmax
from loanlens.llm.license_notices import NOTICES, UNKNOWN_LICENSE_TEMPLATES
from loanlens.llm.licenses import fit_license_model, scan_licenses
from tests.llm.made_up import make_edge_case_rows, generate_text

LICENSE_EXAMPLES = {
    "This library is distributed under the MIT license": ["MIT"],
    "Copyright 2020 Example Ltd. ALL RIGHTS RESERVED": ["proprietary"],
    "The code is available under the Apache License, Version 2.0 only.": ["Apache"],
    "Photos are licensed under CC BY-SA 4.0, mostly.": ["CC-BY-SA"],
    "Photos are licensed under CC BY 4.0, mostly.": ["CC-BY"],
    "It comes under the GNU Lesser General Public License, version 2.1": ["LGPL"],
    "It comes under the GNU General Public License, version 3": ["GPL"],
    "Licensed under the Frobnicator Community License.": ["unknown"],
    "SPDX-License-Identifier: Zlib": ["unknown"],
    "She studied at MIT and lost her license.": [],
    "This work is not licensed under the MIT License.": [],
    "The photos are not released under the Apache License, Version 2.0.": [],
    "All of the seats were reserved.": [],
}


@pytest.fixture(scope="module")
def model(table):
    return fit_license_model(table("documents"))


@cache
def gram_hash(gram: tuple[str, ...]) -> int:
    hashes = Words.of(pa.array(gram)).hashes()
    return int((window_hashes(hashes, 2) if len(gram) == 2 else hashes)[0])


def extract_ngrams(text: str) -> tuple[set, set]:
    """Return the sets of unigrams and bigrams in the text."""
    tokens = re.findall(r"[^\W_]+", text.lower())
    return {(token,) for token in tokens}, set(pairwise(tokens))


def reference_findings(model, text: str) -> list[tuple]:
    """Classify each paragraph by summing n-gram weights and checking bigram overlap."""
    feature_index = {gram: i for i, gram in enumerate(model.vocabulary.tolist())}
    findings = []
    template_bigrams = [
        extract_ngrams(x)[1]
        for templates in (*NOTICES.values(), UNKNOWN_LICENSE_TEMPLATES)
        for x in templates
    ]
    for i, paragraph in enumerate(text.split("\n")):
        unigrams, bigrams = extract_ngrams(paragraph)
        active_features = [
            feature_index[x]
            for x in map(gram_hash, unigrams | bigrams)
            if x in feature_index
        ]
        logits = model.regression.bias + model.regression.weights[
            :, active_features
        ].sum(axis=1)
        exp_logits = np.exp(logits / model.temperature)
        *family_probs, _, background_prob = exp_logits / exp_logits.sum()
        if background_prob >= 0.5 or not any(
            len(bigrams & template) > 1 for template in template_bigrams
        ):
            continue
        family = model.families[family_probs.index(max(family_probs))]
        notice_bigrams = [extract_ngrams(notice)[1] for notice in NOTICES[family]]
        similarity = max(
            len(bigrams & x) / min(len(x), max(len(bigrams), 4)) for x in notice_bigrams
        )
        if max(family_probs) >= model.min_probability and similarity >= 0.6:
            findings.append((i, family, max(family_probs), similarity, True))
        else:
            findings.append((i, "unknown", 1 - background_prob, similarity, False))
    return findings


def test_findings_match_reference_implementation(model, documents):
    notices = [
        text.replace("{}", "Example")
        for templates in NOTICES.values()
        for text in templates
    ]
    lines = [*LICENSE_EXAMPLES, *notices, *(text[: len(text) // 2] for text in notices)]
    texts = [
        f"{generate_text(i % 9, i)}\n{line}\n\n{lines[-i]}"
        for i, line in enumerate(lines)
    ]
    rows = sorted(scan_licenses(documents(list(enumerate(texts))), model).collect())
    for row, text in zip(rows, texts, strict=True):
        expected = [
            pytest.approx(finding) for finding in reference_findings(model, text)
        ]
        assert [tuple(finding) for finding in row.findings] == expected
    assert {family for row in rows for family in row.licenses} == {*NOTICES, "unknown"}


def test_softmax_regression_matches_batch_gradient_descent():
    rng = np.random.default_rng(0)
    features = rng.random((60, 8)) < 0.4
    labels = rng.integers(0, 3, 60)
    weights, bias = np.zeros((3, 8)), np.zeros(3)
    for _ in range(5000):
        exp_logits = np.exp(features @ weights.T + bias)
        errors = exp_logits / exp_logits.sum(axis=1, keepdims=True) - np.eye(3)[labels]
        weights -= 0.02 * (errors.T @ features + weights)
        bias -= 0.02 * errors.sum(axis=0)
    sparse_features = SparseRows(60, *np.nonzero(features), np.ones(features.sum()))
    fitted = fit_softmax(sparse_features, labels, 3, 8, penalty=1)
    assert fitted.scores(sparse_features) == pytest.approx(
        features @ weights.T + bias, abs=0.02
    )


def test_family_ties_are_broken_alphabetically(model):
    apache_idx = model.families.index("Apache")
    mit_idx = model.families.index("MIT")
    weights = model.regression.weights.copy()
    bias = model.regression.bias.copy()
    weights[mit_idx], bias[mit_idx] = weights[apache_idx], bias[apache_idx]
    regression = replace(model.regression, weights=weights, bias=bias)
    tied_model = replace(model, regression=regression, min_probability=0.4)
    findings = tied_model.scan(
        pa.array(["Licensed under the Apache License, Version 2.0."])
    )["findings"]
    assert [finding["family"] for finding in findings[0].as_py()] == ["Apache"]


def test_classifies_unseen_wording(model, documents):
    rows = scan_licenses(documents(list(enumerate(LICENSE_EXAMPLES))), model).collect()
    assert (
        dict(zip(LICENSE_EXAMPLES, (row.licenses for row in sorted(rows))))
        == LICENSE_EXAMPLES
    )


def test_corpus_job_detects_all_notices_without_false_positives(spark, corpus, table):
    markers = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    rows = (
        jobs.license_findings(spark, corpus)
        .join(table("documents"), "doc_id")
        .collect()
    )
    assert len(rows) == 1000 and any(row.licenses for row in rows)
    for row in rows:
        assert row.licenses == [
            family for family, marker in markers.items() if marker in row.text
        ]


def test_background_paragraphs_are_not_truncated(documents):
    assert licenses._sample_paragraphs(documents([(1, generate_text(500, 1))]), 10) == [
        generate_text(500, 1)
    ]


def test_handles_edge_case_rows_and_reports_paragraph_indices(model, documents):
    text = (
        f"All rights reserved.\n\n{generate_text(100_000, 1)}\nReleased under the MIT License.\n"
        * 2
    )
    rows = scan_licenses(
        documents([*make_edge_case_rows(), (9, text)]), model
    ).collect()
    (flagged_row,) = (row for row in rows if row.findings)
    assert len(rows) == 10 and flagged_row.licenses == ["MIT", "proprietary"]
    assert [finding.paragraph for finding in flagged_row.findings] == [0, 3, 4, 7]
    assert all(
        finding.confirmed and 0.5 <= finding.probability <= 1
        for finding in flagged_row.findings
    )


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_fits_on_empty_or_edge_case_input(documents, rows):
    model = fit_license_model(documents(rows))
    assert scan_licenses(
        documents([(1, "All rights reserved.")]), model
    ).first().licenses == ["proprietary"]
    assert scan_licenses(documents([]), model).isEmpty()
