"""Tests for language identification."""

import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from loanlens.llm import jobs, language
from loanlens.llm.common.words import Words, mix64
from loanlens.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from loanlens.llm.learning import crf
from tests.llm.made_up import make_edge_case_rows


@pytest.fixture(scope="module")
def model(table):
    return fit_language_model(table("documents").where("doc_id % 2 = 0"))


@pytest.mark.parametrize("block", [2, 64])
def test_forward_backward_sums_over_all_paths(monkeypatch, block):
    monkeypatch.setattr(crf, "_BLOCK", block)
    rng = np.random.default_rng(0)
    potentials = rng.random((3, 9))
    transitions = rng.random((3, 3)) + 20 * np.eye(3)
    is_first = np.isin(np.arange(9), [0, 7, 8])
    marginals = np.zeros((3, 9))
    transition_counts = np.zeros((3, 3))
    total = 0
    for path in product(range(3), repeat=9):
        label_pairs = [(path[i - 1], path[i]) for i in np.flatnonzero(~is_first)]
        weight = potentials[path, range(9)].prod() * np.prod(
            [transitions[pair] for pair in label_pairs]
        )
        marginals[path, range(9)] += weight
        np.add.at(transition_counts, tuple(zip(*label_pairs)), weight)
        total += weight
    actual = crf.forward_backward(potentials, is_first, transitions)
    assert actual[0] == pytest.approx(marginals / total, abs=1e-5)
    assert actual[1] == pytest.approx(transition_counts / total, abs=1e-4)
    assert actual[2] == pytest.approx(np.log(total), abs=1e-4)


def reference_feature_indices(word: str) -> list[int]:
    """Return the hashed feature indices of a word, its byte affixes and its byte n-grams."""
    encoded = word.encode()
    feature_groups = [
        [affix] for n in (1, 2, 3, 4) for affix in (encoded[:n], encoded[-n:])
    ]
    feature_groups += [
        [encoded[i : i + n] for i in range(len(encoded) - n + 1)] for n in (2, 3)
    ]
    values = Words.of(pa.array([word])).hashes().tolist()
    for group_id, group in enumerate(feature_groups, 1):
        values += [
            int.from_bytes(feature, "little") | group_id << 56 for feature in group
        ]
    return [
        value >> 64 - crf._FEATURE_HASH_BITS
        for value in mix64(np.array(values, np.uint64)).tolist()
    ]


def brute_force_marginals(
    crf_model: crf.LinearChainCRF, words: list[str]
) -> np.ndarray:
    """Compute per-word label marginals by enumerating every label sequence."""
    scores = np.array(
        [
            crf_model.weights[:, reference_feature_indices(word)].sum(axis=1)
            for word in words
        ]
    ).T
    marginals = np.zeros(scores.shape)
    positions = range(len(words))
    for path in product(range(len(scores)), repeat=len(words)):
        transition_score = sum(crf_model.transitions[pair] for pair in pairwise(path))
        marginals[path, positions] += np.exp(
            scores[path, positions].sum() + transition_score
        )
    return marginals / marginals.sum(axis=0)


def test_predictions_match_brute_force_marginals(documents):
    languages = ("de", "en", "es")
    parameters = crf.LinearChainCRF.no_parameters(3)
    parameters[:] = np.random.default_rng(2).normal(0, 0.4, parameters.shape)
    crf_model = crf.LinearChainCRF(parameters)
    texts = [
        "The cat, the HAT",
        "a",
        "Übermäßig 3 años—sí",
        f"{'long' * 30} aaaa 漢字 of it",
    ]
    result_df = identify_languages(
        documents(enumerate(texts)), language.LanguageModel(languages, crf_model)
    )
    for row, text in zip(sorted(result_df.collect()), texts, strict=True):
        marginals = brute_force_marginals(
            crf_model, re.findall(r"[^\W\d_]+", text.lower())
        )
        mean_marginals = marginals.mean(axis=1)
        assert row.lang_pred == languages[mean_marginals.argmax()]
        assert row.score == pytest.approx(mean_marginals.max(), abs=1e-5)
        word_languages = [span.lang for span in row.spans for _ in range(span.n_words)]
        assert word_languages == [
            languages[label] for label in marginals.argmax(axis=0)
        ]


def test_gradient_matches_finite_differences():
    features = crf.WordFeatures.of(Words.of(pa.array(["the der the el und and"])))
    is_first = np.arange(6) % 4 == 0
    labels = np.array([0, 1, 0, 2, 1, 0])
    objective = crf.make_crf_objective(features, is_first, labels, 3)
    rng = np.random.default_rng(1)
    params = crf.LinearChainCRF.no_parameters(3).astype(float)
    active_indices = [0, 1, 2, *(3 + np.unique(features.slot))]
    params[:, active_indices] = rng.normal(0, 0.3, (3, len(active_indices)))
    params = params.ravel()
    for _ in range(3):
        step = 1e-3 * rng.normal(size=len(params)) * (params != 0)
        central_diff = (objective(params + step)[0] - objective(params - step)[0]) / 2
        assert objective(params)[1] @ step == pytest.approx(central_diff, abs=2e-5)


def test_training_uses_all_text_of_each_language_across_shards(documents, monkeypatch):
    monkeypatch.setattr(language, "SHARD_BYTES", 10_000)
    # Synthetic languages whose words appear only at the start and end of each long text.
    filler = " 1" * 20_000
    rows = [(i, f"{'bada gaba ' * 9}{filler} {'daba ' * 9}", "aa") for i in range(3)]
    rows.append((3, f"{'kitik ' * 20}{filler} {'sunus ' * 20}", "bb"))
    model = fit_language_model(documents(rows))
    test_df = documents(list(enumerate(["gaba", "daba", "kitik", "sunus"])))
    result_df = identify_languages(test_df, model)
    assert [row.lang_pred for row in sorted(result_df.collect())] == [
        "aa",
        "aa",
        "bb",
        "bb",
    ]


def test_tie_resolves_to_first_language():
    crf_model = crf.LinearChainCRF(crf.LinearChainCRF.no_parameters(2))
    untrained_model = language.LanguageModel(("de", "en"), crf_model)
    result = untrained_model.label(pa.array(["some words"]))
    assert (result["lang_pred"].to_pylist(), result["score"].tolist()) == (
        ["de"],
        [0.5],
    )


def test_held_out_accuracy(spark, corpus, table):
    rows = (
        jobs.document_languages(spark, corpus)
        .join(table("documents"), "doc_id")
        .collect()
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert (
        len(rows) == 1000 and 200 < len(is_correct) < 300 and np.mean(is_correct) > 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_detects_language_switch_positions(model, table, documents):
    held_out_rows = sorted(
        table("documents").where("doc_id % 2 = 1 AND n_chars > 2000").collect()
    )
    words_by_lang = {
        row.lang: [word for word in row.text.split() if word.isalpha()][-60:]
        for row in held_out_rows
    }
    text = " ".join(
        [*words_by_lang["de"], *words_by_lang["es"][:20], *words_by_lang["en"][:30]]
    )
    result = identify_languages(documents([(1, text)]), model).first()
    assert result.lang_pred == "de" and result.score == pytest.approx(
        60 / 110, abs=0.05
    )
    assert [span.lang for span in result.spans] == ["de", "es", "en"]
    assert [span.first_word for span in result.spans] == pytest.approx(
        [0, 60, 80], abs=3
    )


def test_edge_case_rows(model, documents):
    docs_df = documents([*make_edge_case_rows(), (8, "😀 ©"), (9, "ª"), (10, "漢字")])
    rows = identify_languages(docs_df, model).collect()
    assert len(rows) == 12 and all(0 <= row.score <= 1 for row in rows)
    assert {
        row.doc_id: row.score for row in rows if row.lang_pred == "und"
    } == dict.fromkeys((1, 2, 3, 4, 8), 0)
    identified_df = drop_unidentified(docs_df, model, min_score=0)
    assert identified_df.columns == docs_df.columns and identified_df.count() == 7
    assert fit_language_model(docs_df).languages == ("en",)


def test_empty_input_and_no_labelled_training_data(model, documents):
    assert identify_languages(documents([]), model).isEmpty()
    for rows in ([], [(1, "text", None)]):
        result_df = identify_languages(
            documents([(1, "text")]), fit_language_model(documents(rows))
        )
        assert result_df.collect() == [(1, "und", 0, [])]
