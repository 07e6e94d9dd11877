"""License detection using a paragraph classifier, with predictions confirmed by template matching.

A sparse logistic regression over word n-grams classifies each paragraph as a known license family,
an unknown license, or non-license text. It is trained on augmented variants of known notices and
on paragraphs sampled from the corpus. Held-out variants are used to calibrate the softmax
temperature and the minimum probability required to report a family.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    lit,
    make_valid_utf8,
    size,
    split,
)

from loanlens.llm.common.samples import draw, join_labelled_texts, sample_labels
from loanlens.llm.common.words import (
    Words,
    to_list_array,
    apply_text_udf,
    split_normalized_words,
    window_hashes,
)
from loanlens.llm.learning.linear import (
    SoftmaxModel,
    SparseRows,
    fit_softmax,
    log_softmax,
)
from loanlens.llm.license_notices import (
    NEGATED_PREFIXES,
    NOTICE_PREFIXES,
    NOTICES,
    NON_LICENSE_TEXTS,
    UNKNOWN_LICENSE_TEMPLATES,
)

UNKNOWN = "unknown"

_MIN_SIMILARITY = 0.6
_VARIANTS_PER_CLASS = 120
_STRAY_WORD_EXAMPLES = 600
_NEGATED_EXAMPLES = 600
_SURROUNDING_CHARS = 2000
_FINDINGS_SCHEMA = (
    "findings array<struct<paragraph: int, family: string, probability: double, "
    "similarity: double, confirmed: boolean>>"
)


@dataclass(frozen=True)
class LicenseModel:
    """License classifier whose classes are ``families``, unknown license and non-license, in order.

    ``vocabulary`` holds the n-gram hashes used as features. ``templates`` holds the bigram hashes
    of each known notice, grouped by family, with the unknown license templates last.
    """

    families: tuple[str, ...]
    vocabulary: np.ndarray
    templates: tuple[list[frozenset[int]], ...]
    regression: SoftmaxModel | None = None
    temperature: float = 1.0
    min_probability: float = 0.5

    def features(self, words: Words) -> SparseRows:
        """Return binary unigram and bigram features for each paragraph."""
        hashes = words.hashes()
        row_indices = words.owners()
        starts = words.window_starts(2)
        ngrams = np.concatenate([hashes, window_hashes(hashes, 2)[starts]])
        col_indices = pd.Index(self.vocabulary).get_indexer(ngrams)
        in_vocab = col_indices >= 0
        vocab_size = len(self.vocabulary)
        flat_indices = np.unique(
            np.concatenate([row_indices, row_indices[starts]])[in_vocab] * vocab_size
            + col_indices[in_vocab]
        )
        return SparseRows(
            len(words.counts),
            *np.divmod(flat_indices, vocab_size),
            np.ones(len(flat_indices))
        )

    def log_probabilities(self, paragraphs: pa.Array) -> np.ndarray:
        scores = self.regression.scores(
            self.features(split_normalized_words(paragraphs))
        )
        return log_softmax(scores / self.temperature)

    def similarity(self, bigrams: frozenset[int], family_idx: int) -> float:
        """Return the highest bigram overlap coefficient with any of the family's templates."""
        return max(
            len(bigrams & template) / min(len(template), max(len(bigrams), 4))
            for template in self.templates[family_idx]
        )

    def echoes_a_template(self, bigrams: frozenset[int]) -> bool:
        """Return whether a paragraph shares at least two bigrams with any one template."""
        return any(
            len(bigrams & template) > 1
            for group in self.templates
            for template in group
        )

    def scan(self, texts: pa.Array) -> dict:
        """Return the license ``findings`` for each text."""
        lines = pc.split_pattern(texts, "\n")
        paragraphs = lines.flatten()
        doc_indices = lines.value_parent_indices().to_numpy()
        probs = np.exp(self.log_probabilities(paragraphs))
        findings = []
        candidates = np.flatnonzero(probs[:, -1] < 0.5)
        bigrams = {i: _bigram_hashes(paragraphs[i].as_py()) for i in candidates}
        matches = [i for i in candidates if self.echoes_a_template(bigrams[i])]
        for i in matches:
            family_idx = int(probs[i, : len(self.families)].argmax())
            similarity = self.similarity(bigrams[i], family_idx)
            is_confident = probs[i, family_idx] >= self.min_probability
            confirmed = is_confident and similarity >= _MIN_SIMILARITY
            findings.append(
                {
                    "paragraph": int(i - np.searchsorted(doc_indices, doc_indices[i])),
                    "family": self.families[family_idx] if confirmed else UNKNOWN,
                    "probability": (
                        probs[i, family_idx] if confirmed else 1 - probs[i, -1]
                    ),
                    "similarity": similarity,
                    "confirmed": bool(confirmed),
                }
            )
        counts = np.bincount(doc_indices[matches], minlength=len(texts))
        return {"findings": to_list_array(pa.array(findings), counts)}


def fit_license_model(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    max_examples: int = 1500,
    seed: int = 0,
) -> LicenseModel:
    """Train a classifier for the families in ``notices``, using corpus paragraphs as negatives.

    One full paragraph is sampled from each of up to ``max_examples`` documents. No labels are
    needed: a paragraph is treated as non-license text unless it overlaps a template. If ``docs`` is
    empty, only the built-in negatives are used. Each notice must have at least three words.
    """
    families = tuple(sorted(notices))
    class_texts = [*(notices[family] for family in families), UNKNOWN_LICENSE_TEMPLATES]
    vocab_texts = [
        *NOTICE_PREFIXES,
        *NEGATED_PREFIXES,
        *NON_LICENSE_TEXTS,
        *(text for group in class_texts for text in group),
    ]
    vocab_texts += [
        _replace_prefix(text, prefix)
        for text in vocab_texts
        for prefix in NOTICE_PREFIXES
    ]
    bigrams = np.array(
        [*frozenset().union(*map(_bigram_hashes, set(vocab_texts)))], np.uint64
    )
    vocabulary = np.union1d(
        split_normalized_words(pa.array(vocab_texts)).hashes(), bigrams
    )
    templates = tuple([_bigram_hashes(text) for text in group] for group in class_texts)
    model = LicenseModel(families, vocabulary, templates)
    sampled = _sample_paragraphs(docs, max_examples)
    background = [
        text for text in sampled if not model.echoes_a_template(_bigram_hashes(text))
    ]
    rng = Random(seed)
    texts, labels = _generate_examples(
        [*class_texts, NON_LICENSE_TEXTS], background, rng
    )
    features = model.features(split_normalized_words(texts))
    regression = fit_softmax(
        features, labels, len(families) + 2, len(model.vocabulary), penalty=0.1
    )
    holdout = _generate_examples([*class_texts, NON_LICENSE_TEXTS], background, rng)
    return _calibrate_model(replace(model, regression=regression), *holdout)


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return ``doc_id``, the sorted distinct ``licenses`` and the ``findings`` for each row.

    Each line is a paragraph, indexed from 0. A paragraph produces a finding if its probability of
    being license text exceeds 0.5 and it overlaps a known template. The finding reports the most
    probable family (ties broken by name) if it meets the probability threshold and matches one of
    that family's templates, and ``unknown`` otherwise. Negated notices report no license.

    Rows are scored independently and texts are never truncated. Null and empty texts have no
    findings. Empty input gives empty output, and other columns are ignored regardless of name.
    """
    scanned = docs.select(
        "doc_id",
        apply_text_udf(model.scan, _FINDINGS_SCHEMA)["findings"].alias("findings"),
    )
    licenses = array_sort(array_distinct("findings.family"))
    return scanned.select("doc_id", licenses.alias("licenses"), "findings")


def _bigram_hashes(text: str) -> frozenset[int]:
    return frozenset(
        window_hashes(split_normalized_words(pa.array([text])).hashes(), 2).tolist()
    )


def _replace_prefix(text: str, prefix: str) -> str:
    return re.sub("^(This work is l|L)icensed under", prefix, text)


def _sample_paragraphs(docs: DataFrame, max_examples: int) -> list[str]:
    sample = sample_labels(docs.select("doc_id", lit(0).alias("label")), max_examples)
    lines = split(make_valid_utf8("text"), "\n")
    paragraph = lines[(draw("doc_id", lit(1)) * size(lines)).cast("int")]
    sampled_docs = join_labelled_texts(docs, sample).dropna()
    return sorted(row[0] for row in sampled_docs.select(paragraph).collect())


def _generate_examples(
    class_texts: Sequence[Sequence[str]], background: list[str], rng: Random
) -> tuple[pa.Array, np.ndarray]:
    """Generate augmented examples per class, adding background and empty texts to the last one."""
    # Context paragraphs are reused many times, so long ones are only used as standalone examples.
    contexts = [
        text for text in background if len(text) <= _SURROUNDING_CHARS
    ] or NON_LICENSE_TEXTS
    texts = [
        _augment_text(rng.choice(group), contexts, rng)
        for group in class_texts
        for _ in range(_VARIANTS_PER_CLASS)
    ]
    # Add negatives so that isolated words from a notice are not classified as a license.
    for _ in range(_STRAY_WORD_EXAMPLES):
        words = re.findall(r"\w+", rng.choice(rng.choice(class_texts)))
        texts.append(
            " then ".join(rng.sample(words, min(len(words), rng.randint(1, 3))))
        )
    # Negated notices are also negative examples.
    negatable = [
        text
        for group in class_texts
        for text in group
        if _replace_prefix(text, "") != text
    ]
    for _ in range(_NEGATED_EXAMPLES if negatable else 0):
        texts.append(
            _replace_prefix(rng.choice(negatable), rng.choice(NEGATED_PREFIXES))
        )
    texts += [*background, *[""] * _VARIANTS_PER_CLASS]
    labels = np.minimum(
        np.arange(len(texts)) // _VARIANTS_PER_CLASS, len(class_texts) - 1
    )
    return pa.array(texts), labels


def _augment_text(text: str, background: Sequence[str], rng: Random) -> str:
    """Randomly replace the prefix, drop lowercase words and add surrounding background text."""
    words = (
        _replace_prefix(text, rng.choice(NOTICE_PREFIXES))
        .replace("{}", "Example")
        .split()
    )
    # Keep capitalised words: they name the license, so dropping them would change the class.
    words = [word for word in words if not word.islower() or rng.random() > 0.1]
    before, after = (rng.choice(background) * (rng.random() < 0.3) for _ in range(2))
    return " ".join([before, *words, after])


def _calibrate_model(
    model: LicenseModel, texts: pa.Array, labels: np.ndarray
) -> LicenseModel:
    """Fit the temperature by maximum likelihood and a threshold rejecting 99% of unknown licenses."""
    log_probs = model.log_probabilities(texts)
    row_indices = np.arange(len(labels))
    temperature = max(
        np.geomspace(0.5, 4, 22),
        key=lambda t: log_softmax(log_probs / t)[row_indices, labels].sum(),
    )
    n_families = len(model.families)
    false_positive_probs = np.exp(
        log_softmax(log_probs[labels == n_families] / temperature)
    )[:, :n_families].max(axis=1)
    threshold = max(
        float(np.quantile(false_positive_probs, 0.99)), model.min_probability
    )
    return replace(model, temperature=float(temperature), min_probability=threshold)
