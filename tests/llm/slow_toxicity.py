"""Naive reference implementation of the toxicity model's components. ASCII text only."""

import math
import re
import string
from collections import Counter
from itertools import pairwise

from loanlens.llm.toxicity import INSULTS, SECOND_PERSON_PRONOUNS

STRONG_LOG_RATIO = math.log(30)


def tokenize(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def expand_prefix_terms(word: str) -> list[str]:
    return [word, *(word[:n] + "-" for n in range(4, 8) if len(word) >= n)]


def lexicon(texts: list[str], labels: list[int]) -> dict[str, float]:
    """Return the toxic-to-clean log frequency ratio of terms with enough support and ratio >= 8."""
    term_counts = (Counter(), Counter())
    toxic_doc_freq = Counter()
    for text, label in zip(texts, labels):
        doc_counts = Counter(
            term for word in tokenize(text) for term in expand_prefix_terms(word)
        )
        for term, n in doc_counts.items():
            term_counts[label][term] += min(n, 4)
            toxic_doc_freq[term] += label
    clean, toxic = term_counts
    toxic_share = (toxic.total() + 1) / (toxic.total() + clean.total() + 2)
    supported = [
        term for term, n in toxic_doc_freq.items() if n >= max(sum(labels) / 100, 2)
    ]
    ratios = {
        x: (toxic[x] / toxic_share + 2) / (clean[x] / (1 - toxic_share) + 2)
        for x in supported
    }
    return {term: math.log(ratio) for term, ratio in ratios.items() if ratio >= 8}


def features(text: str, term_weights: dict[str, float]) -> list[float]:
    words, seen, weights = tokenize(text), set(), []
    for i, word in enumerate(words):
        is_new = (i // 200, word) not in seen
        seen.add((i // 200, word))
        weight = is_new * max(
            term_weights.get(term, 0) for term in expand_prefix_terms(word)
        )
        weights.append(max(weight, STRONG_LOG_RATIO * (word in INSULTS)))
    strong_indices = [
        i for i, weight in enumerate(weights) if weight >= STRONG_LOG_RATIO
    ]
    pronoun_indices = [
        i for i, word in enumerate(words) if word in SECOND_PERSON_PRONOUNS
    ]
    obfuscated = [
        x
        for x in re.findall("[a-z0-9@$*]+", text.lower())
        if re.search("[01345@$*][a-z]", x)
    ]
    n = max(len(words), 1)
    leetspeak_table = str.maketrans("01345@$", "oieasas")
    return [
        sum(word in INSULTS for word in words) / n,
        sum(word.translate(leetspeak_table) in INSULTS for word in obfuscated) / n,
        sum(weight > 0 for weight in weights) / n,
        len(strong_indices) / n,
        sum(weights) / n,
        len(strong_indices),
        max(
            (sum(i <= j < i + 50 for j in strong_indices) for i in strong_indices),
            default=0,
        ),
        len(pronoun_indices) / n,
        sum(any(abs(i - j) <= 4 for j in pronoun_indices) for i in strong_indices) / n,
        sum(map(str.isupper, text)) / max(sum(map(str.isalpha, text)), 1),
        sum(char in string.punctuation for char in text) / (len(text) + 1),
        text.count("!") / (len(text) + 1),
        len(obfuscated) / n,
        len(words),
    ]


def boosted_margins(
    rows: list, labels: list[int], n_trees: int, *, rising: bool
) -> list[float]:
    """Return the training margins of depth-3 gradient-boosted trees with exhaustive split search.

    If ``rising`` is set, the right child of each split must have a larger step than the left.
    """
    margins = [math.log((sum(labels) + 0.5) / (len(labels) - sum(labels) + 0.5))] * len(
        rows
    )
    for _ in range(n_trees):
        probabilities = [1 / (1 + math.exp(-margin)) for margin in margins]
        grad_hess = [
            (label - p, p * (1 - p)) for label, p in zip(labels, probabilities)
        ]
        for leaf in _leaves(rows, grad_hess, list(range(len(rows))), 3, rising):
            step, _ = _newton_step(grad_hess, leaf)
            for i in leaf:
                margins[i] += 0.2 * step
    return margins


def isotonic_rates(scores: list[float], labels: list[int]) -> list[float]:
    """Return the isotonic regression fit at each score, using the max-min formula."""

    def mean_label(low: float, high: float) -> float:
        labels_in_range = [
            label for score, label in zip(scores, labels) if low <= score <= high
        ]
        return sum(labels_in_range) / len(labels_in_range)

    bounds = set(scores)
    return [
        max(
            min(mean_label(low, high) for high in bounds if high >= x)
            for low in bounds
            if low <= x
        )
        for x in scores
    ]


def _newton_step(grad_hess: list, indices: list[int]) -> tuple[float, float]:
    """Return the Newton step and its gain for the rows at ``indices``."""
    residual_sum = sum(grad_hess[i][0] for i in indices)
    step = residual_sum / (sum(grad_hess[i][1] for i in indices) + 1)
    return step, residual_sum * step


def _leaves(
    rows: list, grad_hess: list, indices: list[int], depth: int, rising: bool
) -> list:
    best_gain, best_split = _newton_step(grad_hess, indices)[1] + 1e-9, None
    for feature in range(len(rows[0]) if depth else 0):
        for threshold, _ in pairwise(sorted({rows[i][feature] for i in indices})):
            left = [i for i in indices if rows[i][feature] <= threshold]
            right = [i for i in indices if rows[i][feature] > threshold]
            steps, gains = zip(
                _newton_step(grad_hess, left), _newton_step(grad_hess, right)
            )
            is_valid = min(len(left), len(right)) >= 3 and (
                steps[1] > steps[0] or not rising
            )
            if is_valid and sum(gains) > best_gain:
                best_gain, best_split = sum(gains), (left, right)
    if best_split is None:
        return [indices]
    return [
        leaf
        for child in best_split
        for leaf in _leaves(rows, grad_hess, child, depth - 1, rising)
    ]
