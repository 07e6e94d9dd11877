"""A linear-chain conditional random field that labels words with their language."""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

from loanlens.llm.common.words import Words, mix64, ranges
from loanlens.llm.learning.linear import minimise

_FEATURE_HASH_BITS = 18
_AFFIX_BYTES = (1, 2, 3, 4)
_GRAM_BYTES = (2, 3)
_BLOCK = 64
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class WordFeatures:
    """Hashed features, computed once per distinct word.

    ``spelling[i]`` is the vocabulary index of word ``i``, and vocabulary entry ``owner[j]`` has the
    feature index ``slot[j]``. The features are the whole word, its prefixes and suffixes, and its
    byte n-grams.
    """

    spelling: np.ndarray
    n_spellings: int
    owner: np.ndarray
    slot: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "WordFeatures":
        word_to_vocab, vocab_hashes, start, end = words.spellings(words.hashes())
        vocab_idx = np.arange(len(vocab_hashes))
        feature_groups = [(vocab_idx, vocab_hashes)]
        for n_bytes in _AFFIX_BYTES:
            n = np.minimum(end - start, n_bytes)
            feature_groups += [
                (vocab_idx, words.read(start, n)),
                (vocab_idx, words.read(end - n, n)),
            ]
        for n_bytes in _GRAM_BYTES:
            n = np.maximum(end - start - n_bytes + 1, 0)
            feature_groups.append(
                (np.repeat(vocab_idx, n), words.read(ranges(start, n), n_bytes))
            )
        salted = [
            value ^ np.uint64(group << 56)
            for group, (_, value) in enumerate(feature_groups)
        ]
        feature_idx = mix64(np.concatenate(salted)) >> np.uint64(
            64 - _FEATURE_HASH_BITS
        )
        feature_to_vocab = np.concatenate([indices for indices, _ in feature_groups])
        return cls(
            word_to_vocab,
            len(vocab_hashes),
            feature_to_vocab,
            feature_idx.view(np.int64),
        )

    def potentials(self, weights: np.ndarray) -> np.ndarray:
        """Return ``exp(score)`` by label and word, scaled so that each word's maximum is 1."""
        sums = [
            np.bincount(self.owner, row.take(self.slot), self.n_spellings)
            for row in weights
        ]
        scores = np.array(sums, np.float32)
        return np.exp(np.maximum(scores - scores.max(axis=0), -60)).take(
            self.spelling, axis=1
        )

    def weight_gradient(self, score_grad: np.ndarray, n_features: int) -> np.ndarray:
        """Backpropagate the gradient of the scores, indexed by label and word, to the weights."""
        vocab_grad = (
            np.bincount(self.spelling, row, self.n_spellings) for row in score_grad
        )
        return np.array(
            [
                np.bincount(self.slot, row.take(self.owner), n_features)
                for row in vocab_grad
            ]
        )


@dataclass(frozen=True)
class LinearChainCRF:
    """One parameter row per label: ``transitions`` to the next label, then feature ``weights``."""

    parameters: np.ndarray

    @staticmethod
    def no_parameters(n_labels: int) -> np.ndarray:
        return np.zeros((n_labels, n_labels + (1 << _FEATURE_HASH_BITS)), np.float32)

    @property
    def transitions(self) -> np.ndarray:
        return self.parameters[:, : len(self.parameters)]

    @property
    def weights(self) -> np.ndarray:
        return self.parameters[:, len(self.parameters) :]

    def marginals(self, words: Words) -> np.ndarray:
        """Return the marginal probability of each label at each word, given the word's full text."""
        is_first = np.zeros(len(words.start), bool)
        is_first[words.offsets[:-1][words.counts > 0]] = True
        potentials = WordFeatures.of(words).potentials(self.weights)
        return forward_backward(potentials, is_first, np.exp(self.transitions))[0]


def fit_crf(
    words: Words, is_first: np.ndarray, labels: np.ndarray, n_labels: int
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised log-likelihood until convergence."""
    features = WordFeatures.of(words)
    active_features, compact_idx = np.unique(features.slot, return_inverse=True)
    objective = make_crf_objective(
        replace(features, slot=compact_idx), is_first, labels, n_labels
    )
    solution = minimise(
        objective, np.zeros(n_labels * (n_labels + len(active_features))), _TOLERANCE
    )
    parameters = LinearChainCRF.no_parameters(n_labels)
    parameters[:, np.append(np.arange(n_labels), n_labels + active_features)] = (
        solution.reshape(n_labels, -1)
    )
    return LinearChainCRF(parameters)


def make_crf_objective(
    features: WordFeatures, is_first: np.ndarray, labels: np.ndarray, n_labels: int
) -> Callable[[np.ndarray], tuple[float, np.ndarray]]:
    """Build a function that maps flattened parameters to the loss and its gradient.

    ``is_first`` marks the first word of each sequence.
    """
    one_hot = labels == np.arange(n_labels)[:, None]
    observed_transitions = (
        one_hot[:, :-1].astype(float) @ (one_hot[:, 1:] & ~is_first[1:]).T
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = LinearChainCRF(params.reshape(n_labels, -1).astype(np.float32))
        potentials = features.potentials(model.weights)
        marginals, expected_transitions, log_partition = forward_backward(
            potentials, is_first, np.exp(model.transitions)
        )
        score = np.log(potentials[one_hot]).sum(dtype=float) + np.sum(
            observed_transitions * model.transitions
        )
        weight_grad = features.weight_gradient(
            marginals - one_hot, model.weights.shape[1]
        )
        gradient = np.hstack(
            [expected_transitions - observed_transitions, weight_grad]
        ).ravel()
        return log_partition - score + np.sum(params**2) / 2, gradient + params

    return objective


def forward_backward(
    potentials: np.ndarray, is_first: np.ndarray, transition_matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run the forward-backward algorithm over concatenated sequences.

    Return the marginals, the expected transition counts and the log partition function.
    """
    is_last = np.roll(is_first, -1)
    forward = _forward_messages(potentials, is_first, transition_matrix.T) * potentials
    backward = _forward_messages(potentials[:, ::-1], is_last[::-1], transition_matrix)[
        :, ::-1
    ]
    marginals = forward * backward
    normaliser = marginals.sum(axis=0)
    scale = forward.sum(axis=0)
    left = (forward / scale)[:, :-1]
    right = (potentials * backward * (~is_first / normaliser))[:, 1:]
    return (
        marginals / normaliser,
        transition_matrix * (left @ right.T),
        np.log(scale).sum(dtype=float),
    )


def _forward_messages(
    potentials: np.ndarray, is_first: np.ndarray, transition_matrix: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each word from the preceding words of its sequence.

    The words are split into blocks and the recursion is vectorised across blocks, so one long text
    is as fast as many short ones. Each block starts from the previous block's latest outgoing
    message, and passes repeat until those messages converge. The influence of the initial message
    decays quickly along the chain, so two passes are usually enough.
    """
    n_labels, n_words = potentials.shape
    padding = -n_words % _BLOCK
    blocks = np.pad(potentials, ((0, 0), (0, padding)), constant_values=1)
    blocks = np.ascontiguousarray(
        blocks.reshape(n_labels, -1, _BLOCK).transpose(2, 0, 1)
    )
    resets = np.pad(is_first, (0, padding), constant_values=True).reshape(-1, _BLOCK).T
    messages = np.empty_like(blocks)
    incoming = np.ones_like(blocks[0])
    pending = np.arange(blocks.shape[2])
    while len(pending):
        active = slice(None) if len(pending) == blocks.shape[2] else pending
        message = incoming[:, active]
        active_potentials = blocks[:, :, active]
        is_reset = resets[:, active]
        for position in range(_BLOCK):
            messages[position][:, active] = message = np.where(
                is_reset[position], 1, message
            )
            belief = message * active_potentials[position]
            message = transition_matrix @ (belief / belief.sum(axis=0))
        next_blocks = pending[pending + 1 < blocks.shape[2]] + 1
        message = message[:, : len(next_blocks)]
        changed = ~np.isclose(message, incoming[:, next_blocks], rtol=1e-6, atol=0).all(
            axis=0
        )
        incoming[:, next_blocks] = message
        pending = next_blocks[changed]
    return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_words]
