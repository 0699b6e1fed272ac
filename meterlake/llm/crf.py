"""A linear-chain conditional random field that tags each word 0 or 1.

Sequences are concatenated into one chain, in which the transition into a sequence's first word ignores the previous
state. Message passing combines adjacent steps pairwise (a parallel prefix scan), so the number of array operations
is logarithmic in the chain length.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterlake.llm.training import minimize

# Maps an array of words to their features, as parallel arrays of word indices and feature names.
FeatureExtractor = Callable[[pa.Array], tuple[np.ndarray, pa.Array]]


@dataclass(frozen=True)
class ChainCrf:
    """A fitted linear-chain CRF.

    ``weights`` score a word's ``features`` for tag 1. Rows of ``transitions`` are indexed by the previous state:
    tag 0, tag 1 or start of sequence.
    """

    features: FeatureExtractor
    weights: dict[str, float]
    transitions: np.ndarray

    def marginals(self, sequences: Sequence[Sequence[str]]) -> list[np.ndarray]:
        """Return each word's marginal probability of tag 1, as one array per sequence."""
        vocabulary, word_ids = index_words(sequences)
        vocab_idx, feature_idx = _word_feature_indices(
            self.features, vocabulary, list(self.weights)
        )
        scores = np.bincount(
            vocab_idx,
            np.array(list(self.weights.values()))[feature_idx],
            len(vocabulary),
        )
        probs, _ = forward_backward(
            scores[word_ids], _sequence_start_mask(sequences), self.transitions
        )
        return np.split(
            probs[:, 1].sum(axis=0),
            np.cumsum([len(sequence) for sequence in sequences[:-1]], dtype=int),
        )


def fit_crf(
    sequences: Sequence[Sequence[str]],
    tags: Sequence[Sequence[bool]],
    sample_weights: Sequence[float],
    features: FeatureExtractor,
    l2: float,
) -> ChainCrf:
    """Fit a CRF by maximising the conditional likelihood of the tags, weighting sequences by ``sample_weights``.

    Only features that occur with tag 1 get a weight, which keeps the model small.
    """
    (vocabulary, word_ids), is_start = index_words(sequences), _sequence_start_mask(
        sequences
    )
    flat_tags = np.fromiter(chain.from_iterable(tags), np.intp)
    weights = np.repeat(
        np.asarray(sample_weights, float),
        np.array([len(sequence) for sequence in sequences], int),
    )
    names = sorted(
        features(vocabulary.take(np.unique(word_ids[flat_tags == 1])))[1]
        .unique()
        .to_pylist()
    )
    vocab_idx, feature_idx = _word_feature_indices(features, vocabulary, names)

    def sum_by_feature(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            feature_idx,
            np.bincount(word_ids, word_values, len(vocabulary))[vocab_idx],
            len(names),
        )

    prev_tags = np.where(is_start, 2, np.roll(flat_tags, 1))
    observed = np.concatenate(
        [
            np.bincount(2 * prev_tags + flat_tags, weights, 6),
            sum_by_feature(weights * flat_tags),
        ]
    )

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        scores = np.bincount(vocab_idx, parameters[6:][feature_idx], len(vocabulary))[
            word_ids
        ]
        probs, log_z_terms = forward_backward(
            scores, is_start, parameters[:6].reshape(3, 2)
        )
        internal = probs @ (weights * ~is_start)
        initial = (probs @ (weights * is_start)).sum(axis=0)
        expected = np.concatenate(
            [
                internal.ravel(),
                initial,
                sum_by_feature(weights * probs[:, 1].sum(axis=0)),
            ]
        )
        value = (
            weights @ log_z_terms
            - observed @ parameters
            + l2 / 2 * parameters @ parameters
        )
        return value, expected - observed + l2 * parameters

    fitted = minimize(loss, np.zeros(len(observed)))
    return ChainCrf(
        features, dict(zip(names, fitted[6:].tolist())), fitted[:6].reshape(3, 2)
    )


def forward_backward(
    scores: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's (previous tag, tag) marginals and its term of the sequence's log partition function.

    ``scores`` is each word's log potential for tag 1, and ``is_start`` marks the first word of each sequence.
    """
    scale = np.maximum(scores, 0)
    emissions = np.maximum(np.exp([-scale, scores - scale]), 1e-100)
    transition_potentials = np.maximum(np.exp(transitions - transitions.max()), 1e-40)
    potentials = transition_potentials[:2, :, None] * emissions
    potentials[:, :, is_start] = (
        transition_potentials[2, :, None] * emissions[:, is_start]
    )
    alpha = _compute_messages(potentials)
    beta = _compute_messages(potentials.transpose(1, 0, 2)[:, :, ::-1])[:, ::-1]
    forward = alpha[:, None] * potentials
    joint = forward * beta
    return (
        joint / joint.sum(axis=(0, 1)),
        np.log(forward.sum(axis=(0, 1))) + scale + transitions.max(),
    )


def index_words(sequences: Sequence[Sequence[str]]) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the concatenated sequences, returning the vocabulary and each word's index into it."""
    encoded = pa.array(
        list(chain.from_iterable(sequences)), pa.string()
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def _compute_messages(potentials: np.ndarray) -> np.ndarray:
    """Return the normalised incoming message over the two tags at each step of the ``(2, 2, n)`` potentials."""
    count = potentials.shape[2]
    messages = np.full((2, count), 0.5)
    if count > 1:
        first = potentials[:, :, 0 : count - 1 : 2]
        second = potentials[:, :, 1::2]
        pair_products = np.ones((2, 2, count - count // 2))
        pair_products[:, :, : count // 2] = (
            first[:, :1] * second[0] + first[:, 1:] * second[1]
        )
        even = messages[:, ::2] = _compute_messages(
            pair_products / pair_products.sum(axis=(0, 1))
        )
        odd = even[0, : count // 2] * first[0] + even[1, : count // 2] * first[1]
        messages[:, 1::2] = odd / odd.sum(axis=0)
    return messages


def _sequence_start_mask(sequences: Sequence[Sequence[str]]) -> np.ndarray:
    offsets = np.cumsum([0, *map(len, sequences)])
    return np.bincount(offsets)[:-1] > 0


def _word_feature_indices(
    features: FeatureExtractor, vocabulary: pa.Array, names: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of vocabulary and feature indices, dropping features that are not in ``names``."""
    vocab_idx, extracted_names = features(vocabulary)
    feature_idx = (
        pc.index_in(extracted_names, pa.array(names, pa.string()))
        .fill_null(-1)
        .to_numpy()
    )
    return vocab_idx[feature_idx >= 0], feature_idx[feature_idx >= 0]
