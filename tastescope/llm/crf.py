"""A binary linear-chain conditional random field (CRF), vectorised over word sequences.

The score of a tag sequence is the sum of the feature weights of its positive words, plus the
transition weight ``stay`` for each adjacent pair of positive words. Sequences are concatenated into
one array; ``stay`` is masked at sequence boundaries to keep them independent.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastescope.llm.batches import lengths_to_offsets

STEM_LENGTHS = range(4, 10)

# Maps each word feature name to its (start, stop) character slice.
FEATURE_SLICES = {"word": (0, None), "last4": (-4, None)} | {
    f"first{length}": (0, length) for length in STEM_LENGTHS
}
MAX_SCORE = 40.0
BLOCK_WORDS = 32_768


@dataclass(frozen=True)
class LinearChainCRF:
    """A fitted CRF: feature vocabulary and weights, positive-tag bias and transition weight."""

    features: pa.Array
    weights: np.ndarray
    bias: float
    stay: float

    def marginals(self, sequences: pa.ListArray) -> np.ndarray:
        """Return each word's probability of a positive tag, flattened across all sequences."""
        words = sequences.flatten().dictionary_encode()
        feature_ids = (
            pc.index_in(_extract_features(words.dictionary), self.features)
            .fill_null(-1)
            .to_numpy()
        )
        weights = np.append(self.weights, 0.0)[feature_ids].reshape(
            len(FEATURE_SLICES), -1
        )
        scores = weights.sum(axis=0)[words.indices.to_numpy()] + self.bias
        return forward_backward(scores, self.stay * _continuation_mask(sequences))[0]


def fit_crf(
    sequences: pa.ListArray,
    labels: np.ndarray,
    penalty: float = 0.05,
    iterations: int = 60,
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-penalised conditional likelihood with Rprop."""
    words = sequences.flatten().dictionary_encode()
    word_ids = words.indices.to_numpy()
    has_previous = _continuation_mask(sequences)
    features = _extract_features(words.dictionary).dictionary_encode()
    feature_ids = features.indices.to_numpy().reshape(len(FEATURE_SLICES), -1)
    n_features = len(features.dictionary)
    n_positive_pairs = (labels & np.roll(labels, 1) & has_previous).sum()

    # Parameter layout: feature weights, bias, stay. The prior makes a positive tag unlikely.
    prior = np.append(np.zeros(n_features), [-6.0, 0.0])
    params = prior.copy()
    step_sizes = np.full(len(prior), 0.2)
    last_direction = np.zeros(len(prior))
    for _ in range(iterations):
        scores = params[feature_ids].sum(axis=0)[word_ids] + params[-2]
        word_probs, pair_probs = forward_backward(scores, params[-1] * has_previous)
        residuals = np.bincount(word_ids, labels - word_probs, feature_ids.shape[1])
        feature_gradient = np.bincount(
            feature_ids.ravel(), np.tile(residuals, len(feature_ids)), n_features
        )
        gradient = np.append(
            feature_gradient,
            [residuals.sum(), n_positive_pairs - pair_probs[has_previous].sum()],
        )
        direction = np.sign(gradient - penalty * (params - prior))
        sign_changed = direction * last_direction < 0
        step_sizes = np.minimum(
            step_sizes * np.where(sign_changed, 0.5, 1 + 0.2 * np.abs(last_direction)),
            1.0,
        )
        last_direction = np.where(sign_changed, 0, direction)
        params += step_sizes * last_direction
    return LinearChainCRF(
        features.dictionary, params[:-2], float(params[-2]), float(params[-1])
    )


def forward_backward(
    scores: np.ndarray, pair_scores: np.ndarray, block_words: int = BLOCK_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probabilities that each word is positive, and that it and its predecessor are.

    Messages carry over between blocks, so the result does not depend on ``block_words`` and only a
    few values per word are held in memory, regardless of text length.
    """
    blocks = [
        slice(start, start + block_words)
        for start in range(0, len(scores), block_words)
    ]
    forward = np.empty((2, len(scores)))
    message = np.ones((2, 1))
    for block in blocks:
        messages = np.hstack(
            [
                message,
                _propagate_messages(
                    _build_transition_matrices(scores[block], pair_scores[block]),
                    message,
                ),
            ]
        )
        forward[:, block], message = messages[:, :-1], messages[:, -1:]
    (word_probs, pair_probs), message = np.empty((2, len(scores))), np.ones((2, 1))
    for block in reversed(blocks):
        transitions = _build_transition_matrices(scores[block], pair_scores[block])
        messages = np.hstack(
            [
                message,
                _propagate_messages(transitions.transpose(1, 0, 2)[..., ::-1], message),
            ]
        )
        backward = messages[:, -2::-1]
        message = messages[:, -1:]
        joint = forward[:, None, block] * transitions * backward
        total = joint.sum(axis=(0, 1))
        word_probs[block], pair_probs[block] = (
            joint[:, 1].sum(axis=0) / total,
            joint[1, 1] / total,
        )
    return word_probs, pair_probs


def _build_transition_matrices(
    scores: np.ndarray, pair_scores: np.ndarray
) -> np.ndarray:
    """Build a 2x2 matrix of transition weights per word, indexed by previous and current tag."""
    transitions = np.ones((2, 2, len(scores)))
    transitions[0, 1] = np.exp(np.clip(scores, -MAX_SCORE, MAX_SCORE))
    transitions[1, 1] = transitions[0, 1] * np.exp(pair_scores)
    return transitions


def _propagate_messages(
    transitions: np.ndarray, initial_message: np.ndarray
) -> np.ndarray:
    """Return the normalised message after each 2x2 transition, starting from ``initial_message``.

    Multiplies adjacent matrices and recurses on the half-length chain (a parallel prefix scan), so
    the total work is O(n) but takes only O(log n) array operations.
    """
    size = transitions.shape[2]
    messages = np.empty((2, size))
    if size > 1:
        first = transitions[..., : size - 1 : 2]
        second = transitions[..., 1::2]
        products = first[:, :1] * second[0] + first[:, 1:] * second[1]
        messages[:, 1::2] = _propagate_messages(
            products / products.sum(axis=(0, 1)), initial_message
        )
    incoming = np.hstack([initial_message, messages[:, 1 : size - 1 : 2]])
    outgoing = (
        incoming[0] * transitions[0, :, ::2] + incoming[1] * transitions[1, :, ::2]
    )
    messages[:, ::2] = outgoing / outgoing.sum(axis=0)
    return messages


def _extract_features(words: pa.Array) -> pa.Array:
    """Return ``name=value`` feature strings, ordered by feature and then by word."""
    return pa.concat_arrays(
        pc.binary_join_element_wise(
            name, pc.utf8_slice_codeunits(words, start, stop), "="
        )
        for name, (start, stop) in FEATURE_SLICES.items()
    )


def _continuation_mask(sequences: pa.ListArray) -> np.ndarray:
    """Return a mask that is true for every word except the first of each sequence."""
    offsets = lengths_to_offsets(pc.list_value_length(sequences).to_numpy())
    has_previous = np.ones(offsets[-1] + 1, bool)
    has_previous[offsets] = False
    return has_previous[:-1]
