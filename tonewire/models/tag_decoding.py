"""Executor-side scoring and Viterbi decoding for the feature tagger."""

import numpy as np
import pyarrow as pa

from tonewire.functions.tags import TAGS
from tonewire.models.word_features import (
    FEATURE_TEMPLATES,
    hash_word_features,
    list_offsets,
)
from tonewire.operators.shipping import register_pickle_by_value

# Transition log-probabilities, indexed [previous tag, tag]. 'I-X' may only follow 'B-X' or 'I-X'.
_TRANSITIONS = np.where(
    [[tag[0] == "I" and tag[2:] != prev_tag[2:] for tag in TAGS] for prev_tag in TAGS],
    -np.inf,
    0.0,
)


def viterbi_decode(scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Run vectorised Viterbi decoding on a batch of sequences, one position per step.

    ``scores`` has a row per word and a column per tag; ``offsets`` delimits the sequences.
    """
    starts, lengths = offsets[:-1], np.diff(offsets)
    best_scores = scores.copy()
    best_scores[starts[lengths > 0]] += _TRANSITIONS[0]
    backpointers = np.zeros(scores.shape, np.int8)
    indices_by_step = []
    for position in range(1, lengths.max(initial=0)):
        starts = starts[lengths > position]
        lengths = lengths[lengths > position]
        word_indices = starts + position
        candidate_scores = best_scores[word_indices - 1, :, None] + _TRANSITIONS
        backpointers[word_indices] = candidate_scores.argmax(axis=1)
        best_scores[word_indices] += candidate_scores.max(axis=1)
        indices_by_step.append(word_indices)

    path = best_scores.argmax(axis=1)
    for word_indices in reversed(indices_by_step):
        path[word_indices - 1] = backpointers[word_indices, path[word_indices]]
    return path


def tag_batch(
    word_lists: pa.Array, weights: np.ndarray, intercepts: np.ndarray
) -> pa.ListArray:
    """Predict tags for each list of words. ``weights`` has one row per feature index."""
    scores = np.tile(intercepts, (len(word_lists.flatten()), 1))
    for feature_indices in hash_word_features(
        word_lists, len(weights) // len(FEATURE_TEMPLATES)
    ).T:
        scores += weights[feature_indices]
    offsets = list_offsets(word_lists)
    return pa.ListArray.from_arrays(
        offsets, pa.array(TAGS).take(viterbi_decode(scores, offsets))
    )


register_pickle_by_value(__name__)
