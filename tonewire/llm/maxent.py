"""A hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001).

Each vocabulary token is a leaf in a class tree, and its probability is the product of the decision
probabilities along its path. The first two decisions select its *slot*, a hash of its prefix, and
the third selects its frequency *band*, the bit length of its count. Tokens are indexed within each
(slot, band) *cell*, and that index is encoded in as many further decisions as the cell requires.
Band 0 of each slot is reserved for the out-of-vocabulary token.

Each decision selects one of 32 classes using a hierarchical softmax (Morin and Bengio, 2005) with
five binary splits that share a weight row. All decisions use hashed n-gram and skip-gram features
of the context. The biases come from corpus frequencies, so with all weights zero this reduces to a
unigram model in which the tokens of a cell share its count.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from tonewire.llm.buffers import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    Texts,
    byte_strided_view,
    mix64,
    concat_ranges,
)
from tonewire.operators.shipping import register_pickle_by_value

TREE_DEPTH = 5
CLASSES = 1 << TREE_DEPTH
SLOTS = CLASSES * CLASSES
CELLS = SLOTS * CLASSES
FEATURE_BITS = 17
SMOOTHING = 0.5

LEARNING_RATE = 0.5
BATCH_TOKENS = 1024

# Cap on a weight's update per batch, regardless of how often repetitive text triggers its feature.
_MAX_STEP = 2.0
_MAX_LOGIT = 60
_END_KEY = 0
_START_PADDING = np.uint64(SLOTS - 1)

# Internal nodes and branch signs on the path to each class. Node n has children 2n and 2n + 1.
_TREE_PATHS = CLASSES + np.arange(CLASSES) >> np.arange(TREE_DEPTH + 1)[:, None]
_FORKS_TO = _TREE_PATHS[1:]
_SIDES_TO = (_TREE_PATHS[:-1] % 2 * 2 - 1).astype(np.float32)


class Tokens(NamedTuple):
    """A batch of tokenized texts. Each token is a 64-bit key with its slot in the low bits."""

    keys: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Tokens":
        """Split each text on ASCII whitespace, lowercase A-Z and append an end token."""
        lowercased = texts.ascii_lower()
        words = texts.words()
        prefix_masks = LOW_BYTE_MASKS[np.minimum(words.ends - words.starts, 3)]
        prefixes = byte_strided_view(lowercased.data)[words.starts] & prefix_masks
        slots = (prefixes * GOLDEN_RATIO_64 >> 40) & SLOTS - 1
        bounds = words.bounds + np.arange(len(words.bounds))
        keys = np.full(bounds[-1], _END_KEY, np.uint64)
        hashes = lowercased.hashes(words.starts, words.ends)
        keys[concat_ranges(bounds[:-1], np.diff(words.bounds))] = hashes * SLOTS | slots
        return cls(keys, bounds)


def assign_frequency_bands(counts: np.ndarray) -> np.ndarray:
    """Return the frequency band for each token count."""
    return np.minimum(np.frexp(counts)[1], CLASSES - 1)


def assign_cells(keys: np.ndarray, bands: np.ndarray) -> np.ndarray:
    """Return the (slot, band) cell index of each token."""
    return (keys.view(np.int64) & SLOTS - 1) * CLASSES + bands


class _TreeDecisions(NamedTuple):
    """Each decision's token index, per-feature weight rows, path nodes, branch signs and biases."""

    tokens: np.ndarray
    rows: np.ndarray
    forks: np.ndarray
    sides: np.ndarray
    biases: np.ndarray

    def weight_indexes(self) -> Iterator[np.ndarray]:
        """Yield the flat weight indices of the path nodes, one array per feature."""
        return (row_offsets + self.forks for row_offsets in self.rows << TREE_DEPTH)

    def logits(self, weights: np.ndarray, indices: Iterable[np.ndarray]) -> np.ndarray:
        """Return the log odds of the branch taken at each node."""
        logits = self.biases.copy()
        for feature_indices in indices:
            logits += weights.take(feature_indices, mode="wrap")
        logits *= self.sides
        return logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)


class MaxEnt:
    """Model weights and per-cell corpus counts of types and tokens.

    The vocabulary is stored separately. Callers look up each token's *leaf id*: its index within
    its cell times ``CLASSES`` plus its band, or 0 if it is out of vocabulary.
    """

    def __init__(self, n_types: np.ndarray, n_tokens: np.ndarray):
        self._n_types, self._n_tokens = n_types, n_tokens
        smoothed_counts = (n_tokens + SMOOTHING * n_types).reshape(SLOTS, CLASSES)
        smoothed_counts[:, 0] = SMOOTHING
        slot_counts = smoothed_counts.sum(axis=1).reshape(CLASSES, CLASSES)
        digit_counts = (
            np.arange(SLOTS + 1)[:, None] + np.arange(CLASSES)[::-1]
        ) // CLASSES

        # Softmax 0 selects the class, 1 + c the slot in class c, and the next SLOTS the band in a
        # slot. The rest select the last digit of an index, given 0, 1, ... SLOTS or more candidates.
        tree = np.zeros((2 + CLASSES + 2 * SLOTS, 2 * CLASSES))
        tree[:, CLASSES:] = (
            np.vstack(
                [slot_counts.sum(axis=1), slot_counts, smoothed_counts, digit_counts]
            )
            + 1e-30
        )
        for node in reversed(range(CLASSES)):
            tree[:, node] = tree[:, 2 * node] + tree[:, 2 * node + 1]
        self._biases = np.log(tree[:, 1::2] / tree[:, ::2]).astype(np.float32)
        self.weights = np.zeros((1 << FEATURE_BITS, CLASSES), np.float32)

    @classmethod
    def from_arrays(cls, arrays: dict[str, np.ndarray]) -> "MaxEnt":
        """Restore a model from the output of :meth:`arrays`."""
        model = cls(arrays["n_types"], arrays["n_tokens"])
        model.weights = arrays["weights"]
        return model

    def arrays(self) -> dict[str, np.ndarray]:
        """Return the model state: corpus counts and learned weights."""
        return {
            "n_types": self._n_types,
            "n_tokens": self._n_tokens,
            "weights": self.weights,
        }

    def log_probabilities(self, tokens: Tokens, leaf_ids: np.ndarray) -> np.ndarray:
        """Return each token's natural log probability given the preceding tokens in its text."""
        log_probs = np.zeros(len(leaf_ids), np.float32)
        for decisions in self._batches(tokens, leaf_ids):
            logits = decisions.logits(self.weights, decisions.weight_indexes())
            np.subtract.at(
                log_probs, decisions.tokens, np.log(1 + np.exp(-logits)).sum(axis=0)
            )
        return log_probs.astype(np.float64)

    def learn(
        self,
        weights: np.ndarray,
        update_counts: np.ndarray,
        tokens: Tokens,
        leaf_ids: np.ndarray,
        text_counts: np.ndarray,
    ) -> None:
        """Run one SGD pass on ``weights``, decaying each row's learning rate by ``update_counts``.

        Each text is weighted by ``text_counts``, as if all its duplicates were in the same batch.
        """
        # An unpickled array has its own dtype instance, which makes np.add.at much slower.
        weights = weights.view(np.float32).ravel()
        token_counts = np.repeat(text_counts, np.diff(tokens.bounds))
        for decisions in self._batches(tokens, leaf_ids):
            rows = decisions.rows
            indices = list(decisions.weight_indexes())
            sample_weights = token_counts[decisions.tokens]
            gradient = decisions.sides * sample_weights.astype(np.float32)
            gradient /= 1 + np.exp(decisions.logits(weights, indices))

            counts_before = update_counts.take(rows)
            np.add.at(update_counts, rows.ravel(), np.tile(sample_weights, len(rows)))
            counts_after = update_counts.take(rows)
            rates = LEARNING_RATE / np.sqrt(counts_after.astype(np.float32) + 8)
            np.minimum(
                rates,
                _MAX_STEP / (counts_after - counts_before).astype(np.float32),
                out=rates,
            )
            for feature_indices, rate in zip(indices, rates):
                np.add.at(weights, feature_indices.ravel(), (rate * gradient).ravel())

    def _batches(
        self, tokens: Tokens, leaf_ids: np.ndarray
    ) -> Iterator[_TreeDecisions]:
        """Yield the decisions on each token's path, in batches of ``BATCH_TOKENS`` tokens."""
        keys = tokens.keys
        positions = concat_ranges(0, np.diff(tokens.bounds))
        lags = np.arange(1, 4)[:, None]
        for batch_start in range(0, len(keys), BATCH_TOKENS):
            batch_indices = np.arange(
                batch_start, min(batch_start + BATCH_TOKENS, len(keys))
            )
            previous_keys = keys.take(batch_indices - lags, mode="clip")
            context = np.where(
                positions[batch_indices] >= lags, previous_keys, _START_PADDING
            )
            token_features, all_features = _features(context)
            levels = list(self._levels(keys[batch_indices], leaf_ids[batch_indices]))
            yield self._choices(batch_start, levels[:2], all_features)
            yield self._choices(batch_start, levels[2:], token_features)

    def _choices(
        self, batch_start: int, levels: list[tuple], features: np.ndarray
    ) -> _TreeDecisions:
        token_idx, node, softmax, target = map(np.concatenate, zip(*levels))
        rows = features.take(token_idx, axis=1) ^ _row_hashes(node.view(np.uint64))
        path_nodes = _FORKS_TO.take(target, axis=1)
        branch_signs = _SIDES_TO.take(target, axis=1)
        biases = self._biases.take(softmax * CLASSES + path_nodes)
        return _TreeDecisions(
            batch_start + token_idx, rows, path_nodes, branch_signs, biases
        )

    def _levels(
        self, keys: np.ndarray, leaf_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (token index, node, softmax, target class) per level, down to each token's leaf."""
        digit_mask = CLASSES - 1
        cells = assign_cells(keys, leaf_ids & digit_mask)
        token_idx = np.arange(len(keys))
        node = np.zeros(len(keys), np.int64)
        for shift in (2 * TREE_DEPTH, TREE_DEPTH, 0):
            target = cells >> shift & digit_mask
            yield token_idx, node, node, target
            node = node * CLASSES + 1 + target

        leaf_idx = leaf_ids >> TREE_DEPTH
        n_leaves = self._n_types[cells]
        while len(active := np.flatnonzero(n_leaves > 1)):
            token_idx = token_idx[active]
            node = node[active]
            leaf_idx = leaf_idx[active]
            n_leaves = n_leaves[active]
            target = leaf_idx & digit_mask
            yield token_idx, node, 1 + CLASSES + SLOTS + np.minimum(
                n_leaves, SLOTS
            ), target
            node = node * CLASSES + 1 + target
            leaf_idx = leaf_idx >> TREE_DEPTH
            n_leaves = n_leaves + digit_mask - target >> TREE_DEPTH


def _features(context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash full token keys into bigram, 1-skip bigram, 2-skip bigram and trigram features.

    The second array is used to predict the slot. It adds the same bigram features over slots as a
    backoff after rare or out-of-vocabulary tokens.
    """
    features = np.vstack([context, mix64(context[0]) + context[1], context & SLOTS - 1])
    template_ids = np.arange(1, len(features) + 1, dtype=np.uint64)[:, None]
    hashes = _row_hashes(features + template_ids * GOLDEN_RATIO_64)
    return hashes[: -len(context)], hashes


def _row_hashes(values: np.ndarray) -> np.ndarray:
    return (mix64(values) >> 64 - FEATURE_BITS).view(np.int64)


register_pickle_by_value(__name__)
