"""Linear-chain conditional random field (CRF) for word-level language identification."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tonewire.llm.buffers import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    Texts,
    sizes_to_offsets,
    byte_strided_view,
    offsets_to_row_indices,
    concat_ranges,
    sum_by_row,
)
from tonewire.operators.shipping import register_pickle_by_value

FEATURE_BITS = 17
NGRAM_BYTES = (2, 3, 4)
AFFIX_BYTES = (2, 4, 6)

# Word count thresholds for lexicon grades. The first is the minimum to enter a language's lexicon.
LEXICON_COUNTS = (3, 10, 100)

# Maximum words per chain. Longer texts are split into consecutive chains.
CHAIN_WORDS = 256

TRAINING_STEPS = 80
CHAINS_PER_STEP = 96
FRAGMENTS_PER_CHAIN = 4
SWITCH_PROBABILITY = 0.25
FEATURE_RATE, TRANSITION_RATE = 0.05, 0.4


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts. ``numbers`` indexes into ``distinct``."""

    distinct: pa.StringArray
    numbers: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Words":
        """Tokenize into lowercase runs of ASCII letters and non-ASCII characters.

        Tokens that contain no letter are dropped.
        """
        lower = texts.ascii_lower()
        is_word_byte = (lower.data - ord("a") < 26) | (lower.data >= 0x80)
        runs = lower.runs(is_word_byte)
        tokens = Texts(
            lower.data[is_word_byte], sizes_to_offsets(runs.ends - runs.starts)
        )
        encoded = tokens.to_arrow().dictionary_encode()
        normalized = pc.utf8_lower(
            encoded.dictionary.cast(pa.string())
        ).dictionary_encode()
        distinct = normalized.dictionary
        word_ids = normalized.indices.take(encoded.indices).to_numpy()
        has_letter = pc.match_substring_regex(distinct, r"\pL").to_numpy(
            zero_copy_only=False
        )
        is_valid = has_letter[word_ids]
        return cls(
            distinct, word_ids[is_valid], sizes_to_offsets(is_valid)[runs.bounds]
        )


class LanguageCrf:
    """CRF with per-language weights for hashed word features and language transition weights."""

    def __init__(self, languages: Sequence[str]):
        self.languages = list(languages)
        self.weights = np.zeros((len(languages), 1 << FEATURE_BITS), np.float32)
        self.transitions = np.zeros((len(languages), len(languages)), np.float32)
        self._lexicon = pd.Index([], np.uint64)
        self._lexicon_grades = np.zeros((1, len(languages)), np.uint8)

    @classmethod
    def fit(cls, fragments: pa.Array, labels: pa.Array, seed: int = 0) -> "LanguageCrf":
        """Fit by maximum likelihood on code-switched chains built from labelled fragments."""
        words = Words.of(Texts.of(fragments))
        non_empty = np.flatnonzero(np.diff(words.bounds))
        languages, language_ids = np.unique(
            np.array(labels.take(non_empty)), return_inverse=True
        )
        crf = cls(languages)
        if len(languages) > 1:
            starts = words.bounds[non_empty]
            sizes = np.diff(words.bounds)[non_empty]
            crf._learn_lexicon(words, np.repeat(language_ids, sizes))
            crf._learn_weights(
                words, starts, sizes, language_ids, np.random.default_rng(seed)
            )
        return crf

    @classmethod
    def from_arrays(cls, arrays: dict[str, np.ndarray]) -> "LanguageCrf":
        """Restore a model from the output of :meth:`arrays`."""
        crf = cls(arrays["languages"].tolist())
        crf.weights, crf.transitions = arrays["weights"], arrays["transitions"]
        crf._lexicon, crf._lexicon_grades = (
            pd.Index(arrays["lexicon"]),
            arrays["lexicon_grades"],
        )
        return crf

    def arrays(self) -> dict[str, np.ndarray]:
        """Return the full model state as named arrays."""
        return {
            "languages": np.array(self.languages, str),
            "weights": self.weights,
            "transitions": self.transitions,
            "lexicon": self._lexicon.to_numpy(),
            "lexicon_grades": self._lexicon_grades,
        }

    def posteriors(self, words: Words) -> np.ndarray:
        """Return each word's posterior language probabilities given its context."""
        chain_counts = -(-np.diff(words.bounds) // CHAIN_WORDS)
        starts = np.repeat(
            words.bounds[:-1], chain_counts
        ) + CHAIN_WORDS * concat_ranges(0, chain_counts)
        scores = self._scores(*self._features(words.distinct))
        offsets = np.append(starts, len(words.numbers))
        return forward_backward(scores, words.numbers, offsets, self.transitions)[0]

    def _scores(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.stack(
            [sum_by_row(weights[features], offsets) for weights in self.weights], axis=1
        )

    def _features(self, distinct: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return hashed byte n-gram, affix and lexicon grade features, with per-word offsets."""
        words = Texts.of(distinct)
        starts = words.bounds[:-1]
        ends = words.bounds[1:]
        sizes = np.diff(words.bounds)
        byte_windows = np.ascontiguousarray(byte_strided_view(words.data, beyond=0))
        remaining = np.repeat(ends, sizes) - np.arange(len(byte_windows))
        ngram_features = [
            byte_windows & LOW_BYTE_MASKS[np.minimum(remaining, n)] for n in NGRAM_BYTES
        ]

        affix_lengths = [np.minimum(sizes, n) for n in AFFIX_BYTES]
        grades = self._lexicon_grades[
            self._lexicon.get_indexer(words.hashes(starts, ends))
        ]
        word_features = [
            *(
                byte_windows[starts] & LOW_BYTE_MASKS[length]
                for length in affix_lengths
            ),
            *(
                byte_windows[ends - length] & LOW_BYTE_MASKS[length]
                for length in affix_lengths
            ),
            *grades.T.astype(np.uint64),
        ]

        offsets = sizes_to_offsets(len(ngram_features) * sizes + len(word_features))
        features = np.empty(offsets[-1], np.int64)
        byte_slots = len(ngram_features) * np.arange(len(byte_windows)) + len(
            word_features
        ) * offsets_to_row_indices(words.bounds)
        slots = [byte_slots + i for i in range(len(ngram_features))]
        slots += [offsets[1:] - 1 - i for i in range(len(word_features))]
        for template, (values, indices) in enumerate(
            zip(ngram_features + word_features, slots)
        ):
            features[indices] = (
                values << 12 | np.uint64(template)
            ) * GOLDEN_RATIO_64 >> 64 - FEATURE_BITS
        return features, offsets

    def _learn_lexicon(self, words: Words, labels: np.ndarray) -> None:
        pair_keys = words.numbers * np.int64(len(self.languages)) + labels
        pairs, counts = np.unique(pair_keys, return_counts=True)
        grades = np.searchsorted(LEXICON_COUNTS, counts, "right")
        word_ids, language_ids = np.divmod(pairs[grades > 0], len(self.languages))
        lexicon_word_ids, row_indices = np.unique(word_ids, return_inverse=True)
        lexicon_words = Texts.of(words.distinct.take(lexicon_word_ids))
        self._lexicon = pd.Index(
            lexicon_words.hashes(lexicon_words.bounds[:-1], lexicon_words.bounds[1:])
        )
        # Out-of-vocabulary words get index -1, which selects the extra all-zero last row.
        self._lexicon_grades = np.zeros(
            (len(lexicon_word_ids) + 1, len(self.languages)), np.uint8
        )
        self._lexicon_grades[row_indices, language_ids] = grades[grades > 0]

    def _learn_weights(
        self,
        words: Words,
        starts: np.ndarray,
        sizes: np.ndarray,
        language_ids: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Train the weights with AdaGrad, using observed minus expected counts as the gradient."""
        parameters = ((self.weights, FEATURE_RATE), (self.transitions, TRANSITION_RATE))
        squared_grad_sums = [np.ones_like(values) for values, _ in parameters]
        for _ in range(TRAINING_STEPS):
            sampled = _sample_fragments(language_ids, rng)
            word_ids = words.numbers[concat_ranges(starts[sampled], sizes[sampled])]
            unique_ids, word_ids = np.unique(word_ids, return_inverse=True)
            offsets = sizes_to_offsets(sizes[sampled])[::FRAGMENTS_PER_CHAIN]
            chains = Words(words.distinct.take(unique_ids), word_ids, offsets)
            gradients = self.gradients(
                chains, np.repeat(language_ids[sampled], sizes[sampled])
            )
            for (values, rate), squared_sum, gradient in zip(
                parameters, squared_grad_sums, gradients
            ):
                squared_sum += gradient**2
                values += rate * gradient / np.sqrt(squared_sum)

    def gradients(
        self, chains: Words, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the log-likelihood gradients for the feature and transition weights."""
        features, offsets = self._features(chains.distinct)
        scores = self._scores(features, offsets)
        posteriors, expected_transitions = forward_backward(
            scores, chains.numbers, chains.bounds, self.transitions
        )

        weight_grads = np.empty_like(self.weights)
        feature_word_ids = offsets_to_row_indices(offsets)
        for language, row in enumerate(weight_grads):
            residuals = (labels == language) - posteriors[:, language]
            word_residuals = np.bincount(chains.numbers, residuals, len(scores))
            row[:] = np.bincount(features, word_residuals[feature_word_ids], len(row))
        next_positions = concat_ranges(
            chains.bounds[:-1] + 1, np.diff(chains.bounds) - 1
        )
        transition_grads = -expected_transitions
        np.add.at(
            transition_grads, (labels[next_positions - 1], labels[next_positions]), 1
        )
        return weight_grads, transition_grads


def forward_backward(
    scores: np.ndarray,
    word_ids: np.ndarray,
    offsets: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-word label posteriors and expected transition counts.

    Word ``i`` has the label scores ``scores[word_ids[i]]``. Chains are processed as one batch,
    sorted by descending length, so the active chains at each step are a prefix of the batch.
    """
    potentials = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))
    exp_transitions = np.exp(transitions)
    sizes = np.diff(offsets)
    ones = np.ones((len(exp_transitions), 1), exp_transitions.dtype)
    starts = offsets[:-1][np.argsort(-sizes, kind="stable")]
    active_counts = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]

    steps = []
    for step, count in enumerate(active_counts):
        emissions = potentials.take(word_ids[starts[:count] + step], axis=0)
        forward = (
            emissions * (steps[-1][0][:count] @ exp_transitions) if step else emissions
        )
        scale = 1 / (forward @ ones)
        steps.append((forward * scale, emissions * scale))

    posteriors = np.empty((len(word_ids), len(exp_transitions)), exp_transitions.dtype)
    expected = np.zeros_like(exp_transitions)
    backward = np.ones((len(sizes), len(exp_transitions)), exp_transitions.dtype)
    for step, count in reversed(list(enumerate(active_counts))):
        forward, emissions = steps.pop()
        posteriors[starts[:count] + step] = forward * backward[:count]
        if step:
            message = emissions * backward[:count]
            expected += steps[-1][0][:count].T @ message
            backward[:count] = message @ exp_transitions.T
    return posteriors, expected * exp_transitions


def _sample_fragments(language_ids: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Sample fragment indices for one training step.

    Languages are sampled uniformly and occasionally switch within a chain.
    """
    counts = np.bincount(language_ids)
    size = CHAINS_PER_STEP * FRAGMENTS_PER_CHAIN
    resample_mask = rng.random(size) < SWITCH_PROBABILITY
    resample_mask[::FRAGMENTS_PER_CHAIN] = True
    sampled_languages = rng.integers(len(counts), size=size)[
        np.cumsum(resample_mask) - 1
    ]
    by_language = np.argsort(language_ids, kind="stable")
    return by_language[
        sizes_to_offsets(counts)[sampled_languages]
        + rng.integers(counts[sampled_languages])
    ]


register_pickle_by_value(__name__)
