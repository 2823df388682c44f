"""Feature hashing for each word of an Arrow batch and its context window."""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tonewire.operators.shipping import register_pickle_by_value

WORD_TRANSFORMS = {
    "written": str,
    "lower": str.lower,
    "shape": lambda word: f"{word[:1].isupper()} {word.isupper()} {word.islower()}",
}

# Each template combines (transform, offset) pairs; offsets are relative to the word being tagged.
FEATURE_TEMPLATES = (
    (("written", 0),),
    (("lower", 0),),
    (("shape", 0),),
    (("lower", -1),),
    (("lower", 1),),
    (("lower", -1), ("shape", 0)),
    (("shape", 0), ("lower", 1)),
    (("shape", -1), ("shape", 0), ("shape", 1)),
    (("lower", -2), ("shape", -1), ("shape", 0)),
    (("shape", 0), ("shape", 1), ("lower", 2)),
)

# Fibonacci hashing multiplier: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return each list's start offset in the flattened values, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0))]).astype(
        np.int32
    )


def hash_word_features(word_lists: pa.ListArray, buckets: int) -> np.ndarray:
    """Return a (words, templates) feature index matrix, with ``buckets`` indices per template."""
    words = word_lists.flatten().fill_null("").dictionary_encode()
    vocabulary = words.dictionary.to_pylist()
    word_ids = words.indices.to_numpy()
    hashes = {
        name: np.uint64([zlib.crc32(transform(word).encode()) for word in vocabulary])[
            word_ids
        ]
        for name, transform in WORD_TRANSFORMS.items()
    }

    offsets = list_offsets(word_lists)
    positions = np.arange(len(words))
    starts, stops = (
        np.repeat(bounds, np.diff(offsets)) for bounds in (offsets[:-1], offsets[1:])
    )
    features = np.zeros((len(FEATURE_TEMPLATES), len(words)), np.uint64)
    for feature, template in zip(features, FEATURE_TEMPLATES):
        for name, shift in template:
            in_same_list = (starts <= positions + shift) & (positions + shift < stops)
            feature[:] = (
                feature + np.roll(hashes[name], -shift) * in_same_list
            ) * _HASH_MULTIPLIER
    return ((features.T >> 32) % buckets).astype(np.int32) + buckets * np.arange(
        len(FEATURE_TEMPLATES)
    )


def training_examples(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Convert rows of ``words`` and ``tags`` to one (tag, sparse Spark ML vector) row per word."""
    for batch in batches:
        indices = hash_word_features(batch["words"], buckets)
        offsets = np.arange(0, indices.size + 1, len(FEATURE_TEMPLATES), dtype=np.int32)
        vector = {
            "type": np.zeros(len(indices), np.int8),
            "size": np.full(len(indices), buckets * len(FEATURE_TEMPLATES), np.int32),
            "indices": pa.ListArray.from_arrays(
                offsets, indices.ravel().astype(np.int32)
            ),
            "values": pa.ListArray.from_arrays(offsets, np.ones(indices.size)),
        }
        features = pa.record_batch(vector).to_struct_array()
        yield pa.record_batch({"tag": batch["tags"].flatten(), "features": features})


register_pickle_by_value(__name__)
