"""Numerical routines that reduce context counts to dense embeddings using PPMI and PCA."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tonewire.operators.shipping import register_pickle_by_value


def _compute_ppmi_rows(contexts: pa.ListArray, background: np.ndarray) -> np.ndarray:
    """Return positive pointwise mutual information per token and bucket, plus a column of ones."""
    token_indices = contexts.value_parent_indices().to_numpy()
    buckets, counts = (field.to_numpy() for field in contexts.flatten().flatten())
    context_probabilities = counts / np.bincount(token_indices, counts)[token_indices]
    ppmi = np.zeros((len(contexts), len(background) + 1))
    ppmi[token_indices, buckets] = np.log(
        np.maximum(context_probabilities / background[buckets], 1.0)
    )
    ppmi[:, -1] = 1.0
    return ppmi


def moment_rows(
    batches: Iterator[pa.RecordBatch], background: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's second moments as (row, moments), weighted by sqrt(token frequency)."""
    moments = np.zeros((len(background) + 1,) * 2)
    for batch in batches:
        ppmi = _compute_ppmi_rows(batch["contexts"], background)
        moments += (ppmi.T * np.sqrt(batch["n_occurrences"].to_numpy())) @ ppmi
    yield pa.record_batch({"row": np.arange(len(moments)), "moments": list(moments)})


def compute_pca_projection(moments: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the matrix that centres PPMI rows and projects them onto the principal components."""
    mean = moments[-1, :-1] / max(moments[-1, -1], 1.0)
    covariance = moments[:-1, :-1] - moments[-1, -1] * np.outer(mean, mean)
    axes = np.linalg.eigh(covariance).eigenvectors[:, : -dimensions - 1 : -1]
    # An eigenvector's sign is arbitrary; normalize it to make runs reproducible.
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(dimensions)])
    return np.vstack([axes, -mean @ axes])


def project(
    contexts: pa.ListArray, background: np.ndarray, axes: np.ndarray
) -> pa.ListArray:
    """Project a batch of tokens to unit vectors. Tokens exactly at the mean get a fixed vector."""
    vectors = _compute_ppmi_rows(contexts, background) @ axes
    vectors[~vectors.any(axis=1)] = 1.0
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * axes.shape[1]
    return pa.ListArray.from_arrays(offsets, vectors.astype(np.float32).ravel())


register_pickle_by_value(__name__)
