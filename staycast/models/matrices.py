"""Executor-side conversions between Arrow columns of equal-length arrays and NumPy matrices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert an Arrow list column to a matrix with one row per list."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list column. Inverse of ``to_matrix``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Compute log probabilities from logits indexed ``[class, row]``."""
    shifted = logits - logits.max(axis=0)
    return shifted - np.log(np.exp(shifted).sum(axis=0))
