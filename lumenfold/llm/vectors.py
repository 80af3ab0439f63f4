"""Shared helpers for operators on an ``embedding`` column."""

import numpy as np
import pyarrow as pa

IS_FINITE_SQL = (
    "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
)


def to_matrix(embeddings: pa.Array, dim: int) -> np.ndarray:
    """Convert null-free vectors of length ``dim`` to a matrix with one row per vector, preserving the dtype."""
    return (
        embeddings.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(embeddings), dim)
    )
