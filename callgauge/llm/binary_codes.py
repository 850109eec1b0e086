"""Encode vectors as 64-bit codes using a rotation learned with iterative quantisation (ITQ)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CODE_BITS = 64

_ITERATIONS = 30


def to_normalized_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    """Convert finite, non-zero vectors to a float64 matrix with L2-normalized rows."""
    array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = (
        array.flatten().to_numpy().astype(np.float64, copy=False).reshape(-1, dimension)
    )
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the number of differing bits between signed 64-bit codes."""
    return np.bitwise_count((left ^ right).view(np.uint64))


@dataclass(frozen=True)
class Codebook:
    """Encodes a unit vector as its signs after subtracting `centre` and applying `rotation`."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def learn(cls, sample: np.ndarray, seed: int = 0) -> "Codebook":
        """Fit a rotation of the sample's principal components that minimizes quantisation error.

        Alternates between taking signs and fitting the best rotation to those signs. With fewer
        dimensions than bits, the rotation embeds the vectors in the higher-dimensional space.
        """
        centre = sample.sum(axis=0) / max(len(sample), 1)
        centred = sample - centre
        components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -CODE_BITS:]
        projected = centred @ components
        cross_covariance = np.random.default_rng(seed).standard_normal(
            (components.shape[1], CODE_BITS)
        )
        for _ in range(_ITERATIONS):
            u, _, vt = np.linalg.svd(cross_covariance, full_matrices=False)
            rotation = u @ vt
            cross_covariance = projected.T @ np.sign(projected @ rotation)
        return cls(centre, components @ rotation)

    def encode(self, vectors: pa.Array) -> pa.Array:
        """Encode each vector as a signed 64-bit integer."""
        signs = (
            to_normalized_matrix(vectors, len(self.centre)) - self.centre
        ) @ self.rotation > 0
        return pa.array(np.packbits(signs.ravel()).view(np.int64))
