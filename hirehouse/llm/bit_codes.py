"""One-bit quantization of randomly rotated vectors, with error-bounded distance estimates.

Based on Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical Error Bound
for Approximate Nearest Neighbor Search". Each vector is centred, normalized and rotated, and only
its sign bits are stored, along with two correction factors: ``radius``, its distance from the
centre, and ``alignment``, the inner product of the rotated direction with its unit sign vector.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np


class QuantizedVectors(NamedTuple):
    """Packed sign bits and two correction factors for each vector in a batch."""

    signs: np.ndarray
    radius: np.ndarray
    alignment: np.ndarray


@dataclass(frozen=True)
class Quantizer:
    """Quantizer that encodes each vector as ``bits`` sign bits.

    Using more bits than dimensions pads the vectors and reduces the estimation error.
    """

    centre: np.ndarray
    bits: int
    seed: int = 0

    def __post_init__(self):
        if self.bits % 8 or self.bits < max(8, len(self.centre)):
            raise ValueError(
                "bits must be a multiple of 8, and at least the number of dimensions"
            )

    def encode(self, vectors: np.ndarray) -> QuantizedVectors:
        """Quantize each row of a matrix."""
        directions, radius = self.rotate(vectors)
        alignment = np.where(
            radius > 0, np.abs(directions).sum(axis=1) / math.sqrt(self.bits), 1
        )
        return QuantizedVectors(
            np.packbits(directions > 0, axis=1), radius, alignment.clip(max=1)
        )

    def rotate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's rotated unit direction and its distance from the centre."""
        residuals = vectors - self.centre
        radius = np.linalg.norm(residuals, axis=1)
        directions = residuals / np.where(radius > 0, radius, 1)[:, None]
        return directions.astype(np.float32) @ self._rotation, radius

    def estimate(
        self, directions: np.ndarray, radius: np.ndarray, codes: QuantizedVectors
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate squared distances from rotated queries to quantized vectors.

        Returns the unbiased estimates and their standard deviations.
        """
        signs = np.unpackbits(codes.signs, axis=1).astype(np.float32) * 2 - 1
        cosines = directions @ signs.T / (math.sqrt(self.bits) * codes.alignment)
        cosine_std = (
            np.sqrt((1 - codes.alignment**2) / (self.bits - 1)) / codes.alignment
        )
        scale = 2 * np.outer(radius, codes.radius)
        return (
            radius[:, None] ** 2 + codes.radius**2 - scale * cosines,
            scale * cosine_std,
        )

    @cached_property
    def _rotation(self) -> np.ndarray:
        """The rows of a random orthogonal matrix that correspond to the unpadded dimensions."""
        gaussian = np.random.default_rng(self.seed).standard_normal(
            (self.bits, len(self.centre))
        )
        q, r = np.linalg.qr(gaussian)
        return (q * np.sign(np.diag(r))).T.astype(np.float32)
