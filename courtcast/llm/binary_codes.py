"""Binary quantization of randomly rotated unit vectors for unbiased cosine similarity estimates.

The sign code ``c`` of a vector ``x`` is stored with the correction factor ``<c, x>``. Over the
random rotation, ``c / <c, x>`` equals ``x`` plus an orthogonal error with a known norm and a
uniformly random direction (Gao and Long, "RaBitQ", 2024). Each vector is encoded under two
independent rotations, so the dot product of one vector's first estimate and another's second is
also unbiased and requires neither original vector.
"""

import numpy as np

MIN_CODE_BITS = 256


class RotationCoder:
    """Encodes fixed-dimension vectors. The same seed gives the same rotations in every task."""

    def __init__(self, dimension: int, seed: int):
        self.n_bits = max(-(-dimension // 64) * 64, MIN_CODE_BITS)
        gaussians = np.random.default_rng([seed, dimension]).normal(
            size=(2, self.n_bits, dimension)
        )
        q, r = np.linalg.qr(gaussians)
        signs = np.sign(np.diagonal(r, axis1=1, axis2=2))
        self._rotations = (q * signs[:, None, :]).astype(np.float32)

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode unit vectors as bits ``(n, 2, n_bits)`` and correction factors ``(n, 2)``."""
        rotated = np.stack(
            [unit_vectors @ rotation.T for rotation in self._rotations], axis=1
        )
        return rotated > 0, np.abs(rotated).sum(axis=2) / np.sqrt(self.n_bits)

    def estimate(self, bits: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Return unbiased pairwise cosine similarity estimates for the encoded vectors."""
        scales = (1 / (factors * np.sqrt(self.n_bits))).astype(np.float32)
        signs = 2 * bits.astype(np.float32) - 1
        left, right = (
            signs[:, k] @ self._rotations[k] * scales[:, k, None] for k in (0, 1)
        )
        return left @ right.T

    def deviation(
        self, left_factors: np.ndarray, right_factors: np.ndarray, cosine: float
    ) -> np.ndarray:
        """Bound an estimate's standard deviation, given a true similarity of at least ``cosine``.

        ``left_factors`` and ``right_factors`` are the correction factors of the two compared codes.
        """
        left_sq_error = 1 / left_factors**2 - 1
        right_sq_error = 1 / right_factors**2 - 1
        return np.sqrt(
            (
                (left_sq_error + right_sq_error) * (1 - cosine**2)
                + left_sq_error * right_sq_error
            )
            / (self.n_bits - 1)
        )
