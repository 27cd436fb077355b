"""Truncated SVD of a tall matrix X using Golub-Kahan-Lanczos bidiagonalisation.

X is accessed only through matrix-vector products, which Spark computes. From a random unit ``v``, the recurrence

    alpha * u = X v - beta * u_prev
    beta * v_next = X' u - alpha * v

builds orthonormal bases U and V with X V = U B, where B has the alphas on its diagonal and the betas on its
superdiagonal. The singular values of the small matrix B converge to the largest of X. Every new ``u`` and ``v`` is
fully reorthogonalised, since rounding errors would otherwise reintroduce vectors that have already converged.

Each ``u`` has one entry per row. It is never materialized, so executor failures lose no state: it is represented as
X times a short *coefficient vector*, from which each task computes the entries for its own rows. The coefficients
would grow without bound if X had a zero singular value, so X is damped by stacking a small multiple of the identity
below it. This raises every singular value by a known amount and leaves the right singular vectors unchanged.

A single run finds only one vector per repeated singular value, so the algorithm restarts in the orthogonal complement
of the converged vectors (deflation) until a run finds no larger value.
"""

from collections.abc import Callable

import numpy as np

# Given coefficients w with u = X w, returns the squared norm of u and X' u in one pass over the rows.
Products = Callable[[np.ndarray], tuple[float, np.ndarray]]

# Both are relative to the Frobenius norm of X.
_DAMPING = 2.0**-10
_TOLERANCE = 1e-14


def truncated_svd(
    products: Products, n_columns: int, k: int, frobenius_norm: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest singular values of a nonzero matrix and their right singular vectors, one per row."""
    damping = _DAMPING * frobenius_norm
    tolerance = _TOLERANCE * frobenius_norm

    def compute_damped_products(coeffs: np.ndarray) -> tuple[float, np.ndarray]:
        squared_norm, xt_u = products(coeffs)
        return squared_norm + damping**2 * coeffs @ coeffs, xt_u + damping**2 * coeffs

    rng = np.random.default_rng(0)
    values = np.zeros(0)
    vectors = np.zeros((0, n_columns))
    while len(values) < n_columns:
        v0 = _orthogonalise(rng.standard_normal(n_columns), vectors)
        new_values, new_vectors = _bidiagonalise(
            compute_damped_products, v0, vectors, max(1, k - len(values)), tolerance
        )
        if len(values) >= k and new_values[0] <= values[k - 1] + tolerance:
            break
        values = np.append(values, new_values)
        vectors = np.vstack([vectors, new_vectors])
        order = np.argsort(-values, kind="stable")
        values, vectors = values[order], vectors[order]
    return np.sqrt(np.maximum(values[:k] ** 2 - damping**2, 0)), vectors[:k]


def _bidiagonalise(
    products: Products,
    v0: np.ndarray,
    locked_vectors: np.ndarray,
    k: int,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Bidiagonalise in the orthogonal complement of ``locked_vectors`` and return the converged values and vectors."""
    n_dims = len(v0) - len(locked_vectors)
    right_basis, left_coeffs, xt_u_rows = np.zeros((3, 0, len(v0)))
    v, alphas, betas = v0 / np.linalg.norm(v0), [], []
    while True:
        coeffs = v - betas[-1] * left_coeffs[-1] if betas else v
        squared_norm, xt_u = products(coeffs)
        # Each earlier u equals X w for its coefficients w, so its inner product with the new u is w' (X' u).
        projections = left_coeffs @ xt_u
        alphas.append(np.sqrt(squared_norm - projections @ projections))
        left_coeffs = np.vstack(
            [left_coeffs, (coeffs - projections @ left_coeffs) / alphas[-1]]
        )
        xt_u_rows = np.vstack(
            [xt_u_rows, (xt_u - projections @ xt_u_rows) / alphas[-1]]
        )
        right_basis = np.vstack([right_basis, v])

        v = _orthogonalise(
            xt_u_rows[-1] - alphas[-1] * v, np.vstack([locked_vectors, right_basis])
        )
        beta = np.linalg.norm(v) if len(right_basis) < n_dims else 0.0
        left_rotation, values, right_rotation = np.linalg.svd(
            np.diag(alphas) + np.diag(betas, 1)
        )
        converged = np.logical_and.accumulate(
            beta * np.abs(left_rotation[-1]) <= tolerance
        )
        # Once the basis spans over half the dimensions, running to completion takes fewer steps than a restart.
        if converged.all() or (converged.sum() >= k and 2 * len(right_basis) <= n_dims):
            return values[converged], right_rotation[converged] @ right_basis
        betas.append(beta)
        v /= beta


def _orthogonalise(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Apply Gram-Schmidt against the orthonormal rows of ``basis``. Two passes suffice to correct for cancellation."""
    for _ in range(2):
        vector = vector - (basis @ vector) @ basis
    return vector
