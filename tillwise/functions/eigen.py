"""Matrix-free solver for the leading eigenpairs of a symmetric matrix."""

from collections.abc import Callable

import numpy as np

from tillwise.errors import DataQualityError
from tillwise.functions.arrays import normalize_rows

# Multiplies a block of row vectors by the matrix.
Operator = Callable[[np.ndarray], np.ndarray]

_OVERSAMPLING = 14
_MAX_BASIS_BLOCKS = 14
_MAX_PRODUCTS = 300


def estimate_memory_bytes(size: int, k: int) -> int:
    """Estimate the memory ``leading_eigenpairs`` needs for the basis and its matrix products."""
    return 2 * 8 * size * min(size, (k + _OVERSAMPLING) * _MAX_BASIS_BLOCKS)


def leading_eigenpairs(
    matmul: Operator, size: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues, descending, and orthonormal eigenvectors as columns.

    Uses restarted block Krylov iteration (Musco and Musco, 2015). Each iteration performs one
    matrix product and extends the basis with the residuals of the leading Ritz vectors. If the
    matrix has rank below ``k``, the trailing eigenvalues are zero.
    """
    rng = np.random.default_rng(0)
    block_size = min(k + _OVERSAMPLING, size)
    capacity = min(size, block_size * _MAX_BASIS_BLOCKS)
    basis = np.empty((capacity, size))
    products = np.empty((capacity, size))
    projected = np.zeros((capacity, capacity))
    block = rng.standard_normal((block_size, size))
    basis_size = 0
    for _ in range(_MAX_PRODUCTS):
        block = _orthonormalize_against_basis(
            block[: capacity - basis_size], basis[:basis_size], rng
        )
        new_rows = slice(basis_size, basis_size + len(block))
        basis_size = basis_size + len(block)
        basis[new_rows], products[new_rows] = block, matmul(block)
        projected[new_rows, :basis_size] = products[new_rows] @ basis[:basis_size].T

        ritz_values, coeffs = np.linalg.eigh(projected[:basis_size, :basis_size])
        ritz_values = ritz_values[::-1][:block_size]
        coeffs = coeffs[:, ::-1][:, :block_size].T.copy()
        ritz_vectors = coeffs @ basis[:basis_size]
        ritz_products = coeffs @ products[:basis_size]
        block = ritz_products - ritz_values[:, None] * ritz_vectors
        # Rounding error from a dominant eigenvalue limits how small the residuals can get.
        tolerance = 1e-8 * ritz_values[k - 1] + 1e-13 * ritz_values[0]
        if basis_size == size or np.linalg.norm(block[:k], axis=1).max() <= tolerance:
            return ritz_values[:k], ritz_vectors[:k].T
        if basis_size == capacity:
            basis[:block_size], products[:block_size], basis_size = (
                ritz_vectors,
                ritz_products,
                block_size,
            )
            projected[:block_size, :block_size] = np.diag(ritz_values)
    raise DataQualityError(
        f"The leading {k} factors did not settle in {_MAX_PRODUCTS} passes"
    )


def _orthonormalize_against_basis(
    block: np.ndarray, basis: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Orthonormalize ``block`` against ``basis``. Small noise replaces linearly dependent rows."""
    block = normalize_rows(block) + 1e-14 * (rng.random(block.shape) - 0.5)
    for _ in range(2):
        block = _orthonormalize_rows(block - block @ basis.T @ basis)
    return block


def _orthonormalize_rows(block: np.ndarray) -> np.ndarray:
    """Orthonormalize rows using their small Gram matrix, or QR if it is ill-conditioned."""
    eigenvalues, eigenvectors = np.linalg.eigh(block @ block.T)
    if eigenvalues[0] <= 1e-10 * eigenvalues[-1]:
        return np.linalg.qr(block.T)[0].T
    return (eigenvectors / np.sqrt(eigenvalues)).T @ block
