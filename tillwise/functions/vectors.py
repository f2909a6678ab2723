"""Expressions on array columns that hold vectors and small matrices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NAN = "double('NaN')"


def squared_norm(vector_col: str) -> Column:
    return F.expr(f"aggregate({vector_col}, 0D, (total, x) -> total + x * x)")


def norm(vector_col: str) -> Column:
    """Return the Euclidean (L2) norm."""
    return F.sqrt(squared_norm(vector_col))


def unit_vector(vector_col: str) -> Column:
    """L2-normalize a vector, leaving a zero vector unchanged."""
    normalize_sql = (
        f"total -> transform({vector_col}, x -> IF(total > 0, x / sqrt(total), 0D))"
    )
    return F.expr(
        f"aggregate({vector_col}, 0D, (total, x) -> total + x * x, {normalize_sql})"
    )


def sum_vectors(vectors_col: str) -> Column:
    """Return the element-wise sum of a non-empty array of equal-length vectors."""
    tail_sql = f"slice({vectors_col}, 2, size({vectors_col}))"
    return F.expr(
        f"aggregate({tail_sql}, {vectors_col}[0], (u, v) -> zip_with(u, v, (x, y) -> x + y))"
    )


def with_inverse_forms(
    df: DataFrame, matrix_col: str, x_col: str, y_col: str, size: int
) -> DataFrame:
    """Add ``x_inv_x`` = x^T A^-1 x and ``x_inv_y`` = x^T A^-1 y for a row-major matrix A.

    A must be symmetric positive definite. It is bordered with x and y, then reduced by Gaussian
    elimination with one projection per pivot; the Schur complement yields both forms. This avoids
    an explicit inverse and runs entirely in generated JVM code. Null or NaN inputs produce null.
    """
    cells = {
        (i, j): f"get({matrix_col}, {i * size + j})"
        for i in range(size)
        for j in range(i, size)
    }
    cells |= {(i, size): f"get({x_col}, {i})" for i in range(size)}
    cells |= {(i, size + 1): f"get({y_col}, {i})" for i in range(size)}
    cells |= {(size, size): "0D", (size, size + 1): "0D"}

    input_cols = [f"`{name}`" for name in df.columns]
    # Encode nulls as NaN. Avoiding null checks keeps the generated method small enough to compile.
    initial_exprs = (
        f"coalesce({value}, {_NAN}) AS _m{i}_{j}" for (i, j), value in cells.items()
    )
    df = df.selectExpr(*input_cols, *initial_exprs)
    for pivot in range(size):
        reciprocal = f"coalesce(try_divide(1D, _m{pivot}_{pivot}), {_NAN})"
        elimination_exprs = (
            f"_m{i}_{j} - _m{pivot}_{i} * {reciprocal} * _m{pivot}_{j} AS _m{i}_{j}"
            for i, j in cells
            if i > pivot
        )
        df = df.selectExpr(*input_cols, *elimination_exprs)
    return df.selectExpr(
        *input_cols,
        f"nanvl(0D - _m{size}_{size}, NULL) AS x_inv_x",
        f"nanvl(0D - _m{size}_{size + 1}, NULL) AS x_inv_y",
    )
