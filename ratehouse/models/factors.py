"""Factor model (truncated SVD) of the daily returns of all currencies against one base.

The returns form a matrix with one row per day and one column per currency; the factors are its leading left
singular vectors. The number of columns is unbounded, so they stay on the executors. Only vectors indexed by
day, whose size is bounded by the calendar, are broadcast and collected.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ratehouse.operators import series
from ratehouse.operators.joins import broadcast_calendar
from ratehouse.operators.series import SERIES_KEY
from ratehouse.schemas import Table
from ratehouse.scratch import materialize
from ratehouse.star import StarSchema

# Clip returns to this magnitude so that a single bad quote does not become a factor.
MAX_RETURN = 0.1

# Lanczos vectors per pass over the matrix; a wider block needs fewer passes.
BLOCK_WIDTH = 64

# Number of matrix columns a task holds in dense form at a time.
COLUMNS_PER_CHUNK = 256

# Relative to the largest eigenvalue: the residual threshold for convergence, and the cutoff for a zero eigenvalue.
CONVERGENCE_TOLERANCE = 1e-9
ZERO_TOLERANCE = 1e-13

FACTOR_LOADINGS = Table(
    "factor_loadings",
    {"currency_id": "bigint", "factor": "int", "loading": "double"},
    key=("currency_id", "factor"),
)


class FactorModel(NamedTuple):
    """Factor scores (one row per factor and day) and the rows for `FACTOR_LOADINGS`."""

    scores: DataFrame
    loadings: DataFrame


def fit_factors(star: StarSchema, base: str = "USD", n_factors: int = 3) -> FactorModel:
    """Compute each factor's daily `score` and `explained_share`, and every currency's `loading` on it.

    Missing returns are treated as 0 and the data is not centred. A matrix of rank below `n_factors` yields fewer factors.
    """
    returns_df = series.compute_log_returns(series.get_points(star, base))
    entry_expr = f"struct(unix_date(date) AS day, greatest(least(log_return, {MAX_RETURN}D), -{MAX_RETURN}D) AS move)"
    columns = materialize(
        returns_df.groupBy(*SERIES_KEY).agg(
            expr(f"collect_list({entry_expr}) AS entries")
        )
    )
    entries_df = columns.selectExpr("currency_id", "inline(entries)")
    daily_totals = (
        entries_df.groupBy("day")
        .agg(expr("sum(move * move) AS squares"))
        .toArrow()
        .sort_by("day")
    )
    days = daily_totals["day"].to_numpy()
    sum_squares = daily_totals["squares"].to_numpy().sum()

    eigvals, eigvecs = _leading_eigenpairs(
        partial(_multiply_by_gram_matrix, columns, days), len(days), n_factors
    )

    daily_scores_df = columns.sparkSession.createDataFrame(
        pa.table({"day": days, "scores": _matrix_to_list_array(eigvecs)})
    )
    shares_expr = f"CAST(array({', '.join(f'{eigval / sum_squares}D' for eigval in eigvals)}) AS array<double>)"
    scores_df = daily_scores_df.selectExpr(
        "day", "posexplode(scores) AS (i, score)"
    ).selectExpr(
        "i + 1 AS factor",
        "date_from_unix_date(day) AS date",
        "score",
        f"{shares_expr}[i] AS explained_share",
    )
    terms_df = entries_df.join(broadcast_calendar(daily_scores_df), "day").selectExpr(
        "currency_id", "move", "posexplode(scores) AS (i, score)"
    )
    loadings_df = terms_df.groupBy("currency_id", expr("i + 1 AS factor")).agg(
        expr("sum(move * score) AS loading")
    )
    return FactorModel(scores_df, loadings_df)


def _multiply_by_gram_matrix(
    columns: DataFrame, days: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Compute A (A^T block) in one pass: each task sums over its columns of A, and Spark adds the partial sums."""
    block_broadcast = columns.sparkSession.sparkContext.broadcast(block)

    def compute_partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(block_broadcast.value)
        for batch in batches:
            for start in range(0, batch.num_rows, COLUMNS_PER_CHUNK):
                chunk = batch["entries"].slice(start, COLUMNS_PER_CHUNK)
                day, log_return = (
                    field.to_numpy() for field in chunk.flatten().flatten()
                )
                dense = np.zeros((len(days), len(chunk)))
                dense[
                    np.searchsorted(days, day),
                    np.repeat(np.arange(len(chunk)), chunk.value_lengths()),
                ] = log_return
                total += dense @ (dense.T @ block_broadcast.value)
        yield pa.record_batch({"day": days, "sums": _matrix_to_list_array(total)})

    partial_sums_df = columns.select("entries").mapInArrow(
        compute_partial_sum, "day int, sums array<double>"
    )
    sum_exprs = ", ".join(f"sum(sums[{i}])" for i in range(block.shape[1]))
    product = (
        partial_sums_df.groupBy("day")
        .agg(expr(f"array({sum_exprs}) AS sums"))
        .toArrow()
        .sort_by("day")
    )
    block_broadcast.destroy()
    return product["sums"].combine_chunks().flatten().to_numpy().reshape(block.shape)


def _leading_eigenpairs(
    multiply: Callable[[np.ndarray], np.ndarray], size: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `k` non-zero eigenvalues, descending, and their eigenvectors, by block Lanczos with a full basis."""
    basis = products = np.zeros((size, 0))
    if not size:
        return np.zeros(0), basis
    width = max(BLOCK_WIDTH, k)
    candidates = np.random.default_rng(0).standard_normal((size, width))
    while True:
        block = np.linalg.qr(np.hstack([basis, candidates])).Q[:, basis.shape[1] :]
        candidates = multiply(block)
        basis = np.hstack([basis, block])
        products = np.hstack([products, candidates])
        eigvals, coeffs = np.linalg.eigh(basis.T @ products)
        eigvals = eigvals[::-1][:k]
        coeffs = coeffs[:, ::-1][:, :k]
        eigvecs = basis @ coeffs
        if (
            basis.shape[1] == size
            or np.linalg.norm(products @ coeffs - eigvecs * eigvals)
            <= CONVERGENCE_TOLERANCE * eigvals[0]
        ):
            is_nonzero = eigvals > ZERO_TOLERANCE * eigvals[0]
            return eigvals[is_nonzero], eigvecs[:, is_nonzero]


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )
