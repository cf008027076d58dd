"""Common return factors across all tickers, computed by truncated SVD."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barmart.operators.series import (
    ArrowBlock,
    to_day_matrix,
    collect_calendar,
    map_blocks,
    build_return_series,
    sum_blocks,
)
from barmart.scratch import materialize

# Factors below this explained variance ratio are floating-point noise beyond the rank of the matrix.
_MIN_VARIANCE_RATIO = 1e-13


def compute_return_factors(
    bars: DataFrame, num_factors: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Compute the leading right singular vectors of the ticker-by-date matrix of clipped returns.

    Returns each factor's value per date with its share of the total sum of squares, and each ticker's loadings.
    The matrix is tall and skinny, so its date-by-date Gram matrix is aggregated across tasks. Only the Gram
    matrix is decomposed on the driver, and its size does not depend on the number of tickers.
    """
    series = materialize(build_return_series(bars))
    calendar = collect_calendar(series)

    def compute_gram_matrix(block: ArrowBlock) -> np.ndarray:
        returns = to_day_matrix(block, calendar)
        return np.tril(returns.T @ returns)

    eigenvectors, variance_ratios = _top_eigenvectors(
        sum_blocks(series, compute_gram_matrix, (len(calendar), len(calendar))),
        num_factors,
    )
    factor_ids = np.arange(1, len(variance_ratios) + 1, dtype=np.int32)

    def compute_loadings(block: ArrowBlock) -> dict:
        return {
            "ticker": block["ticker"].take(
                np.repeat(np.arange(block.num_rows), len(factor_ids))
            ),
            "factor": np.tile(factor_ids, block.num_rows),
            "loading": (to_day_matrix(block, calendar) @ eigenvectors.T).ravel(),
        }

    factor_columns = {
        "factor": np.repeat(factor_ids, len(calendar)),
        "date": pa.array(np.tile(calendar, len(factor_ids)), pa.date32()),
        "factor_value": eigenvectors.ravel(),
        "explained_share": np.repeat(variance_ratios, len(calendar)),
    }
    return (
        bars.sparkSession.createDataFrame(pa.table(factor_columns)),
        map_blocks(
            series, compute_loadings, "ticker string, factor int, loading double"
        ),
    )


def _top_eigenvectors(lower_gram: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` leading eigenvectors as rows, and their explained variance ratios.

    Signs are normalized so that each vector's largest-magnitude entry is positive.
    """
    trace = lower_gram.trace()
    if trace == 0:
        return np.empty((0, len(lower_gram))), np.empty(0)
    eigenvalues, eigenvectors = np.linalg.eigh(lower_gram, UPLO="L")
    top_indices = np.flatnonzero(eigenvalues > _MIN_VARIANCE_RATIO * trace)[::-1][:k]
    eigenvectors = eigenvectors.T[top_indices]
    signs = np.sign(
        np.take_along_axis(
            eigenvectors, np.abs(eigenvectors).argmax(axis=1, keepdims=True), axis=1
        )
    )
    return eigenvectors * signs, eigenvalues[top_indices] / trace
