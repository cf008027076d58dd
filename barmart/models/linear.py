"""Linear and logistic regression models that score rows with native column expressions."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, covar_pop, exp, lit

from barmart.models.saving import JsonModelMixin
from barmart.operators.series import ArrowBlock, sum_blocks

logger = logging.getLogger(__name__)

# Relative tolerance below which features are treated as constant or collinear.
_EPSILON = 1e-12

_MAX_NEWTON_ITERATIONS = 40
_EXAMPLES_PER_BLOCK = 10_000


@dataclass(frozen=True)
class LinearModel(JsonModelMixin):
    """A fitted linear model: an intercept, a weight per feature column, and a convergence flag."""

    intercept: float
    weights: dict[str, float]
    converged: bool = True

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of a row's features."""
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )

    def probability(self) -> Column:
        """Convert the score from log odds to a probability."""
        return 1 / (1 + exp(-self.score()))


def moment_aggregates(columns: Sequence[str]) -> list[Column]:
    """Build aggregates for the least squares sufficient statistics: count, means and covariances of ``columns``."""
    covariances = [
        covar_pop(left, right)
        for left, right in combinations_with_replacement(columns, 2)
    ]
    return [
        count("*").alias("examples"),
        array(*map(avg, columns)).alias("means"),
        array(*covariances).alias("covariances"),
    ]


def solve_least_squares(
    means: Sequence[float], covariances: Sequence[float]
) -> tuple[float, np.ndarray, float]:
    """Solve for the intercept, coefficients and R squared from ``moment_aggregates`` output, with the target last.

    If the solution is not unique, one of the minimizers is returned and R squared is NaN. R squared is also
    NaN for a constant target.
    """
    means = np.array(means)
    cov_matrix = np.zeros((len(means), len(means)))
    cov_matrix[np.triu_indices(len(means))] = covariances
    cov_matrix += np.triu(cov_matrix, 1).T
    stddevs = np.sqrt(np.diag(cov_matrix).clip(0))
    has_variance = stddevs > _EPSILON * np.abs(means)
    scales = np.where(has_variance, stddevs, np.inf)
    correlations = cov_matrix / scales / scales[:, None]

    scaled_coefs, _, rank, _ = np.linalg.lstsq(
        correlations[:-1, :-1], correlations[:-1, -1], rcond=_EPSILON
    )
    coefficients = scaled_coefs * stddevs[-1] / scales[:-1]
    r_squared = (
        scaled_coefs @ correlations[:-1, -1]
        if has_variance[-1] and rank == len(scaled_coefs)
        else math.nan
    )
    return float(means[-1] - coefficients @ means[:-1]), coefficients, float(r_squared)


def fit_least_squares(
    examples: DataFrame, feature_cols: Sequence[str], target_col: str
) -> LinearModel:
    """Fit ordinary least squares in a single pass. Empty input yields a model that predicts zero."""
    summary = examples.agg(*moment_aggregates([*feature_cols, target_col])).first()
    if summary.examples == 0:
        return LinearModel(0.0, {})
    intercept, coefficients, _ = solve_least_squares(summary.means, summary.covariances)
    return LinearModel(
        intercept, dict(zip(feature_cols, coefficients.tolist(), strict=True))
    )


def fit_logistic(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    copies: str | None = None,
    penalty: float = 0.0,
    tolerance: float = 1e-10,
) -> LinearModel:
    """Fit a logistic regression on the boolean ``label_col``; ``copies`` names an optional frequency weight column.

    Newton's method takes a handful of passes where gradient descent takes dozens, and does not need the examples
    cached. It stops once the expected decrease in mean log loss is below ``tolerance``. ``penalty`` is the L2
    regularization strength, which does not apply to the intercept.
    """
    training_df = examples.select(
        *feature_cols,
        col(label_col).cast("double"),
        (col(copies) if copies else lit(1)).cast("double").alias("copies"),
    )
    num_params = len(feature_cols) + 1
    ridge = np.diag([0.0, *[penalty] * len(feature_cols)])
    weights = np.zeros(num_params)
    best_weights = np.zeros(num_params)
    best_loss = math.inf
    converged = False
    for _ in range(_MAX_NEWTON_ITERATIONS):
        sums = sum_blocks(
            training_df,
            partial(_compute_loss_and_derivatives, weights),
            (num_params + 2, num_params),
            _EXAMPLES_PER_BLOCK,
        )
        means = sums / max(sums[0, 0], 1)
        loss = means[0, 1] + weights @ ridge @ weights / 2
        gradient = means[1] + ridge @ weights
        if loss > best_loss:
            weights = (weights + best_weights) / 2
            continue
        step = np.linalg.lstsq(means[2:] + ridge, gradient)[0]
        best_weights = weights
        best_loss = loss
        weights = weights - step
        if converged := bool(gradient @ step < tolerance):
            break
    else:
        logger.warning(
            "The logistic fit of %s did not converge in %d passes",
            label_col,
            _MAX_NEWTON_ITERATIONS,
        )
    return LinearModel(
        float(weights[0]),
        dict(zip(feature_cols, weights[1:].tolist(), strict=True)),
        converged,
    )


def _compute_loss_and_derivatives(weights: np.ndarray, block: ArrowBlock) -> np.ndarray:
    """Return a block's weighted count and log loss (row 0), gradient (row 1) and Hessian (remaining rows)."""
    *features, labels, sample_weights = (column.to_numpy() for column in block.columns)
    x = np.array([np.ones(len(labels)), *features])
    logits = weights @ x
    softplus = np.logaddexp(0, logits)
    probs = np.exp(logits - softplus)
    totals = np.zeros(len(weights))
    totals[:2] = sample_weights.sum(), sample_weights @ (softplus - labels * logits)
    return np.vstack(
        [
            totals,
            x @ (sample_weights * (probs - labels)),
            x * (sample_weights * probs * (1 - probs)) @ x.T,
        ]
    )
