"""Calm and stressed regime detection with a single two-state hidden Markov model shared by all tickers.

Returns are normalized by each ticker's root mean square, so stress is relative to that ticker. Emissions are
zero-mean Gaussians with a different variance per regime. If a ticker has too few returns to estimate its
scale, the estimate is shrunk toward the market-wide scale.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, transform, try_divide, when

from barmart.functions.arrays import array_sum
from barmart.models.saving import JsonModelMixin
from barmart.operators.series import (
    MIN_RETURNS,
    ArrowBlock,
    to_step_matrix,
    map_blocks,
    build_return_series,
    sum_blocks,
    unpack_series,
)
from barmart.scratch import materialize

# Stale feeds produce runs of exact zero returns, which would collapse a regime's variance without a floor.
_VARIANCE_FLOOR = 0.05


@dataclass(frozen=True)
class RegimeModel(JsonModelMixin):
    """HMM variances, initial probabilities and exit probabilities, each ordered as (calm, stressed).

    ``pooled_square`` is the mean squared return across all tickers; zero disables shrinkage for short series.
    """

    variances: Sequence[float] = (0.5, 2.5)
    starts: Sequence[float] = (0.75, 0.25)
    exits: Sequence[float] = (0.03, 0.09)
    pooled_square: float = 0.0


def detect_market_regimes(bars: DataFrame, model_dir: str) -> DataFrame:
    """Fit the model on all tickers' returns, save it to ``model_dir``, and label each return with its regime."""
    series = materialize(build_return_series(bars, min_returns=1))
    model, report = fit_regimes(series)
    model.save(bars.sparkSession, model_dir, report)
    return label_regimes(series, model)


def fit_regimes(
    series: DataFrame, max_passes: int = 50, tolerance: float = 1e-4
) -> tuple[RegimeModel, dict]:
    """Run Baum-Welch on packed return series until log-likelihood per return improves by less than ``tolerance``.

    In each pass, tasks run the E-step on their own tickers and return only the sufficient statistics. The
    report records whether the fit ``converged`` within ``max_passes``.
    """
    returns = series.select("returns")
    sum_of_squares = array_sum(transform("returns", lambda value: value * value))
    pooled_mean_square = (
        returns.select(
            try_divide(F.sum(sum_of_squares), F.sum(array_size("returns")))
        ).first()[0]
        or 0.0
    )
    model = RegimeModel(pooled_square=pooled_mean_square)
    history = []
    converged = True
    for _ in range(max_passes):
        stats = sum_blocks(
            returns, partial(_compute_sufficient_statistics, model), (6, 2)
        )
        (
            start_counts,
            day_counts,
            weighted_squares,
            stay_counts,
            exit_counts,
            (log_likelihood, _),
        ) = stats
        if not day_counts.any():
            break
        history.append(float(log_likelihood / day_counts.sum()))
        # Laplace (add-one) smoothing keeps every probability strictly between 0 and 1.
        estimates = (
            np.maximum((weighted_squares + 1) / (day_counts + 1), _VARIANCE_FLOOR),
            (start_counts + 1) / (start_counts.sum() + 2),
            (exit_counts + 1) / (stay_counts + exit_counts + 2),
        )
        variance_order = np.argsort(estimates[0])
        model = RegimeModel(
            *[estimate[variance_order].tolist() for estimate in estimates],
            pooled_mean_square
        )
        if len(history) > 1 and history[-1] - history[-2] < tolerance:
            break
    else:
        converged = False
    return model, {"log_likelihood_per_return": history, "converged": converged}


def label_regimes(series: DataFrame, model: RegimeModel) -> DataFrame:
    """Label each day with its most likely ``regime`` and ``stress_probability``, both smoothed over the full series.

    ``stress_as_known`` is the filtered probability, conditioned only on returns up to that day.
    """

    def label_block(block: ArrowBlock) -> dict:
        inference = _ForwardBackward(block, model)
        return unpack_series(
            block,
            inference.present,
            capped_return=inference.returns,
            stress_probability=inference.smoothed[..., 1],
            stress_as_known=inference.filtered[..., 1],
        )

    schema = "ticker string, date date, capped_return double, stress_probability double, stress_as_known double"
    regime = when(col("stress_probability") > 0.5, "stressed").otherwise("calm")
    return map_blocks(series, label_block, schema).withColumn("regime", regime)


class _ForwardBackward:
    """Forward-backward inference for a block of tickers. Arrays are indexed by (step, ticker, regime)."""

    def __init__(self, block: ArrowBlock, model: RegimeModel):
        self.returns, self.present = to_step_matrix(block["returns"])
        counts = self.present.sum(axis=0)
        pseudocounts = (MIN_RETURNS - counts).clip(0) * (model.pooled_square > 0)
        mean_squares = (
            (self.returns**2).sum(axis=0) + pseudocounts * model.pooled_square
        ) / (counts + pseudocounts)
        self.squares = self.returns**2 / np.where(mean_squares > 0, mean_squares, 1)
        variances, (calm_exit, stressed_exit) = np.array(model.variances), model.exits
        transition_matrix = np.array(
            [[1 - calm_exit, calm_exit], [stressed_exit, 1 - stressed_exit]]
        )

        log_emissions = (
            -(np.log(2 * np.pi * variances) + self.squares[..., None] / variances) / 2
        )
        log_emissions *= self.present[..., None]
        max_log_emissions = log_emissions.max(axis=2, keepdims=True)
        emissions = np.exp(log_emissions - max_log_emissions)

        self.filtered = np.empty_like(emissions)
        prior = np.array(model.starts)
        evidence = np.empty_like(max_log_emissions)
        for step, emission in enumerate(emissions):
            joint = prior * emission
            evidence[step] = joint.sum(axis=1, keepdims=True)
            self.filtered[step] = joint / evidence[step]
            prior = self.filtered[step] @ transition_matrix

        emissions /= evidence
        backward = np.ones_like(emissions)
        for step in range(len(emissions) - 1, 0, -1):
            backward[step - 1] = (
                emissions[step] * backward[step]
            ) @ transition_matrix.T

        next_state_weights = (emissions * backward * self.present[..., None])[1:]
        self.smoothed = (self.filtered * backward).clip(0, 1) * self.present[..., None]
        self.transitions = transition_matrix * (
            self.filtered[:-1].reshape(-1, 2).T @ next_state_weights.reshape(-1, 2)
        )
        self.log_likelihood = (np.log(evidence) + max_log_emissions).sum()


def _compute_sufficient_statistics(model: RegimeModel, block: ArrowBlock) -> np.ndarray:
    """Return expected starts, days, squared returns, self-transitions and exits per regime, then the log-likelihood."""
    inference = _ForwardBackward(block, model)
    stay_counts = inference.transitions.diagonal()
    return np.array(
        [
            inference.smoothed[0].sum(axis=0),
            inference.smoothed.sum(axis=(0, 1)),
            inference.squares.ravel() @ inference.smoothed.reshape(-1, 2),
            stay_counts,
            inference.transitions.sum(axis=1) - stay_counts,
            (inference.log_likelihood, 0.0),
        ]
    )
