"""Next-day volatility models: a regression per sector and a GARCH(1,1) per ticker."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnan, row_number

from barmart.functions.measures import clip_return, coalesce_unknown
from barmart.functions.windows import ticker_window, preceding_window
from barmart.models.linear import moment_aggregates, solve_least_squares
from barmart.operators.bars import with_returns
from barmart.operators.series import (
    ArrowBlock,
    to_step_matrix,
    map_blocks,
    filter_nonzero_series,
    build_return_series,
)

# Lookback, in bars, over which each sector regression feature averages past absolute returns.
HORIZONS = {"day": 1, "week": 5, "month": 22}

MAX_PERSISTENCE = 0.999

# GARCH parameters are searched on a coarse grid with this step, then on a finer grid around the best pair.
_COARSE_STEP = 0.02
_FINE_STEPS = 8
# Evaluate parameter pairs in batches of this size so that their variances fit in the CPU cache.
_PAIRS_IN_CACHE = 32
# Logarithms dominate the cost, so take the log of products. A product of this many ratios cannot overflow.
_STEPS_PER_LOG = 32


def fit_sector_regressions(
    bars: DataFrame, listings: DataFrame, min_examples: int = 100
) -> DataFrame:
    """Fit a per-sector OLS regression of absolute return on its trailing daily, weekly and monthly means.

    Spark aggregates each sector to its means and covariances, so no sector has to fit in a single task.
    """
    abs_returns = with_returns(bars).withColumn(
        "size", F.abs(clip_return(col("simple_return")))
    )
    features = {
        name: avg("size").over(preceding_window(lookback))
        for name, lookback in HORIZONS.items()
    }
    examples = abs_returns.withColumns(
        features | {"bar_no": row_number().over(ticker_window())}
    )
    sector_moments = (
        examples.filter(col("bar_no") > max(HORIZONS.values()) + 1)
        .join(listings.select("ticker", "sector"), "ticker", "left")
        .groupBy(coalesce_unknown("sector").alias("sector"))
        .agg(*moment_aggregates([*HORIZONS, "size"]))
        .filter(col("examples") >= min_examples)
    )
    result_cols = ["intercept", *[f"coef_{name}" for name in HORIZONS], "r_squared"]

    def solve_block(block: ArrowBlock) -> dict:
        fits = [
            np.hstack(solve_least_squares(row["means"], row["covariances"]))
            for row in block.to_pylist()
        ]
        columns = dict(zip(result_cols, np.array(fits).T, strict=True))
        return {"sector": block["sector"], "examples": block["examples"], **columns}

    schema = ", ".join(
        [
            "sector string",
            "examples bigint",
            *[f"{name} double" for name in result_cols],
        ]
    )
    return map_blocks(sector_moments, solve_block, schema).filter(~isnan("r_squared"))


def fit_garch(bars: DataFrame, min_returns: int = 250) -> DataFrame:
    """Fit a GARCH(1,1) per ticker by maximum likelihood and forecast volatility one step ahead.

    The long-run variance is fixed at the ticker's mean squared return (variance targeting). The likelihood can
    have several local maxima, so a grid search over the whole feasible region is used instead of a local optimizer.
    """

    def fit_block(block: ArrowBlock) -> dict:
        returns, present = to_step_matrix(block["returns"])
        counts = present.sum(axis=0)
        variances = (returns**2).sum(axis=0) / counts
        shocks = returns**2 / variances - 1
        coarse_grid = np.tile(np.arange(0, 1, _COARSE_STEP), (len(counts), 1))
        alpha, beta, _ = _grid_search(shocks, counts, coarse_grid, coarse_grid)
        offsets = np.arange(1 - _FINE_STEPS, _FINE_STEPS) * _COARSE_STEP / _FINE_STEPS
        alpha, beta, next_ratio = _grid_search(
            shocks, counts, alpha[:, None] + offsets, beta[:, None] + offsets
        )
        return {
            "ticker": block["ticker"],
            "observations": counts,
            "alpha": alpha,
            "beta": beta,
            "next_volatility": np.sqrt(variances * next_ratio),
        }

    schema = "ticker string, observations bigint, alpha double, beta double, next_volatility double"
    return map_blocks(
        filter_nonzero_series(build_return_series(bars, min_returns)),
        fit_block,
        schema,
        block_rows=32,
    )


def _grid_search(
    shocks: np.ndarray, counts: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> np.ndarray:
    """Return each ticker's best feasible (alpha, beta) pair and its ratio of next-step to long-run variance.

    The ratio is ``1 + alpha * shock_sum``, where ``shock_sum`` accumulates past shocks with decay factor
    ``beta``. The recursion therefore runs once per beta and is reused for every alpha.
    """
    shock_sums = np.zeros((len(shocks) + 1, *betas.shape))
    for step, shock in enumerate(shocks):
        shock_sums[step + 1] = betas * shock_sums[step] + shock[:, None]

    best_fits = []
    for ticker_idx, count in enumerate(counts):
        alpha = alphas[ticker_idx]
        beta = betas[ticker_idx]
        shock_sum = shock_sums[: count + 1, ticker_idx].T.copy()
        alpha_idx, beta_idx = np.nonzero(
            (alpha[:, None] >= 0)
            & (beta >= 0)
            & (alpha[:, None] + beta <= MAX_PERSISTENCE)
        )
        best = _negative_log_likelihoods(
            alpha[alpha_idx],
            beta_idx,
            shock_sum[:, :-1],
            shocks[:count, ticker_idx] + 1,
        ).argmin()
        best_fits.append(
            (
                alpha[alpha_idx[best]],
                beta[beta_idx[best]],
                1 + alpha[alpha_idx[best]] * shock_sum[beta_idx[best], -1],
            )
        )
    return np.array(best_fits).T


def _negative_log_likelihoods(
    alphas: np.ndarray,
    beta_idx: np.ndarray,
    shock_sums: np.ndarray,
    squared_returns: np.ndarray,
) -> np.ndarray:
    """Return twice the negative log-likelihood, up to a constant, for each alpha and its row of ``shock_sums``."""
    losses = np.empty(len(alphas))
    chunk_starts = np.arange(0, len(squared_returns), _STEPS_PER_LOG)
    for start in range(0, len(alphas), _PAIRS_IN_CACHE):
        batch = slice(start, start + _PAIRS_IN_CACHE)
        ratios = shock_sums[beta_idx[batch]]
        ratios *= alphas[batch, None]
        ratios += 1
        losses[batch] = np.reciprocal(ratios, out=ratios) @ squared_returns
        losses[batch] -= np.log(np.multiply.reduceat(ratios, chunk_starts, axis=1)).sum(
            axis=1
        )
    return losses
