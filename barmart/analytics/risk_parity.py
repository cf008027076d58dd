"""Risk parity portfolio weights, where every member of a watchlist has an equal risk contribution.

Risk is measured by sums of products of clipped returns. Off-diagonal terms are halved, which makes the solution
unique. With each member's returns normalized to a unit vector ``x``, the solver finds exposures ``z`` such that
``z * (z + x . y) = 1``, where ``y``, the sum of all ``z * x``, is the portfolio return vector.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, ceil, col, count, lit, pmod

from barmart.analytics.portfolios import get_watchlist_members
from barmart.functions.arrays import explode_range
from barmart.operators.joins import lookup_join, salted_join
from barmart.operators.series import (
    as_cells,
    to_day_matrix,
    collect_calendar,
    from_cells,
    filter_nonzero_series,
    build_return_series,
)
from barmart.scratch import materialize_and_release, materialize
from barmart.session import default_task_count

# Maximum number of members whose returns a task holds in memory at once.
CHUNK_MEMBERS = 1024

_MAX_NEWTON_STEPS = 500
_TOLERANCE = 1e-11

_WEIGHT_SCHEMA = "watchlist_id bigint, ticker string, weight double"
_CELL_SCHEMA = "cell bigint, value double, watchlist_id bigint"
_STATE_SCHEMA = "watchlist_id bigint, chunks int, trial array<double>, best array<double>, best_loss double, solved boolean"


def risk_parity_weights(
    bars: DataFrame, watchlists: DataFrame, chunk_members: int = CHUNK_MEMBERS
) -> DataFrame:
    """Compute a positive weight for each watchlist member with enough returns. Weights sum to 1 per watchlist.

    Watchlists with up to ``chunk_members`` members are solved in a single task; larger ones are distributed.
    """
    members = get_watchlist_members(watchlists)
    series = filter_nonzero_series(build_return_series(bars))
    sizes = members.groupBy("watchlist_id").agg(
        ceil(count("*") / chunk_members).cast("int").alias("chunks")
    )
    large_watchlists = sizes.filter(col("chunks") > 1)
    if large_watchlists.isEmpty():
        return _solve_small_watchlists(salted_join(members, series, "ticker"))
    holdings = materialize(
        salted_join(
            lookup_join(members, large_watchlists, "watchlist_id", "left"),
            series,
            "ticker",
        )
    )
    is_small = col("chunks").isNull()
    return _solve_small_watchlists(holdings.filter(is_small)).unionByName(
        _solve_large_watchlists(holdings.filter(~is_small))
    )


def _solve_small_watchlists(holdings: DataFrame) -> DataFrame:
    repartitioned = holdings.repartition(
        default_task_count(holdings.sparkSession), "watchlist_id"
    )
    return repartitioned.groupBy("watchlist_id").applyInArrow(
        _solve_watchlist, _WEIGHT_SCHEMA
    )


def _solve_watchlist(members: pa.Table) -> pa.Table:
    """Solve for one watchlist's weights using the damped Newton method on the exposures (Spinu, 2013)."""
    unit_returns, norms = _normalize_returns(members)
    risk_matrix = unit_returns @ unit_returns.T + np.eye(len(unit_returns))
    exposures = np.full(
        len(unit_returns), np.sqrt(len(unit_returns) / risk_matrix.sum())
    )
    for _ in range(_MAX_NEWTON_STEPS):
        step = np.linalg.solve(
            risk_matrix + np.diag(exposures**-2),
            risk_matrix @ exposures - 1 / exposures,
        )
        max_relative_step = np.abs(step / exposures).max()
        exposures -= step / (1 + max_relative_step)
        if max_relative_step < _TOLERANCE:
            weights = exposures / norms
            return _build_weight_table(members, weights / weights.sum())
    raise ArithmeticError(
        f"The weights of watchlist {members['watchlist_id'][0]} did not converge."
    )


def _solve_large_watchlists(holdings: DataFrame) -> DataFrame:
    """Solve for the portfolio returns with a distributed Newton method, then derive exposures in closed form.

    The unknown vector has one entry per date, regardless of the number of members. It minimizes a convex loss
    whose value, gradient and Hessian are sums over chunks of members.
    """
    calendar = collect_calendar(holdings)
    chunk_key = ("watchlist_id", "chunk")
    chunks = holdings.withColumn(
        "chunk", pmod(F.hash("ticker"), col("chunks"))
    ).groupBy(*chunk_key)

    def apply_per_chunk(
        states: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        chunk_states = states.select(
            "watchlist_id", explode_range(col("chunks")).alias("chunk"), "trial"
        ).groupBy(*chunk_key)
        return chunks.cogroup(chunk_states).applyInArrow(
            lambda members, state: func(members, state, calendar), schema
        )

    zeros = array_repeat(lit(0.0), len(calendar))
    initial_state = {
        "trial": zeros,
        "best": zeros,
        "best_loss": lit(float("inf")),
        "solved": lit(False),
    }
    states = materialize(
        holdings.select("watchlist_id", "chunks").distinct().withColumns(initial_state)
    )
    for _ in range(_MAX_NEWTON_STEPS):
        unsolved = states.filter(~col("solved"))
        if unsolved.isEmpty():
            return _normalize_weights(
                materialize(apply_per_chunk(states, _chunk_weights, _WEIGHT_SCHEMA))
            )
        cells = apply_per_chunk(unsolved, _chunk_sums, _CELL_SCHEMA)
        sums = cells.groupBy("watchlist_id", "cell").agg(F.sum("value").alias("value"))
        cogrouped = sums.groupBy("watchlist_id").cogroup(states.groupBy("watchlist_id"))
        states = materialize_and_release(
            states, cogrouped.applyInArrow(_newton_step, _STATE_SCHEMA)
        )
    raise ArithmeticError("The weights of the long watchlists did not converge.")


def _chunk_sums(members: pa.Table, state: pa.Table, calendar: np.ndarray) -> pa.Table:
    """Compute a chunk's partial sums as matrix cells: loss in row 0, gradient in row 1, Hessian in the rest."""
    sums = np.zeros((len(calendar) + 2, len(calendar)))
    if state.num_rows:
        unit_returns, _ = _normalize_returns(members, calendar)
        exposures = _compute_exposures(unit_returns, state)
        sums[0, 0] = (np.log(exposures) + exposures**2 / 2).sum()
        sums[1] = -exposures @ unit_returns
        sums[2:] = unit_returns.T * (exposures**2 / (1 + exposures**2)) @ unit_returns
    cells = as_cells(sums)
    return cells.append_column(
        "watchlist_id", state["watchlist_id"].take(np.zeros(cells.num_rows, dtype=int))
    )


def _newton_step(cells: pa.Table, states: pa.Table) -> pa.Table:
    """Take a Newton step from the trial point, or backtrack halfway to the best point if the loss increased."""
    (state,) = states.to_pylist()
    if state["solved"]:
        return states
    trial = np.array(state["trial"])
    sums = from_cells(cells, (len(trial) + 2, len(trial)))
    loss = trial @ trial / 2 + sums[0, 0]
    if loss - state["best_loss"] > _TOLERANCE * (1 + trial @ trial):
        state["trial"] = (trial + state["best"]) / 2
    else:
        step = np.linalg.solve(np.eye(len(trial)) + sums[2:], trial + sums[1])
        converged = bool(
            np.linalg.norm(step) <= _TOLERANCE * (1 + np.linalg.norm(trial))
        )
        state |= {
            "trial": trial - step,
            "best": trial,
            "best_loss": loss,
            "solved": converged,
        }
    return pa.Table.from_pylist([state], states.schema)


def _chunk_weights(
    members: pa.Table, state: pa.Table, calendar: np.ndarray
) -> pa.Table:
    unit_returns, norms = _normalize_returns(members, calendar)
    return _build_weight_table(members, _compute_exposures(unit_returns, state) / norms)


def _normalize_weights(weights: DataFrame) -> DataFrame:
    totals = weights.groupBy("watchlist_id").agg(F.sum("weight").alias("total"))
    normalized_weight = col("weight") / col("total")
    return (
        lookup_join(weights, totals, "watchlist_id")
        .withColumn("weight", normalized_weight)
        .drop("total")
    )


def _compute_exposures(unit_returns: np.ndarray, state: pa.Table) -> np.ndarray:
    """Return the positive roots of ``z * (z + x . y) = 1``, in a form that avoids catastrophic cancellation."""
    return np.exp(-np.arcsinh(unit_returns @ np.array(state["trial"][0].as_py()) / 2))


def _normalize_returns(
    members: pa.Table, calendar: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    returns = to_day_matrix(members, calendar)
    norms = np.linalg.norm(returns, axis=1)
    return returns / norms[:, None], norms


def _build_weight_table(members: pa.Table, weights: np.ndarray) -> pa.Table:
    return members.select(["watchlist_id", "ticker"]).append_column(
        "weight", pa.array(weights)
    )
