"""Per-ticker risk metrics."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    greatest,
    lead,
    lit,
    min_by,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
    year,
)

from barmart.analytics.prices import forward_fill_calendar_days
from barmart.functions.arrays import array_sum
from barmart.functions.measures import SESSIONS_PER_YEAR
from barmart.functions.rounding import round_half_away
from barmart.functions.windows import lag_by_ticker, expanding_window
from barmart.operators.bars import with_returns
from barmart.operators.joins import lookup_join
from barmart.operators.series import MIN_RETURNS
from barmart.schemas import MARKET_INDEX
from barmart.scratch import materialize

# Value at risk and expected shortfall use the worst 5% (1 in 20) of returns.
_VAR_TAIL_DIVISOR = 20


def max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown with its peak, trough and recovery dates.

    Every close at the running maximum starts a new episode, so the recovery date is the next episode's peak date.
    """
    drawdowns = bars.withColumn(
        "drawdown", 1 - col("close") / F.max("close").over(expanding_window())
    )
    drawdowns = drawdowns.withColumn(
        "peak_date",
        F.max(when(col("drawdown") == 0, col("date"))).over(expanding_window()),
    )
    depth = round_half_away(col("drawdown"), 10)
    trough = when(
        col("drawdown") > 0, struct((-depth).alias("rank"), "date", "drawdown")
    )
    episodes = drawdowns.groupBy("ticker", "peak_date").agg(
        F.min(trough).alias("trough")
    )
    next_peak = lead("peak_date").over(
        Window.partitionBy("ticker").orderBy("peak_date")
    )
    worst_episode = min_by(struct("trough", "peak_date", "recovery_date"), "trough")
    return (
        episodes.withColumn("recovery_date", next_peak)
        .groupBy("ticker")
        .agg(worst_episode.alias("deepest"))
        .select(
            "ticker",
            coalesce("deepest.trough.drawdown", lit(0.0)).alias("max_drawdown"),
            "deepest.peak_date",
            col("deepest.trough.date").alias("trough_date"),
            "deepest.recovery_date",
        )
    )


def risk_profiles(bars: DataFrame, min_returns: int = 20) -> DataFrame:
    """Compute annualized return and volatility, Sharpe ratio, VaR and expected shortfall per ticker and year."""
    yearly_stats = (
        with_returns(bars)
        .groupBy("ticker", year("date").alias("year"))
        .agg(
            count("simple_return").alias("observations"),
            (avg("simple_return") * SESSIONS_PER_YEAR).alias("annual_return"),
            (stddev_samp("simple_return") * math.sqrt(SESSIONS_PER_YEAR)).alias(
                "volatility"
            ),
            sort_array(collect_list("simple_return")).alias("ascending"),
        )
        .filter(col("observations") >= min_returns)
    )
    tails = yearly_stats.withColumn(
        "tail",
        F.slice(
            "ascending", 1, ceil(col("observations") / _VAR_TAIL_DIVISOR).cast("int")
        ),
    )
    value_at_risk = 0.0 - array_max("tail")
    shortfall = 0.0 - array_sum("tail") / array_size("tail")
    metrics = {
        "sharpe": try_divide("annual_return", "volatility"),
        "var_95": value_at_risk,
        # Floating-point error can put the mean of identical losses slightly below the VaR.
        "shortfall_95": greatest(shortfall, value_at_risk),
    }
    return tails.withColumns(metrics).drop("ascending", "tail")


def benchmark_betas(
    bars: DataFrame, index: str = MARKET_INDEX, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Fit an OLS regression of each ticker's returns on the returns of ``index`` over the same date intervals.

    The index close is forward-filled on dates where the index has no bar.
    """
    index_bars = bars.filter(col("ticker") == index)
    last_bar = index_bars.agg(F.max(struct("date", "close"))).scalar()
    index_levels = forward_fill_calendar_days(index_bars).select(
        "date", col("close").alias("level")
    )
    index_level = coalesce("level", when(col("date") > last_bar.date, last_bar.close))
    ticker_bars = lookup_join(
        bars.filter(col("ticker") != index), materialize(index_levels), "date", "left"
    )
    returns = with_returns(ticker_bars.withColumn("level", index_level))
    returns = returns.withColumn(
        "market", col("level") / lag_by_ticker("level") - 1
    ).filter(col("market").isNotNull())

    covariance = covar_pop("simple_return", "market")
    beta = try_divide(covariance, var_pop("market"))
    r_squared = try_divide(beta * covariance, var_pop("simple_return"))
    regressions = returns.groupBy("ticker").agg(
        count("*").alias("observations"),
        beta.alias("beta"),
        (avg("simple_return") - beta * avg("market")).alias("alpha"),
        when(r_squared > 1, 1.0).otherwise(r_squared).alias("r_squared"),
    )
    return regressions.filter(
        (col("observations") >= min_returns) & col("beta").isNotNull()
    )
