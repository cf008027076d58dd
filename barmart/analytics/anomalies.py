"""Detect bars that pass row-level validation but are anomalous relative to their ticker's history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    last,
    lit,
    median,
    product,
    row_number,
    sort_array,
    try_divide,
    when,
)

from barmart.analytics.prices import with_corporate_actions
from barmart.functions.arrays import array_median
from barmart.functions.rounding import round_half_away
from barmart.functions.windows import (
    ticker_window,
    preceding_window,
    lag_by_ticker,
    expanding_window,
)
from barmart.operators.bars import with_returns
from barmart.schemas import BAR_KEY

# The median absolute deviation of a standard normal distribution.
_MAD_SCALE_FACTOR = 0.6745
# Round scores to this precision before threshold checks, so floating-point error cannot change the result.
_COMPARISON_DECIMALS = 6


def find_stale_price_runs(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of at least ``min_bars`` consecutive bars in which a ticker's close is unchanged."""
    flagged = bars.withColumns(
        {
            "bar_no": row_number().over(ticker_window()),
            "starts_run": ~col("close").eqNullSafe(lag_by_ticker("close")),
            "next_close": lag_by_ticker("close", -1),
        }
    )

    def value_at_run_start(col_name: str) -> Column:
        return F.max(when(col("starts_run"), col(col_name))).over(expanding_window())

    run_length = (col("bar_no") - value_at_run_start("bar_no") + 1).cast("bigint")
    runs = flagged.withColumns(
        {"start_date": value_at_run_start("date"), "bar_count": run_length}
    )
    is_run_end = ~col("close").eqNullSafe(col("next_close"))
    return runs.filter(is_run_end & (col("bar_count") >= min_bars)).select(
        "ticker",
        "start_date",
        col("date").alias("end_date"),
        "bar_count",
        "close",
        col("next_close").isNull().alias("ongoing"),
    )


def find_return_outliers(
    bars: DataFrame, threshold: float = 5.0, min_returns: int = 30
) -> DataFrame:
    """Find returns more than ``threshold`` robust standard deviations from their ticker's median return."""
    by_ticker = Window.partitionBy("ticker")
    centred = with_returns(bars).withColumns(
        {
            "deviation": col("simple_return") - median("simple_return").over(by_ticker),
            "returns": count("simple_return").over(by_ticker),
        }
    )
    score = try_divide(
        _MAD_SCALE_FACTOR * col("deviation"), median(F.abs("deviation")).over(by_ticker)
    )
    is_outlier = (
        round_half_away(F.abs("robust_score"), _COMPARISON_DECIMALS) > threshold
    )
    outliers = centred.withColumn("robust_score", score).filter(
        is_outlier & (col("returns") >= min_returns)
    )
    return outliers.select(*BAR_KEY, "simple_return", "robust_score")


def find_unexplained_jumps(
    bars: DataFrame, corporate_actions: DataFrame, threshold: float = 0.3
) -> DataFrame:
    """Find split-adjusted close-to-close returns whose absolute value exceeds ``threshold``."""
    prior_rows = (
        Window.partitionBy("ticker")
        .orderBy("moment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    events = with_corporate_actions(
        bars, corporate_actions.filter(col("action_type") == "split")
    ).withColumns(
        {
            "prev_close": last("close", ignorenulls=True).over(prior_rows),
            "step": count("close").over(prior_rows),
        }
    )
    split_factor = coalesce(
        product("split").over(Window.partitionBy("ticker", "step")), lit(1.0)
    )
    returns = events.select(
        *BAR_KEY, "prev_close", "close", split_factor.alias("split_factor")
    )
    returns = returns.withColumn(
        "adjusted_return", col("close") * col("split_factor") / col("prev_close") - 1
    )
    return returns.filter(
        round_half_away(F.abs("adjusted_return"), _COMPARISON_DECIMALS) > threshold
    )


def find_volume_spikes(
    bars: DataFrame, min_ratio: float = 3.0, lookback: int = 20
) -> DataFrame:
    """Find bars whose volume is at least ``min_ratio`` times the median of the previous ``lookback`` bars."""
    windowed = bars.select(
        *BAR_KEY,
        "volume",
        collect_list("volume").over(preceding_window(lookback)).alias("recent")
    )
    # Pre-filter on the minimum, a lower bound for the median, to drop most bars before sorting the arrays.
    is_candidate = col("volume") >= min_ratio * array_min("recent")
    candidates = windowed.filter((array_size("recent") == lookback) & is_candidate)
    with_median = candidates.select(
        *BAR_KEY, "volume", array_median(sort_array("recent")).alias("median_volume")
    )
    spikes = with_median.filter(col("volume") >= min_ratio * col("median_volume"))
    return spikes.withColumn("volume_ratio", col("volume") / col("median_volume"))
