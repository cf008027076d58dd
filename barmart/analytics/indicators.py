"""Trend and volatility indicators over each ticker's history."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    unix_date,
    when,
)

from barmart.functions.measures import SESSIONS_PER_YEAR
from barmart.functions.windows import ticker_window, lag_by_ticker, trailing_window
from barmart.operators.series import (
    ArrowBlock,
    to_step_matrix,
    repartition_by_ticker,
    repartition_into_ticker_batches,
    map_blocks,
    pack_series,
    unpack_series,
)
from barmart.schemas import BAR_KEY

# Relative tolerance for comparing moving averages, so floating-point error cannot trigger a signal.
_CROSSOVER_TOLERANCE = 1e-9


def moving_average_crossovers(
    bars: DataFrame, fast: int = 50, slow: int = 200
) -> DataFrame:
    """Find bars where the ``fast`` SMA of the close crosses above the ``slow`` SMA (golden) or falls back (death).

    Spark recomputes a sliding window sum for every row, so only short blocks are summed that way and each
    average combines a few block sums. Unlike subtracting cumulative sums, this loses no precision.
    """
    block_size = math.gcd(fast, slow, 10)
    block_sums = bars.withColumns(
        {
            "block": F.sum("close").over(trailing_window(block_size)),
            "bar_no": row_number().over(ticker_window()),
        }
    )
    sma_cols = {
        f"sma_{span}": sum(
            lag_by_ticker("block", offset) for offset in range(0, span, block_size)
        )
        / span
        for span in (fast, slow)
    }
    fast_sma, slow_sma = map(col, sma_cols)
    signal = when(
        fast_sma - slow_sma > slow_sma * _CROSSOVER_TOLERANCE, "golden"
    ).otherwise("death")
    return (
        block_sums.withColumns(sma_cols)
        .withColumn("signal", signal)
        .withColumn("has_changed", col("signal") != lag_by_ticker("signal"))
        .filter(col("has_changed") & (col("bar_no") > slow))
        .select(*BAR_KEY, "signal", "close", *sma_cols)
    )


def bollinger_bands(bars: DataFrame, span: int = 20, num_std: float = 2.0) -> DataFrame:
    """Compute the SMA of the close, Bollinger Bands and annualized volatility over the last ``span`` bars.

    Uses numpy on the packed series because Spark's rolling standard deviation is several times slower.
    """
    output_cols = (f"sma_{span}", "upper_band", "lower_band", "volatility")

    def compute_bands(block: ArrowBlock) -> dict:
        closes, valid_mask = to_step_matrix(block["close"], padding=1.0)
        sma, sum_squares = _rolling_moments(closes[1:], span)
        half_width = num_std * np.sqrt(sum_squares / span)
        _, sum_squares = _rolling_moments(closes[1:] / closes[:-1] - 1, span)
        outputs = (
            sma,
            sma + half_width,
            sma - half_width,
            np.sqrt(sum_squares / (span - 1) * SESSIONS_PER_YEAR),
        )
        return unpack_series(
            block, valid_mask[span:], **dict(zip(output_cols, outputs, strict=True))
        )

    return map_blocks(
        _trim_warmup_dates(pack_series(repartition_by_ticker(bars), "close"), span + 1),
        compute_bands,
        _indicator_schema(output_cols),
    )


def rolling_highs_and_lows(bars: DataFrame, lookback_days: int = 52 * 7) -> DataFrame:
    """Compute the highest and lowest close over the trailing ``lookback_days``, and flag new highs and lows.

    A sliding window would rescan a year of bars for every row. Instead, dates are bucketed into blocks of
    ``lookback_days``, and each bar is replicated to the last day whose window includes it, in the next block.
    Each bar then needs only two running extremes in its block: over earlier bars, and over replicas from its date on.
    """
    day_offsets = [0, lookback_days]
    replicated = repartition_into_ticker_batches(
        bars.select(*BAR_KEY, "close"), len(day_offsets)
    ).withColumn("age", explode(lit(day_offsets)))
    epoch_day = unix_date("date") + col("age")
    is_replica = col("age") > 0
    replicated = replicated.withColumns(
        {
            "block": floor(epoch_day / lookback_days),
            "moment": 2 * epoch_day + is_replica.cast("int"),
        }
    )
    block_window = Window.partitionBy("block", "ticker").rowsBetween(
        Window.unboundedPreceding, -1
    )
    scans = [
        (when(~is_replica, col("close")), block_window.orderBy("moment")),
        (when(is_replica, col("close")), block_window.orderBy(desc("moment"))),
    ]
    with_extremes = replicated.withColumns(
        {
            "earlier_high": greatest(
                *[F.max(close).over(window) for close, window in scans]
            ),
            "earlier_low": least(
                *[F.min(close).over(window) for close, window in scans]
            ),
        }
    )
    return with_extremes.filter(~is_replica).select(
        *BAR_KEY,
        "close",
        greatest("close", "earlier_high").alias("high_52w"),
        least("close", "earlier_low").alias("low_52w"),
        coalesce(col("close") > col("earlier_high"), lit(False)).alias("new_high"),
        coalesce(col("close") < col("earlier_low"), lit(False)).alias("new_low"),
    )


def macd(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """Compute the fast and slow EMAs of the close, the MACD line, the signal line and the histogram."""
    output_cols = (f"ema_{fast}", f"ema_{slow}", "macd", "signal_line", "histogram")

    def compute_macd(block: ArrowBlock) -> dict:
        closes, valid_mask = to_step_matrix(block["close"])
        fast_ema, slow_ema = (
            _exponential_moving_average(closes, 2 / (span + 1)) for span in (fast, slow)
        )
        macd_line = fast_ema - slow_ema
        signal_line = _exponential_moving_average(macd_line, 2 / (signal + 1))
        outputs = (fast_ema, slow_ema, macd_line, signal_line, macd_line - signal_line)
        return unpack_series(
            block, valid_mask, **dict(zip(output_cols, outputs, strict=True))
        )

    return map_blocks(
        pack_series(repartition_by_ticker(bars), "close"),
        compute_macd,
        _indicator_schema(output_cols),
    )


def rsi_and_atr(bars: DataFrame, span: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index and average true range, starting at each ticker's bar ``span + 1``."""
    valid_prices = [
        when(col(name) > 0, col(name))
        for name in ("high", "low", "close", "previous_close")
    ]
    lagged = (
        repartition_by_ticker(bars)
        .withColumn("previous_close", lag_by_ticker("close"))
        .filter(col("previous_close").isNotNull())
    )
    lagged = lagged.withColumns(
        {
            "change": col("close") - col("previous_close"),
            "true_range": greatest(*valid_prices) - least(*valid_prices),
        }
    )

    def apply_wilder_smoothing(values: np.ndarray) -> np.ndarray:
        seeded = np.vstack([values[:span].mean(axis=0), values[span:]])
        return _exponential_moving_average(seeded, 1 / span)

    def compute_rsi_and_atr(block: ArrowBlock) -> dict:
        changes, valid_mask = to_step_matrix(block["change"])
        gain = apply_wilder_smoothing(np.maximum(changes, 0))
        loss = apply_wilder_smoothing(np.maximum(-changes, 0))
        rsi = np.divide(
            100 * gain,
            gain + loss,
            out=np.full(gain.shape, 50.0),
            where=gain + loss > 0,
        )
        return unpack_series(
            block,
            valid_mask[span - 1 :],
            rsi=rsi,
            atr=apply_wilder_smoothing(to_step_matrix(block["true_range"])[0]),
        )

    return map_blocks(
        _trim_warmup_dates(pack_series(lagged, "change", "true_range"), span),
        compute_rsi_and_atr,
        _indicator_schema(["rsi", "atr"]),
    )


def _trim_warmup_dates(series: DataFrame, min_periods: int) -> DataFrame:
    """Keep series with at least ``min_periods`` dates and drop the first ``min_periods - 1``, which have no result."""
    eligible = series.filter(array_size("date") >= min_periods)
    return eligible.withColumn("date", F.slice("date", min_periods, array_size("date")))


def _indicator_schema(indicator_cols: Sequence[str]) -> str:
    return ", ".join(
        ["ticker string", "date date", *[f"{name} double" for name in indicator_cols]]
    )


def _rolling_moments(values: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the rolling mean and sum of squared deviations over windows of ``span`` rows.

    Each window is shifted by its first value, so a constant window has exactly zero variance.
    """
    num_windows = len(values) - span + 1
    first = values[:num_windows]
    total = 0
    sum_squares = 0
    for offset in range(1, span):
        delta = values[offset : offset + num_windows] - first
        total += delta
        sum_squares += delta**2
    return first + total / span, sum_squares - total**2 / span


def _exponential_moving_average(values: np.ndarray, alpha: float) -> np.ndarray:
    """Compute the EMA along the first axis with smoothing factor ``alpha``, seeded with the first row."""
    smoothed = values.copy()
    for step in range(1, len(values)):
        smoothed[step] = smoothed[step - 1] + alpha * (
            values[step] - smoothed[step - 1]
        )
    return smoothed
