"""Per-ticker price, technical indicator and risk queries."""

from pyspark.sql import DataFrame, SparkSession

from barmart.analytics import anomalies, indicators, lineage, prices, risk
from barmart.plans import inputs
from barmart.schemas import MARKET_INDEX
from barmart.sources.tables import read_table


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly, monthly, quarterly and yearly bars."""
    return prices.resample_bars(inputs.bars(spark, data_dir))


def close_to_close_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-over-day, overnight, year-to-date and cumulative returns for each bar."""
    return prices.close_to_close_returns(inputs.bars(spark, data_dir))


def adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust closes and volumes for splits and dividends."""
    return prices.adjusted_prices(
        inputs.bars(spark, data_dir), read_table(spark, data_dir, "corporate_actions")
    )


def calendar_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free panel by forward-filling the last close over trading days without a bar."""
    return prices.forward_fill_sessions(
        inputs.bars(spark, data_dir), read_table(spark, data_dir, "trading_days")
    )


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which the 50-bar and 200-bar moving averages of the close cross."""
    return indicators.moving_average_crossovers(inputs.bars(spark, data_dir))


def rolling_volatility_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar moving average, Bollinger Bands at two standard deviations, and annualized volatility."""
    return indicators.bollinger_bands(inputs.bars(spark, data_dir))


def yearly_highs_and_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 52-week high and low close and flag bars that set a new high or low."""
    return indicators.rolling_highs_and_lows(inputs.bars(spark, data_dir))


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages of the close and the MACD over each ticker's full history."""
    return indicators.macd(inputs.bars(spark, data_dir))


def smoothed_rsi_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recursively smoothed 14-bar relative strength index (RSI) and average true range (ATR)."""
    return indicators.rsi_and_atr(inputs.bars(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with at least three times the ticker's recent median volume."""
    return anomalies.find_volume_spikes(inputs.bars(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown, with its peak, trough and recovery."""
    return risk.max_drawdowns(inputs.bars(spark, data_dir))


def risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's annualized return, volatility, Sharpe ratio, value at risk and expected shortfall."""
    return risk.risk_profiles(inputs.bars(spark, data_dir))


def benchmark_beta(
    spark: SparkSession, data_dir: str, index: str = MARKET_INDEX
) -> DataFrame:
    """Compute each ticker's beta and R-squared against the market index."""
    return risk.benchmark_betas(inputs.bars(spark, data_dir), index)


def ticker_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each former ticker to its current ticker by following renames and mergers."""
    return lineage.ticker_lineage(
        read_table(spark, data_dir, "ticker_changes"), inputs.facts(spark, data_dir)
    )
