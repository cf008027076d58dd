"""Market-wide, sector, industry and watchlist queries."""

from pyspark.sql import DataFrame, SparkSession

from barmart.analytics import (
    market,
    neighbours,
    peers,
    portfolios,
    risk_parity,
    sketches,
)
from barmart.plans import inputs
from barmart.schemas import MARKET_INDEX
from barmart.scratch import new_scratch_folder
from barmart.sources.tables import read_table
from barmart.sources.versioned import publish


def daily_top_movers(
    spark: SparkSession, data_dir: str, index: str = MARKET_INDEX
) -> DataFrame:
    """Return the top ten gainers, losers and most traded tickers for each day."""
    return market.top_movers(inputs.bars(spark, data_dir), index=index)


def market_breadth(
    spark: SparkSession, data_dir: str, index: str = MARKET_INDEX
) -> DataFrame:
    """Count advancing and declining tickers per day and compute the advance-decline line."""
    return market.market_breadth(inputs.bars(spark, data_dir), index=index)


def sector_rollup(
    spark: SparkSession, data_dir: str, index: str = MARKET_INDEX
) -> DataFrame:
    """Aggregate monthly traded value and returns by venue and sector, with subtotals."""
    return market.sector_rollup(
        inputs.bars(spark, data_dir), read_table(spark, data_dir, "listings"), index
    )


def momentum_quintile_returns(
    spark: SparkSession, data_dir: str, index: str = MARKET_INDEX
) -> DataFrame:
    """Rank tickers into quintiles by past performance and compute each quintile's next-month return."""
    return market.momentum_quintiles(inputs.bars(spark, data_dir), index=index)


def dividend_event_study(
    spark: SparkSession, data_dir: str, index: str = MARKET_INDEX
) -> DataFrame:
    """Compute market-adjusted returns for the five bars before and after ex-dividend dates."""
    corporate_actions = read_table(spark, data_dir, "corporate_actions")
    return market.dividend_event_study(
        inputs.bars(spark, data_dir), corporate_actions, index=index
    )


def peer_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily returns within each industry."""
    return peers.peer_correlations(
        inputs.bars(spark, data_dir), read_table(spark, data_dir, "listings")
    )


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster industry peers that are linked by correlation, directly or transitively."""
    return peers.correlation_clusters(
        inputs.bars(spark, data_dir), read_table(spark, data_dir, "listings")
    )


def correlation_spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the maximum spanning tree of correlations for each industry."""
    return peers.correlation_forest(
        inputs.bars(spark, data_dir), read_table(spark, data_dir, "listings")
    )


def watchlist_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily value of each watchlist as an equal-weight portfolio."""
    return portfolios.equal_weight_performance(
        inputs.bars(spark, data_dir), read_table(spark, data_dir, "watchlists")
    )


def risk_parity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weights that give each ticker in a watchlist an equal risk contribution."""
    return risk_parity.risk_parity_weights(
        inputs.bars(spark, data_dir), read_table(spark, data_dir, "watchlists")
    )


def approx_similar_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's five approximate nearest neighbours by price movement across the whole market."""
    return neighbours.find_similar_tickers(inputs.bars(spark, data_dir))[0]


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate intraday return percentiles per sector, for choosing range check thresholds."""
    return sketches.return_quantiles(
        inputs.facts(spark, data_dir), read_table(spark, data_dir, "listings")
    )


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly sketches and use them to estimate distinct ticker and bar counts per period."""
    monthly_sketches = sketches.build_monthly_sketches(
        inputs.deliveries(spark, data_dir)
    )
    return sketches.estimate_distinct_counts(
        publish(monthly_sketches, new_scratch_folder(spark, "sketches"))
    )


def approx_heavy_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers that account for more than 0.1% of the raw rows."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "raw_bars"))
