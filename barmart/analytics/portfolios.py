"""Watchlists as equal-weight portfolios."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrays_zip, avg, col, count, inline, product

from barmart.operators.bars import with_returns
from barmart.operators.joins import salted_join
from barmart.operators.series import pack_series


def get_watchlist_members(watchlists: DataFrame) -> DataFrame:
    """Return the distinct tickers in each watchlist."""
    return watchlists.select("watchlist_id", "ticker").distinct()


def equal_weight_performance(bars: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Compute each watchlist's daily equal-weight return and a cumulative index with base 100.

    Members are joined to one packed row per ticker to avoid fan-out. The join is salted to handle skew from
    tickers that appear in nearly every watchlist.
    """
    series = pack_series(
        with_returns(bars).filter(col("simple_return").isNotNull()), "simple_return"
    )
    daily_returns = (
        salted_join(get_watchlist_members(watchlists), series, "ticker")
        .select("watchlist_id", inline(arrays_zip("date", "simple_return")))
        .groupBy("watchlist_id", "date")
        .agg(
            count("*").alias("members"), avg("simple_return").alias("portfolio_return")
        )
    )
    cumulative_window = Window.partitionBy("watchlist_id").orderBy("date")
    return daily_returns.withColumn(
        "index_level",
        100 * product(1 + col("portfolio_return")).over(cumulative_window),
    )
