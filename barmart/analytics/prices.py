"""Price history transformations: resampling, returns, corporate action adjustments and forward filling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    first,
    inline,
    last,
    lit,
    ln,
    max_by,
    min_by,
    product,
    struct,
    trunc,
    unix_date,
    when,
    year,
)

from barmart.functions.arrays import explode_range
from barmart.functions.measures import daily_return
from barmart.functions.windows import lag_by_ticker, expanding_window
from barmart.operators.joins import lookup_join
from barmart.operators.ranking import latest_per_key
from barmart.schemas import BAR_KEY

GRAINS = ("week", "month", "quarter", "year")


def ohlcv_aggregations() -> list[Column]:
    """Return the aggregate expressions that roll daily bars up into one OHLCV bar."""
    return [
        min_by("open", when(col("open").isNotNull(), col("date"))).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "date").alias("close"),
        F.sum("volume").alias("volume"),
        count("*").alias("bar_count"),
    ]


def resample_bars(bars: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Resample to one bar per ticker and calendar period for each grain. Weeks start on Monday.

    Bars are repartitioned by ticker before being exploded by grain, so all grains share one shuffle.
    """
    periods = [
        struct(lit(grain).alias("grain"), trunc("date", grain).alias("period_start"))
        for grain in grains
    ]
    exploded = bars.repartition("ticker").select("*", inline(array(*periods)))
    resampled = exploded.groupBy("ticker", "grain", "period_start").agg(
        *ohlcv_aggregations()
    )
    return resampled.withColumn("period_return", daily_return())


def close_to_close_returns(bars: DataFrame) -> DataFrame:
    """Compute simple, log, overnight, year-to-date and cumulative returns for each bar."""
    close = col("close")
    previous_close = col("previous_close")
    lagged = bars.withColumns(
        {
            "previous_close": lag_by_ticker("close"),
            "previous_date": lag_by_ticker("date"),
        }
    )
    year_end_close = last(
        when(year("date") > year("previous_date"), previous_close), ignorenulls=True
    )
    return lagged.select(
        *BAR_KEY,
        (close / previous_close - 1).alias("simple_return"),
        ln(close / previous_close).alias("log_return"),
        when(col("open") > 0, col("open") / previous_close - 1).alias(
            "overnight_return"
        ),
        (close / year_end_close.over(expanding_window()) - 1).alias("ytd_return"),
        (close / first("close").over(expanding_window()) - 1).alias("total_return"),
    )


def with_corporate_actions(bars: DataFrame, corporate_actions: DataFrame) -> DataFrame:
    """Union bars and corporate actions into one timeline. Action rows have a ``split`` or ``dividend`` and no close.

    Actions are deduplicated to the latest valid record per ticker, date and type, so a ticker has at most three
    rows per day.
    """
    valid_actions = corporate_actions.filter(
        col("ex_date").isNotNull()
        & (col("amount") > 0)
        & col("action_type").isin("split", "dividend")
    )
    latest_actions = latest_per_key(
        valid_actions, ("ticker", "ex_date", "action_type"), ["action_id"]
    ).select(
        "ticker",
        col("ex_date").alias("date"),
        *[
            when(col("action_type") == kind, col("amount")).alias(kind)
            for kind in ("split", "dividend")
        ],
    )
    timeline = bars.select(*BAR_KEY, "close", "volume").unionByName(
        latest_actions, allowMissingColumns=True
    )
    # An action takes effect before the bar on the same date, so it must sort first.
    return timeline.withColumn(
        "moment", 2 * unix_date("date") + col("close").isNotNull().cast("int")
    )


def adjusted_prices(bars: DataFrame, corporate_actions: DataFrame) -> DataFrame:
    """Back-adjust closes for splits and dividends, and volumes for splits, to be comparable with current values.

    A dividend's factor is based on the preceding close. Dividends not smaller than that close are ignored.
    """
    ticker_window = Window.partitionBy("ticker").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    events = with_corporate_actions(bars, corporate_actions).withColumn(
        "last_close",
        last("close", ignorenulls=True).over(ticker_window.orderBy("moment")),
    )
    dividend_yield = when(
        col("dividend") < col("last_close"), col("dividend") / col("last_close")
    )

    def reverse_cumprod(factor: Column) -> Column:
        return coalesce(
            product(factor).over(ticker_window.orderBy(desc("moment"))), lit(1.0)
        )

    factors = events.withColumns(
        {
            "price_factor": reverse_cumprod(
                coalesce(1 / col("split"), 1 - dividend_yield)
            ),
            "share_factor": reverse_cumprod(col("split")),
        }
    )
    return factors.filter(col("close").isNotNull()).select(
        *BAR_KEY,
        "close",
        "price_factor",
        (col("close") * col("price_factor")).alias("adj_close"),
        (col("volume") * col("share_factor")).alias("adj_volume"),
    )


def forward_fill_calendar_days(bars: DataFrame) -> DataFrame:
    """Forward-fill each bar over calendar days until the ticker's next bar. ``source_date`` is its original date."""
    spans = bars.withColumn(
        "_days", coalesce(datediff(lag_by_ticker("date", -1), "date"), lit(1))
    )
    exploded = spans.withColumns(
        {"source_date": col("date"), "_age": explode_range(col("_days"))}
    )
    return exploded.withColumn("date", date_add("source_date", "_age")).drop(
        "_days", "_age"
    )


def forward_fill_sessions(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return one row per ticker and trading session from its first bar to its last, forward-filling closes."""
    is_filled = col("source_date") < col("date")
    return lookup_join(
        forward_fill_calendar_days(bars), sessions.select("date"), "date", "left_semi"
    ).select(
        *BAR_KEY,
        "source_date",
        "close",
        when(is_filled, 0.0).otherwise(col("volume")).alias("volume"),
        is_filled.alias("is_filled"),
    )
