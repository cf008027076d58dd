"""Window specifications for price series.

These expect DataFrames with one row per ticker and date. Each ticker's partition is then bounded by the number of
calendar dates, regardless of how often its bars were delivered or how many tickers there are.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import lag


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return Window.partitionBy("ticker").orderBy("date")


def expanding_window() -> WindowSpec:
    """Return a per-ticker window over all bars up to and including the current row."""
    return ticker_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def trailing_window(num_bars: int) -> WindowSpec:
    """Return a per-ticker window over the last ``num_bars`` bars, including the current row."""
    return ticker_window().rowsBetween(1 - num_bars, Window.currentRow)


def preceding_window(num_bars: int) -> WindowSpec:
    """Return a per-ticker window over the previous ``num_bars`` bars, excluding the current row."""
    return ticker_window().rowsBetween(-num_bars, -1)


def lag_by_ticker(column: Column | str, offset: int = 1) -> Column:
    """Lag ``column`` by ``offset`` bars (not calendar days) per ticker; a negative offset looks ahead."""
    return lag(column, offset).over(ticker_window())


def global_expanding_window() -> WindowSpec:
    """Return an unpartitioned expanding window. Use only on DataFrames already aggregated to one row per date."""
    return Window.orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
