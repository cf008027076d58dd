"""Data quality predicates for bars. A comparison with null does not count as a rule violation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from barmart.schemas import PRICES

# Maximum plausible absolute open-to-close return, in percent.
RETURN_BAND = 50.0


def has_key() -> Column:
    """Check whether the key columns, ticker and date, are both non-null."""
    return col("ticker").isNotNull() & col("date").isNotNull()


def is_fact_row() -> Column:
    """Check whether the bar qualifies for the fact table: non-null date and close, and positive volume."""
    return col("date").isNotNull() & col("close").isNotNull() & (col("volume") > 0)


def has_valid_price() -> Column:
    """Check whether the bar qualifies for a price series: non-null key, and positive close and volume."""
    return has_key() & (col("close") > 0) & (col("volume") > 0)


def has_negative_price() -> Column:
    """Check whether any OHLC price is negative."""
    return least(*PRICES) < 0


def is_inverted() -> Column:
    """Check whether the high is below the low."""
    return col("high") < col("low")


def trades_outside_range() -> Column:
    """Check whether the open or close is strictly outside the low-high range, excluding inverted bars."""
    is_out_of_range = (least("open", "close") < col("low")) | (
        greatest("open", "close") > col("high")
    )
    return (col("high") >= col("low")) & is_out_of_range


def outside_band(return_pct: Column, threshold: float = RETURN_BAND) -> Column:
    """Check whether the absolute return is strictly greater than ``threshold``."""
    return F.abs(return_pct) > threshold
