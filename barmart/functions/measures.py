"""Column expressions for per-bar measures and labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    substring_index,
    trunc,
    try_divide,
    when,
)

from barmart.functions.rounding import round_half_away

RETURN_DECIMALS = 4
SESSIONS_PER_YEAR = 252
UNKNOWN = "unknown"

# Models clip daily returns to this magnitude so that a single split or bad tick cannot dominate a fit.
RETURN_CAP = 0.1


def daily_return() -> Column:
    """Compute the open-to-close return in percent, or null when the open is zero."""
    return try_divide(col("close") - col("open"), col("open")) * 100


def rounded_daily_return() -> Column:
    """Return ``daily_return`` rounded to the precision stored in the fact table."""
    return round_half_away(daily_return(), RETURN_DECIMALS)


def price_range() -> Column:
    """Return high minus low, which is negative for an inverted bar."""
    return col("high") - col("low")


def clip_return(return_col: Column) -> Column:
    """Clip ``return_col`` to ``[-RETURN_CAP, RETURN_CAP]``, preserving nulls."""
    return (
        when(return_col > RETURN_CAP, RETURN_CAP)
        .when(return_col < -RETURN_CAP, -RETURN_CAP)
        .otherwise(return_col)
    )


def month_start() -> Column:
    """Return the first day of the bar's month."""
    return trunc("date", "month")


def month_label(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM``, or return ``unknown`` if it is null."""
    return coalesce_unknown(substring_index(date_col.cast("string"), "-", 2))


def coalesce_unknown(label: Column | str) -> Column:
    """Replace a null ``label`` with ``unknown``."""
    return coalesce(label, lit(UNKNOWN))
