"""Decimal rounding of doubles, with ties rounded away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, when


def round_half_away(value: Column, decimals: int) -> Column:
    """Round the shortest decimal representation of ``value`` half away from zero, so 1.005 becomes 1.01.

    Spark's ``round`` does this by converting every number to a string. Floating-point arithmetic gives the same
    result unless the value is very large or close to a tie, so only those few rows take the slow path.
    """
    scale = 10.0**decimals
    scaled = value * scale
    nearest = rint(scaled)
    use_fast_path = (F.abs(scaled - nearest) < 0.499) & (F.abs(scaled) < 1e12)
    # Adding zero turns -0.0 into 0.0.
    return when(use_fast_path, nearest / scale + 0.0).otherwise(
        F.round(value, decimals)
    )
