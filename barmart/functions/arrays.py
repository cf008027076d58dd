"""Helper expressions for array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_size,
    explode,
    get,
    lit,
    sequence,
    shiftright,
)


def explode_range(count: Column) -> Column:
    """Explode a row into ``count`` rows numbered from 0. ``count`` must be at least 1."""
    return explode(sequence(lit(0), count - 1))


def array_sum(values: Column | str) -> Column:
    """Return the sum of an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def array_median(values: Column) -> Column:
    """Return the exact median of a sorted array, averaging the two middle values if the length is even."""
    size = array_size(values)
    return (get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))) / 2
