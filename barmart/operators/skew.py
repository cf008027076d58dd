"""Hot key detection for skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, xxhash64

from barmart.session import default_task_count

_SAMPLE_FRACTION = 0.01
# Keys with fewer rows than this are not worth splitting across tasks.
_SMALL_KEY_ROWS = 1_000


def hot_key_condition(df: DataFrame, key_cols: Sequence[str]) -> Column | None:
    """Return a predicate matching keys that exceed half an average partition, or None if there are none.

    Key counts are estimated from a sample. Sampling error only affects partitioning, never query results.
    The number of hot keys is at most twice the task count. Null keys are treated like any other key.
    """
    key_hash = xxhash64(*[col(name).cast("string") for name in key_cols])
    counts = (
        df.sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(key_hash.alias("fingerprint"))
        .count()
    )
    threshold = counts.agg(F.sum("count")).scalar() / (
        2 * default_task_count(df.sparkSession)
    )
    hot_keys = counts.filter(
        col("count") > greatest(threshold, lit(_SMALL_KEY_ROWS * _SAMPLE_FRACTION))
    ).collect()
    return key_hash.isin([row.fingerprint for row in hot_keys]) if hot_keys else None
