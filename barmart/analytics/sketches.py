"""Single-pass approximate aggregations using fixed-size sketches. Input rows are not deduplicated."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    call_function,
    col,
    count,
    explode,
    floor,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    substring_index,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from barmart.functions.measures import month_label, month_start
from barmart.functions.rules import has_key
from barmart.operators.bars import with_sector
from barmart.scratch import materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# A KLL sketch of this size has a rank error below 0.03% at 99% confidence and takes about 300 KB.
_QUANTILE_SKETCH_K = 12_000
# Each theta sketch retains 2 ** 14 hashes (128 KB), for a standard error of 0.8%.
_THETA_LG_NOM_ENTRIES = 14
# A frequent-items sketch overcounts by at most this factor times (rows / counters).
_OVERCOUNT_FACTOR = 3.5
# With this fan-in, a two-level merge covers a scan of a million tasks.
_SKETCHES_PER_MERGE = 1_024

_DISTINCT_METRICS = ("tickers", "bars")


def return_quantiles(
    facts: DataFrame, listings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate ``daily_return`` percentiles per sector, and for ``all`` by merging the sector sketches."""
    returns = with_sector(
        facts.select("ticker", "daily_return").filter(col("daily_return").isNotNull()),
        listings,
    )
    sector_sketches = (
        _group_by_partition_bucket(returns, "sector")
        .agg(kll_sketch_agg_double("daily_return", _QUANTILE_SKETCH_K).alias("sketch"))
        .withColumn("sector", explode(array_distinct(array("sector", lit("all")))))
        .groupBy("sector")
        .agg(kll_merge_agg_double("sketch", _QUANTILE_SKETCH_K).alias("sketch"))
    )
    estimates = kll_sketch_get_quantile_double(
        "sketch", lit([pct / 100 for pct in percentiles])
    )
    pairs = arrays_zip(lit(list(percentiles)).alias("pct"), estimates.alias("estimate"))
    quantiles = sector_sketches.select(
        "sector", kll_sketch_get_n_double("sketch").alias("observations"), inline(pairs)
    )
    return quantiles.select("sector", "pct", "observations", "estimate")


def build_monthly_sketches(deliveries: DataFrame) -> DataFrame:
    """Compute each month's row count and theta sketches of its distinct tickers and bars.

    Theta sketches retain the smallest hashes, so estimates are unaffected by duplicates or row order. Spark's
    HyperLogLog sketches do not have that property.
    """
    partial_sketches = _group_by_partition_bucket(
        deliveries.filter(has_key()), month_start().alias("month")
    ).agg(
        count("*").alias("row_count"),
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        theta_sketch_agg(xxhash64("ticker"), _THETA_LG_NOM_ENTRIES).alias("tickers"),
        theta_sketch_agg(xxhash64("ticker", "date"), _THETA_LG_NOM_ENTRIES).alias(
            "bars"
        ),
    )
    return _union_sketches(partial_sketches, "month")


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct tickers and bars per month, per year and for ``all`` from ``build_monthly_sketches`` output."""
    month = month_label(col("month"))
    periods = array(month, substring_index(month, "-", 1), lit("all"))
    estimates = [
        theta_sketch_estimate(name).alias(f"approx_{name}")
        for name in _DISTINCT_METRICS
    ]
    merged = _union_sketches(sketches.withColumn("period", explode(periods)), "period")
    return merged.select("period", "row_count", *estimates)


def find_heavy_hitters(lines: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return every ticker whose fraction of the lines exceeds ``min_support``, and none below half that threshold.

    Frequent tickers are computed per partition bucket. Each bucket overestimates a frequency by at most
    ``epsilon`` and only omits tickers below ``2 * epsilon``, so the same error bounds hold for the summed counts.
    """
    epsilon = min_support / 6
    num_counters = lit(math.ceil(_OVERCOUNT_FACTOR / epsilon))
    top_k = call_function("approx_top_k", "ticker", num_counters, num_counters).alias(
        "frequent"
    )
    partial_counts = materialize(
        _group_by_partition_bucket(lines.filter(col("ticker").isNotNull())).agg(
            top_k, count("*").alias("rows")
        )
    )
    return (
        partial_counts.select(inline("frequent").alias("ticker", "rows"))
        .groupBy("ticker")
        .agg(F.sum("rows").alias("approx_rows"))
        .withColumn("total_rows", partial_counts.agg(F.sum("rows")).scalar())
        .filter(col("approx_rows") > (min_support - 2 * epsilon) * col("total_rows"))
    )


def _group_by_partition_bucket(
    rows: DataFrame, *group_cols: Column | str
) -> GroupedData:
    """Group by ``group_cols`` and a bucket of input partitions, so sketches are built at the scan's parallelism.

    A single task merges all partial sketches of a group, which would otherwise mean one sketch per input file.
    Bucketing bounds this fan-in, and the caller merges the few per-bucket results.
    """
    bucket = floor(spark_partition_id() / _SKETCHES_PER_MERGE)
    return rows.withColumn("_part", bucket).groupBy(*group_cols, "_part")


def _union_sketches(sketches: DataFrame, group_col: str) -> DataFrame:
    unions = [
        theta_union_agg(name, _THETA_LG_NOM_ENTRIES).alias(name)
        for name in _DISTINCT_METRICS
    ]
    return sketches.groupBy(group_col).agg(
        F.sum("row_count").alias("row_count"), *unions
    )
