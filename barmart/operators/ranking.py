"""Top-N selection, deduplication, row numbering and exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from barmart.operators.joins import fits_broadcast
from barmart.scratch import materialize


def top_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_cols``, with a 1-based row number in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``n`` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_cols))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``key_cols``, keeping the entire latest row by ``order_cols``."""
    return top_per_key(
        df, key_cols, [desc(name) for name in order_cols], 1, "_recency"
    ).drop("_recency")


def with_group_position(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's exact 1-based ``position`` in its group and the ``group_size``. Group keys must be non-null.

    A window function would sort an entire group in one task. Instead, rows are range-partitioned and sorted,
    and each partition is offset by the row counts of the preceding ones. The partitions are materialized so
    that rows tied on ``order_cols`` keep their positions if an executor is lost.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_cols).sortWithinPartitions(
        *group_cols, *order_cols
    )
    sorted_df = materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    sizes = sorted_df.groupBy(*group_cols, "_range").agg(
        count("*").alias("size"), F.min("_serial").alias("first")
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_count = F.sum("size").over(group_window.orderBy("_range")) - col("size")
    offsets = sizes.select(
        *group_cols,
        "_range",
        (preceding_count - col("first") + 1).alias("_offset"),
        F.sum("size").over(group_window).alias("group_size"),
    )
    joined_df = sorted_df.join(
        broadcast(offsets) if fits_broadcast(sizes) else offsets,
        [*group_cols, "_range"],
    )
    position = col("_serial") + col("_offset")
    return joined_df.withColumn("position", position).drop(
        "_range", "_serial", "_offset"
    )


def exact_median(value_col: str) -> Column:
    """Return an exact median aggregate, averaging the two middle values for an even row count.

    The input must come from ``with_group_position``, ordered by ``value_col``.
    """
    is_middle = F.abs(2 * col("position") - col("group_size") - 1) <= 1
    return avg(when(is_middle, col(value_col)))
