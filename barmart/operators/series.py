"""Price series packed into one row per ticker, for recurrences and matrix products in NumPy.

Array lengths are bounded by the calendar, so packed rows distribute evenly across any number of tasks.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    col,
    collect_list,
    explode,
    sort_array,
    struct,
    unix_date,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barmart.functions.measures import clip_return
from barmart.operators.bars import with_returns
from barmart.scratch import materialize
from barmart.session import (
    small_partition_scope,
    default_task_count,
    task_count_for_rows,
)

ArrowColumn = pa.Array | pa.ChunkedArray
ArrowBlock = pa.RecordBatch | pa.Table

# Minimum number of returns needed for meaningful per-ticker estimates.
MIN_RETURNS = 60


def repartition_by_ticker(bars: DataFrame) -> DataFrame:
    """Repartition by ticker across all tasks, for work whose cost Spark cannot estimate from input size."""
    return bars.repartition(default_task_count(bars.sparkSession), "ticker")


def repartition_into_ticker_batches(
    bars: DataFrame, row_multiplier: int = 1
) -> DataFrame:
    """Repartition by ticker into partitions sized for repeatedly sorting ``row_multiplier`` copies of each bar.

    The bars are materialized first, in small partitions, so they can be counted without being recomputed.
    """
    spark = bars.sparkSession
    with small_partition_scope(spark):
        materialized_df = materialize(bars)
    return materialized_df.repartition(
        task_count_for_rows(spark, row_multiplier * materialized_df.count()), "ticker"
    )


def pack_series(bars: DataFrame, *columns: str) -> DataFrame:
    """Collect ``date`` and ``columns`` into date-ordered arrays, with one row per ticker."""
    sorted_bars = sort_array(collect_list(struct("date", *columns))).alias("_bars")
    array_cols = [
        col("_bars").getField(name).alias(name) for name in ("date", *columns)
    ]
    return bars.groupBy("ticker").agg(sorted_bars).select("ticker", *array_cols)


def build_return_series(bars: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Pack the clipped close-to-close ``returns`` of each ticker with at least ``min_returns`` observations."""
    returns_df = with_returns(repartition_by_ticker(bars)).where(
        col("simple_return").isNotNull()
    )
    series = pack_series(
        returns_df.withColumn("returns", clip_return(col("simple_return"))), "returns"
    )
    return series.where(array_size("returns") >= min_returns)


def filter_nonzero_series(series: DataFrame) -> DataFrame:
    """Keep series with at least one non-zero return."""
    return series.where((array_min("returns") != 0) | (array_max("returns") != 0))


def collect_calendar(series: DataFrame) -> np.ndarray:
    """Collect the distinct dates of all series as sorted epoch days. The result size is bounded by the calendar."""
    epoch_days = (
        series.select(explode("date").alias("date"))
        .distinct()
        .select(unix_date("date"))
    )
    return np.sort(np.array([row[0] for row in epoch_days.collect()], dtype=np.int32))


def map_blocks(
    series: DataFrame,
    func: Callable[[ArrowBlock], dict],
    schema: str,
    block_rows: int = 256,
) -> DataFrame:
    """Apply ``func`` to blocks of packed rows. ``func`` must return a dict of columns matching ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches, block_rows):
            yield pa.RecordBatch.from_pydict(func(block), arrow_schema)

    return series.mapInArrow(map_partition, spark_schema)


def sum_blocks(
    series: DataFrame,
    func: Callable[[ArrowBlock], np.ndarray],
    shape: tuple,
    block_rows: int = 256,
) -> np.ndarray:
    """Sum the results of ``func`` over all blocks of rows into an array of the given ``shape``.

    Partial sums are computed per partition and merged in a shuffle, so only the total reaches the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from as_cells(
            sum(map(func, _iter_blocks(batches, block_rows)), np.zeros(shape))
        ).to_batches()

    partial_sums = series.mapInArrow(sum_partition, "cell bigint, value double")
    return from_cells(
        partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow(), shape
    )


def as_cells(array: np.ndarray) -> pa.Table:
    """Encode the non-zero entries of ``array`` as ``cell`` (flat index) and ``value`` rows for Spark to aggregate."""
    flat_indices = np.flatnonzero(array)
    return pa.table({"cell": flat_indices, "value": array.ravel()[flat_indices]})


def from_cells(cells: pa.Table, shape: tuple) -> np.ndarray:
    """Rebuild a dense array from the sparse output of ``as_cells``."""
    array = np.zeros(shape)
    array.flat[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return array


def flatten_values(column: ArrowColumn) -> np.ndarray:
    """Flatten an array column in row order, converting dates to epoch days."""
    values = _combine_chunks(column).flatten()
    return (
        values.cast(pa.int32()) if pa.types.is_date32(values.type) else values
    ).to_numpy(zero_copy_only=False)


def lengths(column: ArrowColumn) -> np.ndarray:
    """Return the number of elements in each row of an array column."""
    return _combine_chunks(column).value_lengths().to_numpy()


def to_step_matrix(
    column: ArrowColumn, padding: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Convert an array column to a padded (time steps, tickers) matrix and a mask of its non-padding entries.

    This lets a recurrence loop over time steps while NumPy vectorizes across tickers.
    """
    series_lengths = lengths(column)
    valid_mask = np.arange(series_lengths.max())[:, None] < series_lengths
    matrix = np.full(valid_mask.shape, padding)
    matrix.T[valid_mask.T] = flatten_values(column)
    return matrix, valid_mask


def unpack_series(
    block: ArrowBlock, valid_mask: np.ndarray, **step_matrices: np.ndarray
) -> dict:
    """Flatten matrices in ``to_step_matrix`` layout into columns with one row per ``ticker`` and ``date``."""
    row_indices = np.repeat(np.arange(block.num_rows), lengths(block["date"]))
    key_cols = {
        "ticker": block["ticker"].take(row_indices),
        "date": _combine_chunks(block["date"]).flatten(),
    }
    return key_cols | {
        name: matrix.T[valid_mask.T] for name, matrix in step_matrices.items()
    }


def to_day_matrix(
    block: ArrowBlock, calendar: np.ndarray | None = None, absent: float = 0.0
) -> np.ndarray:
    """Convert packed ``returns`` to a (tickers, days) matrix aligned to ``calendar`` (default: the block's dates)."""
    epoch_days = flatten_values(block["date"])
    calendar = np.unique(epoch_days) if calendar is None else calendar
    row_indices = np.repeat(np.arange(block.num_rows), lengths(block["date"]))
    matrix = np.full((block.num_rows, len(calendar)), absent)
    matrix[row_indices, np.searchsorted(calendar, epoch_days)] = flatten_values(
        block["returns"]
    )
    return matrix


def _combine_chunks(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, block_rows):
            yield batch.slice(start, block_rows)
