"""Spark session creation and configuration helpers."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Rows per task. Sorting the maximum takes about 60 MB; fewer rows than the minimum do not justify the task overhead.
_LEAST_TASK_ROWS = 10_000
_MOST_TASK_ROWS = 500_000
_PARTITIONS_PER_CORE = 32


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` supplies it.

    All library functions also work with a session created by the caller.
    """
    builder = SparkSession.builder.appName("barmart").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def scoped_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply Spark SQL settings and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def default_task_count(spark: SparkSession) -> int:
    """Return the task count to use where adaptive query execution (AQE) cannot choose one.

    Uses the number of shuffle partitions, with a minimum of one per core. Spark's default of 200 is meant for
    clusters and is ignored in local mode.
    """
    conf_key = "spark.sql.shuffle.partitions"
    shuffle_partitions = (
        spark.conf.get(conf_key, "1") if is_local(spark) else spark.conf.get(conf_key)
    )
    return max(int(shuffle_partitions), spark.sparkContext.defaultParallelism)


def task_count_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for sorting ``n_rows`` rows, scaled to keep the rows per task bounded."""
    min_tasks = min(
        spark.sparkContext.defaultParallelism, n_rows // _LEAST_TASK_ROWS + 1
    )
    return max(min_tasks, math.ceil(n_rows / _MOST_TASK_ROWS))


def small_partition_scope(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager for sorts with an unknown row count. Sorting bars takes 10x their stored size.

    Scans use small splits, and shuffles start with many partitions that AQE coalesces to a small target size.
    """
    initial_partitions = max(
        default_task_count(spark),
        _PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": "16m",
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": initial_partitions,
    }
    return scoped_settings(spark, settings)


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few report records, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)), spark_schema
    )
