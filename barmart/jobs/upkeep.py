"""Storage maintenance: snapshot retention and small-file compaction."""

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    spark_partition_id,
    struct,
    when,
)

from barmart.functions.measures import month_label
from barmart.operators.bars import normalize
from barmart.operators.joins import lookup_join
from barmart.operators.snapshots import evaluate_retention
from barmart.schemas import BAR_KEY
from barmart.sources.files import batched_reading
from barmart.sources.versioned import VersionedTable, publish

# About 100 MB of Parquet.
ROWS_PER_FILE = 5_000_000


def retire_snapshots(lines: DataFrame, output_dir: str) -> DataFrame:
    """Copy files that still contain a bar's latest line to a new landing area, and return every file's verdict.

    Writes three tables under ``output_dir``: ``verdicts``, ``landing`` with the unmodified lines of the retained
    files, and the ``retired`` manifest. The input is not modified.
    """
    verdicts = publish(evaluate_retention(normalize(lines)), f"{output_dir}/verdicts")
    is_retained = col("verdict") == "keep"
    retained_files = verdicts.filter(is_retained).select("file_path")
    publish(
        lookup_join(lines, retained_files, "file_path", "left_semi"),
        f"{output_dir}/landing",
    )
    publish(
        verdicts.filter(~is_retained).select("file_path", "line_count"),
        f"{output_dir}/retired",
    )
    return verdicts


def compact(
    bars: DataFrame, table_path: str, rows_per_file: int = ROWS_PER_FILE
) -> int:
    """Rewrite ``bars`` partitioned by month, in files sorted by ticker and date, and return the row count.

    A month with at most ``rows_per_file`` rows becomes exactly one file. Larger months are range-partitioned into
    files of about that size, so a query for one ticker can skip most of them. The new version is committed only if
    its row count matches ``bars``. The input is scanned only once, since it usually consists of many small files.
    """
    with batched_reading(bars.sparkSession):
        bars_with_month = bars.withColumn("month", month_label(col("date"))).persist(
            StorageLevel.DISK_ONLY
        )
        try:
            return _write_monthly_partitions(bars_with_month, table_path, rows_per_file)
        finally:
            bars_with_month.unpersist()


def _write_monthly_partitions(
    bars: DataFrame, table_path: str, rows_per_file: int
) -> int:
    spark = bars.sparkSession
    month_counts = dict(bars.groupBy("month").count().collect())
    input_count = sum(month_counts.values())

    if large_months := [
        month for month, row_count in month_counts.items() if row_count > rows_per_file
    ]:
        # Break ties on the input partition ID so that even duplicates of one bar can be spread across files.
        range_key = when(
            col("month").isin(large_months), struct(*BAR_KEY, spark_partition_id())
        )
        keyed = bars.withColumn("_place", range_key)
        partitioned = keyed.repartitionByRange(
            math.ceil(input_count / rows_per_file), "month", "_place"
        ).drop("_place")
    else:
        partition_id = (
            array_position(lit(list(month_counts)).cast("array<string>"), col("month"))
            - 1
        )
        partitioned = bars.repartitionById(
            max(len(month_counts), 1), partition_id.cast("int")
        )

    with VersionedTable(spark, table_path).new_version(bars.schema) as version_path:
        partitioned.sortWithinPartitions("month", *BAR_KEY).write.partitionBy(
            "month"
        ).parquet(version_path)
        written_count = spark.read.schema(bars.schema).parquet(version_path).count()
        if written_count != input_count:
            raise RuntimeError(
                f"Compaction wrote {written_count} of {input_count} rows; the store was not replaced."
            )
    return written_count


def get_compaction_stats(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the row count, ticker count, total volume and data file count per month of a compacted table."""
    table = VersionedTable(spark, table_path)
    bars = spark.read.schema(table.schema()).parquet(*table.folders())
    partial_aggregates = bars.groupBy(
        "month", "ticker", col("_metadata.file_name").alias("file")
    ).agg(count("*").alias("rows"), F.sum("volume").alias("volume"))
    return partial_aggregates.groupBy("month").agg(
        F.sum("rows").alias("row_count"),
        count_distinct("ticker").alias("tickers"),
        coalesce(F.sum("volume"), lit(0.0)).alias("total_volume"),
        count_distinct("file").alias("file_count"),
    )
