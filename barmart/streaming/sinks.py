"""Exactly-once sinks for streaming jobs.

Tables record the batch ID in the same commit as the batch's rows, so replaying a batch is idempotent.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from barmart.operators.ranking import latest_per_key
from barmart.session import scoped_settings, default_task_count
from barmart.sources.files import Folder, Journal
from barmart.sources.versioned import PartitionLayout, VersionedTable

# Without a watermark, state is never evicted, so keep it on disk and upload only the changelog after each batch.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
}

MergeFunction = Callable[[DataFrame, DataFrame, Mapping[str, int]], DataFrame]


def append_to(
    rows: DataFrame, home: str, interval: str | None, split_by: Sequence[str] = ()
) -> StreamingQuery:
    """Append ``rows`` as Parquet files. Spark's file sink lists the files of completed batches only."""
    Folder(rows.sparkSession, f"{home}/rows").create()
    Journal(rows.sparkSession, f"{home}/schema").append(rows.schema.jsonValue())
    writer = (
        rows.writeStream.format("parquet")
        .option("path", f"{home}/rows")
        .partitionBy(*split_by)
    )
    return _start_query(rows.sparkSession, writer, home, interval)


def read_appended(spark: SparkSession, home: str) -> DataFrame:
    """Read the rows written by ``append_to``."""
    schema = StructType.fromJson(Journal(spark, f"{home}/schema").latest())
    return spark.read.schema(schema).parquet(f"{home}/rows")


def create_output(
    spark: SparkSession, home: str, layout: PartitionLayout, schema: StructType
) -> None:
    """Create the output table for the sinks below if it does not exist."""
    table = _output_table(spark, home, layout)
    # Without the checkpoint, batch IDs would restart at zero and new batches would be skipped as already committed.
    if is_batch_committed(table, 0) and not Folder(spark, f"{home}/progress").exists():
        raise FileNotFoundError(
            f"The progress of the stream at {home} is lost; start it with a new home."
        )
    table.create(schema)


def read_output(spark: SparkSession, home: str) -> DataFrame:
    """Read the current version of the output table."""
    return _output_table(spark, home).read()


def output_layout(spark: SparkSession, home: str) -> PartitionLayout:
    """Return the current partition layout of the output table."""
    return _output_table(spark, home).layout


def merge_into(
    changes_df: DataFrame, home: str, interval: str | None, merge: MergeFunction
) -> StreamingQuery:
    """Overwrite the partitions changed by each batch with ``merge(stored_df, batch_df, expected_counts)``.

    ``expected_counts`` is the table's ``expected_bars`` for the batch, which ``merge`` can use to size its tasks.
    """
    writer = changes_df.writeStream.foreachBatch(
        lambda df, batch_id: _merge_batch(df, batch_id, home, merge)
    )
    return _start_query(changes_df.sparkSession, writer, home, interval)


def upsert_into(
    aggregates_df: DataFrame, home: str, interval: str | None, key: str
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation into the output table by ``key``."""

    def merge(stored_df: DataFrame, batch_df: DataFrame, _) -> DataFrame:
        combined_df = stored_df.withColumn("_is_new", lit(False)).unionByName(
            batch_df.withColumn("_is_new", lit(True))
        )
        return latest_per_key(combined_df, [key], ["_is_new"]).drop("_is_new")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A batch can report a sort order on columns it no longer has, which breaks Spark's cache. A shuffle
        # clears that ordering.
        _merge_batch(batch_df.repartition(key), batch_id, home, merge)

    writer = aggregates_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return _start_query(aggregates_df.sparkSession, writer, home, interval)


def append_deduplicated(
    rows: DataFrame,
    home: str,
    interval: str | None,
    key: str,
    transform: Callable[[DataFrame, int], DataFrame],
) -> StreamingQuery:
    """Append ``transform(new_df, batch_id)`` for the deduplicated rows whose ``key`` is not yet in the table.

    Spark's streaming ``dropDuplicates`` would send all duplicates of a row to one task. Here duplicates are combined
    before the shuffle, and anti-joined against only the partitions that the batch touches.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = _output_table(batch_df.sparkSession, home)
        if not is_batch_committed(table, batch_id):
            existing_keys_df = table.read(table.partitions_of(batch_df)).select(key)
            with _persisted(
                batch_df.dropDuplicates([key]).join(existing_keys_df, key, "left_anti")
            ) as new_df:
                table.append(
                    transform(new_df, batch_id), batch_commit_metadata(batch_id)
                )

    return _start_query(
        rows.sparkSession, rows.writeStream.foreachBatch(write_batch), home, interval
    )


def batch_commit_metadata(batch_id: int) -> dict:
    """Return the commit metadata that records a batch ID."""
    return {"batch": batch_id}


def is_batch_committed(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the batch has already been committed to ``table``."""
    return batch_id <= table.notes().get("batch", -1)


def _merge_batch(
    batch_df: DataFrame, batch_id: int, home: str, merge: MergeFunction
) -> None:
    table = _output_table(batch_df.sparkSession, home)
    with _persisted(batch_df) as cached_df:
        # Fully consume even a replayed batch, since that is what commits a streaming aggregation's state.
        partition_counts = table.partitions_of(cached_df)
        if not is_batch_committed(table, batch_id):
            expected_counts = table.expected_bars(partition_counts)
            table.revise(
                partition_counts,
                lambda stored_df: merge(stored_df, cached_df, expected_counts),
                batch_commit_metadata(batch_id),
            )


def _output_table(
    spark: SparkSession, home: str, layout: PartitionLayout | None = None
) -> VersionedTable:
    return VersionedTable(spark, f"{home}/table", layout)


@contextmanager
def _persisted(rows: DataFrame) -> Iterator[DataFrame]:
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, home: str, interval: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with scoped_settings(
        spark,
        _STATE_STORE_SETTINGS
        | {"spark.sql.shuffle.partitions": default_task_count(spark)},
    ):
        return writer.option("checkpointLocation", f"{home}/progress").start()
