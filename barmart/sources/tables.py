"""Readers for the input tables, each stored as ``NAME.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from barmart.schemas import TABLE_SCHEMAS

COLUMN_ALIASES = {
    "trade_date": "date",
    "session_date": "date",
    "open_price": "open",
    "high_price": "high",
    "low_price": "low",
    "close_price": "close",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir``."""
    return read_table_at(spark, f"{data_dir}/{name}.parquet", name)


def read_table_at(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files using the declared schema of the table ``name`` and apply the column aliases."""
    return (
        spark.read.schema(TABLE_SCHEMAS[name])
        .parquet(path)
        .withColumnsRenamed(COLUMN_ALIASES)
    )


def stream_table_at(
    spark: SparkSession, input_dir: str, name: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in ``input_dir``.

    Each micro-batch reads all pending files unless limited by ``max_batch_bytes``. A merge rewrites every
    partition its batch touches, so processing a backlog in one batch is cheaper than in many.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "recursiveFileLookup", True
    )
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(input_dir).withColumnsRenamed(COLUMN_ALIASES)
