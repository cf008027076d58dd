"""The processed store: typed bars in Parquet, partitioned by ``Ticker``."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from barmart.schemas import FACT_SCHEMA, STORED_NAMES, WORKING_NAMES
from barmart.session import scoped_settings, create_small_dataframe
from barmart.sources.files import Folder, batched_listing
from barmart.sources.small_folders import write_small_folders
from barmart.sources.versioned import VersionedTable

_EXTERNAL_SCAN_SETTINGS = {
    "spark.sql.sources.partitionColumnTypeInference.enabled": False,
    # Otherwise Spark looks for file sink metadata under the literal glob path and logs a stack trace when it is missing.
    "spark.sql.streaming.fileStreamSink.ignoreMetadata": True,
}


def write_store(bars: DataFrame, folder: str) -> None:
    """Overwrite the entire store with ``bars``. If the write fails, the previous version remains current."""
    renamed_df = bars.withColumnsRenamed(STORED_NAMES)
    with VersionedTable(bars.sparkSession, folder).new_version(
        renamed_df.schema
    ) as version:
        write_small_folders(renamed_df, version, "Ticker")


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read bars from the ``*.parquet`` files in the ticker partitions, ignoring all other files.

    ``folder`` is either a store created by ``write_store`` or an external folder that directly contains ticker
    partitions. Columns are matched by name, and missing columns are null. External folders require reading every
    file footer to merge schemas, whereas a store records its schema. In both cases, files are listed once.

    Ticker partition values are read as strings, so ``0700`` keeps its leading zero. Partition paths cannot
    distinguish an empty ticker from a null one.
    """
    if not Folder(spark, folder).exists():
        raise FileNotFoundError(f"There is no processed store at {folder}")
    table = VersionedTable(spark, folder)
    empty_df = create_small_dataframe(spark, [], FACT_SCHEMA).withColumnsRenamed(
        STORED_NAMES
    )
    with batched_listing(spark):
        if table.exists():
            stored_df = spark.read.schema(table.schema()).parquet(
                *table.folders(), pathGlobFilter="*.parquet"
            )
        else:
            stored_df = _scan_ticker_folders(spark, folder) or empty_df
    missing_fields = [
        field for field in empty_df.schema if field.name not in stored_df.columns
    ]
    return stored_df.to(
        StructType([*stored_df.schema, *missing_fields])
    ).withColumnsRenamed(WORKING_NAMES)


def _scan_ticker_folders(spark: SparkSession, root: str) -> DataFrame | None:
    """Read all ticker partitions under ``root``, or return None if they contain no Parquet files."""
    reader = spark.read.options(
        basePath=root, pathGlobFilter="*.parquet", mergeSchema=True
    )
    try:
        with scoped_settings(spark, _EXTERNAL_SCAN_SETTINGS):
            return reader.parquet(f"{root}/Ticker=*").withColumn(
                "Ticker", col("Ticker").cast("string")
            )
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
