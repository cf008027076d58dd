"""Shared scratch space for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from barmart.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Options for writes that produce many files. On the local file system, Hadoop writes a checksum file per data file,
# doubling the file count. Other file systems manage their own checksums and are not affected by these options.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session that runs on one machine falls back to a temporary folder when the setting is unset.
    """
    sc = spark.sparkContext
    if checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None):
        return f"{checkpoint_dir.rstrip('/')}/{sc.applicationId}"
    if sc.getCheckpointDir() is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="barmart-"))
    return sc.getCheckpointDir()


def unique_name(label: str) -> str:
    """Generate a folder or namespace name that is unique across runs."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path for a new folder in the shared scratch space."""
    return f"{checkpoint_root(spark)}/{unique_name(label)}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a path from ``new_scratch_folder`` and delete the folder on exit."""
    folder = new_scratch_folder(spark, label)
    try:
        yield folder
    finally:
        _delete_folder(spark, folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared scratch space and read it back to truncate its lineage.

    Unlike ``checkpoint()``, Parquet allows column pruning downstream and gives the optimizer the actual
    data size instead of an estimate that grows with every join in an iterative algorithm.
    """
    folder = new_scratch_folder(df.sparkSession, "step")
    df.write.options(**NO_CHECKSUM_OPTIONS).parquet(folder)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(folder)
    _MATERIALIZED_PATHS[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the folders that ``materialize`` created for ``dfs``. Call only when they are no longer needed.

    Other DataFrames are ignored, so a loop can pass its input without checking whether it was materialized.
    """
    for df in dfs:
        if folder := _MATERIALIZED_PATHS.pop(df, None):
            _delete_folder(df.sparkSession, folder)


def materialize_and_release(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize ``next_df``, then release ``previous_df``, the prior iteration it was computed from."""
    materialized_df = materialize(next_df)
    release(previous_df)
    return materialized_df


def _delete_folder(spark: SparkSession, scratch_folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(scratch_folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
