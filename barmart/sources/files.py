"""Helpers for folders, file listings and small metadata files on any Hadoop-compatible file system."""

import json
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from barmart.scratch import NO_CHECKSUM_OPTIONS, unique_name
from barmart.session import scoped_settings, default_task_count

REBALANCE_SETTINGS = {
    "spark.sql.adaptive.enabled": True,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}

_HIDDEN_PREFIXES = (".", "_")


class Folder:
    """A folder that may not exist yet. Entry names are relative to its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._new_path(path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified_path(self) -> str:
        """Return the absolute path, including the file system scheme."""
        return self._system.makeQualified(self._root).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the entry ``name`` exists. Checks the folder itself by default."""
        return self._system.exists(self._entry(name))

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._system.mkdirs(self._root)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding hidden entries."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._system.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def size_bytes(self, name: str) -> int:
        """Return the total size of all files at or below the entry ``name``."""
        return self._system.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line_of_any(self, suffix: str) -> str | None:
        """Recursively find a non-empty file ending in ``suffix`` and return its first line, or None if not found."""
        path = self._find_file(self._root, suffix)
        if path is None:
            return None
        java_io = self._jvm.java.io
        reader = java_io.BufferedReader(
            java_io.InputStreamReader(self._system.open(path), "UTF-8")
        )
        try:
            return reader.readLine()
        finally:
            reader.close()

    def add_text(self, name: str, text: str) -> None:
        """Write a new text file atomically. An existing file is never overwritten."""
        temp_name = unique_name("_draft")
        stream = self._system.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if ``new_name`` already exists."""
        target = self._entry(new_name)
        if self._system.exists(target) or not self._system.rename(
            self._entry(name), target
        ):
            raise FileExistsError(f"Cannot create {self.path}/{new_name}")

    def _entry(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def _find_file(self, folder, suffix: str):
        for entry in self._system.listStatus(folder):
            path = entry.getPath()
            if path.getName().startswith(_HIDDEN_PREFIXES):
                continue
            if entry.isDirectory():
                if (found := self._find_file(path, suffix)) is not None:
                    return found
            elif path.getName().endswith(suffix) and entry.getLen() > 0:
                return path
        return None


class Journal:
    """A single-writer, append-only log of small JSON records, stored as one numbered file per record."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._length = 0

    def records(self) -> list[dict]:
        """Return all records, oldest first."""
        return [self._read(seq_no) for seq_no in range(1, self._catch_up() + 1)]

    def latest(self) -> dict | None:
        """Return the latest record, or None if the journal is empty."""
        return self._read(self._length) if self._catch_up() else None

    def append(self, record: dict) -> None:
        """Append ``record`` atomically."""
        self._folder.add_text(
            self._name(self._catch_up() + 1), json.dumps(record, default=str)
        )

    def _catch_up(self) -> int:
        """Refresh and return the record count, using exponential search because listing a long journal is slow."""
        step = 1
        while step:
            if self._folder.exists(self._name(self._length + step)):
                self._length += step
                step *= 2
            else:
                step //= 2
        return self._length

    def _read(self, seq_no: int) -> dict:
        return json.loads(self._folder.read_text(self._name(seq_no)))

    @staticmethod
    def _name(seq_no: int) -> str:
        return f"{seq_no:012d}.json"


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df`` as Parquet to a new ``path``, partitioned by ``partition_col``.

    Rebalancing produces one file for most partitions and splits skewed partitions across tasks. Small tasks are
    not coalesced, because file creation takes time even when there is little data.
    """
    with scoped_settings(df.sparkSession, REBALANCE_SETTINGS):
        df.hint("rebalance", partition_col).write.options(
            **NO_CHECKSUM_OPTIONS
        ).partitionBy(partition_col).parquet(path)


def file_count(df: DataFrame) -> int:
    """Count the input files of ``df``. Unlike ``inputFiles``, this does not fetch their paths from the JVM."""
    return len(df._jdf.inputFiles())


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which partition discovery lists many folders per task instead of one."""
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return scoped_settings(spark, {conf_key: default_task_count(spark)})


def batched_reading(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that packs more small files into each task by lowering the 4 MB default open cost."""
    return scoped_settings(spark, {"spark.sql.files.openCostInBytes": "64k"})
