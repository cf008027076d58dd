"""Versioned Parquet tables with atomic overwrites of the whole table or of individual partitions.

Overwriting a Parquet folder in place deletes the old rows before the new ones are committed. Instead, every write
goes to a new folder, and a small journal record then lists the folders that make up the table. Nothing is deleted.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    create_map,
    get,
    lit,
    pmod,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import StructType

from barmart.functions.measures import month_label, coalesce_unknown
from barmart.scratch import NO_CHECKSUM_OPTIONS, unique_name
from barmart.session import small_partition_scope, task_count_for_rows
from barmart.sources.files import Folder, Journal, batched_listing, write_partitioned

PARTITION_BYTES = 256 * 2**20
# Helper columns added by PartitionLayout.gathered: each row's partition label and task index.
GATHERED, TASK = "_partition", "_task"
# Optional column that flags the rows a merge inserted or updated.
CHANGED_COLUMN = "_changed"

_UNPARTITIONED_LABEL = "all"
# A partition with this many folders is compacted into one on the next append.
_MOST_APPENDS = 32
# Above this many bytes, change detection first samples one in _PROBE_SLICES values of the hash column.
_PROBED_BYTES, _PROBE_SLICES = 2**20, 64
# A tenth of the bytes needed to sort a bar. Only affects how a merge is split into tasks.
_STORED_BAR_BYTES = 12
# Task assignment scans the partition list for every row, so longer lists fall back to Spark's range partitioning.
_MAX_LISTED = 1_000

# Maps each partition label to its data folders, relative to the table path.
_PartitionFolders = dict[str, list[str]]


@dataclass(frozen=True)
class PartitionLayout:
    """A table's partitioning scheme. A partition is the unit that a merge rewrites.

    Rows are partitioned by the ``period`` (``month`` or ``day``) of ``time_column``, by hash buckets of
    ``hash_column``, or by both. Each period starts with one bucket. When its average bucket size exceeds
    ``partition_bytes``, only that period is rewritten with at least twice as many, and ``buckets`` records the count.
    This bounds the data rewritten by a small change, regardless of table size.
    """

    time_column: str | None = None
    period: str = "month"
    hash_column: str | None = None
    partition_bytes: int = PARTITION_BYTES
    buckets: Mapping[str, int] = field(default_factory=dict)

    def __post_init__(self):
        if self.period not in ("month", "day") or not (
            self.time_column or self.hash_column
        ):
            raise ValueError(
                f"A layout needs a column, and a period of 'month' or 'day': {self}"
            )

    def label(self) -> Column:
        """Return an expression for each row's partition label."""
        period = lit(_UNPARTITIONED_LABEL)
        if self.time_column:
            day = col(self.time_column).cast("date")
            period = (
                month_label(day)
                if self.period == "month"
                else coalesce_unknown(day.cast("string"))
            )
        if not self.hash_column:
            return period
        bucket = lit(0)
        if self.buckets:
            bucket_counts = create_map(
                *[lit(entry) for pair in self.buckets.items() for entry in pair]
            )
            bucket = pmod(
                xxhash64(self.hash_column),
                coalesce(try_element_at(bucket_counts, period), lit(1)),
            )
        return concat_ws("_", period, bucket.cast("string"))

    def gathered(
        self, df: DataFrame, expected_counts: Mapping[str, int] | None = None
    ) -> DataFrame:
        """Repartition ``df`` into balanced tasks by partition label and hash column, which must have no hot keys.

        Adds the ``GATHERED`` and ``TASK`` columns. Grouping by them and the hash column needs no further shuffle, nor
        does replacing partitions with rows that retain them. Tasks are equal ranges over the cumulative
        ``expected_counts`` of rows per partition. Without the counts, Spark computes ``df`` twice to sample it.
        """
        labelled_df = df.withColumn(GATHERED, self.label())
        if not expected_counts or len(expected_counts) > _MAX_LISTED:
            return labelled_df.repartitionByRange(
                GATHERED, self.hash_column
            ).withColumn(TASK, lit(0))
        labels, counts = map(list, zip(*sorted(expected_counts.items()), strict=True))
        *offsets, total = accumulate(counts, initial=0)
        n_tasks = task_count_for_rows(df.sparkSession, total)
        index = array_position(lit(labels), col(GATHERED)).cast("int") - 1
        position = get(lit(offsets), index) + pmod(
            xxhash64(self.hash_column), get(lit(counts), index)
        )
        return labelled_df.withColumn(
            TASK, (position / total * n_tasks).cast("int")
        ).repartitionById(n_tasks, TASK)

    def partly_covered(self, partitions: Iterable[str]) -> list[str]:
        """Return the periods for which ``partitions`` includes some but not all buckets."""
        included_counts = Counter(map(_parse_period, set(partitions)))
        return [
            period
            for period, count in included_counts.items()
            if count < self.buckets.get(period, 1)
        ]

    def outgrown(self, partition_sizes: Mapping[str, int]) -> dict[str, int]:
        """Return the new bucket count for each oversized period, given partition sizes in bytes."""
        period_sizes = Counter()
        for label, size in partition_sizes.items() if self.hash_column else ():
            period_sizes[_parse_period(label)] += size
        return {
            period: 2 * total // self.partition_bytes
            for period, total in period_sizes.items()
            if total > self.buckets.get(period, 1) * self.partition_bytes
        }


def ticker_layout(
    time_column: str | None = "date", partition_bytes: int = PARTITION_BYTES
) -> PartitionLayout:
    """Partition by month and ticker bucket: a daily load touches one month, a ticker backfill one bucket per month."""
    return PartitionLayout(time_column, "month", "ticker", partition_bytes)


class VersionedTable:
    """A single-writer table at ``path``. For an existing table, the stored layout takes precedence over ``layout``."""

    def __init__(
        self, spark: SparkSession, path: str, layout: PartitionLayout | None = None
    ):
        self.spark = spark
        self.path = path
        self._journal = Journal(spark, f"{path}/_commits")
        if commit := self._journal.latest():
            layout = PartitionLayout(**commit["layout"]) if commit["layout"] else None
        self._first_layout = layout

    @property
    def layout(self) -> PartitionLayout | None:
        """The current layout. Any write may increase its bucket counts."""
        commit = self._journal.latest()
        return (
            PartitionLayout(**commit["layout"])
            if commit and commit["layout"]
            else self._first_layout
        )

    def exists(self) -> bool:
        """Return whether the table has been created or written."""
        return self._journal.latest() is not None

    def notes(self) -> dict:
        """Return the metadata stored with the latest commit, such as the writer's progress."""
        commit = self._journal.latest()
        return commit["notes"] if commit else {}

    def schema(self) -> StructType:
        """Return the schema of the current version."""
        return StructType.fromJson(self._current()["schema"])

    def folders(self) -> list[str]:
        """Return the data folders of the current version."""
        return self._paths(self._current())

    def superseded_folders(self) -> list[str]:
        """Return folders no longer in use. They remain for active readers until a retention policy deletes them."""
        committed_paths = {
            path for commit in self._journal.records() for path in self._paths(commit)
        }
        return sorted(committed_paths - set(self.folders()))

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (all by default). Later writes do not affect the result."""
        commit = self._current()
        return self._scan(
            StructType.fromJson(commit["schema"]), self._paths(commit, partitions)
        )

    def partitions_of(self, df: DataFrame) -> dict[str, int]:
        """Count the rows of ``df`` per table partition."""
        if self.layout is None:
            return {_UNPARTITIONED_LABEL: df.count()}
        return dict(df.groupBy(self.layout.label()).count().collect())

    def expected_bars(self, incoming_counts: Mapping[str, int]) -> dict[str, int]:
        """Estimate the bars to merge per partition: ``incoming_counts`` plus a stored count inferred from its size."""
        commit = self._current()
        return {
            label: n + _stored_bytes(commit, label) // _STORED_BAR_BYTES
            for label, n in incoming_counts.items()
        }

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(schema, {}, None)

    def overwrite(self, df: DataFrame, metadata: Mapping | None = None) -> None:
        """Replace all rows."""
        self._commit(df.schema, self._write(df), metadata)

    def replace(
        self, partitions: Iterable[str], df: DataFrame, metadata: Mapping | None = None
    ) -> None:
        """Atomically overwrite the given partitions with ``df``, leaving the others untouched."""
        partitions = set(partitions)
        df = df.drop(CHANGED_COLUMN)
        written = self._write(df) if partitions else {}
        if unexpected_partitions := written.keys() - partitions:
            raise ValueError(
                f"Rows fall outside the partitions to replace: {sorted(unexpected_partitions)}"
            )
        self._commit(
            df.drop(GATHERED, TASK).schema,
            self._contents_without(partitions) | written,
            metadata,
        )

    def revise(
        self,
        partitions: Iterable[str],
        transform: Callable[[DataFrame], DataFrame],
        metadata: Mapping | None = None,
    ) -> None:
        """Apply ``transform`` to the given partitions and rewrite only those that change.

        A first pass detects changes by comparing sums of row hashes. ``transform`` must process each partition, and
        each value of the hash column, independently. A change in a sample of those values then proves that their
        partition changed, so only the remaining partitions are compared in full.

        A transform that only inserts and updates rows may flag them in ``CHANGED_COLUMN``, which is not stored. The
        comparison then hashes only the flagged rows and avoids a second scan of the stored rows.
        """
        commit, layout = self._current(), self.layout
        partitions = set(partitions)
        to_compare = partitions & commit["contents"].keys()
        n_bytes = sum(_stored_bytes(commit, label) for label in to_compare)
        with small_partition_scope(self.spark):
            if n_bytes > _PROBED_BYTES:
                to_compare = self._unchanged(
                    to_compare,
                    transform,
                    pmod(F.hash(layout.hash_column), lit(_PROBE_SLICES)) == 0,
                )
            partitions -= self._unchanged(to_compare, transform, lit(True))
            self.replace(
                partitions,
                transform(self.read(partitions)).filter(
                    layout.label().isin(partitions)
                ),
                metadata,
            )

    def append(self, df: DataFrame, metadata: Mapping | None = None) -> None:
        """Atomically append ``df`` in new folders, compacting partitions that have too many."""
        to_compact = {
            label
            for label, folders in self._current()["contents"].items()
            if len(folders) >= _MOST_APPENDS
        }
        contents = self._contents_without(to_compact)
        for label, folders in self._write(
            df.unionByName(self.read(to_compact)) if to_compact else df
        ).items():
            contents[label] = contents.get(label, []) + folders
        self._commit(df.schema, contents, metadata)

    @contextmanager
    def new_version(self, schema: StructType) -> Iterator[str]:
        """Yield a new folder for the caller to write to. It replaces all rows if the block exits without error."""
        if self.layout is not None:
            raise ValueError(
                f"The table at {self.path} has a layout, and is written by partition."
            )
        version = unique_name("version")
        yield f"{self.path}/{version}"
        self._commit(schema, {_UNPARTITIONED_LABEL: [version]}, None)

    def _current(self) -> dict:
        commit = self._journal.latest()
        if commit is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return commit

    def _paths(
        self, commit: dict, partitions: Iterable[str] | None = None
    ) -> list[str]:
        contents = commit["contents"]
        labels = contents if partitions is None else contents.keys() & set(partitions)
        return [
            f"{self.path}/{folder}"
            for label in sorted(labels)
            for folder in contents[label]
        ]

    def _scan(self, schema: StructType, paths: list[str]) -> DataFrame:
        with batched_listing(self.spark):
            df = self.spark.read.schema(schema).parquet(*paths)
        return df.to(StructType([df.schema[name] for name in schema.names]))

    def _unchanged(
        self,
        partitions: set[str],
        transform: Callable[[DataFrame], DataFrame],
        predicate: Column,
    ) -> set[str]:
        """Return the stored ``partitions`` in which ``transform`` changes no row matching ``predicate``."""
        if not partitions:
            return partitions
        stored_df = self.read(partitions).filter(predicate)
        label = self.layout.label()
        transformed_df = transform(stored_df).filter(label.isin(partitions) & predicate)
        if CHANGED_COLUMN in transformed_df.columns:
            hashes_df = _signed_row_hashes(
                transformed_df.filter(CHANGED_COLUMN).select(*stored_df.columns),
                label,
                1,
            )
        else:
            hashes_df = _signed_row_hashes(
                transformed_df.select(*stored_df.columns), label, 1
            ).union(_signed_row_hashes(stored_df, label, -1))
        hash_diffs_df = hashes_df.groupBy("label").sum("hash")
        return partitions - {
            name for name, difference in hash_diffs_df.collect() if difference != 0
        }

    def _contents_without(self, partitions: set[str]) -> _PartitionFolders:
        return {
            label: folders
            for label, folders in self._current()["contents"].items()
            if label not in partitions
        }

    def _write(
        self, df: DataFrame, layout: PartitionLayout | None = None
    ) -> _PartitionFolders:
        version = unique_name("version")
        layout = layout or self.layout
        target = f"{self.path}/{version}"
        if layout is None:
            df.write.parquet(target)
            return {_UNPARTITIONED_LABEL: [version]}
        if GATHERED in df.columns:
            writer = (
                df.drop(TASK)
                .withColumnRenamed(GATHERED, "part")
                .write.options(**NO_CHECKSUM_OPTIONS)
            )
            writer.parquet(target, partitionBy="part", compression="zstd")
        else:
            write_partitioned(df.withColumn("part", layout.label()), target, "part")
        names = Folder(self.spark, target).names()
        return {name.removeprefix("part="): [f"{version}/{name}"] for name in names}

    def _commit(
        self, schema: StructType, contents: _PartitionFolders, metadata: Mapping | None
    ) -> None:
        layout, sizes = self.layout, self._sizes(contents)
        partition_sizes = {
            label: sum(sizes.get(folder, 0) for folder in folders)
            for label, folders in contents.items()
        }
        if new_bucket_counts := layout and layout.outgrown(partition_sizes):
            layout = replace(layout, buckets={**layout.buckets, **new_bucket_counts})
            to_split = [
                label for label in contents if _parse_period(label) in new_bucket_counts
            ]
            df = self._scan(schema, self._paths({"contents": contents}, to_split))
            contents = {
                label: contents[label] for label in contents.keys() - to_split
            } | self._write(df, layout)
            sizes = self._sizes(contents)
        self._journal.append(
            {
                "schema": schema.jsonValue(),
                "layout": asdict(layout) if layout else None,
                "contents": contents,
                "sizes": sizes,
                "notes": metadata or {},
            }
        )

    def _sizes(self, contents: _PartitionFolders) -> dict[str, int]:
        """Return the size in bytes of each folder of a bucketed table. Only new folders are measured."""
        if not (self._first_layout and self._first_layout.hash_column):
            return {}
        cached = (self._journal.latest() or {}).get("sizes", {})
        root = Folder(self.spark, self.path)
        return {
            name: cached.get(name) or root.size_bytes(name)
            for folders in contents.values()
            for name in folders
        }


def publish(df: DataFrame, path: str, split_by: str | None = None) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the stored rows.

    With ``split_by``, the output is partitioned by that column. Related outputs, such as valid and
    rejected rows, are then written in one pass and committed atomically.
    """
    table = VersionedTable(df.sparkSession, path)
    with table.new_version(df.schema) as folder:
        df.write.parquet(folder, partitionBy=split_by)
    return table.read()


def _parse_period(label: str) -> str:
    return label.rpartition("_")[0]


def _stored_bytes(commit: dict, label: str) -> int:
    return sum(
        commit["sizes"].get(folder, 0) for folder in commit["contents"].get(label, [])
    )


def _signed_row_hashes(df: DataFrame, label: Column, sign: int) -> DataFrame:
    # Spark's hash functions skip nulls, so include a null indicator for each column.
    row_hash = xxhash64(*df.columns, *[col(name).isNull() for name in df.columns])
    return df.select(
        label.alias("label"), (row_hash.cast("decimal(20, 0)") * sign).alias("hash")
    )
