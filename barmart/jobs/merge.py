"""Merge newly landed snapshots into stored bars without a full rebuild."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    lit,
    struct,
    when,
    xxhash64,
)

from barmart.functions.arrays import explode_range
from barmart.functions.rules import has_key, has_valid_price
from barmart.operators.bars import get_latest_deliveries
from barmart.operators.joins import choose_join_strategy
from barmart.operators.ranking import latest_per_key
from barmart.operators.snapshots import get_latest_file_ranges
from barmart.schemas import BAR_KEY, LANDING_ORDER, LOAD_ORDER, VALUES
from barmart.scratch import materialize_and_release, materialize, release
from barmart.sources.versioned import (
    CHANGED_COLUMN,
    GATHERED,
    PARTITION_BYTES,
    TASK,
    PartitionLayout,
    VersionedTable,
    ticker_layout,
)

_KEY = list(BAR_KEY)


class MergedFacts:
    """A fact table at ``path`` with one row per ticker and date, into which snapshots are merged.

    Merges have sequential IDs, and each row records the merge that inserted it and the one that last changed it.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_bytes: int = PARTITION_BYTES
    ):
        self.table = VersionedTable(
            spark, path, ticker_layout(partition_bytes=partition_bytes)
        )

    def start_from(self, bars: DataFrame) -> None:
        """Overwrite the table with ``bars``, which must have one row per ticker and date."""
        self.table.overwrite(_with_initial_merge_ids(bars))

    def merge(self, lines: DataFrame) -> dict:
        """Upsert each bar's latest line with a valid price, and return the inserted and updated row counts.

        Lines are compared only against their target partitions. Only partitions with new or changed bars
        are rewritten, in a single atomic commit.
        """
        source = latest_per_key(
            lines.filter(has_valid_price()), ("date", "ticker"), LANDING_ORDER
        )
        self.table.create(_with_initial_merge_ids(source).schema)
        source = materialize(source.select(*BAR_KEY, *VALUES))
        merge_id = self._last_merge() + 1

        stored = self.table.read(self.table.partitions_of(source))
        joined = source.join(
            stored.select(*BAR_KEY, "inserted_by", struct(*VALUES).alias("old")),
            _KEY,
            "left",
        )
        changes = joined.filter(~col("old").eqNullSafe(struct(*VALUES))).drop("old")
        audit_columns = {
            "inserted_by": coalesce("inserted_by", lit(merge_id)),
            "changed_by": lit(merge_id),
        }
        changes = materialize_and_release(source, changes.withColumns(audit_columns))

        partitions = self.table.partitions_of(changes)
        unchanged = self.table.read(partitions).join(changes, _KEY, "left_anti")
        self.table.replace(
            partitions, unchanged.unionByName(changes), {"merge": merge_id}
        )
        insert_count, change_count = changes.select(
            count_if(col("inserted_by") == merge_id), count("*")
        ).first()
        release(changes)
        return {"inserted": insert_count, "updated": change_count - insert_count}

    def read(self) -> DataFrame:
        """Return the bars with their ``outcome`` in the last merge: inserted, updated or unchanged."""
        last_merge_id = self._last_merge()
        outcome = (
            when(
                (col("changed_by") != last_merge_id) | lit(last_merge_id == 0),
                "unchanged",
            )
            .when(col("inserted_by") == last_merge_id, "inserted")
            .otherwise("updated")
        )
        return self.table.read().select(*BAR_KEY, *VALUES, outcome.alias("outcome"))

    def _last_merge(self) -> int:
        return self.table.notes().get("merge", 0)


def upsert_deliveries(
    stored: DataFrame,
    incoming: DataFrame,
    layout: PartitionLayout,
    expected_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return each bar's latest delivery across both inputs, partitioned for ``layout`` so stored rows shuffle once.

    Incoming rows are deduplicated first, leaving at most two rows per bar. Passing ``expected_counts`` (bars per
    partition) saves a pass over both inputs. ``CHANGED_COLUMN`` flags the deliveries that were not already stored.
    """
    updates = get_latest_deliveries(incoming).withColumn(CHANGED_COLUMN, lit(True))
    combined = layout.gathered(
        stored.withColumn(CHANGED_COLUMN, lit(False)).unionByName(updates),
        expected_counts,
    )
    keys = list(dict.fromkeys([GATHERED, "ticker", layout.time_column, "date", TASK]))
    # The window frame includes ties, so a redelivery of the stored row counts as unchanged whichever copy is kept.
    latest_first = Window.partitionBy(*keys).orderBy(
        *[desc(name) for name in LOAD_ORDER]
    )
    return latest_per_key(
        combined.withColumn(
            CHANGED_COLUMN, bool_and(CHANGED_COLUMN).over(latest_first)
        ),
        keys,
        LOAD_ORDER,
    )


def backfill(target: VersionedTable, lines: DataFrame) -> DataFrame:
    """Overwrite each ticker's stored rows with its latest snapshot file, within that file's date range.

    The delete and insert are atomic and rewrite only the partitions that change. New rows derive their ID and
    ingestion timestamp from the snapshot, so a rerun writes nothing. Returns one report row per ticker.
    """
    file_ranges = materialize(get_latest_file_ranges(lines))
    join = choose_join_strategy(file_ranges)
    date_ranges = file_ranges.select("ticker", "from_date", "to_date")
    day_offsets = date_ranges.withColumn(
        "offset", explode_range(datediff("to_date", "from_date") + 1)
    )
    partitions = target.partitions_of(
        day_offsets.withColumn("date", date_add("from_date", "offset"))
    )

    file_key = struct("snapshot_date", "file_path")
    updates = join(
        lines.filter(has_key()),
        file_ranges.select("ticker", file_key.alias("newest")),
        "ticker",
        "inner",
    )
    lineage = {
        "bar_id": xxhash64(*LANDING_ORDER),
        "ingestion_timestamp": col("snapshot_date").cast("timestamp_ntz"),
    }
    updates = materialize(
        updates.filter(file_key == col("newest")).withColumns(lineage)
    )
    is_replaced = coalesce(
        col("date").between(col("from_date"), col("to_date")), lit(False)
    )

    def replace_date_ranges(stored: DataFrame) -> DataFrame:
        unchanged = (
            join(stored, date_ranges, "ticker", "left")
            .filter(~is_replaced)
            .select(*stored.columns)
        )
        return unchanged.unionByName(updates.to(stored.schema))

    previous_rows = join(target.read(partitions), date_ranges, "ticker", "left")
    target.revise(partitions, replace_date_ranges)
    release(updates)

    deleted_counts = previous_rows.groupBy("ticker").agg(
        count_if(is_replaced).alias("rows_deleted")
    )
    new_totals = (
        target.read()
        .groupBy("ticker")
        .agg(count("*").alias("rows_after"), F.sum("volume").alias("volume"))
    )
    return (
        file_ranges.join(deleted_counts, "ticker", "left")
        .join(new_totals, "ticker")
        .select(
            *date_ranges.columns,
            coalesce("rows_deleted", lit(0)).alias("rows_deleted"),
            col("line_count").alias("rows_inserted"),
            "rows_after",
            coalesce("volume", lit(0.0)).alias("volume_after"),
        )
    )


def _with_initial_merge_ids(bars: DataFrame) -> DataFrame:
    return bars.select(
        *BAR_KEY, *VALUES, lit(0).alias("inserted_by"), lit(0).alias("changed_by")
    )
