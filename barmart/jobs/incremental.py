"""Maintain the per-ticker summary incrementally, one load at a time."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barmart.functions.measures import month_label, month_start, rounded_daily_return
from barmart.functions.rules import has_valid_price
from barmart.jobs.merge import upsert_deliveries
from barmart.operators.marts import (
    merge_partial_aggregates,
    compute_partial_aggregates,
    summary_columns,
)
from barmart.schemas import BAR_KEY, LOAD_ORDER
from barmart.scratch import materialize, release
from barmart.session import small_partition_scope
from barmart.sources.versioned import PARTITION_BYTES, VersionedTable, ticker_layout


class IncrementalSummary:
    """A summary that counts each trading day once and lets corrections replace earlier values.

    A corrected value cannot be retracted from a maximum, so two state tables are stored under ``home``: the
    current bars, and their partial aggregates per ticker and month. A load rewrites only the affected partitions
    of each, and the summary is recomputed from the partial aggregates.
    """

    def __init__(
        self, spark: SparkSession, home: str, partition_bytes: int = PARTITION_BYTES
    ):
        self._bars = VersionedTable(
            spark, f"{home}/bars", ticker_layout("date", partition_bytes)
        )
        self._totals = VersionedTable(
            spark, f"{home}/totals", ticker_layout("month", partition_bytes)
        )
        self._summary = VersionedTable(spark, f"{home}/summary")

    def applied_loads(self) -> list[str]:
        """Return the IDs of the loads in the stored summary, in the order they were applied."""
        return self._summary.notes().get("loads", [])

    def apply(self, load_id: str, deliveries: DataFrame) -> bool:
        """Apply a load and return True, or return False if it was already applied.

        The load ID is committed atomically with the summary. All earlier steps are idempotent, so an
        interrupted load can simply be retried.
        """
        applied_ids = self.applied_loads()
        if load_id in applied_ids:
            return False
        updates = deliveries.filter(has_valid_price()).select(
            *BAR_KEY,
            *LOAD_ORDER,
            "close",
            "volume",
            rounded_daily_return().alias("daily_return"),
        )
        # Persist to scan the source only once. The rows keep their input partitions and are sorted within them.
        with small_partition_scope(updates.sparkSession):
            try:
                partitions = self._merge_bars(updates.persist(StorageLevel.DISK_ONLY))
            finally:
                updates.unpersist()

        affected_bars = self._bars.read(partitions)
        keys = ["ticker", "month"]
        totals = materialize(
            compute_partial_aggregates(
                affected_bars.withColumn("month", month_start()), *keys
            )
        )
        self._totals.create(totals.schema)
        # Bars are never deleted, so every stored total in a fully recomputed month is replaced.
        is_partial_month = month_label(col("month")).isin(
            self._bars.layout.partly_covered(partitions)
        )
        self._totals.revise(
            self._totals.partitions_of(totals),
            lambda stored: stored.filter(is_partial_month)
            .join(totals, keys, "left_anti")
            .unionByName(totals),
        )
        release(totals)
        summary = merge_partial_aggregates(self._totals.read()).select(
            *summary_columns()
        )
        self._summary.overwrite(summary, {"loads": [*applied_ids, load_id]})
        return True

    def read(self) -> DataFrame:
        """Return the stored summary."""
        return self._summary.read()

    def _merge_bars(self, updates: DataFrame) -> list[str]:
        """Upsert ``updates`` into the bars table and return their partitions, which the merge may have split."""
        self._bars.create(updates.schema)
        layout = self._bars.layout
        partitions = self._bars.partitions_of(updates)
        expected_counts = self._bars.expected_bars(partitions)
        self._bars.revise(
            partitions,
            lambda stored: upsert_deliveries(stored, updates, layout, expected_counts),
        )
        return list(
            partitions
            if self._bars.layout == layout
            else self._bars.partitions_of(updates)
        )
