"""Deduplication, change data capture, retention and reconciliation for full-history ticker snapshots.

All functions take typed lines: bars with ``watchlist_id``, ``snapshot_date``, ``file_path`` and ``line_no``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lag,
    lead,
    lit,
    struct,
    unix_date,
    when,
)

from barmart.functions.rules import has_key, is_fact_row
from barmart.operators.ranking import latest_per_key
from barmart.schemas import BAR_KEY, LANDING_ORDER, VALUES

_FEED_KEY = ("watchlist_id", "ticker")


def get_latest_bars(lines: DataFrame) -> DataFrame:
    """Return the latest landed line per ticker and date, with the row count before deduplication in ``copies``."""
    latest_record = F.max(struct(*LANDING_ORDER, *VALUES)).alias("newest")
    bars = (
        lines.filter(has_key())
        .groupBy("date", "ticker")
        .agg(latest_record, count("*").alias("copies"))
    )
    return bars.select(
        *BAR_KEY, *[f"newest.{name}" for name in (*VALUES, "snapshot_date")], "copies"
    )


def build_change_feed(lines: DataFrame) -> DataFrame:
    """Return the bars that each snapshot adds, removes or changes relative to the previous one in its feed.

    A feed is a (watchlist, ticker) pair. Deduplication starts before the first shuffle and leaves at most one
    row per snapshot date and bar date, so feed size is bounded by the calendar regardless of input volume.
    """
    bars = latest_per_key(
        lines.filter(has_key()),
        ("date", *_FEED_KEY, "snapshot_date"),
        ("file_path", "line_no"),
    )
    snapshot_day = unix_date("snapshot_date")

    def get_adjacent_snapshot(agg_func, sort_order: Column) -> Column:
        preceding_window = (
            Window.partitionBy(*_FEED_KEY)
            .orderBy(sort_order)
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        return agg_func("snapshot_date").over(preceding_window)

    bars = bars.withColumns(
        {
            "previous": get_adjacent_snapshot(F.max, snapshot_day.asc()),
            "next": get_adjacent_snapshot(F.min, snapshot_day.desc()),
        }
    )
    bar_window = Window.partitionBy(*_FEED_KEY, "date").orderBy("snapshot_date")
    bars = bars.withColumns(
        {
            "seen_before": lag("snapshot_date").over(bar_window),
            "seen_next": lead("snapshot_date").over(bar_window),
            "old": lag(struct(*VALUES)).over(bar_window),
        }
    )
    in_previous_snapshot = col("seen_before").eqNullSafe(col("previous"))
    null_close = lit(None).cast("double")
    changes = array(
        when(
            ~in_previous_snapshot,
            _change_struct("snapshot_date", "added", null_close, col("close")),
        ).when(
            col("old") != struct(*VALUES),
            _change_struct("snapshot_date", "changed", col("old.close"), col("close")),
        ),
        when(
            ~col("seen_next").eqNullSafe(col("next")),
            _change_struct("next", "removed", col("close"), null_close),
        ),
    )
    return bars.select(*_FEED_KEY, inline(changes)).filter(
        col("change_type").isNotNull()
    )


def evaluate_retention(lines: DataFrame) -> DataFrame:
    """Return each file's total and current line counts, with a retention ``verdict``.

    A line is current if it is the latest version of its bar within its watchlist.
    """
    latest_file = (
        F.max(struct("snapshot_date", "file_path"))
        .getField("file_path")
        .alias("file_path")
    )
    latest_lines = lines.filter(has_key()).groupBy("date", *_FEED_KEY).agg(latest_file)
    flagged_lines = lines.select(
        "file_path", lit(False).alias("is_winner")
    ).unionByName(latest_lines.select("file_path", lit(True).alias("is_winner")))
    file_stats = flagged_lines.groupBy("file_path").agg(
        count_if(~col("is_winner")).alias("line_count"),
        count_if("is_winner").alias("winning_lines"),
    )
    return file_stats.withColumn(
        "verdict", when(col("winning_lines") > 0, "keep").otherwise("retire")
    )


def get_latest_file_ranges(lines: DataFrame) -> DataFrame:
    """Return each ticker's latest file, with the ticker's date range and line count in that file."""
    file_ranges = (
        lines.filter(has_key())
        .groupBy("ticker", "snapshot_date", "file_path")
        .agg(
            F.min("date").alias("from_date"),
            F.max("date").alias("to_date"),
            count("*").alias("line_count"),
        )
    )
    return latest_per_key(file_ranges, ["ticker"], ("snapshot_date", "file_path"))


def reconcile_line_counts(lines: DataFrame) -> DataFrame:
    """Reconcile each ticker's landed line count with its dropped rows (by reason), fact rows and duplicate facts."""
    outcome = (
        when(is_fact_row(), "fact_rows")
        .when(col("date").isNull(), "no_date")
        .when(col("close").isNull(), "no_close")
        .otherwise("no_volume")
    )
    by_ticker = lines.withColumn("fate", outcome).groupBy("ticker")
    counts = by_ticker.agg(
        count("*").alias("landed_rows"),
        *[
            count_if(col("fate") == name).alias(name)
            for name in ("no_date", "no_close", "no_volume", "fact_rows")
        ],
        count_distinct(when(col("fate") == "fact_rows", col("date"))).alias(
            "distinct_days"
        ),
    )
    return counts.withColumn("surplus_rows", col("fact_rows") - col("distinct_days"))


def _change_struct(
    snapshot_date_col: str, change_type: str, old_close: Column, new_close: Column
) -> Column:
    return struct(
        col(snapshot_date_col).alias("snapshot_date"),
        "date",
        lit(change_type).alias("change_type"),
        old_close.alias("old_close"),
        new_close.alias("new_close"),
    )
