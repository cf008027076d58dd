"""Bar version history and point-in-time queries. The input is all deliveries, not only the current ones."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    greatest,
    lead,
    least,
    lit,
    max_by,
    months_between,
    row_number,
    struct,
    trunc,
)

from barmart.functions.arrays import explode_range
from barmart.functions.rules import has_key, has_valid_price
from barmart.operators.ranking import latest_per_key, with_group_position
from barmart.operators.series import repartition_into_ticker_batches
from barmart.operators.skew import hot_key_condition
from barmart.schemas import BAR_KEY, LOAD_ORDER, VALUES

# Adds ``position``, the row number per bar by load time, and ``neighbour``, a lead or lag value at offset ``step``.
_Sequencer = Callable[[DataFrame, Column, int], DataFrame]


def build_bar_versions(deliveries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: every version of each bar with its validity period.

    Unchanged reloads do not create a version, and only the highest ``bar_id`` within a load is kept.
    Non-skewed keys need a single shuffle. Hot keys, with too many deliveries for one task, are sequenced
    across tasks instead.
    """
    keyed = deliveries.filter(has_key())
    is_hot = hot_key_condition(keyed, BAR_KEY)
    if is_hot is None:
        return _build_versions(keyed.repartition(*BAR_KEY), _sequence_with_window)
    non_skewed_versions = _build_versions(
        keyed.filter(~is_hot).repartition(*BAR_KEY), _sequence_with_window
    )
    return non_skewed_versions.unionByName(
        _build_versions(keyed.filter(is_hot), _sequence_with_join)
    )


def closes_as_known(
    deliveries: DataFrame, first_cutoff: date, last_cutoff: date
) -> DataFrame:
    """Return each ticker's latest close as of the start of each month, with its final value after restatements.

    A delivery becomes visible at the start of the month after its load. Only the latest delivery per bar and
    month is kept, which bounds a ticker's row count by the calendar before its rows are shuffled to one task.
    """
    if first_cutoff.day != 1 or last_cutoff.day != 1:
        raise ValueError("Cutoffs must be first days of months.")
    next_month = add_months(trunc(col("ingestion_timestamp").cast("date"), "month"), 1)
    valid_deliveries = deliveries.filter(has_valid_price()).withColumn(
        "known_from", greatest(next_month, lit(first_cutoff))
    )
    versions = latest_per_key(
        valid_deliveries, ("date", "ticker", "known_from"), LOAD_ORDER
    )
    versions = repartition_into_ticker_batches(
        versions.select(*BAR_KEY, "known_from", "close")
    )

    final_close = max_by("close", "known_from").over(Window.partitionBy(*BAR_KEY))
    candidate = struct("date", "known_from", "close", "close_final")
    monthly_groups = versions.withColumn("close_final", final_close).groupBy(
        "ticker", "known_from"
    )
    month_window = Window.partitionBy("ticker").orderBy("known_from")
    periods = monthly_groups.agg(F.max(candidate).alias("last")).withColumns(
        {
            "last": F.max("last").over(month_window),
            "known_to": least(
                add_months(lead("known_from").over(month_window), -1), lit(last_cutoff)
            ),
        }
    )
    month_count = months_between("known_to", "known_from").cast("int") + 1
    snapshots = periods.filter(col("known_from") <= last_cutoff).withColumn(
        "month_no", explode_range(month_count)
    )
    return snapshots.select(
        add_months("known_from", "month_no").alias("cutoff"),
        "ticker",
        "last.date",
        col("last.close").alias("close_known"),
        "last.close_final",
        (col("last.close") != col("last.close_final")).alias("restated"),
    )


def _build_versions(deliveries: DataFrame, sequencer: _Sequencer) -> DataFrame:
    deduplicated = latest_per_key(
        deliveries, (*BAR_KEY, "ingestion_timestamp"), ["bar_id"]
    )
    columns = (*BAR_KEY, "ingestion_timestamp", *VALUES)
    values = struct(*VALUES)
    changes = sequencer(deduplicated.select(*columns), values, -1).filter(
        ~values.eqNullSafe(col("neighbour"))
    )
    return sequencer(changes.select(*columns), col("ingestion_timestamp"), 1).select(
        *BAR_KEY,
        col("position").cast("int").alias("version_no"),
        *VALUES,
        col("ingestion_timestamp").alias("valid_from"),
        col("neighbour").alias("valid_to"),
        col("neighbour").isNull().alias("is_current"),
    )


def _sequence_with_window(rows: DataFrame, value: Column, step: int) -> DataFrame:
    window = Window.partitionBy(*BAR_KEY).orderBy("ingestion_timestamp")
    return rows.withColumns(
        {
            "position": row_number().over(window),
            "neighbour": lead(value, step).over(window),
        }
    )


def _sequence_with_join(rows: DataFrame, value: Column, step: int) -> DataFrame:
    rows = with_group_position(rows, BAR_KEY, ["ingestion_timestamp"])
    shifted = rows.select(
        *BAR_KEY, (col("position") - step).alias("position"), value.alias("neighbour")
    )
    return rows.join(shifted, [*BAR_KEY, "position"], "left")
