"""Filtering, casting, enriching and deduplicating bars."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from barmart.functions.measures import daily_return, coalesce_unknown, price_range
from barmart.functions.parsing import finite_or_null, parse_date, parse_number
from barmart.functions.rules import has_valid_price
from barmart.functions.times import timestamp_literal
from barmart.functions.windows import lag_by_ticker
from barmart.operators.joins import lookup_join
from barmart.operators.ranking import latest_per_key
from barmart.schemas import BAR_KEY, LOAD_ORDER, VALUES


def select_universe(bars: DataFrame, universe: DataFrame, end_date: date) -> DataFrame:
    """Filter bars to the tickers in ``universe``, from each ticker's earliest ``start_date`` onward.

    ``end_date`` is exclusive. Multiple universe entries for a ticker do not duplicate its bars.
    """
    start_dates = universe.groupBy("ticker").agg(F.min("start_date").alias("_from"))
    matched = lookup_join(bars.filter(col("date") < end_date), start_dates, "ticker")
    return matched.filter(col("date") >= col("_from")).select(*bars.columns)


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Union all batches by column name, filling missing columns with null."""
    if not batches:
        raise ValueError("There are no batches to combine.")
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def normalize(raw_bars: DataFrame) -> DataFrame:
    """Cast ``date`` to a date, and prices and volume to finite doubles or null. Other columns are unchanged."""
    is_string = {name: dtype == "string" for name, dtype in raw_bars.dtypes}

    def to_double(name: str) -> Column:
        return (
            parse_number(col(name))
            if is_string[name]
            else finite_or_null(col(name).cast("double"))
        )

    parsed_date = (
        parse_date(col("date")) if is_string["date"] else col("date").cast("date")
    )
    return raw_bars.withColumns(
        {"date": parsed_date} | {name: to_double(name) for name in VALUES}
    )


def enrich(bars: DataFrame) -> DataFrame:
    """Add the unrounded ``daily_return`` and ``price_range``."""
    return bars.withColumns(
        {"daily_return": daily_return(), "price_range": price_range()}
    )


def with_ingestion_timestamp(bars: DataFrame, run_ts: datetime) -> DataFrame:
    """Set ``ingestion_timestamp`` to the run timestamp on every row."""
    return bars.withColumn("ingestion_timestamp", timestamp_literal(run_ts))


def facts_to_deliveries(facts: DataFrame) -> DataFrame:
    """Convert fact rows to the delivery schema. ``bar_id`` is a row hash that breaks ties on ingestion time."""
    columns = (*BAR_KEY, *VALUES, "ingestion_timestamp")
    return facts.select(xxhash64(*columns).alias("bar_id"), *columns)


def get_current_bars(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery with a positive close and volume for each ticker and date.

    This is the input to all analytics. Reloads are partially deduplicated before the shuffle, and the result has
    at most one row per ticker per day, so per-ticker windows and joins cannot be skewed. Also accepts a fact table.
    """
    deliveries = (
        deliveries
        if "bar_id" in deliveries.columns
        else facts_to_deliveries(deliveries)
    )
    return get_latest_deliveries(deliveries.filter(has_valid_price()))


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the most recently loaded row per ticker and date, without validating its values."""
    # Sorting by date first is faster than by ticker first, especially when one ticker is a hot key.
    return latest_per_key(deliveries, ("date", "ticker"), LOAD_ORDER)


def with_returns(bars: DataFrame) -> DataFrame:
    """Add ``simple_return``, the relative change from the ticker's previous close; null on its first bar."""
    return bars.withColumn("simple_return", col("close") / lag_by_ticker("close") - 1)


def with_sector(df: DataFrame, listings: DataFrame) -> DataFrame:
    """Add each ticker's ``sector``, defaulting to ``unknown`` if the ticker is unlisted or has no sector."""
    joined = lookup_join(df, listings.select("ticker", "sector"), "ticker", "left")
    return joined.withColumn("sector", coalesce_unknown("sector"))
