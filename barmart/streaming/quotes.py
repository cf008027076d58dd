"""Weekly bars and a quote board, updated whenever a late bar or a correction arrives.

Each stored row embeds the few daily bars it was computed from, so it can be fully recomputed when a bar is
replaced, and the result and its state are updated in the same commit.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_list,
    count,
    desc,
    inline,
    struct,
    trunc,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from barmart.analytics.prices import ohlcv_aggregations
from barmart.functions.rules import has_valid_price
from barmart.jobs.merge import upsert_deliveries
from barmart.operators.bars import get_latest_deliveries
from barmart.operators.ranking import top_per_key
from barmart.schemas import BAR_KEY, LOAD_ORDER, VALUES
from barmart.sources.versioned import (
    CHANGED_COLUMN,
    GATHERED,
    PARTITION_BYTES,
    TASK,
    ticker_layout,
)
from barmart.streaming.sinks import (
    create_output,
    merge_into,
    output_layout,
    read_output,
)

BOARD_WINDOW_BARS = 20


def start_weekly_bars(
    deliveries: DataFrame,
    home: str,
    interval: str | None = None,
    partition_bytes: int = PARTITION_BYTES,
) -> StreamingQuery:
    """Maintain one OHLCV bar per ticker and week."""
    spark = deliveries.sparkSession
    week_keys = ("ticker", "week_start")

    def aggregate_weekly(bars_df: DataFrame, *extra_keys: str) -> DataFrame:
        daily_bars = collect_list(struct("date", *LOAD_ORDER, *VALUES)).alias("days")
        change_flags = (
            [bool_or(CHANGED_COLUMN).alias(CHANGED_COLUMN)]
            if CHANGED_COLUMN in bars_df.columns
            else []
        )
        return bars_df.groupBy(*extra_keys, *week_keys).agg(
            *ohlcv_aggregations(), daily_bars, *change_flags
        )

    def merge(
        stored_df: DataFrame, batch_df: DataFrame, expected_counts: Mapping[str, int]
    ) -> DataFrame:
        daily_df = upsert_deliveries(
            stored_df.select(*week_keys, inline("days")),
            batch_df,
            output_layout(spark, home),
            expected_counts,
        )
        return aggregate_weekly(daily_df, GATHERED, TASK)

    week_start = trunc("date", "week").alias("week_start")
    changes_df = deliveries.filter(has_valid_price()).select(
        *BAR_KEY, *LOAD_ORDER, *VALUES, week_start
    )
    create_output(
        spark,
        home,
        ticker_layout("week_start", partition_bytes),
        aggregate_weekly(changes_df).schema,
    )
    return merge_into(changes_df, home, interval, merge)


def read_weekly_bars(spark: SparkSession, home: str) -> DataFrame:
    """Read the weekly bars maintained by ``start_weekly_bars``."""
    return read_output(spark, home).select("ticker", "week_start", *VALUES, "bar_count")


def start_quote_board(
    deliveries: DataFrame,
    home: str,
    interval: str | None = None,
    partition_bytes: int = PARTITION_BYTES,
) -> StreamingQuery:
    """Maintain each ticker's latest close and change, and the mean and range of its last twenty closes.

    Bars are never deleted, so those older than a ticker's last twenty can safely be evicted from the state.
    """

    def build_board(bars_df: DataFrame) -> DataFrame:
        last_close, previous_close = (
            F.max(when(col("place") == rank, col("close"))) for rank in (1, 2)
        )
        return (
            top_per_key(bars_df, ["ticker"], [desc("date")], BOARD_WINDOW_BARS)
            .groupBy("ticker")
            .agg(
                F.max("date").alias("last_date"),
                last_close.alias("last_close"),
                (last_close / previous_close - 1).alias("last_change"),
                count("*").alias("bar_count"),
                avg("close").alias(f"sma_{BOARD_WINDOW_BARS}"),
                F.max("close").alias(f"high_{BOARD_WINDOW_BARS}"),
                F.min("close").alias(f"low_{BOARD_WINDOW_BARS}"),
                collect_list(struct("date", *LOAD_ORDER, "close")).alias("days"),
            )
        )

    def merge(stored_df: DataFrame, batch_df: DataFrame, _) -> DataFrame:
        return build_board(
            get_latest_deliveries(
                stored_df.select("ticker", inline("days")).unionByName(batch_df)
            )
        )

    spark = deliveries.sparkSession
    changes_df = deliveries.filter(has_valid_price()).select(
        *BAR_KEY, *LOAD_ORDER, "close"
    )
    create_output(
        spark,
        home,
        ticker_layout(None, partition_bytes),
        build_board(changes_df).schema,
    )
    return merge_into(changes_df, home, interval, merge)


def read_quote_board(spark: SparkSession, home: str) -> DataFrame:
    """Read the quote board maintained by ``start_quote_board``."""
    return read_output(spark, home).drop("days")
