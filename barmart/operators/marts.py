"""The staging, fact and summary models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rint, spark_partition_id, try_divide

from barmart.functions.measures import RETURN_DECIMALS
from barmart.functions.rounding import round_half_away
from barmart.functions.rules import is_fact_row
from barmart.schemas import BAR_KEY, MART_COLUMNS, STORED_NAMES
from barmart.session import task_count_for_rows

_RETURN_SCALE = 10.0**RETURN_DECIMALS
_STAGING_COLUMNS = [
    f"`{STORED_NAMES.get(name, name)}` AS `{name}`" for name in MART_COLUMNS
]


def build_staging(raw_df: DataFrame) -> DataFrame:
    """Select the ten mart columns from the raw table with lowercase names. No rows are dropped."""
    return raw_df.selectExpr(*_STAGING_COLUMNS)


def build_staging_query(raw_table: str) -> str:
    """Return the SQL equivalent of ``build_staging``, for a view over ``raw_table``."""
    return f"SELECT {', '.join(_STAGING_COLUMNS)} FROM {raw_table}"


def build_facts(staging_df: DataFrame) -> DataFrame:
    """Filter to valid bars and round their return and range. Duplicates are kept and prices are not rounded."""
    rounded_cols = {
        name: round_half_away(col(name), RETURN_DECIMALS)
        for name in ("daily_return", "price_range")
    }
    return (
        staging_df.filter(is_fact_row()).withColumns(rounded_cols).select(*MART_COLUMNS)
    )


def sort_facts(facts: DataFrame) -> DataFrame:
    """Sort by ticker and date. Rows are counted first to bound the size of each range partition.

    The input partition ID breaks ties, so duplicates of one bar can be split across tasks.
    """
    num_partitions = task_count_for_rows(facts.sparkSession, facts.count())
    partitioned_df = facts.withColumn(
        "_split", spark_partition_id()
    ).repartitionByRange(num_partitions, *BAR_KEY, "_split")
    return partitioned_df.drop("_split").sortWithinPartitions(*BAR_KEY)


def build_ticker_summary(facts: DataFrame) -> DataFrame:
    """Summarize each ticker: fact row count, mean/max/min return, mean volume and max/min close."""
    return compute_partial_aggregates(facts, "ticker").select(*summary_columns())


def compute_partial_aggregates(facts: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the mergeable counts, sums, minimums and maximums used by the summary.

    Returns are summed as integer multiples of 0.0001. Their mean often falls exactly on a rounding tie, where
    floating-point summation order would affect the last digit; integer-valued sums are order-independent.
    """
    return facts.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        count("daily_return").alias("return_count"),
        F.sum(rint(col("daily_return") * _RETURN_SCALE)).alias("return_units"),
        F.sum("volume").alias("total_volume"),
        F.max("daily_return").alias("max_return"),
        F.min("daily_return").alias("min_return"),
        F.max("close").alias("max_close"),
        F.min("close").alias("min_close"),
    )


def merge_partial_aggregates(partial_aggregates: DataFrame) -> DataFrame:
    """Roll up the output of ``compute_partial_aggregates`` to one row per ticker."""
    return partial_aggregates.groupBy("ticker").agg(
        *[
            F.sum(name).alias(name)
            for name in ("row_count", "return_count", "return_units", "total_volume")
        ],
        *[F.max(name).alias(name) for name in ("max_return", "max_close")],
        *[F.min(name).alias(name) for name in ("min_return", "min_close")],
    )


def summary_columns() -> list[Column]:
    """Return the expressions that derive the summary from one row of partial aggregates per ticker."""
    return [
        col("ticker"),
        col("row_count").alias("total_trading_days"),
        (F.round(try_divide("return_units", "return_count")) / _RETURN_SCALE).alias(
            "avg_daily_return"
        ),
        col("max_return").alias("max_daily_return"),
        col("min_return").alias("min_daily_return"),
        F.round(col("total_volume") / col("row_count")).alias("avg_volume"),
        F.round("max_close", 2).alias("all_time_high"),
        F.round("min_close", 2).alias("all_time_low"),
    ]
