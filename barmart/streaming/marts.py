"""Streaming jobs that incrementally maintain the processed store, the fact table and the summary."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from barmart.functions.measures import rounded_daily_return
from barmart.functions.parsing import empty_to_null
from barmart.functions.rules import (
    has_key,
    has_negative_price,
    is_fact_row,
    is_inverted,
    outside_band,
)
from barmart.jobs.merge import upsert_deliveries
from barmart.operators.bars import enrich, normalize
from barmart.operators.marts import (
    merge_partial_aggregates,
    build_facts,
    compute_partial_aggregates,
    summary_columns,
)
from barmart.schemas import BAR_COLUMNS, BAR_KEY
from barmart.sources.versioned import PARTITION_BYTES, VersionedTable, ticker_layout
from barmart.streaming.sinks import (
    append_to,
    batch_commit_metadata,
    create_output,
    is_batch_committed,
    append_deduplicated,
    merge_into,
    output_layout,
    read_output,
)


def start_processing(
    lines: DataFrame, home: str, interval: str | None = None
) -> StreamingQuery:
    """Normalize, enrich and validate each snapshot line, and append it to ``area=processed`` or ``area=quarantine``."""
    normalized_df = normalize(lines).withColumn("ticker", empty_to_null(col("ticker")))
    status = (
        when(has_negative_price(), "negative_price")
        .when(is_inverted(), "high_below_low")
        .when(~coalesce(has_key() & is_fact_row(), lit(False)), "incomplete")
        .when(outside_band(rounded_daily_return()), "return_range")
        .otherwise("ok")
    )
    labelled_df = enrich(
        normalized_df.select("file_path", "line_no", *BAR_COLUMNS)
    ).withColumn("status", status)
    area = when(col("status") == "ok", "processed").otherwise("quarantine")
    return append_to(
        labelled_df.withColumn("area", area), home, interval, split_by=["area"]
    )


def start_fact_upsert(
    deliveries: DataFrame,
    home: str,
    interval: str | None = None,
    partition_bytes: int = PARTITION_BYTES,
) -> StreamingQuery:
    """Upsert the latest delivery of each bar.

    A delivery without a close or volume soft-deletes its bar. It is stored as a tombstone so that an older,
    late-arriving row cannot restore the bar.
    """

    def merge(
        stored_df: DataFrame, batch_df: DataFrame, expected_counts: Mapping[str, int]
    ) -> DataFrame:
        return upsert_deliveries(
            stored_df, batch_df, output_layout(spark, home), expected_counts
        )

    spark = deliveries.sparkSession
    create_output(
        spark, home, ticker_layout("date", partition_bytes), deliveries.schema
    )
    return merge_into(deliveries.filter(has_key()), home, interval, merge)


def read_facts(spark: SparkSession, home: str) -> DataFrame:
    """Read the fact table maintained by ``start_fact_upsert``, excluding tombstones."""
    return build_facts(enrich(read_output(spark, home)))


def start_summary(
    deliveries: DataFrame,
    home: str,
    interval: str | None = None,
    partition_bytes: int = PARTITION_BYTES,
) -> StreamingQuery:
    """Maintain the per-ticker summary, counting each ``bar_id`` once.

    New deliveries are added to the summary's running totals before being written to the deduplication log. If the job
    stops between the two commits, the retry finds the same rows but skips the summary update it already committed.
    """
    log_columns = ("bar_id", *BAR_KEY)

    def update_summary(new_facts_df: DataFrame, batch_id: int) -> DataFrame:
        summary = _summary_table(new_facts_df.sparkSession, home)
        if not is_batch_committed(summary, batch_id):
            stored_df = summary.read().select("totals.*")
            summary.overwrite(
                _summarize_totals(
                    stored_df.unionByName(
                        compute_partial_aggregates(new_facts_df, "ticker")
                    )
                ),
                batch_commit_metadata(batch_id),
            )
        return new_facts_df.select(*log_columns)

    spark = deliveries.sparkSession
    facts_df = deliveries.filter(is_fact_row()).select(
        *log_columns, "close", "volume", rounded_daily_return().alias("daily_return")
    )
    create_output(
        spark,
        home,
        ticker_layout("date", partition_bytes),
        facts_df.select(*log_columns).schema,
    )
    _summary_table(spark, home).create(
        _summarize_totals(compute_partial_aggregates(facts_df, "ticker")).schema
    )
    return append_deduplicated(facts_df, home, interval, "bar_id", update_summary)


def read_summary(spark: SparkSession, home: str) -> DataFrame:
    """Read the summary maintained by ``start_summary``."""
    return _summary_table(spark, home).read().drop("totals")


def _summary_table(spark: SparkSession, home: str) -> VersionedTable:
    return VersionedTable(spark, f"{home}/summary")


def _summarize_totals(totals_df: DataFrame) -> DataFrame:
    return merge_partial_aggregates(totals_df).select(
        *summary_columns(), struct("*").alias("totals")
    )
