"""Streaming queries that replay the input tables in batches, restarting the job after each batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barmart.sources.tables import read_table
from barmart.streaming import marts, monitors, quotes
from barmart.streaming.replay import replay
from barmart.streaming.sinks import read_appended, read_output


def stream_process_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and enrich each raw row exactly once and return both processed and quarantined rows."""
    return read_appended(
        spark, replay(spark, data_dir, ["raw_bars"], marts.start_processing)
    ).drop("area")


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bars into a fact table keyed by ticker and date, applying all corrections and cancellations."""
    return marts.read_facts(
        spark, replay(spark, data_dir, ["daily_bars"], marts.start_fact_upsert)
    )


def stream_ticker_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-ticker summary, ignoring redelivered bars."""
    return marts.read_summary(
        spark, replay(spark, data_dir, ["daily_bars"], marts.start_summary)
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quality gate profile for each 15-minute window of ingestion time."""
    return read_output(
        spark, replay(spark, data_dir, ["daily_bars"], monitors.start_quality_monitor)
    )


def stream_weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly bars, updating them as late bars and corrections arrive."""
    return quotes.read_weekly_bars(
        spark, replay(spark, data_dir, ["daily_bars"], quotes.start_weekly_bars)
    )


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest close and change, with its 20-bar average and range."""
    return quotes.read_quote_board(
        spark, replay(spark, data_dir, ["daily_bars"], quotes.start_quote_board)
    )


def stream_return_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert, enriched with company details, for each bar with an intraday move of more than 50%."""
    start_query = partial(
        monitors.start_return_alerts, read_table(spark, data_dir, "listings")
    )
    return read_output(spark, replay(spark, data_dir, ["daily_bars"], start_query))


def stream_fetch_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each provider request received a response within five minutes, and its latency."""
    job_dir = replay(
        spark,
        data_dir,
        ["fetch_requests", "provider_replies"],
        monitors.start_timeout_watch,
    )
    return monitors.read_call_outcomes(spark, job_dir)


def stream_provider_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group provider errors into incidents by error type."""
    return monitors.read_incidents(
        spark,
        replay(spark, data_dir, ["provider_replies"], monitors.start_outage_watch),
    )
