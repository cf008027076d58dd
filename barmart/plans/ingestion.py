"""Queries for ingesting provider data into the landing folder."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from barmart.jobs.catch_up import CompleteBars
from barmart.jobs.ingest import ingest
from barmart.operators import coverage, fetching
from barmart.operators.bars import select_universe
from barmart.plans import inputs
from barmart.schemas import BAR_KEY, VALUES
from barmart.scratch import new_scratch_folder
from barmart.sources.landing import read_snapshots
from barmart.sources.run_log import append_runs, read_run_log
from barmart.sources.tables import read_table


def incremental_requests(
    spark: SparkSession, data_dir: str, run_ts: datetime = datetime(2025, 1, 6, 9)
) -> DataFrame:
    """Plan requests for each watchlist entry's missing trading sessions as of ``run_ts``."""
    requests = fetching.plan_requests(read_table(spark, data_dir, "watchlists"), run_ts)
    requests = fetching.while_listed(requests, read_table(spark, data_dir, "listings"))
    trading_days = read_table(spark, data_dir, "trading_days")
    pending_requests = fetching.only_missing_sessions(
        requests, inputs.facts(spark, data_dir), trading_days
    )
    return pending_requests.withColumn(
        "sessions", array_size("missing").cast("bigint")
    ).drop("request_id", "run_ts", "missing")


def catch_up_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing bars by processing requests in run date order, and return the updated table."""
    store = CompleteBars(spark, new_scratch_folder(spark, "bars"))
    store.start_from(inputs.bars(spark, data_dir))
    requests, trading_days = (
        read_table(spark, data_dir, name) for name in ("fetch_requests", "trading_days")
    )
    for run_date in inputs.load_run_dates(spark, data_dir):
        store.catch_up(
            run_date,
            requests,
            inputs.create_replay_provider(spark, data_dir),
            trading_days,
        )
    return store.table.read()


def fetch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetched bars within each request's date range, with flattened columns and the requested ticker."""
    return fetching.fetched_bars(
        inputs.load_fetch_results(spark, data_dir), "request_id"
    )


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each provider call returned bars, returned no data or failed."""
    return fetching.fetch_outcomes(inputs.load_fetch_results(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ingestion run, with its successful and failed tickers in request order."""
    return fetching.run_summaries(inputs.load_fetch_results(spark, data_dir)).drop(
        "run_ts"
    )


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all requests and return the bars from the landed snapshots."""
    output_dir = new_scratch_folder(spark, "ingest")
    requests = read_table(spark, data_dir, "fetch_requests")
    ingest(
        requests,
        inputs.create_replay_provider(spark, data_dir),
        f"{output_dir}/landing",
        f"{output_dir}/run_log",
    )
    return read_snapshots(spark, f"{output_dir}/landing").select(
        "watchlist_id", "snapshot_date", *BAR_KEY, *VALUES
    )


def run_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new runs to a CSV log of previous runs and return the full log."""
    log_dir = new_scratch_folder(spark, "run_log")
    append_runs(read_table(spark, data_dir, "run_log"), log_dir)
    append_runs(run_summary(spark, data_dir), log_dir)
    return read_run_log(spark, log_dir)


def fetch_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ticker's failures in the run log, in total and since its last successful fetch."""
    return coverage.fetch_reliability(read_table(spark, data_dir, "run_log"))


def universe_range_extract(
    spark: SparkSession, data_dir: str, end_date: date = date(2024, 12, 31)
) -> DataFrame:
    """Return the stored bars covered by any watchlist, up to but excluding ``end_date``."""
    bars = inputs.deliveries(spark, data_dir).select("bar_id", *BAR_KEY, *VALUES)
    return select_universe(bars, read_table(spark, data_dir, "watchlists"), end_date)
