"""Data quality gates, checks and audits for the bars in the warehouse."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barmart.analytics import anomalies, market
from barmart.functions.rules import RETURN_BAND, is_inverted
from barmart.jobs.load import load_raw
from barmart.jobs.marts import (
    ChecksFailed,
    build_marts,
    check_marts,
    standard_checks,
    withdraw_offenders,
)
from barmart.jobs.process import publish_gated
from barmart.jobs.quarantine import quarantine_bars
from barmart.jobs.stages import StagedRun
from barmart.operators import audits, checks, coverage, gate, history, marts
from barmart.operators.bars import enrich
from barmart.plans import inputs
from barmart.schemas import BAR_COLUMNS
from barmart.scratch import new_scratch_folder
from barmart.session import create_small_dataframe
from barmart.sources.tables import read_table
from barmart.sources.versioned import VersionedTable, publish
from barmart.sources.warehouse import FACT_TABLE, SUMMARY_TABLE

# Standard checks that can fail on bad input data; the marts satisfy the others by construction.
_DATA_CHECKS = (
    "fact_ticker_not_null",
    "fact_ticker_accepted",
    "fact_high_gte_low",
    "fact_return_range",
    "summary_ticker_not_null",
)


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row profile of all deliveries: row count, nulls per column, violations and gate result."""
    return gate.profile(inputs.deliveries(spark, data_dir))


def gate_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries that fail the quality gate due to a negative price or a high below the low."""
    return gate.gate_violations(inputs.deliveries(spark, data_dir))


def gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to publish raw bars, then daily bars, to one table through the quality gate and report both attempts."""
    target = VersionedTable(spark, new_scratch_folder(spark, "gated"))
    sources = {
        "raw_bars": inputs.load_typed_lines(spark, data_dir),
        "daily_bars": inputs.deliveries(spark, data_dir),
    }
    attempts = []
    for source_name, bars in sources.items():
        try:
            report = publish_gated(bars.select(*BAR_COLUMNS), target)
        except gate.GateFailed as error:
            report = error.report
        stored_rows = target.read().count() if target.exists() else 0
        attempts.append({"delivery": source_name, **report, "stored_rows": stored_rows})
    return create_small_dataframe(
        spark, attempts, f"delivery string, {gate.PROFILE_SCHEMA}, stored_rows bigint"
    )


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact and summary tables and return the results of the nine standard checks."""
    warehouse = inputs.create_scratch_warehouse(spark)
    warehouse.publish_table(FACT_TABLE, inputs.facts(spark, data_dir))
    warehouse.publish_table(
        SUMMARY_TABLE, marts.build_ticker_summary(warehouse.table(FACT_TABLE))
    )
    return checks.evaluate(
        standard_checks(read_table(spark, data_dir, "listings")), warehouse.table
    )


def check_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a run's stored check results: initially, after accepting watchlist tickers, and after removing bad rows."""
    warehouse = inputs.create_scratch_warehouse(spark)
    progress_dir = new_scratch_folder(spark, "stages")
    listed_tickers = read_table(spark, data_dir, "listings").select("ticker")
    known_tickers = listed_tickers.union(
        read_table(spark, data_dir, "watchlists").select("ticker")
    ).distinct()

    def run_attempt(attempt: int, accepted_tickers: DataFrame) -> list[dict]:
        stages = {
            "load": lambda: load_raw(
                enrich(inputs.deliveries(spark, data_dir)), warehouse
            ),
            "build": lambda: build_marts(warehouse),
            "check": lambda: check_marts(warehouse, standard_checks(accepted_tickers)),
        }
        with suppress(ChecksFailed):
            StagedRun(spark, progress_dir).resume(stages)
        check_stage = StagedRun(spark, progress_dir).progress()["check"]
        attempt_info = {"call_no": attempt, "stage_state": check_stage["state"]}
        return [
            result | attempt_info
            for result in check_stage["report"]
            if result["check_name"] in _DATA_CHECKS
        ]

    results = run_attempt(1, listed_tickers) + run_attempt(2, known_tickers)
    withdraw_offenders(warehouse, known_tickers)
    schema = "call_no int, check_name string, failures bigint, checked_rows bigint, stage_state string"
    return create_small_dataframe(
        spark, results + run_attempt(3, known_tickers), schema
    )


def fact_check_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full fact rows that have a null ticker, a high below the low, or an out-of-range return."""
    row_checks = [
        checks.not_null("ticker_not_null", FACT_TABLE, "ticker"),
        checks.RowCheck("high_gte_low", FACT_TABLE, is_inverted()),
        checks.in_range(
            "return_range", FACT_TABLE, "daily_return", -RETURN_BAND, RETURN_BAND
        ),
    ]
    return checks.failing_rows(inputs.facts(spark, data_dir), row_checks)


def unaccepted_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unlisted tickers in the fact table, each with its most likely match in the listings."""
    return audits.unaccepted_tickers(
        inputs.facts(spark, data_dir), read_table(spark, data_dir, "listings")
    )


def duplicate_bar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (ticker, date) keys with multiple fact rows and report whether their values match or conflict."""
    return audits.duplicate_keys(inputs.load_valid_deliveries(spark, data_dir))


def quarantine_bad_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split deliveries into clean and quarantine tables and return the rules each quarantined row violates."""
    trading_days = read_table(spark, data_dir, "trading_days")
    _, quarantine = quarantine_bars(
        inputs.deliveries(spark, data_dir),
        trading_days,
        new_scratch_folder(spark, "bars"),
    )
    return quarantine.select("bar_id", "ticker", "date", "reasons")


def bar_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return every version of each bar with its validity interval."""
    return publish(
        history.build_bar_versions(inputs.deliveries(spark, data_dir)),
        new_scratch_folder(spark, "history"),
    )


def closes_as_known(
    spark: SparkSession,
    data_dir: str,
    first_cutoff: date = date(2023, 2, 1),
    last_cutoff: date = date(2025, 1, 1),
) -> DataFrame:
    """Return each ticker's point-in-time last close at the start of each month, alongside its revised value."""
    return history.closes_as_known(
        inputs.deliveries(spark, data_dir), first_cutoff, last_cutoff
    )


def missing_session_requests(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2023, 1, 1),
    end: date = date(2025, 1, 1),
) -> DataFrame:
    """Return date ranges to backfill, covering trading days on which a listed ticker has no valid bar."""
    listings, trading_days = (
        read_table(spark, data_dir, name) for name in ("listings", "trading_days")
    )
    return coverage.find_missing_sessions(
        inputs.facts(spark, data_dir), listings, trading_days, start, end
    )


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 12, 31)
) -> DataFrame:
    """Report each active ticker's lag behind the trading calendar and how often its bars arrived late."""
    listings, trading_days = (
        read_table(spark, data_dir, name) for name in ("listings", "trading_days")
    )
    return coverage.compute_freshness(
        inputs.facts(spark, data_dir), listings, trading_days, as_of
    )


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale prices: five or more consecutive bars with the same close."""
    return anomalies.find_stale_price_runs(inputs.bars(spark, data_dir))


def return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-ticker return outliers, including those that pass the fixed range check."""
    return anomalies.find_return_outliers(inputs.bars(spark, data_dir))


def unexplained_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find large close-to-close jumps that are not explained by a reported split."""
    return anomalies.find_unexplained_jumps(
        inputs.bars(spark, data_dir), read_table(spark, data_dir, "corporate_actions")
    )


def return_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in each sector's intraday return distribution."""
    return market.distribution_drift(
        inputs.bars(spark, data_dir), read_table(spark, data_dir, "listings")
    )


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 25 bars per sector and month to check against a second source."""
    return audits.stratified_sample(
        inputs.load_valid_deliveries(spark, data_dir),
        read_table(spark, data_dir, "listings"),
    )
