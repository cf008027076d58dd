"""Input table loaders shared by most queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from barmart.functions.rules import is_fact_row
from barmart.operators.bars import (
    facts_to_deliveries,
    get_current_bars,
    enrich,
    normalize,
)
from barmart.operators.fetching import read_replies
from barmart.operators.marts import build_facts
from barmart.scratch import new_scratch_folder, unique_name
from barmart.sources.providers import Provider, recorded_provider
from barmart.sources.tables import read_table
from barmart.sources.versioned import VersionedTable
from barmart.sources.warehouse import FACT_TABLE, Warehouse


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all bars as delivered to the warehouse, including reloads and corrections.

    If ``data_dir`` points to a warehouse built by this library, the bars are read from its fact table.
    """
    fact_table = VersionedTable(spark, f"{data_dir}/{FACT_TABLE}")
    return (
        facts_to_deliveries(fact_table.read())
        if fact_table.exists()
        else read_table(spark, data_dir, "daily_bars")
    )


def load_valid_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries that qualify for the fact table, including their ``bar_id``."""
    return deliveries(spark, data_dir).filter(is_fact_row())


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table rows from the deliveries."""
    return build_facts(enrich(deliveries(spark, data_dir)))


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current bar for each ticker and date."""
    return get_current_bars(deliveries(spark, data_dir))


def load_typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed snapshot lines and parse them into typed columns."""
    return normalize(read_table(spark, data_dir, "raw_bars"))


def create_replay_provider(spark: SparkSession, data_dir: str) -> Provider:
    """Create a provider that replays recorded responses."""
    return recorded_provider(read_table(spark, data_dir, "provider_replies"))


def load_fetch_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each request with its status and fetched bars."""
    return read_replies(
        create_replay_provider(spark, data_dir)(
            read_table(spark, data_dir, "fetch_requests")
        )
    )


def load_run_dates(spark: SparkSession, data_dir: str) -> list[date]:
    """Return the distinct run dates of the fetch requests in ascending order."""
    run_dates = (
        read_table(spark, data_dir, "fetch_requests")
        .select(to_date("run_ts"))
        .dropna()
        .distinct()
    )
    return sorted(run_date for (run_date,) in run_dates.collect())


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse with a unique namespace in the scratch space."""
    return Warehouse(
        spark, unique_name("barmart"), new_scratch_folder(spark, "warehouse")
    )
