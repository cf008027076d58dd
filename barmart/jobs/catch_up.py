"""Fill gaps in stored bars by fetching only the missing trading sessions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    to_date,
    when,
)
from pyspark.sql.types import StructType

from barmart.functions.rules import has_negative_price, is_inverted, has_valid_price
from barmart.operators.fetching import fetched_bars, only_missing_sessions
from barmart.operators.ranking import latest_per_key
from barmart.schemas import BAR_KEY, VALUES
from barmart.scratch import materialize, release
from barmart.sources.providers import Provider
from barmart.sources.versioned import VersionedTable, ticker_layout

_SCHEMA = ", ".join(
    [
        "ticker string",
        "date date",
        *[f"{name} double" for name in VALUES],
        "fetched_on date",
    ]
)


class CompleteBars:
    """An append-only table at ``path`` with one bar per ticker and date, each with its ``fetched_on`` date."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, ticker_layout())

    def start_from(self, bars: DataFrame) -> None:
        """Overwrite the table with ``bars``, which must have one row per ticker and date."""
        self.table.overwrite(_with_fetch_date(bars, None))

    def catch_up(
        self,
        run_date: date,
        requests: DataFrame,
        provider: Provider,
        sessions: DataFrame,
    ) -> dict:
        """Run the ``requests`` for ``run_date``, limiting each to its ticker's missing trading ``sessions``.

        Requests with no missing sessions are skipped, and a failed request does not affect the others. A fetched bar
        is rejected unless it has a positive close and volume and passes the price checks. The run date's latest valid
        record for each bar is appended. The append is atomic, so a date can safely be rerun.
        """
        self.table.create(StructType.fromDDL(_SCHEMA))
        due_requests = requests.filter(to_date("run_ts") == run_date)
        responses = materialize(
            provider(only_missing_sessions(due_requests, self.table.read(), sessions))
        )
        sent_count, failed_count = responses.select(
            count("*"), count("error_text")
        ).first()

        order_by = ("run_ts", "request_id", "position")
        fetched = fetched_bars(responses, *order_by, "missing").filter(
            array_contains("missing", col("date"))
        )
        is_valid = (
            when(has_negative_price() | is_inverted(), False)
            .when(has_valid_price(), True)
            .otherwise(False)
        )
        valid_bar_key = when(is_valid, struct(*BAR_KEY))
        added_count, rejected_count = fetched.select(
            count_distinct(valid_bar_key), count_if(~is_valid)
        ).first()
        if added_count:
            self.table.append(
                _with_fetch_date(
                    latest_per_key(fetched.filter(is_valid), BAR_KEY, order_by),
                    run_date,
                )
            )
        release(responses)
        return {
            "run_date": run_date,
            "requests_skipped": due_requests.count() - sent_count,
            "requests_failed": failed_count,
            "bars_added": added_count,
            "bars_rejected": rejected_count,
        }


def _with_fetch_date(bars: DataFrame, fetch_date: date | None) -> DataFrame:
    return bars.select(
        *BAR_KEY, *VALUES, lit(fetch_date).cast("date").alias("fetched_on")
    )
