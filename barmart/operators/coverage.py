"""Data coverage checks: missing sessions, freshness and fetch reliability."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_prepend,
    array_remove,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    date_add,
    datediff,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sort_array,
    split,
    weekday,
    when,
)

from barmart.functions.parsing import parse_timestamp
from barmart.operators.joins import lookup_join
from barmart.scratch import materialize

_FRIDAY = 4


def find_missing_sessions(
    facts: DataFrame, listings: DataFrame, sessions: DataFrame, start: date, end: date
) -> DataFrame:
    """Find ranges of consecutive sessions in ``[start, end)`` for which a listed ticker has no bar.

    Each gap is a date range to backfill, with an exclusive end. Gaps are derived from the indices of the
    sessions that are present, which avoids a cross join of tickers with the calendar.
    """
    calendar = _build_session_array(sessions)
    session_indices = calendar.select(
        posexplode("sessions").alias("session_no", "date")
    )
    indexed_facts = lookup_join(facts, session_indices, "date")
    present_sessions = indexed_facts.groupBy("ticker").agg(
        collect_set("session_no").alias("present")
    )

    def count_sessions_before(day: Column) -> Column:
        return array_size(F.filter("calendar", lambda session: session < day))

    expected_ranges = listings.withColumn("calendar", calendar.scalar()).select(
        "ticker",
        count_sessions_before(greatest("listed_on", lit(start))).alias("first_no"),
        count_sessions_before(least("delisted_on", lit(end))).alias("end_no"),
    )
    present_in_range = F.filter(
        "present", lambda index: (index >= col("first_no")) & (index < col("end_no"))
    )
    tickers = expected_ranges.join(present_sessions, "ticker", "left")
    tickers = tickers.withColumn(
        "present", coalesce(sort_array(present_in_range), array())
    )
    adjacent_pairs = arrays_zip(
        array_prepend("present", col("first_no") - 1).alias("before"),
        array_append("present", col("end_no")).alias("after"),
    )
    gaps = tickers.select("ticker", inline(adjacent_pairs)).filter(
        col("after") - col("before") > 1
    )
    return gaps.withColumn("calendar", calendar.scalar()).select(
        "ticker",
        get("calendar", col("before") + 1).alias("start_date"),
        date_add(get("calendar", col("after") - 1), 1).alias("end_date"),
        (col("after") - col("before") - 1).cast("bigint").alias("sessions"),
    )


def compute_freshness(
    facts: DataFrame, listings: DataFrame, sessions: DataFrame, as_of: date
) -> DataFrame:
    """Report the session lag and late-arriving bars for each ticker still listed on ``as_of``.

    A bar is due on the first weekday after its date. Lateness is based on its first load only.
    """
    first_loads = (
        facts.filter(col("date") <= as_of)
        .groupBy("ticker", "date")
        .agg(datediff(F.min("ingestion_timestamp").cast("date"), "date").alias("delay"))
    )
    allowed_delay = when(weekday("date") >= _FRIDAY, 7 - weekday("date")).otherwise(1)
    load_stats = first_loads.groupBy("ticker").agg(
        F.max("date").alias("last_date"),
        count_if(col("delay") > allowed_delay).alias("late_days"),
        F.max("delay").alias("max_delay_days"),
    )
    active_tickers = listings.filter(
        col("delisted_on").isNull() | (col("delisted_on") > as_of)
    ).select("ticker")
    tickers = active_tickers.join(load_stats, "ticker", "left")
    tickers = tickers.withColumn(
        "calendar", _build_session_array(sessions.filter(col("date") <= as_of)).scalar()
    )
    session_lag = array_size(
        F.filter("calendar", lambda session: session > col("last_date"))
    )
    report = tickers.select(
        "ticker",
        "last_date",
        when(col("last_date").isNotNull(), session_lag)
        .cast("bigint")
        .alias("sessions_behind"),
        coalesce("late_days", lit(0)).alias("late_days"),
        "max_delay_days",
    )
    status = when(col("sessions_behind") == 0, "fresh").when(
        col("sessions_behind") > 0, "stale"
    )
    return report.withColumn("status", status.otherwise("missing"))


def fetch_reliability(run_log: DataFrame) -> DataFrame:
    """Count runs, total failures and failures since the last success for each ticker in the run log.

    Duplicate log rows count once, and rows without a parseable timestamp are dropped.
    """

    def parse_tickers(column: str) -> Column:
        return array_distinct(array_remove(split(coalesce(column, lit("")), ","), ""))

    runs = run_log.distinct().select(
        parse_timestamp(col("run_timestamp")).alias("run_time"),
        parse_tickers("successful_tickers").alias("successes"),
        parse_tickers("failed_tickers").alias("failures"),
    )
    runs = runs.filter(col("run_time").isNotNull()).withColumn(
        "success_count", array_size("successes")
    )
    all_tickers = concat("successes", array_except("failures", "successes"))
    attempts = runs.select(
        "run_time", "success_count", posexplode(all_tickers).alias("position", "ticker")
    )
    is_failure = col("position") >= col("success_count")

    totals = materialize(
        attempts.groupBy("ticker").agg(
            count("*").alias("runs"),
            count_if(is_failure).alias("failures"),
            (count_if(is_failure) / count("*")).alias("failure_rate"),
            F.max(when(~is_failure, col("run_time"))).alias("last_success"),
        )
    )
    failures = lookup_join(
        attempts.filter(is_failure), totals.select("ticker", "last_success"), "ticker"
    )
    recent_failures = failures.filter(
        col("last_success").isNull() | (col("run_time") > col("last_success"))
    )
    consecutive_failures = recent_failures.groupBy("ticker").agg(
        count("*").alias("failures_since")
    )
    return totals.join(consecutive_failures, "ticker", "left").fillna(
        0, ["failures_since"]
    )


def _build_session_array(sessions: DataFrame) -> DataFrame:
    """Aggregate the trading calendar into one sorted array, which grows by about 250 dates a year."""
    return sessions.agg(sort_array(collect_set("date")).alias("sessions"))
