"""Streaming monitors for data quality, outlier returns, request timeouts and provider outages."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    struct,
    substring_index,
    to_date,
    trim,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barmart.functions.measures import rounded_daily_return
from barmart.functions.rules import is_fact_row, outside_band
from barmart.functions.times import floor_timestamp, micros, micros_between
from barmart.operators.gate import profile_measures
from barmart.operators.joins import choose_join_strategy
from barmart.sources.versioned import PartitionLayout, ticker_layout
from barmart.streaming.sinks import (
    create_output,
    append_deduplicated,
    merge_into,
    read_output,
    upsert_into,
)

MONITOR_WINDOW = timedelta(minutes=15)
REPLY_TIMEOUT = timedelta(minutes=5)
OUTAGE_GAP = timedelta(seconds=60)

_ALERT_SCHEMA = (
    "bar_id bigint, ticker string, date date, daily_return double, direction string, is_listed boolean, "
    "company_name string, sector string"
)


def start_quality_monitor(
    deliveries: DataFrame,
    home: str,
    interval: str | None = None,
    window: timedelta = MONITOR_WINDOW,
) -> StreamingQuery:
    """Maintain quality gate metrics per ingestion-time ``window``. Failures are reported without stopping the query."""
    windowed_df = deliveries.withColumn(
        "window_start", floor_timestamp("ingestion_timestamp", window)
    )
    profiles_df = windowed_df.groupBy("window_start").agg(*profile_measures())
    create_output(
        deliveries.sparkSession,
        home,
        PartitionLayout("window_start"),
        profiles_df.schema,
    )
    return upsert_into(profiles_df, home, interval, "window_start")


def start_return_alerts(
    listings: DataFrame, deliveries: DataFrame, home: str, interval: str | None = None
) -> StreamingQuery:
    """Append one alert per ``bar_id`` outside the return band, enriched with company data from static ``listings``."""
    companies_df = listings.select(
        "ticker", struct("company_name", "sector").alias("company")
    )
    join = choose_join_strategy(companies_df)

    def build_alerts(df: DataFrame) -> DataFrame:
        return join(df, companies_df, "ticker", "left").select(
            *df.columns,
            when(col("daily_return") > 0, "up").otherwise("down").alias("direction"),
            col("company").isNotNull().alias("is_listed"),
            "company.*",
        )

    outliers_df = (
        deliveries.filter(is_fact_row())
        .select(
            "bar_id", "ticker", "date", rounded_daily_return().alias("daily_return")
        )
        .filter(outside_band(col("daily_return")))
    )
    create_output(
        deliveries.sparkSession,
        home,
        ticker_layout(),
        StructType.fromDDL(_ALERT_SCHEMA),
    )
    return append_deduplicated(
        outliers_df, home, interval, "bar_id", lambda new_df, _: build_alerts(new_df)
    )


def start_timeout_watch(
    requests: DataFrame,
    replies: DataFrame,
    home: str,
    interval: str | None = None,
    timeout: timedelta = REPLY_TIMEOUT,
) -> StreamingQuery:
    """Track each request's ``status``: ``timeout`` until an on-time reply is seen, then ``answered`` or ``error``.

    A stream-stream outer join reports a missing reply only after the watermark passes, and then drops that reply
    if it is read late. Instead, both streams are merged into the output table, where a status can be updated.
    Requests are partitioned by day, and a reply is stored under every day on which a request within ``timeout`` could
    have been sent. A batch therefore reads and writes only its own days, and the stream keeps no other state.
    """
    request_days = sequence(
        to_date(col("received_at") - timeout), to_date("received_at")
    )
    failed = col("error_text").isNotNull().alias("failed")
    request_events_df = requests.select(
        to_date("requested_at").alias("day"), "request_id", "ticker", "requested_at"
    )
    reply_events_df = replies.select(
        explode(request_days).alias("day"), "request_id", "received_at", failed
    )
    events_df = request_events_df.unionByName(reply_events_df, allowMissingColumns=True)
    latency = micros_between(col("requested_at"), col("received_at"))
    within_timeout = latency.between(0, micros(timeout))
    status = (
        when(within_timeout & col("failed"), "error")
        .when(within_timeout, "answered")
        .otherwise("timeout")
    )

    def compute_outcomes(df: DataFrame) -> DataFrame:
        aggregations = [
            F.max(name).alias(name)
            for name in ("ticker", "requested_at", "received_at", "failed")
        ]
        correlated_df = df.groupBy("day", "request_id").agg(*aggregations)
        return correlated_df.withColumns(
            {"status": status, "latency_us": when(within_timeout, latency)}
        )

    def merge(stored_df: DataFrame, batch_df: DataFrame, _) -> DataFrame:
        return compute_outcomes(stored_df.select(*batch_df.columns).union(batch_df))

    create_output(
        requests.sparkSession,
        home,
        PartitionLayout("day", "day", "request_id"),
        compute_outcomes(events_df).schema,
    )
    return merge_into(events_df, home, interval, merge)


def read_call_outcomes(spark: SparkSession, home: str) -> DataFrame:
    """Read the request outcomes from ``start_timeout_watch``, excluding replies with no matching request yet."""
    requests_df = read_output(spark, home).filter(col("requested_at").isNotNull())
    return requests_df.select("request_id", "ticker", "status", "latency_us")


def start_outage_watch(
    replies: DataFrame,
    home: str,
    interval: str | None = None,
    gap: timedelta = OUTAGE_GAP,
) -> StreamingQuery:
    """Sessionize errors into incidents: consecutive errors of the same kind at most ``gap`` apart.

    Each new error starts as its own incident and is merged with adjacent ones, so a late-arriving error can
    combine two stored incidents. Stored incidents are split at midnight so that a batch reads and writes only its
    own days; ``read_incidents`` merges the segments.
    """
    errors_df = replies.filter(col("error_text").isNotNull()).select(
        trim(substring_index("error_text", ":", 1)).alias("error_kind"),
        col("received_at").alias("started_at"),
        col("received_at").alias("ended_at"),
        lit(1).cast("bigint").alias("errors"),
    )

    def merge(stored_df: DataFrame, batch_df: DataFrame, _) -> DataFrame:
        combined_df = stored_df.unionByName(batch_df).withColumn(
            "day", to_date("started_at")
        )
        return merge_incidents(combined_df, gap, "day").drop("day")

    create_output(
        replies.sparkSession,
        home,
        PartitionLayout("started_at", "day", "error_kind"),
        errors_df.schema,
    )
    return merge_into(errors_df, home, interval, merge)


def read_incidents(
    spark: SparkSession, home: str, gap: timedelta = OUTAGE_GAP
) -> DataFrame:
    """Read complete incidents from ``start_outage_watch``. Only segments within ``gap`` of midnight are shuffled."""
    segments_df = read_output(spark, home)
    within_day = to_date(col("started_at") - gap).eqNullSafe(
        to_date(col("ended_at") + gap)
    )
    return segments_df.filter(within_day).unionByName(
        merge_incidents(segments_df.filter(~within_day), gap)
    )


def merge_incidents(
    incidents_df: DataFrame, gap: timedelta, *extra_keys: str
) -> DataFrame:
    """Merge incidents that overlap or are at most ``gap`` apart, grouped by error kind and ``extra_keys``.

    Incidents that start in the same time bucket of length ``gap`` always merge. Pre-aggregating them before the
    shuffle leaves at most one row per group and bucket, regardless of the number of errors.
    """
    aggregations = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("errors").alias("errors"),
    ]
    keys = ("error_kind", *extra_keys)
    bucketed_df = (
        incidents_df.withColumn("slot", floor_timestamp("started_at", gap))
        .groupBy(*keys, "slot")
        .agg(*aggregations)
    )
    window_spec = Window.partitionBy(*keys).orderBy("slot")
    previous_max_end = F.max("ended_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = micros_between(previous_max_end, col("started_at")) <= micros(gap)
    flagged_df = bucketed_df.withColumn("opens", when(within_gap, 0).otherwise(1))
    sessionized_df = flagged_df.withColumn("incident", F.sum("opens").over(window_spec))
    return sessionized_df.groupBy(*keys, "incident").agg(*aggregations).drop("incident")
