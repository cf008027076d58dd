"""Scalability tests: small files are read once in batches, stored rows are shuffled once, and task sizes stay bounded."""

from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id, when

from barmart.analytics.indicators import rolling_highs_and_lows
from barmart.jobs.incremental import IncrementalSummary
from barmart.jobs.upkeep import compact
from barmart.operators.history import closes_as_known
from barmart.operators.marts import sort_facts
from barmart.scratch import unique_name
from barmart.session import scoped_settings
from barmart.sources.bar_store import read_store, write_store
from barmart.sources.files import write_partitioned
from barmart.sources.versioned import VersionedTable, ticker_layout
from barmart.streaming import marts, monitors, quotes
from barmart.streaming.replay import replay
from barmart.streaming.sinks import read_output
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.odd_tables import EDGE_CASE_TICKERS
from tests.tables import (
    make_bar,
    make_bars_from_closes,
    day,
    make_table_df,
    write_tables,
)

ROWS_PER_TASK = 100


@pytest.fixture
def market(spark):
    """Return five daily bars for each of 300 tickers."""
    return make_table_df(
        spark,
        "daily_bars",
        [
            record
            for i in range(300)
            for record in make_bars_from_closes(f"T{i}", [10] * 5)
        ],
    )


@pytest.fixture
def tiny_tasks(monkeypatch):
    monkeypatch.setattr("barmart.session._MOST_TASK_ROWS", ROWS_PER_TASK)


@pytest.fixture
def write_plans(spark, monkeypatch):
    """Capture the physical plan of each Parquet write by output path, using the Spark config active at write time."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        query = "SELECT * FROM {written}"
        if "delivery" in writer._df.columns:
            table_name = unique_name("dealt")
            spark.sql(
                f"CREATE TABLE {table_name} ({writer._df.schema.toDDL()}) USING parquet PARTITIONED BY (delivery)"
            )
            query = f"INSERT INTO {table_name} {query}"
        plans[path] = writer._df.sparkSession.sql(
            f"EXPLAIN {query}", written=writer._df
        ).first()[0]
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def with_read_counter(df, rows_read):
    """Wrap ``df`` so each evaluation adds the number of rows computed to the ``rows_read`` accumulator."""

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def get_max_partition_rows(df):
    return max(
        row_count for _, row_count in df.groupBy(spark_partition_id()).count().collect()
    )


def count_stored_row_shuffles(plans, table_name):
    last_plan = [
        plan for path, plan in plans.items() if Path(path).parent.name == table_name
    ][-1]
    return last_plan[: last_plan.index("Union")].count("Exchange")


def has_sort_on_repartition(plans):
    (plan,) = [
        plan for path, plan in plans.items() if Path(path).parent.name == "waiting"
    ]
    assert "WriteFiles" in plan
    return "Sort" in plan


def replay_daily_bars(spark, data_dir, start_query, records):
    return replay(
        spark,
        write_tables(data_dir, daily_bars=records),
        ["daily_bars"],
        start_query,
        deliveries=2,
    )


def test_rolling_highs_and_lows_have_bounded_partition_size(market, tiny_tasks):
    assert get_max_partition_rows(rolling_highs_and_lows(market)) <= 1.5 * ROWS_PER_TASK


def test_stored_weekly_bars_are_shuffled_once_per_batch(spark, tmp_path, write_plans):
    job_dir = replay_daily_bars(
        spark,
        tmp_path,
        quotes.start_weekly_bars,
        make_bars_from_closes("AAA", range(1, 21)),
    )
    assert count_stored_row_shuffles(write_plans, "table") == 1
    assert collect_sorted_rows(
        quotes.read_weekly_bars(spark, job_dir), "bar_count"
    ) == [(6,), (7,), (7,)]


def test_full_comparison_skips_partitions_known_to_have_changed(
    spark, tmp_path, market, monkeypatch
):
    monkeypatch.setattr("barmart.sources.versioned._PROBED_BYTES", 0)
    table = VersionedTable(spark, str(tmp_path), ticker_layout())
    row_counts = []
    table.overwrite(
        market.union(
            make_table_df(
                spark, "daily_bars", [make_bar(on=day(40)), make_bar(on=day(70))]
            )
        )
    )
    dirs_before = set(table.folders())

    def update_closes(stored_df):
        row_counts.append(stored_df.count())
        return stored_df.withColumn(
            "close", when(col("date") < day(70), 7.0).otherwise(col("close"))
        )

    table.revise(table.partitions_of(table.read()), update_closes)
    assert sum(row_counts) < 1_700 and table.read().filter("close = 7").count() == 1_501
    assert [
        Path(partition_dir).name for partition_dir in dirs_before & set(table.folders())
    ] == ["part=2024-03_0"]


@pytest.mark.parametrize("rows_per_file", [500, 5_000])
def test_compaction_reads_source_once(spark, tmp_path, market, rows_per_file):
    rows_read = spark.sparkContext.accumulator(0)
    assert (
        compact(with_read_counter(market, rows_read), str(tmp_path), rows_per_file)
        == rows_read.value
        == 1_500
    )


def test_write_store_matches_spark_partition_directories(spark, tmp_path, monkeypatch):
    bars_df = make_table_df(
        spark,
        "daily_bars",
        [
            make_bar(ticker)
            for ticker in [None, *EDGE_CASE_TICKERS, "^A{#'?\\}", *["HOT"] * 250]
        ],
    )
    write_partitioned(
        bars_df.withColumnRenamed("ticker", "Ticker"), f"{tmp_path}/plain", "Ticker"
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda *_: pytest.fail("Folders were committed one by one."),
    )
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        write_store(bars_df, f"{tmp_path}/store")
    spark_dirs, store_dirs = (
        {path.name for path in (tmp_path / name).rglob("Ticker=*")}
        for name in ("plain", "store")
    )
    assert store_dirs == spark_dirs
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("store/*/Ticker=HOT/*")
        )
        == 250
    )
    stored_df = read_store(spark, f"{tmp_path}/store").select(*bars_df.columns)
    assert_same_rows(stored_df, bars_df.replace("", None, "ticker"), tolerance=0)


def test_stored_facts_are_shuffled_once_per_batch(spark, tmp_path, write_plans):
    job_dir = replay_daily_bars(
        spark,
        tmp_path,
        marts.start_fact_upsert,
        make_bars_from_closes("AAA", range(1, 21)) * 2,
    )
    assert count_stored_row_shuffles(write_plans, "table") == 1
    assert marts.read_facts(spark, job_dir).count() == 20


def test_stored_bars_are_shuffled_once_per_load(spark, tmp_path, write_plans):
    summary = IncrementalSummary(spark, str(tmp_path))
    for close in (12.0, 11.0):
        summary.apply(
            str(close), make_table_df(spark, "daily_bars", [make_bar(close=close)])
        )
    assert count_stored_row_shuffles(write_plans, "bars") == 1
    assert collect_sorted_rows(summary.read(), "all_time_high") == [(11.0,)]


def test_point_in_time_closes_have_bounded_partition_size(market, tiny_tasks):
    closes_df = closes_as_known(market, date(2024, 2, 1), date(2024, 2, 1))
    assert (
        closes_df.count() == 300
        and 5 * get_max_partition_rows(closes_df) <= 2 * ROWS_PER_TASK
    )


def test_sorted_facts_have_bounded_partition_size(market, tiny_tasks):
    sorted_df = sort_facts(market)
    assert get_max_partition_rows(sorted_df) <= 2 * ROWS_PER_TASK
    assert [(row.ticker, row.date) for row in sorted_df.collect()] == sorted(
        collect_sorted_rows(market, "ticker", "date")
    )


def test_quote_replay_partitions_by_delivery_without_sorting(
    spark, tmp_path, write_plans
):
    job_dir = replay_daily_bars(
        spark,
        tmp_path,
        quotes.start_quote_board,
        make_bars_from_closes("AAA", range(1, 26)),
    )
    assert not has_sort_on_repartition(write_plans)
    assert collect_sorted_rows(
        quotes.read_quote_board(spark, job_dir), "last_close", "sma_20"
    ) == [(25.0, 15.5)]


def test_alert_replay_does_not_sort_non_alerting_bars(spark, tmp_path, write_plans):
    start_query = partial(
        monitors.start_return_alerts, make_table_df(spark, "listings", [])
    )
    job_dir = replay_daily_bars(
        spark, tmp_path, start_query, [make_bar(close=16.0, bar_id=0), make_bar()] * 10
    )
    assert not has_sort_on_repartition(write_plans)
    assert collect_sorted_rows(read_output(spark, job_dir), "bar_id") == [(0,)]
