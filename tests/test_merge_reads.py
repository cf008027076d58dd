"""Tests that merges limit scans of stored and incoming rows, avoid task skew, and match the reference SQL on edge cases."""

from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from barmart.jobs.incremental import IncrementalSummary
from barmart.jobs.merge import upsert_deliveries
from barmart.operators.bars import get_latest_deliveries
from barmart.plans.catalog import all_queries
from barmart.plans.statements import get_sql_statement
from barmart.sources.versioned import PARTITION_BYTES, VersionedTable, ticker_layout
from barmart.streaming import marts, quotes
from barmart.streaming.sinks import read_output
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.tables import (
    make_bar,
    make_bars_from_closes,
    day,
    make_table_df,
    write_tables,
)
from tests.test_large_tables import with_read_counter, get_max_partition_rows
from tests.test_streaming import StreamingJobHarness, hours_after_load

TICKERS = [f"T{i}" for i in range(300)]


@pytest.fixture
def stored_reads(spark, monkeypatch):
    """Return accumulators that count the rows read from each table, keyed by table directory name."""
    rows_read = defaultdict(lambda: spark.sparkContext.accumulator(0))
    original_read = VersionedTable.read

    def read_with_counter(table, *partitions):
        return with_read_counter(
            original_read(table, *partitions), rows_read[Path(table.path).name]
        )

    monkeypatch.setattr(VersionedTable, "read", read_with_counter)
    return rows_read


def session(offset, **overrides):
    """Return one bar per ticker for the given day offset."""
    return [make_bar(ticker, day(offset), **overrides) for ticker in TICKERS]


def test_stored_weekly_bars_are_not_scanned_for_sampling(spark, tmp_path, stored_reads):
    harness = StreamingJobHarness(
        spark, tmp_path, quotes.start_weekly_bars, "daily_bars"
    )
    harness.deliver(session(0))
    harness.deliver(session(1))
    assert stored_reads["table"].value <= 3 * len(TICKERS)
    assert collect_sorted_rows(
        quotes.read_weekly_bars(spark, harness.home), "bar_count"
    ) == [(2,)] * len(TICKERS)


@pytest.mark.parametrize("probed_bytes", [0, 2**30])
@pytest.mark.parametrize("start", [marts.start_fact_upsert, quotes.start_weekly_bars])
def test_stored_rows_are_read_once_to_compare_and_once_to_merge(
    spark, tmp_path, stored_reads, monkeypatch, start, probed_bytes
):
    monkeypatch.setattr("barmart.sources.versioned._PROBED_BYTES", probed_bytes)
    harness = StreamingJobHarness(spark, tmp_path, start, "daily_bars")
    harness.deliver(session(0))
    harness.deliver(session(1))
    assert stored_reads["table"].value == 2 * len(TICKERS)


@pytest.mark.parametrize("start", [marts.start_fact_upsert, quotes.start_weekly_bars])
def test_correction_among_duplicate_and_stale_rows_rewrites_only_its_partition(
    spark, tmp_path, monkeypatch, start
):
    monkeypatch.setattr("barmart.sources.versioned._PROBED_BYTES", 0)
    harness = StreamingJobHarness(spark, tmp_path, start, "daily_bars")
    history = [*session(0), *session(40), make_bar("AAA", at=None)]
    harness.deliver(history)
    files_before = harness.stored_files()
    harness.deliver(
        [
            *history,
            *session(0, close=1.0, at=hours_after_load(-1)),
            make_bar("T7", day(40), close=7.0),
        ]
    )
    (new_file,) = harness.stored_files() - files_before
    stored_df = read_output(spark, harness.home)
    assert new_file.parent.name == "part=2024-02_0" and collect_sorted_rows(
        stored_df.filter("close != 10"), "ticker"
    ) == [("T7",)]
    assert not [
        name
        for name in [*stored_df.columns, *pq.read_schema(new_file).names]
        if name.startswith("_")
    ]


@pytest.mark.parametrize("partition_bytes", [PARTITION_BYTES, 2_000])
def test_each_load_is_read_once_and_not_left_cached(spark, tmp_path, partition_bytes):
    summary = IncrementalSummary(spark, str(tmp_path), partition_bytes)
    rows_read = spark.sparkContext.accumulator(0)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    for i in range(2):
        summary.apply(
            str(i),
            with_read_counter(
                make_table_df(spark, "daily_bars", session(i)), rows_read
            ),
        )
    assert rows_read.value == 2 * len(TICKERS)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
    assert collect_sorted_rows(summary.read(), "total_trading_days") == [(2,)] * len(
        TICKERS
    )


def test_totals_of_fully_recomputed_month_are_read_only_for_comparison(
    spark, tmp_path, stored_reads
):
    summary = IncrementalSummary(spark, str(tmp_path))
    summary.apply("first", make_table_df(spark, "daily_bars", session(0)))
    rows_read_before = stored_reads["totals"].value
    summary.apply("second", make_table_df(spark, "daily_bars", session(1)))
    # One scan compares the old totals, and another aggregates the new totals for the summary.
    assert stored_reads["totals"].value - rows_read_before == 2 * len(TICKERS)


def test_correction_in_one_bucket_preserves_other_bucket_totals(spark, tmp_path):
    summary = IncrementalSummary(spark, str(tmp_path), partition_bytes=8_000)
    summary.apply(
        "first",
        make_table_df(
            spark,
            "daily_bars",
            [record for offset in range(20) for record in session(offset)],
        ),
    )
    assert VersionedTable(spark, f"{tmp_path}/bars").layout.partly_covered(
        ["2024-01_0", "2024-02_0"]
    ) == ["2024-01"]
    summary.apply(
        "second", make_table_df(spark, "daily_bars", [make_bar("T7", close=17.0)])
    )
    highs = collect_sorted_rows(summary.read(), "ticker", "all_time_high")
    assert highs == sorted((dict.fromkeys(TICKERS, 10.0) | {"T7": 17.0}).items())


def test_merge_bounds_partition_size_despite_skewed_month_and_hot_key(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("barmart.session._MOST_TASK_ROWS", 200)
    table = VersionedTable(spark, str(tmp_path), ticker_layout())
    table.overwrite(
        make_table_df(spark, "daily_bars", session(0) + [make_bar(on=day(40))])
    )
    january_bars = [
        record
        for ticker in TICKERS
        for record in make_bars_from_closes(ticker, range(1, 6))
    ]
    incoming_df = make_table_df(
        spark,
        "daily_bars",
        january_bars + [make_bar(on=day(40))] * 700 + [make_bar(on=day(70))],
    )
    incoming_counts = table.partitions_of(incoming_df)
    assert incoming_counts == {"2024-01_0": 1_500, "2024-02_0": 700, "2024-03_0": 1}

    merged_df = upsert_deliveries(
        table.read(), incoming_df, table.layout, table.expected_bars(incoming_counts)
    )
    assert merged_df.count() == 1_502 and get_max_partition_rows(merged_df) <= 300


@pytest.mark.parametrize(
    "expected",
    [None, {}, {"2024-01_1": 1}, {"2024-01_0": 9, "2024-02_0": 50_000, "other": 3}],
)
def test_wrong_or_missing_row_estimates_do_not_affect_merge_result(
    spark, tmp_path, expected
):
    table = VersionedTable(spark, str(tmp_path), ticker_layout(partition_bytes=3_000))
    table.overwrite(
        make_table_df(
            spark, "daily_bars", [*session(0), make_bar(None), make_bar(on=None)]
        )
    )
    incoming_df = make_table_df(
        spark,
        "daily_bars",
        [*session(0, close=9.0), *session(40), make_bar(None), make_bar(on=None)] * 2,
    )
    merged_df = upsert_deliveries(table.read(), incoming_df, table.layout, expected)
    assert "2024-01" in table.layout.buckets
    assert_same_rows(
        merged_df.select(*incoming_df.columns),
        get_latest_deliveries(table.read().union(incoming_df)),
        tolerance=0,
    )


@pytest.mark.parametrize("name", ["stream_weekly_bars", "stream_fact_upsert"])
def test_null_keys_duplicates_and_empty_loads_match_reference_sql(
    spark, tmp_path, name
):
    december_ts = datetime(2024, 12, 2)
    records = [
        make_bar(None),
        make_bar(on=None),
        make_bar(""),
        make_bar(" AAA"),
        make_bar(open=None, high=None, low=None),
        make_bar(on=day(40)),
    ] * 3
    records += [
        make_bar(close=None, at=december_ts),
        make_bar("", close=12.0, at=december_ts),
        make_bar(on=day(40), open=0.0),
    ]
    data_dir = write_tables(tmp_path, daily_bars=records)
    assert_same_rows(
        all_queries()[name](spark, data_dir), run_sql(data_dir, get_sql_statement(name))
    )
