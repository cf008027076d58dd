"""Test streaming jobs with late data, duplicate deliveries, crashes and replayed micro-batches."""

import itertools
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from barmart.plans.streams import stream_fetch_timeouts
from barmart.session import scoped_settings
from barmart.sources.tables import stream_table_at
from barmart.sources.versioned import VersionedTable
from barmart.streaming import marts, monitors, quotes
from barmart.streaming.replay import replay
from barmart.streaming.sinks import batch_commit_metadata, read_output
from tests.compare import collect_sorted_rows
from tests.tables import (
    LOAD_TS,
    RUN_TS,
    make_bar,
    make_bars_from_closes,
    day,
    make_table_df,
    make_reply,
    make_request,
    write_table,
    write_tables,
)


class StreamingJobHarness:
    """Write records to a streaming job's source directories and run the job until it has processed them."""

    def __init__(self, spark, base_dir, start, *tables):
        self.spark = spark
        self.folder = base_dir
        self.start = start
        self.tables = tables
        self.home = f"{base_dir}/home"
        self.numbers = itertools.count()

    def deliver(self, *records_per_table):
        for table, records in zip(self.tables, records_per_table, strict=True):
            write_table(
                self.folder / table / f"{next(self.numbers)}.parquet", table, records
            )
        streams = [
            stream_table_at(self.spark, f"{self.folder}/{table}", table)
            for table in self.tables
        ]
        self.start(*streams, self.home).awaitTermination()

    def stored_files(self):
        return set(self.folder.glob("home/table/**/*.parquet"))


def hours_after_load(hours):
    return LOAD_TS + timedelta(hours=hours)


def make_error_replies(*offsets_seconds):
    return [
        make_reply(offset, error="busy: made up", at=RUN_TS + timedelta(seconds=offset))
        for offset in offsets_seconds
    ]


def test_cancelled_bar_stays_deleted_until_newer_row_arrives(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, marts.start_fact_upsert, "daily_bars"
    )
    for bar, expected in [
        (make_bar(close=1.0), [(1.0,)]),
        (make_bar(volume=0.0, at=hours_after_load(2)), []),
        (make_bar(close=2.0, at=hours_after_load(1)), []),
        (make_bar(close=3.0, at=hours_after_load(3)), [(3.0,)]),
    ]:
        harness.deliver([bar])
        assert (
            collect_sorted_rows(marts.read_facts(spark, harness.home), "close")
            == expected
        )
    files_before = harness.stored_files()
    harness.deliver([bar, make_bar(close=4.0)])
    assert harness.stored_files() == files_before


def ingest_and_crash_after_commit(harness, records, monkeypatch, method_name):
    """Ingest ``records`` and crash the job right after the ``VersionedTable`` method ``method_name`` commits."""
    original_method = getattr(VersionedTable, method_name)

    def commit_and_crash(*args):
        original_method(*args)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, method_name, commit_and_crash)
        harness.deliver(records)


@pytest.mark.parametrize("step", ["overwrite", "append"])
def test_delivery_is_counted_once_after_crash_following_either_commit(
    spark, tmp_path, monkeypatch, step
):
    harness = StreamingJobHarness(spark, tmp_path, marts.start_summary, "daily_bars")
    ingest_and_crash_after_commit(harness, [make_bar(bar_id=1)], monkeypatch, step)
    harness.deliver([make_bar(bar_id=1), make_bar(bar_id=2)])
    assert collect_sorted_rows(
        marts.read_summary(spark, harness.home), "total_trading_days"
    ) == [(2,)]


def test_error_committed_before_crash_is_counted_once(spark, tmp_path, monkeypatch):
    harness = StreamingJobHarness(
        spark, tmp_path, monitors.start_outage_watch, "provider_replies"
    )
    ingest_and_crash_after_commit(
        harness, make_error_replies(0), monkeypatch, "replace"
    )
    harness.deliver(make_error_replies(1))
    assert collect_sorted_rows(read_output(spark, harness.home), "errors") == [(2,)]


def test_aggregation_state_is_preserved_after_batch_replay(
    spark, tmp_path, monkeypatch
):
    harness = StreamingJobHarness(
        spark, tmp_path, monitors.start_quality_monitor, "daily_bars"
    )
    ingest_and_crash_after_commit(harness, [make_bar()], monkeypatch, "replace")
    harness.deliver([make_bar()])
    assert collect_sorted_rows(read_output(spark, harness.home), "total_rows") == [(2,)]


def test_stream_fails_to_start_when_checkpoint_is_lost(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, marts.start_fact_upsert, "daily_bars"
    )
    VersionedTable(spark, f"{harness.home}/table").overwrite(
        make_table_df(spark, "daily_bars", [make_bar()]), batch_commit_metadata(3)
    )
    with pytest.raises(FileNotFoundError, match="progress"):
        harness.deliver([make_bar()])


def test_weekly_bar_uses_corrected_high(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, quotes.start_weekly_bars, "daily_bars"
    )
    harness.deliver([make_bar(on=day(1), high=99.0, close=12.0)])
    harness.deliver(
        [
            make_bar(on=day(1), high=13.0, close=12.0, at=hours_after_load(1)),
            make_bar(open=8.0),
        ]
    )
    assert collect_sorted_rows(quotes.read_weekly_bars(spark, harness.home)) == [
        ("AAA", day(-1), 8.0, 13.0, 9.0, 12.0, 200.0, 2)
    ]


def test_quote_board_uses_date_order_not_arrival_order(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, quotes.start_quote_board, "daily_bars"
    )
    history = make_bars_from_closes("AAA", range(1, 26))
    harness.deliver(history[-1:])
    assert collect_sorted_rows(
        quotes.read_quote_board(spark, harness.home), "last_close", "last_change"
    ) == [(25.0, None)]
    harness.deliver(history[:-1])
    assert collect_sorted_rows(quotes.read_quote_board(spark, harness.home)) == [
        ("AAA", day(24), 25.0, 25 / 24 - 1, 20, 15.5, 25.0, 6.0)
    ]


def test_late_error_merges_two_incidents(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, monitors.start_outage_watch, "provider_replies"
    )
    harness.deliver(make_error_replies(0, 120, 181))
    assert collect_sorted_rows(read_output(spark, harness.home), "errors") == [(1,)] * 3
    harness.deliver(make_error_replies(60))
    assert collect_sorted_rows(read_output(spark, harness.home), "errors") == [
        (1,),
        (3,),
    ]


def test_incidents_and_calls_can_span_midnight(spark, tmp_path):
    midnight_offset = 15 * 3_600
    outage_harness = StreamingJobHarness(
        spark, tmp_path / "outages", monitors.start_outage_watch, "provider_replies"
    )
    outage_harness.deliver(
        make_error_replies(
            0,
            midnight_offset - 70,
            midnight_offset - 20,
            midnight_offset + 40,
            midnight_offset + 101,
        )
    )
    assert collect_sorted_rows(
        monitors.read_incidents(spark, outage_harness.home), "errors"
    ) == [(1,), (1,), (3,)]

    timeout_harness = StreamingJobHarness(
        spark,
        tmp_path / "calls",
        monitors.start_timeout_watch,
        "fetch_requests",
        "provider_replies",
    )
    timeout_harness.deliver(
        [
            make_request(
                midnight_offset + 40,
                "AAA",
                RUN_TS + timedelta(seconds=midnight_offset - 1),
            )
        ],
        make_error_replies(midnight_offset + 40),
    )
    assert collect_sorted_rows(
        monitors.read_call_outcomes(spark, timeout_harness.home), "status", "latency_us"
    ) == [("error", 41_000_000)]


@pytest.mark.parametrize("monitor", ["alerts", "outages", "timeouts"])
def test_batch_does_not_read_or_rewrite_unrelated_partitions(spark, tmp_path, monitor):
    def make_records_by_table(day_offset):
        event_ts = RUN_TS + timedelta(days=day_offset)
        return {
            "daily_bars": [make_bar(on=day(day_offset), close=16.0)],
            "fetch_requests": [make_request(day_offset, "AAA", event_ts)],
            "provider_replies": [make_reply(day_offset, error="busy", at=event_ts)],
        }

    start, *tables = {
        "alerts": (
            partial(monitors.start_return_alerts, make_table_df(spark, "listings", [])),
            "daily_bars",
        ),
        "outages": (monitors.start_outage_watch, "provider_replies"),
        "timeouts": (
            monitors.start_timeout_watch,
            "fetch_requests",
            "provider_replies",
        ),
    }[monitor]
    harness = StreamingJobHarness(spark, tmp_path, start, *tables)
    harness.deliver(*map(make_records_by_table(100).get, tables))
    original_contents = {path: path.read_bytes() for path in harness.stored_files()}
    for path in original_contents:
        path.write_text("made-up damage, which fails any batch that reads this file")

    harness.deliver(*map(make_records_by_table(0).get, tables))
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert read_output(spark, harness.home).count() == 2 == len(harness.stored_files())


def test_replies_match_requests_regardless_of_arrival_order(spark, tmp_path):
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        monitors.start_timeout_watch,
        "fetch_requests",
        "provider_replies",
    )
    harness.deliver([make_request(1, "AAA")], [make_reply(2, error="busy")])
    assert collect_sorted_rows(
        monitors.read_call_outcomes(spark, harness.home), "status"
    ) == [("timeout",)]
    harness.deliver(
        [make_request(2, "BBB")], [make_reply(1, at=RUN_TS + timedelta(minutes=5))]
    )
    outcomes = monitors.read_call_outcomes(spark, harness.home)
    assert collect_sorted_rows(outcomes, "status", "latency_us") == [
        ("answered", 300_000_000),
        ("error", 0),
    ]


def test_batch_is_processed_when_only_one_of_two_streams_has_files(spark, tmp_path):
    data_dir = write_tables(tmp_path, fetch_requests=[make_request(1, "AAA")])
    assert collect_sorted_rows(stream_fetch_timeouts(spark, data_dir)) == [
        (1, "AAA", "timeout", None)
    ]


def test_alerts_are_deduplicated_when_listings_are_not_broadcast(spark, tmp_path):
    listings = make_table_df(spark, "listings", [{"ticker": "AAA", "sector": "energy"}])
    harness = StreamingJobHarness(
        spark, tmp_path, partial(monitors.start_return_alerts, listings), "daily_bars"
    )
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        harness.deliver([make_bar(close=16.0, bar_id=1), make_bar(close=15.0)])
        harness.deliver(
            [make_bar(close=16.0, bar_id=1), make_bar(None, close=1.0, bar_id=2)]
        )
    alerts = collect_sorted_rows(
        read_output(spark, harness.home), "bar_id", "direction", "is_listed", "sector"
    )
    assert alerts == [(1, "up", True, "energy"), (2, "down", False, None)]


def test_quality_monitor_continues_after_window_fails_checks(spark, tmp_path):
    write_table(tmp_path / "inbox" / "1.parquet", "daily_bars", [make_bar(low=-1.0)])
    write_table(
        tmp_path / "2.parquet", "daily_bars", [make_bar(at=hours_after_load(1))]
    )
    job_dir = f"{tmp_path}/home"
    bars_stream = stream_table_at(spark, f"{tmp_path}/inbox", "daily_bars")
    query = monitors.start_quality_monitor(bars_stream, job_dir, "50 milliseconds")
    try:
        query.processAllAvailable()
        (tmp_path / "2.parquet").rename(tmp_path / "inbox" / "2.parquet")
        # Wait twice: the first call can return early if a directory listing started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        read_output(spark, job_dir), "window_start", "passed"
    ) == [(LOAD_TS, False), (hours_after_load(1), True)]


def test_replay_distributes_duplicate_deliveries_across_batches(spark, tmp_path):
    job_dir = replay(
        spark,
        write_tables(tmp_path, daily_bars=[make_bar()] * 20),
        ["daily_bars"],
        marts.start_summary,
    )
    assert VersionedTable(spark, f"{job_dir}/table").notes() == batch_commit_metadata(2)
    assert collect_sorted_rows(
        marts.read_summary(spark, job_dir), "total_trading_days"
    ) == [(1,)]
