"""Test merges, backfills, incremental summaries, quarantines, retention and compaction."""

from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from barmart.jobs.incremental import IncrementalSummary
from barmart.jobs.merge import MergedFacts, backfill
from barmart.jobs.quarantine import quarantine_bars, quarantine_files, quarantine_lines
from barmart.jobs.upkeep import compact, get_compaction_stats, retire_snapshots
from barmart.operators.bars import normalize
from barmart.plans import inputs
from barmart.scratch import materialize_and_release, materialize, release
from barmart.sources.files import Journal
from barmart.sources.tables import read_table
from barmart.sources.versioned import PartitionLayout, VersionedTable, ticker_layout
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.tables import (
    START_DATE,
    LOAD_TS,
    RUN_TS,
    make_bar,
    day,
    make_table_df,
    make_raw_bar,
)


def make_normalized_df(spark, *csv_lines):
    return normalize(
        make_table_df(spark, "raw_bars", [make_raw_bar(line) for line in csv_lines])
    )


def inject_crash_before_commit(monkeypatch, should_crash):
    """Simulate a crash just before writing a commit record for which ``should_crash`` returns true."""
    original_append = Journal.append

    def append_or_crash(journal, record):
        if should_crash(record):
            raise OSError("made-up stop")
        original_append(journal, record)

    monkeypatch.setattr(Journal, "append", append_or_crash)


def test_interrupted_merge_leaves_table_unchanged_and_retry_succeeds(
    spark, tmp_path, monkeypatch
):
    facts = MergedFacts(spark, str(tmp_path), partition_bytes=1_000)
    facts.start_from(
        make_table_df(
            spark, "daily_bars", [make_bar(), make_bar(on=day(1)), make_bar(on=day(60))]
        )
    )
    march_file = (
        facts.table.read()
        .filter(col("date") == day(60))
        .select("_metadata.file_path")
        .first()[0]
    )
    source_df = make_normalized_df(
        spark,
        "2024-01-02,10,11,9,10,100,AAA",
        "2024-01-03,,11,9,10,100,AAA",
        "2024-01-04,1,1,1,1,1,AAA",
    )

    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_crash_before_commit(patch, lambda record: True)
        facts.merge(source_df)
    assert (
        collect_sorted_rows(facts.read(), "open", "outcome")
        == [(10.0, "unchanged")] * 3
    )

    assert facts.merge(source_df) == {"inserted": 1, "updated": 1}
    assert collect_sorted_rows(facts.read(), "open", "outcome") == [
        (None, "updated"),
        (1.0, "inserted"),
        *[(10.0, "unchanged")] * 2,
    ]
    files_before = set(tmp_path.rglob("*.parquet"))
    assert facts.merge(source_df) == {"inserted": 0, "updated": 0}
    assert set(tmp_path.rglob("*.parquet")) == files_before
    assert (march_file,) in collect_sorted_rows(
        facts.table.read(), "_metadata.file_path"
    )


def test_buckets_scale_with_data_and_single_update_rewrites_one_bucket(spark, tmp_path):
    facts = MergedFacts(spark, str(tmp_path), partition_bytes=6_000)
    tickers = [f"T{i}" for i in range(2_000)]
    facts.start_from(
        make_table_df(spark, "daily_bars", [make_bar(), make_bar(on=day(40))])
    )
    assert facts.table.layout.buckets == {}
    csv_lines = [f"2024-01-02,10,11,9,10,100,{ticker}" for ticker in tickers]
    assert facts.merge(make_normalized_df(spark, *csv_lines)) == {
        "inserted": 2_000,
        "updated": 0,
    }
    assert (
        list(facts.table.layout.buckets) == ["2024-01"]
        and len(dirs_before := set(facts.table.folders())) > 3
    )

    assert facts.merge(
        make_normalized_df(spark, *csv_lines, "2024-01-02,10,11,9,9,100,T7")
    ) == {"inserted": 0, "updated": 1}
    assert (
        len(set(facts.table.folders()) - dirs_before) == 1
        and facts.read().count() == 2_002
    )


def test_merge_creates_missing_table(spark, tmp_path):
    source_df = make_normalized_df(spark, "2024-01-02,1,1,1,1,1,AAA")
    assert MergedFacts(spark, str(tmp_path)).merge(source_df) == {
        "inserted": 1,
        "updated": 0,
    }


def test_backfill_is_atomic_and_idempotent(spark, tmp_path):
    target = VersionedTable(spark, str(tmp_path), ticker_layout(partition_bytes=1_000))
    target.overwrite(
        make_table_df(
            spark,
            "daily_bars",
            [
                make_bar(on=None),
                make_bar(on=day(40)),
                make_bar(on=day(99)),
                make_bar("BBB", day(40)),
            ],
        )
    )
    snapshot_df = target.read()
    source_df = make_normalized_df(
        spark, "2024-01-02,1,1,1,1,1,AAA", "2024-03-02,1,1,1,1,2,AAA"
    )

    assert collect_sorted_rows(backfill(target, source_df)) == [
        ("AAA", START_DATE, day(60), 1, 2, 4, 203.0)
    ]
    backfilled_rows = collect_sorted_rows(target.read())
    backfilled_files = set(tmp_path.rglob("*.parquet"))
    assert collect_sorted_rows(backfill(target, source_df)) == [
        ("AAA", START_DATE, day(60), 2, 2, 4, 203.0)
    ]
    assert (collect_sorted_rows(target.read()), set(tmp_path.rglob("*.parquet"))) == (
        backfilled_rows,
        backfilled_files,
    )
    assert collect_sorted_rows(snapshot_df, "volume") == [(100.0,)] * 4


def test_summary_reflects_correction_after_interrupted_load_is_retried(
    spark, tmp_path, monkeypatch
):
    initial_df = make_table_df(
        spark, "daily_bars", [make_bar(close=999.0), make_bar(on=day(40), close=11.0)]
    )
    correction_df = make_table_df(
        spark, "daily_bars", [make_bar(close=9.0, at=LOAD_TS + timedelta(days=1))]
    )
    assert IncrementalSummary(spark, str(tmp_path), partition_bytes=1_000).apply(
        "first", initial_df
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_crash_before_commit(patch, lambda record: "loads" in record["notes"])
        IncrementalSummary(spark, str(tmp_path)).apply("second", correction_df)

    summary = IncrementalSummary(spark, str(tmp_path))
    assert (
        summary.applied_loads(),
        collect_sorted_rows(summary.read(), "all_time_high"),
    ) == (["first"], [(999.0,)])
    assert [
        summary.apply("first", initial_df),
        summary.apply("second", correction_df),
    ] == [False, True]
    assert collect_sorted_rows(summary.read()) == [
        ("AAA", 2, 0.0, 10.0, -10.0, 100.0, 11.0, 9.0)
    ]


def test_quarantine_split_preserves_each_row_exactly_once(spark, tmp_path, odd_dir):
    deliveries = inputs.deliveries(spark, odd_dir)
    clean_df, quarantined_df = quarantine_bars(
        deliveries, read_table(spark, odd_dir, "trading_days"), str(tmp_path)
    )
    assert_same_rows(
        clean_df.union(quarantined_df.drop("reasons")), deliveries, tolerance=0
    )


def test_invalid_files_and_lines_are_quarantined_with_reason(spark, tmp_path):
    # Synthetic files: a valid CSV, a CSV with a truncated line, and an HTML error page.
    header = "Date,Open,High,Low,Close,Volume,Ticker\n"
    file_contents = {
        "a.csv": header + "2024-01-02,1,2,1,2,5,AAA",
        "b.csv": header + "\n2024-01",
        "c.csv": "<html>\nbusy",
    }
    files_df = make_table_df(
        spark,
        "snapshot_files",
        [{"file_path": path, "csv_text": text} for path, text in file_contents.items()],
    )

    _, rejected_df = quarantine_lines(files_df, f"{tmp_path}/lines")
    assert collect_sorted_rows(rejected_df) == [
        ("b.csv", 3, "ragged_line", "2024-01"),
        ("c.csv", None, "bad_header", file_contents["c.csv"]),
    ]

    quarantine_files(files_df, str(tmp_path))
    assert collect_sorted_rows(
        VersionedTable(spark, f"{tmp_path}/published").read(), "file_path", "close"
    ) == [("a.csv", 2.0)]
    assert collect_sorted_rows(
        VersionedTable(spark, f"{tmp_path}/quarantine").read(), "verdict", "csv_text"
    ) == [
        ("bad_header", file_contents["c.csv"]),
        ("malformed", file_contents["b.csv"]),
    ]


def test_retention_keeps_entire_files_containing_any_latest_record(spark, tmp_path):
    previous_date = RUN_TS.date() - timedelta(days=1)
    retained_rows = [
        make_raw_bar("2024-01-02,1,1,1,1,1,AAA", file="new"),
        make_raw_bar("2024-01-01, 1 ,1,1,1,1,AAA", previous_date, file="longer"),
        make_raw_bar("n/a,1,1,1,1,1,AAA", previous_date, file="longer"),
    ]
    stale_row = make_raw_bar("2024-01-02,2,2,2,2,2,AAA", previous_date, file="stale")
    retire_snapshots(
        make_table_df(spark, "raw_bars", [*retained_rows, stale_row]), str(tmp_path)
    )
    assert collect_sorted_rows(VersionedTable(spark, f"{tmp_path}/retired").read()) == [
        ("stale", 1)
    ]
    assert collect_sorted_rows(
        VersionedTable(spark, f"{tmp_path}/landing").read()
    ) == collect_sorted_rows(make_table_df(spark, "raw_bars", retained_rows))


def test_compaction_splits_large_months_into_sorted_files_and_preserves_rows(
    spark, tmp_path, sample_dir
):
    deliveries = inputs.deliveries(spark, sample_dir)
    assert (
        compact(deliveries.repartition(6), str(tmp_path), rows_per_file=2000)
        == deliveries.count()
    )
    assert_same_rows(
        VersionedTable(spark, str(tmp_path)).read().drop("month"),
        deliveries,
        tolerance=0,
    )
    paths = list(tmp_path.rglob("*.parquet"))
    monthly_stats = get_compaction_stats(spark, str(tmp_path)).collect()
    assert (
        sum(stats.file_count for stats in monthly_stats)
        == len(paths)
        > len(monthly_stats)
    )
    assert {stats.file_count for stats in monthly_stats if stats.row_count <= 2000} == {
        1
    }
    for path in paths:
        sort_keys = pq.read_table(path, columns=["ticker", "date"])
        assert sort_keys.equals(
            sort_keys.sort_by(
                [("ticker", "ascending"), ("date", "ascending")],
                null_placement="at_start",
            )
        )


def test_compaction_does_not_commit_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    bars = make_table_df(spark, "daily_bars", [make_bar(), make_bar()])
    monkeypatch.setattr(type(bars), "sortWithinPartitions", lambda df, *_: df.limit(1))
    with pytest.raises(RuntimeError, match="1 of 2"):
        compact(bars, str(tmp_path))
    assert not VersionedTable(spark, str(tmp_path)).exists()


def test_table_lists_superseded_folders_and_rejects_rows_outside_replaced_partitions(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), PartitionLayout("date"))
    table.overwrite(
        make_table_df(spark, "daily_bars", [make_bar(), make_bar(on=day(40))])
    )
    with pytest.raises(ValueError, match="2024-01"):
        table.replace(["2024-02"], make_table_df(spark, "daily_bars", [make_bar()]))
    table.replace(["2024-02"], make_table_df(spark, "daily_bars", []))
    assert collect_sorted_rows(table.read(), "date") == [(START_DATE,)]
    assert [
        Path(folder).name
        for folder in table.superseded_folders()
        if Path(folder).exists()
    ] == ["part=2024-02"]


def test_appends_preserve_rows_and_keep_folder_count_bounded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("barmart.sources.versioned._MOST_APPENDS", 2)
    table = VersionedTable(spark, str(tmp_path), PartitionLayout("date"))
    table.overwrite(
        make_table_df(spark, "daily_bars", [make_bar(on=day(40), bar_id=0)])
    )
    for bar_id in range(1, 4):
        table.append(make_table_df(spark, "daily_bars", [make_bar(bar_id=bar_id)]))
    assert collect_sorted_rows(table.read(), "bar_id") == [(0,), (1,), (2,), (3,)]
    assert len(table.folders()) == 2


def test_new_journal_instance_reads_records_in_order(spark, tmp_path):
    for number in range(12):
        Journal(spark, str(tmp_path)).append({"number": number})
        assert Journal(spark, str(tmp_path)).latest() == {"number": number}
    assert [
        record["number"] for record in Journal(spark, str(tmp_path)).records()
    ] == list(range(12))


def test_release_deletes_intermediate_results_but_not_source_data(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/input")
    source_df = spark.read.parquet(f"{tmp_path}/input")
    intermediate_df = materialize_and_release(source_df, source_df.filter("id > 0"))
    unused_df = materialize(source_df)
    folders = [
        Path(urlparse(df.inputFiles()[0]).path).parent
        for df in (source_df, intermediate_df, unused_df)
    ]
    final_df = materialize_and_release(
        intermediate_df, intermediate_df.filter("id > 1")
    )
    release(unused_df)
    assert [folder.exists() for folder in folders] == [
        True,
        False,
        False,
    ] and collect_sorted_rows(final_df) == [(2,)]
