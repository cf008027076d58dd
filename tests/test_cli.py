"""Tests for CLI commands, their JSON reports and their exit codes."""

import json
import subprocess
import sys
from datetime import timedelta
from pathlib import Path

import pytest

from barmart.cli import main
from barmart.scratch import unique_name
from tests.tables import (
    START_DATE,
    RUN_TS,
    make_bar,
    day,
    make_raw_bar,
    make_reply,
    make_request,
    write_table,
    write_tables,
)

RECORDED_PROVIDER_ARGS = (
    "--requests @fetch_requests.parquet --replies @provider_replies.parquet"
)


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Return a CLI runner that expands ``@`` to the test data directory and ``NS`` to a unique namespace."""
    write_tables(
        tmp_path,
        fetch_requests=[make_request(1, "AAA")],
        provider_replies=[make_reply(1, [(START_DATE, 1.0, 2.0, 1.0, 1.25, 5.0)])],
        listings=[{"ticker": "AAA"}],
        raw_bars=[make_raw_bar("2024-01-02,1,2,1,2,5,AAA")],
        daily_bars=[make_bar(), make_bar(volume=0.0)],
        trading_days=[{"session_date": START_DATE}],
    )
    namespace = unique_name("cli")

    def run(command_line, *extra_args, exit_code=0):
        args = [
            namespace if arg == "NS" else arg.replace("@", f"{tmp_path}/")
            for arg in command_line.split()
        ]
        assert main([*args, *extra_args], spark) == exit_code
        return json.loads(capsys.readouterr().out)

    return run


def test_pipeline_stages_run_individually(command, tmp_path):
    assert command(f"ingest @landing @log {RECORDED_PROVIDER_ARGS}")["ok"] == 1
    assert command("process @landing @store")["passed"]
    assert command("load @store NS --location @warehouse")["files_read"] == 1
    assert command("build-marts NS") == {"fct_stock_prices": 1, "agg_stock_prices": 1}
    assert len(command("check NS --listings @listings.parquet")) == 9
    check_results = command(
        "check NS --sql-check no_rows fct_stock_prices",
        "SELECT * FROM {table}",
        exit_code=1,
    )
    failed_checks = [
        result["check_name"] for result in check_results if not result["passed"]
    ]
    assert failed_checks == ["fact_ticker_accepted", "no_rows"]
    assert command("compact @store @monthly") == {"rows": 1}
    merge_report = command("merge @landing @facts --csv")
    assert merge_report == {
        "inserted": 1,
        "updated": 0,
        "kept_lines": 1,
        "rejected_lines": 0,
    }
    assert (
        command("weekday-refresh @landing @weekdays 2024-01-31 --csv")["landed_rows"]
        == 0
    )
    assert (
        command("weekday-refresh @landing @weekdays 2024-02-01 --csv")["landed_rows"]
        == 1
    )

    (tmp_path / "landing" / "bad.csv").write_text(
        "Date,Open,High,Low,Close,Volume,Ticker\n2024-01-02,-1,2,1,2,5,AAA\n"
    )
    assert command("process @landing @store", exit_code=1)["negative_prices"] == 1
    assert command("quarantine-files @landing @sorted") == {
        "published": 1,
        "bad_prices": 1,
    }


def test_refresh_runs_end_to_end(command):
    reports = command(
        f"refresh @home NS monday {RECORDED_PROVIDER_ARGS} --accept AAA --retry-delay 0"
    )
    assert reports["build"]["agg_stock_prices"] == 1


def test_analytics_on_pipeline_facts_use_restated_close(command, tmp_path):
    index_closes = [100.0 + i % 2 for i in range(70)]
    stock_closes = [2 * close for close in index_closes]
    next_run_ts = RUN_TS + timedelta(days=1)
    histories = [
        ("IDX", RUN_TS, index_closes),
        ("AAA", RUN_TS, [*stock_closes[:-1], 20.0]),
        ("AAA", next_run_ts, stock_closes),
    ]
    requests = [
        make_request(i, ticker, run_ts, end_date=day(70))
        for i, (ticker, run_ts, _) in enumerate(histories)
    ]
    replies = [
        make_reply(
            i,
            [(day(offset), close, 5.0) for offset, close in enumerate(closes)],
            ["Close", "Volume"],
        )
        for i, (_, _, closes) in enumerate(histories)
    ]
    write_tables(
        tmp_path,
        fetch_requests=requests,
        provider_replies=replies,
        trading_days=[{"session_date": START_DATE}],
    )

    for run_date, fact_rows in (("2024-02-01", 140), ("2024-02-02", 210)):
        report = command(
            f"weekday @home NS --location @marts --run-date {run_date} {RECORDED_PROVIDER_ARGS} --accept AAA IDX"
        )
        assert (report["status"], report["fact_rows"]) == ("passed", fact_rows)
    stock_drawdown, index_drawdown = (
        row["max_drawdown"] for row in command("query max_drawdown @marts")
    )
    assert stock_drawdown == pytest.approx(index_drawdown)
    assert [
        row["beta"] for row in command("query benchmark_beta @marts --index IDX")
    ] == [pytest.approx(1)]
    assert (
        command(
            f"ingest @more @log {RECORDED_PROVIDER_ARGS} --only-missing @marts @trading_days.parquet"
        )["ok"]
        == 0
    )


def test_backfill_rejects_all_rows_of_corrupt_file(command, tmp_path):
    # Synthetic snapshot with a truncated middle row.
    lines = [
        "Date,Open,High,Low,Close,Volume,Ticker",
        "2024-01-01,1,2,1,2,5,AAA",
        "2024",
        "2024-01-03,1,2,1,2,5,AAA",
    ]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "AAA_2024-02-01.csv").write_text("\n".join(lines))
    report = command("backfill @landing @bars --csv --start-from @daily_bars.parquet")
    assert report == {
        "tickers": 0,
        "rows_deleted": 0,
        "rows_inserted": 0,
        "kept_lines": 0,
        "rejected_lines": 3,
    }


def test_maintenance_commands(command):
    assert command("weekday-refresh @raw_bars.parquet @weekdays 2024-02-03") is None
    assert (
        command("weekday-refresh @raw_bars.parquet @weekdays 2024-02-05")["fact_rows"]
        == 1
    )
    assert command(
        "merge @raw_bars.parquet @facts --start-from @daily_bars.parquet"
    ) == {"inserted": 0, "updated": 1}
    assert command("apply-load @daily_bars.parquet @summary first") == {"applied": True}
    assert command(
        "quarantine-bars @daily_bars.parquet @trading_days.parquet @split"
    ) == {"clean": 1, "quarantine": 1}
    assert command("retire-snapshots @raw_bars.parquet @kept") == {"keep": 1}
    backfill_report = command(
        "backfill @raw_bars.parquet @bars --start-from @daily_bars.parquet"
    )
    assert backfill_report == {"tickers": 1, "rows_deleted": 2, "rows_inserted": 1}
    assert len(command("superseded @bars")) == 1
    assert (
        command(
            f"catch-up @complete @trading_days.parquet --run-date 2024-02-01 {RECORDED_PROVIDER_ARGS}"
        )["bars_added"]
        == 1
    )


def test_package_runs_as_module():
    args = [sys.executable, "-m", "barmart", "--help"]
    assert "build-marts" in subprocess.check_output(
        args, cwd=Path(__file__).parents[1], text=True
    )
